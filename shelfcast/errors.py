"""Errors that callers are expected to handle."""


class IngestionError(Exception):
    """Raised when an input file, folder, table or dataset cannot be found."""


class NotFittedError(RuntimeError):
    """Raised when a forecaster is used before it has been fitted or loaded."""


def format_error(error: BaseException) -> str:
    """Format an exception as a one-line summary for a status table."""
    first_line = next(iter(str(error).strip().splitlines()), "")
    return f"{type(error).__name__}: {first_line}"
