"""Map column names and spreadsheet headers to canonical invoice line fields."""

from __future__ import annotations

import re
from collections.abc import Sequence

# Regex for each field, matched against normalized column names.
FIELD_PATTERNS = {
    "invoice": r"^(?!.*date).*invoice",
    "stockcode": r"stockcode",
    "description": r"^description$",
    "quantity": r"quantity|qty",
    "invoicedate": r"date",
    "price": r"price",
    "customer_id": r"^customer_id$",
    "country": r"^country$",
}

LINE_FIELDS = list(FIELD_PATTERNS)


def normalize_name(name: str) -> str:
    """Trim and lowercase a name, replacing each run of characters outside a-z and 0-9 with `_`."""
    return re.sub(r"[^a-z0-9]+", "_", name.strip().lower())


def find_field_indices(names: Sequence[str]) -> dict[str, int]:
    """Map each field to the index of the first matching name. Unmatched fields are omitted."""
    indices: dict[str, int] = {}
    for index, name in enumerate(map(normalize_name, names)):
        for field, pattern in FIELD_PATTERNS.items():
            if re.search(pattern, name):
                indices.setdefault(field, index)
    return indices


def resolve_field_columns(columns: Sequence[str]) -> dict[str, str]:
    """Map each field to its source column, preferring an exact name match."""
    pattern_matches = {
        field: columns[index] for field, index in find_field_indices(columns).items()
    }
    return pattern_matches | {field: field for field in LINE_FIELDS if field in columns}
