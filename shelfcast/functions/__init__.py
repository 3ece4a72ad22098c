"""Column expressions. Functions in this package perform no I/O or shuffles."""
