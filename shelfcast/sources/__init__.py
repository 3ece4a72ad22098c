"""Readers for input tables, datasets and spreadsheets, and writers for job results."""
