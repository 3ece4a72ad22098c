"""Forecasters that fit and predict all series of a table at once."""
