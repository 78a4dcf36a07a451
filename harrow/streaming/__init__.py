"""Continuous versions of the raw-line jobs over a landing folder of CSV files."""
