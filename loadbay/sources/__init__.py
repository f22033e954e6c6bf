"""Readers for stored datasets, file listings, text lines and CSV files."""
