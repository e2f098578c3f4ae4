"""Readers and writers for input tables, CSV files, response logs, output folders and upsert tables."""
