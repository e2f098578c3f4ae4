"""Ingest landed responses and crawl files into the raw product table and dimension tables."""
