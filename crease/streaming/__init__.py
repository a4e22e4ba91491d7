"""Incremental ingestion and running totals over feed files as they land."""
