"""Ingest the exports into raw tables, as full loads or incrementally from a watermark."""
