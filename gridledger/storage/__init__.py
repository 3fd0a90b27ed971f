"""Storage layer: Parquet tables, catalog databases, CSV exports and shared scratch space."""
