"""Readers and writers: Parquet, CSV, catalog and database tables, and geocoding services."""
