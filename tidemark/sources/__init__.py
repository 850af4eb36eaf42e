"""Declared-schema readers: Parquet and catalog tables, CSV extracts, offer pages, broker records."""
