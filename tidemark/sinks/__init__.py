"""Writers: JSON snapshots, CSV exports, per-key CSV files, catalog tables and the rolling report store."""
