"""Ready-made queries over a folder of Parquet tables: each takes ``(spark, data_dir)``."""
