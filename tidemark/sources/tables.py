"""Readers for Parquet tables, catalog tables, CSV extracts and relational databases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidemark import schemas


def read_table(spark: SparkSession, data_dir: str, name: str, schema: StructType | str | None = None) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema.

    Column pruning and filters on the result reach the Parquet scan, so callers select only what they use.
    """
    declared = schema if schema is not None else schemas.TABLES.get(name)
    reader = spark.read
    if declared is not None:
        reader = reader.schema(declared)
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a table registered in the session catalog."""
    return spark.table(name)


def scan_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed CSV extract and infer column types, as a raw-load step does.

    Inference costs an extra pass over the files; jobs that know the layout should pass a schema instead.
    """
    return spark.read.option("header", True).option("inferSchema", True).csv(path)


def scan_jdbc(spark: SparkSession, url: str, table: str, partition_column: str, lower_bound: int,
              upper_bound: int, num_partitions: int, properties: dict | None = None) -> DataFrame:
    """Extract a table from a relational database in ``num_partitions`` parallel key ranges.

    Each task issues one range query on ``partition_column``; the bounds only shape the ranges (rows
    outside them land in the first and last range), so every row is read exactly once.
    """
    reader = (spark.read.format("jdbc")
              .option("url", url)
              .option("dbtable", table)
              .option("partitionColumn", partition_column)
              .option("lowerBound", str(lower_bound))
              .option("upperBound", str(upper_bound))
              .option("numPartitions", str(num_partitions)))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()
