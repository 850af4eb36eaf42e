"""A date-partitioned report store refreshed one trailing window at a time.

Layout: ``<store>/datestamp=yyyy-MM-dd/part-*.parquet``. A refresh replaces every date of its window,
including dates the recomputation no longer produces, and leaves all other dates untouched.

The new rows are written with Spark's dynamic partition overwrite, which commits all dates with new rows
at once; window dates left without rows are then emptied with Spark's overwrite as well. A run stopped
half-way is repaired by simply running it again: every step rewrites the same dates from a fresh
computation of the same rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


DATE_COLUMN = "datestamp"


def _dates(first: dt.date, last: dt.date) -> list[dt.date]:
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def refresh_window(new_rows: DataFrame, store: str, first: dt.date, last: dt.date) -> None:
    """Replace the dates ``first`` .. ``last`` of ``store`` with ``new_rows`` (rows outside are ignored)."""
    refresh_dates(new_rows.where(F.col(DATE_COLUMN).between(F.lit(first), F.lit(last))), store, _dates(first, last))


def refresh_dates(in_window: DataFrame, store: str, dates: list[dt.date]) -> None:
    """Replace ``dates`` of ``store`` with the rows ``in_window``, which has no others.

    One write replaces every date that has new rows (dynamic partition overwrite) and observes which dates
    those were; each date without new rows is then overwritten with nothing, which clears what an earlier
    run stored there.
    """
    store = store.rstrip("/")
    written = Observation("report_window_dates")
    observed = in_window.observe(written, F.collect_set(DATE_COLUMN).alias("dates"))
    (observed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(DATE_COLUMN).parquet(store))
    present = set(written.get["dates"] or [])
    empty = in_window.where(F.lit(False)).drop(DATE_COLUMN)
    for day in dates:
        if day not in present:
            empty.write.mode("overwrite").parquet(f"{store}/{DATE_COLUMN}={day.isoformat()}")


def read_store(spark: SparkSession, store: str, schema: StructType | str) -> DataFrame:
    """The stored rows with ``schema`` (its date column is recovered from the folder names)."""
    df = spark.read.schema(schema).option("basePath", store).parquet(store)
    names = schema.fieldNames() if isinstance(schema, StructType) else spark.createDataFrame([], schema).columns
    return df.select(*names)
