"""Intermediate tables in the folder that the whole cluster shares."""

from pyspark.sql import DataFrame

from tidemark.session import checkpoint_root


def checkpoint(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the session's checkpoint folder, so lost executors cost no recomputation.

    Spark deletes the files when the result is no longer used, if ``spark.cleaner.referenceTracking.cleanCheckpoints``
    is set.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()
