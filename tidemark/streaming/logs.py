"""Application-log monitoring: decode log messages and keep running counts per severity.

Malformed messages (invalid UTF-8, truncated JSON, plain text, null values) are skipped without stopping
the stream. The running counts are a complete-mode aggregation, so they live in the query's checkpoint
and continue from there after a restart instead of starting again from zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.functions.json_fields import strict_objects

LOG_TOPIC = "app-logs"
# Severities the monitor counts (exact, case-sensitive); other levels are ignored.
LEVELS = ("INFO", "WARN", "ERROR")


def parse_app_logs(records: DataFrame, topic: str = LOG_TOPIC) -> DataFrame:
    """``partition, offset, timestamp, level, message`` of records holding a UTF-8 JSON object."""
    broker = records.where(F.col("topic") == topic).select("partition", "offset", "value")
    parsed = strict_objects(broker, F.col("value").cast("string"), schemas.LOG_EVENT_FIELDS)
    return parsed.where("_is_object").select("partition", "offset", *schemas.LOG_EVENT_FIELDS)


def level_counts(logs: DataFrame) -> DataFrame:
    """One row: how many records carry each counted level (zero for a level never seen)."""
    return logs.agg(*[F.count_if(F.col("level") == lvl).alias(lvl.lower()) for lvl in LEVELS])
