"""Streaming jobs whose outputs are more than appended rows: stored user profiles, and late events set apart.

Both write every micro-batch to folders named after its number, replacing what is there. A batch that is repeated after a
restart therefore leaves the same rows as one that ran once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark import schemas
from tidemark.session import use_utc
from tidemark.streaming import clickstream as cs
from tidemark.streaming.jobs import DEPLOYED_TRIGGER, start_batches

# Every so many batches the stored profiles are written out whole; the batches between hold only changed users.
SNAPSHOT_EVERY = 60
PROFILE_DDL = ("user_id string, first_seen timestamp, last_seen timestamp, events bigint, active_days bigint, "
               "last_url string")


def read_user_profiles(spark: SparkSession, out: str, before_batch: int | None = None) -> DataFrame:
    """The stored profiles, one row per user: the last one written since the latest full snapshot."""
    stored = spark.read.schema(f"{PROFILE_DDL}, batch bigint").parquet(out)
    if before_batch is not None:
        stored = stored.where(F.col("batch") < before_batch)
    snapshot = stored.select("batch").where(F.col("batch") % SNAPSHOT_EVERY == 0).agg(F.max("batch")).first()[0] or 0
    columns = [name for name in stored.columns if name not in ("batch", "user_id")]
    newest = stored.where(F.col("batch") >= snapshot).groupBy("user_id").agg(
        F.max_by(F.struct(*columns), "batch").alias("profile"))
    return newest.select("user_id", "profile.*")


def start_user_profiles(records: Callable[[], DataFrame], out: str, checkpoint: str, trigger: dict = DEPLOYED_TRIGGER,
                        settings: dict | None = None) -> StreamingQuery:
    """Keep one engagement row per user under ``out``, updated after every batch (see :func:`read_user_profiles`)."""
    use_utc(records().sparkSession)

    def store(changed: DataFrame, batch: int) -> None:
        rows = changed
        if batch and batch % SNAPSHOT_EVERY == 0:
            before = read_user_profiles(changed.sparkSession, out, before_batch=batch)
            rows = before.join(changed.select("user_id"), "user_id", "left_anti").unionByName(changed)
        rows.write.mode("overwrite").parquet(f"{out}/batch={batch}")

    return start_batches(cs.user_profiles(cs.valid_events(records())), store, checkpoint, trigger, "update", settings)


ON_TIME, LATE, DEAD_LETTER = "on_time", "late", "dead_letter"
ROUTED_DDL = ("partition int, offset bigint, "
              + ", ".join(f"{field} string" for field in schemas.CLICK_EVENT_FIELDS)
              + ", event_timestamp timestamp, window_start timestamp, watermark timestamp, reason string, raw string")
NEWEST_DDL = "minute timestamp, newest timestamp"


def newest_by_minute(classified: DataFrame) -> DataFrame:
    """The newest valid event time among the messages of each broker minute (null if it has none)."""
    return classified.groupBy("minute").agg(F.max(F.when(F.col("problem").isNull(), F.col("event_timestamp"))).alias("newest"))


def route_events(classified: DataFrame, newest: DataFrame, size: str = cs.WINDOW, delay: str = cs.WATERMARK) -> DataFrame:
    """Messages with the output they belong to, ``route``.

    ``classified`` comes from :func:`tidemark.streaming.clickstream.classify_clickstream`, with ``minute``, the minute in
    which the broker took the message. ``newest`` has the result of :func:`newest_by_minute` for these and all earlier
    minutes. An event is late if its window had already closed, by ``delay``, when its minute began.
    """
    # One row a minute is small enough to order as a whole, however many messages a minute has.
    earlier = Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    watermarks = newest.groupBy("minute").agg(F.max("newest").alias("newest")).select(
        "minute", (F.max("newest").over(earlier) - F.expr(f"INTERVAL {delay}")).alias("watermark"))

    length = cs.interval_micros(size)
    start = F.timestamp_micros(F.floor(F.unix_micros("event_timestamp") / length) * length)
    events = classified.join(watermarks, "minute", "left").withColumn("window_start", start)
    closed = F.col("window_start") + F.expr(f"INTERVAL {size}") <= F.col("watermark")
    bad = F.col("problem").isNotNull()
    return events.select(
        F.when(bad, DEAD_LETTER).when(closed, LATE).otherwise(ON_TIME).alias("route"), *cs.EVENT_COLUMNS, "window_start",
        "watermark", F.col("problem").alias("reason"), F.when(bad, F.make_valid_utf8(F.col("value").cast("string"))).alias("raw"))


def start_event_routing(records: Callable[[], DataFrame], out: str, checkpoint: str,
                        trigger: dict = DEPLOYED_TRIGGER) -> StreamingQuery:
    """Write on-time events, late events and dead letters to outputs of their own (see :func:`read_routed`).

    The newest event times of past minutes are kept next to them, so a restart judges lateness as before.
    """
    source = records()
    use_utc(source.sparkSession)
    classified = cs.classify_clickstream(source.withColumn("minute", F.date_trunc("minute", "timestamp")), keep=("minute",))

    def store(messages: DataFrame, batch: int) -> None:
        spark = messages.sparkSession
        messages = messages.persist()
        newest_by_minute(messages).write.mode("overwrite").parquet(f"{out}/newest_events/batch={batch}")
        newest = spark.read.schema(f"{NEWEST_DDL}, batch bigint").parquet(f"{out}/newest_events")
        routed = route_events(messages, newest.where(F.col("batch") <= batch).drop("batch"))
        (routed.withColumn("batch", F.lit(batch)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("route", "batch").parquet(f"{out}/messages"))
        messages.unpersist()

    return start_batches(classified, store, checkpoint, trigger, "append")


def read_routed(spark: SparkSession, out: str, route: str) -> DataFrame:
    """The messages of one output: ``on_time``, ``late`` or ``dead_letter``."""
    stored = spark.read.schema(f"{ROUTED_DDL}, route string, batch bigint").parquet(f"{out}/messages")
    return stored.where(F.col("route") == route).drop("route", "batch")
