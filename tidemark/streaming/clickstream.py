"""Clickstream decoding and watermarked event-time aggregations.

Every transform here takes broker records or parsed events and works on batch and streaming DataFrames
alike. Bad messages never stop a stream: undecodable records are routed to a dead-letter output with a
reason instead of raising.

Windowed counts follow the deployed job: 5-minute tumbling windows aligned to midnight UTC, a 10-minute
watermark and append mode, so a window ``[start, end)`` is written once ``end <= max(event time) - 10
minutes`` and rows arriving after that are dropped. At scale the per-key window state lives in the
state store (RocksDB is recommended, see :data:`ROCKSDB_STATE_STORE`) and is evicted by the watermark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.functions.columns import event_time, utc_date
from tidemark.functions.json_fields import strict_objects

CLICKSTREAM_TOPIC = "clickstream"
WINDOW = "5 minutes"
WATERMARK = "10 minutes"
SESSION_GAP = "30 minutes"
STRETCH_GAPS = 16  # gaps in a stretch of a user's events

# Session setting for large keyed state (set before a query first starts; its checkpoint keeps it).
ROCKSDB_STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

EVENT_COLUMNS = ["partition", "offset", *schemas.CLICK_EVENT_FIELDS, "event_timestamp"]


def _text(value: Column) -> Column:
    # Binary to string keeps the bytes as they are; validity is checked separately.
    return value.cast("string")


def interval_micros(length: str) -> Column:
    """An interval such as ``5 minutes`` in microseconds."""
    return F.unix_micros(F.timestamp_seconds(F.lit(0)) + F.expr(f"INTERVAL {length}"))


def classify_clickstream(records: DataFrame, topic: str = CLICKSTREAM_TOPIC, keep: tuple[str, ...] = ()) -> DataFrame:
    """Records of ``topic`` with their decoded fields and a ``problem`` column (null for a valid event).

    Further columns of the records named in ``keep`` stay.

    Event times are zone-less text read in the session time zone, so sessions running these jobs are
    pinned to UTC (:func:`tidemark.session.use_utc`; the job starters do it).

    ``problem`` is ``malformed`` for a null value, invalid UTF-8 or text that is not exactly one JSON object, and
    ``bad_timestamp`` when the object's ``timestamp`` is absent, empty or not a zone-less ISO date-time.
    """
    # The broker's timestamp makes way for the event's own field of that name.
    broker = records.where(F.col("topic") == topic).select("partition", "offset", "value", *keep)
    out = strict_objects(broker, _text(F.col("value")), schemas.CLICK_EVENT_FIELDS)
    out = out.withColumn("event_timestamp", event_time("timestamp"))
    problem = (F.when(~F.col("_is_object"), F.lit("malformed"))
               .when(F.col("event_timestamp").isNull(), F.lit("bad_timestamp")))
    return out.withColumn("problem", problem)


def parse_clickstream(records: DataFrame, topic: str = CLICKSTREAM_TOPIC) -> DataFrame:
    """Decoded clickstream records that hold a JSON object (event time may still be null)."""
    return classify_clickstream(records, topic).where(F.col("_is_object")).select(*EVENT_COLUMNS)


def valid_events(records: DataFrame, topic: str = CLICKSTREAM_TOPIC) -> DataFrame:
    """Decoded events with a valid event time: the input of every windowed count."""
    return classify_clickstream(records, topic).where(F.col("problem").isNull()).select(*EVENT_COLUMNS)


def dead_letters(records: DataFrame, topic: str = CLICKSTREAM_TOPIC) -> DataFrame:
    """Records that do not yield a valid event: ``partition, offset, reason, raw``.

    ``raw`` is the value decoded as UTF-8 with invalid bytes replaced by U+FFFD.
    """
    classified = classify_clickstream(records, topic)
    return classified.where(F.col("problem").isNotNull()).select(
        "partition", "offset", F.col("problem").alias("reason"), F.make_valid_utf8(_text(F.col("value"))).alias("raw"))


def windowed_counts(events: DataFrame, key: str, count_name: str, size: str = WINDOW, slide: str | None = None,
                    watermark: str = WATERMARK) -> DataFrame:
    """Events per event-time window and ``key`` (null its own group), with a watermark for append output."""
    window = F.window("event_timestamp", size, slide) if slide else F.window("event_timestamp", size)
    counts = (events.withWatermark("event_timestamp", watermark)
              .groupBy(window.alias("window"), key)
              .agg(F.count(F.lit(1)).alias(count_name)))
    return counts.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                         key, count_name)


def url_counts(events: DataFrame, size: str = WINDOW, slide: str | None = None) -> DataFrame:
    return windowed_counts(events, "url", "url_hits", size, slide)


def device_counts(events: DataFrame) -> DataFrame:
    return windowed_counts(events, "device", "device_hits")


def user_counts(events: DataFrame) -> DataFrame:
    return windowed_counts(events, "user_id", "user_actions")


def approx_distinct_users(events: DataFrame, size: str = WINDOW, watermark: str = WATERMARK,
                          relative_sd: float = 0.01) -> DataFrame:
    """Estimated distinct non-null users per window (a HyperLogLog++ sketch per window in state)."""
    counts = (events.withWatermark("event_timestamp", watermark)
              .groupBy(F.window("event_timestamp", size).alias("window"))
              .agg(F.approx_count_distinct("user_id", relative_sd).alias("approx_users")))
    return counts.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                         F.col("approx_users").cast("double").alias("approx_users"))


def user_sessions(events: DataFrame, gap: str = SESSION_GAP, watermark: str = WATERMARK) -> DataFrame:
    """Sessions per user by inactivity gap: events at most ``gap`` apart belong together.

    ``session_end`` is the last event time plus the gap; the message's own session id is ignored.
    """
    # The watermark must see every valid event, also those without a user. A filter on the user alone
    # would be pushed below the watermark, so the predicate also names the event time, which keeps it
    # above (valid events always have one, so it keeps exactly the events with a user).
    known_user = F.col("user_id").isNotNull() | F.col("event_timestamp").isNull()
    sessions = (events.withWatermark("event_timestamp", watermark)
                .where(known_user)
                .groupBy("user_id", F.session_window("event_timestamp", gap).alias("session"))
                .agg(F.count(F.lit(1)).alias("events"), F.min("event_timestamp").alias("_first"),
                     F.max("event_timestamp").alias("_last")))
    duration = (F.unix_micros("_last") - F.unix_micros("_first")) / F.lit(1_000_000.0)
    return sessions.select("user_id", F.col("session.start").alias("session_start"),
                           F.col("session.end").alias("session_end"), "events",
                           duration.cast("double").alias("duration_seconds"))


def user_profiles(events: DataFrame) -> DataFrame:
    """One engagement row per user over all events so far. No event is too late, so there is no watermark.

    The state of a user is a few values and the dates on which the user was active.
    """
    newest = F.max(F.struct("event_timestamp", "partition", "offset", "url"))
    return events.where("user_id IS NOT NULL").groupBy("user_id").agg(
        F.min("event_timestamp").alias("first_seen"), F.max("event_timestamp").alias("last_seen"),
        F.count(F.lit(1)).alias("events"),
        F.size(F.collect_set(utc_date("event_timestamp"))).cast("bigint").alias("active_days"),
        newest.getField("url").alias("last_url"))


def page_transitions(events: DataFrame, gap: str = SESSION_GAP) -> DataFrame:
    """How often users go from one page to the next within ``gap``, and each next page's share of the moves from a page.

    Messages of one event id count once, the earliest. Each user's events are cut into stretches of time, so that a very
    active user does not end up in one task. Events soon after a stretch begins are also shown to the stretch before it,
    where they can only end a step.
    """
    order = ["event_timestamp", "partition", "offset"]
    own_id = F.when(F.col("event_id").isNull(), F.struct("partition", "offset"))
    first = F.row_number().over(Window.partitionBy("event_id", own_id).orderBy(*order))
    visits = (events.where("event_timestamp IS NOT NULL AND user_id IS NOT NULL").withColumn("_copy", first)
              .where("_copy = 1").select("user_id", "url", *order))

    gap_micros = interval_micros(gap)
    length = gap_micros * STRETCH_GAPS
    at = F.unix_micros("event_timestamp")
    stretch = F.floor(at / length)
    shown = F.when(at - stretch * length <= gap_micros, F.array(stretch, stretch - 1)).otherwise(F.array(stretch))
    placed = visits.select("*", at.alias("_at"), stretch.alias("_home"), F.explode(shown).alias("_stretch"))
    following = Window.partitionBy("user_id", "_stretch").orderBy(*order)
    steps = placed.select("user_id", "_home", "_stretch", F.col("url").alias("from_url"), "_at",
                          F.lead("url").over(following).alias("to_url"), F.lead("_at").over(following).alias("_next"))
    steps = steps.where((F.col("_home") == F.col("_stretch")) & (F.col("_next") - F.col("_at") <= gap_micros))
    moves = (steps.groupBy("from_url", "to_url", "user_id").agg(F.count(F.lit(1)).alias("moves"))
             .groupBy("from_url", "to_url").agg(F.sum("moves").alias("moves"), F.count(F.lit(1)).alias("users")))
    total = F.sum("moves").over(Window.partitionBy("from_url"))
    return moves.select("from_url", "to_url", "moves", "users", (F.col("moves") * 100 / total).alias("share_pct"))


def to_parquet_rows(events: DataFrame) -> DataFrame:
    """Valid events in their typed landing shape, with the UTC event date used for partitioning."""
    return events.select("partition", "offset", "event_id", "user_id", "url", "action", "session_id", "device",
                         "browser", "event_timestamp", utc_date("event_timestamp").alias("event_date"))


def encode_messages(df: DataFrame, key: str | None, value_columns: list[str]) -> DataFrame:
    """Rows as broker messages: ``key`` as UTF-8 bytes (null stays null) and a UTF-8 JSON object value.

    Null fields are written as JSON null; timestamps as ISO-8601 text with their UTC offset.
    """
    value = F.to_json(F.struct(*value_columns), {"ignoreNullFields": "false",
                                                 "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"})
    key_col = F.encode(F.col(key), "UTF-8") if key else F.lit(None).cast("binary")
    return df.select(key_col.alias("key"), F.encode(value, "UTF-8").alias("value"))
