"""Clickstream and log-stream queries over a folder of Parquet tables (reads ``stream_messages``).

The streaming queries run the real streaming job over the landed records (``availableNow``: process
everything present, then stop) into a fresh folder, and return what the job's sink holds. With the whole
table in one micro-batch nothing is late, so the result is the job's output for the table read as one
batch: only windows (or sessions) that closed under the 10-minute watermark.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import utc_date
from tidemark.session import scratch_folder, use_utc
from tidemark.sources.messages import record_table_stream
from tidemark.sources.tables import read_table
from tidemark.streaming import clickstream as cs
from tidemark.streaming import jobs, keyed_outputs
from tidemark.streaming import logs

RUN_ONCE = {"availableNow": True}
RECORDS_FILE = "stream_messages.parquet"
SLIDING_SIZE = "10 minutes"
SLIDING_SLIDE = "5 minutes"
TOP_URLS = 3
PEAK_WINDOWS = 10
QUANTILE_ACCURACY = 10000


def _records(spark: SparkSession, data_dir: str) -> Callable[[], DataFrame]:
    use_utc(spark)
    return lambda: record_table_stream(spark, f"{data_dir}/{RECORDS_FILE}")


def _batch_records(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "stream_messages")


def _run(spark: SparkSession, df: DataFrame, schema: str, purpose: str, fmt: str = "json",
         partition_by: list[str] | None = None) -> DataFrame:
    folder = scratch_folder(spark, purpose)
    query = jobs.start_append_json(df, f"{folder}/out", f"{folder}/checkpoint", RUN_ONCE, partition_by=partition_by,
                                   fmt=fmt)
    jobs.await_all([query])
    if fmt == "json":
        return jobs.read_json_sink(spark, f"{folder}/out", schema)
    return spark.read.schema(schema).format(fmt).load(f"{folder}/out")


def parse_clickstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clickstream records decoded into eight text fields and a typed event time."""
    return cs.parse_clickstream(_batch_records(spark, data_dir))


def clickstream_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the landing job; return its dead-letter output (unparseable messages and bad event times)."""
    folder = scratch_folder(spark, "clickstream-landing")
    job = jobs.start_clickstream_landing(_records(spark, data_dir), f"{folder}/out", f"{folder}/checkpoints", RUN_ONCE)
    jobs.await_all(job.queries)
    return jobs.read_json_sink(spark, job.dead_letters_path, jobs.DEAD_LETTER_DDL)


def promote_clickstream_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the landing job; return the typed events it wrote as Parquet partitioned by event date."""
    folder = scratch_folder(spark, "clickstream-landing")
    job = jobs.start_clickstream_landing(_records(spark, data_dir), f"{folder}/out", f"{folder}/checkpoints", RUN_ONCE)
    jobs.await_all(job.queries)
    return spark.read.schema(jobs.EVENT_ROW_DDL).parquet(job.events_path).select(
        "partition", "offset", "event_id", "user_id", "url", "action", "session_id", "device", "browser",
        "event_timestamp", "event_date")


def _window_counts(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    operator, key, count = jobs.CLICKSTREAM_COUNTS[kind]
    events = cs.valid_events(_records(spark, data_dir)())
    return _run(spark, operator(events), jobs.WINDOW_COUNT_DDL.format(key=key, count=count), f"{kind}-window-counts")


def url_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits per URL and closed 5-minute window."""
    return _window_counts(spark, data_dir, "url")


def device_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits per device and closed 5-minute window."""
    return _window_counts(spark, data_dir, "device")


def user_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actions per user and closed 5-minute window."""
    return _window_counts(spark, data_dir, "user_id")


def clickstream_windowed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the deployed three-query clickstream job; return its three outputs as one table."""
    folder = scratch_folder(spark, "clickstream-job")
    job = jobs.start_clickstream_counts(_records(spark, data_dir), f"{folder}/out", f"{folder}/checkpoints", RUN_ONCE)
    jobs.await_all(job.queries)
    parts = []
    for kind, (_, key, count) in jobs.CLICKSTREAM_COUNTS.items():
        counts = jobs.read_window_counts(spark, job.outputs[kind], key, count)
        parts.append(counts.select(F.lit(kind).alias("kind"), "window_start", "window_end",
                                   F.col(key).alias("key"), F.col(count).alias("hits")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def sliding_url_counts(spark: SparkSession, data_dir: str, size: str = SLIDING_SIZE,
                       slide: str = SLIDING_SLIDE) -> DataFrame:
    """Hits per URL in overlapping windows of ``size`` every ``slide``."""
    events = cs.valid_events(_records(spark, data_dir)())
    return _run(spark, cs.url_counts(events, size, slide), jobs.WINDOW_COUNT_DDL.format(key="url", count="url_hits"),
                "sliding-url-counts")


SESSION_DDL = ("user_id string, session_start timestamp, session_end timestamp, events bigint, "
               "duration_seconds double")


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed inactivity sessions per user."""
    folder = scratch_folder(spark, "user-sessions")
    query = jobs.start_user_sessions(_records(spark, data_dir), f"{folder}/out", f"{folder}/checkpoint", RUN_ONCE)
    jobs.await_all([query])
    return jobs.read_json_sink(spark, f"{folder}/out", SESSION_DDL)


def approx_distinct_users_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users per closed 5-minute window."""
    events = cs.valid_events(_records(spark, data_dir)())
    return _run(spark, cs.approx_distinct_users(events),
                "window_start timestamp, window_end timestamp, approx_users double", "approx-users")


def active_users_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active users and actions per user in each closed window (from the per-user counts)."""
    per_user = user_window_counts(spark, data_dir).where(F.col("user_id").isNotNull())
    agg = per_user.groupBy("window_start", "window_end").agg(
        F.count(F.lit(1)).alias("active_users"), F.sum("user_actions").cast("bigint").alias("user_actions"))
    return agg.withColumn("actions_per_user", F.col("user_actions") / F.col("active_users"))


def device_share_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each device's share of its window's hits."""
    counts = device_window_counts(spark, data_dir)
    total = F.sum("device_hits").over(Window.partitionBy("window_start"))
    return counts.select("window_start", "window_end", "device", "device_hits",
                         (F.col("device_hits") / total).alias("share"))


def top_urls_per_window(spark: SparkSession, data_dir: str, n: int = TOP_URLS) -> DataFrame:
    """The ``n`` most visited URLs of each closed window (ties by URL, nulls last)."""
    counts = url_window_counts(spark, data_dir)
    order = Window.partitionBy("window_start").orderBy(F.col("url_hits").desc(), F.col("url").asc_nulls_last())
    ranked = counts.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= n)
    return ranked.select("window_start", "window_end", "rank", "url", "url_hits")


def peak_traffic_windows(spark: SparkSession, data_dir: str, n: int = PEAK_WINDOWS) -> DataFrame:
    """The ``n`` closed windows with the most hits (ties to the earlier window)."""
    totals = url_window_counts(spark, data_dir).groupBy("window_start", "window_end").agg(
        F.sum("url_hits").cast("bigint").alias("total_hits"))
    order = [F.col("total_hits").desc(), F.col("window_start").asc()]
    top = totals.orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "window_start", "window_end", "total_hits")


def approx_session_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile session duration per session date."""
    sessions = user_sessions(spark, data_dir)
    q = F.percentile_approx("duration_seconds", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = sessions.groupBy(utc_date("session_start").alias("session_date")).agg(
        F.count(F.lit(1)).alias("sessions"), q.alias("_q"))
    return agg.select("session_date", "sessions", *[F.col("_q")[i].cast("double").alias(name)
                                                     for i, name in enumerate(["p50", "p90", "p99"])])


def encode_window_counts_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the URL window counts out as keyed UTF-8 JSON messages (landed in broker key/value shape)."""
    events = cs.valid_events(_records(spark, data_dir)())
    messages = cs.encode_messages(cs.url_counts(events), "url", ["window_start", "window_end", "url", "url_hits"])
    return _run(spark, messages, "key binary, value binary", "url-count-messages", fmt="parquet")


def parse_app_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log records holding a UTF-8 JSON object, decoded."""
    return logs.parse_app_logs(_batch_records(spark, data_dir))


def log_level_running_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the log monitor over the whole topic; return its latest complete counts."""
    folder = scratch_folder(spark, "log-monitor")
    query = jobs.start_log_monitor(_records(spark, data_dir), f"{folder}/counts", f"{folder}/checkpoint", RUN_ONCE)
    jobs.await_all([query])
    return spark.read.schema("info bigint, warn bigint, error bigint").parquet(f"{folder}/counts")


def keep_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the profile job over the whole topic; return the stored profiles, one row per user."""
    folder = scratch_folder(spark, "user-profiles")
    query = keyed_outputs.start_user_profiles(_records(spark, data_dir), f"{folder}/profiles", f"{folder}/checkpoint", RUN_ONCE)
    jobs.await_all([query])
    return keyed_outputs.read_user_profiles(spark, f"{folder}/profiles")


def route_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the routing job over the whole topic; return the events that came after their window had closed."""
    folder = scratch_folder(spark, "routed-events")
    query = keyed_outputs.start_event_routing(_records(spark, data_dir), f"{folder}/out", f"{folder}/checkpoint", RUN_ONCE)
    jobs.await_all([query])
    return keyed_outputs.read_routed(spark, f"{folder}/out", keyed_outputs.LATE).select(
        "partition", "offset", "event_id", "user_id", "url", "device", "event_timestamp", "window_start", "watermark")


def page_transitions(spark: SparkSession, data_dir: str, gap: str = cs.SESSION_GAP) -> DataFrame:
    """How often users go from one page to the next within ``gap``."""
    return cs.page_transitions(cs.valid_events(_batch_records(spark, data_dir)), gap)
