"""Long-running streaming jobs: the clickstream counts, the bronze-to-silver landing and the log monitor.

Each job is a set of streaming queries, each with its own checkpoint folder, so a restart resumes from
the last committed offsets without recounting or losing rows. ``trigger`` is passed straight to
``DataStreamWriter.trigger``: ``{"processingTime": "1 minute"}`` for the deployed jobs,
``{"availableNow": True}`` to process what is there and stop.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidemark.session import use_utc
from tidemark.streaming import clickstream as cs
from tidemark.streaming import logs

DEPLOYED_TRIGGER = {"processingTime": "1 minute"}

# The three counts of the clickstream job: name -> (count operator, grouping column, count column).
CLICKSTREAM_COUNTS = {
    "url": (cs.url_counts, "url", "url_hits"),
    "device": (cs.device_counts, "device", "device_hits"),
    "user_id": (cs.user_counts, "user_id", "user_actions"),
}
WINDOW_COUNT_DDL = "window_start timestamp, window_end timestamp, {key} string, {count} bigint"
# JSON sinks keep full microsecond timestamps with their UTC offset (the default stops at milliseconds).
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def state_partitions_default(spark: SparkSession) -> int:
    """The session's shuffle partitions, which do not depend on how many executors have registered so far."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


# Session-window events of one key are merged into sessions inside each partition before the shuffle,
# so a very active user reaches the state store as a few partial sessions instead of all raw events.
LOCAL_SESSION_MERGE = {"spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"}


@contextmanager
def _start_settings(spark: SparkSession, partitions: int | None, extra: dict | None = None):
    # A query takes its settings when it starts, and its checkpoint keeps the state partition count
    # from then on, so the settings only have to hold while the query is being started.
    settings = dict(extra or {})
    if partitions is not None:
        settings.setdefault("spark.sql.shuffle.partitions", str(partitions))
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def start_append_json(df: DataFrame, path: str, checkpoint: str, trigger: dict, name: str | None = None,
                      partition_by: list[str] | None = None, fmt: str = "json",
                      state_partitions: int | None = None, settings: dict | None = None) -> StreamingQuery:
    """Append a stream to a file sink (exactly once through the sink's own commit log).

    ``state_partitions`` sets how many partitions the query's stateful operators use; it is fixed by the
    checkpoint at the first start (default: the session's shuffle partitions). ``settings`` may set them too, and win.
    """
    spark = df.sparkSession
    writer = (df.writeStream.format(fmt).outputMode("append").option("checkpointLocation", checkpoint)
              .trigger(**trigger))
    if fmt == "json":
        writer = writer.option("timestampFormat", JSON_TIMESTAMP_FORMAT).option("ignoreNullFields", "false")
    if name:
        writer = writer.queryName(name)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with _start_settings(spark, state_partitions or state_partitions_default(spark), settings):
        return writer.start(path)


def start_batches(df: DataFrame, store: Callable[[DataFrame, int], None], checkpoint: str, trigger: dict,
                  mode: str, settings: dict | None = None) -> StreamingQuery:
    """Hand every micro-batch and its number to ``store``, which must leave the same result when a batch is repeated."""
    writer = (df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(store)
              .trigger(**trigger))
    with _start_settings(df.sparkSession, state_partitions_default(df.sparkSession), settings):
        return writer.start()


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for every query to stop; if any failed, stop the rest and raise its error."""
    failure = None
    for q in queries:
        try:
            q.awaitTermination()
        except Exception as err:
            failure = failure or err
            for other in queries:
                if other.isActive:
                    other.stop()
    if failure:
        raise failure
    for q in queries:
        if q.exception():
            raise q.exception()


def await_any_failure(queries: list[StreamingQuery], poll_seconds: float = 5.0) -> None:
    """Block while the job runs; when any of its queries ends (for instance by failing), stop the others
    and re-raise the failure.

    Only this job's queries are watched: the session-wide wait would also return for queries that ended
    earlier and belong to something else.
    """
    failure = None
    try:
        while failure is None and all(q.isActive for q in queries):
            for q in queries:
                try:
                    if q.awaitTermination(poll_seconds):
                        break
                except Exception as err:
                    failure = err
                    break
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
    if failure:
        raise failure
    for q in queries:
        if q.exception():
            raise q.exception()


@dataclass
class ClickstreamJob:
    queries: list[StreamingQuery]
    outputs: dict[str, str]


def start_clickstream_counts(records: Callable[[], DataFrame], out: str, checkpoints: str,
                             trigger: dict = DEPLOYED_TRIGGER, settings: dict | None = None) -> ClickstreamJob:
    """Start the three watermarked 5-minute counts (by URL, device and user), each as its own query.

    ``records`` builds a fresh source of broker records per query, as each query reads the topic itself.
    ``settings`` are session settings the queries start with, for instance
    :data:`tidemark.streaming.clickstream.ROCKSDB_STATE_STORE` for large keyed state.
    """
    spark = records().sparkSession
    use_utc(spark)
    # The three run at the same time, so each takes its part of the session's partitions.
    partitions = -(-state_partitions_default(spark) // len(CLICKSTREAM_COUNTS))
    queries, outputs = [], {}
    for kind, (operator, _, _) in CLICKSTREAM_COUNTS.items():
        counts = operator(cs.valid_events(records()))
        path = f"{out}/{kind}_counts"
        queries.append(start_append_json(counts, path, f"{checkpoints}/{kind}_counts", trigger, None,
                                         state_partitions=partitions, settings=settings))
        outputs[kind] = path
    return ClickstreamJob(queries, outputs)


def read_json_sink(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rows of a JSON file sink written by these jobs."""
    return spark.read.schema(schema).option("timestampFormat", JSON_TIMESTAMP_FORMAT).json(path)


def read_window_counts(spark: SparkSession, path: str, key: str, count: str) -> DataFrame:
    return read_json_sink(spark, path, WINDOW_COUNT_DDL.format(key=key, count=count))


@dataclass
class LandingJob:
    queries: list[StreamingQuery]
    events_path: str
    dead_letters_path: str


EVENT_ROW_DDL = ("partition int, offset bigint, event_id string, user_id string, url string, action string, "
                 "session_id string, device string, browser string, event_timestamp timestamp, event_date date")
DEAD_LETTER_DDL = "partition int, offset bigint, reason string, raw string"


def start_clickstream_landing(records: Callable[[], DataFrame], out: str, checkpoints: str,
                              trigger: dict = DEPLOYED_TRIGGER) -> LandingJob:
    """Land valid events as Parquet partitioned by event date, and failing records as dead letters."""
    use_utc(records().sparkSession)
    events = cs.to_parquet_rows(cs.valid_events(records()))
    bad = cs.dead_letters(records())
    events_path, dead_path = f"{out}/events", f"{out}/dead_letters"
    q1 = start_append_json(events, events_path, f"{checkpoints}/events", trigger, partition_by=["event_date"],
                           fmt="parquet")
    q2 = start_append_json(bad, dead_path, f"{checkpoints}/dead_letters", trigger)
    return LandingJob([q1, q2], events_path, dead_path)


def start_log_monitor(records: Callable[[], DataFrame], out: str, checkpoint: str,
                      trigger: dict = DEPLOYED_TRIGGER) -> StreamingQuery:
    """Running INFO/WARN/ERROR counts, re-emitted complete on every update into ``out`` (replaced each batch)."""
    use_utc(records().sparkSession)
    counts = logs.level_counts(logs.parse_app_logs(records()))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    return start_batches(counts, publish, checkpoint, trigger, "complete")


def start_user_sessions(records: Callable[[], DataFrame], out: str, checkpoint: str,
                        trigger: dict = DEPLOYED_TRIGGER, gap: str = cs.SESSION_GAP,
                        settings: dict | None = None) -> StreamingQuery:
    """Closed inactivity sessions per user, appended as JSON, with sessions pre-merged before the shuffle."""
    use_utc(records().sparkSession)
    sessions = cs.user_sessions(cs.valid_events(records()), gap)
    return start_append_json(sessions, out, checkpoint, trigger, settings={**LOCAL_SESSION_MERGE, **(settings or {})})


def start_kafka_sink(messages: DataFrame, bootstrap_servers: str, topic: str, checkpoint: str,
                     trigger: dict = DEPLOYED_TRIGGER) -> StreamingQuery:
    """Publish ``key``/``value`` messages to a Kafka topic (needs the Kafka connector on the classpath)."""
    return (messages.writeStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
            .option("topic", topic).option("checkpointLocation", checkpoint).outputMode("append")
            .trigger(**trigger).start())
