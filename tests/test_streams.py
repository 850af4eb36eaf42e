"""Clickstream and log queries: expected-result SQL, brute-force checks, and streams run in several batches."""

from __future__ import annotations

import datetime as dt
import json
import math
import os

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, duckdb_rows
from tidemark.queries import streams as q
from tidemark.queries import streams_sql as sql
from tidemark.sources.messages import record_stream
from tidemark.streaming import clickstream as cs
from tidemark.streaming import jobs
from tidemark.streaming import logs

CASES = [
    ("parse_clickstream", sql.PARSE_CLICKSTREAM_SQL),
    ("url_window_counts", sql.URL_WINDOW_COUNTS_SQL),
    ("device_window_counts", sql.DEVICE_WINDOW_COUNTS_SQL),
    ("user_window_counts", sql.USER_WINDOW_COUNTS_SQL),
    ("clickstream_windowed_counts", sql.CLICKSTREAM_WINDOWED_COUNTS_SQL),
    ("promote_clickstream_to_parquet", sql.PROMOTE_CLICKSTREAM_TO_PARQUET_SQL),
    ("sliding_url_counts", sql.SLIDING_URL_COUNTS_SQL),
    ("active_users_per_window", sql.ACTIVE_USERS_PER_WINDOW_SQL),
    ("device_share_per_window", sql.DEVICE_SHARE_PER_WINDOW_SQL),
    ("top_urls_per_window", sql.TOP_URLS_PER_WINDOW_SQL),
    ("peak_traffic_windows", sql.PEAK_TRAFFIC_WINDOWS_SQL),
    ("user_sessions", sql.USER_SESSIONS_SQL),
    ("parse_app_logs", sql.PARSE_APP_LOGS_SQL),
    ("log_level_running_counts", sql.LOG_LEVEL_RUNNING_COUNTS_SQL),
]


@pytest.mark.parametrize("name,expected", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql(spark, sf001, name, expected):
    assert_same_rows(getattr(q, name)(spark, sf001), sf001, expected)


@pytest.mark.parametrize("name,expected", [c for c in CASES if c[0] in {
    "parse_clickstream", "url_window_counts", "user_sessions", "parse_app_logs", "log_level_running_counts"}],
    ids=["parse_clickstream", "url_window_counts", "user_sessions", "parse_app_logs", "log_level_running_counts"])
def test_matches_expected_sql_on_odd_rows(spark, odd_dir, name, expected):
    assert_same_rows(getattr(q, name)(spark, odd_dir), odd_dir, expected)


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def test_dead_letters_against_python_decoding(spark, tables):
    got = {(r.partition, r.offset): (r.reason, r.raw) for r in q.clickstream_dead_letters(spark, tables).collect()}
    records = q._batch_records(spark, tables).where("topic = 'clickstream'").collect()
    valid = {(r.partition, r.offset) for r in q.parse_clickstream(spark, tables)
             .where("event_timestamp IS NOT NULL").collect()}
    expected = {}
    for r in records:
        key = (r.partition, r.offset)
        raw = None if r.value is None else bytes(r.value).decode("utf-8", "replace")
        try:
            obj = json.loads(bytes(r.value).decode("utf-8"))
            is_object = isinstance(obj, dict)
        except (TypeError, ValueError, AttributeError):
            is_object = False
        if not is_object:
            expected[key] = ("malformed", raw)
        elif key not in valid:
            expected[key] = ("bad_timestamp", raw)
    assert got == expected
    assert len(valid) + len(got) == len(records)


def test_approx_distinct_users_within_bound(spark, tables):
    approx = {r.window_start: r.approx_users for r in q.approx_distinct_users_per_window(spark, tables).collect()}
    exact_cols, exact_rows = duckdb_rows(tables, f"""WITH {sql.EVENTS_CTES}
        SELECT time_bucket(INTERVAL 5 MINUTE, event_timestamp) AS w, count(DISTINCT user_id)
        FROM valid, horizon GROUP BY w, closed_by HAVING w + INTERVAL 5 MINUTE <= closed_by""")
    exact = {w: n for w, n in exact_rows}
    assert set(approx) == set(exact)
    for w, n in exact.items():
        assert abs(approx[w] - n) <= 0.05 * n, (w, approx[w], n)


def test_session_quantiles_within_bound(spark, sf001):
    got = {r.session_date: r for r in q.approx_session_duration_quantiles(spark, sf001).collect()}
    sessions = q.user_sessions(spark, sf001).collect()
    by_day: dict = {}
    for s in sessions:
        by_day.setdefault(s.session_start.date(), []).append(s.duration_seconds)
    assert set(got) == set(by_day)
    for day, values in by_day.items():
        values.sort()
        row = got[day]
        assert row.sessions == len(values)
        for p, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            def rank_value(pp):
                return values[min(max(math.ceil(pp * len(values)) - 1, 0), len(values) - 1)]
            lo, hi, exact = rank_value(max(p - 0.01, 0)), rank_value(min(p + 0.01, 1)), rank_value(p)
            assert lo <= value <= hi or abs(value - exact) <= 0.05 * abs(exact)


def test_encoded_messages_round_trip(spark, tables):
    messages = q.encode_window_counts_messages(spark, tables).collect()
    counts = {(r.window_start, r.url): r.url_hits for r in q.url_window_counts(spark, tables).collect()}
    decoded = {}
    for m in messages:
        value = json.loads(bytes(m.value).decode("utf-8"))
        assert set(value) == {"window_start", "window_end", "url", "url_hits"}
        start = dt.datetime.fromisoformat(value["window_start"]).astimezone(dt.timezone.utc).replace(tzinfo=None)
        assert (None if m.key is None else bytes(m.key).decode("utf-8")) == value["url"]
        decoded[(start, value["url"])] = value["url_hits"]
    assert len(messages) == len(counts)
    assert decoded == counts


def _event(minute: int, url: str = "/home", user: str = "user_1") -> bytes:
    # Made-up click event for the test.
    ts = dt.datetime(2026, 12, 1, 0, minute).isoformat()
    return json.dumps({"event_id": f"e{minute}", "user_id": user, "url": url, "action": "view", "timestamp": ts,
                       "session_id": "s", "device": "mobile", "browser": "safari"}).encode("utf-8")


def _land(spark, folder: str, name: str, values: list[bytes | None], topic: str = "clickstream", start: int = 0):
    rows = [(topic, 0, start + i, dt.datetime(2026, 12, 1), None, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, timestamp timestamp, key binary, "
                                     "value binary")
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def test_late_rows_and_restart_follow_the_watermark(spark, scratch):
    source = os.path.join(scratch, "records")
    os.makedirs(source)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")

    def run():
        events = cs.valid_events(record_stream(spark, source + "/*", "*.parquet"))
        query = jobs.start_append_json(cs.url_counts(events), out, ckpt, {"availableNow": True})
        jobs.await_all([query])
        return {(r.window_start.minute, r.url_hits) for r in
                jobs.read_window_counts(spark, out, "url", "url_hits").collect()}

    _land(spark, source, "batch1", [_event(1), _event(2), _event(6), _event(15)])
    assert run() == {(0, 2)}
    # after a restart: rows for the closed window [0,5) are dropped, later windows close as time moves on
    _land(spark, source, "batch2", [_event(3), _event(4), _event(7), _event(30)], start=4)
    assert run() == {(0, 2), (5, 2), (15, 1)}


def test_bad_messages_do_not_stop_the_stream(spark, scratch):
    source = os.path.join(scratch, "records")
    os.makedirs(source)
    # Made-up corrupted messages for the test: truncated JSON, a bad time, a null URL, invalid UTF-8.
    values = [b'{"event_id": "x", "url": "/a"', _event(1).replace(b"2026-12-01T00:01:00", b"not-a-time"),
              _event(2, url=None), b"\xff\xfe", None, _event(40)]
    _land(spark, source, "batch1", values)
    records = spark.read.parquet(source + "/*")
    valid = cs.valid_events(records).collect()
    assert sorted(((r.url, r.event_timestamp.minute) for r in valid), key=lambda t: t[1]) == [(None, 2), ("/home", 40)]
    reasons = sorted(r.reason for r in cs.dead_letters(records).collect())
    assert reasons == ["bad_timestamp", "malformed", "malformed", "malformed"]
    counts = cs.url_counts(cs.valid_events(records)).collect()
    assert {(r.url, r.url_hits) for r in counts} == {(None, 1), ("/home", 1)}


def test_log_levels_are_case_sensitive_and_counts_survive_restart(spark, scratch):
    source = os.path.join(scratch, "records")
    os.makedirs(source)

    def log(level):
        # Made-up log message for the test.
        return json.dumps({"timestamp": "00:00:01", "level": level, "message": "m"}).encode()

    _land(spark, source, "batch1", [log("INFO"), log("INFO"), log("info"), log("DEBUG"), b'{"level": "INFO"'],
          topic="app-logs")
    out, ckpt = os.path.join(scratch, "counts"), os.path.join(scratch, "ckpt")

    def run():
        query = jobs.start_log_monitor(lambda: record_stream(spark, source + "/*", "*.parquet"), out, ckpt,
                                       {"availableNow": True})
        jobs.await_all([query])
        return spark.read.parquet(out).first().asDict()

    assert run() == {"info": 2, "warn": 0, "error": 0}
    _land(spark, source, "batch2", [log("WARN"), log("ERROR"), b"\xff plain text"], topic="app-logs", start=5)
    assert run() == {"info": 2, "warn": 1, "error": 1}
    assert logs.level_counts(logs.parse_app_logs(spark.read.parquet(source + "/*"))).first().asDict() == \
        {"info": 2, "warn": 1, "error": 1}


def test_landing_job_lands_each_record_once_across_restarts(spark, scratch):
    source = os.path.join(scratch, "records")
    os.makedirs(source)
    out, ckpt = os.path.join(scratch, "landed"), os.path.join(scratch, "ckpt")

    def run():
        job = jobs.start_clickstream_landing(lambda: record_stream(spark, source + "/*", "*.parquet"), out, ckpt,
                                             {"availableNow": True})
        jobs.await_all(job.queries)
        return spark.read.parquet(job.events_path)

    _land(spark, source, "batch1", [_event(1), _event(2), b"broken"])
    assert run().count() == 2
    _land(spark, source, "batch2", [_event(3)], start=3)
    landed = run()
    assert landed.count() == 3
    assert landed.select("partition", "offset").distinct().count() == 3
    assert landed.where(F.col("event_date") == F.lit(dt.date(2026, 12, 1))).count() == 3


def test_events_without_user_still_move_the_session_watermark(spark, scratch):
    source = os.path.join(scratch, "records")
    os.makedirs(source)
    _land(spark, source, "batch1", [_event(0), _event(5), _event(59, user=None)])
    out, ckpt = os.path.join(scratch, "sessions"), os.path.join(scratch, "ckpt")
    events = cs.valid_events(record_stream(spark, source + "/*", "*.parquet"))
    jobs.await_all([jobs.start_append_json(cs.user_sessions(events), out, ckpt, {"availableNow": True})])
    rows = jobs.read_json_sink(spark, out, "user_id string, session_start timestamp, session_end timestamp, "
                                          "events bigint, duration_seconds double").collect()
    # the session of user_1 ends at minute 35, which is before 59 - 10 minutes, so it is closed
    assert [(r.user_id, r.events, r.duration_seconds) for r in rows] == [("user_1", 2, 300.0)]


def test_a_failing_query_ends_the_whole_job(spark, scratch):
    source = os.path.join(scratch, "records")
    os.makedirs(source)
    _land(spark, source, "batch1", [_event(1), _event(2)])
    healthy = jobs.start_append_json(cs.url_counts(cs.valid_events(record_stream(spark, source + "/*", "*.parquet"))),
                                     os.path.join(scratch, "out"), os.path.join(scratch, "ckpt1"),
                                     {"processingTime": "1 second"})

    def fail(batch, batch_id):
        raise ValueError("sink unavailable")

    failing = (cs.valid_events(record_stream(spark, source + "/*", "*.parquet")).writeStream
               .option("checkpointLocation", os.path.join(scratch, "ckpt2")).foreachBatch(fail).start())
    with pytest.raises(Exception):
        jobs.await_any_failure([healthy, failing])
    assert not healthy.isActive and not failing.isActive


def test_clickstream_job_runs_on_the_rocksdb_state_store(spark, scratch):
    source = os.path.join(scratch, "records")
    os.makedirs(source)
    _land(spark, source, "batch1", [_event(1), _event(2, url="/cart"), _event(3), _event(30)])
    job = jobs.start_clickstream_counts(lambda: record_stream(spark, source + "/*", "*.parquet"),
                                        os.path.join(scratch, "out"), os.path.join(scratch, "ckpt"),
                                        {"availableNow": True}, settings=cs.ROCKSDB_STATE_STORE)
    jobs.await_all(job.queries)
    url_rows = jobs.read_window_counts(spark, job.outputs["url"], "url", "url_hits").collect()
    urls = {(r.url, r.url_hits) for r in url_rows}
    assert urls == {("/home", 2), ("/cart", 1)}
    users = jobs.read_window_counts(spark, job.outputs["user_id"], "user_id", "user_actions").collect()
    assert [(r.user_id, r.user_actions) for r in users] == [("user_1", 3)]
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) != \
        cs.ROCKSDB_STATE_STORE["spark.sql.streaming.stateStore.providerClass"]
