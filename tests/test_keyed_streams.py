"""Stored user profiles, routed late events and page transitions. All messages are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from tidemark import schemas
from tidemark.sources.messages import record_stream
from tidemark.streaming import clickstream as cs
from tidemark.streaming import jobs, keyed_outputs

DAY = dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc)
ONCE = {"availableNow": True}


def message(offset: int, event_minute: float | None, broker_minute: float = 0, text: str | None = None, **fields):
    """A broker record whose event happened ``event_minute`` minutes after noon."""
    if event_minute is not None:
        fields["timestamp"] = (DAY + dt.timedelta(hours=12, minutes=event_minute)).replace(tzinfo=None).isoformat()
    value = text if text is not None else json.dumps(fields)
    return ("clickstream", 0, offset, DAY + dt.timedelta(hours=12, minutes=broker_minute), None, value.encode())


def land(spark, folder, *messages):
    spark.createDataFrame(messages, schemas.STREAM_MESSAGES).coalesce(1).write.mode("append").parquet(folder)


def profiles(spark, folder):
    query = keyed_outputs.start_user_profiles(lambda: record_stream(spark, f"{folder}/in", max_files_per_trigger=1),
                                              f"{folder}/out", f"{folder}/checkpoint", ONCE)
    jobs.await_all([query])
    rows = keyed_outputs.read_user_profiles(spark, f"{folder}/out").collect()
    assert len(rows) == len({r.user_id for r in rows})
    return {r.user_id: (r.first_seen.minute, r.last_seen.minute, r.events, r.active_days, r.last_url) for r in rows}


@pytest.mark.parametrize("snapshot_every", [1, 2, 60])
def test_profiles_stay_current_over_restarts(spark, scratch, monkeypatch, snapshot_every):
    monkeypatch.setattr(keyed_outputs, "SNAPSHOT_EVERY", snapshot_every)
    land(spark, f"{scratch}/in", message(1, 10, user_id="a", url="/x"), message(2, 20, user_id="b", url="/x"),
         message(3, 5, url="/nobody"), message(4, None, text="{broken"))
    assert profiles(spark, scratch) == {"a": (10, 10, 1, 1, "/x"), "b": (20, 20, 1, 1, "/x")}
    land(spark, f"{scratch}/in", message(5, -1435, user_id="a", url="/a day late"), message(6, 10, user_id="a", url="/same time"))
    assert profiles(spark, scratch) == {"a": (5, 10, 3, 2, "/same time"), "b": (20, 20, 1, 1, "/x")}
    land(spark, f"{scratch}/in", message(7, 30, user_id="A"))
    expected = {"a": (5, 10, 3, 2, "/same time"), "b": (20, 20, 1, 1, "/x"), "A": (30, 30, 1, 1, None)}
    assert profiles(spark, scratch) == expected
    assert profiles(spark, scratch) == expected  # nothing new arrived


def test_each_message_is_on_time_late_or_dead(spark, scratch):
    def run():
        query = keyed_outputs.start_event_routing(lambda: record_stream(spark, f"{scratch}/in"), f"{scratch}/out",
                                                  f"{scratch}/checkpoint", ONCE)
        jobs.await_all([query])
        return {route: sorted(r.offset for r in keyed_outputs.read_routed(spark, f"{scratch}/out", route).collect())
                for route in (keyed_outputs.ON_TIME, keyed_outputs.LATE, keyed_outputs.DEAD_LETTER)}

    # The newest event of minute 0 is at 20, so windows that end by 10 are closed from minute 1 on.
    land(spark, f"{scratch}/in", message(1, 20, 0), message(2, 0, 0.9), message(3, 4, 1), message(4, 5, 1), message(5, 10, 1),
         message(6, 40, 1), message(7, None, 1, text="[]"), message(8, None, 1, timestamp="never"))
    assert run() == {"on_time": [1, 2, 5, 6], "late": [3, 4], "dead_letter": [7, 8]}
    land(spark, f"{scratch}/in", message(9, 24, 2), message(10, 25, 2), message(11, 30, 2))
    assert run() == {"on_time": [1, 2, 5, 6, 11], "late": [3, 4, 9, 10], "dead_letter": [7, 8]}
    late = {r.offset: r for r in keyed_outputs.read_routed(spark, f"{scratch}/out", "late").collect()}
    assert (late[3].window_start.minute, late[3].watermark.minute, late[9].watermark.minute) == (0, 10, 30)


def test_steps_between_pages(spark):
    visits = [("a", 0, "/1"), ("a", 30, "/2"), ("a", 60.01, "/1"), ("a", 61, "/1"), ("b", 0, "/1"), ("b", 1, "/2"),
              ("b", 2, None), ("b", 2, "/1"), (None, 3, "/1")]
    rows = [message(i, minute, user_id=user, url=url, event_id=f"e{i}") for i, (user, minute, url) in enumerate(visits)]
    rows += [message(20, 90, user_id="b", url="/9", event_id="e5"), message(21, 500, user_id="a", url="/1")]
    table = spark.createDataFrame(rows, schemas.STREAM_MESSAGES)
    moves = {tuple(r)[:2]: tuple(r)[2:] for r in cs.page_transitions(cs.valid_events(table)).collect()}
    assert moves == {("/1", "/2"): (2, 2, pytest.approx(200 / 3)), ("/1", "/1"): (1, 1, pytest.approx(100 / 3)),
                     ("/2", None): (1, 1, 100.0), (None, "/1"): (1, 1, 100.0)}


def test_steps_do_not_depend_on_where_stretches_begin(spark, monkeypatch):
    rows = [message(i, 7 * i, user_id="a", url=f"/{i % 3}") for i in range(200)]
    table = cs.valid_events(spark.createDataFrame(rows, schemas.STREAM_MESSAGES))
    whole = sorted(map(tuple, cs.page_transitions(table, "7 minutes").collect()))
    assert sum(row[2] for row in whole) == 199
    monkeypatch.setattr(cs, "STRETCH_GAPS", 2)
    assert sorted(map(tuple, cs.page_transitions(table, "7 minutes").collect())) == whole
    assert cs.page_transitions(table, "6 minutes").count() == 0


@pytest.mark.parametrize("text,url", [
    ('{"url":1.50}', "1.50"), ('{"url":1e3}', "1e3"), ('{"url":[0.10,"1.0",{"a":-2.0}]}', '[0.10,"1.0",{"a":-2.0}]'),
    ('{"url":"1.50"}', "1.50"), (' {"url":true}\n', "true"), ('{"url":"say \\"5\\": 5.0"}', 'say "5": 5.0'), ("{}", None)])
def test_values_print_as_written(spark, text, url):
    rows = cs.parse_clickstream(spark.createDataFrame([message(1, None, text=text)], schemas.STREAM_MESSAGES)).collect()
    assert [r.url for r in rows] == [url]


@pytest.mark.parametrize("text", ['{"url":1} x', '{"url":1}{"url":2}', "{'url':1}", '{"url":1}]', "[{}]", "null", "5", "",
                                  '{"url":01}', '{"url":NaN}', '{"url":1', "{1:2}"])
def test_anything_but_one_object_is_malformed(spark, text):
    table = spark.createDataFrame([message(1, None, text=text)], schemas.STREAM_MESSAGES)
    assert [r.reason for r in cs.dead_letters(table).collect()] == ["malformed"]
    assert cs.parse_clickstream(table).count() == 0
