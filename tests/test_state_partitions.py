"""State partitions of streaming jobs follow the caller's settings."""

import json

import pytest

from tidemark.queries.streams import RUN_ONCE
from tidemark.sources.messages import record_table_stream
from tidemark.streaming import clickstream, jobs


@pytest.mark.parametrize(("settings", "expected"), [({"spark.sql.shuffle.partitions": "12"}, "12"), (None, "8")])
def test_state_partitions(spark, sf001, scratch, settings, expected):
    events = clickstream.valid_events(record_table_stream(spark, f"{sf001}/stream_messages.parquet"))
    counts = clickstream.url_counts(events)
    jobs.await_all([jobs.start_append_json(counts, f"{scratch}/out", f"{scratch}/checkpoint", RUN_ONCE, settings=settings)])
    with open(f"{scratch}/checkpoint/offsets/0") as log:
        kept = json.loads(log.read().splitlines()[1])["conf"]
    assert kept["spark.sql.shuffle.partitions"] == expected
