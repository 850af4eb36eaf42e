"""The plans a large cluster runs: no broadcast joins, adaptive skew splitting on small partitions.

At test sizes Spark broadcasts every lookup; with broadcasting switched off the same queries run as
shuffle joins, as they would when the lookups outgrow the broadcast threshold, and skew splitting kicks
in on tiny partitions. Results must not change.
"""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from tidemark.queries import marketing, marketing_sql, warehouse, warehouse_sql

SCALE_OUT = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}

CASES = [
    (marketing, "daily_traffic_report", marketing_sql.DAILY_TRAFFIC_REPORT_SQL),
    (marketing, "window_conversions", marketing_sql.WINDOW_CONVERSIONS_SQL),
    (warehouse, "star_join_orders", warehouse_sql.STAR_JOIN_ORDERS_SQL),
    (warehouse, "sales_by_loyalty_tier", warehouse_sql.SALES_BY_LOYALTY_TIER_SQL),
    (warehouse, "fact_orphan_keys", warehouse_sql.FACT_ORPHAN_KEYS_SQL),
]


@pytest.fixture()
def scale_out(spark):
    previous = {k: spark.conf.get(k, None) for k in SCALE_OUT}
    for k, v in SCALE_OUT.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in previous.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


@pytest.mark.parametrize("module,name,expected", CASES, ids=[c[1] for c in CASES])
def test_shuffle_join_plans_give_the_same_rows(scale_out, sf001, module, name, expected):
    df = getattr(module, name)(scale_out, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
    assert_same_rows(df, sf001, expected)
