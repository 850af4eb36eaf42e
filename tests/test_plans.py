"""Physical-plan checks: filters reach the scan, no Python evaluation, no cartesian product, and the
de-duplication limits rows before its shuffle."""

from __future__ import annotations

import pytest

from tidemark.queries import marketing, marts, streams, warehouse


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


LAZY_QUERIES = [
    (marketing, "daily_traffic_report"), (marketing, "conversion_metrics"), (marketing, "geographic_performance"),
    (marketing, "kpi_threshold_breaches"), (marketing, "period_over_period_change"), (marketing, "lookup_key_audit"),
    (warehouse, "star_join_orders"), (warehouse, "customer_spend"), (warehouse, "top_customers"),
    (warehouse, "product_performance"), (warehouse, "orders_overview"), (warehouse, "sales_by_store_type"),
    (warehouse, "regional_year_over_year"), (warehouse, "sales_by_loyalty_tier"), (warehouse, "sales_by_age_group"),
    (warehouse, "geographic_drilldown"), (warehouse, "fact_orphan_keys"), (warehouse, "constraint_violations"),
    (warehouse, "landing_quarantine"), (marts, "mart_dim_customers"), (streams, "parse_clickstream"),
    (streams, "parse_app_logs"),
]


@pytest.mark.parametrize("module,name", LAZY_QUERIES, ids=[n for _, n in LAZY_QUERIES])
def test_no_python_evaluation_or_cartesian_product(spark, sf001, module, name):
    plan = physical_plan(getattr(module, name)(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                 "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, f"{name} plans {node}"


def test_report_window_filter_reaches_the_scan(spark, sf001):
    # plan strings cut scan details at 100 characters unless told otherwise
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    plan = physical_plan(marketing.window_clicks(spark, sf001))
    assert "GreaterThanOrEqual(created_datetime" in plan and "LessThan(created_datetime" in plan


def test_report_reads_only_needed_columns(spark, sf001):
    plan = physical_plan(marketing.daily_traffic_report(spark, sf001))
    assert "ReadSchema: struct<body:string>" in plan
    assert "fetched_at" not in plan


def test_latest_version_limits_before_the_shuffle(spark, sf001):
    plan = physical_plan(marketing.latest_conversions(spark, sf001))
    assert plan.count("WindowGroupLimit") >= 2, plan


def test_warehouse_measures_aggregate_before_joining(spark, sf001):
    plan = physical_plan(warehouse.sales_by_category(spark, sf001))
    # the per-product partial aggregate runs below the join to the product dimension
    join_at = plan.find("Join")
    assert join_at > 0 and "HashAggregate" in plan[join_at:]


@pytest.mark.parametrize("module,name", LAZY_QUERIES, ids=[n for _, n in LAZY_QUERIES])
def test_single_partition_only_above_aggregates(spark, sf001, module, name):
    # a one-task step is fine over aggregated rows or a top-k, never over raw fact rows
    lines = physical_plan(getattr(module, name)(spark, sf001)).splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            child = lines[i + 1] if i + 1 < len(lines) else ""
            assert any(node in child for node in ("HashAggregate", "TakeOrderedAndProject", "Limit")), (name, child)


def test_clicks_are_counted_before_they_are_described(spark, sf001):
    plan = physical_plan(marketing.click_metrics(spark, sf001))
    # Plans print from the result down to the scans.
    assert plan.index("Join") < plan.index("partial_count(1)")
