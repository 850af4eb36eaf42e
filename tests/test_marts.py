"""Sales-mart queries against expected-result SQL, plus rerun and view behaviour of the build."""

from __future__ import annotations

import datetime as dt

import pytest

from compare import assert_same_rows
from tidemark.operators import marts
from tidemark.plans.sales_marts import build_sales_marts
from tidemark.queries import marts as q

CASES = [
    ("stage_sales", q.STAGE_SALES_SQL),
    ("mart_dim_customers", q.MART_DIM_CUSTOMERS_SQL),
    ("mart_dim_products", q.MART_DIM_PRODUCTS_SQL),
    ("build_sales_marts", q.BUILD_SALES_MARTS_SQL),
    ("sales_export_sorted", q.SALES_EXPORT_SORTED_SQL),
]


@pytest.mark.parametrize("name,expected", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql(spark, sf001, name, expected):
    assert_same_rows(getattr(q, name)(spark, sf001), sf001, expected)


@pytest.mark.parametrize("name,expected", CASES[:3], ids=[c[0] for c in CASES[:3]])
def test_matches_expected_sql_on_odd_rows(spark, odd_dir, name, expected):
    assert_same_rows(getattr(q, name)(spark, odd_dir), odd_dir, expected)


def test_order_date_parsing_edge_cases(spark):
    raw = spark.createDataFrame(
        [(1, 101, 201, 2, "2025-03-04"), (2, None, 202, None, " 2025-06-01 "), (3, 103, None, 1, "2025/03/04"),
         (4, 104, 204, 1, "06/07/2026"), (5, 105, 205, 1, "2025-02-30"), (6, 106, 206, 1, ""),
         (7, 107, 207, 1, None), (7, 107, 207, 1, None), (8, 108, 208, 1, "2024-02-29")],
        "order_id bigint, customer_id bigint, product_id bigint, quantity bigint, order_date string")
    got = {r.order_id: r.order_date for r in marts.stage_sales(raw).collect()}
    assert got == {1: dt.date(2025, 3, 4), 2: dt.date(2025, 6, 1), 3: None, 4: None, 5: None, 6: None, 7: None,
                   8: dt.date(2024, 2, 29)}
    assert marts.stage_sales(raw).count() == 9
    labels = {r.customer_id: r.customer_name for r in marts.dim_customers(marts.stage_sales(raw)).collect()}
    assert labels[101] == "Customer 101" and labels[None] is None and len(labels) == 8


def test_build_replaces_on_rerun(spark, sf001, scratch):
    from tidemark.sources.tables import read_table

    raw = read_table(spark, sf001, "raw_sales")
    first = build_sales_marts(spark, raw, "mart_rerun_test", scratch)
    second = build_sales_marts(spark, raw, "mart_rerun_test", scratch)
    assert spark.table(second.fact_sales).count() == raw.count()
    assert spark.table(first.dim_customers).count() == marts.dim_customers(marts.stage_sales(raw)).count()
    assert second.unparseable_order_dates == marts.stage_sales(raw).where("order_date IS NULL").count()
    kinds = {r.viewName: r.isTemporary for r in spark.sql("SHOW VIEWS IN mart_rerun_test").collect()}
    assert kinds.get("stg_sales") is False
