"""Warehouse queries against their expected-result SQL on the sf0.01 and odd tables."""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from tidemark.queries import warehouse as q
from tidemark.queries import warehouse_sql as sql

CASES = [
    ("load_store_landing", sql.LOAD_STORE_LANDING_SQL),
    ("landing_quarantine", sql.LANDING_QUARANTINE_SQL),
    ("assign_order_keys", sql.ASSIGN_ORDER_KEYS_SQL),
    ("landing_amount_audit", sql.LANDING_AMOUNT_AUDIT_SQL),
    ("correct_order_dates", sql.CORRECT_ORDER_DATES_SQL),
    ("conform_store_dimension", sql.CONFORM_STORE_DIMENSION_SQL),
    ("conform_shopper_dimension", sql.CONFORM_SHOPPER_DIMENSION_SQL),
    ("burst_sales_by_store_day", sql.BURST_SALES_BY_STORE_DAY_SQL),
    ("fact_orphan_keys", sql.FACT_ORPHAN_KEYS_SQL),
    ("constraint_violations", sql.CONSTRAINT_VIOLATIONS_SQL),
    ("star_join_orders", sql.STAR_JOIN_ORDERS_SQL),
    ("slice_store_sales", sql.SLICE_STORE_SALES_SQL),
    ("customer_spend", sql.CUSTOMER_SPEND_SQL),
    ("top_customers", sql.TOP_CUSTOMERS_SQL),
    ("product_performance", sql.PRODUCT_PERFORMANCE_SQL),
    ("orders_overview", sql.ORDERS_OVERVIEW_SQL),
    ("sales_by_store_type", sql.SALES_BY_STORE_TYPE_SQL),
    ("regional_sales_trend", sql.REGIONAL_SALES_TREND_SQL),
    ("regional_year_over_year", sql.REGIONAL_YEAR_OVER_YEAR_SQL),
    ("revenue_by_region", sql.REVENUE_BY_REGION_SQL),
    ("sales_by_loyalty_tier", sql.SALES_BY_LOYALTY_TIER_SQL),
    ("shopper_age_groups", sql.SHOPPER_AGE_GROUPS_SQL),
    ("sales_by_age_group", sql.SALES_BY_AGE_GROUP_SQL),
    ("sales_by_category", sql.SALES_BY_CATEGORY_SQL),
    ("geographic_drilldown", sql.GEOGRAPHIC_DRILLDOWN_SQL),
    ("build_order_warehouse", sql.BUILD_ORDER_WAREHOUSE_SQL),
    ("landing_file_audit", sql.LANDING_FILE_AUDIT_SQL),
]


@pytest.mark.parametrize("name,expected", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql(spark, sf001, name, expected):
    assert_same_rows(getattr(q, name)(spark, sf001), sf001, expected)


ODD = {"landing_file_audit", "load_store_landing", "landing_quarantine", "assign_order_keys", "fact_orphan_keys",
       "constraint_violations",
       "shopper_age_groups", "build_order_warehouse", "geographic_drilldown"}


ODD_CASES = [c for c in CASES if c[0] in ODD]


@pytest.mark.parametrize("name,expected", ODD_CASES, ids=[c[0] for c in ODD_CASES])
def test_matches_expected_sql_on_odd_rows(spark, odd_dir, name, expected):
    assert_same_rows(getattr(q, name)(spark, odd_dir), odd_dir, expected)
