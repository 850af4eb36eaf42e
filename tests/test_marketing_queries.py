"""Marketing queries against their expected-result SQL on the sf0.01 and odd tables."""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from tidemark.queries import marketing as q
from tidemark.queries import marketing_sql as sql

CASES = [
    ("window_clicks", sql.WINDOW_CLICKS_SQL),
    ("latest_conversions", sql.LATEST_CONVERSIONS_SQL),
    ("window_conversions", sql.WINDOW_CONVERSIONS_SQL),
    ("enriched_window_clicks", sql.ENRICHED_WINDOW_CLICKS_SQL),
    ("click_metrics", sql.CLICK_METRICS_SQL),
    ("conversion_metrics", sql.CONVERSION_METRICS_SQL),
    ("click_conversion_match", sql.CLICK_CONVERSION_MATCH_SQL),
    ("daily_traffic_report", sql.DAILY_TRAFFIC_REPORT_SQL),
    ("refresh_report_window", sql.REFRESH_REPORT_WINDOW_SQL),
    ("converting_report_rows", sql.CONVERTING_REPORT_ROWS_SQL),
    ("export_converting_report", sql.EXPORT_CONVERTING_REPORT_SQL),
    ("team_scoped_report", sql.TEAM_SCOPED_REPORT_SQL),
    ("slice_report", sql.SLICE_REPORT_SQL),
    ("daily_performance", sql.DAILY_PERFORMANCE_SQL),
    ("campaign_effectiveness", sql.CAMPAIGN_EFFECTIVENESS_SQL),
    ("geographic_performance", sql.GEOGRAPHIC_PERFORMANCE_SQL),
    ("advertiser_roi", sql.ADVERTISER_ROI_SQL),
    ("kpi_threshold_breaches", sql.KPI_THRESHOLD_BREACHES_SQL),
    ("period_over_period_change", sql.PERIOD_OVER_PERIOD_CHANGE_SQL),
    ("lookup_key_audit", sql.LOOKUP_KEY_AUDIT_SQL),
    ("scheduled_marketing_refresh", sql.SCHEDULED_MARKETING_REFRESH_SQL),
]


@pytest.mark.parametrize("name,expected", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql(spark, sf001, name, expected):
    df = getattr(q, name)(spark, sf001)
    assert_same_rows(df, sf001, expected)


@pytest.mark.parametrize("name,expected", [c for c in CASES if c[0] in {
    "latest_conversions", "window_conversions", "conversion_metrics", "click_conversion_match",
    "daily_traffic_report", "lookup_key_audit"}], ids=lambda c: c if isinstance(c, str) else None)
def test_matches_expected_sql_on_odd_rows(spark, odd_dir, name, expected):
    df = getattr(q, name)(spark, odd_dir)
    assert_same_rows(df, odd_dir, expected)
