"""Marketing queries over a folder of Parquet tables.

Each function takes ``(spark, data_dir)`` and returns a DataFrame; parameters default to the values
below and can be passed as keyword arguments. Tables read: ``click_log``, ``conversion_log``,
``affiliates``, ``advertisers``, ``offer_pages`` and ``country_regions``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import dashboard as dash
from tidemark.operators import marketing as mk
from tidemark.operators import offers as offer_rules
from tidemark.operators.quality import lookup_key_audit as audit_lookup_keys
from tidemark.plans import marketing_report as plan
from tidemark.plans.offer_refresh import kept_offers, offer_lookup_rows
from tidemark.session import scratch_folder, use_utc
from tidemark.sources.tables import read_table

# Default report date: its window holds data on both sides.
AS_OF = dt.date(2026, 12, 28)
# An earlier refresh whose window overlaps the default one by four dates.
EARLIER_AS_OF = dt.date(2026, 12, 24)
# Default team grant and dashboard slice.
TEAM_AFFILIATES = (10001, 10002, 10003, 10004, 10005)
SLICE_FROM = dt.date(2026, 12, 24)
SLICE_TO = dt.date(2026, 12, 28)
SLICE_COUNTRIES = ("US", "GB", "DE", "FR")
# Alert bounds per dashboard metric: (metric, low, high); either bound may be None.
KPI_RULES = (
    ("conversion_rate", 0.01, 0.05),
    ("unique_click_rate", 0.6, 0.8),
    ("clicks", 1, None),
)
PERIOD_LAG_DAYS = 1
# Default date on which offer caps are checked.
CAPS_AS_OF = dt.date(2026, 12, 31)


def marketing_inputs(spark: SparkSession, data_dir: str) -> plan.MarketingInputs:
    """The report's input tables read from ``data_dir``, offers taken from the offer snapshot of the pages."""
    use_utc(spark)

    def read(name: str) -> DataFrame:
        return read_table(spark, data_dir, name)

    return plan.MarketingInputs(
        clicks=read("click_log"), conversions=read("conversion_log"), affiliates=read("affiliates"),
        advertisers=read("advertisers"), offers=offer_lookup_rows(read("offer_pages")),
        country_regions=read("country_regions"))


def window_clicks(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Clicks with a click id created on the 8 UTC dates ``as_of - 7`` .. ``as_of``."""
    use_utc(spark)
    return mk.window_clicks(read_table(spark, data_dir, "click_log"), as_of)


def latest_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest version of every conversion over its whole history."""
    return mk.latest_conversions(read_table(spark, data_dir, "conversion_log"))


def window_conversions(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Newest conversion versions created inside the trailing window (de-duplicated first)."""
    use_utc(spark)
    return mk.window_conversions(read_table(spark, data_dir, "conversion_log"), as_of)


def enriched_window_clicks(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Window clicks with affiliate, advertiser and offer descriptions."""
    df = plan.enriched_window_clicks(marketing_inputs(spark, data_dir), as_of)
    return df.select("datestamp", "click_id", "created_datetime", "advertiser_id", "affiliate_id", "offer_id",
                     "country", "sub5", "sub6", "os", "os_version", "uniq", "affiliate_name", "affiliate_manager",
                     "advertiser_name", "account_manager", "offer_title", "offer_status", "offer_privacy")


def click_metrics(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Click and unique-click counts per report grain."""
    return plan.click_metrics(marketing_inputs(spark, data_dir), as_of)


def conversion_metrics(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Conversion money and counts per report grain."""
    return plan.conversion_metrics(marketing_inputs(spark, data_dir), as_of)


def click_conversion_match(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Click and conversion aggregates paired on 11 grain columns, before the regroup."""
    df = plan.click_conversion_match(marketing_inputs(spark, data_dir), as_of)
    return df.select("side", *mk.GRAIN, "click_count", "host_count", "conversions_count", "approved_revenue")


def daily_traffic_report(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """The daily affiliate traffic report of the trailing window ending at ``as_of``."""
    return plan.daily_traffic_report(marketing_inputs(spark, data_dir), as_of)


def refresh_report_window(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF,
                          earlier_as_of: dt.date = EARLIER_AS_OF, store: str | None = None) -> DataFrame:
    """Refresh a report store for ``earlier_as_of`` and then ``as_of``; returns the stored rows."""
    inp = marketing_inputs(spark, data_dir)
    store = store or scratch_folder(spark, "report-store")
    plan.refresh_report_window(inp, earlier_as_of, store)
    plan.refresh_report_window(inp, as_of, store)
    return plan.read_report_store(spark, store)


def converting_report_rows(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """In-window report rows with approved conversions, cut to the 15 export columns."""
    return mk.converting_report_rows(daily_traffic_report(spark, data_dir, as_of), as_of)


def export_converting_report(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF,
                             export_date: dt.date = AS_OF, folder: str | None = None) -> DataFrame:
    """Export converting rows as one dated CSV and return its records read back as text."""
    folder = folder or scratch_folder(spark, "converting-export")
    _, records = plan.export_converting_report(daily_traffic_report(spark, data_dir, as_of), as_of, export_date, folder)
    return records


def team_scoped_report(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF,
                       granted=TEAM_AFFILIATES) -> DataFrame:
    """Report rows of the affiliates granted to a team."""
    return plan.daily_traffic_report(marketing_inputs(spark, data_dir), as_of,
                                     lambda rows: mk.team_scoped_rows(rows, list(granted)))


def slice_report(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF, date_from: dt.date = SLICE_FROM,
                 date_to: dt.date = SLICE_TO, countries=SLICE_COUNTRIES, offer_ids=None,
                 affiliate_ids=None) -> DataFrame:
    """Dashboard slice of the report by date range, countries, offers and affiliates."""
    return plan.daily_traffic_report(marketing_inputs(spark, data_dir), as_of, lambda rows: mk.slice_report(
        rows, date_from, date_to, countries, offer_ids, affiliate_ids))


def daily_performance(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Daily dashboard measures of the report."""
    return dash.daily_performance(daily_traffic_report(spark, data_dir, as_of))


def campaign_effectiveness(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Dashboard measures per offer and affiliate."""
    return dash.campaign_effectiveness(daily_traffic_report(spark, data_dir, as_of))


def geographic_performance(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Dashboard measures per country with region subtotals and a grand total."""
    return dash.geographic_performance(daily_traffic_report(spark, data_dir, as_of))


def advertiser_roi(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Revenue, conversions, payouts and return on payouts per advertiser."""
    return dash.advertiser_roi(daily_traffic_report(spark, data_dir, as_of))


def kpi_threshold_breaches(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF,
                           rules=KPI_RULES) -> DataFrame:
    """Days on which a daily dashboard metric leaves its bounds."""
    daily = dash.daily_performance(daily_traffic_report(spark, data_dir, as_of))
    return dash.kpi_threshold_breaches(daily, rules)


def period_over_period_change(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF,
                              lag_days: int = PERIOD_LAG_DAYS) -> DataFrame:
    """Daily clicks, conversions and revenue against the same metric ``lag_days`` earlier."""
    daily = dash.daily_performance(daily_traffic_report(spark, data_dir, as_of))
    return dash.period_over_period(daily, lag_days)


def lookup_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated or null keys of the report's four lookups."""
    inp = marketing_inputs(spark, data_dir)
    return audit_lookup_keys(inp.affiliates, inp.advertisers, inp.offers, inp.country_regions)


def scheduled_marketing_refresh(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF,
                                earlier_as_of: dt.date = EARLIER_AS_OF, root: str | None = None) -> DataFrame:
    """Two scheduled runs (``earlier_as_of``, then ``as_of``) on one store; returns the stored report."""
    use_utc(spark)
    root = root or scratch_folder(spark, "marketing-run")

    def read(name: str) -> DataFrame:
        return read_table(spark, data_dir, name)

    run = None
    for day in (earlier_as_of, as_of):
        run = plan.scheduled_marketing_refresh(read("click_log"), read("conversion_log"), read("affiliates"),
                                               read("advertisers"), read("offer_pages"), read("country_regions"),
                                               day, root)
    return plan.read_report_store(spark, run.store)


def restate_stale_report_dates(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF,
                               store: str | None = None) -> DataFrame:
    """Refresh the stored report for ``as_of``, then recompute older dates whose conversions changed; returns those dates."""
    inp = marketing_inputs(spark, data_dir)
    store = store or scratch_folder(spark, "report-store")
    plan.refresh_report_window(inp, as_of, store)
    return plan.restate_stale_dates(inp, store)


def trace_conversions_to_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversion with the click that led to it and the time between them."""
    use_utc(spark)
    return mk.trace_conversions(read_table(spark, data_dir, "conversion_log"), read_table(spark, data_dir, "click_log"))


def offer_cap_usage(spark: SparkSession, data_dir: str, as_of: dt.date = CAPS_AS_OF) -> DataFrame:
    """Every cap of the kept offers with its traffic so far in its period."""
    use_utc(spark)
    traffic = offer_rules.period_traffic(read_table(spark, data_dir, "click_log"),
                                         mk.latest_conversions(read_table(spark, data_dir, "conversion_log")), as_of)
    return offer_rules.cap_usage(kept_offers(read_table(spark, data_dir, "offer_pages")), traffic)
