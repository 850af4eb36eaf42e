"""The daily affiliate traffic report and its scheduled refresh.

``daily_traffic_report`` computes, for one ``as_of`` date, clicks and de-duplicated conversions of the
8 dates ``as_of - 7`` .. ``as_of`` per 15-column grain, merges the two sides on 11 grain columns, regroups
on all 15 and adds the country's region. ``refresh_report_window`` keeps a stored, date-partitioned
copy current, and ``scheduled_marketing_refresh`` is the twice-daily run: offer snapshots, key audit,
report window, then the CSV export of converting rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from tidemark.functions.columns import on_dates, trailing_dates, utc_date
from tidemark.operators import marketing as mk
from tidemark.sinks.files import CsvExport, export_single_csv, read_csv_records
from tidemark.session import checkpoint_table
from tidemark.sinks.report_store import read_store, refresh_dates, refresh_window

WINDOW_DAYS = 7


@dataclass
class MarketingInputs:
    """The tables the report reads. ``offers`` are offer snapshot rows (``offer_id, title, status, privacy``)."""

    clicks: DataFrame
    conversions: DataFrame
    affiliates: DataFrame
    advertisers: DataFrame
    offers: DataFrame
    country_regions: DataFrame


def enriched_window_clicks(inp: MarketingInputs, as_of: dt.date) -> DataFrame:
    """Window clicks with ``datestamp`` and the seven lookup columns."""
    return mk.enrich_traffic(mk.window_clicks(inp.clicks, as_of, WINDOW_DAYS), inp.affiliates, inp.advertisers,
                             inp.offers)


Restriction = Callable[[DataFrame], DataFrame]


def _in_window(as_of: dt.date) -> Column:
    return mk.trailing_window("created_datetime", as_of, WINDOW_DAYS)


def _everything(rows: DataFrame) -> DataFrame:
    return rows


def _click_metrics(inp: MarketingInputs, in_window: Column, restrict: Restriction = _everything) -> DataFrame:
    counts = restrict(mk.count_clicks(mk.valid_clicks(inp.clicks, in_window)))
    return mk.click_metrics(mk.describe_traffic(counts, inp.affiliates, inp.advertisers, inp.offers))


def _conversion_metrics(inp: MarketingInputs, in_window: Column, restrict: Restriction = _everything) -> DataFrame:
    # A later version can belong to another affiliate or country, so the restriction waits for the newest ones.
    latest = mk.newest_conversions(inp.conversions, in_window).withColumn("datestamp", utc_date("created_datetime"))
    return mk.conversion_metrics(mk.describe_traffic(restrict(latest), inp.affiliates, inp.advertisers, inp.offers))


def _report(inp: MarketingInputs, in_window: Column, restrict: Restriction = _everything) -> DataFrame:
    merged = mk.match_clicks_conversions(_click_metrics(inp, in_window, restrict),
                                         _conversion_metrics(inp, in_window, restrict))
    return mk.attach_region(mk.regroup_report(merged), inp.country_regions).select(*mk.REPORT_COLUMNS)


def click_metrics(inp: MarketingInputs, as_of: dt.date) -> DataFrame:
    return _click_metrics(inp, _in_window(as_of))


def conversion_metrics(inp: MarketingInputs, as_of: dt.date) -> DataFrame:
    return _conversion_metrics(inp, _in_window(as_of))


def click_conversion_match(inp: MarketingInputs, as_of: dt.date) -> DataFrame:
    """Matched, click-only and conversion-only rows before the regroup."""
    return mk.match_clicks_conversions(click_metrics(inp, as_of), conversion_metrics(inp, as_of))


def daily_traffic_report(inp: MarketingInputs, as_of: dt.date, restrict: Restriction = _everything) -> DataFrame:
    """The 25-column daily traffic report for the trailing window ending at ``as_of``.

    ``restrict`` keeps the rows of a team or a dashboard slice. It tests ``datestamp``, ``affiliate_id``, ``offer_id`` or
    ``country``, and is applied to click counts and conversions before they are described and merged.
    """
    return _report(inp, _in_window(as_of), restrict)


def refresh_report_window(inp: MarketingInputs, as_of: dt.date, store: str) -> None:
    """Clear the window's dates in ``store`` and insert their recomputation; older dates stay as they are."""
    first, last = trailing_dates(as_of, WINDOW_DAYS)
    refresh_window(daily_traffic_report(inp, as_of), store, first, last)


def restate_stale_dates(inp: MarketingInputs, store: str) -> DataFrame:
    """Recompute the stored report for dates whose conversions changed since the trailing window left them.

    Returns those dates with their confirmed conversions and revenue as reported and as they are now.
    """
    stale = checkpoint_table(mk.stale_report_dates(inp.conversions, WINDOW_DAYS), "stale-report-dates")
    dates = sorted(row.datestamp for row in stale.select("datestamp").collect())  # calendar days, so only a few
    if dates:
        in_dates = on_dates("created_datetime", dates[0], dates[-1]) & utc_date("created_datetime").isin(dates)
        refresh_dates(_report(inp, in_dates), store, dates)
    return stale


def read_report_store(spark: SparkSession, store: str) -> DataFrame:
    """The stored report, columns in report order."""
    return read_store(spark, store, REPORT_SCHEMA)


def export_converting_report(report: DataFrame, as_of: dt.date, export_date: dt.date,
                             folder: str) -> tuple[CsvExport, DataFrame]:
    """Export the converting rows of ``report``, computed or stored, as one CSV named with ``export_date`` (``yyyyMMdd``).

    Returns the export (path and row count) and the file's data records read back as text.
    """
    rows = mk.converting_report_rows(report, as_of, WINDOW_DAYS)
    export = export_single_csv(rows, folder, f"converting_report_{export_date.strftime('%Y%m%d')}.csv")
    records = read_csv_records(rows.sparkSession, export.path, mk.EXPORT_COLUMNS)
    return export, records


REPORT_SCHEMA = mk.REPORT_DDL


@dataclass
class MarketingRun:
    """Outputs of one scheduled marketing run."""

    store: str
    offers_path: str
    caps_path: str
    lookup_audit_path: str
    export: CsvExport


def scheduled_marketing_refresh(clicks: DataFrame, conversions: DataFrame, affiliates: DataFrame,
                                advertisers: DataFrame, offer_pages: DataFrame, country_regions: DataFrame,
                                as_of: dt.date, root: str) -> MarketingRun:
    """The twice-daily run, in order; any failing step raises and stops the run.

    1. Replace the offer and cap snapshots from the fetched pages.
    2. Audit the report's lookup keys (written next to the store; repeated keys multiply report rows).
    3. Refresh the report window for ``as_of`` from the fresh offer snapshot.
    4. Export the stored window's converting rows as one CSV named with ``as_of``.
    """
    from tidemark.operators.quality import lookup_key_audit
    from tidemark.plans.offer_refresh import read_offer_snapshot, refresh_offer_dimensions

    spark = clicks.sparkSession
    root = root.rstrip("/")
    refreshed = refresh_offer_dimensions(offer_pages, f"{root}/offers", f"{root}/caps")
    offers = read_offer_snapshot(spark, refreshed.offers_path)
    inp = MarketingInputs(clicks=clicks, conversions=conversions, affiliates=affiliates, advertisers=advertisers,
                          offers=offers, country_regions=country_regions)
    audit_path = f"{root}/lookup_key_audit"
    lookup_key_audit(affiliates, advertisers, offers, country_regions).write.mode("overwrite").parquet(audit_path)
    store = f"{root}/report"
    refresh_report_window(inp, as_of, store)
    export, _ = export_converting_report(read_report_store(spark, store), as_of, as_of, f"{root}/export")
    return MarketingRun(store=store, offers_path=refreshed.offers_path, caps_path=refreshed.caps_path,
                        lookup_audit_path=audit_path, export=export)
