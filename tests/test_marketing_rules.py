"""Hand-built cases for the traffic report's rules: window edges, de-duplication order, statuses,
null keys, the report store refresh and the CSV export bytes."""

from __future__ import annotations

import datetime as dt
import glob
import os
from decimal import Decimal

from pyspark.sql import functions as F

from tidemark.operators import marketing as mk
from tidemark.plans import marketing_report as plan
from tidemark.sinks.files import export_single_csv
from tidemark.sinks.report_store import read_store, refresh_window

AS_OF = dt.date(2024, 1, 28)
CLICK_DDL = ("click_id string, created_datetime timestamp, advertiser_id string, affiliate_id bigint, "
             "offer_id bigint, country string, sub5 string, sub6 string, os string, os_version string, uniq string")
CONV_DDL = ("conversion_id string, created_datetime timestamp, updated_datetime timestamp, advertiser_id string, "
            "affiliate_id bigint, offer_id bigint, country string, sub5 string, sub6 string, os string, "
            "os_version string, status string, earnings decimal(18,2), payouts decimal(18,2), income decimal(18,2)")


def ts(day_offset: int, hour: int = 12) -> dt.datetime:
    d = AS_OF + dt.timedelta(days=day_offset)
    return dt.datetime(d.year, d.month, d.day, hour, tzinfo=dt.timezone.utc)


# The click, conversion and lookup rows below are made up for the tests.
def click(cid, day, uniq="true", sub6="x", affiliate=1):
    return (cid, ts(day), "adv1", affiliate, 7, "US", "s5", sub6, "ios", "17", uniq)


def conversion(cid, created, updated, status, income="10.00", sub6="x", affiliate=1):
    return (cid, ts(created), None if updated is None else ts(updated), "adv1", affiliate, 7, "US", "s5", sub6, "ios",
            "17", status, Decimal("1.00"), Decimal("2.00"), None if income is None else Decimal(income))


def inputs(spark, clicks, conversions, affiliates=None):
    affiliates = affiliates or [(1, "aff-one", ("Ann", "Lee"))]
    return plan.MarketingInputs(
        clicks=spark.createDataFrame(clicks, CLICK_DDL),
        conversions=spark.createDataFrame(conversions, CONV_DDL),
        affiliates=spark.createDataFrame(affiliates, "id bigint, login string, "
                                                     "manager struct<first_name: string, last_name: string>"),
        advertisers=spark.createDataFrame([("adv1", "Advertiser", ("Bo", None))],
                                          "id string, title string, "
                                          "manager_obj struct<first_name: string, last_name: string>"),
        offers=spark.createDataFrame([(7, "Offer seven", "active", "public")],
                                     "offer_id bigint, title string, status string, privacy string"),
        country_regions=spark.createDataFrame([("US", "NA")], "country string, region string"))


def test_window_has_eight_dates(spark):
    clicks = [click("a", -8), click("b", -7), click("c", 0), click("d", 1), click(None, 0)]
    rows = mk.window_clicks(spark.createDataFrame(clicks, CLICK_DDL), AS_OF).collect()
    assert sorted(r.click_id for r in rows) == ["b", "c"]


def test_deduplicate_first_then_filter(spark):
    conversions = [
        conversion("k1", -2, -2, "confirmed"), conversion("k1", -2, -1, "declined"),
        conversion("k2", -3, -3, "confirmed"), conversion("k2", -20, 0, "confirmed"),  # newest created outside
        conversion(None, -1, -1, "confirmed"), conversion(None, -1, -1, "confirmed", income="99.00"),
    ]
    got = mk.window_conversions(spark.createDataFrame(conversions, CONV_DDL), AS_OF).collect()
    assert sorted((r.conversion_id or "", r.status) for r in got) == [("", "confirmed"), ("k1", "declined")]
    null_row = next(r for r in got if r.conversion_id is None)
    assert null_row.income == Decimal("99.00")


def test_statuses_and_null_id(spark):
    conversions = [conversion("p", 0, 0, "pending"), conversion(None, 0, 0, "confirmed"),
                   conversion("h", 0, 0, "Confirmed")]
    report = plan.daily_traffic_report(inputs(spark, [], conversions), AS_OF).collect()
    assert len(report) == 1
    row = report[0]
    assert row.approved == 1 and row.conversions_count == 0
    assert row.earnings == Decimal("3.00") and row.payouts == Decimal("6.00")
    assert row.approved_revenue == Decimal("10.00") and row.declined_revenue == Decimal("0.00")
    assert row.click_count == 0 and row.region == "NA"
    assert row.affiliate_manager == "Ann Lee" and row.account_manager is None


def test_null_key_rows_regroup(spark):
    report = plan.daily_traffic_report(
        inputs(spark, [click("c1", 0, sub6=None)], [conversion("v1", 0, 0, "confirmed", sub6=None)]), AS_OF)
    matched = plan.click_conversion_match(
        inputs(spark, [click("c1", 0, sub6=None)], [conversion("v1", 0, 0, "confirmed", sub6=None)]), AS_OF)
    assert sorted(r.side for r in matched.collect()) == ["click_only", "conversion_only"]
    rows = report.collect()
    assert len(rows) == 1
    assert rows[0].click_count == 1 and rows[0].conversions_count == 1


def test_repeated_lookup_key_multiplies_rows(spark):
    affiliates = [(1, "aff-one", ("Ann", "Lee")), (1, "aff-stale", ("Ann", "Lee"))]
    inp = inputs(spark, [click("c1", 0), click("c1", 0, uniq="TRUE")], [], affiliates)
    report = plan.daily_traffic_report(inp, AS_OF).collect()
    assert sorted((r.affiliate_name, r.click_count, r.host_count) for r in report) == [
        ("aff-one", 2, 1), ("aff-stale", 2, 1)]


REPORT_DDL = "datestamp date, affiliate_id bigint, click_count bigint"


def test_report_store_refresh(spark, scratch):
    store = os.path.join(scratch, "store")
    day = AS_OF

    def rows(*dates):
        return spark.createDataFrame([(d, 1, 5) for d in dates], REPORT_DDL)

    older = day - dt.timedelta(days=30)
    refresh_window(rows(older), store, older - dt.timedelta(days=7), older)
    refresh_window(rows(day - dt.timedelta(days=3), day - dt.timedelta(days=1)), store,
                   day - dt.timedelta(days=7), day)
    # the next run no longer produces day-3: that stored date must disappear, the older one stays
    refresh_window(rows(day - dt.timedelta(days=1), day), store, day - dt.timedelta(days=7), day)
    got = sorted(r.datestamp for r in read_store(spark, store, REPORT_DDL).collect())
    assert got == [older, day - dt.timedelta(days=1), day]
    # rerunning changes nothing
    refresh_window(rows(day - dt.timedelta(days=1), day), store, day - dt.timedelta(days=7), day)
    assert sorted(r.datestamp for r in read_store(spark, store, REPORT_DDL).collect()) == got
    # an entirely empty recomputation still clears the window
    refresh_window(rows(), store, day - dt.timedelta(days=7), day)
    assert [r.datestamp for r in read_store(spark, store, REPORT_DDL).collect()] == [older]


def test_export_uses_minimal_quoting(spark, scratch):
    df = spark.createDataFrame(
        [("a,b", 'q"x', "", None, "  pad  ", "line\nbreak", "cr\rhere", Decimal("1.50"), dt.date(2024, 1, 2))],
        "c1 string, c2 string, c3 string, c4 string, c5 string, c6 string, c7 string, m decimal(28,2), d date")
    export = export_single_csv(df, os.path.join(scratch, "export"), "report_20240128.csv")
    assert export.row_count == 1 and export.path.endswith("report_20240128.csv")
    files = glob.glob(os.path.join(scratch, "export", "*"))
    assert [os.path.basename(f) for f in files] == ["report_20240128.csv"]
    data = open(files[0], "rb").read()
    assert data == (b"c1,c2,c3,c4,c5,c6,c7,m,d\n"
                    b'"a,b","q""x",,,  pad  ,"line\nbreak","cr\rhere",1.50,2024-01-02\n')


def test_team_scope_and_slices(spark):
    report = spark.createDataFrame([(dt.date(2024, 1, 1), 1, "US"), (dt.date(2024, 1, 2), None, " US"),
                                    (dt.date(2024, 1, 3), 2, None)], "datestamp date, affiliate_id bigint, "
                                                                     "country string")
    assert mk.team_scoped_rows(report, []).count() == 0
    assert mk.team_scoped_rows(report, [1, None]).count() == 1
    grants = spark.createDataFrame([(2,), (None,)], "affiliate_id bigint")
    assert [r.affiliate_id for r in mk.team_scoped_rows(report, grants).collect()] == [2]
    sliced = mk.slice_report(report, dt.date(2024, 1, 1), dt.date(2024, 1, 3), countries=["US"])
    assert sliced.count() == 1
    assert mk.slice_report(report, dt.date(2024, 1, 2), dt.date(2024, 1, 3)).count() == 2
    assert mk.slice_report(report, dt.date(2024, 1, 1), dt.date(2024, 1, 3), countries=[None]).count() == 0
    assert report.where(F.col("country").isNull()).count() == 1
