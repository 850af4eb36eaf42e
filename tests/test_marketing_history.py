"""Restated dates, traced conversions and cap usage, on made-up traffic with values worked out by hand."""

from __future__ import annotations

import datetime as dt
import json
import random
from decimal import Decimal

import pytest

from tidemark import schemas
from tidemark.operators import marketing as mk
from tidemark.operators import offers as of
from tidemark.plans import marketing_report as plan
from tidemark.plans.offer_refresh import caps_snapshot, kept_offers, offer_snapshot, read_offer_snapshot, refresh_offer_dimensions

UTC = dt.timezone.utc


def at(month: int, day: int, hour: int = 12) -> dt.datetime:
    return dt.datetime(2026, month, day, hour, tzinfo=UTC)


def conversion(ident, created, updated, status="confirmed", income="10", **other):
    row = {"conversion_id": ident, "created_datetime": created, "updated_datetime": updated, "status": status,
           "income": None if income is None else Decimal(income), "payouts": Decimal("4"), "affiliate_id": 1, "offer_id": 5,
           "country": "US", **other}
    return tuple(row.get(name.split()[0]) for name in schemas.CONVERSION_LOG.replace("(18,2)", "").split(", "))


def click(ident, created, **other):
    row = {"click_id": ident, "created_datetime": created, "affiliate_id": 1, "offer_id": 5, "country": "US", **other}
    return tuple(row.get(name.split()[0]) for name in schemas.CLICK_LOG.split(", "))


def conversions(spark, *rows):
    return spark.createDataFrame(rows, schemas.CONVERSION_LOG)


def test_dates_are_stale_when_later_updates_change_them(spark):
    log = conversions(
        spark, conversion("a", at(10, 1), at(10, 1)), conversion("a", at(10, 1), at(10, 9, 0), "declined"),  # too late by a day
        conversion("b", at(10, 2), at(10, 2)), conversion("b", at(10, 2), at(10, 9, 23), "declined"),  # in time
        conversion("c", at(10, 3), None), conversion("c", at(10, 3), at(11, 1), income="12"),
        conversion("d", at(10, 4), at(10, 4)), conversion("d", at(10, 5), at(11, 1)),  # moved to another date
        conversion("e", at(10, 6), at(10, 6)), conversion("e", at(10, 6), at(11, 1), income=None),
        conversion("f", at(10, 7), at(11, 1), income="0"), conversion(None, at(10, 8), at(11, 1)))
    rows = {r.datestamp.day: tuple(r)[1:] for r in mk.stale_report_dates(log.union(log)).collect()}
    ten, none = Decimal("10.00"), Decimal("0.00")
    assert rows == {1: (1, 0, ten, none), 3: (1, 1, ten, Decimal("12.00")), 4: (1, 0, ten, none), 5: (0, 1, none, ten),
                    6: (1, 1, ten, none), 7: (0, 1, none, none)}


@pytest.fixture()
def inputs(spark):
    def make(log):
        clicks = spark.createDataFrame([click(f"c{day}", at(10, day)) for day in range(1, 20)], schemas.CLICK_LOG)
        none = [spark.createDataFrame([], schema) for schema in (
            schemas.AFFILIATES, schemas.ADVERTISERS, "offer_id long, title string, status string, privacy string",
            schemas.COUNTRY_REGIONS)]
        return plan.MarketingInputs(clicks, log, *none)
    return make


def test_only_stale_dates_of_the_store_are_recomputed(spark, scratch, inputs):
    store = f"{scratch}/report"
    first = [conversion("a", at(10, 1), at(10, 1)), conversion("b", at(10, 3), at(10, 3))]
    plan.refresh_report_window(inputs(conversions(spark, *first)), dt.date(2026, 10, 8), store)
    # A stored row that no recomputation would give shows whether its date is left alone.
    kept = plan.read_report_store(spark, store).where("datestamp = '2026-10-03'")
    kept.drop("datestamp").replace("US", "??", ["country"]).write.mode("append").parquet(f"{store}/datestamp=2026-10-03")
    later = inputs(conversions(spark, *first, conversion("a", at(10, 1), at(11, 1), income="99")))
    assert [r.datestamp.day for r in plan.restate_stale_dates(later, store).collect()] == [1]
    rows = plan.read_report_store(spark, store).collect()
    assert sorted(r.datestamp.day for r in rows) == [1, 2, 3, 3, 4, 5, 6, 7, 8]
    assert [r.approved_revenue for r in rows if r.datestamp.day == 1] == [Decimal("99.00")]
    assert plan.restate_stale_dates(inputs(conversions(spark, *first)), store).count() == 0


def test_slices_of_the_report_equal_slices_of_its_inputs(spark, inputs):
    log = conversions(spark, conversion("a", at(10, 1), at(10, 1)), conversion("a", at(10, 1), at(10, 2), affiliate_id=2),
                      conversion("b", at(10, 3), at(10, 3), country="DE"))
    whole = plan.daily_traffic_report(inputs(log), dt.date(2026, 10, 8))
    for keep in (lambda rows: mk.team_scoped_rows(rows, [1]), lambda rows: mk.team_scoped_rows(rows, [2]),
                 lambda rows: mk.slice_report(rows, dt.date(2026, 10, 2), dt.date(2026, 10, 4), countries=["DE", "US"])):
        sliced = plan.daily_traffic_report(inputs(log), dt.date(2026, 10, 8), keep)
        assert sorted(map(repr, sliced.collect())) == sorted(map(repr, keep(whole).collect())) != []


def test_a_conversion_belongs_to_the_last_equal_click_before_it(spark):
    clicks = [click("old", at(1, 1), country=None), click("first", at(10, 1, 8)), click("other", at(10, 1, 9), sub5="x"),
              click("a", at(10, 1, 10)), click("b", at(10, 1, 10)), click("after", at(10, 1, 13)), click(None, at(10, 1, 11))]
    log = conversions(spark, conversion("1", at(10, 1), at(10, 1)), conversion("2", at(10, 1, 10), None, "declined"),
                      conversion("3", at(12, 31), None), conversion("4", at(10, 1, 7), None), conversion("5", None, None),
                      conversion("6", at(10, 1), None, country=None), conversion("7", at(10, 1), None, country="us"))
    table = spark.createDataFrame(clicks + clicks, schemas.CLICK_LOG)
    rows = {r.conversion_id: (r.click_id, r.seconds_to_convert) for r in mk.trace_conversions(log, table).collect()}
    assert rows == {"1": ("b", 7200.0), "2": ("b", 0.0), "3": ("after", (90 * 24 + 23) * 3600.0), "4": (None, None),
                    "5": (None, None), "6": ("old", 273 * 86400.0), "7": (None, None)}


def test_busy_and_rare_keys_are_traced_alike(spark):
    rng = random.Random(5)
    keys = [*[None] * 40, *["busy"] * 40, *(f"rare{i}" for i in range(60))]  # more keys than there are busy groups

    def some(make, name, count):
        return [make(f"{name}{i:03}", at(rng.randint(9, 11), rng.randint(1, 28), rng.randint(0, 23)), rng.choice(keys)) for i in range(count)]

    clicks = some(lambda ident, when, key: click(ident, when, sub5=key), "c", 500)
    log = some(lambda ident, when, key: conversion(ident, when, None, sub5=key), "v", 300)
    sub5 = mk.TRACE_KEYS.index("sub5")
    by_key = [(c[0], c[1], c[2:][sub5]) for c in clicks]
    expected = {}
    for row in log:
        before = [(when, ident) for ident, when, key in by_key if key == row[3:][sub5] and when <= row[1]]
        expected[row[0]] = max(before, default=(None, None))[1]
    traced = mk.trace_conversions(conversions(spark, *log), spark.createDataFrame(clicks + clicks[:50], schemas.CLICK_LOG))
    assert {r.conversion_id: r.click_id for r in traced.collect()} == expected
    assert len(set(expected.values())) > 100


def test_only_busy_keys_are_summed_up_by_date(spark):
    plan = mk.trace_conversions(conversions(spark), spark.createDataFrame([], schemas.CLICK_LOG))
    text = plan._jdf.queryExecution().executedPlan().toString()
    # Plans print from the result down to the scans; the join keeps the busy keys.
    assert text.index("SortAggregate") < text.index("Join", text.index("SortAggregate")), text


def pages(spark, *offers: str):
    return spark.createDataFrame([(1, None, '{"offers": [' + ",".join(offers) + "]}")], schemas.OFFER_PAGES)


def test_caps_count_the_traffic_of_their_period(spark):
    clicks = [click(f"c{i}", when, **other) for i, (when, other) in enumerate([
        (at(12, 31), {}), (at(12, 31, 23), {"country": "DE"}), (at(12, 28, 0), {}), (at(12, 27, 23), {}), (at(12, 1, 0), {"affiliate_id": 2}),
        (at(11, 30, 23), {}), (at(12, 31), {"offer_id": 6})])] + [click("new year", dt.datetime(2027, 1, 1, tzinfo=UTC)), click(None, at(12, 31))]
    log = conversions(spark, conversion("a", at(12, 31), None), conversion("b", at(12, 1), None), conversion("c", at(12, 1), None, "pending"))
    traffic = of.period_traffic(spark.createDataFrame(clicks, schemas.CLICK_LOG), log, dt.date(2026, 12, 31))
    caps = [{"type": "clicks", "period": period, "value": 3} for period in ("day", "week", "month", "all", "year")]
    caps += [{"type": "clicks", "period": "all", "value": 1.5, **limits} for limits in (
        {"affiliates": [2, 3]}, {"country": "DE"}, {"country": ["DE", "FR"]}, {"affiliates": [], "country": ""}, {"affiliates": [9]})]
    caps += [{"type": "budget", "period": "month", "value": 8}, {"type": "conversions", "period": "day", "value": 2}]
    caps += [{"type": "clicks", "period": "day", "value": v} for v in ("3", None, True)]
    offer = json.dumps({"offer_id": 5, "status": "active", "caps": caps})
    rows = {tuple(r)[1:6]: (int(r.used), r.is_reached) for r in of.cap_usage(kept_offers(pages(spark, offer, offer)), traffic).collect()}
    assert rows == {
        ("clicks", "day", 3.0, "", ""): (2, False), ("clicks", "week", 3.0, "", ""): (3, True),
        ("clicks", "month", 3.0, "", ""): (5, True), ("clicks", "all", 3.0, "", ""): (6, True),
        ("clicks", "all", 1.5, "2, 3", ""): (1, False), ("clicks", "all", 1.5, "", "DE"): (1, False),
        ("clicks", "all", 1.5, "", '["DE","FR"]'): (1, False), ("clicks", "all", 1.5, "", ""): (6, True),
        ("clicks", "all", 1.5, "9", ""): (0, False), ("budget", "month", 8.0, "", ""): (8, True),
        ("conversions", "day", 2.0, "", ""): (1, False)}


def test_offer_numbers_print_as_written(spark, scratch):
    offer = ('{"offer_id":"123","title":2.50,"status":"active","landings":[{"id":1.50,"url":"a 1.0 b"}],'
             '"caps":[{"value":0.0005,"goals":{"g":12345678.90,"h":"1.0"},"affiliates":[1e3,"x"],"country":[1.0]}]}')
    table = pages(spark, offer)
    row = offer_snapshot(table).first()
    assert (row.offer_id, row.title, row.landing_id, row.landing_url) == (123, "2.50", "1.50", "a 1.0 b")
    cap = caps_snapshot(table).first()
    assert (cap.caps_value, cap.caps_goals, cap.caps_affiliates, cap.caps_country) == (
        "0.0005", "g:12345678.90, h:1.0", "1e3, x", "[1.0]")
    written = refresh_offer_dimensions(table, f"{scratch}/offers", f"{scratch}/caps")
    assert read_offer_snapshot(spark, written.offers_path).collect() == [row]
    assert spark.read.text(written.offers_path).first().value.startswith(offer[:-1])
