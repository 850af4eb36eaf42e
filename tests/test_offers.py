"""Offer snapshot queries: expected-result SQL on the tables, and hand-built pages with the loose JSON cases."""

from __future__ import annotations

import json
import os

import pytest

from compare import assert_same_rows
from tidemark.operators import offers as of
from tidemark.plans import offer_refresh as plan
from tidemark.queries import offers as q

CASES = [
    ("refresh_offer_dimensions", q.REFRESH_OFFER_DIMENSIONS_SQL),
    ("offer_caps_snapshot", q.OFFER_CAPS_SNAPSHOT_SQL),
    ("offer_ingest_counts", q.OFFER_INGEST_COUNTS_SQL),
]


@pytest.mark.parametrize("name,expected", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql(spark, sf001, name, expected):
    assert_same_rows(getattr(q, name)(spark, sf001), sf001, expected)


@pytest.mark.parametrize("name,expected", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql_on_odd_rows(spark, odd_dir, name, expected):
    assert_same_rows(getattr(q, name)(spark, odd_dir), odd_dir, expected)


def _pages(spark, offers_by_page):
    rows = [(i + 1, json.dumps({"status": 1, "offers": offers})) for i, offers in enumerate(offers_by_page)]
    rows.append((len(rows) + 1, json.dumps({"status": 1})))
    return spark.createDataFrame(rows, "page_no bigint, body string").selectExpr(
        "page_no", "CAST(NULL AS TIMESTAMP) AS fetched_at", "body")


OFFERS = [
    {"offer_id": 1, "title": "no landings key", "status": "active", "privacy": "public"},
    {"offer_id": 2, "title": "null landings", "status": "stopped", "privacy": None, "landings": None},
    {"offer_id": 3, "title": "empty landings", "status": "suspended", "landings": [], "caps": []},
    {"offer_id": 4, "title": "two landings", "status": "active",
     "landings": [{"id": 123, "title": None, "url": "https://example.test/a,b"}, {"id": "x", "title": "later"}],
     "caps": [{"goals": {"b": "x", "a": 1, "n": None, "t": True, "f": False}, "affiliates": [3, 4],
               "type": None, "country": None, "value": 12.5},
              {"period": "day", "goals": {}, "affiliates": [], "country": ["US", "CA"], "value": 7},
              {"goals": ["g1"], "country": "", "affiliate_type": "all"}]},
    {"offer_id": 5, "title": "paused", "status": "paused", "caps": [{"period": "week"}]},
    {"offer_id": 6, "title": "capital", "status": "Active"},
]


def test_first_landing_flattening(spark):
    pages = _pages(spark, [OFFERS])
    rows = {r.offer_id: r for r in plan.offer_snapshot(pages).collect()}
    assert sorted(rows) == [1, 2, 3, 4]
    for blank in (1, 2, 3):
        assert [rows[blank][c] for c in of.LANDING_COLUMNS] == ["", "", "", "", ""]
    four = rows[4]
    assert four.landing_id == "123"
    assert four.landing_title is None
    assert four.landing_url == "https://example.test/a,b"
    assert four.landing_type == "" and four.landing_url_preview == ""
    assert rows[2].privacy is None and rows[1].privacy == "public"


def test_caps_rendering(spark):
    pages = _pages(spark, [OFFERS])
    caps = plan.caps_snapshot(pages).collect()
    assert len(caps) == 3
    first, second, third = sorted(caps, key=lambda r: (r.caps_period or "", r.caps_goals))
    by_goals = {r.caps_goals: r for r in caps}
    rich = by_goals["b:x, a:1, n:None, t:True, f:False"]
    assert rich.caps_affiliates == "3, 4"
    assert rich.caps_period == ""
    assert rich.caps_type is None
    assert rich.caps_country == ""
    assert rich.caps_value == "12.5"
    empty = by_goals[""]
    assert empty.caps_period == "day" and empty.caps_affiliates == "" and empty.caps_country == '["US","CA"]'
    assert empty.caps_value == "7"
    listed = by_goals['["g1"]']
    assert listed.caps_country == "" and listed.caps_affiliate_type == "all" and listed.caps_affiliates == ""
    assert {first.offer_id, second.offer_id, third.offer_id} == {4}


def test_ingest_counts_and_snapshot_files(spark, scratch):
    pages = _pages(spark, [OFFERS, OFFERS[:2]])
    result = plan.refresh_offer_dimensions(pages, f"{scratch}/offers", f"{scratch}/caps")
    counts = {r.page_no: (r.offers_read, r.offers_kept, r.caps_produced) for r in result.counts.collect()}
    assert counts == {1: (6, 4, 3), 2: (2, 2, 0), 3: (0, 0, 0), None: (8, 6, 3)}
    lines = [json.loads(r.value) for r in spark.read.text(f"{scratch}/offers").collect()]
    assert len(lines) == 6
    four = next(o for o in lines if o["offer_id"] == 4)
    assert four["landings"] == OFFERS[3]["landings"]
    assert four["landing_id"] == "123" and four["landing_title"] is None
    assert "landing_url_preview" in four
    # a second refresh replaces the snapshot instead of appending to it
    plan.refresh_offer_dimensions(pages, f"{scratch}/offers", f"{scratch}/caps")
    assert spark.read.text(f"{scratch}/offers").count() == 6
    caps_lines = [json.loads(r.value) for r in spark.read.text(f"{scratch}/caps").collect()]
    assert len(caps_lines) == 3 and all("caps_type" in c for c in caps_lines)


KEPT = ("active", "stopped", "suspended")


def _json(value):
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def _text(value):
    """A JSON value as text: strings as themselves, numbers as a JSON parser prints them, rest as JSON."""
    if value is None:
        return None
    if isinstance(value, str):
        return value
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        return str(value)
    return _json(value)


def _blank_rule(obj, key):
    return "" if not isinstance(obj, dict) or key not in obj else _text(obj[key])


def _python_value(value):
    if value is None:
        return "None"
    if isinstance(value, bool):
        return "True" if value else "False"
    return _text(value)


def _goals(goals):
    if goals in (None, "", [], {}):
        return ""
    if isinstance(goals, dict):
        return ", ".join(f"{k}:{_python_value(v)}" for k, v in goals.items())
    if isinstance(goals, list):
        return _json(goals)
    return _json(goals) if isinstance(goals, str) else _text(goals)


def _country(country):
    if country in (None, "", []):
        return ""
    return country if isinstance(country, str) else (_json(country) if isinstance(country, list) else _text(country))


def _affiliates(affiliates):
    if not isinstance(affiliates, list) or not affiliates:
        return ""
    return ", ".join("None" if a is None else _text(a) for a in affiliates)


def brute_force_snapshots(spark, folder):
    offers, caps = [], []
    for (body,) in spark.read.parquet(os.path.join(folder, "offer_pages.parquet")).select("body").collect():
        page = json.loads(body)
        for offer in (page.get("offers") if isinstance(page, dict) else None) or []:
            if not isinstance(offer, dict) or offer.get("status") not in KEPT:
                continue
            landings = offer.get("landings")
            first = landings[0] if isinstance(landings, list) and landings else None
            landing = ["" if first is None else _blank_rule(first, k) for k in of.LANDING_KEYS]
            offer_id = offer.get("offer_id")
            offers.append((offer_id, _text(offer.get("title")), _text(offer.get("status")),
                           _text(offer.get("privacy")), *landing))
            for cap in offer.get("caps") if isinstance(offer.get("caps"), list) else []:
                cap = cap if isinstance(cap, dict) else {}
                caps.append((offer_id, *[_blank_rule(cap, k) for k in of.CAP_SCALAR_KEYS], _goals(cap.get("goals")),
                             _affiliates(cap.get("affiliates")), _country(cap.get("country"))))
    return offers, caps


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_snapshots_match_brute_force(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    offers, caps = brute_force_snapshots(spark, path)
    pages = spark.read.parquet(os.path.join(path, "offer_pages.parquet"))
    got_offers = [tuple(r) for r in plan.offer_snapshot(pages).collect()]
    got_caps = [tuple(r) for r in plan.caps_snapshot(pages).collect()]
    assert sorted(got_offers, key=repr) == sorted(offers, key=repr)
    assert sorted(got_caps, key=repr) == sorted(caps, key=repr)
