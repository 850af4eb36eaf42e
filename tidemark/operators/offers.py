"""Offer dimension refresh: parse fetched offers, keep live ones, flatten landings and explode caps.

Offers are loosely typed JSON: keys may be absent or null, ids may be numbers or strings, and cap goals
may be an object, a list or null. Numbers are marked before the parse so that they print as written (see
:mod:`tidemark.functions.json_fields`), and goals are also read as variants, which tell booleans from texts. No Python runs
per row.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import utc_midnight
from tidemark.functions.json_fields import (as_written, field_or_blank, format_pairs, is_number, json_array, json_object,
                                            json_text_map, variant_kind)

# Offer statuses the snapshot keeps (exact, case-sensitive).
KEPT_STATUSES = ("active", "stopped", "suspended")

# Landing keys, in the order of the flattened output columns.
LANDING_KEYS = ("url_preview", "id", "title", "type", "url")

# Cap keys rendered with the absent-is-blank rule, in output column order.
CAP_SCALAR_KEYS = ("period", "type", "value", "goal_type", "affiliate_type", "country_type")

OFFER_COLUMNS = ["offer_id", "title", "status", "privacy"]
LANDING_COLUMNS = [f"landing_{k}" for k in LANDING_KEYS]
USED_TYPE = "decimal(28,2)"
CAP_COLUMNS = [f"caps_{k}" for k in CAP_SCALAR_KEYS] + ["caps_goals", "caps_affiliates", "caps_country"]


def parse_offers(elements: DataFrame) -> DataFrame:
    """Typed offer columns next to each offer's text.

    Input: ``page_no``, ``position``, ``offer_json`` (see :func:`tidemark.sources.offers.offer_elements`).
    Output adds ``offer_id, title, status, privacy`` (absent or null gives null) and the parsed fields that the other
    operators use.
    """
    fields = F.col("_fields")
    parsed = elements.select("page_no", "position", "offer_json", json_text_map("offer_json").alias("_fields"))
    return parsed.select(
        "page_no", "position", "offer_json", as_written(fields.getItem("offer_id")).try_cast("bigint").alias("offer_id"),
        *[as_written(fields.getItem(k)).alias(k) for k in ("title", "status", "privacy")], "_fields")


def offers_by_status(offers: DataFrame, statuses=KEPT_STATUSES) -> DataFrame:
    """Offers whose status is exactly one of ``statuses``."""
    return offers.where(F.col("status").isin(list(statuses)))


def flatten_first_landing(offers: DataFrame) -> DataFrame:
    """Add ``landing_url_preview, landing_id, landing_title, landing_type, landing_url`` from the first landing.

    A key absent from the first landing gives ``''``, an explicit null stays null, numbers print as JSON.
    Absent, null or empty ``landings`` give ``''`` in all five; later landings are ignored.
    """
    first = F.get(json_array(F.col("_fields").getItem("landings")), 0)
    with_first = offers.withColumn("_landing", json_text_map(first))
    landing_cols = [field_or_blank(F.col("_landing"), key).alias(f"landing_{key}") for key in LANDING_KEYS]
    return with_first.select(*[c for c in offers.columns], *landing_cols)


def _goals_text(cap_typed: Column, cap_fields: Column) -> Column:
    goals = cap_typed.getItem("goals")
    kind = variant_kind(goals)
    raw = cap_fields.getItem("goals")
    as_object = json_object(raw)
    return (F.when(goals.isNull() | (kind == "VOID"), F.lit(""))
            .when(kind.startswith("OBJECT"),
                  F.when(F.size(as_object) > 0, format_pairs(as_object, json_text_map(raw))).otherwise(F.lit("")))
            .when(kind.startswith("ARRAY"), F.when(F.size(json_array(raw)) > 0, raw).otherwise(F.lit("")))
            .when((kind == "STRING") & (raw == ""), F.lit(""))
            .when((kind == "STRING") & ~is_number(raw), F.to_json(goals))
            .otherwise(raw))


def _affiliates_text(cap_fields: Column) -> Column:
    return F.coalesce(F.array_join(json_array(cap_fields.getItem("affiliates")), ", ", "None"), F.lit(""))


def _country_text(cap_typed: Column, cap_fields: Column) -> Column:
    country = cap_typed.getItem("country")
    kind = variant_kind(country)
    raw = cap_fields.getItem("country")
    return (F.when(country.isNull() | (kind == "VOID"), F.lit(""))
            .when(kind == "STRING", country.cast("string"))
            .when(kind.startswith("ARRAY"), F.when(F.size(json_array(raw)) > 0, raw).otherwise(F.lit("")))
            .otherwise(raw))


def parse_caps(offers: DataFrame) -> DataFrame:
    """One row per cap of each offer: ``page_no, offer_id`` and the cap's parsed fields, ``_cap`` and ``_cap_fields``.

    Offers with absent, null or empty caps produce no row.
    """
    caps = offers.select("page_no", "offer_id",
                         F.explode(json_array(F.col("_fields").getItem("caps"))).alias("_cap_json"))
    return caps.select("page_no", "offer_id", json_object("_cap_json").alias("_cap"),
                       json_text_map("_cap_json").alias("_cap_fields"))


def explode_offer_caps(offers: DataFrame) -> DataFrame:
    """One row per cap of each offer: ``page_no, offer_id`` and the nine ``caps_*`` text columns."""
    cap, fields = F.col("_cap"), F.col("_cap_fields")
    return parse_caps(offers).select(
        "page_no", "offer_id", *[field_or_blank(fields, key).alias(f"caps_{key}") for key in CAP_SCALAR_KEYS],
        as_written(_goals_text(cap, fields)).alias("caps_goals"),
        as_written(_affiliates_text(fields)).alias("caps_affiliates"),
        as_written(_country_text(cap, fields)).alias("caps_country"))


def offer_snapshot_lines(flat: DataFrame) -> DataFrame:
    """One JSON object per offer: every field of the source offer plus the five landing columns, nulls written.

    The offer's own text is kept as delivered (the original ``landings`` array included) and the landing
    columns are appended as extra keys.
    """
    extra = F.to_json(F.struct(*[F.col(c) for c in LANDING_COLUMNS]), {"ignoreNullFields": "false"})
    body = F.regexp_replace(as_written(F.col("offer_json")), r"\}\s*$", "")
    separator = F.when(F.size(F.col("_fields")) > 0, F.lit(",")).otherwise(F.lit(""))
    return flat.select(F.concat(body, separator, F.substring(extra, 2, 1 << 30)).alias("value"))


def ingest_counts(pages_read: DataFrame, kept: DataFrame, caps: DataFrame) -> DataFrame:
    """Offers read, kept and caps produced per page, plus a total row with a null ``page_no``.

    ``pages_read`` has ``page_no, offers_read``; ``kept`` and ``caps`` carry ``page_no`` per row.
    """
    kept_per_page = kept.groupBy("page_no").agg(F.count(F.lit(1)).alias("offers_kept"))
    caps_per_page = caps.groupBy("page_no").agg(F.count(F.lit(1)).alias("caps_produced"))
    per_page = (pages_read
                .join(kept_per_page, "page_no", "left")
                .join(caps_per_page, "page_no", "left")
                .select("page_no", "offers_read",
                        F.coalesce("offers_kept", F.lit(0)).cast("bigint").alias("offers_kept"),
                        F.coalesce("caps_produced", F.lit(0)).cast("bigint").alias("caps_produced")))
    total = per_page.agg(
        F.lit(None).cast("bigint").alias("page_no"),
        F.coalesce(F.sum("offers_read"), F.lit(0)).cast("bigint").alias("offers_read"),
        F.coalesce(F.sum("offers_kept"), F.lit(0)).cast("bigint").alias("offers_kept"),
        F.coalesce(F.sum("caps_produced"), F.lit(0)).cast("bigint").alias("caps_produced"))
    return per_page.unionByName(total)


# What a cap counts, and how much of the past: the periods that hold one date lie in one another only in part (a week can
# begin in the month before), so traffic is summed for each.
CAP_TYPES = ("clicks", "conversions", "budget")
CAP_PERIODS = ("day", "week", "month", "all")


def period_traffic(clicks: DataFrame, latest_conversions: DataFrame, as_of: dt.date) -> DataFrame:
    """Clicks, confirmed conversions and their payouts up to ``as_of``, per offer, affiliate, country, type and period.

    ``used`` has one row for each, so that caps are compared with a few sums and never with clicks.
    """
    starts = {"day": as_of, "week": as_of - dt.timedelta(days=as_of.weekday()), "month": as_of.replace(day=1)}
    created = F.col("created_datetime")
    until = created < F.lit(utc_midnight(as_of + dt.timedelta(days=1)))
    keys = ["offer_id", "affiliate_id", "country"]

    def sums(rows: DataFrame, kind: str, amount: Column) -> DataFrame:
        amount = amount.cast(USED_TYPE)
        totals = [F.sum(F.when(created >= F.lit(utc_midnight(starts[p])), amount) if p in starts else amount).alias(p)
                  for p in CAP_PERIODS]
        per_key = rows.where(until).groupBy(*keys).agg(*totals)
        return per_key.select(*keys, F.lit(kind).alias("type"),
                              F.explode(F.create_map(*[x for p in CAP_PERIODS for x in (F.lit(p), F.col(p))])).alias("period", "used"))

    confirmed = latest_conversions.where(F.col("status") == "confirmed")
    parts = [sums(clicks.where(F.col("click_id").isNotNull()), "clicks", F.lit(1)), sums(confirmed, "conversions", F.lit(1)),
             sums(confirmed, "budget", F.col("payouts"))]
    return reduce(DataFrame.unionByName, parts).where("used IS NOT NULL")


def cap_usage(offers: DataFrame, traffic: DataFrame) -> DataFrame:
    """Each numeric cap of ``offers`` with what :func:`period_traffic` used of it; a cap without traffic used 0.

    A cap that names affiliates or countries only counts theirs. Equal caps of an offer are one.
    """
    cap, fields = F.col("_cap"), F.col("_cap_fields")
    country = fields.getItem("country")
    listed = variant_kind(cap.getItem("country")).startswith("ARRAY")
    caps = parse_caps(offers).where(is_number(fields.getItem("value"))).select(
        "offer_id", fields.getItem("type").alias("caps_type"), fields.getItem("period").alias("caps_period"),
        as_written(fields.getItem("value")).cast("double").alias("caps_value"),
        as_written(_affiliates_text(fields)).alias("caps_affiliates"),
        as_written(_country_text(cap, fields)).alias("caps_country"),
        F.transform(json_array(fields.getItem("affiliates")), lambda a: as_written(a).try_cast("bigint")).alias("_affiliates"),
        F.when(listed, json_array(country)).when(country != "", F.array(country)).alias("_countries"))
    caps = caps.where(F.col("caps_type").isin(*CAP_TYPES) & F.col("caps_period").isin(*CAP_PERIODS)).distinct()

    def allowed(names: str, value: str) -> Column:
        return F.coalesce(F.size(names) <= 0, F.lit(True)) | F.coalesce(F.array_contains(names, F.col(value)), F.lit(False))

    traffic = traffic.withColumnRenamed("offer_id", "_offer")
    matches = ((F.col("offer_id") == F.col("_offer")) & (F.col("caps_type") == F.col("type"))
               & (F.col("caps_period") == F.col("period")) & allowed("_affiliates", "affiliate_id")
               & allowed("_countries", "country"))
    shown = ["offer_id", "caps_type", "caps_period", "caps_value", "caps_affiliates", "caps_country"]
    used = caps.join(traffic, matches, "left").groupBy(*shown).agg(
        F.coalesce(F.sum("used"), F.lit(0)).cast(USED_TYPE).alias("used"))
    return used.withColumn("is_reached", F.col("used").cast("double") >= F.col("caps_value"))
