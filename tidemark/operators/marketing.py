"""Daily affiliate traffic report operators.

The report counts clicks and de-duplicated conversions of a trailing window per 15-column grain.
Every date filter takes one explicit ``as_of`` date; dates of instants are UTC calendar dates.

Scale notes
-----------
* Window filters are half-open instant ranges, pushed into the Parquet scan.
* Aggregations run with map-side partial aggregation, so a hot affiliate or a large null group is
  combined before the shuffle instead of landing whole on one task.
* Latest-version de-duplication uses ``row_number() == 1`` over the conversion id, which Spark plans as
  a per-partition group limit before the shuffle; the null-id group therefore reaches the final task as
  at most one row per input partition.
* Lookups are joined without broadcast hints: Spark broadcasts them only below its size threshold
  (checked at planning and again at run time by adaptive execution) and shuffles them otherwise.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import UNIQUE_FLAG, full_name, on_dates, trailing_dates, utc_date

# The 15 grain columns of the report, in output order.
GRAIN = ["datestamp", "affiliate_id", "affiliate_name", "affiliate_manager", "advertiser_name",
         "account_manager", "offer_title", "offer_status", "offer_privacy", "offer_id", "country", "sub5",
         "sub6", "os", "os_version"]

# The 11 grain columns on which click and conversion aggregates are paired.
MATCH_KEYS = ["datestamp", "affiliate_id", "advertiser_name", "account_manager", "offer_title", "offer_id",
              "country", "sub5", "sub6", "os", "os_version"]

CLICK_MEASURES = ["click_count", "host_count"]
CONVERSION_MEASURES = ["earnings", "approved", "payouts", "approved_revenue", "declined_revenue",
                       "conversions_count", "declined_conversions"]
REPORT_MEASURES = CLICK_MEASURES + CONVERSION_MEASURES
MONEY_MEASURES = {"earnings", "payouts", "approved_revenue", "declined_revenue"}
MONEY_TYPE = "decimal(28,2)"

REPORT_COLUMNS = GRAIN + REPORT_MEASURES + ["region"]

# Column types of the report.
REPORT_DDL = (
    "datestamp date, affiliate_id bigint, affiliate_name string, affiliate_manager string, "
    "advertiser_name string, account_manager string, offer_title string, offer_status string, "
    "offer_privacy string, offer_id bigint, country string, sub5 string, sub6 string, os string, "
    "os_version string, click_count bigint, host_count bigint, earnings decimal(28,2), approved bigint, "
    "payouts decimal(28,2), approved_revenue decimal(28,2), declined_revenue decimal(28,2), "
    "conversions_count bigint, declined_conversions bigint, region string")

CONFIRMED = "confirmed"
DECLINED = "declined"

# Orders that pick the newest version of a conversion: newest update first, then the greater status
# text, creation time and money; nulls rank lowest. The remaining columns make the choice repeatable.
_LATEST_ORDER = ["updated_datetime", "status", "created_datetime", "income", "payouts", "earnings",
                 "advertiser_id", "affiliate_id", "offer_id", "country", "sub5", "sub6", "os", "os_version"]


def trailing_window(ts_col: str, as_of: dt.date, days: int = 7):
    """Predicate: ``ts_col`` falls on one of the UTC dates ``as_of - days`` .. ``as_of`` (both included)."""
    first, last = trailing_dates(as_of, days)
    return on_dates(ts_col, first, last)


def valid_clicks(clicks: DataFrame, in_window: Column) -> DataFrame:
    """Clicks with a click id for which ``in_window`` holds; repeats are kept."""
    return clicks.where(F.col("click_id").isNotNull() & in_window)


def window_clicks(clicks: DataFrame, as_of: dt.date, days: int = 7) -> DataFrame:
    """Clicks with a click id created inside the trailing window; repeats are kept."""
    return valid_clicks(clicks, trailing_window("created_datetime", as_of, days))


def latest_conversions(conversions: DataFrame) -> DataFrame:
    """The newest version of every conversion id over its whole history (all null ids form one group)."""
    order = [F.col(c).desc_nulls_last() for c in _LATEST_ORDER]
    rank = F.row_number().over(Window.partitionBy("conversion_id").orderBy(*order))
    return conversions.withColumn("_version_rank", rank).where(F.col("_version_rank") == 1).drop("_version_rank")


def window_conversions(conversions: DataFrame, as_of: dt.date, days: int = 7) -> DataFrame:
    """Newest conversion versions whose own creation date is inside the trailing window."""
    return newest_conversions(conversions, trailing_window("created_datetime", as_of, days))


def newest_conversions(conversions: DataFrame, in_window: Column) -> DataFrame:
    """Newest conversion versions for which ``in_window``, a test of their creation time, holds.

    De-duplication comes first and the date test applies to the chosen version only. Only ids with at
    least one version created in the window can qualify, so the full history is first cut to those ids
    with a semi-join (its build side is the window's ids, so the shuffle of the history shrinks to the
    ids that matter); the null-id group is handled on its own path because nulls never join.
    """
    # One entry per id: a smaller broadcast, or for a shuffle join the partitioning the join needs anyway.
    window_ids = (conversions.where(in_window & F.col("conversion_id").isNotNull())
                  .select("conversion_id").distinct())
    candidates = conversions.join(window_ids, "conversion_id", "left_semi")
    null_group = conversions.where(F.col("conversion_id").isNull())
    latest = latest_conversions(candidates).unionByName(latest_conversions(null_group))
    return latest.where(in_window)


def affiliate_lookup(affiliates: DataFrame) -> DataFrame:
    """``affiliate_id, affiliate_name, affiliate_manager`` from the affiliates table."""
    return affiliates.select(F.col("id").alias("_affiliate_key"), F.col("login").alias("affiliate_name"),
                             full_name("manager").alias("affiliate_manager"))


def advertiser_lookup(advertisers: DataFrame) -> DataFrame:
    """``advertiser_id, advertiser_name, account_manager`` from the advertisers table."""
    return advertisers.select(F.col("id").alias("_advertiser_key"), F.col("title").alias("advertiser_name"),
                              full_name("manager_obj").alias("account_manager"))


def offer_lookup(offers: DataFrame) -> DataFrame:
    """``offer_id, offer_title, offer_status, offer_privacy`` from the offer snapshot rows."""
    return offers.select(F.col("offer_id").alias("_offer_key"), F.col("title").alias("offer_title"),
                         F.col("status").alias("offer_status"), F.col("privacy").alias("offer_privacy"))


def enrich_traffic(df: DataFrame, affiliates: DataFrame, advertisers: DataFrame, offers: DataFrame) -> DataFrame:
    """Add ``datestamp`` and seven descriptive columns with three left lookups.

    Unmatched rows keep nulls; a lookup key present k times yields k rows, one per match.
    """
    return describe_traffic(df.withColumn("datestamp", utc_date("created_datetime")), affiliates, advertisers, offers)


def describe_traffic(df: DataFrame, affiliates: DataFrame, advertisers: DataFrame, offers: DataFrame) -> DataFrame:
    """The three left lookups of :func:`enrich_traffic`, for dated rows or counts."""
    aff = affiliate_lookup(affiliates)
    adv = advertiser_lookup(advertisers)
    off = offer_lookup(offers)
    out = (df.join(aff, F.col("affiliate_id") == F.col("_affiliate_key"), "left")
           .join(adv, F.col("advertiser_id") == F.col("_advertiser_key"), "left")
           .join(off, F.col("offer_id") == F.col("_offer_key"), "left"))
    return out.drop("_affiliate_key", "_advertiser_key", "_offer_key")


# The click columns that the report's grain is made of, before their ids are described.
CLICK_KEYS = ["datestamp", "affiliate_id", "advertiser_id", "offer_id", "country", "sub5", "sub6", "os", "os_version"]


def count_clicks(clicks: DataFrame) -> DataFrame:
    """``click_count`` (rows) and ``host_count`` (rows whose ``uniq`` is exactly ``'true'``) per :data:`CLICK_KEYS`.

    Counting comes before the lookups, so those join a few counts instead of every click.
    """
    return clicks.withColumn("datestamp", utc_date("created_datetime")).groupBy(*CLICK_KEYS).agg(
        F.count(F.lit(1)).alias("click_count"),
        F.count_if(F.col("uniq") == F.lit(UNIQUE_FLAG)).alias("host_count"))


def click_metrics(described_counts: DataFrame) -> DataFrame:
    """Clicks and unique clicks per grain, from described :func:`count_clicks`."""
    return described_counts.groupBy(*GRAIN).agg(*[F.sum(m).alias(m) for m in CLICK_MEASURES])


def conversion_metrics(enriched_conversions: DataFrame) -> DataFrame:
    """Per grain: money sums over all statuses, confirmed and declined revenue, and conversion counts.

    ``conversions_count`` and ``declined_conversions`` count distinct non-null ids. The distinct count is
    done in two partial-aggregated steps (grain + id, then grain) instead of two distinct aggregates,
    which Spark would plan with a row-tripling expand.
    """
    status = F.col("status")
    per_id = enriched_conversions.groupBy(*GRAIN, "conversion_id").agg(
        F.sum("earnings").alias("earnings"),
        F.sum("payouts").alias("payouts"),
        F.count_if(status == CONFIRMED).alias("approved"),
        F.count_if(status == DECLINED).alias("declined_rows"),
        F.sum(F.when(status == CONFIRMED, F.col("income"))).alias("approved_revenue"),
        F.sum(F.when(status == DECLINED, F.col("income"))).alias("declined_revenue"))
    has_id = F.col("conversion_id").isNotNull()
    return per_id.groupBy(*GRAIN).agg(
        F.sum("earnings").cast(MONEY_TYPE).alias("earnings"),
        F.sum("approved").cast("bigint").alias("approved"),
        F.sum("payouts").cast(MONEY_TYPE).alias("payouts"),
        F.sum("approved_revenue").cast(MONEY_TYPE).alias("approved_revenue"),
        F.sum("declined_revenue").cast(MONEY_TYPE).alias("declined_revenue"),
        F.count_if(has_id & (F.col("approved") > 0)).alias("conversions_count"),
        F.count_if(has_id & (F.col("declined_rows") > 0)).alias("declined_conversions"))


def match_clicks_conversions(click_agg: DataFrame, conversion_agg: DataFrame) -> DataFrame:
    """Pair click and conversion aggregates on :data:`MATCH_KEYS` by plain equality.

    Returns ``side`` (``both``, ``click_only``, ``conversion_only``), the 15 grain columns (from the click
    row when present, else the conversion row) and all nine measures (null where the side is absent).
    A null key never matches, so such rows come out unpaired; both inputs are already aggregated to one
    row per grain, and the join's hash partitioning over all 11 keys spreads rows that share a null key.
    """
    c = click_agg.select(*[F.col(k).alias(f"c_{k}") for k in GRAIN], *CLICK_MEASURES,
                         F.lit(True).alias("_has_click"))
    v = conversion_agg.select(*[F.col(k).alias(f"v_{k}") for k in GRAIN], *CONVERSION_MEASURES,
                              F.lit(True).alias("_has_conversion"))
    condition = reduce(lambda a, b: a & b, [F.col(f"c_{k}") == F.col(f"v_{k}") for k in MATCH_KEYS])
    paired = c.join(v, condition, "full")

    has_click = F.col("_has_click").isNotNull()
    has_conversion = F.col("_has_conversion").isNotNull()
    side = (F.when(has_click & has_conversion, F.lit("both"))
            .when(has_click, F.lit("click_only")).otherwise(F.lit("conversion_only")))
    grain = [F.when(has_click, F.col(f"c_{k}")).otherwise(F.col(f"v_{k}")).alias(k) for k in GRAIN]
    return paired.select(side.alias("side"), *grain, *REPORT_MEASURES)


def regroup_report(matched: DataFrame) -> DataFrame:
    """Regroup paired rows on all 15 grain columns, summing each measure with a missing value as 0."""
    aggs = []
    for m in REPORT_MEASURES:
        zero = F.lit(0).cast(MONEY_TYPE) if m in MONEY_MEASURES else F.lit(0).cast("bigint")
        total = F.sum(F.coalesce(F.col(m), zero))
        aggs.append((total.cast(MONEY_TYPE) if m in MONEY_MEASURES else total.cast("bigint")).alias(m))
    return matched.groupBy(*GRAIN).agg(*aggs)


def attach_region(report: DataFrame, country_regions: DataFrame) -> DataFrame:
    """Add ``region`` for an equal country (null otherwise), after aggregation."""
    regions = country_regions.select(F.col("country").alias("_region_country"), "region")
    return (report.join(regions, F.col("country") == F.col("_region_country"), "left")
            .drop("_region_country"))


def report_rows_in(report: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Report rows dated from ``first`` to ``last``, both included."""
    return report.where(F.col("datestamp").between(F.lit(first), F.lit(last)))


# Columns of a converting-rows export, in order.
EXPORT_COLUMNS = ["datestamp", "affiliate_id", "affiliate_name", "affiliate_manager", "advertiser_name",
                  "account_manager", "offer_title", "offer_id", "country", "sub5", "sub6", "click_count",
                  "host_count", "approved_revenue", "conversions_count"]


def converting_report_rows(report: DataFrame, as_of: dt.date, days: int = 7) -> DataFrame:
    """In-window report rows with approved conversions, cut to :data:`EXPORT_COLUMNS` without regrouping."""
    first, last = trailing_dates(as_of, days)
    return report_rows_in(report, first, last).where(F.col("conversions_count") > 0).select(*EXPORT_COLUMNS)


def team_scoped_rows(report: DataFrame, granted_affiliates) -> DataFrame:
    """Report rows whose affiliate is granted to a team; a null affiliate is never granted.

    ``granted_affiliates`` is a list of ids or a DataFrame with an ``affiliate_id`` column (for large
    grant tables, which are then semi-joined instead of inlined into the plan).
    """
    if isinstance(granted_affiliates, DataFrame):
        grants = granted_affiliates.select(F.col("affiliate_id").alias("_granted")).where(
            F.col("_granted").isNotNull())
        return report.join(grants, F.col("affiliate_id") == F.col("_granted"), "left_semi")
    ids = [i for i in granted_affiliates if i is not None]
    if not ids:
        return report.where(F.lit(False))
    return report.where(F.col("affiliate_id").isin(ids))


def slice_report(report: DataFrame, date_from: dt.date, date_to: dt.date, countries=None, offer_ids=None,
                 affiliate_ids=None) -> DataFrame:
    """Dashboard slice: a date range and optional value sets, ANDed; an empty or missing set filters nothing."""
    out = report_rows_in(report, date_from, date_to)
    for column, values in (("country", countries), ("offer_id", offer_ids), ("affiliate_id", affiliate_ids)):
        if not values:
            continue
        kept = [v for v in values if v is not None]
        out = out.where(F.col(column).isin(kept)) if kept else out.where(F.lit(False))
    return out


def stale_report_dates(conversions: DataFrame, days: int = 7) -> DataFrame:
    """Dates whose confirmed conversions or revenue changed after the trailing window had covered them for the last time.

    ``reported_*`` is what was known then: each conversion's newest version of those updated by the end of the window's
    last day. ``current_*`` is what its newest version says now. Versions are first reduced to the newest of each
    conversion and update date. What was known of a conversion only matters for dates on which a version of it was created,
    so it is worked out for those dates alone.
    """
    updated = F.coalesce(utc_date("updated_datetime"), F.make_date(F.lit(1), F.lit(1), F.lit(1)))
    version = F.struct(*_LATEST_ORDER)  # compares as the order in latest_conversions: nulls rank lowest
    known = conversions.where("conversion_id IS NOT NULL").groupBy("conversion_id", updated.alias("_updated")).agg(
        F.max(version).alias("_version"), F.collect_set(utc_date("created_datetime")).alias("_created"))
    dates = known.select("conversion_id", F.explode("_created").alias("datestamp")).distinct()
    seen = F.when(F.date_diff("_updated", "datestamp") <= days, F.col("_version"))
    states = known.join(dates, "conversion_id").groupBy("conversion_id", "datestamp").agg(
        F.max(seen).alias("reported"), F.max("_version").alias("current"))

    def measured(state: str) -> list[Column]:
        counts = ((utc_date(F.col(f"{state}.created_datetime")) == F.col("datestamp"))
                  & (F.col(f"{state}.status") == CONFIRMED))
        revenue = F.coalesce(F.sum(F.when(counts, F.col(f"{state}.income"))), F.lit(0))
        return [F.count_if(counts).alias(f"{state}_conversions"), revenue.cast(MONEY_TYPE).alias(f"{state}_revenue")]

    totals = states.groupBy("datestamp").agg(*measured("reported"), *measured("current"))
    changed = totals.where("reported_conversions != current_conversions OR reported_revenue != current_revenue")
    return changed.select("datestamp", "reported_conversions", "current_conversions", "reported_revenue", "current_revenue")


# Conversions are traced to clicks that are equal in all of these; null equals null.
TRACE_KEYS = ["advertiser_id", "affiliate_id", "offer_id", "country", "sub5", "sub6", "os", "os_version"]


def busy_trace_groups(rows: DataFrame, group: Column, most: int) -> DataFrame:
    """The ``most`` groups with the most ``rows``, so any other has less than that part of all rows."""
    counts = rows.groupBy(group.alias("_group")).count()
    return counts.orderBy(F.desc("count"), "_group").limit(most).select("_group", F.lit(True).alias("_busy"))


def trace_conversions(conversions: DataFrame, clicks: DataFrame) -> DataFrame:
    """Each conversion's newest version with the newest equal click that is not later than its creation.

    Clicks and conversions are laid out in time within each key, where a conversion takes the last click before it. Keys that
    could outgrow a shuffle partition are laid out date by date, and the last click of every date is carried on to later
    dates, so a busy key is split and no click is too old. Keys are counted in groups, a hundred for each partition.
    """
    latest = latest_conversions(conversions.where("conversion_id IS NOT NULL"))
    latest = latest.select(*TRACE_KEYS, F.col("created_datetime").alias("at"), "conversion_id", "status")
    candidates = clicks.where("click_id IS NOT NULL AND created_datetime IS NOT NULL").select(
        *TRACE_KEYS, F.col("created_datetime").alias("at"), "click_id")

    partitions = int(clicks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    group = F.pmod(F.xxhash64(*TRACE_KEYS), F.lit(100 * partitions))
    busy = busy_trace_groups(clicks.select(*TRACE_KEYS).union(conversions.select(*TRACE_KEYS)), group, partitions)
    rows = latest.unionByName(candidates, allowMissingColumns=True).withColumn("_group", group)
    rows = rows.join(F.broadcast(busy), "_group", "left").withColumn("_date", F.when(F.col("_busy"), utc_date("at")))
    rows = rows.drop("_group", "_busy")

    click = F.when(F.col("click_id").isNotNull(), F.struct(F.col("at").alias("clicked_at"), "click_id"))
    by_date = rows.where("_date IS NOT NULL").groupBy(*TRACE_KEYS, "_date").agg(F.max(click).alias("click"))
    dates_before = Window.partitionBy(*TRACE_KEYS).orderBy("_date").rowsBetween(Window.unboundedPreceding, -1)
    carried = by_date.withColumn("click", F.last("click", ignorenulls=True).over(dates_before)).where("click IS NOT NULL")
    carried = carried.select(*TRACE_KEYS, "_date", F.col("click.clicked_at").alias("at"), "click.click_id")

    # Clicks have no conversion id, so they come before the conversions of the same instant.
    so_far = (Window.partitionBy(*TRACE_KEYS, "_date").orderBy("at", F.asc_nulls_first("conversion_id"), "click_id")
              .rowsBetween(Window.unboundedPreceding, 0))
    traced = rows.unionByName(carried, allowMissingColumns=True).withColumn(
        "_found", F.when(F.col("at").isNotNull(), F.last(click, ignorenulls=True).over(so_far)))
    seconds = (F.unix_micros("at") - F.unix_micros("_found.clicked_at")) / F.lit(1_000_000.0)
    return traced.where("conversion_id IS NOT NULL").select(
        "conversion_id", "affiliate_id", "offer_id", "status", F.col("at").alias("converted_at"), "_found.click_id",
        "_found.clicked_at", seconds.alias("seconds_to_convert"))
