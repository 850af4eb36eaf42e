"""Marketing dashboard measures served from the daily traffic report.

All of them aggregate report rows (already one row per grain), so they are cheap next to the report
itself; rates are doubles and null where their denominator is zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import safe_ratio

# Daily metrics an alert rule may name.
DAILY_METRICS = ["clicks", "unique_clicks", "conversions", "approved_revenue", "payouts", "conversion_rate",
                 "unique_click_rate"]
# Metrics compared against an earlier day.
TREND_METRICS = ["clicks", "conversions", "approved_revenue"]


def _sums() -> list[Column]:
    return [F.sum("click_count").cast("bigint").alias("clicks"),
            F.sum("host_count").cast("bigint").alias("unique_clicks"),
            F.sum("conversions_count").cast("bigint").alias("conversions"),
            F.sum("approved_revenue").cast("decimal(38,2)").alias("approved_revenue"),
            F.sum("payouts").cast("decimal(38,2)").alias("payouts")]


def _rates(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "conversion_rate": safe_ratio(F.col("conversions"), F.col("clicks")),
        "unique_click_rate": safe_ratio(F.col("unique_clicks"), F.col("clicks")),
    })


def daily_performance(report: DataFrame) -> DataFrame:
    """Per date: clicks, unique clicks, conversions, revenue, payouts and the two rates."""
    return _rates(report.groupBy("datestamp").agg(*_sums()))


def campaign_effectiveness(report: DataFrame) -> DataFrame:
    """The daily measures per (offer, affiliate) over all report rows."""
    return _rates(report.groupBy("offer_id", "affiliate_id").agg(*_sums()))


def geographic_performance(report: DataFrame) -> DataFrame:
    """Measures per (region, country), per region and in total, told apart by ``level``.

    A rollup keeps one pass over the report; ``grouping_id`` separates subtotals from null keys.
    """
    rolled = report.rollup("region", "country").agg(*_sums(), F.grouping_id().alias("_gid"))
    level = (F.when(F.col("_gid") == 0, F.lit("country"))
             .when(F.col("_gid") == 1, F.lit("region")).otherwise(F.lit("total")))
    out = rolled.select(level.alias("level"), "region", "country", "clicks", "unique_clicks", "conversions",
                        "approved_revenue", "payouts")
    return _rates(out)


def advertiser_roi(report: DataFrame) -> DataFrame:
    """Revenue, conversions and payouts per advertiser; ``roi`` = (revenue - payouts) / payouts."""
    agg = report.groupBy("advertiser_name").agg(
        F.sum("approved_revenue").cast("decimal(38,2)").alias("approved_revenue"),
        F.sum("conversions_count").cast("bigint").alias("conversions"),
        F.sum("payouts").cast("decimal(38,2)").alias("payouts"))
    return agg.withColumn("roi", safe_ratio(F.col("approved_revenue") - F.col("payouts"), F.col("payouts")))


def _long_metrics(daily: DataFrame, metrics: list[str]) -> DataFrame:
    typed = daily.select("datestamp", *[F.col(m).cast("double").alias(m) for m in metrics])
    return typed.unpivot("datestamp", metrics, "metric", "value")


def kpi_threshold_breaches(daily: DataFrame, rules) -> DataFrame:
    """One row per (date, metric, bound) where a day's metric is strictly outside a rule's bounds.

    ``rules`` is a list of ``(metric, low, high)`` with either bound optional. The rule table is as large
    as that list, so it is broadcast to the daily rows.
    """
    spark = daily.sparkSession
    unknown = sorted({r[0] for r in rules} - set(DAILY_METRICS))
    if unknown:
        raise ValueError(f"unknown dashboard metrics in rules: {unknown}")
    rule_rows = [(m, None if lo is None else float(lo), None if hi is None else float(hi)) for m, lo, hi in rules]
    rule_df = spark.createDataFrame(rule_rows, "metric string, low double, high double")
    values = _long_metrics(daily, DAILY_METRICS)
    joined = values.join(F.broadcast(rule_df), "metric")
    low = joined.where(F.col("value") < F.col("low")).select(
        "datestamp", "metric", F.lit("low").alias("bound"), "value", F.col("low").alias("threshold"))
    high = joined.where(F.col("value") > F.col("high")).select(
        "datestamp", "metric", F.lit("high").alias("bound"), "value", F.col("high").alias("threshold"))
    return low.unionByName(high).dropDuplicates(["datestamp", "metric", "bound", "threshold"])


def period_over_period(daily: DataFrame, lag_days: int) -> DataFrame:
    """Each day's clicks, conversions and revenue against the same metric exactly ``lag_days`` earlier.

    The prior value comes from an equi-join on the shifted calendar date, so a missing day gives null
    instead of the nearest earlier row.
    """
    if lag_days < 1:
        raise ValueError("lag_days must be at least 1")
    current = _long_metrics(daily, TREND_METRICS)
    prior = current.select(F.date_add("datestamp", lag_days).alias("datestamp"), "metric",
                           F.col("value").alias("prior"))
    joined = current.join(prior, ["datestamp", "metric"], "left")
    change = F.col("value") - F.col("prior")
    return joined.select(
        "datestamp", "metric", "value", "prior", change.alias("change"),
        F.when(F.col("prior") != 0, change / F.col("prior") * 100).alias("change_pct"))
