"""Data-quality audits: lookup keys, declared constraints and foreign keys.

Every audit aggregates before it compares, so the work is one partial-aggregated pass per table and the
comparisons run on key counts, not on raw rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def repeated_or_null_keys(df: DataFrame, key: Column, lookup: str) -> DataFrame:
    """``lookup, key_value, copies`` for keys present in several rows, plus one row for null keys."""
    counts = df.groupBy(key.cast("string").alias("key_value")).agg(F.count(F.lit(1)).alias("copies"))
    problems = counts.where(F.col("key_value").isNull() | (F.col("copies") > 1))
    return problems.select(F.lit(lookup).alias("lookup"), "key_value", "copies")


def lookup_key_audit(affiliates: DataFrame, advertisers: DataFrame, offers: DataFrame,
                     country_regions: DataFrame) -> DataFrame:
    """Repeated or null keys in the four lookups of the traffic report.

    Any such key breaks the report's one-match-per-row assumption: a key present k times multiplies
    the rows that join to it.
    """
    parts = [repeated_or_null_keys(affiliates, F.col("id"), "affiliates"),
             repeated_or_null_keys(advertisers, F.col("id"), "advertisers"),
             repeated_or_null_keys(offers, F.col("offer_id"), "offers"),
             repeated_or_null_keys(country_regions, F.col("country"), "country_regions")]
    return reduce(DataFrame.unionByName, parts)


def orphan_keys(fact: DataFrame, key: str, parent: DataFrame, parent_key: str, relation: str) -> DataFrame:
    """``relation, key_value, rows`` for non-null fact keys with no parent row.

    Fact keys are counted first (partial aggregation), so the anti-join compares distinct keys only.
    """
    counts = (fact.where(F.col(key).isNotNull())
              .groupBy(F.col(key).cast("bigint").alias("key_value")).agg(F.count(F.lit(1)).alias("rows")))
    parents = parent.select(F.col(parent_key).cast("bigint").alias("_parent")).where(F.col("_parent").isNotNull())
    orphans = counts.join(parents, F.col("key_value") == F.col("_parent"), "left_anti")
    return orphans.select(F.lit(relation).alias("relation"), "key_value", "rows")


def constraint_checks(df: DataFrame, table_name: str, key: str | None = None, lengths: dict | None = None,
                      money: list[str] | None = None, money_limit: str = "99999999.99") -> DataFrame:
    """Violations of declared constraints of one table: ``table_name, column_name, check, violations``.

    Checks: ``null_key`` and ``repeated_key`` for the primary key, ``too_long`` for strings longer (in
    characters) than their declared length, ``decimal_overflow`` for money above the declared precision.
    All counts come from one aggregation pass, plus one key-count aggregation for repeats.
    """
    spark = df.sparkSession
    specs: list[tuple[str, str, Column]] = []
    if key:
        specs.append((key, "null_key", F.count_if(F.col(key).isNull())))
    for column, limit in (lengths or {}).items():
        if column in df.columns:
            specs.append((column, "too_long", F.count_if(F.char_length(F.col(column)) > limit)))
    for column in money or []:
        if column in df.columns:
            specs.append((column, "decimal_overflow",
                          F.count_if(F.abs(F.col(column).cast("decimal(38,2)")) > F.lit(money_limit).cast(
                              "decimal(38,2)"))))
    parts = []
    if specs:
        counts = df.agg(*[agg.alias(f"c{i}") for i, (_, _, agg) in enumerate(specs)])
        stack = [F.struct(F.lit(col).alias("column_name"), F.lit(check).alias("check"),
                          F.col(f"c{i}").cast("bigint").alias("violations"))
                 for i, (col, check, _) in enumerate(specs)]
        parts.append(counts.select(F.explode(F.array(*stack)).alias("s")).select("s.*"))
    if key:
        repeated = (df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
                    .where(F.col("n") > 1)
                    .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("violations")))
        parts.append(repeated.select(F.lit(key).alias("column_name"), F.lit("repeated_key").alias("check"),
                                     "violations"))
    if not parts:
        return spark.createDataFrame([], "table_name string, column_name string, check string, violations bigint")
    out = reduce(DataFrame.unionByName, parts)
    return out.where(F.col("violations") > 0).select(F.lit(table_name).alias("table_name"), "column_name",
                                                      "check", "violations")
