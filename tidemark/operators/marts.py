"""Daily sales-mart models: staging, two dimensions and the sales fact.

The staging step is one SQL select list, so the DataFrame and the published view share one definition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import id_label

# Staging: five columns; the order date is typed as a date only when, after trimming surrounding blanks,
# it is yyyy-MM-dd naming a real calendar day. Nothing is filtered.
STAGE_SALES_SELECT = [
    "order_id",
    "customer_id",
    "product_id",
    "quantity",
    "CASE WHEN regexp_replace(order_date, '^\\\\s+|\\\\s+$', '') RLIKE '^[0-9]{4}-[0-9]{2}-[0-9]{2}$' "
    "THEN try_to_date(regexp_replace(order_date, '^\\\\s+|\\\\s+$', ''), 'yyyy-MM-dd') END AS order_date",
]


def stage_sales(raw: DataFrame) -> DataFrame:
    """One row per raw sales row with ``order_date`` as a date (null when it is not a valid ISO date)."""
    return raw.selectExpr(*STAGE_SALES_SELECT)


def stage_sales_view_sql(raw_table: str) -> str:
    """The staging definition as a SELECT over ``raw_table``, for a persistent view."""
    return f"SELECT {', '.join(STAGE_SALES_SELECT)} FROM {raw_table}"


def dim_customers(staged: DataFrame) -> DataFrame:
    """Distinct customer ids (a null id once) with the label ``Customer <id>``."""
    return staged.select("customer_id").distinct().select(
        "customer_id", id_label("Customer ", "customer_id").alias("customer_name"))


def dim_products(staged: DataFrame) -> DataFrame:
    """Distinct product ids (a null id once) with the label ``Product <id>``."""
    return staged.select("product_id").distinct().select(
        "product_id", id_label("Product ", "product_id").alias("product_name"))


def fact_sales(staged: DataFrame) -> DataFrame:
    """The five-column sales fact: every staged row, duplicates kept."""
    return staged.select("order_id", "customer_id", "product_id", "quantity", "order_date")


def unparseable_dates(raw: DataFrame) -> DataFrame:
    """Count of rows with an order date text that did not become a date (null text included)."""
    staged = stage_sales(raw)
    return staged.agg(F.count_if(F.col("order_date").isNull()).alias("unparseable_order_dates"))


def sort_sales_by_date(staged: DataFrame) -> DataFrame:
    """Staged sales in ascending ``order_date`` then ``order_id`` order, nulls first.

    A global sort: Spark range-partitions on the two keys after sampling them, so each task sorts its
    own key range and the output files come out in order.
    """
    return staged.orderBy(F.col("order_date").asc_nulls_first(), F.col("order_id").asc_nulls_first())
