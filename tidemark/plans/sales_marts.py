"""Daily sales-mart build: raw extract -> raw table -> staging view -> dimensions and fact.

Every run replaces each object (tables overwritten with their schema, the view re-created), so two runs
on the same extract give the same tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import marts
from tidemark.operators.keys import dense_row_numbers
from tidemark.session import checkpoint_root
from tidemark.sinks.files import MINIMAL_QUOTING_CSV, publish_view, replace_table


@dataclass
class SalesMarts:
    """Names of the published objects and the count of order dates that did not parse."""

    raw_table: str
    staging_view: str
    dim_customers: str
    dim_products: str
    fact_sales: str
    unparseable_order_dates: int


def build_sales_marts(spark: SparkSession, raw: DataFrame, namespace: str, location: str | None = None) -> SalesMarts:
    """Publish ``raw_sales`` (table), ``stg_sales`` (view), ``dim_customers``, ``dim_products``, ``fact_sales``.

    ``location`` is the folder that holds the namespace's tables; without it the session's warehouse
    folder is used.
    """
    if location:
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}` LOCATION '{location.rstrip('/')}/{namespace}.db'")
    raw_table = replace_table(spark, raw, namespace, "raw_sales", location)
    view = publish_view(spark, namespace, "stg_sales", marts.stage_sales_view_sql(raw_table))
    staged = spark.table(view)
    customers = replace_table(spark, marts.dim_customers(staged), namespace, "dim_customers", location)
    products = replace_table(spark, marts.dim_products(staged), namespace, "dim_products", location)
    fact = replace_table(spark, marts.fact_sales(staged), namespace, "fact_sales", location)
    bad = marts.unparseable_dates(spark.table(raw_table)).first()["unparseable_order_dates"]
    return SalesMarts(raw_table, view, customers, products, fact, int(bad))


def export_sorted_sales(staged: DataFrame, folder: str) -> DataFrame:
    """Write staged sales as one headed CSV in date order; return its rows numbered in file order.

    The sort itself is a distributed range sort; only the write of the single file is one task. The rows
    are read back from the file and numbered by the same order (rows equal in both sort keys are equal in
    every column), so ``row_num`` follows the file.
    """
    spark = staged.sparkSession
    checkpoint_root(spark)
    # The range sort runs in parallel and is checkpointed; the single writer then only concatenates the
    # sorted partitions in order.
    ordered = marts.sort_sales_by_date(staged).checkpoint(eager=True)
    ordered.coalesce(1).write.mode("overwrite").options(**MINIMAL_QUOTING_CSV).csv(folder)
    back = (spark.read.schema("order_id bigint, customer_id bigint, product_id bigint, quantity bigint, "
                              "order_date date")
            .option("header", "true").option("dateFormat", "yyyy-MM-dd").csv(folder))
    order = [F.col("order_date").asc_nulls_first(), F.col("order_id").asc_nulls_first()]
    numbered = dense_row_numbers(back, order, "row_num")
    return numbered.select("row_num", "order_id", "customer_id", "product_id", "quantity", "order_date")
