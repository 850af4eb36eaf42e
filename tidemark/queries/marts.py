"""Sales-mart queries over a folder of Parquet tables (reads ``raw_sales``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import marts
from tidemark.plans.sales_marts import build_sales_marts as build, export_sorted_sales
from tidemark.session import scratch_folder, use_utc
from tidemark.sources.tables import read_table, scan_table

NAMESPACE = "sales_mart"


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "raw_sales")


def stage_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw sales with the order date typed; nothing filtered."""
    return marts.stage_sales(_raw(spark, data_dir))


def mart_dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customers of the staged sales with a generated label."""
    return marts.dim_customers(stage_sales(spark, data_dir))


def mart_dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct products of the staged sales with a generated label."""
    return marts.dim_products(stage_sales(spark, data_dir))


def build_sales_marts(spark: SparkSession, data_dir: str, namespace: str = NAMESPACE,
                      location: str | None = None) -> DataFrame:
    """Run the mart build and return the published sales fact."""
    location = location or scratch_folder(spark, "sales-mart")
    result = build(spark, _raw(spark, data_dir), namespace, location)
    return scan_table(spark, result.fact_sales)


def sales_export_sorted(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Export staged sales as one headed CSV in date order; the file's rows numbered in order."""
    folder = folder or scratch_folder(spark, "sales-export")
    return export_sorted_sales(stage_sales(spark, data_dir), folder)


_STAGE = """
staged AS (
  SELECT order_id, customer_id, product_id, quantity,
         CASE WHEN regexp_matches(trim(order_date, E' \\t\\n\\r\\f\\v'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
              THEN TRY_CAST(trim(order_date, E' \\t\\n\\r\\f\\v') AS DATE) END AS order_date
  FROM raw_sales
)"""

STAGE_SALES_SQL = f"WITH {_STAGE} SELECT * FROM staged"
BUILD_SALES_MARTS_SQL = STAGE_SALES_SQL
MART_DIM_CUSTOMERS_SQL = (f"WITH {_STAGE} SELECT DISTINCT customer_id, 'Customer ' || CAST(customer_id AS VARCHAR) "
                          "AS customer_name FROM staged")
MART_DIM_PRODUCTS_SQL = (f"WITH {_STAGE} SELECT DISTINCT product_id, 'Product ' || CAST(product_id AS VARCHAR) "
                         "AS product_name FROM staged")
SALES_EXPORT_SORTED_SQL = (f"WITH {_STAGE} SELECT row_number() OVER (ORDER BY order_date ASC NULLS FIRST, "
                           "order_id ASC NULLS FIRST) AS row_num, * FROM staged")
