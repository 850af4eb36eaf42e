"""Nightly order-warehouse build.

Steps: validate the landing rows once (staged), quarantine rejects with a reason, conform and replace the
store and customer dimensions, write a date dimension covering the fact's years, move orders dated before
their store opened, assign dense order keys, audit foreign keys and declared constraints, and replace
the published fact. Every output is replaced, never appended, so a rerun gives the same tables.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.functions.columns import date_key
from tidemark.operators import quality
from tidemark.operators.keys import dense_row_numbers
from tidemark.operators import warehouse as wh
from tidemark.session import scratch_folder


def warehouse_constraint_violations(stores_dim: DataFrame, customers_dim: DataFrame, products: DataFrame,
                                    fact: DataFrame) -> DataFrame:
    """Null or repeated keys, over-long strings and money overflow of the warehouse tables."""
    parts = [
        quality.constraint_checks(stores_dim, "conform_store_dimension", "store_id", wh.DECLARED_LENGTHS),
        quality.constraint_checks(customers_dim, "conform_shopper_dimension", "customer_id", wh.DECLARED_LENGTHS),
        quality.constraint_checks(products, "products", "product_id", wh.DECLARED_LENGTHS, ["unit_price"],
                                  wh.MONEY_LIMIT),
        quality.constraint_checks(fact, "load_store_landing", None, wh.DECLARED_LENGTHS, wh.MONEY_FIELDS,
                                  wh.MONEY_LIMIT),
    ]
    return reduce(DataFrame.unionByName, parts)


def read_published_fact(spark, out: str) -> DataFrame:
    """The published order fact (its ``order_month`` folders are a storage detail and are not returned)."""
    fact = spark.read.schema(f"{schemas.FACT_ORDERS}, order_month int").parquet(f"{out.rstrip('/')}/fact_orders")
    return fact.drop("order_month")


@dataclass
class WarehouseBuild:
    """Paths of the build's outputs and the published fact read back."""

    out: str
    fact: DataFrame
    quarantine: DataFrame
    orphan_keys: DataFrame
    violations: DataFrame


def build_order_warehouse(landing: DataFrame, stores: DataFrame, shoppers: DataFrame, products: DataFrame,
                          out: str) -> WarehouseBuild:
    """Build and publish the order warehouse under ``out``."""
    spark = landing.sparkSession
    out = out.rstrip("/")

    staged_path = scratch_folder(spark, "landing-validated")
    wh.validate_landing(landing).write.mode("overwrite").parquet(staged_path)
    validated = spark.read.parquet(staged_path)

    wh.quarantined_rows(validated).write.mode("overwrite").parquet(f"{out}/landing_quarantine")
    loaded = wh.loaded_fact(validated)

    stores_dim = wh.conform_store_dimension(stores)
    customers_dim = wh.conform_shopper_dimension(shoppers)
    stores_dim.write.mode("overwrite").parquet(f"{out}/dim_store")
    customers_dim.write.mode("overwrite").parquet(f"{out}/dim_customer")
    products.write.mode("overwrite").parquet(f"{out}/dim_product")
    stores_dim = spark.read.schema(schemas.DIM_STORE).parquet(f"{out}/dim_store")

    corrected = wh.correct_order_dates(loaded, stores_dim)
    years = corrected.agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi")).first()
    if years["lo"] is not None:
        dates = wh.date_dimension(spark, dt.date(years["lo"].year, 1, 1), dt.date(years["hi"].year, 12, 31))
    else:
        dates = spark.createDataFrame([], wh.DATE_DIMENSION_DDL)
    dates.write.mode("overwrite").parquet(f"{out}/dim_date")
    dates = spark.read.parquet(f"{out}/dim_date")

    # Keys follow the loaded (uncorrected) date, then store, file and line; numbering the corrected rows
    # directly avoids joining the keys back to the fact.
    key_order = [F.col(c).asc_nulls_first() for c in ("_loaded_date_id", "store_id", "file_name", "line_no")]
    keyed = dense_row_numbers(corrected.withColumn("_loaded_date_id", date_key("original_date")), key_order,
                              "order_id")
    fact = keyed.select("order_id", "date_id", "customer_id", "product_id", "store_id", "quantity_ordered",
                        *wh.MONEY_FIELDS)

    orphans = reduce(DataFrame.unionByName, [
        quality.orphan_keys(loaded, "product_id", products, "product_id", "product"),
        quality.orphan_keys(loaded, "store_id", stores_dim, "store_id", "store"),
        quality.orphan_keys(loaded, "customer_id", customers_dim, "customer_id", "customer"),
        quality.orphan_keys(fact, "date_id", dates, "date_id", "date")])
    orphans.write.mode("overwrite").parquet(f"{out}/audit_orphan_keys")
    warehouse_constraint_violations(stores_dim, customers_dim, products, loaded).write.mode("overwrite").parquet(
        f"{out}/audit_constraint_violations")

    # Partitioned by order month so date-bounded readers prune folders; the rows arrive range-ordered by
    # date from the key assignment, so each task writes only a few month folders.
    (fact.withColumn("order_month", (F.col("date_id") / 100).cast("int"))
     .write.mode("overwrite").partitionBy("order_month").parquet(f"{out}/fact_orders"))
    return WarehouseBuild(
        out=out,
        fact=read_published_fact(spark, out),
        quarantine=spark.read.parquet(f"{out}/landing_quarantine"),
        orphan_keys=spark.read.parquet(f"{out}/audit_orphan_keys"),
        violations=spark.read.parquet(f"{out}/audit_constraint_violations"))
