"""Incremental load of delivered store files, and sales measures kept current from its changes.

Each run loads only the deliveries that count and are not loaded yet. Of each file the latest delivery counts. Its rows
go into a folder of their own under ``orders``, and the run ends by recording what it loaded and what that replaces in
``deliveries``. Readers take the orders of recorded, unreplaced deliveries. So no stored row is ever rewritten, a corrected
file replaces its earlier rows the moment it is recorded, and what an interrupted run left behind counts for nothing: the
next run writes over it.

Sales measures are sums, so the orders of a new delivery are added to them and those of a replaced one taken out. Each
run's changes are stored next to the measures, a few rows per day and attribute, and the measures are their total.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import warehouse as wh
from tidemark.session import scratch_folder
from tidemark.sources.landing import landing_lines

DELIVERIES_DDL = "run int, delivery_id long, file_name string, delivered_at timestamp, replaces long"
FACT_DDL = ("delivery_id long, file_name string, line_no int, date_id int, product_id bigint, store_id bigint, "
            "customer_id bigint, quantity_ordered int, order_amount decimal(10,2), discount_amount decimal(10,2), "
            "shipping_cost decimal(10,2), total_amount decimal(10,2)")
REJECTED_DDL = "delivery_id long, file_name string, line_no int, reason string, " + ", ".join(
    f"{field} string" for field in wh.LANDING_FIELDS)
LINE_KEYS = ("delivery_id", "file_name", "line_no")

MEASURES = ["orders", "quantity", *wh.MONEY_FIELDS]
CHANGES_DDL = ("dimension string, member string, order_date date, orders bigint, quantity bigint, "
               + ", ".join(f"{m} {wh.SUM_TYPE}" for m in wh.MONEY_FIELDS))


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``, empty if nothing was written there yet."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def loaded_deliveries(spark: SparkSession, out: str) -> DataFrame:
    """Every delivery loaded so far, with the run that loaded it and the delivery of the same file that it replaced."""
    return _read(spark, f"{out}/deliveries", DELIVERIES_DDL)


def current_deliveries(spark: SparkSession, out: str) -> DataFrame:
    """The loaded deliveries that no later one has replaced."""
    loaded = loaded_deliveries(spark, out)
    replaced = loaded.select(F.col("replaces").alias("delivery_id")).where("delivery_id IS NOT NULL")
    return loaded.join(replaced, "delivery_id", "left_anti")


def _lines_of(spark: SparkSession, deliveries: DataFrame, path: str, schema: str) -> DataFrame:
    """Stored rows of ``deliveries``. The run is part of the match, so leftovers of interrupted runs don't count."""
    stored = _read(spark, path, f"{schema}, run int")
    return stored.join(deliveries.select("run", "delivery_id"), ["run", "delivery_id"], "left_semi").drop("run", "delivery_id")


def current_orders(spark: SparkSession, out: str) -> DataFrame:
    """The typed orders of all files as last delivered."""
    return _lines_of(spark, current_deliveries(spark, out), f"{out}/orders", FACT_DDL)


def current_rejected_lines(spark: SparkSession, out: str) -> DataFrame:
    """The lines of all files as last delivered that do not convert, with their first failing field."""
    return _lines_of(spark, current_deliveries(spark, out), f"{out}/rejected_lines", REJECTED_DDL)


def load_store_files(deliveries: DataFrame, out: str) -> int:
    """Load the deliveries that are new and count; returns how many those are.

    ``deliveries`` has ``delivery_id, file_name, delivered_at, content``, one delivered file per row. It may hold all
    deliveries ever made or only recent ones. A delivery older than the loaded one of its file is passed over.
    """
    spark = deliveries.sparkSession
    out = out.rstrip("/")
    loaded = loaded_deliveries(spark, out)
    run = (loaded.agg(F.max("run")).first()[0] or 0) + 1

    # The choice is made on the keys alone; file contents are read once, for the chosen deliveries only.
    keys = ["delivered_at", "delivery_id"]
    offered = deliveries.select("file_name", *keys).join(loaded, "delivery_id", "left_anti")
    newest = offered.groupBy("file_name").agg(F.max(F.struct(*keys)).alias("new"))
    present = current_deliveries(spark, out).select("file_name", F.struct(*keys).alias("old"))
    chosen = newest.join(present, "file_name", "left").where("old IS NULL OR new > old").select(
        F.lit(run).alias("run"), "new.delivery_id", "file_name", "new.delivered_at", F.col("old.delivery_id").alias("replaces"))
    chosen_path = scratch_folder(spark, "chosen-deliveries")
    chosen.write.parquet(chosen_path)
    chosen = spark.read.schema(DELIVERIES_DDL).parquet(chosen_path)
    count = chosen.count()
    if not count:
        return 0

    lines_path = scratch_folder(spark, "store-file-lines")
    files = deliveries.join(chosen.select("delivery_id"), "delivery_id", "left_semi")
    wh.typed_landing(landing_lines(files.select("delivery_id", "file_name", "content"))).write.parquet(lines_path)
    lines = spark.read.parquet(lines_path)
    wh.loaded_fact(lines, LINE_KEYS).write.mode("overwrite").parquet(f"{out}/orders/run={run}")
    wh.quarantined_rows(lines, LINE_KEYS).write.mode("overwrite").parquet(f"{out}/rejected_lines/run={run}")
    chosen.coalesce(1).write.mode("append").parquet(f"{out}/deliveries")
    return count


def dimension_members(stores: DataFrame, products: DataFrame, shoppers: DataFrame, programmes: DataFrame,
                      ages_as_of: dt.date) -> list[tuple[str, DataFrame, list[str]]]:
    """For each order key, the table that gives its measured attributes, and their names."""
    named = shoppers.join(programmes.select("loyalty_program_id", F.col("program_name").alias("loyalty_program")),
                          "loyalty_program_id", "left").select("customer_id", "loyalty_program")
    customers = named.join(wh.shopper_age_groups(shoppers, ages_as_of), "customer_id")
    return [("store_id", stores, ["store_type", "region"]), ("product_id", products, ["category"]),
            ("customer_id", customers, ["loyalty_program", "age_group"])]


def measure_changes(orders: DataFrame, members: list[tuple[str, DataFrame, list[str]]]) -> DataFrame:
    """Sums of signed orders (``sign`` 1 or -1) per dimension, member and order date.

    Orders are summed per key and day first, so a busy store or customer is combined before it meets its attributes.
    """
    signed = [F.sum(F.col("sign") * F.col(c)).alias(c) for c in ("quantity_ordered", *wh.MONEY_FIELDS)]
    parts = []
    for key, table, attributes in members:
        daily = orders.groupBy(key, "date_id").agg(F.sum("sign").alias("orders"), *signed)
        joined = daily.join(table.select(key, *attributes), key, "left").withColumn("order_date", wh.order_date(daily))
        pairs = F.explode(F.array(*[F.struct(F.lit(a).alias("dimension"), F.col(a).alias("member")) for a in attributes]))
        parts.append(joined.withColumn("_pair", pairs).groupBy("_pair.dimension", "_pair.member", "order_date").agg(
            F.sum("orders").cast("bigint").alias("orders"), F.sum("quantity_ordered").cast("bigint").alias("quantity"),
            *[F.sum(m).cast(wh.SUM_TYPE).alias(m) for m in wh.MONEY_FIELDS]))
    return reduce(DataFrame.unionByName, parts)


def update_sales_measures(spark: SparkSession, out: str, members: list[tuple[str, DataFrame, list[str]]]) -> None:
    """Take the runs loaded since the last update into the stored measures under ``<out>/sales_measures``.

    A run's changes are written as a whole to a folder of their own, so an interrupted update is simply repeated.
    """
    out = out.rstrip("/")
    loaded = loaded_deliveries(spark, out)
    done = _read(spark, f"{out}/measured_runs", "run int")
    for run in [row.run for row in loaded.select("run").distinct().join(done, "run", "left_anti").orderBy("run").collect()]:
        new = loaded.where(F.col("run") == run)
        old = loaded.join(new.select(F.col("replaces").alias("delivery_id")), "delivery_id", "left_semi")
        orders = [_lines_of(spark, deliveries, f"{out}/orders", FACT_DDL).withColumn("sign", F.lit(sign))
                  for deliveries, sign in ((new, 1), (old, -1))]
        measure_changes(orders[0].unionByName(orders[1]), members).write.mode("overwrite").parquet(
            f"{out}/measure_changes/run={run}")
        spark.range(1).select(F.lit(run).alias("run")).write.mode("append").parquet(f"{out}/measured_runs")
    changes = _read(spark, f"{out}/measure_changes", CHANGES_DDL)
    measures = changes.groupBy("dimension", "member", "order_date").agg(
        *[F.sum(m).cast("bigint" if m in ("orders", "quantity") else wh.SUM_TYPE).alias(m) for m in MEASURES])
    measures.where("orders > 0").write.mode("overwrite").parquet(f"{out}/sales_measures")


def read_sales_measures(spark: SparkSession, out: str) -> DataFrame:
    """The stored measures: one row per dimension, member and order date with orders."""
    return spark.read.schema(CHANGES_DDL).parquet(f"{out.rstrip('/')}/sales_measures")
