"""Retail warehouse queries over a folder of Parquet tables.

Tables read: ``store_landing`` (raw per-store file rows), ``stores``, ``products`` and ``shoppers``.
Every query starts from the validated landing load, so rejected rows never reach a measure.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import quality
from tidemark.operators import warehouse as wh
from tidemark.plans import store_files
from tidemark.plans.order_warehouse import build_order_warehouse as build, warehouse_constraint_violations
from tidemark.session import scratch_folder, use_utc
from tidemark.sinks.files import burst_csv_by_keys
from tidemark.sources.tables import read_table

AS_OF = dt.date(2024, 1, 28)
YEAR = 2024
GRAIN = "month"
TOP_N = 10
# The calendar the date dimension covers for the orphan-key audit.
CALENDAR_START = dt.date(2023, 1, 1)
CALENDAR_END = dt.date(2024, 12, 31)
# Default dashboard slice.
SLICE_FROM = dt.date(2024, 1, 1)
SLICE_TO = dt.date(2024, 6, 30)
SLICE_CATEGORIES = ("Electronics", "Grocery", "Toys")
SLICE_REGIONS = ("North", "West")


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, name)


def _fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return wh.load_store_landing(_read(spark, data_dir, "store_landing"))


def load_store_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed order fact of all landing rows whose fields convert."""
    return _fact(spark, data_dir)


def landing_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing rows the load rejects, with the first failing field."""
    return wh.landing_quarantine(_read(spark, data_dir, "store_landing"))


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing file: rows delivered, repeated, loaded and quarantined (by failing field)."""
    return wh.landing_file_audit(_read(spark, data_dir, "store_landing"))


def assign_order_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense order keys for the loaded fact."""
    return wh.assign_order_keys(_fact(spark, data_dir)).select("order_id", "file_name", "line_no")


def landing_amount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded rows whose total breaks amount - discount - shipping by more than a cent."""
    return wh.amount_audit(_fact(spark, data_dir))


def correct_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders dated before their store opened, moved to the opening date."""
    out = wh.correct_order_dates(_fact(spark, data_dir), _read(spark, data_dir, "stores"))
    return out.select("file_name", "line_no", "store_id", "original_date", "order_date", "date_id", "corrected")


def conform_store_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store dimension conformed to the warehouse columns."""
    return wh.conform_store_dimension(_read(spark, data_dir, "stores"))


def conform_shopper_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer dimension conformed to the warehouse columns."""
    return wh.conform_shopper_dimension(_read(spark, data_dir, "shoppers"))


def burst_sales_by_store_day(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write one CSV per store and day; one row per written file with its row count."""
    folder = folder or scratch_folder(spark, "store-day-files")
    return burst_csv_by_keys(_fact(spark, data_dir), folder, ["store_id", "date_id"]).select(
        "store_id", "date_id", "row_count")


def fact_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact key values without a parent row in their dimension."""
    fact = _fact(spark, data_dir)
    dates = wh.date_dimension(spark, CALENDAR_START, CALENDAR_END)
    parts = [quality.orphan_keys(fact, "product_id", _read(spark, data_dir, "products"), "product_id", "product"),
             quality.orphan_keys(fact, "store_id", _read(spark, data_dir, "stores"), "store_id", "store"),
             quality.orphan_keys(fact, "customer_id", _read(spark, data_dir, "shoppers"), "customer_id", "customer"),
             quality.orphan_keys(fact, "date_id", dates, "date_id", "date")]
    return reduce(DataFrame.unionByName, parts)


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared-constraint violations per table, column and check."""
    return warehouse_constraint_violations(
        wh.conform_store_dimension(_read(spark, data_dir, "stores")),
        wh.conform_shopper_dimension(_read(spark, data_dir, "shoppers")),
        _read(spark, data_dir, "products"), _fact(spark, data_dir))


def star_join_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows joined to product, store and shopper attributes."""
    return wh.star_join_orders(_fact(spark, data_dir), _read(spark, data_dir, "products"),
                               _read(spark, data_dir, "stores"), _read(spark, data_dir, "shoppers"))


def slice_store_sales(spark: SparkSession, data_dir: str, date_from: dt.date = SLICE_FROM,
                      date_to: dt.date = SLICE_TO, categories=SLICE_CATEGORIES, regions=SLICE_REGIONS) -> DataFrame:
    """Dashboard slice of the star rows by date range, categories and regions."""
    return wh.slice_store_sales(star_join_orders(spark, data_dir), date_from, date_to, categories, regions)


def customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order count and gross spend per customer with orders."""
    return wh.customer_spend(_fact(spark, data_dir), _read(spark, data_dir, "shoppers"))


def top_customers(spark: SparkSession, data_dir: str, n: int = TOP_N) -> DataFrame:
    """The ``n`` customers who spent the most."""
    return wh.top_customers(customer_spend(spark, data_dir), n)


def product_performance(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """Sales and orders per product name and category for one year."""
    return wh.product_performance(_fact(spark, data_dir), _read(spark, data_dir, "products"), year)


def orders_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline order measures."""
    return wh.orders_overview(_fact(spark, data_dir))


def sales_by_store_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net sales and share per store type."""
    return wh.sales_by_store_type(_fact(spark, data_dir), _read(spark, data_dir, "stores"))


def regional_sales_trend(spark: SparkSession, data_dir: str, grain: str = GRAIN) -> DataFrame:
    """Net sales per store region and period."""
    return wh.regional_sales_trend(_fact(spark, data_dir), _read(spark, data_dir, "stores"), grain)


def regional_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly regional net sales against the previous year."""
    return wh.regional_year_over_year(_fact(spark, data_dir), _read(spark, data_dir, "stores"))


def revenue_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net sales per store region."""
    return wh.revenue_by_region(_fact(spark, data_dir), _read(spark, data_dir, "stores"))


def sales_by_loyalty_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net sales, buying customers and share per loyalty programme."""
    return wh.sales_by_loyalty_tier(_fact(spark, data_dir), _read(spark, data_dir, "shoppers"))


def shopper_age_groups(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Each shopper's age and age group on ``as_of``."""
    return wh.shopper_age_groups(_read(spark, data_dir, "shoppers"), as_of)


def sales_by_age_group(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Net sales and buying customers per age group."""
    return wh.sales_by_age_group(_fact(spark, data_dir), shopper_age_groups(spark, data_dir, as_of))


def sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net sales, orders and quantity per product category."""
    return wh.sales_by_category(_fact(spark, data_dir), _read(spark, data_dir, "products"))


def geographic_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net sales with subtotals down region, country, state and city."""
    return wh.geographic_drilldown(_fact(spark, data_dir), _read(spark, data_dir, "stores"))


def build_order_warehouse(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Run the nightly warehouse build and return the published fact."""
    out = out or scratch_folder(spark, "order-warehouse")
    result = build(_read(spark, data_dir, "store_landing"), _read(spark, data_dir, "stores"),
                   _read(spark, data_dir, "shoppers"), _read(spark, data_dir, "products"), out)
    return result.fact


def ingest_store_files(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Load the delivered store files that are new under ``out``; return the orders of all files as last delivered."""
    out = out or scratch_folder(spark, "store-files")
    store_files.load_store_files(_read(spark, data_dir, "store_files"), out)
    return store_files.current_orders(spark, out).drop("line_no")


def maintain_sales_measures(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Load the delivered store files that are new, take them into the stored sales measures, and return those."""
    out = out or scratch_folder(spark, "sales-measures")
    store_files.load_store_files(_read(spark, data_dir, "store_files"), out)
    stores, products, shoppers, programmes = (_read(spark, data_dir, name)
                                              for name in ("stores", "products", "shoppers", "loyalty_programs"))
    store_files.update_sales_measures(
        spark, out, store_files.dimension_members(stores, products, shoppers, programmes, AS_OF))
    return store_files.read_sales_measures(spark, out)


def distinct_customers_by_slice(spark: SparkSession, data_dir: str, date_from: dt.date | None = None,
                                date_to: dt.date | None = None, categories=None, regions=None) -> DataFrame:
    """Store daily customer sketches per region and category; answer a dashboard slice from them."""
    folder = scratch_folder(spark, "customer-sketches")
    dimensions = [_read(spark, data_dir, name) for name in ("products", "stores", "shoppers")]
    wh.customer_sketches(_fact(spark, data_dir), *dimensions).write.parquet(folder)
    return wh.distinct_customers(spark.read.parquet(folder), date_from, date_to, categories, regions)


def loyalty_member_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """New, retained, returning and lapsed members of every loyalty programme, month by month."""
    return wh.loyalty_member_activity(_fact(spark, data_dir), _read(spark, data_dir, "shoppers"),
                                      _read(spark, data_dir, "loyalty_programs"))
