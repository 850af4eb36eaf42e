"""Retail order warehouse: landing validation, conformed dimensions and dashboard measures.

Landing rows arrive as raw text. A row is loaded when every field converts (surrounding blanks ignored)
and is otherwise set aside with the name of its first failing field. Dashboard measures aggregate the
fact by the dimension key first (partial aggregation, so a hot store or customer is combined before any
shuffle), then join the small per-key result to the dimension and regroup by the attribute.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import (clean_address, date_key, parse_date_key, parse_integer, parse_money,
                                        safe_ratio)
from tidemark.operators.keys import dense_row_numbers

# Landing fields in file order, with the type each must convert to.
LANDING_FIELDS = ["date_id", "product_id", "store_id", "customer_id", "quantity_orderded", "order_amount",
                  "discount_amount", "shipping_cost", "total_amount"]
MONEY_FIELDS = ["order_amount", "discount_amount", "shipping_cost", "total_amount"]
MONEY_TYPE = "decimal(10,2)"
SUM_TYPE = "decimal(20,2)"
SKETCH_BITS = 14  # log2 of a customer sketch's registers: a standard error of about 0.8 %

# Declared maximum string lengths of the warehouse tables, in characters.
DECLARED_LENGTHS = {
    "first_name": 50, "last_name": 50, "city": 50, "state": 50, "country": 50, "category": 50, "brand": 50,
    "store_type": 50, "gender": 10, "zip_code": 10, "email": 100, "store_name": 100, "product_name": 100,
    "manager_name": 100, "address": 255,
}
# Largest absolute value a decimal(10,2) money column can hold.
MONEY_LIMIT = "99999999.99"

DATE_DIMENSION_DDL = ("date_id int, date date, day_of_week int, month int, quarter int, year int, "
                      "is_weekend boolean")


def _parsed_fields() -> dict[str, Column]:
    parsed = {
        "date_id": parse_date_key("date_id"),
        "product_id": parse_integer("product_id"),
        "store_id": parse_integer("store_id"),
        "customer_id": parse_integer("customer_id"),
        "quantity_orderded": parse_integer("quantity_orderded", "int"),
    }
    for m in MONEY_FIELDS:
        parsed[m] = parse_money(m, MONEY_TYPE)
    return parsed


def validate_landing(landing: DataFrame) -> DataFrame:
    """Landing rows (one per ``file_name, line_no``) with typed values and ``reason``.

    Re-delivered files repeat rows exactly, so distinct rows are one copy per key.
    """
    return typed_landing(landing.distinct())


def typed_landing(rows: DataFrame) -> DataFrame:
    """``rows`` with typed values and ``reason``: null for a loadable row, else the first field (in file order) that fails."""
    parsed = _parsed_fields()
    reason = F.coalesce(*[F.when(parsed[f].isNull(), F.lit(f)) for f in LANDING_FIELDS])
    typed = [parsed[f].alias(f"_typed_{f}") for f in LANDING_FIELDS]
    return rows.select("*", *typed, reason.alias("reason"))


def loaded_fact(validated: DataFrame, keys=("file_name", "line_no")) -> DataFrame:
    """Accepted rows of :func:`typed_landing` as the typed order fact, led by the columns ``keys``."""
    ok = validated.where(F.col("reason").isNull())
    return ok.select(
        *keys,
        date_key("_typed_date_id").alias("date_id"),
        F.col("_typed_product_id").alias("product_id"),
        F.col("_typed_store_id").alias("store_id"),
        F.col("_typed_customer_id").alias("customer_id"),
        F.col("_typed_quantity_orderded").alias("quantity_ordered"),
        *[F.col(f"_typed_{m}").alias(m) for m in MONEY_FIELDS])


def quarantined_rows(validated: DataFrame, keys=("file_name", "line_no")) -> DataFrame:
    """Rejected rows of :func:`typed_landing`: raw fields unchanged and the first failing field."""
    return validated.where(F.col("reason").isNotNull()).select(*keys, "reason", *LANDING_FIELDS)


def load_store_landing(landing: DataFrame) -> DataFrame:
    """Typed order fact of all landing rows whose fields convert."""
    return loaded_fact(validate_landing(landing))


def landing_quarantine(landing: DataFrame) -> DataFrame:
    """Landing rows the fact load rejects, with the first failing field."""
    return quarantined_rows(validate_landing(landing))


def order_date(fact: DataFrame) -> Column:
    """The fact's ``date_id`` as a date."""
    day = F.col("date_id").cast("int")  # years before 1000 have fewer digits, so the parts are taken by value
    return F.make_date(F.floor(day / 10000).cast("int"), F.floor(day / 100).cast("int") % 100, day % 100)


def assign_order_keys(fact: DataFrame) -> DataFrame:
    """Dense ``order_id`` 1..N in order of date, store, file and line."""
    order = [F.col(c).asc_nulls_first() for c in ("date_id", "store_id", "file_name", "line_no")]
    return dense_row_numbers(fact, order, "order_id")


def amount_audit(fact: DataFrame) -> DataFrame:
    """Fact rows whose total differs from amount - discount - shipping by more than one cent."""
    difference = F.col("total_amount") - (F.col("order_amount") - F.col("discount_amount") - F.col("shipping_cost"))
    return (fact.select("file_name", "line_no", *MONEY_FIELDS, difference.cast("decimal(13,2)").alias("difference"))
            .where(F.abs(F.col("difference")) > F.lit(0.01).cast("decimal(13,2)")))


def correct_order_dates(fact: DataFrame, stores: DataFrame) -> DataFrame:
    """Move an order dated before its store opened to the opening date.

    Orders of unknown stores or stores without an opening date keep their date.
    """
    opening = stores.select(F.col("store_id").alias("_store"), F.col("store_opening_date").alias("_opened"))
    joined = fact.withColumn("original_date", order_date(fact)).join(
        opening, F.col("store_id") == F.col("_store"), "left")
    moved = F.coalesce(F.col("original_date") < F.col("_opened"), F.lit(False))
    out = joined.withColumns({
        "order_date": F.when(moved, F.col("_opened")).otherwise(F.col("original_date")),
        "corrected": moved,
    })
    return out.withColumn("date_id", date_key("order_date")).drop("_store", "_opened")


def date_dimension(spark, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, with calendar parts (Monday = 0)."""
    days = spark.range(1).select(F.explode(F.sequence(
        *[F.make_date(F.lit(d.year), F.lit(d.month), F.lit(d.day)) for d in (start, end)])).alias("date"))
    weekday = F.weekday("date")
    return days.select(
        date_key("date").alias("date_id"), "date", weekday.alias("day_of_week"), F.month("date").alias("month"),
        F.quarter("date").alias("quarter"), F.year("date").alias("year"), weekday.isin(5, 6).alias("is_weekend"))


def conform_store_dimension(stores: DataFrame) -> DataFrame:
    """Stores conformed by name to the warehouse columns: cleaned address, null zip code, region kept."""
    return stores.select("store_id", "store_name", "store_type", "store_opening_date",
                         clean_address("address").alias("address"), "city", "state",
                         F.lit(None).cast("string").alias("zip_code"), "country", "region", "manager_name")


def conform_shopper_dimension(shoppers: DataFrame) -> DataFrame:
    """Shoppers as the customer dimension: phone dropped, postal code renamed, address cleaned, values kept."""
    return shoppers.select("customer_id", "first_name", "last_name", "gender", "date_of_birth", "email",
                           clean_address("address").alias("address"), "city", "state",
                           F.col("postal_code").alias("zip_code"), "country", "loyalty_program_id")


def star_join_orders(fact: DataFrame, products: DataFrame, stores: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Fact rows with product, store and shopper attributes; rows missing any parent are dropped."""
    prod = products.select(F.col("product_id").alias("_p"), "product_name", "category")
    store = stores.select(F.col("store_id").alias("_s"), "store_type", "region")
    shopper = shoppers.select(F.col("customer_id").alias("_c"), "loyalty_program_id")
    joined = (fact.join(prod, F.col("product_id") == F.col("_p"))
              .join(store, F.col("store_id") == F.col("_s"))
              .join(shopper, F.col("customer_id") == F.col("_c")))
    return joined.select("file_name", "line_no", order_date(fact).alias("order_date"), "product_name", "category",
                         "store_type", "region", "loyalty_program_id", "quantity_ordered", "order_amount",
                         "total_amount")


def slice_store_sales(star: DataFrame, date_from: dt.date, date_to: dt.date, categories=None,
                      regions=None) -> DataFrame:
    """Star rows within a date range and optional category and region sets (an empty set filters nothing)."""
    out = star.where(F.col("order_date").between(F.lit(date_from), F.lit(date_to)))
    for column, values in (("category", categories), ("region", regions)):
        if not values:
            continue
        kept = [v for v in values if v is not None]
        out = out.where(F.col(column).isin(kept)) if kept else out.where(F.lit(False))
    return out


def _per_key(fact: DataFrame, keys: list[str | Column], net: bool = True) -> DataFrame:
    measure = "total_amount" if net else "order_amount"
    return fact.groupBy(*keys).agg(F.sum(measure).alias("_sales"), F.count(F.lit(1)).alias("_orders"),
                                   F.sum("quantity_ordered").alias("_quantity"))


def _share(df: DataFrame, sales: str = "sales") -> DataFrame:
    total = F.sum(sales).over(Window.partitionBy())
    return df.withColumn("share_pct", safe_ratio(F.col(sales) * 100, total))


def customer_spend(fact: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Order count and gross spend per known customer with orders."""
    per_customer = fact.groupBy("customer_id").agg(F.count(F.lit(1)).alias("order_count"),
                                                   F.sum("order_amount").cast(SUM_TYPE).alias("total_spent"))
    names = shoppers.select(F.col("customer_id").alias("_c"), "first_name", "last_name")
    return (per_customer.join(names, F.col("customer_id") == F.col("_c"))
            .select("customer_id", "first_name", "last_name", "order_count", "total_spent"))


def top_customers(spend: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` highest spenders (ties to the lower id), ranked 1..n."""
    order = [F.col("total_spent").desc(), F.col("customer_id").asc()]
    top = spend.orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "customer_id", "first_name", "last_name", "order_count", "total_spent")


def product_performance(fact: DataFrame, products: DataFrame, year: int) -> DataFrame:
    """Gross sales and orders per product name and category for one year, best sellers first."""
    in_year = fact.where(F.col("date_id").between(year * 10000 + 101, year * 10000 + 1231))
    per_product = in_year.groupBy("product_id").agg(F.sum("order_amount").alias("_sales"),
                                                    F.count(F.lit(1)).alias("_orders"))
    prod = products.select(F.col("product_id").alias("_p"), "product_name", "category")
    joined = per_product.join(prod, F.col("product_id") == F.col("_p"))
    out = joined.groupBy("product_name", "category").agg(
        F.sum("_sales").cast(SUM_TYPE).alias("sales_amount"), F.sum("_orders").cast("bigint").alias("order_count"))
    return out.orderBy(F.col("sales_amount").desc(), "product_name", "category")


def orders_overview(fact: DataFrame) -> DataFrame:
    """Headline measures over the whole fact."""
    agg = fact.agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("order_amount").cast(SUM_TYPE).alias("gross_revenue"),
        F.count_distinct("customer_id").alias("distinct_customers"),
        F.sum("discount_amount").cast(SUM_TYPE).alias("total_discount"),
        F.sum("shipping_cost").cast(SUM_TYPE).alias("total_shipping"),
        F.sum("total_amount").cast(SUM_TYPE).alias("net_total"))
    return agg.select("order_count", "gross_revenue",
                      safe_ratio(F.col("gross_revenue"), F.col("order_count")).alias("avg_order_value"),
                      "distinct_customers", "total_discount", "total_shipping", "net_total")


def _by_store_attribute(fact: DataFrame, stores: DataFrame, attributes: list[str],
                        extra_keys: dict[str, Column] | None = None) -> DataFrame:
    """Net sales and orders per store attribute(s), aggregated per store first."""
    extra_keys = extra_keys or {}
    keyed = fact.withColumns(extra_keys) if extra_keys else fact
    per_store = _per_key(keyed, ["store_id", *extra_keys])
    store = stores.select(F.col("store_id").alias("_s"), *attributes)
    joined = per_store.join(store, F.col("store_id") == F.col("_s"))
    return joined.groupBy(*attributes, *extra_keys).agg(F.sum("_sales").cast(SUM_TYPE).alias("sales"),
                                                        F.sum("_orders").cast("bigint").alias("orders"))


def sales_by_store_type(fact: DataFrame, stores: DataFrame) -> DataFrame:
    """Net sales, orders and share of total per store type."""
    return _share(_by_store_attribute(fact, stores, ["store_type"])).select(
        "store_type", "sales", "orders", "share_pct")


PERIODS = {"day": "day", "month": "month", "year": "year"}


def regional_sales_trend(fact: DataFrame, stores: DataFrame, grain: str = "month") -> DataFrame:
    """Net sales and orders per store region and period (day, month or year)."""
    if grain not in PERIODS:
        raise ValueError(f"grain must be one of {sorted(PERIODS)}")
    period = F.trunc(order_date(fact), "MM") if grain == "month" else (
        F.trunc(order_date(fact), "YEAR") if grain == "year" else order_date(fact))
    out = _by_store_attribute(fact, stores, ["region"], {"period_start": period})
    return out.select("region", "period_start", "sales", "orders")


def regional_year_over_year(fact: DataFrame, stores: DataFrame) -> DataFrame:
    """Yearly net sales per region against the same region's previous calendar year."""
    yearly = _by_store_attribute(fact, stores, ["region"], {"year": F.year(order_date(fact))}).select(
        "region", "year", "sales")
    prior = yearly.select(F.col("region").alias("_r"), (F.col("year") + 1).alias("_y"),
                          F.col("sales").alias("prior_sales"))
    joined = yearly.join(prior, F.col("region").eqNullSafe(F.col("_r")) & (F.col("year") == F.col("_y")), "left")
    growth = F.when(F.col("prior_sales") != 0,
                    (F.col("sales") - F.col("prior_sales")).cast("double") / F.col("prior_sales").cast("double") * 100)
    return joined.select("region", F.col("year").cast("int").alias("year"), "sales", "prior_sales",
                         growth.alias("growth_pct"))


def revenue_by_region(fact: DataFrame, stores: DataFrame) -> DataFrame:
    """Net sales and orders per store region."""
    return _by_store_attribute(fact, stores, ["region"]).select("region", "sales", "orders")


def sales_by_loyalty_tier(fact: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Net sales, buying customers and share per loyalty programme id (as recorded on the shopper)."""
    per_customer = _per_key(fact, ["customer_id"])
    tiers = shoppers.select(F.col("customer_id").alias("_c"), "loyalty_program_id")
    joined = per_customer.join(tiers, F.col("customer_id") == F.col("_c"))
    out = joined.groupBy("loyalty_program_id").agg(F.sum("_sales").cast(SUM_TYPE).alias("sales"),
                                                   F.count(F.lit(1)).alias("customers"))
    return _share(out).select("loyalty_program_id", "sales", "customers", "share_pct")


def shopper_age_groups(shoppers: DataFrame, as_of: dt.date) -> DataFrame:
    """Age in completed years on ``as_of`` and the dashboard age group.

    A 29 February birthday completes a year on 1 March in non-leap years. Unknown or future birth dates
    give a null age and the group ``Unknown``.
    """
    dob = F.col("date_of_birth")
    ref = F.lit(as_of)
    not_yet = (F.month(ref) < F.month(dob)) | ((F.month(ref) == F.month(dob)) & (F.dayofmonth(ref) < F.dayofmonth(dob)))
    age = F.when(dob.isNotNull() & (dob <= ref),
                 F.year(ref) - F.year(dob) - F.when(not_yet, 1).otherwise(0)).cast("int")
    group = (F.when(age.isNull(), "Unknown").when(age < 18, "Minor").when(age <= 24, "18-24")
             .when(age <= 34, "25-34").when(age <= 44, "35-44").when(age <= 54, "45-54").otherwise("55+"))
    return shoppers.select("customer_id", age.alias("age"), group.alias("age_group"))


def sales_by_age_group(fact: DataFrame, ages: DataFrame) -> DataFrame:
    """Net sales and buying customers per age group."""
    per_customer = _per_key(fact, ["customer_id"])
    groups = ages.select(F.col("customer_id").alias("_c"), "age_group")
    joined = per_customer.join(groups, F.col("customer_id") == F.col("_c"))
    return joined.groupBy("age_group").agg(F.sum("_sales").cast(SUM_TYPE).alias("sales"),
                                           F.count(F.lit(1)).alias("customers"))


def sales_by_category(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Net sales, orders and quantity per product category."""
    per_product = _per_key(fact, ["product_id"])
    prod = products.select(F.col("product_id").alias("_p"), "category")
    joined = per_product.join(prod, F.col("product_id") == F.col("_p"))
    return joined.groupBy("category").agg(F.sum("_sales").cast(SUM_TYPE).alias("sales"),
                                          F.sum("_orders").cast("bigint").alias("orders"),
                                          F.sum("_quantity").cast("bigint").alias("quantity"))


_DRILL_LEVELS = {0: "city", 1: "state", 3: "country", 7: "region", 15: "total"}


def geographic_drilldown(fact: DataFrame, stores: DataFrame) -> DataFrame:
    """Net sales and orders at city, state, country, region and total level (a rollup)."""
    per_store = _per_key(fact, ["store_id"])
    store = stores.select(F.col("store_id").alias("_s"), "region", "country", "state", "city")
    joined = per_store.join(store, F.col("store_id") == F.col("_s"))
    rolled = joined.rollup("region", "country", "state", "city").agg(
        F.sum("_sales").cast(SUM_TYPE).alias("sales"), F.sum("_orders").cast("bigint").alias("orders"),
        F.grouping_id().alias("_gid"))
    level = reduce(lambda acc, kv: acc.when(F.col("_gid") == kv[0], F.lit(kv[1])),
                   list(_DRILL_LEVELS.items())[1:],
                   F.when(F.col("_gid") == 0, F.lit("city")))
    return rolled.select(level.alias("level"), "region", "country", "state", "city", "sales", "orders")


def snowflake_join(fact: DataFrame, customers: DataFrame, programmes: DataFrame) -> DataFrame:
    """Fact rows with their customer's loyalty programme (fact -> customer -> programme).

    The two dimensions are joined first (left, so customers without a known programme keep nulls), then
    the fact joins the result on the customer key; fact rows of unknown customers are dropped.
    """
    programme = programmes.select(F.col("loyalty_program_id").alias("_programme"), "program_name", "program_tier")
    customer = (customers.select(F.col("customer_id").alias("_customer"), "loyalty_program_id")
                .join(programme, F.col("loyalty_program_id") == F.col("_programme"), "left")
                .drop("_programme"))
    return fact.join(customer, F.col("customer_id") == F.col("_customer")).drop("_customer")


def sales_by_programme(fact: DataFrame, customers: DataFrame, programmes: DataFrame) -> DataFrame:
    """Net sales and buying customers per named loyalty programme, through the snowflake join."""
    per_customer = _per_key(fact, ["customer_id"])
    joined = snowflake_join(per_customer, customers, programmes)
    out = joined.groupBy("loyalty_program_id", "program_name", "program_tier").agg(
        F.sum("_sales").cast(SUM_TYPE).alias("sales"), F.count(F.lit(1)).alias("customers"))
    return _share(out)


def landing_file_audit(landing: DataFrame) -> DataFrame:
    """Per landing file: rows delivered (repeated deliveries included), distinct lines, lines loaded and
    quarantined, and quarantined lines per failing field, for monitoring the nightly load.

    Every count is a partial-aggregated count per file; the per-reason map holds at most one entry per
    landing field.
    """
    delivered = landing.groupBy("file_name").agg(F.count(F.lit(1)).alias("rows_delivered"))
    validated = validate_landing(landing)
    per_file = validated.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("reason").isNull()).alias("lines_loaded"),
        F.count_if(F.col("reason").isNotNull()).alias("lines_quarantined"))
    reasons = (validated.where(F.col("reason").isNotNull()).groupBy("file_name", "reason")
               .agg(F.count(F.lit(1)).alias("n"))
               .groupBy("file_name")
               .agg(F.map_from_entries(F.collect_list(F.struct("reason", "n"))).alias("quarantine_reasons")))
    out = delivered.join(per_file, "file_name", "left").join(reasons, "file_name", "left")
    return out.select("file_name", "rows_delivered", "lines",
                      (F.col("rows_delivered") - F.col("lines")).alias("repeated_rows"), "lines_loaded",
                      "lines_quarantined",
                      F.coalesce("quarantine_reasons", F.create_map().cast("map<string,bigint>"))
                      .alias("quarantine_reasons"))


def order_amounts(df: DataFrame, amount: str = "order_amount", discount_rate: str = "discount_rate",
                  shipping_rate: str = "shipping_rate") -> DataFrame:
    """Derive ``discount_amount``, ``shipping_cost`` and ``total_amount`` from an order amount and two rates.

    Discount and shipping are each the amount times its own rate, rounded half-up to cents; the total is
    the amount minus both (quantity is not a multiplier). Arithmetic is in decimals, never doubles.
    """
    base = F.col(amount).cast("decimal(18,6)")
    discount = F.round(base * F.col(discount_rate).cast("decimal(9,6)"), 2).cast(MONEY_TYPE)
    shipping = F.round(base * F.col(shipping_rate).cast("decimal(9,6)"), 2).cast(MONEY_TYPE)
    out = df.withColumns({"discount_amount": discount, "shipping_cost": shipping})
    total = F.col(amount).cast(MONEY_TYPE) - F.col("discount_amount") - F.col("shipping_cost")
    return out.withColumn("total_amount", total.cast(MONEY_TYPE))


def customer_sketches(fact: DataFrame, products: DataFrame, stores: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Per order date, store region and product category, a sketch of its customers that can be merged with others.

    Counts the orders that have a known product, store and customer.
    """
    orders = (fact.join(products.select("product_id", "category"), "product_id")
              .join(stores.select("store_id", "region"), "store_id")
              .join(shoppers.select("customer_id"), "customer_id", "left_semi"))
    return orders.groupBy(order_date(orders).alias("order_date"), "region", "category").agg(
        F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("customers"))


def distinct_customers(sketches: DataFrame, date_from: dt.date | None = None, date_to: dt.date | None = None,
                       categories=None, regions=None) -> DataFrame:
    """Estimated distinct customers of a dashboard slice, by region and category, by each, and in total.

    Reads only the stored sketches, whose number depends on days, regions and categories and not on orders.
    """
    if date_from:
        sketches = sketches.where(F.col("order_date") >= F.lit(date_from))
    if date_to:
        sketches = sketches.where(F.col("order_date") <= F.lit(date_to))
    for column, values in (("category", categories), ("region", regions)):
        if values:
            sketches = sketches.where(F.col(column).isin(list(values)))
    merged = sketches.cube("region", "category").agg(F.hll_union_agg("customers").alias("customers"),
                                                     F.grouping_id().alias("_gid"))
    level = F.element_at(F.array(*map(F.lit, ("region_category", "region", "category", "total"))),
                         F.col("_gid").cast("int") + 1)
    # A cube over no rows still has its grand total, whose merged sketch is then null.
    return merged.where("customers IS NOT NULL").select(
        level.alias("level"), "region", "category", F.hll_sketch_estimate("customers").cast("double").alias("customers"))


def loyalty_member_activity(fact: DataFrame, shoppers: DataFrame, programmes: DataFrame) -> DataFrame:
    """Per month and loyalty programme, the members who bought: new, retained from the month before, or returning.

    ``lapsed_members`` bought in the month before but not in this one. Orders are first reduced to one row per customer and
    month, so only those are ordered by time. Members without a programme, or with one that isn't defined, are groups of
    their own.
    """
    month = F.trunc(order_date(fact), "MM")
    active = (fact.groupBy("customer_id", month.alias("month_start")).agg(F.lit(1))
              .join(shoppers.select("customer_id", "loyalty_program_id"), "customer_id"))
    member = Window.partitionBy("customer_id").orderBy("month_start")
    following = F.add_months("month_start", 1)
    last_month = Window.partitionBy()
    steps = active.select("month_start", F.col("loyalty_program_id").cast("bigint").alias("loyalty_program_id"),
                          F.lag("month_start").over(member).alias("before"), F.lead("month_start").over(member).alias("after"))
    kind = F.when(F.col("before").isNull(), "new").when(F.add_months("before", 1) == F.col("month_start"), "retained")
    bought = steps.select("month_start", "loyalty_program_id", kind.otherwise("returning").alias("kind"))
    lapsed = steps.where(F.col("after").isNull() | (F.col("after") > following)).select(
        following.alias("month_start"), "loyalty_program_id", F.lit("lapsed").alias("kind"))
    counts = bought.unionByName(lapsed).groupBy("month_start", "loyalty_program_id").agg(
        F.count_if(F.col("kind") != "lapsed").alias("active_members"),
        *[F.count_if(F.col("kind") == k).alias(f"{k}_members") for k in ("new", "retained", "returning", "lapsed")])
    # The month after the last order has only lapsed members; it hasn't happened yet.
    last = F.max(F.when(F.col("active_members") > 0, F.col("month_start"))).over(last_month)
    counts = counts.withColumn("_last", last).where(F.col("month_start") <= F.col("_last")).drop("_last")
    named = programmes.select("loyalty_program_id", "program_name", "program_tier")
    return counts.join(named, "loyalty_program_id", "left").select(
        "month_start", "loyalty_program_id", "program_name", "program_tier", "active_members", "new_members",
        "retained_members", "returning_members", "lapsed_members")
