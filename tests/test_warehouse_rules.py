"""Hand-built cases for the warehouse: landing validation, dense keys, date correction, calendar parts,
ages, ties in rankings and money arithmetic."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tidemark.operators import warehouse as wh
from tidemark.operators.keys import dense_row_numbers

LANDING_DDL = ("file_name string, line_no int, date_id string, product_id string, store_id string, "
               "customer_id string, quantity_orderded string, order_amount string, discount_amount string, "
               "shipping_cost string, total_amount string")
# A made-up landing line that loads; each case below spoils one field of it.
GOOD = ["20240115", "12", "3", "44", "2", "200", "20", "10", "170"]


def landing_row(line, **changes):
    fields = dict(zip(wh.LANDING_FIELDS, GOOD))
    fields.update(changes)
    return ("store_3_20240115_u00.csv", line, *[fields[f] for f in wh.LANDING_FIELDS])


def test_landing_validation_reasons(spark):
    rows = [
        landing_row(2), landing_row(2),  # a re-delivered copy loads once
        landing_row(3, date_id="20240231"), landing_row(4, date_id="2024-01-15"), landing_row(5, product_id="P-12"),
        landing_row(6, store_id=""), landing_row(7, customer_id="unknown"), landing_row(8, quantity_orderded="2.0"),
        landing_row(9, order_amount="abc"), landing_row(10, discount_amount="NaN"),
        landing_row(11, shipping_cost="12,50"), landing_row(12, total_amount=None),
        landing_row(13, order_amount=" 512.25 ", quantity_orderded="-3", store_id="0", total_amount="1e3"),
        landing_row(14, order_amount="-1.5", discount_amount="0.125", product_id="99999"),
        landing_row(15, date_id="N/A", product_id="bad"),
    ]
    landing = spark.createDataFrame(rows, LANDING_DDL)
    fact = {r.line_no: r for r in wh.load_store_landing(landing).collect()}
    quarantine = {r.line_no: r.reason for r in wh.landing_quarantine(landing).collect()}
    assert sorted(fact) == [2, 13, 14]
    assert quarantine == {3: "date_id", 4: "date_id", 5: "product_id", 6: "store_id", 7: "customer_id",
                          8: "quantity_orderded", 9: "order_amount", 10: "discount_amount", 11: "shipping_cost",
                          12: "total_amount", 15: "date_id"}
    assert fact[2].date_id == 20240115 and fact[2].quantity_ordered == 2
    assert fact[13].order_amount == Decimal("512.25") and fact[13].total_amount == Decimal("1000.00")
    assert fact[13].quantity_ordered == -3 and fact[13].store_id == 0
    assert fact[14].discount_amount == Decimal("0.13") and fact[14].order_amount == Decimal("-1.50")


def test_amounts_identity(spark):
    rows = [landing_row(2), landing_row(3, total_amount="170.02"), landing_row(4, total_amount="170.01")]
    audit = wh.amount_audit(wh.load_store_landing(spark.createDataFrame(rows, LANDING_DDL))).collect()
    assert [(r.line_no, r.difference) for r in audit] == [(3, Decimal("0.02"))]


def test_dense_keys_follow_the_order_even_with_a_hot_leading_value(spark):
    rows = [(20240101 if i % 3 else 20240102 + i % 5, i % 7, f"f{i % 11}", i) for i in range(3000)]
    df = spark.createDataFrame(rows, "date_id int, store_id bigint, file_name string, line_no int")
    order = [F.col(c).asc_nulls_first() for c in ("date_id", "store_id", "file_name", "line_no")]
    keyed = dense_row_numbers(df, order, "order_id", num_partitions=7).collect()
    assert sorted(r.order_id for r in keyed) == list(range(1, 3001))
    by_key = sorted(keyed, key=lambda r: r.order_id)
    assert [(r.date_id, r.store_id, r.file_name, r.line_no) for r in by_key] == sorted(rows)


def test_dates_move_to_store_opening(spark):
    fact = spark.createDataFrame([("f", 2, 20230101, 1), ("f", 3, 20240101, 1), ("f", 4, 20230101, 9),
                                  ("f", 5, 20230101, 2)], "file_name string, line_no int, date_id int, store_id bigint")
    stores = spark.createDataFrame([(1, dt.date(2023, 6, 1)), (2, None)], "store_id bigint, store_opening_date date")
    got = {r.line_no: (r.date_id, r.corrected) for r in wh.correct_order_dates(fact, stores).collect()}
    assert got == {2: (20230601, True), 3: (20240101, False), 4: (20230101, False), 5: (20230101, False)}


def test_calendar_parts(spark):
    day = wh.date_dimension(spark, dt.date(2024, 7, 26), dt.date(2024, 7, 28)).collect()
    assert len(day) == 3
    sunday = day[-1]
    assert (sunday.date_id, sunday.day_of_week, sunday.is_weekend, sunday.quarter) == (20240728, 6, True, 3)
    assert day[0].day_of_week == 4 and day[0].is_weekend is False
    assert wh.date_dimension(spark, dt.date(2014, 1, 1), dt.date(2024, 12, 31)).count() == 4018


def test_age_groups(spark):
    shoppers = spark.createDataFrame(
        [(1, dt.date(2000, 2, 29)), (2, dt.date(2006, 1, 29)), (3, dt.date(2006, 1, 28)), (4, None),
         (5, dt.date(2031, 1, 1)), (6, dt.date(1969, 1, 28))], "customer_id bigint, date_of_birth date")
    got = {r.customer_id: (r.age, r.age_group) for r in
           wh.shopper_age_groups(shoppers, dt.date(2023, 2, 28)).collect()}
    assert got[1] == (22, "18-24")
    assert wh.shopper_age_groups(shoppers, dt.date(2023, 3, 1)).where("customer_id = 1").first().age == 23
    assert got[2] == (17, "Minor") and got[3] == (17, "Minor")
    assert got[4] == (None, "Unknown") and got[5] == (None, "Unknown") and got[6] == (54, "45-54")


def test_top_customers_tie_at_tenth_place(spark):
    spend = spark.createDataFrame([(i, "F", "L", 1, Decimal(100 - i)) for i in range(1, 10)]
                                  + [(12, "F", "L", 1, Decimal(5)), (11, "F", "L", 1, Decimal(5))],
                                  "customer_id bigint, first_name string, last_name string, order_count bigint, "
                                  "total_spent decimal(20,2)")
    top = wh.top_customers(spend, 10).collect()
    assert [r.rank for r in top] == list(range(1, 11))
    assert top[-1].customer_id == 11


def test_geographic_levels_add_up(spark):
    fact = spark.createDataFrame([(1, Decimal("10.00")), (2, Decimal("5.00")), (3, Decimal("1.00"))],
                                 "store_id bigint, total_amount decimal(10,2)").withColumn(
        "quantity_ordered", F.lit(1))
    stores = spark.createDataFrame([(1, "North", "A", "s1", "c1"), (2, "North", "A", None, "c2"),
                                    (3, None, "B", "s3", "c3")],
                                   "store_id bigint, region string, country string, state string, city string")
    rows = wh.geographic_drilldown(fact, stores).collect()
    totals = {}
    for r in rows:
        totals.setdefault(r.level, Decimal(0))
        totals[r.level] += r.sales
    assert set(totals) == {"city", "state", "country", "region", "total"}
    assert all(v == Decimal("16.00") for v in totals.values())
    null_state = [r for r in rows if r.level == "state" and r.state is None]
    assert len(null_state) == 1 and null_state[0].sales == Decimal("5.00")


def test_order_amounts_subtract_both_rates(spark):
    df = spark.createDataFrame([(Decimal("200.00"), Decimal("0.10"), Decimal("0.05"), 3),
                                (Decimal("100.05"), Decimal("0.15"), Decimal("0.05"), 1)],
                               "order_amount decimal(10,2), discount_rate decimal(4,2), shipping_rate decimal(4,2), "
                               "quantity_ordered int")
    rows = wh.order_amounts(df).collect()
    assert (rows[0].discount_amount, rows[0].shipping_cost, rows[0].total_amount) == (
        Decimal("20.00"), Decimal("10.00"), Decimal("170.00"))
    # 100.05 * 0.15 = 15.0075 and 100.05 * 0.05 = 5.0025 round half-up to 15.01 and 5.00
    assert (rows[1].discount_amount, rows[1].shipping_cost, rows[1].total_amount) == (
        Decimal("15.01"), Decimal("5.00"), Decimal("80.04"))


def test_an_order_of_the_year_224_gets_a_calendar(spark):
    days = wh.date_dimension(spark, dt.date(224, 1, 14), dt.date(224, 1, 15)).collect()
    assert [(r.date_id, r.year) for r in days] == [(2240114, 224), (2240115, 224)]


def made_up_orders(spark, *rows):
    """Orders given as ``(date_id, product_id, store_id, customer_id)``."""
    return spark.createDataFrame(rows, "date_id int, product_id long, store_id long, customer_id long")


def test_members_are_new_retained_returning_or_lapsed(spark):
    fact = made_up_orders(spark, (20240105, 1, 1, 1), (20240120, 1, 1, 1), (20240210, 1, 1, 1), (20240401, 1, 1, 1),
                          (20240110, 1, 1, 2), (20240410, 1, 1, 3), (20240110, 1, 1, 9))
    shoppers = spark.createDataFrame([(1, 1), (2, 1), (3, None)], "customer_id long, loyalty_program_id int")
    programmes = spark.createDataFrame([(1, "Card", "Gold")], "loyalty_program_id long, program_name string, program_tier string")
    rows = {(str(r.month_start), r.loyalty_program_id): tuple(r)[3:] for r in
            wh.loyalty_member_activity(fact, shoppers, programmes).collect()}
    # tier, active, new, retained, returning, lapsed
    assert rows == {("2024-01-01", 1): ("Gold", 2, 2, 0, 0, 0), ("2024-02-01", 1): ("Gold", 1, 0, 1, 0, 1),
                    ("2024-03-01", 1): ("Gold", 0, 0, 0, 0, 1), ("2024-04-01", 1): ("Gold", 1, 0, 0, 1, 0),
                    ("2024-04-01", None): (None, 1, 1, 0, 0, 0)}


def test_a_customer_counts_once_in_every_slice(spark):
    fact = made_up_orders(spark, (20240101, 1, 1, 1), (20240102, 2, 1, 1), (20240103, 1, 2, 1), (20240103, 1, 2, 2),
                          (20240103, 1, 2, 77), (20240103, 3, 1, 2))
    products = spark.createDataFrame([(1, "Toys"), (2, "Food"), (3, None)], "product_id long, category string")
    stores = spark.createDataFrame([(1, "North"), (2, "West")], "store_id long, region string")
    shoppers = spark.createDataFrame([(1,), (2,)], "customer_id long")
    sketches = wh.customer_sketches(fact, products, stores, shoppers)

    def answer(*args, **kwargs):
        return {tuple(r)[:3]: round(r.customers) for r in wh.distinct_customers(sketches, *args, **kwargs).collect()}

    assert answer() == {
        ("region_category", "North", "Toys"): 1, ("region_category", "North", "Food"): 1, ("region_category", "North", None): 1,
        ("region_category", "West", "Toys"): 2, ("region", "North", None): 2, ("region", "West", None): 2,
        ("category", None, "Toys"): 2, ("category", None, "Food"): 1, ("category", None, None): 1, ("total", None, None): 2}
    assert answer(dt.date(2024, 1, 1), dt.date(2024, 1, 2), regions=["North"])["total", None, None] == 1
    assert answer(dt.date(2025, 1, 1)) == {}
