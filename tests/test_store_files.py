"""Incremental load of delivered store files and the measures kept from it. All files and orders here are made up."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from tidemark import schemas
from tidemark.plans import store_files
from tidemark.sources.landing import read_landing_files

HEADER = "DateID,ProductID,StoreID,CustomerID,QuantityOrderded,OrderAmount,DiscountAmount,Shipping Cost,TotalAmount"
LINE = "20240115,12,3,44,2,200,20,10,170"
NIGHT = dt.datetime(2024, 1, 16, 2, tzinfo=dt.timezone.utc)


def files(spark, *rows):
    """Deliveries given as ``(delivery_id, file_name, hours after the first night, content)``."""
    return spark.createDataFrame([(i, name, NIGHT + dt.timedelta(hours=h), text) for i, name, h, text in rows],
                                 schemas.STORE_FILES)


def orders(spark, out):
    return sorted(tuple(r) for r in store_files.current_orders(spark, out).select(
        "file_name", "date_id", "product_id", "store_id", "customer_id", "quantity_ordered", "total_amount").collect())


def test_each_file_is_read_by_its_own_header(spark, scratch):
    swapped = "\n".join(["", "TotalAmount,StoreID,ProductID,Till,DateID,QuantityOrderded,CustomerID,OrderAmount,"
                         "Shipping Cost,DiscountAmount", '170.005,3,12,"T0, ""front""",20240115,2,44,200,10,20'])
    quoted = "﻿" + "\r\n".join(",".join(f'"{f}"' for f in line.split(",")) for line in (HEADER, LINE, LINE)) + "\r\n\r\n"
    short = HEADER.replace("CustomerID,", "") + "\n20240115,12,3,2,200,20,10,170\n"
    cut = f"{HEADER}\n{LINE}\n20240115,12,3,4"
    store_files.load_store_files(files(spark, (1, "a", 0, swapped), (2, "b", 0, quoted), (3, "c", 0, short), (4, "d", 0, cut),
                                       (5, "e", 0, HEADER), (6, "f", 0, "")), scratch)
    order = (20240115, 12, 3, 44, 2, Decimal("170.00"))
    assert orders(spark, scratch) == [("a", *order[:5], Decimal("170.01")), ("b", *order), ("b", *order), ("d", *order)]
    rejected = store_files.current_rejected_lines(spark, scratch).select("file_name", "line_no", "reason").collect()
    assert sorted(map(tuple, rejected)) == [("c", 2, "customer_id"), ("d", 3, "quantity_orderded")]


def test_files_of_a_folder_are_matched_by_name(spark, scratch):
    for name, text in (("a.csv", f"{HEADER}\n{LINE}\n"), ("b.csv", "StoreID,ProductID\n3,12\n")):
        with open(os.path.join(scratch, name), "w", encoding="utf-8") as handle:
            handle.write(text)
    rows = read_landing_files(spark, scratch).select("file_name", "product_id", "store_id", "date_id").collect()
    assert sorted(map(tuple, rows)) == [("a.csv", "12", "3", "20240115"), ("b.csv", "12", "3", "")]


@pytest.fixture()
def members(spark):
    stores = spark.createDataFrame([(3, "MBO", "North"), (4, None, "South")], "store_id long, store_type string, region string")
    products = spark.createDataFrame([(12, "Toys")], "product_id long, category string")
    shoppers = spark.createDataFrame([(44, 1, dt.date(2000, 1, 1))], "customer_id long, loyalty_program_id int, date_of_birth date")
    programmes = spark.createDataFrame([(1, "Gold Card")], "loyalty_program_id long, program_name string")
    return store_files.dimension_members(stores, products, shoppers, programmes, dt.date(2024, 1, 28))


def measures(spark, out, members):
    store_files.update_sales_measures(spark, out, members)
    return {(r.dimension, r.member, str(r.order_date)): (r.orders, r.quantity, r.total_amount)
            for r in store_files.read_sales_measures(spark, out).collect()}


def test_later_runs_take_in_only_changes(spark, scratch, members):
    first = [(1, "a", 0, f"{HEADER}\n{LINE}\n"), (2, "b", 0, f"{HEADER}\n{LINE.replace(',3,', ',4,')}\n")]
    assert store_files.load_store_files(files(spark, *first), scratch) == 2
    assert store_files.load_store_files(files(spark, *first), scratch) == 0
    total = measures(spark, scratch, members)
    assert total["category", "Toys", "2024-01-15"] == (2, 4, Decimal("340.00"))
    assert total["store_type", None, "2024-01-15"] == (1, 2, Decimal("170.00"))
    assert total["age_group", "18-24", "2024-01-15"][0] == total["loyalty_program", "Gold Card", "2024-01-15"][0] == 2

    # What an interrupted run left behind: rows of the next run that were never recorded.
    spark.read.parquet(f"{scratch}/orders/run=1").write.parquet(f"{scratch}/orders/run=2")
    assert len(orders(spark, scratch)) == 2

    corrected = f"{HEADER}\n20240116,99,3,44,5,200,20,10,100\n"
    later = [*first, (3, "a", 5, "lost in transit"), (4, "a", 5, corrected), (5, "b", -1, f"{HEADER}\n")]
    assert store_files.load_store_files(files(spark, *later), scratch) == 1
    assert [row[:3] for row in orders(spark, scratch)] == [("a", 20240116, 99), ("b", 20240115, 12)]
    total = measures(spark, scratch, members)
    assert ("region", "North", "2024-01-15") not in total
    assert total["region", "North", "2024-01-16"] == (1, 5, Decimal("100.00"))
    assert total["category", None, "2024-01-16"][0] == total["category", "Toys", "2024-01-15"][0] == 1
    assert measures(spark, scratch, members) == total

    at_once = f"{scratch}/at_once"
    store_files.load_store_files(files(spark, *reversed(later)), at_once)
    assert orders(spark, at_once) == orders(spark, scratch) and measures(spark, at_once, members) == total
