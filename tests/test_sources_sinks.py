"""Readers and writers: inferred CSV scans, JSON promotion, per-key CSV files, snowflake join."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
from decimal import Decimal

from tidemark.operators import warehouse as wh
from tidemark.sinks.files import burst_csv_by_keys, promote_json_to_parquet, write_headed_csv
from tidemark.sources.tables import scan_csv_inferred


def test_inferred_csv_scan(spark, scratch):
    df = spark.createDataFrame([(1, "a", 2.5), (2, "b", None)], "order_id int, name string, amount double")
    write_headed_csv(df, os.path.join(scratch, "sales"))
    back = scan_csv_inferred(spark, os.path.join(scratch, "sales"))
    assert dict(back.dtypes) == {"order_id": "int", "name": "string", "amount": "double"}
    assert sorted(tuple(r) for r in back.collect()) == [(1, "a", 2.5), (2, "b", None)]


def test_promote_json_to_parquet(spark, scratch):
    source = os.path.join(scratch, "bronze")
    os.makedirs(source)
    with open(os.path.join(source, "part.json"), "w") as handle:
        for i in range(3):
            handle.write(json.dumps({"id": i, "day": f"2024-01-0{i + 1}", "extra": "dropped"}) + "\n")
    silver = promote_json_to_parquet(spark, source, os.path.join(scratch, "silver"), "id bigint, day date",
                                     ["day"])
    assert sorted((r.id, r.day) for r in silver.collect()) == [(0, dt.date(2024, 1, 1)), (1, dt.date(2024, 1, 2)),
                                                                  (2, dt.date(2024, 1, 3))]
    assert len(glob.glob(os.path.join(scratch, "silver", "day=*"))) == 3


def test_burst_files_per_store_day_and_rerun_replaces_only_that_file(spark, scratch):
    fact = spark.createDataFrame([(1, 20240101, 1), (1, 20240101, 2), (1, 20240102, 3), (2, 20240101, 4)],
                                 "store_id bigint, date_id int, line_no int")
    folder = os.path.join(scratch, "burst")
    out = {(r.store_id, r.date_id): (r.row_count, r.files) for r in burst_csv_by_keys(fact, folder,
                                                                                    ["store_id", "date_id"]).collect()}
    assert out == {(1, 20240101): (2, 1), (1, 20240102): (1, 1), (2, 20240101): (1, 1)}
    other = glob.glob(os.path.join(folder, "store_id_part=2", "date_id_part=20240101", "*.csv"))
    stamp = os.path.getmtime(other[0])
    rerun = fact.where("store_id = 1 AND date_id = 20240101 AND line_no = 1")
    out = {(r.store_id, r.date_id): r.row_count for r in burst_csv_by_keys(rerun, folder,
                                                                          ["store_id", "date_id"]).collect()}
    assert out == {(1, 20240101): 1, (1, 20240102): 1, (2, 20240101): 1}
    assert glob.glob(os.path.join(folder, "store_id_part=2", "date_id_part=20240101", "*.csv")) == other
    assert os.path.getmtime(other[0]) == stamp


def test_burst_deals_small_files_to_several_tasks(spark, scratch):
    fact = spark.range(64).selectExpr("id AS store_id", "20240101 AS date_id")
    folder = os.path.join(scratch, "burst")
    assert burst_csv_by_keys(fact, folder, ["store_id", "date_id"]).count() == 64
    files = glob.glob(os.path.join(folder, "*", "*", "*.csv"))
    assert len(files) == 64
    assert len({os.path.basename(f).split("-")[1] for f in files}) > 1  # the number of the task that wrote it


def test_new_burst_files_are_counted_without_opening_them(spark, scratch):
    fact = spark.createDataFrame([(1, None, "a"), (1, None, "a"), (None, 20240101, "b"), (1, 20240101, "")],
                                 "store_id bigint, date_id int, file_name string")
    folder = os.path.join(scratch, "burst")
    out = burst_csv_by_keys(fact, folder, ["store_id", "date_id"])
    assert not [f for f in out.inputFiles() if folder in f]
    assert len(glob.glob(os.path.join(folder, "*", "*", "*.csv"))) == 3
    assert {tuple(r) for r in out.collect()} == {(1, None, 2, 1), (None, 20240101, 1, 1), (1, 20240101, 1, 1)}


def test_burst_files_with_line_breaks_or_text_keys_are_read_back(spark, scratch):
    broken = spark.createDataFrame([(1, 2, "a"), (1, 2, "b\nc")], "store_id int, date_id int, file_name string")
    out = burst_csv_by_keys(broken, os.path.join(scratch, "broken"), ["store_id", "date_id"])
    assert {tuple(r) for r in out.collect()} == {(1, 2, 2, 1), (None, None, 1, 1)}
    named = spark.createDataFrame([("", 1), (None, 1)], "store string, amount int")
    out = burst_csv_by_keys(named, os.path.join(scratch, "named"), ["store"])
    assert [(r.store, r.row_count) for r in out.collect()] == [(None, 2)]


def test_snowflake_join_names_programmes(spark):
    fact = spark.createDataFrame([(1, Decimal("10.00")), (2, Decimal("5.00")), (3, Decimal("1.00")),
                                  (9, Decimal("7.00"))], "customer_id bigint, total_amount decimal(10,2)")
    fact = fact.withColumn("quantity_ordered", fact.customer_id.cast("int"))
    customers = spark.createDataFrame([(1, 1), (2, 6), (3, None)], "customer_id bigint, loyalty_program_id int")
    programmes = spark.createDataFrame([(1, "Bronze", "Tier 1")],
                                       "loyalty_program_id int, program_name string, program_tier string")
    got = {r.loyalty_program_id: (r.program_name, r.sales, r.customers)
           for r in wh.sales_by_programme(fact, customers, programmes).collect()}
    assert got == {1: ("Bronze", Decimal("10.00"), 1), 6: (None, Decimal("5.00"), 1), None: (None, Decimal("1.00"), 1)}
