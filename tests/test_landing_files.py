"""Landing CSV files: exact round trip of the landing rows through files with the delivered header."""

from __future__ import annotations

import csv
import os

from tidemark import schemas
from tidemark.operators import warehouse as wh
from tidemark.sources.landing import LANDING_HEADER, load_dimension_csv, read_landing_files
from tidemark.sources.tables import read_table


def test_landing_files_round_trip(spark, data_root, scratch):
    rows = read_table(spark, os.path.join(data_root, "sf0.001"), "store_landing").dropDuplicates(
        ["file_name", "line_no"]).collect()
    by_file: dict = {}
    for r in rows:
        by_file.setdefault(r.file_name, []).append(r)
    for name, file_rows in by_file.items():
        file_rows.sort(key=lambda r: r.line_no)
        assert [r.line_no for r in file_rows] == list(range(2, len(file_rows) + 2))
        with open(os.path.join(scratch, name), "w", newline="", encoding="utf-8") as handle:
            writer = csv.writer(handle)
            writer.writerow(list(LANDING_HEADER))
            for r in file_rows:
                writer.writerow(["" if r[c] is None else r[c] for c in LANDING_HEADER.values()])
    back = read_landing_files(spark, scratch)
    got = {(r.file_name, r.line_no): tuple(r[c] or "" for c in LANDING_HEADER.values()) for r in back.collect()}
    want = {(r.file_name, r.line_no): tuple(r[c] or "" for c in LANDING_HEADER.values()) for r in rows}
    assert got == want
    # loading the files gives the same fact as loading the table rows
    assert wh.load_store_landing(back).count() == wh.load_store_landing(
        spark.createDataFrame(rows, schemas.STORE_LANDING)).count()


def test_dimension_extract_is_matched_by_name(spark, scratch):
    path = os.path.join(scratch, "stores.csv")
    with open(path, "w", newline="", encoding="utf-8") as handle:
        writer = csv.writer(handle)
        # made-up store rows for the test; the header order differs from the table's column order
        writer.writerow(["Region", "StoreName", "StoreType", "StoreOpeningDate", "Address", "City", "State",
                         "Country", "Manager Name"])
        writer.writerow(["North", "Store A", "MBO", "2020-05-01", "1 Main St,\nUnit 2", "Springfield", "IL", "USA",
                         "Pat Doe"])
        writer.writerow(["South", "Store B", "Outlet Stores", "not a date", "", "Shelby", "TN", "USA", ""])
    renames = {"StoreName": "store_name", "StoreType": "store_type", "StoreOpeningDate": "store_opening_date",
               "Address": "address", "City": "city", "State": "state", "Country": "country", "Region": "region",
               "Manager Name": "manager_name"}
    schema = ("store_name string, store_type string, store_opening_date date, address string, city string, "
              "state string, zip_code string, country string, region string, manager_name string")
    df = load_dimension_csv(spark, scratch, renames, schema, "stores.csv")
    rows = sorted(df.collect(), key=lambda r: r.store_name)
    assert df.columns[6] == "zip_code" and rows[0].zip_code is None
    assert rows[0].region == "North" and str(rows[0].store_opening_date) == "2020-05-01"
    assert rows[1].store_opening_date is None and rows[1].country == "USA"
