"""The command-line jobs, run in-process on the smallest tables."""

from __future__ import annotations

import os

from tidemark.__main__ import main


def test_offer_refresh_job(spark, data_root, scratch):
    result = main(["offer-refresh", "--data", os.path.join(data_root, "sf0.001"), "--out", scratch])
    assert result["offers_kept"] == spark.read.text(result["offers"]).count()
    assert result["caps_produced"] == spark.read.json(result["caps"]).count()


def test_warehouse_build_job(spark, data_root, scratch):
    result = main(["warehouse-build", "--data", os.path.join(data_root, "sf0.001"), "--out", scratch])
    fact = spark.read.parquet(os.path.join(scratch, "fact_orders"))
    assert fact.count() > 0 and "order_month" in fact.columns
    assert result["quarantined"] >= 0


def test_marketing_refresh_job(spark, data_root, scratch):
    result = main(["marketing-refresh", "--data", os.path.join(data_root, "sf0.001"), "--out", scratch,
                   "--as-of", "2026-12-28"])
    assert result["export"].endswith("converting_report_20261228.csv")
    assert os.path.exists(result["export"].replace("file:", ""))


def test_stream_jobs_once(spark, data_root, scratch):
    data = os.path.join(data_root, "sf0.001")
    outputs = main(["clickstream", "--data", data, "--out", scratch, "--records-glob", "stream_messages.parquet",
                    "--once"])
    assert set(outputs) == {"url", "device", "user_id"}
    logs = main(["log-monitor", "--data", data, "--out", os.path.join(scratch, "logs"), "--records-glob",
                 "stream_messages.parquet", "--once"])
    assert spark.read.parquet(logs["counts"]).count() == 1


def test_store_file_job_loads_once(spark, data_root, scratch):
    args = ["store-files", "--data", os.path.join(data_root, "sf0.001"), "--out", scratch]
    assert main(args)["deliveries_loaded"] > 0
    assert main(args)["deliveries_loaded"] == 0


def test_profile_and_routing_jobs_once(spark, data_root, scratch):
    source = ["--data", os.path.join(data_root, "sf0.001"), "--records-glob", "stream_messages.parquet", "--once"]
    assert main(["user-profiles", "--out", f"{scratch}/users", *source])["users"] > 0
    outputs = main(["event-routing", "--out", f"{scratch}/routed", *source])
    assert all(spark.read.parquet(path).count() > 0 for path in outputs.values())
