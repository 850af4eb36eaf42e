"""Command-line entry: ``python -m tidemark <job> --data <tables folder> --out <output folder> [options]``.

Each job reads ``<data>/<table>.parquet`` and writes under ``--out``. Locally, ``--master local[8]``
starts a session; on a cluster, submit this file with ``spark-submit`` (the package on ``--py-files``)
and the session comes from the submit settings.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json
import sys

from pyspark.sql import SparkSession

from tidemark.session import build_session, use_utc
from tidemark.sources.tables import read_table


def _date(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def _marketing_refresh(spark: SparkSession, args) -> dict:
    from tidemark.plans.marketing_report import scheduled_marketing_refresh

    def read(name):
        return read_table(spark, args.data, name)

    run = scheduled_marketing_refresh(read("click_log"), read("conversion_log"), read("affiliates"),
                                      read("advertisers"), read("offer_pages"), read("country_regions"),
                                      args.as_of, args.out)
    return {"store": run.store, "export": run.export.path, "exported_rows": run.export.row_count,
            "offers": run.offers_path, "caps": run.caps_path, "lookup_key_audit": run.lookup_audit_path}


def _offer_refresh(spark: SparkSession, args) -> dict:
    from tidemark.plans.offer_refresh import refresh_offer_dimensions

    result = refresh_offer_dimensions(read_table(spark, args.data, "offer_pages"), f"{args.out}/offers",
                                      f"{args.out}/caps")
    total = result.counts.where("page_no IS NULL").first()
    return {"offers": result.offers_path, "caps": result.caps_path, "offers_read": total["offers_read"],
            "offers_kept": total["offers_kept"], "caps_produced": total["caps_produced"]}


def _sales_marts(spark: SparkSession, args) -> dict:
    from tidemark.plans.sales_marts import build_sales_marts

    marts = build_sales_marts(spark, read_table(spark, args.data, "raw_sales"), args.namespace, args.out)
    return {"fact_sales": marts.fact_sales, "dim_customers": marts.dim_customers,
            "dim_products": marts.dim_products, "staging_view": marts.staging_view,
            "unparseable_order_dates": marts.unparseable_order_dates}


def _warehouse_build(spark: SparkSession, args) -> dict:
    from tidemark.plans.order_warehouse import build_order_warehouse

    def read(name):
        return read_table(spark, args.data, name)

    build = build_order_warehouse(read("store_landing"), read("stores"), read("shoppers"), read("products"), args.out)
    return {"out": build.out, "quarantined": build.quarantine.count(), "orphan_keys": build.orphan_keys.count(),
            "constraint_violations": build.violations.count()}


def _store_files(spark: SparkSession, args) -> dict:
    from tidemark.plans import store_files as plan
    from tidemark.queries.warehouse import AS_OF
    from tidemark.sources.landing import delivered_files

    def read(name):
        return read_table(spark, args.data, name)

    deliveries = delivered_files(spark, args.files) if args.files else read("store_files")
    loaded = plan.load_store_files(deliveries, args.out)
    members = plan.dimension_members(read("stores"), read("products"), read("shoppers"), read("loyalty_programs"), AS_OF)
    plan.update_sales_measures(spark, args.out, members)
    return {"out": args.out, "deliveries_loaded": loaded, "rejected_lines": plan.current_rejected_lines(spark, args.out).count()}


def _records(spark: SparkSession, args):
    from tidemark.sources.messages import read_topic, record_stream

    if args.kafka:
        topic = args.topic or ("app-logs" if args.job == "log-monitor" else "clickstream")
        return lambda: read_topic(spark, args.kafka, topic)
    return lambda: record_stream(spark, args.data, args.records_glob)


def _clickstream(spark: SparkSession, args) -> dict:
    from tidemark.streaming import jobs

    trigger = {"availableNow": True} if args.once else jobs.DEPLOYED_TRIGGER
    job = jobs.start_clickstream_counts(_records(spark, args), f"{args.out}/counts", f"{args.out}/checkpoints",
                                        trigger)
    if args.once:
        jobs.await_all(job.queries)
    else:
        jobs.await_any_failure(job.queries)
    return job.outputs


def _log_monitor(spark: SparkSession, args) -> dict:
    from tidemark.streaming import jobs

    trigger = {"availableNow": True} if args.once else jobs.DEPLOYED_TRIGGER
    query = jobs.start_log_monitor(_records(spark, args), f"{args.out}/level_counts", f"{args.out}/checkpoint",
                                   trigger)
    _run_stream(query, args.once)
    return {"counts": f"{args.out}/level_counts"}


def _run_stream(query, once: bool) -> None:
    from tidemark.streaming import jobs

    if once:
        jobs.await_all([query])
    else:
        jobs.await_any_failure([query])


def _user_profiles(spark: SparkSession, args) -> dict:
    from tidemark.streaming import jobs, keyed_outputs

    trigger = {"availableNow": True} if args.once else jobs.DEPLOYED_TRIGGER
    out = f"{args.out}/profiles"
    _run_stream(keyed_outputs.start_user_profiles(_records(spark, args), out, f"{args.out}/checkpoint", trigger), args.once)
    return {"profiles": out, "users": keyed_outputs.read_user_profiles(spark, out).count()}


def _event_routing(spark: SparkSession, args) -> dict:
    from tidemark.streaming import jobs, keyed_outputs

    trigger = {"availableNow": True} if args.once else jobs.DEPLOYED_TRIGGER
    _run_stream(keyed_outputs.start_event_routing(_records(spark, args), args.out, f"{args.out}/checkpoint", trigger),
                args.once)
    return {route: f"{args.out}/messages/route={route}"
            for route in (keyed_outputs.ON_TIME, keyed_outputs.LATE, keyed_outputs.DEAD_LETTER)}


JOBS = {
    "marketing-refresh": _marketing_refresh,
    "offer-refresh": _offer_refresh,
    "sales-marts": _sales_marts,
    "warehouse-build": _warehouse_build,
    "store-files": _store_files,
    "clickstream": _clickstream,
    "log-monitor": _log_monitor,
    "user-profiles": _user_profiles,
    "event-routing": _event_routing,
}


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="tidemark", description=__doc__.splitlines()[0])
    p.add_argument("job", choices=sorted(JOBS))
    p.add_argument("--data", required=True, help="folder of <table>.parquet inputs (or landed broker records)")
    p.add_argument("--out", required=True, help="output folder (shared storage on a cluster)")
    p.add_argument("--as-of", type=_date, default=dt.date.today(), help="report date (marketing-refresh)")
    p.add_argument("--namespace", default="sales_mart", help="catalog namespace (sales-marts)")
    p.add_argument("--files", help="store-files: folder of delivered CSV files (default: the store_files table)")
    p.add_argument("--kafka", help="bootstrap servers; streams read Kafka instead of landed record files")
    p.add_argument("--topic", help="Kafka topic (default: clickstream, or app-logs for log-monitor)")
    p.add_argument("--records-glob", default="*.parquet", help="file pattern of landed broker records")
    p.add_argument("--once", action="store_true", help="stream jobs: process what is there, then stop")
    p.add_argument("--master", help="Spark master for a local run, for instance local[8]")
    return p


def main(argv: list[str] | None = None) -> dict:
    args = parser().parse_args(argv)
    spark = build_session(args.master) if args.master else SparkSession.builder.getOrCreate()
    use_utc(spark)
    result = JOBS[args.job](spark, args)
    print(json.dumps(result, default=str))
    return result


if __name__ == "__main__":
    main(sys.argv[1:])
