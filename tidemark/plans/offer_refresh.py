"""Offer dimension refresh: fetched offer pages to an offer snapshot and a cap snapshot.

Each run replaces both snapshots (one JSON object per line, nulls written) and reports offers read,
offers kept and caps produced per page and in total.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.json_fields import as_written, mark_numbers
from tidemark.operators import offers as of
from tidemark.sinks.files import write_jsonl_snapshot, write_text_lines
from tidemark.sources.offers import offer_elements, page_offer_counts


def kept_offers(pages: DataFrame) -> DataFrame:
    """Parsed offers of every page whose status is kept (one row per occurrence)."""
    return of.offers_by_status(of.parse_offers(offer_elements(pages)))


def offer_snapshot(pages: DataFrame) -> DataFrame:
    """Kept offers with their first landing flattened: the rows of the offer snapshot."""
    flat = of.flatten_first_landing(kept_offers(pages))
    return flat.select(*of.OFFER_COLUMNS, *of.LANDING_COLUMNS)


def offer_lookup_rows(pages: DataFrame) -> DataFrame:
    """``offer_id, title, status, privacy`` of the offer snapshot: the rows the traffic report looks up."""
    return kept_offers(pages).select(*of.OFFER_COLUMNS)


def read_offer_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a written offer snapshot: typed offer columns and the flattened landing."""
    lines = spark.read.text(path).select(*[F.lit(None).cast("int").alias(c) for c in ("page_no", "position")],
                                         mark_numbers("value").alias("offer_json"))
    return of.parse_offers(lines).select(*of.OFFER_COLUMNS, *[
        as_written(F.col("_fields").getItem(c)).alias(c) for c in of.LANDING_COLUMNS])


def caps_snapshot(pages: DataFrame) -> DataFrame:
    """One row per cap of each kept offer, cap fields rendered as text."""
    return of.explode_offer_caps(kept_offers(pages)).select("offer_id", *of.CAP_COLUMNS)


def ingest_counts(pages: DataFrame) -> DataFrame:
    """Offers read, kept and caps produced per page, plus a total row."""
    kept = kept_offers(pages)
    caps = of.explode_offer_caps(kept)
    return of.ingest_counts(page_offer_counts(pages), kept.select("page_no"), caps.select("page_no"))


@dataclass
class OfferRefresh:
    """Where a refresh wrote its snapshots, and its counts."""

    offers_path: str
    caps_path: str
    counts: DataFrame


def refresh_offer_dimensions(pages: DataFrame, offers_path: str, caps_path: str) -> OfferRefresh:
    """Replace the offer snapshot and the cap snapshot.

    The offer snapshot keeps every field of each kept offer as delivered (its original ``landings``
    array included) and adds the five flattened landing columns.
    """
    kept = kept_offers(pages)
    flat = of.flatten_first_landing(kept)
    write_text_lines(of.offer_snapshot_lines(flat), offers_path)
    caps = of.explode_offer_caps(kept)
    write_jsonl_snapshot(caps.select("offer_id", *of.CAP_COLUMNS), caps_path)
    counts = of.ingest_counts(page_offer_counts(pages), kept.select("page_no"), caps.select("page_no"))
    return OfferRefresh(offers_path=offers_path, caps_path=caps_path, counts=counts)
