"""Fetched offer pages: page envelopes holding an ``offers`` array of loosely typed JSON objects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.json_fields import mark_numbers

# The envelope keeps each offer as its own JSON text, so absent keys stay distinguishable from nulls.
PAGE_ENVELOPE = "struct<offers: array<string>>"


def offer_elements(pages: DataFrame) -> DataFrame:
    """One row per element of each page's ``offers`` array: ``page_no``, ``position`` and ``offer_json``, numbers marked.

    Pages whose body has no offers array contribute no rows. The explode runs where the pages are, so
    large page sets spread over the scan's partitions.
    """
    parsed = pages.select("page_no", F.from_json(mark_numbers("body"), PAGE_ENVELOPE).getField("offers").alias("offers"))
    return parsed.select("page_no", F.posexplode("offers").alias("position", "offer_json"))


def page_offer_counts(pages: DataFrame) -> DataFrame:
    """``page_no`` and the size of its offers array (0 when it is empty, null or missing)."""
    offers = F.from_json("body", PAGE_ENVELOPE).getField("offers")
    return pages.select("page_no", F.coalesce(F.size(offers), F.lit(0)).cast("bigint").alias("offers_read"))
