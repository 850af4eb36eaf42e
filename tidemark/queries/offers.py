"""Offer snapshot queries over a folder of Parquet tables (reads ``offer_pages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans import offer_refresh as plan
from tidemark.session import scratch_folder, use_utc
from tidemark.sources.tables import read_table

# Columns of the caps snapshot.
CAPS_SNAPSHOT_DDL = ("offer_id bigint, caps_period string, caps_type string, caps_value string, "
                     "caps_goal_type string, caps_affiliate_type string, caps_country_type string, "
                     "caps_goals string, caps_affiliates string, caps_country string")


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "offer_pages")


def refresh_offer_dimensions(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Replace the offer and cap snapshots; return the offer snapshot's rows as written."""
    folder = folder or scratch_folder(spark, "offer-snapshots")
    result = plan.refresh_offer_dimensions(_pages(spark, data_dir), f"{folder}/offers", f"{folder}/caps")
    return plan.read_offer_snapshot(spark, result.offers_path)


def offer_caps_snapshot(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Replace the snapshots; return the cap snapshot's rows as written."""
    folder = folder or scratch_folder(spark, "offer-snapshots")
    result = plan.refresh_offer_dimensions(_pages(spark, data_dir), f"{folder}/offers", f"{folder}/caps")
    return spark.read.schema(CAPS_SNAPSHOT_DDL).json(result.caps_path)


def offer_ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offers read, kept and caps produced per page and in total."""
    return plan.ingest_counts(_pages(spark, data_dir))


_ITEMS = """
items AS (SELECT page_no, unnest(CAST(json_extract(body, '$.offers') AS JSON[])) AS offer FROM offer_pages),
kept AS (SELECT * FROM items WHERE json_extract_string(offer, '$.status') IN ('active', 'stopped', 'suspended'))"""


def _blank_rule(obj: str, key: str) -> str:
    return (f"CASE WHEN {obj} IS NULL OR json_type({obj}) <> 'OBJECT' OR NOT json_exists({obj}, '$.{key}') THEN '' "
            f"ELSE json_extract_string({obj}, '$.{key}') END")


REFRESH_OFFER_DIMENSIONS_SQL = f"""
WITH {_ITEMS},
firsts AS (SELECT offer, json_extract(offer, '$.landings[0]') AS l FROM kept)
SELECT TRY_CAST(json_extract_string(offer, '$.offer_id') AS BIGINT) AS offer_id,
       json_extract_string(offer, '$.title') AS title, json_extract_string(offer, '$.status') AS status,
       json_extract_string(offer, '$.privacy') AS privacy,
       {_blank_rule('l', 'url_preview')} AS landing_url_preview, {_blank_rule('l', 'id')} AS landing_id,
       {_blank_rule('l', 'title')} AS landing_title, {_blank_rule('l', 'type')} AS landing_type,
       {_blank_rule('l', 'url')} AS landing_url
FROM firsts"""

_PY_VALUE = """CASE json_type(g, '$."' || k || '"') WHEN 'NULL' THEN 'None'
                 WHEN 'BOOLEAN' THEN CASE WHEN json_extract_string(g, '$."' || k || '"') = 'true' THEN 'True' ELSE 'False' END
                 WHEN 'VARCHAR' THEN json_extract_string(g, '$."' || k || '"')
                 ELSE CAST(json_extract(g, '$."' || k || '"') AS VARCHAR) END"""

OFFER_CAPS_SNAPSHOT_SQL = f"""
WITH {_ITEMS},
caps AS (SELECT TRY_CAST(json_extract_string(offer, '$.offer_id') AS BIGINT) AS offer_id,
                unnest(CAST(json_extract(offer, '$.caps') AS JSON[])) AS cap FROM kept),
parts AS (SELECT offer_id, cap, json_extract(cap, '$.goals') AS g, json_type(cap, '$.goals') AS g_type,
                 json_extract(cap, '$.affiliates') AS a, json_type(cap, '$.affiliates') AS a_type,
                 json_extract(cap, '$.country') AS c, json_type(cap, '$.country') AS c_type FROM caps)
SELECT offer_id,
       {_blank_rule('cap', 'period')} AS caps_period, {_blank_rule('cap', 'type')} AS caps_type,
       {_blank_rule('cap', 'value')} AS caps_value, {_blank_rule('cap', 'goal_type')} AS caps_goal_type,
       {_blank_rule('cap', 'affiliate_type')} AS caps_affiliate_type,
       {_blank_rule('cap', 'country_type')} AS caps_country_type,
       CASE WHEN g_type IS NULL OR g_type = 'NULL' THEN ''
            WHEN g_type = 'OBJECT' THEN array_to_string(list_transform(json_keys(g), lambda k: k || ':' || ({_PY_VALUE})), ', ')
            WHEN g_type = 'ARRAY' THEN CASE WHEN json_array_length(g) = 0 THEN '' ELSE CAST(g AS VARCHAR) END
            WHEN g_type = 'VARCHAR' AND json_extract_string(cap, '$.goals') = '' THEN ''
            ELSE CAST(g AS VARCHAR) END AS caps_goals,
       CASE WHEN a_type = 'ARRAY' THEN array_to_string(list_transform(CAST(a AS JSON[]),
                 lambda e: coalesce(json_extract_string(e, '$'), 'None')), ', ')
            ELSE '' END AS caps_affiliates,
       CASE WHEN c_type IS NULL OR c_type = 'NULL' THEN ''
            WHEN c_type = 'VARCHAR' THEN json_extract_string(cap, '$.country')
            WHEN c_type = 'ARRAY' THEN CASE WHEN json_array_length(c) = 0 THEN '' ELSE CAST(c AS VARCHAR) END
            ELSE CAST(c AS VARCHAR) END AS caps_country
FROM parts"""

OFFER_INGEST_COUNTS_SQL = f"""
WITH {_ITEMS},
caps AS (SELECT page_no, unnest(CAST(json_extract(offer, '$.caps') AS JSON[])) AS cap FROM kept),
per_page AS (
  SELECT p.page_no,
         coalesce(json_array_length(json_extract(p.body, '$.offers')), 0) AS offers_read,
         (SELECT count(*) FROM kept k WHERE k.page_no = p.page_no) AS offers_kept,
         (SELECT count(*) FROM caps c WHERE c.page_no = p.page_no) AS caps_produced
  FROM offer_pages p)
SELECT page_no, CAST(offers_read AS BIGINT) AS offers_read, CAST(offers_kept AS BIGINT) AS offers_kept,
       CAST(caps_produced AS BIGINT) AS caps_produced FROM per_page
UNION ALL
SELECT NULL, CAST(coalesce(sum(offers_read), 0) AS BIGINT), CAST(coalesce(sum(offers_kept), 0) AS BIGINT),
       CAST(coalesce(sum(caps_produced), 0) AS BIGINT) FROM per_page"""
