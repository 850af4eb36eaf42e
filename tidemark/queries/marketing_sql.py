"""Expected-result SQL (DuckDB dialect) for the marketing queries, used to test them.

Each constant computes what the query of the same name in :mod:`tidemark.queries.marketing` returns with
its default parameters, over the input tables registered as views under their own names. The report is
written in its plain full-outer-join form so that it checks the query's rewrites rather than repeating
them. Timestamps are compared as instants and dated in UTC.
"""

from __future__ import annotations

import datetime as dt

from tidemark.queries.marketing import (AS_OF, EARLIER_AS_OF, KPI_RULES, PERIOD_LAG_DAYS, SLICE_COUNTRIES,
                                        SLICE_FROM, SLICE_TO, TEAM_AFFILIATES)

GRAIN = ("datestamp, affiliate_id, affiliate_name, affiliate_manager, advertiser_name, account_manager, "
         "offer_title, offer_status, offer_privacy, offer_id, country, sub5, sub6, os, os_version")
_GRAIN_LIST = [g.strip() for g in GRAIN.split(",")]
_MATCH = ["datestamp", "affiliate_id", "advertiser_name", "account_manager", "offer_title", "offer_id", "country",
          "sub5", "sub6", "os", "os_version"]
_KEPT = "('active', 'stopped', 'suspended')"


def _window(as_of: dt.date, column: str = "created_datetime") -> str:
    first = as_of - dt.timedelta(days=7)
    stop = as_of + dt.timedelta(days=1)
    return (f"{column} >= TIMESTAMPTZ '{first.isoformat()} 00:00:00+00' "
            f"AND {column} < TIMESTAMPTZ '{stop.isoformat()} 00:00:00+00'")


OFFER_LOOKUP_CTES = f"""
offer_items AS (
  SELECT page_no, unnest(CAST(json_extract(body, '$.offers') AS JSON[])) AS offer FROM offer_pages
),
offers AS (
  SELECT TRY_CAST(json_extract_string(offer, '$.offer_id') AS BIGINT) AS offer_id,
         json_extract_string(offer, '$.title') AS title,
         json_extract_string(offer, '$.status') AS status,
         json_extract_string(offer, '$.privacy') AS privacy
  FROM offer_items
  WHERE json_extract_string(offer, '$.status') IN {_KEPT}
),
aff AS (
  SELECT id AS aff_key, login AS affiliate_name,
         manager.first_name || ' ' || manager.last_name AS affiliate_manager
  FROM affiliates
),
adv AS (
  SELECT id AS adv_key, title AS advertiser_name,
         manager_obj.first_name || ' ' || manager_obj.last_name AS account_manager
  FROM advertisers
),
off AS (
  SELECT offer_id AS off_key, title AS offer_title, status AS offer_status, privacy AS offer_privacy FROM offers
)"""

LATEST_CTE = """
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY conversion_id
      ORDER BY updated_datetime DESC NULLS LAST, status DESC NULLS LAST, created_datetime DESC NULLS LAST,
               income DESC NULLS LAST, payouts DESC NULLS LAST, earnings DESC NULLS LAST,
               advertiser_id DESC NULLS LAST, affiliate_id DESC NULLS LAST, offer_id DESC NULLS LAST,
               country DESC NULLS LAST, sub5 DESC NULLS LAST, sub6 DESC NULLS LAST, os DESC NULLS LAST,
               os_version DESC NULLS LAST) AS rn
    FROM conversion_log)
  WHERE rn = 1
)"""


def _enrich(source: str) -> str:
    return f"""
  SELECT CAST(timezone('UTC', s.created_datetime) AS DATE) AS datestamp, s.*,
         aff.affiliate_name, aff.affiliate_manager, adv.advertiser_name, adv.account_manager,
         off.offer_title, off.offer_status, off.offer_privacy
  FROM {source} s
  LEFT JOIN aff ON s.affiliate_id = aff.aff_key
  LEFT JOIN adv ON s.advertiser_id = adv.adv_key
  LEFT JOIN off ON s.offer_id = off.off_key"""


def _report_ctes(as_of: dt.date, p: str = "") -> str:
    """CTEs ending in ``{p}report`` for one as_of (``p`` prefixes the names so two dates can coexist)."""
    c_grain = ", ".join(f"CASE WHEN c.c_present THEN c.{g} ELSE v.{g} END AS {g}" for g in _GRAIN_LIST)
    on = " AND ".join(f"c.{k} = v.{k}" for k in _MATCH)
    return f"""
{p}wclicks AS (SELECT * FROM click_log WHERE click_id IS NOT NULL AND {_window(as_of)}),
{p}eclicks AS ({_enrich(f'{p}wclicks')}),
{p}wconv AS (SELECT * FROM latest WHERE {_window(as_of)}),
{p}econv AS ({_enrich(f'{p}wconv')}),
{p}cm AS (
  SELECT {GRAIN}, count(*) AS click_count, count(*) FILTER (WHERE uniq = 'true') AS host_count,
         TRUE AS c_present
  FROM {p}eclicks GROUP BY {GRAIN}
),
{p}vm AS (
  SELECT {GRAIN},
         CAST(sum(earnings) AS DECIMAL(28,2)) AS earnings,
         count(*) FILTER (WHERE status = 'confirmed') AS approved,
         CAST(sum(payouts) AS DECIMAL(28,2)) AS payouts,
         CAST(sum(income) FILTER (WHERE status = 'confirmed') AS DECIMAL(28,2)) AS approved_revenue,
         CAST(sum(income) FILTER (WHERE status = 'declined') AS DECIMAL(28,2)) AS declined_revenue,
         count(DISTINCT conversion_id) FILTER (WHERE status = 'confirmed') AS conversions_count,
         count(DISTINCT conversion_id) FILTER (WHERE status = 'declined') AS declined_conversions,
         TRUE AS v_present
  FROM {p}econv GROUP BY {GRAIN}
),
{p}matched AS (
  SELECT CASE WHEN c.c_present AND v.v_present THEN 'both' WHEN c.c_present THEN 'click_only'
              ELSE 'conversion_only' END AS side,
         {c_grain},
         c.click_count, c.host_count, v.earnings, v.approved, v.payouts, v.approved_revenue, v.declined_revenue,
         v.conversions_count, v.declined_conversions
  FROM {p}cm c FULL OUTER JOIN {p}vm v ON {on}
),
{p}regrouped AS (
  SELECT {GRAIN},
         CAST(sum(coalesce(click_count, 0)) AS BIGINT) AS click_count,
         CAST(sum(coalesce(host_count, 0)) AS BIGINT) AS host_count,
         CAST(sum(coalesce(earnings, 0)) AS DECIMAL(28,2)) AS earnings,
         CAST(sum(coalesce(approved, 0)) AS BIGINT) AS approved,
         CAST(sum(coalesce(payouts, 0)) AS DECIMAL(28,2)) AS payouts,
         CAST(sum(coalesce(approved_revenue, 0)) AS DECIMAL(28,2)) AS approved_revenue,
         CAST(sum(coalesce(declined_revenue, 0)) AS DECIMAL(28,2)) AS declined_revenue,
         CAST(sum(coalesce(conversions_count, 0)) AS BIGINT) AS conversions_count,
         CAST(sum(coalesce(declined_conversions, 0)) AS BIGINT) AS declined_conversions
  FROM {p}matched GROUP BY {GRAIN}
),
{p}report AS (
  SELECT r.*, cr.region FROM {p}regrouped r LEFT JOIN country_regions cr ON r.country = cr.country
)"""


def _with_report(select: str, as_of: dt.date = AS_OF) -> str:
    return f"WITH {OFFER_LOOKUP_CTES},\n{LATEST_CTE},\n{_report_ctes(as_of)}\n{select}"


WINDOW_CLICKS_SQL = f"SELECT * FROM click_log WHERE click_id IS NOT NULL AND {_window(AS_OF)}"

LATEST_CONVERSIONS_SQL = f"WITH {LATEST_CTE}\nSELECT * FROM latest"

WINDOW_CONVERSIONS_SQL = f"WITH {LATEST_CTE}\nSELECT * FROM latest WHERE {_window(AS_OF)}"

ENRICHED_WINDOW_CLICKS_SQL = _with_report(
    "SELECT datestamp, click_id, created_datetime, advertiser_id, affiliate_id, offer_id, country, sub5, sub6, os, "
    "os_version, uniq, affiliate_name, affiliate_manager, advertiser_name, account_manager, offer_title, "
    "offer_status, offer_privacy FROM eclicks")

CLICK_METRICS_SQL = _with_report(f"SELECT {GRAIN}, click_count, host_count FROM cm")

CONVERSION_METRICS_SQL = _with_report(
    f"SELECT {GRAIN}, earnings, approved, payouts, approved_revenue, declined_revenue, conversions_count, "
    "declined_conversions FROM vm")

CLICK_CONVERSION_MATCH_SQL = _with_report(
    f"SELECT side, {GRAIN}, click_count, host_count, conversions_count, approved_revenue FROM matched")

DAILY_TRAFFIC_REPORT_SQL = _with_report("SELECT * FROM report")

_B_FIRST = AS_OF - dt.timedelta(days=7)
REFRESH_REPORT_WINDOW_SQL = (
    f"WITH {OFFER_LOOKUP_CTES},\n{LATEST_CTE},\n{_report_ctes(AS_OF)},\n{_report_ctes(EARLIER_AS_OF, 'a_')}\n"
    f"SELECT * FROM report UNION ALL "
    f"SELECT * FROM a_report WHERE datestamp < DATE '{_B_FIRST.isoformat()}'")

_EXPORT = ("datestamp, affiliate_id, affiliate_name, affiliate_manager, advertiser_name, account_manager, "
           "offer_title, offer_id, country, sub5, sub6, click_count, host_count, approved_revenue, conversions_count")
_IN_WINDOW = f"datestamp BETWEEN DATE '{_B_FIRST.isoformat()}' AND DATE '{AS_OF.isoformat()}'"

CONVERTING_REPORT_ROWS_SQL = _with_report(
    f"SELECT {_EXPORT} FROM report WHERE {_IN_WINDOW} AND conversions_count > 0")

EXPORT_CONVERTING_REPORT_SQL = _with_report(
    "SELECT " + ", ".join(
        f"coalesce(strftime({c}, '%Y-%m-%d'), '') AS {c}" if c == "datestamp" else
        f"coalesce(CAST({c} AS VARCHAR), '') AS {c}" for c in [x.strip() for x in _EXPORT.split(",")])
    + f" FROM report WHERE {_IN_WINDOW} AND conversions_count > 0")

TEAM_SCOPED_REPORT_SQL = _with_report(
    f"SELECT * FROM report WHERE affiliate_id IN ({', '.join(str(i) for i in TEAM_AFFILIATES)})")

SLICE_REPORT_SQL = _with_report(
    f"SELECT * FROM report WHERE datestamp BETWEEN DATE '{SLICE_FROM.isoformat()}' AND DATE '{SLICE_TO.isoformat()}' "
    f"AND country IN ({', '.join(repr(c) for c in SLICE_COUNTRIES)})")

_MEASURES = """
  CAST(sum(click_count) AS BIGINT) AS clicks,
  CAST(sum(host_count) AS BIGINT) AS unique_clicks,
  CAST(sum(conversions_count) AS BIGINT) AS conversions,
  CAST(sum(approved_revenue) AS DECIMAL(38,2)) AS approved_revenue,
  CAST(sum(payouts) AS DECIMAL(38,2)) AS payouts,
  CASE WHEN sum(click_count) = 0 THEN NULL ELSE sum(conversions_count) / sum(click_count) END AS conversion_rate,
  CASE WHEN sum(click_count) = 0 THEN NULL ELSE sum(host_count) / sum(click_count) END AS unique_click_rate"""

DAILY_PERFORMANCE_SQL = _with_report(f"SELECT datestamp, {_MEASURES} FROM report GROUP BY datestamp")

CAMPAIGN_EFFECTIVENESS_SQL = _with_report(
    f"SELECT offer_id, affiliate_id, {_MEASURES} FROM report GROUP BY offer_id, affiliate_id")

GEOGRAPHIC_PERFORMANCE_SQL = _with_report(f"""
SELECT 'country' AS level, region, country, {_MEASURES} FROM report GROUP BY region, country
UNION ALL
SELECT 'region' AS level, region, NULL AS country, {_MEASURES} FROM report GROUP BY region
UNION ALL
SELECT 'total' AS level, NULL AS region, NULL AS country, {_MEASURES} FROM report""")

ADVERTISER_ROI_SQL = _with_report("""
SELECT advertiser_name,
       CAST(sum(approved_revenue) AS DECIMAL(38,2)) AS approved_revenue,
       CAST(sum(conversions_count) AS BIGINT) AS conversions,
       CAST(sum(payouts) AS DECIMAL(38,2)) AS payouts,
       CASE WHEN sum(payouts) = 0 THEN NULL
            ELSE CAST(sum(approved_revenue) - sum(payouts) AS DOUBLE) / CAST(sum(payouts) AS DOUBLE) END AS roi
FROM report GROUP BY advertiser_name""")

_RULES = ", ".join(f"('{m}', {'NULL' if lo is None else float(lo)}, {'NULL' if hi is None else float(hi)})"
                   for m, lo, hi in KPI_RULES)
def _kpi_sql() -> str:
    body = f"""
daily AS (SELECT datestamp, {_MEASURES} FROM report GROUP BY datestamp),
long AS (
  SELECT datestamp, 'clicks' AS metric, CAST(clicks AS DOUBLE) AS value FROM daily
  UNION ALL SELECT datestamp, 'unique_clicks', CAST(unique_clicks AS DOUBLE) FROM daily
  UNION ALL SELECT datestamp, 'conversions', CAST(conversions AS DOUBLE) FROM daily
  UNION ALL SELECT datestamp, 'approved_revenue', CAST(approved_revenue AS DOUBLE) FROM daily
  UNION ALL SELECT datestamp, 'payouts', CAST(payouts AS DOUBLE) FROM daily
  UNION ALL SELECT datestamp, 'conversion_rate', conversion_rate FROM daily
  UNION ALL SELECT datestamp, 'unique_click_rate', unique_click_rate FROM daily
),
rules(metric, low, high) AS (VALUES {_RULES})
SELECT DISTINCT * FROM (
  SELECT l.datestamp, l.metric, 'low' AS bound, l.value, r.low AS threshold
  FROM long l JOIN rules r ON l.metric = r.metric WHERE l.value < r.low
  UNION ALL
  SELECT l.datestamp, l.metric, 'high' AS bound, l.value, r.high AS threshold
  FROM long l JOIN rules r ON l.metric = r.metric WHERE l.value > r.high)"""
    return f"WITH {OFFER_LOOKUP_CTES},\n{LATEST_CTE},\n{_report_ctes(AS_OF)},\n{body}"


KPI_THRESHOLD_BREACHES_SQL = _kpi_sql()

PERIOD_OVER_PERIOD_CHANGE_SQL = (
    f"WITH {OFFER_LOOKUP_CTES},\n{LATEST_CTE},\n{_report_ctes(AS_OF)},\n"
    f"""daily AS (SELECT datestamp, {_MEASURES} FROM report GROUP BY datestamp),
long AS (
  SELECT datestamp, 'clicks' AS metric, CAST(clicks AS DOUBLE) AS value FROM daily
  UNION ALL SELECT datestamp, 'conversions', CAST(conversions AS DOUBLE) FROM daily
  UNION ALL SELECT datestamp, 'approved_revenue', CAST(approved_revenue AS DOUBLE) FROM daily
)
SELECT cur.datestamp, cur.metric, cur.value, pri.value AS prior, cur.value - pri.value AS change,
       CASE WHEN pri.value = 0 THEN NULL ELSE (cur.value - pri.value) / pri.value * 100 END AS change_pct
FROM long cur LEFT JOIN long pri
  ON pri.metric = cur.metric AND pri.datestamp = cur.datestamp - INTERVAL {PERIOD_LAG_DAYS} DAY""")

LOOKUP_KEY_AUDIT_SQL = f"""
WITH {OFFER_LOOKUP_CTES}
SELECT lookup, key_value, copies FROM (
  SELECT 'affiliates' AS lookup, CAST(id AS VARCHAR) AS key_value, count(*) AS copies FROM affiliates GROUP BY 2
  UNION ALL
  SELECT 'advertisers', id, count(*) FROM advertisers GROUP BY 2
  UNION ALL
  SELECT 'offers', CAST(offer_id AS VARCHAR), count(*) FROM offers GROUP BY 2
  UNION ALL
  SELECT 'country_regions', country, count(*) FROM country_regions GROUP BY 2)
WHERE key_value IS NULL OR copies > 1"""

SCHEDULED_MARKETING_REFRESH_SQL = REFRESH_REPORT_WINDOW_SQL
