"""Expected-result SQL (DuckDB dialect) for the clickstream and log queries, used to test them.

Each constant states, for the whole ``stream_messages`` table read as one batch, what the query of the
same name in :mod:`tidemark.queries.streams` returns: windows are 5-minute buckets aligned to midnight
UTC, and only windows (or sessions) ending at most 10 minutes before the greatest valid event time are
reported. Estimating queries and the message encoding have no entry here; their tests check error bounds
and round trips instead.
"""

from __future__ import annotations

from tidemark.queries.streams import PEAK_WINDOWS, TOP_URLS

_ISO = "'[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,6})?'"

EVENTS_CTES = f"""
recs AS (SELECT "partition", "offset", try(decode(value)) AS txt FROM stream_messages WHERE topic = 'clickstream'),
objs AS (SELECT "partition", "offset", txt FROM recs
         WHERE txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT'),
parsed AS (
  SELECT "partition", "offset",
         json_extract_string(txt, '$.event_id') AS event_id, json_extract_string(txt, '$.user_id') AS user_id,
         json_extract_string(txt, '$.url') AS url, json_extract_string(txt, '$.action') AS action,
         json_extract_string(txt, '$.timestamp') AS "timestamp",
         json_extract_string(txt, '$.session_id') AS session_id, json_extract_string(txt, '$.device') AS device,
         json_extract_string(txt, '$.browser') AS browser
  FROM objs),
typed AS (
  SELECT *, CASE WHEN regexp_full_match("timestamp", {_ISO})
                 THEN coalesce(try_strptime("timestamp", '%Y-%m-%dT%H:%M:%S.%f'),
                               try_strptime("timestamp", '%Y-%m-%dT%H:%M:%S')) END AS event_timestamp
  FROM parsed),
valid AS (SELECT * FROM typed WHERE event_timestamp IS NOT NULL),
horizon AS (SELECT max(event_timestamp) - INTERVAL 10 MINUTE AS closed_by FROM valid)"""


def _window_counts(key: str, count: str) -> str:
    return f"""
{key}_w AS (
  SELECT time_bucket(INTERVAL 5 MINUTE, event_timestamp) AS window_start, {key}, count(*) AS {count}
  FROM valid GROUP BY ALL),
{key}_closed AS (
  SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, {key}, {count}
  FROM {key}_w, horizon WHERE window_start + INTERVAL 5 MINUTE <= closed_by)"""


PARSE_CLICKSTREAM_SQL = f"WITH {EVENTS_CTES}\nSELECT * FROM typed"

URL_WINDOW_COUNTS_SQL = f"WITH {EVENTS_CTES},{_window_counts('url', 'url_hits')}\nSELECT * FROM url_closed"
DEVICE_WINDOW_COUNTS_SQL = (f"WITH {EVENTS_CTES},{_window_counts('device', 'device_hits')}\n"
                            "SELECT * FROM device_closed")
USER_WINDOW_COUNTS_SQL = (f"WITH {EVENTS_CTES},{_window_counts('user_id', 'user_actions')}\n"
                          "SELECT * FROM user_id_closed")

CLICKSTREAM_WINDOWED_COUNTS_SQL = (
    f"WITH {EVENTS_CTES},{_window_counts('url', 'url_hits')},{_window_counts('device', 'device_hits')},"
    f"{_window_counts('user_id', 'user_actions')}\n"
    "SELECT 'url' AS kind, window_start, window_end, url AS key, url_hits AS hits FROM url_closed\n"
    "UNION ALL SELECT 'device', window_start, window_end, device, device_hits FROM device_closed\n"
    "UNION ALL SELECT 'user_id', window_start, window_end, user_id, user_actions FROM user_id_closed")

PROMOTE_CLICKSTREAM_TO_PARQUET_SQL = f"""WITH {EVENTS_CTES}
SELECT "partition", "offset", event_id, user_id, url, action, session_id, device, browser, event_timestamp,
       CAST(event_timestamp AS DATE) AS event_date
FROM valid"""

SLIDING_URL_COUNTS_SQL = f"""WITH {EVENTS_CTES},
starts AS (
  SELECT time_bucket(INTERVAL 5 MINUTE, event_timestamp) AS window_start, url FROM valid
  UNION ALL
  SELECT time_bucket(INTERVAL 5 MINUTE, event_timestamp) - INTERVAL 5 MINUTE, url FROM valid)
SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, url, count(*) AS url_hits
FROM starts, horizon WHERE window_start + INTERVAL 10 MINUTE <= closed_by
GROUP BY window_start, url"""

ACTIVE_USERS_PER_WINDOW_SQL = (
    f"WITH {EVENTS_CTES},{_window_counts('user_id', 'user_actions')}\n"
    "SELECT window_start, window_end, count(*) AS active_users, CAST(sum(user_actions) AS BIGINT) AS user_actions,\n"
    "       sum(user_actions) / count(*) AS actions_per_user\n"
    "FROM user_id_closed WHERE user_id IS NOT NULL GROUP BY window_start, window_end")

DEVICE_SHARE_PER_WINDOW_SQL = (
    f"WITH {EVENTS_CTES},{_window_counts('device', 'device_hits')}\n"
    "SELECT window_start, window_end, device, device_hits,\n"
    "       device_hits / sum(device_hits) OVER (PARTITION BY window_start) AS share FROM device_closed")

TOP_URLS_PER_WINDOW_SQL = (
    f"WITH {EVENTS_CTES},{_window_counts('url', 'url_hits')}\n"
    "SELECT window_start, window_end, rank, url, url_hits FROM (\n"
    "  SELECT *, CAST(row_number() OVER (PARTITION BY window_start ORDER BY url_hits DESC, url ASC NULLS LAST)"
    " AS INTEGER) AS rank\n"
    f"  FROM url_closed) WHERE rank <= {TOP_URLS}")

PEAK_TRAFFIC_WINDOWS_SQL = (
    f"WITH {EVENTS_CTES},{_window_counts('url', 'url_hits')}\n"
    "SELECT rank, window_start, window_end, total_hits FROM (\n"
    "  SELECT CAST(row_number() OVER (ORDER BY total_hits DESC, window_start) AS INTEGER) AS rank, * FROM (\n"
    "    SELECT window_start, window_end, CAST(sum(url_hits) AS BIGINT) AS total_hits FROM url_closed\n"
    f"    GROUP BY window_start, window_end)) WHERE rank <= {PEAK_WINDOWS}")

USER_SESSIONS_SQL = f"""WITH {EVENTS_CTES},
ordered AS (
  SELECT user_id, event_timestamp,
         CASE WHEN lag(event_timestamp) OVER (PARTITION BY user_id ORDER BY event_timestamp) IS NULL
                OR event_timestamp - lag(event_timestamp) OVER (PARTITION BY user_id ORDER BY event_timestamp)
                   > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS starts_session
  FROM valid WHERE user_id IS NOT NULL),
numbered AS (
  SELECT *, sum(starts_session) OVER (PARTITION BY user_id ORDER BY event_timestamp
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
  FROM ordered),
sessions AS (
  SELECT user_id, min(event_timestamp) AS session_start, max(event_timestamp) + INTERVAL 30 MINUTE AS session_end,
         count(*) AS events,
         CAST(epoch_us(max(event_timestamp)) - epoch_us(min(event_timestamp)) AS DOUBLE) / 1000000 AS duration_seconds
  FROM numbered GROUP BY user_id, session_no)
SELECT s.* FROM sessions s, horizon WHERE s.session_end <= closed_by"""

_LOGS = """
logs AS (
  SELECT "partition", "offset", try(decode(value)) AS txt FROM stream_messages WHERE topic = 'app-logs'),
parsed_logs AS (
  SELECT "partition", "offset", json_extract_string(txt, '$.timestamp') AS "timestamp",
         json_extract_string(txt, '$.level') AS level, json_extract_string(txt, '$.message') AS message
  FROM logs WHERE txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT')"""

PARSE_APP_LOGS_SQL = f"WITH {_LOGS}\nSELECT * FROM parsed_logs"

LOG_LEVEL_RUNNING_COUNTS_SQL = f"""WITH {_LOGS}
SELECT count(*) FILTER (WHERE level = 'INFO') AS info, count(*) FILTER (WHERE level = 'WARN') AS warn,
       count(*) FILTER (WHERE level = 'ERROR') AS error
FROM parsed_logs"""
