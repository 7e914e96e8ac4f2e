"""Reference SQL (DuckDB dialect) for the web-traffic jobs; used by the tests."""

from tidepool.plans.ingest_sql import REQUESTS_CTES

VISITOR_ACTIVITY_SQL = REQUESTS_CTES + """
SELECT visitor_id, make_timestamp((ts // 60) * 60000000) AS window_start,
       make_timestamp((ts // 60 + 1) * 60000000) AS window_end, count(*) AS hits, count(DISTINCT url) AS urls
FROM requests GROUP BY visitor_id, ts // 60"""

VISITOR_SLIDING_ACTIVITY_SQL = REQUESTS_CTES + """
SELECT visitor_id, make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 300) * 1000000) AS window_end,
       count(*) AS hits, count(DISTINCT url) AS urls
FROM (SELECT *, unnest(range((ts // 60) * 60 - 240, (ts // 60) * 60 + 1, 60)) AS ws FROM requests)
GROUP BY visitor_id, ws"""

RATE_LIMIT_SQL = REQUESTS_CTES + """,
act AS (SELECT visitor_id, make_timestamp((ts // 60) * 60000000) AS window_start, count(*) AS hits
        FROM requests GROUP BY visitor_id, ts // 60)
SELECT visitor_id, window_start, hits, 120 AS block_seconds FROM act WHERE hits > 1
UNION ALL
SELECT visitor_id, window_start, hits, 300 FROM act WHERE hits > 2"""

VISITOR_URL_TRAIL_SQL = REQUESTS_CTES + """
SELECT visitor_id, make_timestamp((ts // 3600) * 3600000000) AS window_start,
       string_agg(url, ',' ORDER BY ts, record_id) AS trail, count(*) AS hits
FROM requests GROUP BY visitor_id, ts // 3600"""

REQUEST_MINUTE_BATCHES_SQL = REQUESTS_CTES + """
SELECT make_timestamp((ts // 60) * 60000000) AS window_start, CAST(record_id % 5 AS INTEGER) AS shard,
       count(*) AS n_docs, list_sort(list(record_id)) AS record_ids
FROM requests GROUP BY ts // 60, record_id % 5"""

REQUEST_DOCUMENTS_SQL = REQUESTS_CTES + """
SELECT record_id AS doc_id, 'site_' || strftime(make_timestamp(ts * 1000000), '%Y%m%d') AS index_name, ip,
       ts AS time, url, visitor_id, input_json AS param_info
FROM requests"""
