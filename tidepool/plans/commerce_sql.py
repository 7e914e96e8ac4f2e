"""Reference SQL (DuckDB dialect) for the commerce and report jobs, over ``feed_messages``
and the fix tables. They follow the stated rules literally (a ``lead`` over every
snapshot, windows generated per row) and are used by the tests."""

from tidepool.plans.ingest_sql import FEED_CTES

_PATTERN = "'[0-9]+\\.*[0-9]*'"


def _price_sql(src: str, keys: str, base: str | None = None) -> str:
    """Effective price per ``keys`` over the rows of ``src``."""
    base_expr = base or "CASE WHEN sk > 0 THEN sk ELSE lo END"
    return f"""(
  SELECT {keys}, base_price, remark, threshold, discount, max_coupon,
         CASE WHEN p1 > max_coupon THEN p1 - max_coupon ELSE p1 END AS effective_price
  FROM (
    SELECT *, CASE WHEN base_price >= threshold THEN base_price - discount ELSE base_price END AS p1
    FROM (
      SELECT *,
             CASE WHEN remark LIKE '满%元,省%元' THEN COALESCE(100 * TRY_CAST(terms[1] AS DOUBLE), 0) ELSE 0 END
               AS threshold,
             CASE WHEN remark LIKE '满%元,省%元' THEN COALESCE(100 * TRY_CAST(terms[2] AS DOUBLE), 0) ELSE 0 END
               AS discount
      FROM (
        SELECT *, {base_expr} AS base_price,
               CASE WHEN len(regexp_extract_all(remark, {_PATTERN})) < 2 THEN ['0', '0']
                    ELSE regexp_extract_all(remark, {_PATTERN}) END AS terms
        FROM (SELECT {keys}, max(seckill_min_price) AS sk, min(min_price) AS lo, min(platform_price) AS plat,
                     max(promote_remark) AS remark, max(coupon) AS max_coupon
              FROM {src} GROUP BY {keys}))))
)"""


EFFECTIVE_PRICE_SQL = FEED_CTES + f"""
SELECT promotion_id, base_price, remark, threshold, discount, max_coupon, effective_price
FROM {_price_sql('goods', 'promotion_id')}"""

EXTRACT_PROMO_TERMS_SQL = FEED_CTES + f"""
SELECT remark, terms, 100 * TRY_CAST(terms[1] AS DOUBLE) AS threshold, 100 * TRY_CAST(terms[2] AS DOUBLE) AS discount,
       remark LIKE '满%元,省%元' AS spend_save
FROM (SELECT remark, CASE WHEN len(regexp_extract_all(remark, {_PATTERN})) < 2 THEN ['0', '0']
                          ELSE regexp_extract_all(remark, {_PATTERN}) END AS terms
      FROM (SELECT DISTINCT promote_remark AS remark FROM goods WHERE promote_remark IS NOT NULL))"""


def _bucketed_body(rows: str, counter: str, price_src: str, base: str | None, extra_cols: str = "",
                   extra_join: str = "") -> str:
    return f""",
sn AS (SELECT promotion_id, room_id, live_id, ts, max({counter}) AS sn FROM {rows} GROUP BY ALL),
deltas AS (
  SELECT *, COALESCE(lead(sn) OVER (PARTITION BY promotion_id, room_id, live_id ORDER BY ts), sn) - sn AS sn_add
  FROM sn),
price AS (SELECT promotion_id, effective_price AS mp FROM {_price_sql(price_src, 'promotion_id', base)}
          WHERE effective_price > 0),
agg AS (
  SELECT d.promotion_id, room_id, live_id, (ts // 300) * 300 AS time_t, sum(sn_add) AS sn_add, any_value(mp) AS mp
  FROM deltas d JOIN price p ON d.promotion_id = p.promotion_id
  WHERE sn_add <> 0 GROUP BY ALL),
aud AS (SELECT room_id, (ts // 300) * 300 AS time_t, max(online_viewers) AS mo, max(total_viewers) AS uv
        FROM anchors GROUP BY ALL)
SELECT a.promotion_id, a.room_id, a.live_id, a.time_t, CAST(a.sn_add AS BIGINT) AS sn_add, a.mp AS min_price,
       aud.mo AS max_online_viewers, aud.uv {extra_cols}
FROM agg a LEFT JOIN aud ON a.room_id = aud.room_id AND a.time_t = aud.time_t {extra_join}
WHERE a.sn_add > 0"""


BUCKETED_SALES_CTES = FEED_CTES + _bucketed_body("goods", "sales_number", "goods", None)
BUCKETED_SALES_SQL = BUCKETED_SALES_CTES

_PLATFORM_BASE = "CASE WHEN sk > 0 THEN sk WHEN plat > 0 THEN plat ELSE lo END"
BUCKETED_PLATFORM_SALES_SQL = FEED_CTES + """,
counted AS (SELECT * FROM goods WHERE platform_sales_number > 0),
sales_rows AS (SELECT * FROM counted WHERE floor(min_price / 100) NOT IN (9999999, 999999, 99999)),
ranges AS (SELECT promotion_id, max(sales_number) - min(sales_number) AS max_sales FROM counted GROUP BY ALL)""" + \
    _bucketed_body("sales_rows", "platform_sales_number", "counted", _PLATFORM_BASE, ", r.max_sales",
                   "JOIN ranges r ON r.promotion_id = a.promotion_id")


def _bucketed_view(sql: str, name: str) -> str:
    """Wrap a bucketed query as a CTE named ``name`` so reports can select from it."""
    head, _, tail = sql.partition("\nSELECT a.promotion_id")
    return head + f",\n{name} AS (SELECT a.promotion_id" + tail + ")"


REPORT_CTES = _bucketed_view(BUCKETED_SALES_SQL, "bucketed")

TOP_PROMOTIONS_PER_ROOM_SQL = REPORT_CTES + """
SELECT room_id, CAST(rank_no AS INTEGER) AS rank_no, promotion_id, units FROM (
  SELECT room_id, promotion_id, units,
         row_number() OVER (PARTITION BY room_id ORDER BY units DESC, promotion_id) AS rank_no
  FROM (SELECT room_id, promotion_id, sum(sn_add) AS units FROM bucketed GROUP BY ALL))
WHERE rank_no <= 3"""

TOP_SELLING_PROMOTIONS_SQL = REPORT_CTES + """
SELECT CAST(rank_no AS INTEGER) AS rank_no, promotion_id, units FROM (
  SELECT promotion_id, units, row_number() OVER (ORDER BY units DESC, promotion_id) AS rank_no
  FROM (SELECT promotion_id, sum(sn_add) AS units FROM bucketed GROUP BY ALL))
WHERE rank_no <= 10"""

WEEKLY_SALES_SQL = REPORT_CTES + """
SELECT promotion_id, d, units, CAST(dayofweek(d) AS INTEGER) AS weekday,
       CAST(d - INTERVAL (dayofweek(d) + 6) DAY AS DATE) AS week_start,
       CAST(d - INTERVAL (dayofweek(d)) DAY AS DATE) AS week_end,
       CAST((dayofyear(CAST(d + INTERVAL (6 - isodow(d) + 1) DAY AS DATE)) - 1) // 7 + 1 AS INTEGER) AS week_no
FROM (SELECT promotion_id, CAST(make_timestamp(time_t * 1000000) AS DATE) AS d, sum(sn_add) AS units
      FROM bucketed GROUP BY ALL)"""

MONTHLY_SALES_SQL = REPORT_CTES + """
SELECT promotion_id, m AS month_start, last_day(m) AS month_end, CAST(m AS TIMESTAMP) AS first_instant,
       CAST(last_day(m) AS TIMESTAMP) + INTERVAL 86399 SECOND AS last_instant, units
FROM (SELECT promotion_id, CAST(date_trunc('month', make_timestamp(time_t * 1000000)) AS DATE) AS m,
             sum(sn_add) AS units FROM bucketed GROUP BY ALL)"""

PERIOD_OVER_PERIOD_SALES_SQL = REPORT_CTES + """
SELECT promotion_id, DATE '2026-02-04' AS current_start, DATE '2026-01-05' AS previous_start,
       CAST(sum(CASE WHEN d BETWEEN DATE '2026-02-04' AND DATE '2026-03-05' THEN sn_add ELSE 0 END) AS BIGINT)
         AS current_units,
       CAST(sum(CASE WHEN d BETWEEN DATE '2026-01-05' AND DATE '2026-02-03' THEN sn_add ELSE 0 END) AS BIGINT)
         AS previous_units,
       CAST(sum(CASE WHEN d BETWEEN DATE '2026-02-04' AND DATE '2026-03-05' THEN sn_add ELSE 0 END)
          - sum(CASE WHEN d BETWEEN DATE '2026-01-05' AND DATE '2026-02-03' THEN sn_add ELSE 0 END) AS BIGINT)
         AS change
FROM (SELECT *, CAST(make_timestamp(time_t * 1000000) AS DATE) AS d FROM bucketed)
WHERE d BETWEEN DATE '2026-01-05' AND DATE '2026-03-05'
GROUP BY promotion_id"""

SNAPSHOT_SALES_DELTA_SQL = FEED_CTES + """
SELECT record_id, env_pos, item_pos, goods_pos, promotion_id, room_id, live_id, ts, sales_number,
       COALESCE(lead(sales_number) OVER w, sales_number) - sales_number AS next_delta
FROM goods
WINDOW w AS (PARTITION BY promotion_id, room_id, live_id ORDER BY ts, record_id, env_pos, item_pos, goods_pos)"""


def _sliding(src: str, size_s: int, step_s: int) -> str:
    return f"""(SELECT *, unnest(range((ts // {step_s}) * {step_s} - {size_s - step_s}, (ts // {step_s}) * {step_s} + 1,
                                   {step_s})) AS ws FROM {src})"""


_LATEST = "ts DESC, record_id, env_pos, item_pos, goods_pos"
_EARLIEST = "ts, record_id, env_pos, item_pos, goods_pos"

LISTING_WINDOWS_CTES = FEED_CTES + f""",
lw AS (
  SELECT platform_id, promotion_id, room_id, live_id, ws, max(ts) AS latest_ts,
         first(sales_number ORDER BY {_LATEST}) AS sales_number,
         first(sales_number ORDER BY {_EARLIEST}) AS earliest, min(min_price) AS min_price, min(ts) AS start_time
  FROM {_sliding('goods', 600, 60)} GROUP BY ALL)"""

LATEST_SALES_SQL = LISTING_WINDOWS_CTES + """
SELECT platform_id, promotion_id, room_id, live_id, make_timestamp(ws * 1000000) AS window_start,
       make_timestamp((ws + 600) * 1000000) AS window_end, latest_ts, sales_number FROM lw"""

SALES_INCREMENT_CTES = LISTING_WINDOWS_CTES + """,
inc AS (
  SELECT platform_id, promotion_id, room_id, live_id, make_timestamp(ws * 1000000) AS window_start,
         make_timestamp((ws + 600) * 1000000) AS window_end, sales_number, sales_number - earliest AS sales_inc,
         min_price, start_time, strftime(make_timestamp(latest_ts * 1000000), '%Y%m%d') AS date,
         strftime(make_timestamp(latest_ts * 1000000), '%Y%m%d%H%M') AS minute_key
  FROM lw)"""

SALES_INCREMENT_SQL = SALES_INCREMENT_CTES + """
SELECT * FROM inc"""

AUDIENCE_CTES = FEED_CTES + f""",
ap AS (
  SELECT platform_id, room_id, live_id, make_timestamp(ws * 1000000) AS window_start,
         make_timestamp((ws + 600) * 1000000) AS window_end, max(online_viewers) AS max_online_viewers,
         max(total_viewers) AS max_total_viewers, max(ts) AS latest_ts,
         strftime(make_timestamp(max(ts) * 1000000), '%Y%m%d%H%M') AS minute_key
  FROM {_sliding('anchors', 600, 60)} GROUP BY platform_id, room_id, live_id, ws)"""

AUDIENCE_PEAK_SQL = AUDIENCE_CTES + """
SELECT * FROM ap"""

SALES_WITH_AUDIENCE_SQL = SALES_INCREMENT_CTES + AUDIENCE_CTES.replace(FEED_CTES, "") + """
SELECT COALESCE(i.room_id, a.room_id) AS room_id, COALESCE(i.live_id, a.live_id) AS live_id,
       COALESCE(i.window_start, a.window_start) AS window_start, COALESCE(i.window_end, a.window_end) AS window_end,
       COALESCE(i.minute_key, a.minute_key) AS minute_key, i.promotion_id, i.sales_number, i.sales_inc, i.min_price,
       a.max_online_viewers, a.max_total_viewers
FROM inc i FULL OUTER JOIN ap a
  ON i.room_id IS NOT DISTINCT FROM a.room_id AND i.live_id IS NOT DISTINCT FROM a.live_id
 AND i.window_start = a.window_start AND i.minute_key = a.minute_key"""

SALES_WITH_PRICE_SQL = LISTING_WINDOWS_CTES + f""",
wp AS {_price_sql(_sliding('goods', 600, 60), 'platform_id, promotion_id, ws')}
SELECT l.platform_id, l.promotion_id, l.room_id, l.live_id, make_timestamp(l.ws * 1000000) AS window_start,
       make_timestamp((l.ws + 600) * 1000000) AS window_end, l.latest_ts, l.sales_number, p.effective_price
FROM lw l JOIN wp p ON l.platform_id = p.platform_id AND l.promotion_id IS NOT DISTINCT FROM p.promotion_id
 AND l.ws = p.ws"""

def _movers_sql(size_s: int) -> str:
    return FEED_CTES + f"""
SELECT promotion_id, make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + {size_s}) * 1000000) AS window_end,
       min(sales_number) AS low_sales, max(sales_number) AS high_sales, min(ts) AS first_ts
FROM {_sliding('goods', size_s, 60)} GROUP BY promotion_id, ws
HAVING min(sales_number) <> max(sales_number)"""


SALES_MOVERS_SQL = _movers_sql(172800)
SALES_MOVERS_24H_SQL = _movers_sql(86400)

SALES_TREND_SQL = SALES_INCREMENT_CTES + """
SELECT platform_id, promotion_id, room_id, live_id, window_start, window_end, sales_number, sales_inc, min_price,
       start_time, minute_key,
       '[' || string_agg('{"time":' || CAST(epoch(window_end) AS BIGINT) || ',"sn":' || sales_number || '}', ',')
              OVER w || ']' AS trend,
       sales_number - first(sales_number) OVER w AS live_inc
FROM inc
WINDOW w AS (PARTITION BY platform_id, promotion_id, room_id, live_id ORDER BY window_end
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

ATTRIBUTE_SALES_SQL = f"""
WITH b AS ({BUCKETED_SALES_SQL}),
pl AS ({BUCKETED_PLATFORM_SALES_SQL}),
src AS (
  SELECT promotion_id, room_id, live_id, time_t, sn_add, min_price, max_online_viewers FROM b
  WHERE NOT EXISTS (SELECT 1 FROM pl WHERE pl.promotion_id = b.promotion_id AND pl.room_id = b.room_id
                    AND pl.live_id = b.live_id)
  UNION ALL
  SELECT promotion_id, room_id, live_id, time_t, sn_add, min_price, max_online_viewers FROM pl
  UNION ALL
  SELECT promotion_id, room_id, live_id, time_t, CAST(sn_add AS BIGINT), min_price, max_online_viewers
  FROM sales_fixes),
grp AS (
  SELECT *, min(sn_add) OVER (PARTITION BY promotion_id, time_t) AS m,
         1.38 * COALESCE(sum(max_online_viewers) OVER (PARTITION BY promotion_id, time_t), 0) AS s
  FROM src),
keys AS (
  SELECT room_id, time_t, live_id, promotion_id,
         last_value(nz IGNORE NULLS) OVER (PARTITION BY room_id ORDER BY time_t, live_id, promotion_id
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS fill
  FROM (SELECT room_id, time_t, live_id, promotion_id, max(NULLIF(max_online_viewers, 0)) AS nz
        FROM src GROUP BY ALL)),
fixes AS (
  SELECT promotion_id, min_price FROM (
    SELECT *, row_number() OVER (PARTITION BY promotion_id ORDER BY updated_at DESC, min_price) AS rn
    FROM price_fixes) WHERE rn = 1),
filled AS (
  SELECT g.*, CAST(COALESCE(NULLIF(g.max_online_viewers, 0), k.fill, 0) AS DOUBLE) AS v,
         COALESCE(f.min_price, g.min_price) AS price
  FROM grp g
  JOIN keys k ON k.room_id IS NOT DISTINCT FROM g.room_id AND k.time_t = g.time_t
   AND k.live_id IS NOT DISTINCT FROM g.live_id AND k.promotion_id IS NOT DISTINCT FROM g.promotion_id
  LEFT JOIN fixes f ON f.promotion_id = g.promotion_id)
SELECT promotion_id, room_id, live_id, time_t,
       least(CASE WHEN v * (1.38 + 0.2) < s THEN CAST(trunc(m * v / s) AS BIGINT) ELSE sn_add END,
             CAST(trunc(CASE WHEN price > 100 THEN (CASE WHEN v >= 100000 THEN v / 4 WHEN v >= 10000 THEN v / 6
                                                        WHEN v >= 5000 THEN v / 12 ELSE v / 60 END)
                             ELSE v END) AS BIGINT)) AS sn_add,
       price AS min_price, CAST(v AS INTEGER) AS max_online_viewers, sn_add AS sn_add_origin
FROM filled"""
