"""Reference SQL (DuckDB dialect) for the feed decoding jobs.

Each constant is a complete query over tables named as the inputs
(``feed_messages``, ``chat_feed``, ``request_log``). They restate the
decoding rules independently of the Spark code and are used by the tests.
The ``*_CTES`` constants are shared ``WITH`` clauses.
"""


def _digits(expr: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({expr}), '[0-9]{{1,18}}') "
            f"THEN CAST(trim({expr}) AS BIGINT) END")


def _long(expr: str) -> str:
    d = f"TRY_CAST({expr} AS DOUBLE)"
    return f"CASE WHEN {d} = floor({d}) AND abs({d}) < 9.2e18 THEN CAST({d} AS BIGINT) END"


def _int(expr: str) -> str:
    d = f"TRY_CAST({expr} AS DOUBLE)"
    return f"CASE WHEN {d} = floor({d}) AND abs({d}) < 2147483648 THEN CAST({d} AS INTEGER) END"


def _bracketed(col: str) -> str:
    return f"regexp_matches(trim({col}, ' '), '^[\\[{{][\\s\\S]*[\\]}}]$')"


def _envelope_ctes(table: str) -> str:
    return f"""
parsed AS (
  SELECT record_id, payload, CASE WHEN {_bracketed('payload')} THEN TRY_CAST(payload AS JSON) END AS j FROM {table}
),
envs AS (
  SELECT record_id, 0 AS env_pos, j AS e FROM parsed WHERE json_type(j) = 'OBJECT'
  UNION ALL
  SELECT record_id, CAST(i - 1 AS INTEGER) AS env_pos, e FROM (
    SELECT record_id, unnest(l) AS e, generate_subscripts(l, 1) AS i
    FROM (SELECT record_id, json_extract(j, '$[*]') AS l FROM parsed WHERE json_type(j) = 'ARRAY'))
  WHERE json_type(e) = 'OBJECT'
)"""


FEED_CTES = f"""WITH {_envelope_ctes('feed_messages')},
envelopes AS (
  SELECT record_id, env_pos, e ->> 'sid' AS sid, e ->> 'roomid' AS roomid, {_digits("e ->> 'time'")} AS env_time, e
  FROM envs
),
items AS (
  SELECT record_id, env_pos, sid, env_time, CAST(i - 1 AS INTEGER) AS item_pos, it, it ->> 'type' AS item_type
  FROM (SELECT record_id, env_pos, sid, env_time, unnest(l) AS it, generate_subscripts(l, 1) AS i
        FROM (SELECT *, json_extract(e, '$.item[*]') AS l FROM envelopes WHERE json_type(e, '$.item') = 'ARRAY'))
  WHERE json_type(it) <> 'NULL'
),
anchors AS (
  SELECT * FROM (
    SELECT record_id, env_pos, item_pos, sid AS platform_id, it ->> 'uid' AS room_id, it ->> 'liveId' AS live_id,
           COALESCE({_digits("it ->> 'time'")}, env_time) AS ts,
           COALESCE({_int("it ->> 'onlineViewer'")}, 0) AS online_viewers,
           COALESCE({_int("it ->> 'totalViewer'")}, 0) AS total_viewers,
           COALESCE({_int("it ->> 'fansCount'")}, 0) AS fans_count,
           COALESCE(it ->> 'nickname', '') AS nickname, COALESCE(it ->> 'title', '') AS title
    FROM items WHERE sid = 'p1' AND item_type = 'scene_basic')
  WHERE ts IS NOT NULL
),
goods_entries AS (
  SELECT record_id, env_pos, item_pos, sid, env_time, it, CAST(gi - 1 AS INTEGER) AS goods_pos, g FROM (
    SELECT *, unnest(gl) AS g, generate_subscripts(gl, 1) AS gi
    FROM (SELECT *, json_extract(it, '$.goodsInfoList[*]') AS gl FROM items
          WHERE item_type = 'scene_goods_infos' AND json_type(it, '$.goodsInfoList') = 'ARRAY'))
  WHERE json_type(g) <> 'NULL'
),
goods AS (
  SELECT * FROM (
    SELECT record_id, env_pos, item_pos, goods_pos, sid AS platform_id, it ->> 'uid' AS room_id,
           it ->> 'liveId' AS live_id, COALESCE({_digits("it ->> 'time'")}, env_time) AS ts,
           g ->> 'promotion_id' AS promotion_id, g ->> 'product_id' AS product_id, g ->> 'title' AS title,
           COALESCE({_long("g ->> 'sales_number'")}, 0) AS sales_number,
           COALESCE({_long("g ->> 'platform_sales_number'")}, 0) AS platform_sales_number,
           COALESCE({_long("g ->> 'coupon'")}, 0) AS coupon,
           COALESCE({_long("g ->> 'platform_price'")}, 0) AS platform_price,
           COALESCE(TRY_CAST(g ->> 'price' AS DOUBLE), 0.0) AS price,
           COALESCE(TRY_CAST(g ->> 'min_price' AS DOUBLE), 0.0) AS min_price,
           COALESCE(TRY_CAST(g ->> 'seckill_min_price' AS DOUBLE), 0.0) AS seckill_min_price,
           g ->> 'promote_remark' AS promote_remark,
           CASE WHEN json_type(g, '$.images') IS NULL OR json_type(g, '$.images') = 'NULL' THEN '[]'
                ELSE CAST(json_extract(g, '$.images') AS VARCHAR) END AS images
    FROM goods_entries WHERE sid = 'p1')
  WHERE ts IS NOT NULL
)"""

DECODE_ENVELOPES_SQL = FEED_CTES + """
SELECT record_id, env_pos, sid, roomid, env_time,
       CAST(CASE WHEN json_type(e, '$.item') = 'ARRAY'
                 THEN len(list_filter(json_extract(e, '$.item[*]'), lambda x: json_type(x) <> 'NULL')) ELSE 0 END
            AS INTEGER) AS n_items
FROM envelopes"""

ANCHOR_SNAPSHOTS_SQL = FEED_CTES + """
SELECT record_id, env_pos, item_pos, platform_id, room_id, live_id, ts, make_timestamp(ts * 1000000) AS ts_at,
       strftime(make_timestamp(ts * 1000000), '%Y%m%d') AS date, online_viewers, total_viewers, fans_count,
       nickname, title
FROM anchors"""

GOODS_SNAPSHOTS_SQL = FEED_CTES + """
SELECT record_id, env_pos, item_pos, goods_pos, platform_id, room_id, live_id, ts,
       make_timestamp(ts * 1000000) AS ts_at, strftime(make_timestamp(ts * 1000000), '%Y%m%d') AS date,
       promotion_id, product_id, title, sales_number, platform_sales_number, coupon, platform_price, price,
       min_price, seckill_min_price, promote_remark, images
FROM goods"""

CHAT_CTES = f"""WITH {_envelope_ctes('chat_feed')},
chat_items AS (
  SELECT record_id, env_pos, sid, roomid AS room_id, CAST(i - 1 AS INTEGER) AS item_pos, it,
         it ->> 'type' AS item_type, {_digits("it ->> 'time'")} AS ts
  FROM (SELECT record_id, env_pos, e ->> 'sid' AS sid, e ->> 'roomid' AS roomid, unnest(l) AS it,
               generate_subscripts(l, 1) AS i
        FROM (SELECT *, json_extract(e, '$.item[*]') AS l FROM envs WHERE json_type(e, '$.item') = 'ARRAY'))
  WHERE json_type(it) <> 'NULL'
),
chats AS (
  SELECT record_id, env_pos, item_pos, sid AS platform_id, room_id, it ->> 'fromid' AS from_id,
         it ->> 'fromname' AS from_name, COALESCE(it ->> 'content', '') AS content, ts, 1 AS msg_count
  FROM chat_items WHERE item_type = 'chat'
),
gifts AS (
  SELECT record_id, env_pos, item_pos, room_id, it ->> 'fromid' AS from_id, it ->> 'giftid' AS gift_id,
         it ->> 'giftname' AS gift_name, ts,
         CASE WHEN regexp_full_match(trim(it ->> 'price'), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN CAST(trim(it ->> 'price') AS DOUBLE) END AS unit_price,
         CASE WHEN regexp_full_match(trim(it ->> 'count'), '[0-9]{{1,9}}') THEN CAST(trim(it ->> 'count') AS INTEGER) END
           AS gift_count
  FROM chat_items WHERE item_type = 'gift'
)"""

CHAT_MESSAGES_SQL = CHAT_CTES + """
SELECT * FROM chats"""

GIFT_EVENTS_SQL = CHAT_CTES + """
SELECT *, gift_count * unit_price AS gift_price FROM gifts"""

ROUTE_CHAT_ITEMS_SQL = CHAT_CTES + """
SELECT record_id, env_pos, item_pos, room_id, item_type,
       CASE WHEN item_type IN ('chat', 'gift') THEN item_type ELSE 'other' END AS route
FROM chat_items"""

REQUESTS_CTES = f"""WITH parsed AS (
  SELECT record_id, CASE WHEN {_bracketed('payload')} THEN TRY_CAST(payload AS JSON) END AS j FROM request_log
),
requests AS (
  SELECT * FROM (
    SELECT record_id, COALESCE(j ->> 'url', '') AS url, j ->> 'xhlid' AS visitor_id, COALESCE(j ->> 'ip', '') AS ip,
           {_digits("j ->> 'time'")} AS ts,
           CASE WHEN json_type(j, '$.input') IS NULL OR json_type(j, '$.input') = 'NULL' THEN NULL
                ELSE CAST(json_extract(j, '$.input') AS VARCHAR) END AS input_json
    FROM parsed WHERE json_type(j) = 'OBJECT')
  WHERE ts >= 946684800 AND ts < 4102444800
)"""

WEB_REQUESTS_SQL = REQUESTS_CTES + """
SELECT record_id, url, visitor_id, ip, ts, make_timestamp(ts * 1000000) AS ts_at, input_json FROM requests"""

DEDUPE_FEED_RECORDS_SQL = """
SELECT min(record_id) AS record_id, arg_min(arrived_at, record_id) AS arrived_at, CAST(count(*) AS INTEGER) AS copies
FROM feed_messages WHERE payload IS NOT NULL GROUP BY payload
UNION ALL
SELECT record_id, arrived_at, 1 FROM feed_messages WHERE payload IS NULL"""
