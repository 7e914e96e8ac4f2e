"""Reference SQL (DuckDB dialect) for the chat-and-gift jobs; used by the tests."""

from tidepool.plans.ingest_sql import CHAT_CTES

_WIN2 = "((ts - 1) // 2) * 2 + 1"

CHAT_GIFT_WINDOW_JOIN_SQL = CHAT_CTES + f"""
SELECT c.room_id, make_timestamp(({_WIN2.replace('ts', 'c.ts')}) * 1000000) AS window_start,
       c.record_id AS chat_record_id, c.env_pos AS chat_env_pos, c.item_pos AS chat_item_pos,
       g.record_id AS gift_record_id, g.env_pos AS gift_env_pos, g.item_pos AS gift_item_pos
FROM chats c JOIN gifts g ON c.room_id = g.room_id
 AND {_WIN2.replace('ts', 'c.ts')} = {_WIN2.replace('ts', 'g.ts')}
WHERE c.ts IS NOT NULL AND g.ts IS NOT NULL"""

CHAT_GIFT_INTERVAL_JOIN_SQL = CHAT_CTES + """
SELECT g.from_id, g.record_id AS gift_record_id, g.env_pos AS gift_env_pos, g.item_pos AS gift_item_pos,
       c.record_id AS chat_record_id, c.env_pos AS chat_env_pos, c.item_pos AS chat_item_pos, g.ts AS gift_ts,
       c.ts AS chat_ts
FROM gifts g JOIN chats c ON g.from_id = c.from_id
WHERE g.from_id <> '' AND c.ts > g.ts - 1 AND c.ts < g.ts + 1"""

CHAT_GIFT_COGROUP_SQL = CHAT_CTES + f""",
both_sides AS (
  SELECT room_id, {_WIN2} AS ws, 0 AS side, record_id, env_pos, item_pos, content AS txt FROM chats
  WHERE ts IS NOT NULL
  UNION ALL
  SELECT room_id, {_WIN2}, 1, record_id, env_pos, item_pos, COALESCE(gift_name, '') FROM gifts WHERE ts IS NOT NULL)
SELECT room_id, make_timestamp(ws * 1000000) AS window_start,
       string_agg(txt, ',' ORDER BY side, record_id, env_pos, item_pos) AS text,
       count(*) FILTER (WHERE side = 0) AS n_chats, count(*) FILTER (WHERE side = 1) AS n_gifts
FROM both_sides GROUP BY room_id, ws"""

GIFT_REVENUE_SQL = CHAT_CTES + """
SELECT room_id, make_timestamp((ts // 3600) * 3600000000) AS window_start, count(*) AS gifts,
       count(DISTINCT from_id) AS givers, COALESCE(sum(gift_count * unit_price), 0.0) AS revenue
FROM gifts WHERE ts IS NOT NULL GROUP BY room_id, ts // 3600"""

CHAT_WORD_COUNT_SQL = CHAT_CTES + """
SELECT word, make_timestamp((ts // 60) * 60000000) AS window_start, count(*) AS n
FROM (SELECT ts, unnest(regexp_split_to_array(lower(content), '[^a-z0-9_]+')) AS word FROM chats
      WHERE ts IS NOT NULL)
WHERE word <> '' GROUP BY word, ts // 60"""

CHAT_COUNT_CHANGELOG_SQL = CHAT_CTES + """,
k AS (SELECT from_id, count(*) AS k FROM chats GROUP BY from_id)
SELECT from_id, unnest(range(1, k + 1)) AS msg_count, true AS is_add FROM k
UNION ALL
SELECT from_id, unnest(range(1, k)) AS msg_count, false AS is_add FROM k WHERE k > 1"""

CHAT_COUNT_TABLE_SQL = CHAT_CTES + """
SELECT from_id, count(*) AS msg_count FROM chats GROUP BY from_id"""
