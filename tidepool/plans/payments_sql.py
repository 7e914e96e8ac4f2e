"""Reference SQL (DuckDB dialect) for the payment jobs; used by the tests."""

_V = "(SELECT * FROM card_transactions WHERE amount IS NOT NULL)"
_BLOCKS = f"""(SELECT *, (rn - 1) // 3 + 1 AS blk FROM (
  SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY tx_time, amount) AS rn FROM {_V}))"""

AMOUNT_EVERY_THREE_SQL = f"""
SELECT account_id, blk AS block_no, max(tx_time) AS last_time, sum(amount) AS sum_amount, avg(amount) AS avg_amount
FROM {_BLOCKS} GROUP BY account_id, blk HAVING count(*) = 3"""

COUNT_WINDOW_FOLD_SQL = f"""
SELECT account_id, blk AS block_no,
       'qh' || string_agg(CAST(CAST(round(amount * 100) AS BIGINT) AS VARCHAR), '' ORDER BY rn) AS text
FROM {_BLOCKS} GROUP BY account_id, blk HAVING count(*) = 3"""

RUNNING_SUM_SQL = f"""
SELECT account_id, tx_time, amount, sum(amount) OVER w AS running_total, min(amount) OVER w AS running_min,
       max(amount) OVER w AS running_max
FROM {_V}
WINDOW w AS (PARTITION BY account_id ORDER BY tx_time, amount ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

SMALL_THEN_LARGE_SQL = f"""
SELECT account_id, pt AS small_time, tx_time AS large_time, amount AS large_amount FROM (
  SELECT *, lag(amount) OVER w AS pa, lag(tx_time) OVER w AS pt FROM {_V}
  WINDOW w AS (PARTITION BY account_id ORDER BY tx_time, amount))
WHERE pa < 1.0 AND amount > 500.0 AND tx_time - pt < INTERVAL 60 SECOND"""

SPEND_REPORT_SQL = """
SELECT account_id, time_bucket(INTERVAL 1 HOUR, tx_time) AS log_ts, COALESCE(sum(amount), 0.0) AS amount
FROM card_transactions GROUP BY ALL"""
