"""Card payment analytics: count windows, running totals, card-testing detection, hourly spend.

Per-account order is ``(tx_time, amount)``; exact duplicate rows are separate
payments. Ordered work is split into time chunks of about equal row count, so a busy
merchant account is not processed by a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.operators import analytic as A

ORDER = ["tx_time", "amount"]
KEY = ["account_id"]


def _chunk(tx: DataFrame):
    return A.time_chunk(tx, F.unix_seconds(F.col("tx_time")))


def _valued(tx: DataFrame) -> DataFrame:
    return tx.where(F.col("amount").isNotNull()).select("account_id", "tx_time", "amount")


def amount_every(tx: DataFrame, n: int = 3) -> DataFrame:
    """Sum and mean of each complete block of ``n`` consecutive payments per account."""
    out = A.count_window(_valued(tx), KEY, ORDER, n,
                         [F.max("tx_time").alias("last_time"), F.sum("amount").alias("sum_amount"),
                          F.avg("amount").alias("avg_amount")], chunk=_chunk(tx))
    return out.select("account_id", "block_no", "last_time", "sum_amount", "avg_amount")


def cents_text(amount):
    """Whole cents as integer digits (round half up of amount x 100)."""
    return F.round(amount * 100, 0).cast("bigint").cast("string")


def count_window_fold(tx: DataFrame, n: int = 3, seed: str = "qh") -> DataFrame:
    """Each complete block of ``n`` payments folded into ``seed`` + the amounts in cents, in order."""
    return A.count_window_fold(_valued(tx), KEY, ORDER, n, cents_text(F.col("amount")), seed, chunk=_chunk(tx))


def running_sum(tx: DataFrame) -> DataFrame:
    """Running total, minimum and maximum per account, one row per payment."""
    out = A.running(_valued(tx), KEY, ORDER, {"running_total": ("sum", "amount"), "running_min": ("min", "amount"),
                                              "running_max": ("max", "amount")}, chunk=_chunk(tx))
    return out.select("account_id", "tx_time", "amount", "running_total", "running_min", "running_max")


def small_then_large(tx: DataFrame, small: float = 1.0, large: float = 500.0, within_s: int = 60) -> DataFrame:
    """Consecutive payment pairs: one under ``small`` directly followed by one over ``large`` within ``within_s``."""
    shifted = A.shift(_valued(tx), KEY, ORDER, ["tx_time", "amount"], -1, chunk=_chunk(tx))
    gap = F.unix_micros("tx_time") - F.unix_micros("prev_tx_time")
    hit = (F.col("prev_amount") < small) & (F.col("amount") > large) & (gap < within_s * 1_000_000)
    return shifted.where(hit).select("account_id", F.col("prev_tx_time").alias("small_time"),
                                     F.col("tx_time").alias("large_time"), F.col("amount").alias("large_amount"))


def spend_report(tx: DataFrame, size: str = "1 hour") -> DataFrame:
    """Spend per account and hour, stamped with the hour start (0 when all amounts are null)."""
    out = tx.groupBy("account_id", F.window("tx_time", size).start.alias("log_ts")).agg(
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("amount"))
    return out
