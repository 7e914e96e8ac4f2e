"""Web traffic: visitor activity, rate limiting, search documents and batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions.dates import day_key
from tidepool.operators.keys import join_null_safe

# Rate-limit tiers: more than ``hits`` requests in a minute blocks for ``seconds``.
RATE_TIERS = [(1, 120), (2, 300)]


def visitor_activity(requests: DataFrame, size: str = "1 minute") -> DataFrame:
    """Hits and exact distinct URLs per visitor and tumbling window."""
    out = requests.groupBy("visitor_id", F.window("ts_at", size).alias("w")).agg(
        F.count("*").alias("hits"), F.countDistinct("url").alias("urls"))
    return out.select("visitor_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "hits", "urls")


def visitor_sliding_activity(requests: DataFrame, size_s: int = 300, step_s: int = 60) -> DataFrame:
    """Hits and exact distinct URLs per visitor over sliding windows.

    Rows are first reduced to one row per visitor, step pane and URL (with its
    hit count); only those are copied into the ``size/step`` windows.
    """
    pane = (F.floor(F.col("ts") / step_s) * step_s).cast("bigint")
    panes = requests.groupBy("visitor_id", pane.alias("_p"), "url").agg(F.count("*").alias("_h"))
    starts = F.sequence(F.col("_p") - (size_s - step_s), F.col("_p"), F.lit(step_s).cast("bigint"))
    spread = panes.select("visitor_id", "url", "_h", F.explode(starts).alias("_ws"))
    out = spread.groupBy("visitor_id", "_ws").agg(F.sum("_h").alias("hits"), F.countDistinct("url").alias("urls"))
    return out.select("visitor_id", F.timestamp_seconds("_ws").alias("window_start"),
                      F.timestamp_seconds(F.col("_ws") + size_s).alias("window_end"),
                      F.col("hits").cast("bigint").alias("hits"), "urls")


def rate_limit(activity: DataFrame, tiers: list[tuple[int, int]] = RATE_TIERS) -> DataFrame:
    """One block decision per tier a visitor-minute exceeds."""
    tier_arr = F.array(*[F.struct(F.lit(h).cast("bigint").alias("over"), F.lit(s).alias("block_seconds"))
                         for h, s in tiers])
    reached = F.filter(tier_arr, lambda t: F.col("hits") > t["over"])
    return activity.select("visitor_id", "window_start", "hits", F.explode(reached).alias("t")) \
        .select("visitor_id", "window_start", "hits", F.col("t.block_seconds").alias("block_seconds"))


def blocked_requests(requests: DataFrame, tiers: list[tuple[int, int]] = RATE_TIERS) -> DataFrame:
    """The requests that the blocklist would have refused, had it been in force.

    A visitor-minute over a limit blocks from the minute's end for its longest block time, in place of any
    earlier block. Blocks only change between minutes, so each visitor-minute meets one of them: they are
    carried along a visitor's minutes, however many requests these hold, and then joined to the requests.
    """
    hits = requests.groupBy("visitor_id", F.window("ts_at", "1 minute").alias("w")).agg(F.count("*").alias("hits"))
    hits = hits.select("visitor_id", F.col("w.start").alias("window_start"), "hits")
    blocks = rate_limit(hits, tiers).groupBy("visitor_id", "window_start").agg(F.max("block_seconds").alias("seconds"))
    ends = F.unix_seconds("window_start") + 60
    block = F.when(F.col("seconds").isNotNull(), F.struct(ends.alias("at"), (ends + F.col("seconds")).alias("until")))
    earlier = Window.partitionBy("visitor_id").orderBy("window_start").rowsBetween(Window.unboundedPreceding, -1)
    minutes = join_null_safe(hits, blocks, ["visitor_id", "window_start"], "left").select(
        "visitor_id", F.unix_seconds("window_start").alias("minute"), F.last(block, ignorenulls=True).over(earlier).alias("b"))
    minutes = minutes.where("b.until > minute").select("visitor_id", "minute", F.col("b.at").alias("blocked_at"), F.col("b.until").alias("blocked_until"))
    timed = requests.select("record_id", "visitor_id", "url", "ts", (F.col("ts") - F.col("ts") % 60).alias("minute"))
    return join_null_safe(timed, minutes, ["visitor_id", "minute"]).where("ts < blocked_until").select(
        "record_id", "visitor_id", "url", "ts", "blocked_at", "blocked_until")


def blocklist_entries(blocks: DataFrame, prefix: str = "block_") -> DataFrame:
    """Store entries: the longest block per visitor-window; a later window replaces an earlier one."""
    per_window = blocks.groupBy("visitor_id", "window_start").agg(F.max("block_seconds").alias("ttl_seconds"))
    latest = per_window.groupBy("visitor_id").agg(F.max(F.struct("window_start", "ttl_seconds")).alias("e"))
    return latest.select(F.concat(F.lit(prefix), F.col("visitor_id")).alias("store_key"),
                         F.col("e.window_start").alias("window_start"),
                         F.col("e.ttl_seconds").cast("int").alias("ttl_seconds"),
                         F.concat(F.lit("over 1200 in "), F.floor(F.col("e.ttl_seconds") / 60).cast("string"),
                                  F.lit(" mins")).alias("message"))


def request_documents(requests: DataFrame, prefix: str = "site_") -> DataFrame:
    """One search document per request, in the daily index ``prefix + yyyyMMdd``."""
    return requests.select(F.col("record_id").alias("doc_id"),
                           F.concat(F.lit(prefix), day_key(F.col("ts"))).alias("index_name"), "ip",
                           F.col("ts").alias("time"), "url", "visitor_id", F.col("input_json").alias("param_info"))


def approx_url_visitors(requests: DataFrame, size: str = "1 hour", rsd: float = 0.01) -> DataFrame:
    """Estimated distinct visitors per URL and hour (HyperLogLog++), with exact hits.

    Sketches are fixed-size and merge map-side, so memory does not grow with
    the number of distinct visitors.
    """
    out = requests.groupBy("url", F.window("ts_at", size).start.alias("window_start")).agg(
        F.approx_count_distinct(F.coalesce(F.col("visitor_id"), F.lit("")), rsd).cast("double").alias("visitors_est"),
        F.count("*").alias("hits"))
    return out


def visitor_url_trail(requests: DataFrame, size: str = "1 hour") -> DataFrame:
    """Per visitor and hour, the pages in visit order, comma-joined."""
    out = requests.groupBy("visitor_id", F.window("ts_at", size).start.alias("window_start")).agg(
        F.array_sort(F.collect_list(F.struct("ts", "record_id", "url"))).alias("_v"), F.count("*").alias("hits"))
    return out.select("visitor_id", "window_start", F.array_join(F.transform("_v", lambda x: x["url"]), ",")
                      .alias("trail"), "hits")


def request_minute_batches(requests: DataFrame, shards: int = 5, size: str = "1 minute") -> DataFrame:
    """Per minute and shard (record_id mod shards): row count and sorted record ids, for bulk writes."""
    out = requests.groupBy(F.window("ts_at", size).start.alias("window_start"),
                           (F.col("record_id") % shards).cast("int").alias("shard")).agg(
        F.count("*").alias("n_docs"), F.array_sort(F.collect_list("record_id")).alias("record_ids"))
    return out
