"""Connected components and chains of links in large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.operators.keys import join_null_safe
from tidepool.session import scratch_path


def _stored(df: DataFrame) -> DataFrame:
    path = scratch_path(df.sparkSession, "graph")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``node, component`` for every node of an edge; the component is its smallest node.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest one, then its smaller neighbours and itself.
    Chains shrink by a factor each time, so the number of rounds grows with the
    logarithm of the longest path. No component is ever gathered in one task;
    each round is written to the shared checkpoint folder.
    """
    pairs = edges.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b"))
    links = _stored(pairs.where(F.col("a") != F.col("b")).distinct())
    before = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or state[0] == 0:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        upward = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        upward = _stored(upward)
        least = upward.groupBy("a").agg(F.min("b").alias("m"))
        down = upward.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = _stored(down.unionByName(least.select("a", F.col("m").alias("b"))).distinct())


def follow_links(starts: DataFrame, links: DataFrame, keys: list[str], node: str, following: str) -> DataFrame:
    """``keys, node``: the starts and every node that is reached from them.

    Each node has at most one link, to ``following`` within the same keys, links form no
    circle, and no start leads to another. Every round doubles the length of the links, so the
    number of rounds grows with the logarithm of the longest chain, and no chain is walked in one task.
    """
    at = [*keys, node]
    reached = _stored(starts.select(*at))
    jumps = _stored(links.select(*at, following))
    while not jumps.isEmpty():
        further = join_null_safe(reached, jumps, at, "inner").select(*keys, F.col(following).alias(node))
        reached = _stored(reached.unionByName(further))
        onward = jumps.select(*keys, F.col(node).alias(following), F.col(following).alias("_further"))
        jumps = _stored(join_null_safe(jumps, onward, [*keys, following], "inner").select(*at, F.col("_further").alias(following)))
    return reached
