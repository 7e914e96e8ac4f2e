"""Resharding with the fewest bytes moved.

Documents are dealt into blocks by a hash of their id, so that the number of
blocks does not grow with the corpus. A minimum-cost flow from the old shards'
sizes to the new capacities says how many bytes go where; staying costs nothing.
Whole blocks then follow the flow, and only shards that lose or gain one are
written anew.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BLOCKS = 16_384
# Shards differ by no more than this share of their mean size, if the blocks allow it.
TOLERANCE = 0.001
FILE_BYTES = 256 << 20
ROW_BYTES = 16


@dataclass
class Block:
    old: int | None
    number: int
    size: int
    new: int = -1


def cheapest_flow(supply: list[int], capacity: list[int], cost: np.ndarray) -> np.ndarray:
    """Amounts from each source to each sink at the least total cost (successive shortest paths).

    ``cost[i, j]`` is the price of one unit; capacities must hold all supply.
    """
    left, room = np.array(supply, np.int64), np.array(capacity, np.int64)
    flow = np.zeros(cost.shape, np.int64)
    while left.any():
        # Distances of sources and sinks; a used edge may be given back at its negative cost.
        source = np.where(left > 0, 0.0, np.inf)
        sink, by_source, by_sink = np.full(len(room), np.inf), np.zeros(len(room), int), np.zeros(len(left), int)
        for _ in range(len(left) + len(room)):
            ways = source[:, None] + cost
            by = ways.argmin(axis=0)
            closer = ways[by, np.arange(len(room))] < sink - 1e-9
            sink[closer], by_source[closer] = ways[by, np.arange(len(room))][closer], by[closer]
            back = np.where(flow > 0, sink[None, :] - cost, np.inf)
            by = back.argmin(axis=1)
            nearer = back[np.arange(len(left)), by] < source - 1e-9
            source[nearer], by_sink[nearer] = back[np.arange(len(left)), by][nearer], by[nearer]
            if not nearer.any():
                break
        j = int(np.where(room > 0, sink, np.inf).argmin())
        path, i, amount = [], int(by_source[j]), int(room[j])
        path.append((i, j, 1))
        while source[i] != 0 or left[i] == 0:
            j2 = int(by_sink[i])
            path.append((i, j2, -1))
            amount = min(amount, int(flow[i, j2]))
            i = int(by_source[j2])
            path.append((i, j2, 1))
        amount = min(amount, int(left[i]))
        for a, b, sign in path:
            flow[a, b] += sign * amount
        left[i] -= amount
        room[path[0][1]] -= amount
    return flow


def assign(blocks: list[Block], n_shards: int) -> None:
    """Set the new shard of every block so that the shards' sizes are near equal."""
    olds = sorted({b.old for b in blocks}, key=lambda x: (x is None, x))
    supply = [sum(b.size for b in blocks if b.old == old) for old in olds]
    share = -(-sum(supply) // n_shards)
    cost = np.array([[0.0 if old == new else 1.0 for new in range(n_shards)] for old in olds]).reshape(-1, n_shards)
    flow = cheapest_flow(supply, [share] * n_shards, cost)
    for old, amounts in zip(olds, flow):
        rest = amounts.astype(np.int64)
        for block in sorted((b for b in blocks if b.old == old), key=lambda b: (-b.size, b.number)):
            fits = old if old is not None and old < n_shards and rest[old] >= block.size else int(rest.argmax())
            block.new = fits
            rest[fits] -= block.size
    _even_out(blocks, n_shards)


def _even_out(blocks: list[Block], n_shards: int) -> None:
    """Move or swap single blocks between the fullest shard and others until nothing improves."""
    held: list[list[Block]] = [[] for _ in range(n_shards)]
    for b in blocks:
        held[b.new].append(b)
    total = np.array([sum(b.size for b in own) for own in held])
    while total.max() - total.min() > TOLERANCE * total.mean():
        high = int(total.argmax())
        for low in np.argsort(total, kind="stable"):
            give = np.array([b.size for b in held[high]])
            take = np.array([0, *(b.size for b in held[low])])
            gap = total[high] - total[low]
            change = give[:, None] - take[None, :]
            off = np.where((change > 0) & (change < gap), np.abs(gap / 2 - change), np.inf)
            i, j = np.unravel_index(off.argmin(), off.shape)
            if np.isfinite(off[i, j]):
                moved = [(held[high].pop(i), low)] + ([(held[low].pop(j - 1), high)] if j else [])
                for block, to in moved:
                    block.new = int(to)
                    held[to].append(block)
                total[high] -= change[i, j]
                total[low] += change[i, j]
                break
        else:
            return


def reshard(docs: DataFrame, n_shards: int, folder: str, old_col: str = "shard", id_col: str = "doc_id", text_col: str = "text",
            files: dict[int, str] | None = None) -> dict[int, str]:
    """Move documents from the shards in ``old_col`` (null: in none yet) to ``n_shards`` of near equal bytes.

    A document counts its UTF-8 bytes and ``ROW_BYTES``. ``files`` names the folders
    that hold the old shards now; shards that keep exactly their blocks stay there.
    All others are written to ``folder``. Returns the folder of every shard.
    """
    size = F.coalesce(F.octet_length(F.col(text_col)), F.lit(0)).cast("bigint") + ROW_BYTES
    n_old = docs.select(old_col).distinct().count()
    # A seed of its own: old shards are often a plain hash of the id, and would leave few blocks each.
    block = F.pmod(F.xxhash64(F.col(id_col), F.lit(31)), F.lit(max(1, BLOCKS // max(1, n_old))))
    rows = docs.withColumn("_old", F.col(old_col).cast("int")).withColumn("_block", block.cast("int"))
    sizes = rows.groupBy("_old", "_block").agg(F.sum(size).alias("size")).collect()
    blocks = [Block(r["_old"], r["_block"], r["size"]) for r in sizes]
    if blocks:
        assign(blocks, n_shards)
    changed = {b.new for b in blocks if b.new != b.old} | {b.old for b in blocks if b.new != b.old}
    kept = {s: path for s, path in (files or {}).items() if s not in changed and s < n_shards}
    plan = docs.sparkSession.createDataFrame([(b.old, b.number, b.new) for b in blocks], "_from int, _number int, _new int")
    same = F.col("_old").eqNullSafe(F.col("_from")) & (F.col("_block") == F.col("_number"))
    moved = rows.join(F.broadcast(plan), same).where(~F.col("_new").isin(list(kept)))  # at most BLOCKS rows or so
    per_file = F.lit(1 + int(sum(b.size for b in blocks) / n_shards // FILE_BYTES))
    moved = moved.drop(old_col).withColumn("shard", F.col("_new")).repartition("shard", F.pmod("_block", per_file))
    moved.drop("_old", "_block", "_from", "_number", "_new").write.partitionBy("shard").parquet(folder)
    return {s: kept.get(s, folder) for s in range(n_shards)}


def read_shards(spark: SparkSession, folders: dict[int, str], schema: T.StructType) -> DataFrame:
    """The documents of all shards with ``shard`` and ``slot``, their place in the shard's files from 0 on.

    ``schema`` names the documents' columns to read.
    """
    schema = T.StructType([f for f in schema if f.name != "shard"] + [T.StructField("shard", T.IntegerType())])
    parts = []
    for folder in sorted(set(folders.values())):
        own = [s for s, f in folders.items() if f == folder]
        rows = spark.read.schema(schema).parquet(folder)
        parts.append(rows.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
                     .where(F.col("shard").isin(own)))
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    counts = rows.groupBy("shard", "_file").agg(F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.partitionBy("shard").orderBy("_file")) - F.col("_n")
    counts = counts.select("_file", before.alias("_before"))
    return rows.join(counts, "_file").withColumn("slot", F.col("_before") + F.col("_row")).drop("_file", "_row", "_before")
