"""Mix sources to target weights by weighted fair queueing.

Every source is a queue of its shuffled documents, repeated a few times. A document's
virtual finish time is the number of tokens in its queue up to its end, divided by the
source's weight. Sorted by it, the queues flow together at their weights at every point
of the mix, and a source that runs dry leaves its share to the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.llm.storage import stored
from tidepool.operators.analytic import running
from tidepool.operators.keys import join_null_safe

QUEUE_ROWS = 500_000
WORDS = r"[^\x20\x09-\x0D]+"


def source_targets(sources: DataFrame, budget: int | None = None, most_repeats: int = 3) -> DataFrame:
    """Add ``target``, the tokens to take from each source, to ``source, source_size, weight``.

    Targets share ``budget`` (by default the size of all sources) by weight, but none is
    above ``most_repeats`` times its source; what is left over goes to the others by
    weight. Weights are above zero. This is one small row per source, sorted in one task.
    """
    total = F.sum("source_size").over(Window.partitionBy()) if budget is None else F.lit(budget)
    most = F.col("source_size") * most_repeats
    fullest = Window.orderBy(most / F.col("weight"), "source")
    # The time at which the budget is spent if all sources before this one have run dry.
    spent = F.coalesce(F.sum(most).over(fullest.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    time = (F.col("_total") - spent) / F.sum("weight").over(fullest.rowsBetween(0, Window.unboundedFollowing))
    timed = sources.withColumn("_total", total).withColumn("_time", time)
    timed = timed.withColumn("_end", F.max("_time").over(Window.partitionBy()))
    return timed.select(*sources.columns, F.least(most.cast("double"), F.col("weight") * F.col("_end")).alias("target"))


def mix(docs: DataFrame, targets: DataFrame, size_col: str = "size", source_col: str = "source", order: tuple[str, ...] = ("doc_id",),
        most_repeats: int = 3, seed: int = 5) -> DataFrame:
    """The mix in training order: ``doc`` (all columns of ``docs``), ``repeat``, ``taken`` and ``finish``.

    ``targets`` comes from ``source_targets``. Each source is shuffled by a hash of the
    columns ``order``, so that reruns agree. All queues reach their targets at the moment
    when the budget is spent; a document that is under way then is cut, and ``taken`` tells
    how many of its tokens belong to the mix. Documents of which nothing is taken are left
    out, as are those without a size. Rows are sorted by ``finish`` over all partitions.
    """
    rows = docs.select(F.struct(*docs.columns).alias("doc"), F.col(source_col).alias("source"), F.col(size_col).cast("bigint").alias("size"),
                       F.xxhash64(*order, F.lit(seed)).alias("place")).where(F.col("size") > 0)
    # The hash is uniform, so equal ranges of it hold about as many rows of every source.
    ranges = -(-docs.count() // QUEUE_ROWS) or 1
    queued = running(rows, ["source"], ["place", "size"], {"end": ("sum", "size")}, chunk=F.floor(F.col("place") / (2 ** 64 / ranges)))
    queued = join_null_safe(queued, targets.select("source", "source_size", "weight", "target"), ["source"])

    def copy(k):
        start = k * F.col("source_size") + F.col("end") - F.col("size")
        taken = F.least(F.col("size"), F.floor("target") - start)
        return F.struct(k.cast("int").alias("repeat"), taken.alias("taken"), ((start + taken) / F.col("weight")).alias("finish"))

    copies = F.transform(F.sequence(F.lit(0), F.lit(most_repeats - 1)), copy)
    taken = queued.select("doc", F.inline(F.filter(copies, lambda c: c["taken"] > 0)))
    return taken.repartitionByRange("finish").sortWithinPartitions("finish")


def mixed_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Words that a mix of all documents takes from each: ``doc_id, size, source_size, target, taken``.

    Sources in order of their name, null last, weigh 1, 2, 3, 1, 2, 3 and so on. Null texts
    have no words. There is a row for every input row.
    """
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORDS)), F.lit(0)).cast("bigint")
    rows = stored(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), size.alias("size"),
                              F.monotonically_increasing_id().alias("row")), "document-words")
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", (place - 1) % 3 + 1)
    targets = stored(source_targets(sources), "mix-targets")
    taken = mix(rows, targets).groupBy(F.col("doc.row").alias("row")).agg(F.sum("taken").alias("taken"))
    return join_null_safe(rows, targets, ["source"]).join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
