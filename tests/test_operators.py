"""Generic operators on small hand-built inputs."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tidepool.operators import aggregates as AG
from tidepool.operators import analytic as A
from tidepool.operators import relational as R
from tidepool.operators import windows
from tidepool.operators.windows import pane_slide, pane_slide_long, tumble


def test_running_sum_by_key(spark):
    df = spark.createDataFrame([(1, 1, 2), (2, 2, 3), (3, 2, 2), (4, 1, 5)], "seq long, k long, v long")
    out = A.running(df, ["k"], ["seq"], {"s": ("sum", "v")}).orderBy("seq")
    assert [r.s for r in out.collect()] == [2, 3, 5, 7]


def test_chunked_running_equals_whole(spark):
    rows = [(i, "k" if i % 3 else "j", float((i * 37) % 11)) for i in range(200)]
    df = spark.createDataFrame(rows, "seq long, k string, v double")
    aggs = {"s": ("sum", "v"), "lo": ("min", "v"), "hi": ("max", "v"), "n": ("count", "v")}
    whole = A.running(df, ["k"], ["seq"], aggs).orderBy("seq").collect()
    chunked = A.running(df, ["k"], ["seq"], aggs, chunk=F.floor(F.col("seq") / 17)).orderBy("seq").collect()
    assert [tuple(r) for r in whole] == [tuple(r) for r in chunked]
    prev = A.shift(df, ["k"], ["seq"], ["v"], -1, chunk=F.floor(F.col("seq") / 13)).orderBy("seq").collect()
    plain = A.shift(df, ["k"], ["seq"], ["v"], -1).orderBy("seq").collect()
    assert [r.prev_v for r in prev] == [r.prev_v for r in plain]


def test_extreme_row_and_concat(spark):
    df = spark.createDataFrame([(1, "a", 10.0), (1, "b", 20.0), (2, "a", 30.0), (3, "c", 50.0)],
                               "id long, name string, v double")
    assert tuple(AG.extreme_row(df, [], ["id", "v"]).collect()[0]) == (1, "a", 10.0)
    got = AG.extreme_row(df.select("name", "id", "v"), ["name"], ["id", "v"]).orderBy("name").collect()
    assert [tuple(r) for r in got] == [("a", 1, 10.0), ("b", 1, 20.0), ("c", 3, 50.0)]
    seq = spark.createDataFrame([(0, 1, "a"), (1, 1, "b"), (2, 2, "a"), (3, 3, "c")], "seq long, k long, s string")
    assert sorted(tuple(r) for r in AG.group_concat(seq, ["k"], "s", ["seq"]).collect()) == \
        [(1, "ab"), (2, "a"), (3, "c")]


def test_top_n(spark):
    df = spark.createDataFrame([(7, "plum"), (5, "fig"), (5, "kiwi"), (9, "lime"), (5, "date")], "id long, name string")
    top = AG.top_n_per_group(df, ["id"], [F.col("name")], 2).where("id = 5").orderBy("rank_no")
    assert [r.name for r in top.collect()] == ["date", "fig"]
    assert [r.name for r in AG.top_n(df, [F.col("id"), F.col("name").desc()], 4).collect()] == ["kiwi", "fig", "date", "plum"]


def test_tumbling_counts(spark):
    rows = [("door", 60_000 + ms) for ms in (0, 9_999, 10_000, 25_000, 29_999, 20_000)]
    df = spark.createDataFrame(rows, "k string, ms long").withColumn("ts", F.timestamp_millis("ms"))
    out = tumble(df, ["k"], "ts", "10 seconds", [F.count("*").alias("n")]).orderBy("window_start")
    assert [r.n for r in out.collect()] == [2, 1, 3]


def test_word_count_and_changelog(spark):
    lines = spark.createDataFrame([("hello world a",), ("hello world b",), ("hello world c",)], "line string")
    counts = {r.word: r["count"] for r in AG.word_count(lines, "line").collect()}
    assert counts["hello"] == 3 and counts["a"] == 1
    words = spark.createDataFrame([(w,) for w in "A B B C D A B".split()], "w string")
    log = AG.changelog_count(words, ["w"])
    assert log.where("is_add").count() == 7 and log.where("NOT is_add").count() == 3
    assert {r.w: r["count"] for r in AG.materialize(log, ["w"]).collect()} == {"A": 2, "B": 3, "C": 1, "D": 1}


def test_route_and_partitioning(spark):
    df = spark.range(10)
    routed = R.route(df, {"even": F.col("id") % 2 == 0}, other="odd")
    assert routed.where("route = 'even'").count() == 5
    parts = R.partition_by_expr(df, F.col("id") % 2, 2)
    placed = {(r.id % 2, r.part) for r in parts.select("id", F.spark_partition_id().alias("part")).collect()}
    assert placed == {(0, 0), (1, 1)}
    obs_df, obs = R.count_rows(df)
    obs_df.collect()
    assert obs.get["count"] == 10


def test_long_sliding_windows_match_short_definition(spark):
    # Made-up readings of one key; 5-minute windows sliding by one minute, both pane forms.
    rows = [("p", t, v) for t, v in [(0, 3), (61, 5), (130, 5), (700, 1), (705, 9), (1500, 2)]]
    unnamed = spark.createDataFrame([(None, t, v) for _, t, v in rows], "k string, ts long, v long")
    assert pane_slide_long(unnamed, ["k"], "ts", 300, 60, {"n": F.count("*")}, {"n": "count"}).count() == \
        pane_slide(unnamed, ["k"], "ts", 300, 60, {"n": F.count("*")}, {"n": F.sum}).count() > 0
    df = spark.createDataFrame(rows, "k string, ts long, v long")
    a = pane_slide(df, ["k"], "ts", 300, 60, {"lo": F.min("v"), "hi": F.max("v")}, {"lo": F.min, "hi": F.max})
    b = pane_slide_long(df, ["k"], "ts", 300, 60, {"lo": F.min("v"), "hi": F.max("v")}, {"lo": "min", "hi": "max"})
    ra = sorted(tuple(r) for r in a.collect())
    assert ra == sorted(tuple(r) for r in b.select(*a.columns).collect())
    brute = []
    for ws in range(-240, 1501, 60):
        vals = [v for _, t, v in rows if ws <= t < ws + 300]
        if vals:
            brute.append(("p", dt.datetime.fromtimestamp(ws, dt.timezone.utc).replace(tzinfo=None), min(vals), max(vals)))
    got = sorted((r.k, r.window_start.replace(tzinfo=None), r.lo, r.hi) for r in a.collect())
    assert got == sorted(brute)
    s = pane_slide_long(df, ["k"], "ts", 300, 60, {"tot": F.sum("v"), "n": F.count("*")}, {"tot": "sum", "n": "count"})
    sums = sorted((r.window_start.replace(tzinfo=None), r.tot, r.n) for r in s.collect())
    want = sorted((w, sum(v for _, t, v in rows if 0 <= t - w.replace(tzinfo=dt.timezone.utc).timestamp() < 300),
                   sum(1 for _, t, v in rows if 0 <= t - w.replace(tzinfo=dt.timezone.utc).timestamp() < 300))
                  for _, w, _, _ in brute)
    assert sums == want


def test_parse_delimited_events(spark):
    from tidepool.functions.dates import parse_delimited_events
    df = spark.createDataFrame([("a,1553503211000",), ("bad",)], "line string")
    got = [tuple(r.e) if r.e else None for r in df.select(parse_delimited_events(F.col("line")).alias("e")).collect()]
    assert got[0] == ("a", 1553503211000) and got[1][1] is None


def test_chunked_sliding_sums_equal_whole(spark):
    rows = [(i, "k" if i % 4 else "j", float((i * 13) % 7) + 0.25) for i in range(120)]
    df = spark.createDataFrame(rows, "seq long, k string, v double")
    whole = sorted(tuple(r) for r in A.sliding_count_window(df, ["k"], ["seq"], 5, 2, "v").collect())
    chunked = sorted(tuple(r) for r in A.sliding_count_window(df, ["k"], ["seq"], 5, 2, "v",
                                                               chunk=F.floor(F.col("seq") / 7)).collect())
    assert whole == chunked


def test_time_chunks_follow_the_number_of_rows(spark):
    from tidepool.operators import analytic

    def rows(n):  # the same 1,000 seconds, one busy key, and one stray time far away
        r = spark.range(n).select(F.lit("k").alias("k"), F.floor(F.col("id") * 1_000_000 / n).alias("t"), F.col("id").alias("i"))
        return r.unionByName(spark.createDataFrame([("k", 10 ** 13, n)], r.schema))

    def chunks(df):
        return df.select(analytic.time_chunk(df, F.col("t"), rows=100)).distinct().count()

    few, many = chunks(rows(1_000)), chunks(rows(10_000))
    assert 8 <= few <= 13 and 90 <= many <= 115
    df = rows(1_000)
    split = analytic.shift(df, ["k"], ["t", "i"], ["i"], chunk=analytic.time_chunk(df, F.col("t"), rows=100))
    assert sorted(split.collect()) == sorted(analytic.shift(df, ["k"], ["t", "i"], ["i"]).collect())
    empty = df.where("false")
    assert analytic.shift(empty, ["k"], ["t"], ["i"], chunk=analytic.time_chunk(empty, F.col("t"))).count() == 0


@pytest.mark.parametrize("width", [1, 7, 50, 10_000])
def test_sessions_merge_across_chunks(spark, width):
    """Sessions that lie in one chunk, cross a border or span many chunks equal those of a plain scan."""
    rng = random.Random(width)
    rows = [(k, rng.randrange(0, 600) if k != "busy" else 2 * i, rng.choice([None, 1.0, 2.5])) for k in ("busy", "a", None) for i in range(90)]
    df = spark.createDataFrame(rows, "k string, t long, v double")
    got = windows.sessions(df, ["k"], "t", 5, {"n": ("count", "t"), "s": ("sum", "v"), "top": ("max", "v")}, F.floor(F.col("t") / width))
    want = []
    for key in ("busy", "a", None):
        group = []
        for t, v in sorted(((t, v) for k, t, v in rows if k == key), key=lambda x: x[0]) + [(10 ** 9, None)]:
            if group and t - group[-1][0] > 5:
                values = [v for _, v in group if v is not None]
                want.append((key, group[0][0], group[-1][0], len(group), sum(values) if values else None, max(values, default=None)))
                group = []
            group.append((t, v))
    assert sorted(map(str, (tuple(r) for r in got.collect()))) == sorted(map(str, want))
