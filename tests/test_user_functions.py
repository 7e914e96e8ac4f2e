"""User aggregates with a partial step; all rows are made up for the tests."""

import datetime as dt
import math
import random
from collections import defaultdict

from tidepool.functions.udf import MergeableAggregate, aggregate_mergeable


class GeometricMean(MergeableAggregate):
    """The geometric mean of positive amounts, with their number."""

    def start(self):
        return 0, 0.0

    def add(self, state, rows):
        amounts = rows["amount"].dropna()
        return state[0] + len(amounts), state[1] + sum(math.log(x) for x in amounts)

    def merge(self, a, b):
        return a[0] + b[0], a[1] + b[1]

    def result(self, state):
        n, logs = state
        return n, math.exp(logs / n) if n else None


def test_states_merge_to_the_whole_result(spark):
    rng = random.Random(2)
    days = [dt.date(2026, 3, 1), None]
    rows = [(rng.choice([2 ** 60 + 1, 2 ** 60 + 2, None]), rng.choice(days), rng.choice([None, 1.5, 2.0, 8.0])) for _ in range(900)]
    df = spark.createDataFrame(rows, "account long, day date, amount double").repartition(6)
    groups = defaultdict(list)
    for account, day, amount in rows:
        groups[account, day] += [amount] if amount else []
    for most_states in (1, 100):
        got = aggregate_mergeable(df, ["account", "day"], GeometricMean(), "n long, mean double", most_states).collect()
        assert len(got) == len(groups)
        for r in got:
            amounts = groups[r.account, r.day]
            assert r.n == len(amounts) and math.isclose(r.mean, math.prod(x ** (1 / len(amounts)) for x in amounts))
    assert aggregate_mergeable(df.limit(0), ["account"], GeometricMean(), "n long, mean double").collect() == []


def test_only_states_cross_the_shuffle(spark):
    df = spark.range(0, 100_000, 1, 4).selectExpr("1 AS account", "1.0D + id % 3 AS amount")

    class CountMerged(GeometricMean):
        """Counts the states that were merged instead of the rows."""

        def merge(self, a, b):
            return a[0] + 1, 0.0

    (row,) = aggregate_mergeable(df, ["account"], CountMerged(), "n long, mean double").collect()
    assert row.n == 4
