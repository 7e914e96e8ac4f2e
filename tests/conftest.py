"""Shared fixtures: one local Spark session, the test-data folder and a DuckDB oracle runner."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from collections import Counter
from decimal import Decimal

import pytest

from tidepool.session import build_session

TABLES = ["feed_messages", "chat_feed", "request_log", "sensor_readings", "threshold_rules", "gate_switches",
          "smoke_signals", "sensor_sites", "card_transactions", "sales_fixes", "price_fixes"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "tidepool-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        ckpt = tempfile.mkdtemp(prefix="tidepool-test-ckpt-")
        session.sparkContext.setCheckpointDir(ckpt)
        session.conf.set("spark.checkpoint.dir", ckpt)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


def duck(data_dir: str):
    import duckdb
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def counted(df):
    """The same rows, and an accumulator of how many of them jobs have read so far."""
    read = df.sparkSession.sparkContext.accumulator(0)

    def count(parts):
        for part in parts:
            read.add(len(part))
            yield part
    return df.mapInPandas(count, df.schema), read


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v.is_integer() and abs(v) < 2 ** 53:
            return int(v)
        return float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    return v


def spark_rows(df):
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def duck_rows(con, sql: str, columns: list[str]):
    rel = con.sql(sql)
    got = rel.select(*[f'"{c}"' for c in columns]).fetchall()
    return Counter(tuple(_norm(x) for x in r) for r in got)


def assert_same(df, con, sql: str):
    """The Spark result equals the SQL result as a multiset of rows (doubles to 9 digits)."""
    cols = df.columns
    a, b = spark_rows(df), duck_rows(con, sql, cols)
    only_spark, only_sql = a - b, b - a
    assert not only_spark and not only_sql, (
        f"{sum(only_spark.values())} rows only in Spark, e.g. {list(only_spark)[:3]}; "
        f"{sum(only_sql.values())} rows only in SQL, e.g. {list(only_sql)[:3]}")
