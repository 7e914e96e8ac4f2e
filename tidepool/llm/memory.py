"""Keep the memory of Python workers and of the batches sent to them small.

Python workers stay alive beside the executor's JVM and would keep what their last
task has freed, so that the idle memory of several stages adds up.
"""

from __future__ import annotations

import ctypes
import gc
import sys
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import SparkSession

BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def limit_batches(spark: SparkSession, rows: int = 500) -> None:
    """Send at most ``rows`` rows at once to Python workers from now on; the JVM and the worker both hold a whole batch of texts."""
    now = int(spark.conf.get(BATCH_ROWS))
    spark.conf.set(BATCH_ROWS, min(rows, now) if now > 0 else rows)


@contextmanager
def small_batches(spark: SparkSession, rows: int = 500) -> Iterator[None]:
    """Limit the batches of all work that is done, not only planned, inside the block."""
    before = spark.conf.get(BATCH_ROWS)
    limit_batches(spark, rows)
    try:
        yield
    finally:
        spark.conf.set(BATCH_ROWS, before)


def release() -> None:
    gc.collect()
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux":
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU library has it
        if trim:
            trim(0)


def frugal(run):
    """A function over a task's batches that releases its memory at the end."""
    def wrapped(batches):
        yield from run(batches)
        release()
    return wrapped
