"""Text quality: how much better good text compresses a document than bad text does.

Two dictionaries are cut from labelled documents. A document is compressed with
both in short segments, so that its own repetitions hide nothing. The difference
of the two sizes, normalised by length, and their level become a probability
by logistic calibration on labelled documents that the dictionaries don't hold.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.compression import bounded_sample, compressor, dictionary, excerpt
from tidepool.llm.memory import frugal

LEVEL = 6
SEGMENT_BYTES = 200
FRAME_BYTES = 9  # of each compressed segment, whatever it holds


@dataclass
class QualityModel:
    good: bytes
    bad: bytes
    weights: list[float]


def _sizes(texts: list[str], good: bytes, bad: bytes) -> np.ndarray:
    """Compressed size with either dictionary, and plain size, of each text."""
    with_good, with_bad = compressor(good, LEVEL).compress, compressor(bad, LEVEL).compress
    out = np.zeros((len(texts), 3))
    for row, text in zip(out, texts):
        raw = text.encode()
        parts = [raw[i:i + SEGMENT_BYTES] for i in range(0, len(raw), SEGMENT_BYTES)]
        row[:] = (sum(len(with_good(p)) for p in parts) - FRAME_BYTES * len(parts),
                  sum(len(with_bad(p)) for p in parts) - FRAME_BYTES * len(parts), len(raw))
    return out


def _features(sizes: np.ndarray) -> np.ndarray:
    good, bad, length = sizes.T
    by_length = 10 * (bad - good) / (length + 20)
    by_size = 10 * (bad - good) / (good + bad + 20)
    level = 5 * good / (length + 20)
    return np.stack([np.ones(len(sizes)), by_length, by_size, level, by_length ** 2, level ** 2, by_length * level,
                     by_size * level, np.log(length + 20) / 5], axis=1)


def _probability(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))


def _calibrated(features: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression with a slight pull to zero (damped Newton steps)."""
    weights = np.zeros(features.shape[1])
    pull = 0.01 * np.eye(len(weights))

    def loss(w):
        p = np.clip(_probability(features, w), 1e-12, 1 - 1e-12)
        return -(good * np.log(p) + (1 - good) * np.log(1 - p)).sum() + w @ pull @ w / 2

    for _ in range(50):
        p = _probability(features, weights)
        slope = features.T @ (good - p) - pull @ weights
        step = np.linalg.solve((features * (p * (1 - p))[:, None]).T @ features + pull, slope)
        while np.abs(step).max() > 1e-6 and loss(weights + step) > loss(weights):
            step /= 2
        weights = weights + step
        if np.abs(step).max() <= 1e-6:
            break
    return weights


def _measured(rows: DataFrame, good: bytes, bad: bytes, keep: str) -> DataFrame:
    """The sizes of each row's text, beside its column ``keep``."""
    def run(batches):
        for batch in batches:
            sizes = _sizes(batch.column(1).fill_null("").to_pylist(), good, bad)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, sizes.T)], names=[keep, "good", "bad", "length"])
    kind = dict(rows.dtypes)[keep]
    return rows.select(keep, "text").mapInArrow(frugal(run), f"{keep} {kind}, good double, bad double, length double")


def learn(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
          per_label: int = 3000, excerpt_chars: int = 600, dictionary_bytes: int = 200_000) -> QualityModel | None:
    """Dictionaries and calibration from about ``per_label`` documents of each label (1 good, 0 bad).

    Half of them give excerpts for the dictionaries, half calibrate the score;
    only excerpts and sizes reach the driver. None if a label has no documents.
    """
    marked = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("label in (0, 1)")
    sample, counts = bounded_sample(marked, "label", "id", per_label)
    if len(counts) < 2:
        return None
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).where("text is not null")
    rows = texts.join(F.broadcast(sample), "id").withColumn("half", F.pmod(F.xxhash64("id", F.lit(5)), F.lit(2)))
    cut: dict[int, list] = {0: [], 1: []}
    for r in rows.where("half = 0").select("label", excerpt("text", "id", excerpt_chars).alias("text")).collect():
        cut[r.label].append((zlib.crc32(r.text.encode()), r.text))  # an order that mixes languages
    bad, good = (dictionary([t for _, t in sorted(cut[k])], dictionary_bytes) for k in (0, 1))
    if not good or not bad:
        return None
    found = np.array(_measured(rows.where("half = 1"), good, bad, "label").collect(), float).reshape(-1, 4)
    if len(set(found[:, 0])) < 2:
        return None
    return QualityModel(good, bad, _calibrated(_features(found[:, 1:]), found[:, 0]).tolist())


def scorer(model: QualityModel | None):
    """A function from a text column to the probability that the whole text is good.

    Null texts count as empty. Without a model every score is 1, so that nothing
    is rejected unseen.
    """
    if model is None:
        return lambda text: F.lit(1.0)

    @F.arrow_udf("double")
    def scored(text: pa.Array) -> pa.Array:
        sizes = _sizes(text.fill_null("").to_pylist(), model.good, model.bad)
        return pa.array(_probability(_features(sizes), np.array(model.weights)))
    return scored
