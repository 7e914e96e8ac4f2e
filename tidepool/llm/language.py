"""Language identification: the language whose text as a dictionary compresses a document best."""

from __future__ import annotations

import math
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.compression import bounded_sample, compressor, dictionary, excerpt
from tidepool.llm.memory import frugal

UNKNOWN = "und"
LEVEL = 6
SEGMENT_BYTES = 4000
_NO_LETTERS = re.compile(r"[\W\d_]+")


def letters(text: str) -> str:
    """Lower-cased words of letters, single blanks between them."""
    return _NO_LETTERS.sub(" ", text.lower()).strip()


def _segments(raw: bytes) -> list[bytes]:
    """The bytes in the fewest parts of equal length, but for the last, that hold ``SEGMENT_BYTES`` at most."""
    size = -(-len(raw) // -(-len(raw) // SEGMENT_BYTES))
    return [raw[i:i + size] for i in range(0, len(raw), size)]


def learn(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
          excerpts: int = 200, excerpt_chars: int = 1000, dictionary_bytes: int = 100_000) -> dict[str, bytes]:
    """One dictionary per language of the labelled rows, the most frequent language first.

    Each is made of about ``excerpts`` excerpts, whatever the size of the corpus.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    sample, counts = bounded_sample(rows.where("text is not null"), "lang", "id", excerpts)
    found: dict[str, list] = {lang: [] for lang in sorted(counts, key=lambda x: (-counts[x], x))}
    for row in sample.select("lang", excerpt("text", "id", excerpt_chars).alias("text")).collect():
        found[row.lang].append(letters(row.text))
    return {lang: dictionary(sorted(texts), dictionary_bytes) for lang, texts in found.items()}


def identify(docs: DataFrame, dictionaries: dict[str, bytes], margin: float = 0.6, id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """``doc_id, lang_pred, score, accepted`` for every whole text.

    Texts are compressed in short segments, as a dictionary helps only with the
    first part of a long one. ``score`` weighs the best language's mean size of a
    segment against the others'; where it is below ``margin`` the sizes are too
    close and the prediction is not accepted.
    Null texts and texts without a letter are ``und`` with score 0, as is every
    text when no language was learned. Ties go to the more frequent language.
    """
    def run(batches):
        own = {lang: compressor(content, LEVEL) for lang, content in dictionaries.items()}
        for batch in batches:
            langs, scores = [], []
            for text in batch.column(1).fill_null("").to_pylist():
                text = letters(text)
                if not own or not any(map(str.isalpha, text)):
                    langs.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                parts = _segments(text.encode())
                sizes = {lang: sum(len(c.compress(p)) for p in parts) / len(parts) for lang, c in own.items()}
                best = min(sizes, key=sizes.get)
                unit = 2 + 0.02 * sizes[best]
                langs.append(best)
                scores.append(1 / sum(math.exp((sizes[best] - s) / unit) for s in sizes.values()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(langs, pa.string()), pa.array(scores, pa.float64()),
                                              pa.array([s >= margin for s in scores], pa.bool_())],
                                             names=["doc_id", "lang_pred", "score", "accepted"])

    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(frugal(run), "doc_id bigint, lang_pred string, score double, accepted boolean")
