"""Text classification by compression: texts shrink most with a dictionary of their own kind."""

from __future__ import annotations

import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(id_col: str, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of the id, written as text, leaves ``fold`` when divided by ``folds``."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == fold


def bounded_sample(rows: DataFrame, label: str, id_col: str, per_label: int) -> tuple[DataFrame, dict]:
    """About ``per_label`` rows of each label, chosen by a hash of the id, and the row count of every label."""
    counts = {r[0]: r[1] for r in rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()}
    place = F.pmod(F.xxhash64(F.col(id_col), F.lit(17)), F.lit(1 << 30)) / (1 << 30)
    share = F.lit(0.0)
    for value, count in counts.items():
        share = F.when(F.col(label) == F.lit(value), F.lit(min(1.0, per_label / count))).otherwise(share)
    return rows.where(place < share), counts


def excerpt(text: str, id_col: str, size: int) -> Column:
    """``size`` characters from a place in the text that depends on the id."""
    start = F.pmod(F.xxhash64(F.col(id_col), F.lit(23)), F.greatest(F.lit(1), F.length(text) - size))
    return F.substring(F.col(text), (start + 1).cast("int"), F.lit(size))


def dictionary(excerpts: list[str], size: int) -> bytes:
    """Excerpts in a row, repeated or cut to at most ``size`` bytes."""
    return "\n".join(excerpts).encode()[:size]


def compressor(content: bytes, level: int) -> zstandard.ZstdCompressor:
    """A compressor that starts from raw dictionary content and writes bare frames."""
    prefix = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT) if len(content) >= 8 else None
    return zstandard.ZstdCompressor(level=level, dict_data=prefix, write_content_size=False, write_checksum=False,
                                    write_dict_id=False)
