"""Document fingerprints from content-defined chunks.

A gear hash over the last 32 bytes marks possible chunk ends, so ends depend on
the text around them and not on its place in the document: after an insertion
all later chunks stay the same. Ends are rarer before the normal chunk size and
more frequent after it, which keeps sizes close together. The fingerprint is the set
of chunk digests, each with the length that its chunks have in the text; how much
of one text another one holds is the shared part of these lengths.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidepool.llm.memory import frugal
from tidepool.llm.words import mix, span_hashes

LEAST, NORMAL, MOST = 16, 48, 255
# One end in 2**7 places before the normal size, one in 2**5 after it.
RARE, FREQUENT = 25, 27
LENGTH_BITS = 24  # of the 64 bits for a digest and its length; longer runs of one chunk count as the longest
WINDOW = 32
BLOCK = 1 << 20


def _gear() -> np.ndarray:
    return (mix(np.arange(1, 257, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)


GEAR = _gear()


def possible_ends(data: np.ndarray) -> tuple[list[int], list[int]]:
    """Places after which a chunk may end before and after the normal size."""
    rare, frequent = [], []
    for first in range(0, len(data), BLOCK):  # blocks overlap by a window, so they don't show in the result
        lead = min(first, WINDOW - 1)
        h = GEAR[data[first - lead:first + BLOCK]]
        for shift in (1, 2, 4, 8, 16):
            h[shift:] += h[:-shift] << np.uint32(shift)
        h = h[lead:]
        often = np.flatnonzero(h >> np.uint32(FREQUENT) == 0)
        frequent += (often + first + 1).tolist()
        rare += (often[h[often] >> np.uint32(RARE) == 0] + first + 1).tolist()
    return rare, frequent


def chunk_ends(data: np.ndarray) -> list[int]:
    rare, frequent = possible_ends(data)
    ends, start = [], 0
    while len(data) - start > LEAST:
        i = bisect_left(rare, start + LEAST)
        if i < len(rare) and rare[i] < start + NORMAL:
            start = rare[i]
        else:
            i = bisect_left(frequent, start + NORMAL)
            start = min(start + MOST, frequent[i]) if i < len(frequent) else start + MOST
        if start >= len(data):
            break
        ends.append(start)
    return ends + [len(data)] if len(data) else []


def fingerprint(text: str) -> str:
    """The distinct chunks in order of digest, sixteen hexadecimal digits each; an empty text has none."""
    data = np.frombuffer(text.encode(), np.uint8)
    ends = np.array(chunk_ends(data), np.int64)
    starts = np.concatenate([[0], ends[:-1]]) if len(ends) else ends
    digests, chunk = np.unique(span_hashes(data, starts, ends) >> np.uint64(LENGTH_BITS), return_inverse=True)
    lengths = np.minimum(np.bincount(chunk, ends - starts, len(digests)), (1 << LENGTH_BITS) - 1).astype(np.uint64)
    return (digests << np.uint64(LENGTH_BITS) | lengths).astype(">u8").tobytes().hex()


def _entries(found: str) -> tuple[np.ndarray, np.ndarray]:
    entries = np.frombuffer(bytes.fromhex(found), ">u8").astype(np.uint64)
    return entries >> np.uint64(LENGTH_BITS), (entries & np.uint64((1 << LENGTH_BITS) - 1)).astype(np.int64)


def containment(own: str, other: str) -> float:
    """The part of the first fingerprint's length that the second one holds, from 0 to 1; equal ones give 1."""
    if own == other:
        return 1.0
    if not own or not other:
        return 0.0
    (digests, lengths), (held, other_lengths) = _entries(own), _entries(other)
    at = np.minimum(np.searchsorted(held, digests), len(held) - 1)
    return float(np.minimum(lengths, other_lengths[at])[held[at] == digests].sum() / lengths.sum())


def compare(rows: DataFrame, text_col: str, others: dict[str, str], keep: list[str]) -> DataFrame:
    """The columns ``keep``, the text's ``fingerprint``, and for each other text how much it holds of the first.

    ``others`` maps a name to a text column; it adds ``<name>_fingerprint`` and
    ``near_<name>``. Null texts are empty.
    """
    names = [x for name in others for x in (f"{name}_fingerprint", f"near_{name}")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [c.fill_null("").to_pylist() for c in batch.columns[len(keep):]]
            own = [fingerprint(t) for t in texts[0]]
            out = [pa.array(own, pa.string())]
            for column in texts[1:]:
                found = [fingerprint(t) for t in column]
                out += [pa.array(found, pa.string()), pa.array([containment(a, b) for a, b in zip(own, found)], pa.float64())]
            yield pa.RecordBatch.from_arrays(batch.columns[:len(keep)] + out, names=[*keep, "fingerprint", *names])

    types = dict(rows.dtypes)
    schema = ", ".join([*(f"`{c}` {types[c]}" for c in keep), "fingerprint string",
                        *(f"`{n}` {'string' if n.endswith('_fingerprint') else 'double'}" for n in names)])
    return rows.select(*keep, text_col, *others.values()).mapInArrow(frugal(run), schema)
