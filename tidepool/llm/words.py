"""Hashed words and shingles of UTF-8 texts, computed on whole byte arrays.

A word is a maximal run of bytes that a 256-entry table maps to a value other
than zero; the table also folds A-Z. The word definitions used here separate
on ASCII characters only, so the bytes of longer characters never split.
Words are compared by a 64-bit polynomial hash of their folded bytes.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BASE = np.uint64(0xD6E8FEB86659FD93)
GROUP_BYTES = 1_000_000


def _table(separators: bytes) -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[0] = ord("A")  # free, since A-Z are folded; zero marks separators
    table[ord("A"):ord("Z") + 1] += 32
    table[list(separators)] = 0
    table.setflags(write=False)
    return table


# Words of digits, letters and all non-ASCII characters.
ALNUM = _table(bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))
# Words between blanks, tabs and line breaks.
SPACED = _table(b" \t\n\v\f\r")


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word (one-to-one)."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


@functools.lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    up = np.full(1 << bits, _BASE, np.uint64)
    down = np.full(1 << bits, pow(int(_BASE), -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


@functools.cache
def _byte_values() -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xA24BAED4963EE407))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans ``data[start:end]``; equal bytes hash alike wherever they stand."""
    up, down = _powers(max(18, len(data).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_byte_values()[data] * up[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def groups(column: pa.Array, size: int = GROUP_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """UTF-8 texts (or binary values) of an Arrow column in runs of about ``size`` bytes, a longer one alone.

    Each run comes with the index of its first value; null is empty. Only one run
    at a time is copied out of the column.
    """
    ends = np.cumsum(pc.binary_length(column).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64) + 1)
    first = 0
    while first < len(column):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + size, "right")))
        yield first, text_bytes(column.slice(first, last - first))
        first = last


def hashed_words(texts: list[bytes], table: np.ndarray, at_once: int = 200_000) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts in a row, and the ``len(texts) + 1`` bounds of each text's words.

    Hashing takes some forty bytes per byte of text, so about ``at_once`` bytes are hashed at
    once, and a longer text alone.
    """
    ends = np.cumsum([len(t) + 1 for t in texts])
    if len(texts) > 1 and ends[-1] > at_once:
        first, hashes, sizes = 0, [], [[0]]
        while first < len(texts):
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + at_once, "right")))
            part, bounds = hashed_words(texts[first:last], table, at_once=int(ends[-1]))
            hashes.append(part)
            sizes.append(np.diff(bounds))
            first = last
        return np.concatenate(hashes), np.cumsum(np.concatenate(sizes))
    data = table[np.frombuffer(b"\n".join([*texts, b""]), np.uint8)]
    inside = np.zeros(len(data) + 1, np.int8)
    inside[1:] = data != 0
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[0::2], edges[1::2]
    offsets = np.cumsum([0] + [len(t) + 1 for t in texts])
    return span_hashes(data, starts, ends), np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash for every run of ``size`` words; a shorter text that has words is one run."""
    if len(words) == 0:
        return words
    size = min(size, len(words))
    out = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        out = out * _SHINGLE_BASE + words[k:len(words) - size + 1 + k]
    return mix(out + np.uint64(size))


def text_bytes(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow string column as UTF-8; null is empty."""
    return column.cast(pa.large_binary()).fill_null(b"").to_pylist()
