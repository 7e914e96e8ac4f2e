"""Fast encoding with the tokenizers library: every distinct piece of text is encoded once.

Byte-pair encoders first cut a text into words by a pattern and then merge bytes
within each word only. Here the cuts of all texts of a group are found on whole
arrays, and a word seen before takes its ids from a cache. The ids equal those
that the library returns for the whole text. The vocabulary's special tokens keep
their own ids; the text between them is encoded piece by piece.
"""

from __future__ import annotations

import functools
import os
import re
import unicodedata

import numpy as np
from tokenizers import Regex, Tokenizer, pre_tokenizers

from tidepool.llm.words import span_hashes

LETTER, NUMBER, SPACE, OTHER, END = 1, 2, 3, 0, 4
# Characters with the Unicode property White_Space.
SPACES = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
# Endings that both patterns split from a word after an apostrophe.
ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")


UNKNOWN = 5


@functools.cache
def _python_classes() -> np.ndarray:
    """The class of every code point by Python's tables; ``UNKNOWN`` are those it has no entry for."""
    kinds = {"L": LETTER, "N": NUMBER, "Cn": UNKNOWN}
    names = (unicodedata.category(chr(i)) for i in range(0x110000))
    return np.fromiter((kinds.get(name, kinds.get(name[0], OTHER)) for name in names), np.uint8, 0x110000)


def _newer() -> np.ndarray:
    """Code points unknown to Python that a newer Unicode version may have filled. Planes 4 to 13 are empty."""
    unknown = np.flatnonzero(_python_classes() == UNKNOWN)
    return unknown[(unknown < 0x40000) | (unknown >= 0xE0000)]


@functools.cache
def _classes() -> np.ndarray:
    table = np.where(_python_classes() == UNKNOWN, np.uint8(OTHER), _python_classes())
    # The tokenizers library has tables of its own; ask it about newer characters.
    for newer in np.array_split(_newer(), 50):
        text = "".join(map(chr, newer))
        for name, kind in {"L": LETTER, "N": NUMBER}.items():
            runs = pre_tokenizers.Split(Regex(rf"\p{{{name}}}+"), "removed", invert=True)
            for _, (first, last) in runs.pre_tokenize_str(text):
                table[newer[first:last]] = kind
    table[SPACES] = SPACE
    return table


def has_newer_characters(text: str) -> bool:
    """Whether a text holds a character that Python's own tables don't know."""
    return bool((_python_classes()[np.frombuffer(text.encode("utf-32-le"), np.uint32)] == UNKNOWN).any())


def load(path: str) -> Tokenizer:
    """A tokenizer file without truncation and padding, single-threaded as Spark runs the tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class SpecialTokens:
    """The vocabulary's special tokens, which the library finds in the raw text before anything else."""

    def __init__(self, tokenizer: Tokenizer):
        self.ids = {t.content: np.array([i], np.uint32) for i, t in tokenizer.get_added_tokens_decoder().items()}
        self.pattern = re.compile("(" + ("|".join(map(re.escape, self.ids)) or "(?!)") + ")")

    def encode_around(self, texts: list[str], encode) -> list[np.ndarray]:
        """Ids of all texts, where ``encode`` sees only the text between special tokens."""
        parts = [self.pattern.split(t) for t in texts]
        found = iter(encode([plain for part in parts for plain in part[::2]]))
        return [next(found) if len(part) == 1 else
                np.concatenate([self.ids[p] if i % 2 else next(found) for i, p in enumerate(part)]) for part in parts]


def cuts(texts: list[str], attach_space: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, start and end of each word in them, and the bounds of each text's words.

    Words are runs of letters, of digits and of other characters, and endings
    after an apostrophe. With ``attach_space`` a blank belongs to the word after
    it, other white space is a word too, and digits stay together; otherwise
    white space is dropped and each digit is a word.
    """
    joined = "\n".join([*texts, ""])
    data = np.frombuffer(joined.encode(), np.uint8)
    chars = data if joined.isascii() else np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    ends = np.cumsum([len(t) + 1 for t in texts]) - 1
    kind = _classes()[chars]
    kind[ends] = END
    start = np.ones(len(kind) + 1, bool)
    start[1:-1] = kind[1:] != kind[:-1]
    apostrophe = np.flatnonzero((chars[:-1] == 39) & start[:-2] & (kind[1:] == LETTER)) if len(kind) > 1 else ends[:0]
    if attach_space:
        last = np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] != SPACE) & (kind[1:] != END))
        start[last] = True
        start[last[chars[last] == 32] + 1] = False
        apostrophe = apostrophe[start[apostrophe]]
    else:
        start[:-1] |= kind == NUMBER
    for ending in ENDINGS:
        at = apostrophe[apostrophe + len(ending) < len(chars)]
        for k, char in enumerate(ending, 1):
            at = at[chars[at + k] == ord(char)]
        start[at + 1] = False
        start[at + 1 + len(ending)] = True
    first = np.flatnonzero(start)
    keep = kind[first[:-1]] != END
    if not attach_space:
        keep &= kind[first[:-1]] != SPACE
    begin, stop = first[:-1][keep], first[1:][keep]
    bounds = np.searchsorted(begin, np.concatenate([[0], ends + 1]))
    if chars is not data:
        at = np.zeros(len(chars) + 1, np.int64)
        np.cumsum(1 + (chars > 0x7F) + (chars > 0x7FF) + (chars > 0xFFFF), out=at[1:])
        begin, stop = at[begin], at[stop]
    return data, begin, stop, bounds


@functools.cache
def _byte_names() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    moved = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(0x100 + i) for i, b in enumerate(moved)}


def named(raw: bytes) -> str:
    """Bytes as a byte-level vocabulary writes them."""
    return raw.decode("latin-1").translate(_byte_names())


@functools.cache
def _named_bytes() -> dict[str, int]:
    return {name: b for b, name in _byte_names().items()}


def unnamed(token: str) -> bytes:
    """The bytes behind a token of a byte-level vocabulary."""
    return bytes(map(_named_bytes().__getitem__, token))


class Cache:
    """Ids of the distinct byte spans seen so far, at most about ``limit`` of them."""

    def __init__(self, encode, limit: int = 300_000):
        self.encode, self.limit = encode, limit
        self.clear()

    def clear(self) -> None:
        self.hashes, self.at, self.size = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
        self.ids = np.empty(0, np.uint32)

    def look_up(self, data: np.ndarray, begin: np.ndarray, stop: np.ndarray, salt: np.ndarray | None = None):
        """The ids of all spans in a row, and the number of ids of each. Spans differ by ``salt`` too."""
        hashes = span_hashes(data, begin, stop)
        if salt is not None:
            hashes ^= salt.astype(np.uint64)
        distinct, first, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.hashes) > self.limit:
            self.clear()
        where = np.searchsorted(self.hashes, distinct)
        known = np.zeros(len(distinct), bool)
        inside = where < len(self.hashes)
        known[inside] = self.hashes[where[inside]] == distinct[inside]
        if not known.all():
            new = first[~known]
            raw = data.tobytes()
            found = self.encode([raw[a:b] for a, b in zip(begin[new].tolist(), stop[new].tolist())],
                                None if salt is None else salt[new])
            size = np.fromiter(map(len, found), np.int64, len(found))
            flat = np.fromiter((i for ids in found for i in ids), np.uint32, size.sum())
            at = len(self.ids) + np.cumsum(size) - size
            self.hashes = np.insert(self.hashes, where[~known], distinct[~known])
            self.at, self.size = np.insert(self.at, where[~known], at), np.insert(self.size, where[~known], size)
            self.ids = np.concatenate([self.ids, flat])
            where = np.searchsorted(self.hashes, distinct)
        at, size = self.at[where][inverse], self.size[where][inverse]
        total = np.cumsum(size)
        steps = np.arange(total[-1] if len(total) else 0) + np.repeat(at - total + size, size)
        return self.ids[steps], size
