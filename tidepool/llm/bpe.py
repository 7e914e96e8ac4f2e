"""Byte-pair encoding and decoding with forced cuts.

Two neighbouring bytes that no vocabulary token holds side by side can never be
merged, so a word may be cut between them before encoding. The fragments are
encoded independently, each distinct one once, and their ids put in a row; the
result equals encoding the whole text. Only the last fragment of a word carries
the vocabulary's end-of-word mark.
"""

from __future__ import annotations

import functools
import unicodedata

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.memory import frugal
from tidepool.llm.pretokens import Cache, SpecialTokens, cuts, has_newer_characters, load, named, unnamed
from tidepool.llm.words import groups

# Arrays over a group's text take some fifty times its size.
TEXTS_AT_ONCE = 250_000


def normalized(text: str, normalizer) -> str:
    """Composed characters in lower case, each on its own (no final sigma).

    Python does it faster than the tokenizer's own ``normalizer``, which is asked only
    about characters that are newer than Python's tables.
    """
    if text.isascii():
        return text.lower()
    if has_newer_characters(text):
        return normalizer.normalize_str(text)
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


class ForcedCutEncoder:
    """Encodes texts as the tokenizer file's own library does."""

    def __init__(self, path: str):
        self.tokenizer = load(path)
        self.special = SpecialTokens(self.tokenizer)
        self.normalizer = self.tokenizer.normalizer
        self.suffix = self.tokenizer.model.end_of_word_suffix or ""
        inner = load(path).model
        inner.end_of_word_suffix = None
        self.models = [inner, self.tokenizer.model]
        self.joined, pairs = np.zeros((256, 256), bool), set()
        for token in self.tokenizer.get_vocab(with_added_tokens=False):
            raw = unnamed(token.removesuffix(self.suffix))
            pairs.update(zip(raw, raw[1:]))
        self.joined[tuple(np.array(list(pairs)).T)] = True
        self.cache = Cache(self._encode)
        size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.tokens = np.array([(self.tokenizer.id_to_token(i) or "").encode() for i in range(size)], object)

    def _encode(self, fragments: list[bytes], last: np.ndarray) -> list[list[int]]:
        return [[t.id for t in self.models[end].tokenize(named(raw))] for raw, end in zip(fragments, last.tolist())]

    def fragments(self, texts: list[str]):
        """Bytes, start, end and last-of-word flag of all fragments, and the bounds of each text's fragments."""
        data, begin, stop, bounds = cuts(texts, attach_space=False)
        inner = np.flatnonzero(~self.joined[data[:-1], data[1:]]) + 1
        word = np.searchsorted(begin, inner, "right") - 1
        inner = inner[(word >= 0) & (inner > begin[word]) & (inner < stop[word])] if len(begin) else inner[:0]
        starts = np.sort(np.concatenate([begin, inner]))
        ends = np.sort(np.concatenate([stop, inner]))
        last = np.ones(len(data) + 1, bool)
        last[inner] = False
        return data, starts, ends, last[ends], np.searchsorted(starts, np.append(begin, len(data))[bounds])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return self.special.encode_around(texts, self._encode_plain)

    def _encode_plain(self, texts: list[str]) -> list[np.ndarray]:
        data, starts, ends, last, bounds = self.fragments([normalized(t, self.normalizer) for t in texts])
        ids, size = self.cache.look_up(data, starts, ends, last)
        at = np.concatenate([[0], np.cumsum(size)])[bounds]
        return [ids[a:b] for a, b in zip(at[:-1], at[1:])]

    def decode(self, ids: np.ndarray) -> bytes:
        """The tokens' own spelling with blanks between them, for vocabularies without a decoder."""
        return b" ".join(self.tokens[ids])


@functools.lru_cache(maxsize=1)
def forced_cut_encoder(path: str) -> ForcedCutEncoder:
    """The encoder of a file with the words it knows, kept by each Python worker from task to task."""
    return ForcedCutEncoder(path)


def encoded_texts(batches, own: ForcedCutEncoder):
    """Ids of every text of ``doc_id, text`` batches: one list of ids and arrays for each group of rows."""
    for batch in batches:
        for first, part in groups(batch.column(1), TEXTS_AT_ONCE):
            yield batch.column(0).slice(first, len(part)), own.encode([t.decode() for t in part])


def _rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))


def encode(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, ids`` for every whole text; null and empty texts have no ids."""
    def run(batches):
        for ids, arrays in encoded_texts(batches, forced_cut_encoder(path)):
            flat = np.concatenate(arrays).astype(np.int32)
            offsets = np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([ids, pa.ListArray.from_arrays(offsets, flat)], names=["doc_id", "ids"])
    return _rows(docs, id_col, text_col).mapInArrow(frugal(run), "doc_id bigint, ids array<int>")


def decode(encoded: DataFrame, path: str) -> DataFrame:
    """``doc_id, text`` from rows of ``doc_id, ids``, every special token spelled out."""
    def run(batches):
        own = forced_cut_encoder(path)
        for batch in batches:
            texts = [own.decode(np.array(x or [], np.int64)).decode() for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["doc_id", "text"])
    return encoded.select("doc_id", "ids").mapInArrow(frugal(run), "doc_id bigint, text string")


def round_trip_digests(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode and decode every text in one pass and return digests of both results.

    ``doc_id, n_tokens, ids_sha256`` (of little-endian 32-bit ids), ``decoded_sha256`` (of UTF-8).
    """
    from hashlib import sha256

    def run(batches):
        own = forced_cut_encoder(path)
        for ids, arrays in encoded_texts(batches, own):
            yield pa.RecordBatch.from_arrays([
                ids, pa.array([len(a) for a in arrays], pa.int64()),
                pa.array([sha256(a.astype("<u4").tobytes()).hexdigest() for a in arrays]),
                pa.array([sha256(own.decode(a)).hexdigest() for a in arrays])],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])
    return _rows(docs, id_col, text_col).mapInArrow(
        frugal(run), "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")
