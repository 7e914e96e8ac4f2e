"""Ids equal those of the tokenizers library for whole texts, and files keep them in order."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidepool.llm import bpe, token_files
from tidepool.session import scratch_path


def made_up():
    rng = random.Random(3)
    parts = ["don't", "'s", "''s", "'re", "'real", " 'll", "x'll9", "12", "3½", "٣", "É", "é", "é", "ΣΑΣ", "İI", "ß", "日本語", "🙂🙂",
             " ", "  ", "\n", "\n\n", "\t", " ", " ", "\x1c", "\x00", "!?", "--", "_", "the", " over", "THE", "ﬁ", "</w>", "Ġ", "zxq", "​"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(40))) for _ in range(400)]
    return texts + [None, "", " ", "a" * 3000, "a<|endoftext|> b", "<|startoftext|>", "x " * 500_000, "it's", "it's"]


def library(file):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], file))
    return tokenizer, [tokenizer.encode(t or "", add_special_tokens=False).ids for t in made_up()]


def test_forced_cuts_keep_ids(spark):
    tokenizer, wanted = library("word_bpe_49k.json")
    docs = spark.createDataFrame(list(enumerate(made_up())), "doc_id bigint, text string").selectExpr("*", "0 as ids")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = bpe.encode(docs, path)
    got = {r.doc_id: r.ids for r in encoded.collect()}
    for i, text in enumerate(made_up()):
        assert got[i] == wanted[i], repr(text)[:200]
    decoded = {r.doc_id: r.text for r in bpe.decode(encoded, path).collect()}
    assert decoded == {i: tokenizer.decode(ids, skip_special_tokens=False) for i, ids in enumerate(wanted)}


@pytest.mark.parametrize("file, encoder", [("word_bpe_49k.json", bpe.ForcedCutEncoder), ("byte_bpe_50k.json", token_files.ByteLevelEncoder)])
def test_every_character(file, encoder):
    """In groups of characters and beside letters, digits and signs."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], file)
    chars = [chr(i) for i in [*range(0xD800), *range(0xE000, 0x32400), *range(0xE0000, 0xE0200)]]
    texts = ["".join(f"a{c}1{c} {c}." for c in chars[i:i + 50]) for i in range(0, len(chars), 50)]
    wanted = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    for text, ids, want in zip(texts, encoder(path).encode(texts), wanted):
        assert ids.tolist() == want.ids, ascii(text)


def test_special_tokens_are_split_off():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["<|endoftext|>", "one<|endoftext|><|startoftext|> Two's", "<|endoftext|", "x <|ENDOFTEXT|>y", "a<|startoftext|>"]
    wanted = [t.ids for t in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert [ids.tolist() for ids in bpe.ForcedCutEncoder(path).encode(texts)] == wanted


def test_some_words_are_cut():
    own = bpe.ForcedCutEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    data, starts, ends, last, bounds = own.fragments(["zxqj the", ""])
    assert len(starts) > 2 and last.sum() == 2 and bounds.tolist() == [0, len(starts), len(starts)]


@pytest.mark.parametrize("n", [0, 1, None])
def test_files_hold_all_ids_in_order(spark, n):
    wanted = library("byte_bpe_50k.json")[1][:n]
    rows = list(enumerate(made_up()))[:n]
    random.Random(1).shuffle(rows)
    out = scratch_path(spark, "tokens")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_tokens(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(5), out, path)
    got = sorted(token_files.token_offsets(spark, out).collect())
    start = 0
    assert len(got) == len(wanted)
    for row, ids in zip(got, wanted):
        ids = [*ids, 0]
        assert tuple(row)[1:] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())), row
        start += len(ids)
    some = token_files.read_tokens(spark, out, 3, 5).collect()
    assert {r.doc_id: r.ids for r in some} == {i: [*ids, 0] for i, ids in enumerate(wanted) if 3 <= i <= 5}
