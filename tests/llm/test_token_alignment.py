"""Token groups and links equal those found by comparing the libraries' own tokens one by one."""

import os
import random
from collections import Counter
from hashlib import sha256

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tidepool.llm import token_alignment
from tidepool.llm.pretokens import unnamed

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def made_up():
    rng = random.Random(9)
    parts = ["don't", " the", "  ", " ", "\n", "\n \n", "\t", "\x00", "é", "日本語", "🙂🙂", "<s>", "</s>", "<|endoftext|>", "<0x41>", "=====", "12,5",
             "unbelievable", " tokenization", "ß", " ", "​", "ﬁ", "İ"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(30))) for _ in range(300)]
    return texts + [None, "", " ", "   ", "\n", "a ", "▁", "with ▁ inside", "a" * 5000, "word " * 60_000, "same text", "same text"]


def plain_alignment(text, tokenizer, model):
    """``(A ids, B ids, links, groups as text)``, all empty if the tokens don't spell the text."""
    nothing = [], [], [], ""
    if not text:
        return nothing
    spell = lambda i: bytes([int(model.id_to_piece(i)[3:-1], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
    sides = []
    for ids, spelling in ((tokenizer.encode(" " + text, add_special_tokens=False).ids, lambda i: unnamed(tokenizer.id_to_token(i))),
                          (model.encode(text), spell)):
        words = [spelling(i) for i in ids]
        if b"".join(words) != (" " + text).encode():
            return nothing
        ends, at = {}, 0
        for k, word in enumerate(words):
            at += len(word)
            ends[at] = k
        sides.append((ids, ends))
    (a, a_ends), (b, b_ends) = sides
    groups, links, i, j = [], [], 0, 0
    for end in sorted(a_ends.keys() & b_ends.keys()):
        groups.append(",".join(map(str, a[i:a_ends[end] + 1])) + "|" + ",".join(map(str, b[j:b_ends[end] + 1])))
        i, j = a_ends[end] + 1, b_ends[end] + 1
        links.append((a[i - 1], b[j - 1]))
    return a, b, links, ";".join(groups)


def test_equals_plain_alignment(spark):
    tokenizer, model = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    tokenizer.encode_special_tokens = True
    texts = made_up()
    wanted = [plain_alignment(t, tokenizer, model) for t in texts]
    counts = Counter(link for *_, links, _ in wanted for link in links)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(5).selectExpr("*", "0 as links", "0 as row")
    found = {r.doc_id: r for r in token_alignment.aligned_documents(docs, *FILES).collect()}
    assert len(found) == len(texts)
    for i, (a, b, links, groups) in enumerate(wanted):
        assert tuple(found[i]) == (
            i, len(a), len(b), len(links), sha256(groups.encode()).hexdigest() if groups else "", len(links),
            sum(counts[link] == most[link[1]] for link in links), sum(counts[link] for link in links)), texts[i]
    lines = {r.doc_id: r.groups for r in token_alignment.align(docs, *FILES).select("doc_id", "groups").collect()}
    assert lines == {i: groups for i, (*_, groups) in enumerate(wanted)}


@pytest.mark.parametrize("rows", [[], [(None, None)], [(1, "▁")]])
def test_no_tokens(spark, rows):
    found = token_alignment.aligned_documents(spark.createDataFrame(rows, "doc_id bigint, text string"), *FILES).collect()
    assert [tuple(r) for r in found] == [(i, 0, 0, 0, "", 0, 0, 0) for i, _ in rows]
