"""Token ids against the tokenizer itself, packing as an exact round trip, length answers against brute force."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from riskweave.llm import packing, tokens


@pytest.fixture(scope="module")
def texts():
    """Invented texts of very different lengths, many of one length, and odd ones."""
    draw = random.Random(3)
    words = ["the", "straße", "naïve", "x1", "don't", "日本語", "🙂", "a,b", "\n", "  ", "<|endoftext|>", "%%%"]
    made = [" ".join(draw.choices(words, k=draw.choice([1, 5, 40, 300, 1500]))) for _ in range(120)]
    return made + ["equal length"] * 60 + [None, "", " ", "  lead", "trail  ", "a\0b", "tab\tand\r\nline"]


@pytest.fixture(scope="module")
def ids(texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return [e.ids for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_ids_are_the_tokenizers(texts, ids):
    token_ids = tokens.encoder(tokens.default_ranks())
    assert [np.frombuffer(token_ids(t or ""), "<u4").tolist() for t in texts] == ids


def test_very_long_white_space():
    token_ids = tokens.encoder(tokens.default_ranks())
    short, long = (np.frombuffer(token_ids("a" + " " * n + "b\n"), "<u4").tolist() for n in (9, 3_000_000))
    assert long[0] == short[0] and long[-2:] == short[-2:] and set(long[1:-2]) == set(short[1:-2])


def test_packing_round_trip(spark, texts, ids):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(7)
    pieces = packing.pack(docs).collect()
    whole = {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        piece = np.frombuffer(p.ids, "<u4").tolist()
        assert p.length == len(piece) > 0 and p.start == len(whole.setdefault(p.doc_id, []))
        whole[p.doc_id] += piece
    assert whole == {i: [*x, packing.END_OF_DOCUMENT] for i, x in enumerate(ids)}
    assert all(p.doc_tokens == len(whole[p.doc_id]) for p in pieces)
    ends = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends.get(p.sequence_id, 0)
        ends[p.sequence_id] = p.offset + p.length
    short = [n for n in ends.values() if n != 2048]
    assert len(set(short)) == len(short) and all(n < 2048 and n & (n - 1) == 0 for n in short)
    assert packing.pack(docs.limit(0)).collect() == []


def test_length_answers(spark, texts, ids):
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    lengths = np.array([len(x) for x in ids])
    found = tokens.length_histogram(tokens.count_tokens(docs)).collect()
    assert sorted(r.context_limit for r in found) == sorted(set(lengths.tolist()))
    for r in found:
        longer = lengths[lengths > r.context_limit]
        assert (r.documents, r.longer_documents, r.longer_tokens) == ((lengths == r.context_limit).sum(), len(longer), longer.sum())
        assert (r.total_tokens, r.truncated_tokens) == (lengths.sum(), np.minimum(lengths, r.context_limit).sum())
        assert r.fitting_share == pytest.approx((lengths <= r.context_limit).mean())
