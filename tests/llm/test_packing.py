"""Packing into power-of-two sequences: an exact round trip against another tokeniser of the same vocabulary."""

import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from pitwall.llm import packing

RANKS = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"
TEXTS = [None, "", "one", "one", "It's 12²  o'clock,\n\n\tnaïve <|endoftext|> 😀", "word and word " * 700, " " * 30_000 + "x" + " " * 20_000]


@pytest.fixture(scope="module")
def by_words():
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def test_sequences_give_back_every_document(spark, by_words):
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(TEXTS)], "length long, text string, ids string")
    out = packing.pack(docs.withColumnRenamed("length", "doc"), "text", RANKS, longest=64, end_token=7, keep=["doc", "ids"]).collect()
    assert len({r["sequence_id"] for r in out}) == len(out)
    pieces = defaultdict(list)
    for r in out:
        assert r["length"] in (1, 2, 4, 8, 16, 32, 64) and len(r["ids"]) == 4 * r["length"]
        pieces[r["doc"]].append((r["start"], np.frombuffer(r["ids"], "<u4").tolist(), r["doc_tokens"]))
    for doc, text in enumerate(TEXTS):
        ids = [token for _, part, _ in sorted(pieces[doc]) for token in part]
        assert ids == [*by_words(text or ""), 7]
        assert {total for _, _, total in pieces[doc]} == {len(ids)}


def test_piece_lengths_are_the_binary_digits():
    for tokens in range(1, 300):
        lengths = packing.piece_lengths(tokens, 32)
        assert sum(lengths) == tokens and lengths == sorted(lengths, reverse=True) and len(lengths) <= tokens // 32 + 5


def test_no_documents_and_a_wrong_limit(spark):
    docs = spark.createDataFrame([], "doc long, text string")
    assert packing.pack(docs, "text", RANKS).count() == 0
    with pytest.raises(ValueError):
        packing.pack(docs, "text", RANKS, longest=1000)


def test_buckets_hold_equal_lengths(spark, tmp_path):
    docs = spark.createDataFrame([("a few words here",), ("more",)], "text string")
    packing.write_buckets(packing.pack(docs, "text", RANKS), str(tmp_path / "buckets"))
    stored = spark.read.parquet(str(tmp_path / "buckets"))
    assert stored.filter("octet_length(ids) != 4 * length").count() == 0 and stored.count() > 1
