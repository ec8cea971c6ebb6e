"""Chunked encoding against encoding whole texts, for tokenizers that allow and that forbid the cuts."""

import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tidewatch.llm import tokens
from tidewatch.llm.tokens import ChunkEncoder, encode_texts, tokenizer_json

PARTS = ["the", " ", "  ", "\n", "\t", "Don't", "é", "é", "́", "日本語", " ", "​", "12", "!!", "<|endoftext|>", "Σ", "ing", "̸", "'s", " a"]


def texts(seed):
    rng = random.Random(seed)
    return [None, "", " ", "\n\n", "x", "word " * 30_000] + ["".join(rng.choices(PARTS, k=rng.randrange(40))) for _ in range(400)]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoding_equals_whole_texts(name, monkeypatch):
    definition = tokenizer_json(name)
    whole, encoder = Tokenizer.from_str(definition), ChunkEncoder(definition)
    monkeypatch.setattr(tokens, "MAX_CHUNKS", 900)
    for seed in range(6):
        rows = texts(seed)
        ids, offsets = encoder.encode(pa.array(rows))
        for i, text in enumerate(rows):
            assert ids[offsets[i] : offsets[i + 1]].tolist() == whole.encode(text or "", add_special_tokens=False).ids, repr(text)


def test_unsafe_joins_are_repaired(monkeypatch):
    definition = tokenizer_json()
    encoder, whole = ChunkEncoder(definition), Tokenizer.from_str(definition)
    plain = encoder._encode
    # A made-up tokenizer that writes "a b" as one token.
    monkeypatch.setattr(encoder, "_encode", lambda t: [[7] if "a b" in x else ids for x, ids in zip(t, plain(t))])
    ids, offsets = encoder.encode(pa.array(["c a b", "c b"]))
    assert ids.tolist() == [7, *whole.encode("c b", add_special_tokens=False).ids]


def test_columns(spark):
    docs = spark.createDataFrame([(1, "The cat.", "x"), (None, None, None)], "doc_id long, text string, other string")
    rows = encode_texts(docs, tokenizer_json()).collect()
    assert [(r.doc_id, r.other, r.decoded) for r in rows] == [(1, "x", "the</w> cat</w> .</w>"), (None, None, "")]
    assert encode_texts(docs.limit(0), tokenizer_json()).count() == 0


def test_columns_named_like_the_result_are_replaced(spark):
    docs = spark.createDataFrame([(1, "one two", "x", 5), (2, None, "y", 6)], "doc_id long, text string, ids string, decoded int")
    rows = encode_texts(docs, tokenizer_json()).collect()
    assert {r.doc_id: (r.ids[:1], bool(r.decoded)) for r in rows} == {1: (rows[0].ids[:1] or rows[1].ids[:1], True), 2: ([], False)} and rows[0].__fields__ == ["doc_id", "ids", "decoded"]
