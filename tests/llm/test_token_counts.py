"""Piece counts against a plain greedy search for the longest piece."""

import random

from tidewatch.llm.token_counts import END, PieceCounter, count_pieces, vocabulary
from tidewatch.llm.tokens import tokenizer_json


def greedy(word, pieces):
    rest, n = word + bytes([END]), 0
    while rest and rest != bytes([END]):
        size = next((k for k in range(len(rest), 1, -1) if rest[:k] in pieces), 1)
        rest, n = rest[size:], n + 1
    return n


def test_count_equals_greedy_search():
    rng = random.Random(6)
    for _ in range(200):
        pieces = {bytes(rng.choices(b"abc", k=rng.randrange(1, 7))) + bytes([END] * rng.randrange(2)) for _ in range(12)}
        counter = PieceCounter(pieces)
        for _ in range(30):
            word = bytes(rng.choices(b"abcd", k=rng.randrange(1, 20)))
            assert counter.count(word) == greedy(word, pieces), (word, pieces)


def test_documents(spark):
    texts = ["The cat's WORTHLESS", None, "", " \n", "日本語 éa", "the " * 50_000]
    pieces = vocabulary(tokenizer_json())
    rows = count_pieces(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), tokenizer_json()).collect()
    for r, text in zip(sorted(rows), texts):
        words = (text or "").encode().lower().split()
        assert (r.n_words, r.n_tokens) == (len(words), sum(greedy(w, pieces) for w in words))
