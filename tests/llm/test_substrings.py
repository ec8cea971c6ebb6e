"""Substring deduplication against a direct search. Texts are made up for the test."""

import random
from collections import Counter

from tidewatch.llm import substrings
from tidewatch.llm.substrings import WINDOW, cut_repeated_substrings, remove_repeated_substrings

from .groups import at_most


def expected(texts):
    data = [(t or "").encode() for t in texts]
    count = Counter(d[i:i + WINDOW] for d in data for i in range(len(d) - WINDOW + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - WINDOW + 1):
            if count[d[i:i + WINDOW]] > 1:
                gone[i:i + WINDOW] = b"\1" * WINDOW
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(d), sum(gone), runs, bytes(c for c, g in zip(d, gone) if not g)))
    return out


def test_equals_direct_search(spark, monkeypatch):
    monkeypatch.setattr(substrings, "SHARD_BYTES", 20_000)
    rng = random.Random(4)
    fresh = lambda n: "".join(rng.choice("abcdé \n日") for _ in range(n))
    passages = [fresh(n) for n in (100, 150, 199, 260, 900)] + ["es " * 150, "z" * 500, "\0" * 210]
    texts = []
    for _ in range(150):
        text = "".join(rng.choice(passages) if rng.random() < 0.4 else fresh(rng.randrange(120)) for _ in range(rng.randrange(6)))
        at = rng.randrange(len(text) + 1)
        texts.append(text[:at] + rng.choice(["", "!"]) + text[at:])
    texts += [None, "", "x", texts[3], "ab" * 4000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as row", "2 as spans")
    rows = sorted(remove_repeated_substrings(docs).collect())
    assert [(r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows] == expected(texts)


def test_passage_with_many_surroundings_is_spread(spark, monkeypatch):
    monkeypatch.setattr(substrings, "SHARD_BYTES", 20_000)
    monkeypatch.setattr(substrings, "_sort_shards", at_most(50, substrings._sort_shards))
    rng = random.Random(6)
    fresh = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    footer = fresh(230)
    texts = [fresh(rng.randrange(150, 250)) + footer[rng.randrange(3) * 20:] + fresh(rng.randrange(200)) for _ in range(300)]
    rows = sorted(remove_repeated_substrings(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect())
    assert [(r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows] == expected(texts)


def test_odd_rows(spark):
    text = "".join(chr(97 + i * i % 26) + str(i) for i in range(100))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text[5:] + "."), (2, None)], "doc_id long, text string")
    rows = remove_repeated_substrings(docs).collect()
    assert sorted((r.doc_id or 0, r.n_bytes - r.n_removed) for r in rows) == [(0, 1), (1, 0), (1, 0), (2, 0)]
    assert remove_repeated_substrings(docs.limit(0)).count() == 0


def test_columns_stay(spark):
    text = "é" + "".join(chr(97 + i * i % 26) + str(i) for i in range(100))
    docs = spark.createDataFrame([(1, "è" + text, 5), (2, text, 6), (3, "own", 7), (4, None, 8)], "doc_id long, text string, row int")
    rows = sorted(tuple(r) for r in cut_repeated_substrings(docs).collect())
    assert rows == [(1, "è", 5), (2, "", 6), (3, "own", 7), (4, None, 8)]
