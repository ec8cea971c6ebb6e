"""Repeated passages against a direct search. Texts are made up for the test."""

import random

import pytest

from tidewatch.llm import passages as module
from tidewatch.llm.passages import CROWD, WINDOW, remove_repeated_passages

from .groups import at_most


def expected(docs):
    seen, out = {}, {}
    for doc_id, text in sorted(docs, key=lambda d: d[0]):
        w = (text or "").encode().split()
        gone = set()
        for i in range(len(w) - WINDOW + 1):
            if seen.setdefault(tuple(w[i:i + WINDOW]), (doc_id, i)) != (doc_id, i):
                gone |= set(range(i, i + WINDOW))
        out[doc_id] = (len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone).decode())
    return out


@pytest.mark.parametrize("crowd", [CROWD, 3])
def test_equals_direct_search(spark, monkeypatch, crowd):
    monkeypatch.setattr(module, "CROWD", crowd)
    rng = random.Random(11)
    fresh = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    passages = [fresh(n) for n in (19, 20, 21, 45, 200)] + [["es"] * 70, ["a", "b", "c"] * 20]
    docs = []
    for _ in range(250):
        parts = [rng.choice(passages) if rng.random() < 0.4 else fresh(rng.randrange(30)) for _ in range(rng.randrange(7))]
        words = [w for p in parts for w in p]
        if words and rng.random() < 0.5:
            words[rng.randrange(len(words))] = "edit"
        docs.append(rng.choice([" ", "\n", " \t"]).join(words))
    docs += [None, "", "  ", docs[0], docs[1], docs[1], "x " * 60_000]
    docs = list(zip(rng.sample(range(10_000), len(docs)), docs))
    table = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as row", "2 as start")
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in remove_repeated_passages(table).collect()}
    assert got == expected(docs)


def test_passage_with_many_surroundings_is_spread(spark, monkeypatch):
    monkeypatch.setattr(module, "CROWD", 50)
    monkeypatch.setattr(module, "_compare_paths", at_most(50, module._compare_paths))
    rng = random.Random(12)
    fresh = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    notice = fresh(24)
    docs = [(i, " ".join(fresh(25) + notice[rng.randrange(3):] + fresh(25))) for i in range(300)]
    rows = remove_repeated_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in rows} == expected(docs)


@pytest.mark.parametrize("crowd", [CROWD, 1])
def test_odd_rows(spark, monkeypatch, crowd):
    monkeypatch.setattr(module, "CROWD", crowd)
    text = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (2, None)], "doc_id long, text string")
    rows = sorted((r.doc_id or 0, r.n_removed) for r in remove_repeated_passages(docs).collect())
    assert rows == [(0, 0), (1, 30), (1, 30), (2, 0)]
    assert remove_repeated_passages(docs.limit(0)).count() == 0
