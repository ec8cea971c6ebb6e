"""Near-duplicate groups against all pairs compared directly. Texts are made up for the test."""

import random
import re

import numpy as np

from tidewatch.llm.components import components
from tidewatch.llm.near_duplicates import PERCENT, keep_one_of_each, near_duplicates, similarity, sketch

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text):
    w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i:i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set())


def groups(docs):
    sets = [shingles(t) for _, t in docs]
    root = list(range(len(docs)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(docs)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= PERCENT * len(sets[i] | sets[j]):
                root[find(i)] = find(j)
    least = {}
    for i, (d, _) in enumerate(docs):
        least[find(i)] = min(d, least.get(find(i), d))
    return {d: (len(sets[i]), least[find(i)]) for i, (d, _) in enumerate(docs)}


def edited(rng, words, n):
    words = list(words)
    for _ in range(n):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return words


def test_groups_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr("tidewatch.llm.near_duplicates.BLOCK", 7)  # several blocks per bucket
    rng = random.Random(5)
    docs = []
    for family in range(6):
        chain = [f"w{rng.randrange(3000)}" for _ in range(rng.choice([6, 40, 120, 300]))]
        for _ in range(50):
            docs.append(" ".join(edited(rng, chain, rng.randrange(5))))
            if rng.random() < 0.2:
                chain = edited(rng, chain, 2)
    docs += [None, "", " ", "one two", "ONE  two", "one two three", docs[0].upper(), docs[1], "x " * 40_000]
    docs = list(zip(rng.sample(range(10_000), len(docs)), docs))
    rows = near_duplicates(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == groups(docs)
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows) and len(rows) == len(docs)


def test_one_row_of_each_group_stays(spark):
    text = "a b c d e f g h"
    docs = spark.createDataFrame([(1, text, 1), (1, text, 1), (2, text, 2), (3, None, 3), (None, "", 4), (None, "z", None)],
                                 "doc_id long, text string, key int")
    rows = keep_one_of_each(docs).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in rows) == [(0, ""), (0, "z"), (1, text), (3, "")]
    assert keep_one_of_each(docs.limit(0)).count() == 0


def test_estimate_is_close():
    rng = np.random.RandomState(1)
    items = rng.randint(0, 1 << 63, 3000).astype(np.uint64)
    for share in (0.2, 0.6, 0.9):
        size = int(2000 * (1 + share) / 2)
        one, other = items[:size], items[int(size * (1 - share) / (1 + share) * 1):][:size]
        true = len(np.intersect1d(one, other)) / len(np.union1d(one, other))
        a, b = (sketch(x, np.array([0])) for x in (one, other))
        assert abs(similarity(a, b, np.array([len(one)]), np.array([len(other)]))[0] - true) < 0.15


def test_components_of_a_long_chain_and_a_hub(spark):
    links = [(i, i + 1) for i in range(200)] + [(1000, 1000 + i) for i in range(1, 200)] + [(5, 5)]
    random.Random(2).shuffle(links)
    labels = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    assert labels == {**{i: 0 for i in range(201)}, **{1000 + i: 1000 for i in range(200)}}


def test_very_long_texts_just_below_the_threshold_stay_apart(spark):
    """Sets of 200,000 shingles each, of which one too few is shared; a third text shares enough with the first."""
    shared = [f"s{i}" for i in range(183_787)]
    own = lambda name, n: " ".join(shared + [f"{name}{i}" for i in range(n)])
    docs = spark.createDataFrame([(1, own("a", 16_217)), (2, own("b", 16_217)), (3, own("a", 16_217) + " z")], "doc_id long, text string")
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()} == {1: (200_000, 1), 2: (200_000, 2), 3: (200_001, 1)}
    assert {r.component_id for r in near_duplicates(docs, percent=80).collect()} == {1}
