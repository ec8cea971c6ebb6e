"""Quality counts against a plain count, and host verdicts on made-up hosts."""

import random
import re
from collections import Counter

from tidewatch.llm.quality_rules import count_features, judge_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(text):
    text = text or ""
    w = WORD.findall(text)
    triples = Counter(tuple(w[i:i + 3]) for i in range(len(w) - 2))
    again = {i + j for i in range(len(w) - 2) if triples[tuple(w[i:i + 3])] > 1 for j in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(w), sum(map(len, w)), sum(text.count(c) for c in "#*$%&|<>"), len(lines), len(lines) - len(set(lines)), len(again))


def test_counts_equal_plain_counts(spark):
    rng = random.Random(3)
    texts = ["".join(rng.choice(["a", "bé", "c|", " ", " ", "\n", "\t", "日本", "\r\n", " a b c ", " "])
                     for _ in range(rng.randrange(80))) for _ in range(300)]
    texts += [None, "", "\n", "\n\n a\n a\na", " ", "x", "x\n", texts[0], "w " * 50_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "null as source", "1 as n_words")
    got = {r[0]: tuple(r[2:]) for r in count_features(docs).collect()}
    assert got == {i: expected(t) for i, t in enumerate(texts)}


def test_hosts_habit_decides_on_failing_documents_only(spark):
    clean = lambda i: " ".join(f"word{i}x{j}" for j in range(60))
    rows = [(i, "good", clean(i)) for i in range(200)] + [(1000, "good", clean(0) + " #" * 30)]
    rows += [(2000 + i, "bad", clean(i) + (" #" * 30 if i % 2 else "")) for i in range(100)]
    rows += [(3000, None, "too short"), (3001, None, None)]
    kept = {r.doc_id: r.kept for r in judge_documents(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()}
    assert all(kept[i] for i in range(200)) and kept[1000]
    assert [kept[2000 + i] for i in range(4)] == [True, False, True, False]
    assert not kept[3000] and not kept[3001]
    assert judge_documents(spark.createDataFrame([], "doc_id long, source string, text string")).count() == 0
