"""Benchmark decontamination against a direct search for every window. All texts are made up for the test."""

import random
import re

from tidewatch.llm.decontaminate import contamination_report, remove_items

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items, window=10):
    doc, hit, found = words(text), set(), set()
    for item, body in items:
        w = words(body)
        size = min(window, len(w))
        for s in range(len(w) - size + 1 if w else 0):
            for i in range(len(doc) - size + 1):
                if doc[i:i + size] == w[s:s + size]:
                    hit |= set(range(i, i + size))
                    found.add(str(item))
    return len(doc), len(hit), sorted(found)


def test_report_equals_direct_search(spark):
    rng = random.Random(7)
    say = lambda n: " ".join(rng.choice(["a", "B", "c", "é", "dd"]) for _ in range(n))
    items = [(i, say(n)) for i, n in enumerate([14, 25, 3, 4, 10, 9, 40, 1])] + [(8, None), (9, ""), (10, "zz-9 a")]
    items.append((11, items[0][1]))
    docs = [(i, say(rng.randrange(60)) + "!" + items[i % 8][1].upper().replace("É", "é") + "\n" + say(9)) for i in range(60)]
    docs += [(100, None), (101, ""), (102, "..."), (None, items[1][1]), (7, docs[7][1]), (103, "ZZ 9, a")]
    got = contamination_report(spark.createDataFrame(docs, "doc_id long, text string"),
                               spark.createDataFrame(items, "item_id long, text string")).collect()
    key = lambda r: (r[0] is None, r[0] or 0)
    want = sorted(((d, *expected(t, items)) for d, t in docs), key=key)
    assert [tuple(r) for r in sorted(got, key=key)] == want


def test_several_blocks_give_the_same_report(spark, monkeypatch):
    items = spark.createDataFrame([(i, " ".join(f"w{i}x{j}" for j in range(12))) for i in range(4)], "item_id long, text string")
    docs = items.selectExpr("item_id as doc_id", "concat('start ', text, ' end') as text")
    whole = contamination_report(docs, items).collect()
    monkeypatch.setattr("tidewatch.llm.decontaminate.BLOCK_WORDS", 13)
    assert contamination_report(docs, items).collect() == whole
    assert [r.n_hit for r in whole] == [12] * 4


def test_removal_cuts_passages_and_keeps_columns(spark):
    item = " ".join(f"q{i}" for i in range(12))
    docs = spark.createDataFrame([(1, "One " * 20 + item + "! tail", 5), (2, item, 6), (3, "clean", 7), (4, None, 8)],
                                 "doc_id long, text string, marks int")
    left = remove_items(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert [tuple(r) for r in left] == [(1, "One " * 20 + "! tail", 5), (3, "clean", 7), (4, None, 8)]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert contamination_report(docs, some).count() == 0
    assert remove_items(some.toDF("doc_id", "text"), some.limit(0)).count() == 1
