"""Toxicity and quality selection on held-out rows of the synthetic corpus, and on odd rows."""

import os

import pytest
from pyspark.sql import functions as F

from tidewatch.llm.queries import quality_resampling, toxicity_scores
from tidewatch.llm.resampling import keep_drawn, kth_largest, resample
from tidewatch.llm.toxicity import fit, score


@pytest.fixture(scope="module")
def corpus(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    return folder, spark.read.parquet(f"{folder}/labels.parquet")


def test_toxicity_on_held_out_documents(spark, corpus):
    rows = toxicity_scores(spark, corpus[0]).join(corpus[1], "doc_id").where("held_out").collect()
    toxic = [r.score for r in rows if r.toxic == 1]
    clean = [r.score for r in rows if r.toxic == 0]
    higher = sum(a > b for a in toxic for b in clean) / (len(toxic) * len(clean))
    assert higher > 0.95
    assert sum(s >= 0.5 for s in clean) < 0.01 * len(clean)
    assert sum(s >= 0.5 for s in toxic) > 0.75 * len(toxic)


def test_resampling_keeps_good_and_drops_bad_documents(spark, corpus):
    rows = quality_resampling(spark, corpus[0]).join(corpus[1], "doc_id").collect()
    good = [r.kept for r in rows if r.quality == 1]
    bad = [r.kept for r in rows if r.quality == 0]
    assert sum(good) > 0.99 * len(good) and sum(bad) < 0.05 * len(bad)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, "a b c d", 0), (1, "a b c d", 0), (2, None, 1), (None, "", 2), (3, "x", None), (4, "word " * 60_000, 4)],
                                 "doc_id long, text string, draw int")
    labels = spark.createDataFrame([(1, 1, 1), (2, 0, 0), (None, 1, 1), (3, None, None), (1, 1, 1)], "doc_id long, quality int, toxic int")
    assert score(docs, fit(docs, labels.withColumnRenamed("toxic", "label"))).count() == 6
    assert {r.score for r in score(docs, fit(docs, labels.select("doc_id", F.lit(1).alias("label")).limit(0))).collect()} == {0.5}
    assert resample(docs, labels).count() == 6
    assert keep_drawn(docs, labels.limit(0)).collect() == docs.collect()
    assert keep_drawn(docs.limit(0), labels).count() == 0


def test_kth_largest(spark):
    values = [float(i % 700) ** 3 for i in range(3000)]
    table = spark.createDataFrame([(v,) for v in values], "v double")
    for k in (1, 2, 17, 1500, 3000):
        assert kth_largest(table, k, bins=8) == sorted(values)[-k]
