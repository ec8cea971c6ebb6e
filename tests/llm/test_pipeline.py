"""The whole corpus pipeline on the smallest synthetic corpus and on odd rows."""

import os

import corpus_pipeline
from tidewatch.llm.decontaminate import contamination_report
from tidewatch.llm.near_duplicates import near_duplicates


def test_stages(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{data_dir}/labels.parquet").collect()}
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stage(spark, docs, data_dir).cache()
        assert docs.schema.names == before.schema.names
        kept.append({r.doc_id: r.text for r in docs.collect()})
    good = [d for d, q in labels.items() if q == 1]
    assert sum(d in kept[0] for d in good) > 0.98 * len(good)
    assert near_duplicates(spark.createDataFrame(list(kept[1].items()), "doc_id long, text string")).where("not kept").count() == 0
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    assert contamination_report(docs, items).where("n_hit > 0").count() == 0
    assert all(r.n_chars == len(r.text) for r in docs.collect())


def test_run(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    rows = corpus_pipeline.run(spark, folder).collect()
    assert rows and all(len(r.ids) > 0 or r.decoded == "" for r in rows)
