"""Prepares a text corpus for language-model training: from raw documents to token ids.

Each stage takes (spark, docs, folder), with the labels and the benchmark in ``folder``, and works on all documents that the
stage before it kept. All stages but the last return the columns of the documents.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.decontaminate import remove_items
from tidewatch.llm.near_duplicates import keep_one_of_each
from tidewatch.llm.resampling import keep_drawn
from tidewatch.llm.substrings import cut_repeated_substrings
from tidewatch.llm.tokens import encode_texts, tokenizer_json
from tidewatch.session import checkpoint_dir


def _measured(docs: DataFrame) -> DataFrame:
    """``docs`` with n_chars as long as the text now is."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def select_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents unlike those labelled as good."""
    return keep_drawn(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return keep_one_of_each(docs, percent=80)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts passages that stand in several places out of the texts."""
    return _measured(cut_repeated_substrings(docs))


def cut_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts passages of the benchmark out of the texts, and drops documents that consist of them."""
    return _measured(remove_items(docs, spark.read.parquet(f"{folder}/benchmark.parquet")))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces texts by their token ids and what those decode to."""
    return encode_texts(docs, tokenizer_json())


STAGES = [
    ("quality", select_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_substrings", cut_repeats),
    ("benchmark", cut_benchmark),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``folder``'s documents. Each result but the last is written below the shared checkpoint folder and read
    again, so a lost executor costs one stage at most."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    base = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4()}"
    for name, stage in STAGES[:-1]:
        stage(spark, docs, folder).write.parquet(f"{base}/{name}")
        docs = spark.read.parquet(f"{base}/{name}")
    return STAGES[-1][1](spark, docs, folder)
