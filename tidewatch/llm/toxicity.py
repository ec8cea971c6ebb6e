"""Toxicity scores by FTRL-proximal logistic regression over hashed word n-grams and skip-grams.

Each weight has its own learning rate, and the L1 penalty leaves most weights at exactly zero, so the model is a short list
of (bucket, weight) pairs that can be sent to every executor. It is fitted on at most MAX_EXAMPLES labelled documents, in
one task; scoring reads every document and shuffles nothing.

Nulls: a null text has no words and scores the base rate. Rows with a null label are not learned from.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewatch.llm.words import ALPHANUMERIC_LOWER, range_hashes, slices, split_words

BUCKETS = 1 << 20
MAX_EXAMPLES = 10_000
EPOCHS = 2
ALPHA, BETA, L1, L2 = 1.0, 1.0, 6.0, 1.0
#: Times that a document with label 1 counts: such labels are rare, and missing one is worse than a false alarm.
POSITIVE_WEIGHT = 3.0


def _features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, bucket) pairs of words, neighbouring words and words with one between them; sorted by text.

    Bucket 0 is the intercept of every text.
    """
    words = split_words(column, ALPHANUMERIC_LOWER)
    owner, h, n = words.text_of(), words.hashes, len(column)
    left = np.repeat(words.first[1:], words.counts()) - np.arange(len(h))
    pairs, skips = np.flatnonzero(left >= 2), np.flatnonzero(left >= 3)
    skipped = range_hashes(np.stack([h[skips], h[skips + 2]], axis=1).ravel() + np.uint64(1),
                           2 * np.arange(len(skips)), 2 * np.arange(len(skips)) + 2)
    buckets = np.concatenate([h, range_hashes(h, pairs, pairs + 2), skipped]) % np.uint64(BUCKETS - 1) + np.uint64(1)
    text = np.concatenate([owner, owner[pairs], owner[skips]]).astype(np.uint64)
    key = np.unique(np.concatenate([text * np.uint64(BUCKETS) + buckets, np.arange(n, dtype=np.uint64) * np.uint64(BUCKETS)]))
    return (key // np.uint64(BUCKETS)).astype(np.int64), (key % np.uint64(BUCKETS)).astype(np.int64)


def _train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Weights other than zero, learned from rows of text and label in the order given."""
    examples = []
    for batch in slices(batches):
        owner, buckets = _features(batch["text"])
        cuts = np.searchsorted(owner, np.arange(batch.num_rows + 1))
        examples += [(buckets[a:b].astype(np.int32), y) for a, b, y in zip(cuts, cuts[1:], batch["label"].to_pylist())]
    z, squares = np.zeros(BUCKETS), np.zeros(BUCKETS)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        own = z[at]
        shrunk = np.sign(own) * np.maximum(np.abs(own) - L1, 0)
        return -shrunk / ((BETA + np.sqrt(squares[at])) / ALPHA + L2)

    for _ in range(EPOCHS):
        for at, label in examples:
            w = weights(at)
            gradient = (1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label) * (POSITIVE_WEIGHT if label else 1)
            total = squares[at] + gradient * gradient
            z[at] += gradient - (np.sqrt(total) - np.sqrt(squares[at])) / ALPHA * w
            squares[at] = total
    final = weights(slice(None))
    used = np.flatnonzero(final)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(final[used])], names=["bucket", "weight"])


def fit(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Weights by bucket, learned from ``labels`` (doc_id, label 0 or 1) and the texts of ``docs``.

    Of more than MAX_EXAMPLES labelled documents, those with the smallest hashes of their id are used.
    """
    order = [F.xxhash64("doc_id"), "doc_id"]
    chosen = labels.where("label is not null and doc_id is not null").groupBy("doc_id") \
        .agg(F.max("label").cast("int").alias("label")).orderBy(*order).limit(MAX_EXAMPLES)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # bounded by MAX_EXAMPLES
    rows = texts.repartition(1).sortWithinPartitions(*order, F.xxhash64("text")).select("text", "label") \
        .mapInArrow(_train, "bucket long, weight double").collect()  # at most BUCKETS rows
    model = np.zeros(BUCKETS)
    for bucket, weight in rows:
        model[bucket] = weight
    return model


def score(docs: DataFrame, model: np.ndarray) -> DataFrame:
    """Per document: doc_id and score, the probability of label 1."""
    used = np.flatnonzero(model)
    shared = docs.sparkSession.sparkContext.broadcast((used, model[used]))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros(BUCKETS)
        weights[shared.value[0]] = shared.value[1]
        for batch in slices(batches):
            owner, buckets = _features(batch["text"])
            sums = np.bincount(owner, weights=weights[buckets], minlength=batch.num_rows)
            scores = 1 / (1 + np.exp(-np.clip(sums, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores)], names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(
        apply, T.StructType([docs.schema["doc_id"], T.StructField("score", T.DoubleType())]))
