"""Quality selection by importance resampling.

Two generative models over hashed n-grams of word shapes are counted: one from documents marked as good (the target), one
from the whole corpus (the raw text). A document's importance is how much likelier the target makes it. Documents are
drawn without replacement by the Gumbel top-k rule: log importance plus Gumbel noise, largest k first.

A word's shape is the kinds of its first, middle and last byte, its length class, and whether it repeats the word before
it. Shapes carry over to words never seen, in any language, so junk such as tables, shouting or stuttering stands out.

The noise is a hash of the row, so a task that runs again draws the same number. Nulls and empty texts have no n-grams,
hence log importance 0, as likely under either model.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewatch.llm.words import SPACED, Words, mix, range_hashes, slices, split_words
from tidewatch.session import materialize

BUCKETS = 1 << 14
SIZES = (1, 2, 3)
#: Good documents that the target model is counted from, at most; the raw model counts every document.
MAX_EXAMPLES = 20_000
#: Documents whose log importance is below this are not worth drawing; k is the number of all others.
LEAST_LOG_WEIGHT = -10.0

_KIND = np.zeros(256, dtype=np.uint64)
for _first, _last, _kind in ((97, 122, 1), (65, 90, 2), (48, 57, 3), (128, 255, 4)):
    _KIND[_first : _last + 1] = _kind
for _kind, _mark in enumerate(b"#*$%&|<>!?.,;:", start=5):
    _KIND[_mark] = _kind


def _shapes(words: Words) -> np.ndarray:
    first, middle, last = (_KIND[words.raw[at]] for at in (words.starts, (words.starts + words.ends) // 2, words.ends - 1))
    length = np.minimum(words.ends - words.starts, 12).astype(np.uint64)
    again = np.zeros(len(length), dtype=np.uint64)
    again[1:] = words.hashes[1:] == words.hashes[:-1]
    again[words.first[:-1][words.counts() > 0]] = 0
    return mix((((first * 32 + middle) * 32 + last) * 16 + length) * 2 + again)


def _ngrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of each n-gram and the text that holds it."""
    words = split_words(column, SPACED)
    shapes, owner = _shapes(words), words.text_of()
    left = np.repeat(words.first[1:], words.counts()) - np.arange(len(owner))
    starts = [np.flatnonzero(left >= n) for n in SIZES]
    buckets = [range_hashes(shapes, at, at + n) % np.uint64(BUCKETS) for at, n in zip(starts, SIZES)]
    return np.concatenate(buckets).astype(np.int64), owner[np.concatenate(starts)]


def fit_log_ratios(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Log of target over raw probability for each n-gram bucket.

    ``labels`` holds doc_id and quality; quality 1 marks the target. Without any such document all ratios are 0.
    """
    examples = labels.where("quality = 1 and doc_id is not null").select("doc_id").distinct() \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_EXAMPLES).withColumn("target", F.lit(True))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, BUCKETS), dtype=np.int64)
        for batch in slices(batches):
            buckets, owner = _ngrams(batch["text"])
            target = np.asarray(batch["target"].fill_null(False))
            sums[0] += np.bincount(buckets, minlength=BUCKETS)
            sums[1] += np.bincount(buckets[target[owner]], minlength=BUCKETS)
        seen = np.flatnonzero(sums[0])
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(sums[0][seen]), pa.array(sums[1][seen])],
                                         names=["bucket", "raw", "target"])

    marked = docs.select("doc_id", "text").join(F.broadcast(examples), "doc_id", "left").select("text", "target")
    rows = marked.mapInArrow(count, "bucket long, raw long, target long").groupBy("bucket") \
        .agg(F.sum("raw"), F.sum("target")).collect()  # at most BUCKETS rows
    counts = np.zeros((2, BUCKETS))
    for bucket, raw, target in rows:
        counts[:, bucket] = raw, target
    if not counts[1].any():
        return np.zeros(BUCKETS)
    raw, target = np.log((counts + 1) / (counts + 1).sum(axis=1, keepdims=True))
    return target - raw


def _draws(docs: DataFrame, ratios: np.ndarray, keep_text: bool) -> DataFrame:
    """``docs`` with ``log_weight`` and ``draw``, the noisy key of the top-k rule; the text goes unless it is kept."""
    shared = docs.sparkSession.sparkContext.broadcast(ratios)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            buckets, owner = _ngrams(batch["text"])
            sums = np.bincount(owner, weights=shared.value[buckets], minlength=batch.num_rows)
            kept = batch if keep_text else batch.drop_columns(["text"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(sums, pa.float64())],
                                             names=[*kept.schema.names, "log_weight"])

    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 12) + 0.5) / float(1 << 52)
    docs = docs.withColumn("draw", -F.log(-F.log(uniform)))
    kept = [f for f in docs.schema if keep_text or f.name != "text"]
    scored = docs.mapInArrow(score, T.StructType([*kept, T.StructField("log_weight", T.DoubleType())]))
    return scored.withColumn("draw", F.col("draw") + F.col("log_weight"))


def kth_largest(values: DataFrame, k: int, bins: int = 4096) -> float:
    """The k-th largest value of a one-column table, by counting ever finer bins; nothing is sorted or gathered."""
    name = values.columns[0]
    v = F.col(name)
    while True:
        low, high = values.agg(F.min(name), F.max(name)).first()
        if low == high or k <= 1:
            return high
        width = (high - low) / bins
        place = F.least(F.floor((v - F.lit(low)) / F.lit(width)), F.lit(bins - 1)).cast("int")
        counts = dict(values.groupBy(place.alias("place")).count().collect())  # at most ``bins`` rows
        for at in sorted(counts, reverse=True):
            if k <= counts[at]:
                break
            k -= counts[at]
        values = values.where(place == at)


def _threshold(draws: DataFrame) -> float:
    """The smallest key drawn: k is the number of documents whose log importance is at least LEAST_LOG_WEIGHT."""
    k = draws.where(F.col("log_weight") >= LEAST_LOG_WEIGHT).count()
    return kth_largest(draws.select("draw"), k) if k else float("inf")


def resample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: doc_id, log_weight, draw and kept, true for the documents drawn.

    Equal rows draw alike and are kept or dropped together.
    """
    scored = materialize(_draws(docs.select("doc_id", "text"), fit_log_ratios(docs, labels), keep_text=False))
    return scored.select("doc_id", "log_weight", "draw", (F.col("draw") >= _threshold(scored)).alias("kept"))


def keep_drawn(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that ``resample`` draws, with all their columns."""
    ratios = fit_log_ratios(docs, labels)
    least = _threshold(materialize(_draws(docs.select("doc_id", "text"), ratios, keep_text=False)))
    # Working names keep the documents' other columns apart from the scores.
    working = docs.toDF(*(c if c in ("doc_id", "text") else f"_{i}" for i, c in enumerate(docs.columns)))
    return _draws(working, ratios, keep_text=True).where(F.col("draw") >= least).select(*working.columns).toDF(*docs.columns)
