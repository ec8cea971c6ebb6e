"""Near-duplicate documents by SetSketch registers.

A document is its set of five-word shingles. Documents with equal sets are one class from the start, so groups of copies
cost no comparisons. Each class gets a SetSketch: per register the smallest of exponentially distributed hashes, kept on an
exponential scale. Classes that agree on all registers of a band share a bucket.

Comparing all pairs of a bucket would grow with its square, so two rounds compare less and still miss no link between
bucket mates. First, each member meets one member chosen per bucket: the likelihood of both sketches estimates their
similarity, pairs far below the threshold are left out, and the others are confirmed on full sets. Links are joined into
components. Second, members outside the main component of a bucket are compared with the rest of it, in bounded blocks.

With 24 bands of 5 registers, a pair with a similarity of 85 % shares no bucket once in a million times; at 80 %, once in 14,000.

Nulls and texts without words have an empty set and are linked with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewatch.llm.components import components
from tidewatch.llm.words import SPACED_LOWER, mix, range_hashes, slices, split_words
from tidewatch.session import materialize

SHINGLE = 5
PERCENT = 85
BANDS, ROWS = 24, 5
REGISTERS = BANDS * ROWS
#: Estimates this far below the threshold rule a pair out: over five standard errors of the estimate.
MARGIN = 0.2
#: Sets on either side of a block of comparisons, and shingles compared at once.
BLOCK, _COLUMNS = 1000, 2048
#: Shingles that the sets on either side of a block hold together, on average.
BLOCK_SHINGLES = 1_000_000
_BASE, _RATE, _TOP = 1.001, 20.0, (1 << 16) - 1  # scale, rate and largest value of registers
_random = np.random.RandomState(20)
_FACTORS = _random.randint(0, 1 << 31, REGISTERS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_MASKS = _random.randint(0, 1 << 32, REGISTERS, dtype=np.uint32)


def _shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, sorted, joined, and the offset at which those of each text start."""
    words = split_words(column, SPACED_LOWER)
    at, hashes = words.windows(SHINGLE)
    short = np.flatnonzero((words.counts() > 0) & (words.counts() < SHINGLE))
    whole = range_hashes(words.hashes, words.first[short], words.first[short + 1])
    text = np.concatenate((words.text_of()[at], short))
    hashes = np.concatenate((hashes, whole))
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.ones(len(text), dtype=bool)
    new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    return hashes[new], np.searchsorted(text[new], np.arange(len(column) + 1))


def sketch(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """SetSketch registers, one row for each non-empty set hashes[starts[i]:starts[i + 1]]. Sketches of two sets merge by
    taking the larger register."""
    values = (hashes >> np.uint64(32)).astype(np.uint32)
    least = np.stack([np.minimum.reduceat((values ^ mask) * factor, starts) for mask, factor in zip(_MASKS, _FACTORS)], axis=1)
    smallest = -np.log1p(-(least + 0.5) / 2**32) / _RATE
    return np.clip(np.floor(1 - np.log(smallest) / np.log(_BASE)), 0, _TOP).astype(np.uint16)


def similarity(one: np.ndarray, other: np.ndarray, sizes: np.ndarray, other_sizes: np.ndarray) -> np.ndarray:
    """Likeliest Jaccard similarity of pairs of sets, given their registers and sizes, on a grid of steps of 0.02."""
    more, less = (one > other).sum(axis=1)[:, None], (one < other).sum(axis=1)[:, None]
    share = (sizes / (sizes + other_sizes))[:, None]
    grid = np.arange(0, 1.001, 0.02)[None, :]
    chance = lambda x: -np.log1p(-np.maximum(x, 1e-9) * (_BASE - 1) / _BASE) / np.log(_BASE)
    up, down = chance(share - (1 - share) * grid), chance(1 - share - share * grid)
    equal = np.maximum(1 - up - down, 1e-9)
    likelihood = more * np.log(up) + less * np.log(down) + (REGISTERS - more - less) * np.log(equal)
    return grid[0][np.argmax(likelihood, axis=1)]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set size, class key, registers and buckets of each text."""
    for batch in slices(batches):
        hashes, offsets = _shingles(batch["text"])
        sizes, filled = np.diff(offsets), np.flatnonzero(np.diff(offsets))
        keys, registers, buckets = ([None] * batch.num_rows for _ in range(3))
        if len(filled):
            starts = offsets[:-1][filled]
            sums = np.stack([np.add.reduceat(mix(hashes ^ np.uint64(c)), starts) for c in (0, 0x5851F42D4C957F2D)], axis=1)
            table = sketch(hashes, starts)
            bands = table.astype(np.uint64).ravel()
            edges = np.arange(len(filled) * BANDS) * ROWS
            shared = mix(range_hashes(bands, edges, edges + ROWS) + np.tile(np.arange(BANDS, dtype=np.uint64), len(filled)))
            for i, key, row, own in zip(filled.tolist(), sums, table, shared.view(np.int64).reshape(-1, BANDS)):
                keys[i], registers[i], buckets[i] = key.tobytes(), row.tobytes(), own
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["text_key"], pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
             pa.array(registers, pa.binary()), pa.array(buckets, pa.list_(pa.int64()))],
            names=["doc_id", "text_key", "n_shingles", "key", "registers", "buckets"])


def _links(pairs: DataFrame, classes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of class keys whose full sets are similar enough."""

    def likely_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pairs whose sketches don't rule out a link."""
        for batch in batches:
            if batch.num_rows:
                one, other = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint16).reshape(-1, REGISTERS) for c in ("ra", "rb"))
                estimate = similarity(one, other, np.asarray(batch["na"]), np.asarray(batch["nb"]))
                yield batch.select(["a", "b"]).filter(pa.array(estimate >= percent / 100 - MARGIN))

    side = lambda k: classes.select(F.col("key").alias(k), F.col("registers").alias(f"r{k}"), F.col("n_shingles").alias(f"n{k}"))
    sized = pairs.join(side("a"), "a").join(side("b"), "b").where(f"100 * least(na, nb) >= {percent} * greatest(na, nb)")
    likely = sized.mapInArrow(likely_pairs, "a binary, b binary")
    full = lambda k: sets.select(F.col("key").alias(k), F.col("items").alias(f"s{k}"))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            same = []
            for one, other in zip(batch["sa"], batch["sb"]):
                one, other = (np.frombuffer(x.as_buffer(), np.uint64) for x in (one, other))
                both = len(one) + len(other) - len(np.union1d(one, other))
                same.append(100 * both >= percent * (len(one) + len(other) - both))
            yield batch.select(["a", "b"]).filter(pa.array(same, pa.bool_()))

    return materialize(likely.join(full("a"), "a").join(full("b"), "b").mapInArrow(verify, "a binary, b binary"))


def _compare(group: pa.Table, percent: int) -> pa.Table:
    """Labels (a, b) that a block of members apart from the main component links, directly or through each other.

    Intersections are counted for all pairs at once, as a product of membership matrices.
    """
    apart = np.asarray(group["apart"])
    codes, labels = np.unique(np.array(group["label"].to_pylist(), dtype=object), return_inverse=True)
    sets = [np.frombuffer(x, np.uint64) for x in group["items"].to_pylist()]
    sizes = np.fromiter(map(len, sets), np.int64)
    owner = np.repeat(np.arange(len(sets)), sizes)
    vocabulary, item = np.unique(np.concatenate(sets), return_inverse=True)
    shared = (np.bincount(item[apart[owner]], minlength=len(vocabulary)) > 0) & (np.bincount(item[~apart[owner]], minlength=len(vocabulary)) > 0)
    column = np.cumsum(shared) - 1
    used = shared[item]
    order = np.argsort(column[item[used]], kind="stable")
    row, column = owner[used][order], column[item[used]][order]
    both = np.zeros((apart.sum(), (~apart).sum()), dtype=np.float32)
    for first in range(0, int(shared.sum()), _COLUMNS):
        a, b = np.searchsorted(column, (first, first + _COLUMNS))
        member = np.zeros((len(sets), _COLUMNS), dtype=np.float32)
        member[row[a:b], column[a:b] - first] = 1
        both += member[apart] @ member[~apart].T
    union = sizes[apart][:, None] + sizes[~apart][None, :] - both
    one, other = np.nonzero((100 * both >= percent * union) & (labels[apart][:, None] != labels[~apart][None, :]))
    pairs = np.unique(np.stack([labels[apart][one], labels[~apart][other]], axis=1), axis=0)
    root = list(range(len(codes)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    kept = []
    for a, b in pairs.tolist():
        if (x := find(a)) != (y := find(b)):
            root[x] = y
            kept.append((codes[a], codes[b]))
    return pa.table([pa.array([p[i] for p in kept], pa.binary()) for i in (0, 1)], names=["a", "b"])


def _late_links(named: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between bucket mates (bucket, key, n_shingles, label) that still carry different labels.

    Members outside their bucket's main component are compared with all members of the bucket, in blocks of at most about
    BLOCK by BLOCK sets or BLOCK_SHINGLES shingles on either side, so no task grows with a bucket. Only links that join components leave a task.
    """
    sizes = named.groupBy("bucket", "label").agg(F.struct(F.count("*").alias("count"), "label", F.sum("n_shingles").alias("shingles")).alias("part"))
    main = sizes.groupBy("bucket").agg(F.max("part").alias("main"), F.count("*").alias("labels"), F.sum("part.count").alias("size"),
                                       F.sum("part.shingles").alias("shingles")).where("labels > 1")
    parts = lambda size, shingles: F.greatest(F.ceil(size / BLOCK), F.ceil(shingles / BLOCK_SHINGLES))
    split = named.join(main, "bucket").withColumns({"rows": parts(F.col("size") - F.col("main.count"), F.col("shingles") - F.col("main.shingles")),
                                                    "columns": parts(F.col("size"), F.col("shingles"))})
    own = lambda n: F.pmod(F.xxhash64("key"), F.col(n)).alias("own")
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1)).alias("every")
    apart = split.where("label != main.label").select("bucket", "key", "label", F.lit(True).alias("apart"), own("rows"), every("columns")) \
        .withColumnsRenamed({"own": "i", "every": "j"})
    mates = split.select("bucket", "key", "label", F.lit(False).alias("apart"), own("columns"), every("rows")) \
        .withColumnsRenamed({"own": "j", "every": "i"})
    blocks = apart.unionByName(mates).join(sets, "key").select("bucket", "i", "j", "apart", "label", "items")
    return materialize(blocks.groupBy("bucket", "i", "j").applyInArrow(lambda group: _compare(group, percent), "a binary, b binary"))


def _text_key() -> Column:
    return F.unhex(F.md5("text")).alias("text_key")


def _full_sets(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """Key and sorted shingles of each class, computed again from the text that stands for it."""

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            hashes, offsets = _shingles(batch["text"])
            items = [hashes[a:b].tobytes() for a, b in zip(offsets, offsets[1:])]
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(items, pa.binary())], names=["key", "items"])

    texts = docs.select(_text_key(), "text").dropDuplicates(["text_key"])  # copies go before the shuffle
    return texts.join(classes.select("text_key", "key"), "text_key").mapInArrow(shingle, "key binary, items binary")


def near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Per document: doc_id, text_key (a digest of the text), n_shingles, component_id and kept.

    Documents are linked if their sets' intersection is at least ``percent`` % of their union. component_id is the smallest doc_id
    that links lead to, the document's own included; kept marks the document with that id.
    """
    texts = docs.select("doc_id", _text_key(), "text")
    rows = materialize(texts.mapInArrow(_rows, T.StructType([docs.schema["doc_id"], *T.StructType.fromDDL(
        "text_key binary, n_shingles long, key binary, registers binary, buckets array<long>")])))
    narrow = rows.select("doc_id", "text_key", "n_shingles", "key")
    classes = rows.where("key is not null").drop("doc_id").dropDuplicates(["key"])
    members = classes.select("key", "n_shingles", F.explode("buckets").alias("bucket"))
    chosen = members.groupBy("bucket").agg(F.count("*").alias("size"), F.min_by("key", F.xxhash64("key", "bucket")).alias("chosen"))
    members = materialize(members.join(chosen.where("size > 1"), "bucket").select("bucket", "key", "n_shingles", "chosen"))
    live = materialize(classes.join(members.select("key").distinct(), "key", "left_semi").drop("buckets"))
    sets = materialize(_full_sets(docs, live))

    pair = (F.least("key", "chosen").alias("a"), F.greatest("key", "chosen").alias("b"))
    links = _links(members.where("key != chosen").select(*pair).distinct(), live, sets, percent)
    labels = components(links)
    named = members.join(labels, members.key == labels.node, "left").select("bucket", "key", "n_shingles", F.coalesce("label", "key").alias("label"))
    labels = components(links.unionByName(_late_links(named, sets, percent)))

    first = narrow.where("key is not null").groupBy("key").agg(F.min("doc_id").alias("first")) \
        .join(labels.withColumnRenamed("node", "key"), "key", "left").withColumn("label", F.coalesce("label", "key"))
    smallest = first.groupBy("label").agg(F.min("first").alias("component_id"))
    named = first.select("key", "label").join(smallest, "label").select("key", "component_id")
    component = F.when(F.col("key").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")
    return narrow.join(named, "key", "left").select("doc_id", "text_key", "n_shingles", component) \
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def keep_one_of_each(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``docs`` with all columns and one document of each group of near-duplicates.

    Repeated rows of a document (equal doc_id and text) count as copies, so one row stays.
    """
    columns = [f"_{i}" for i in range(len(docs.columns))]
    doc_id, text = (columns[docs.columns.index(c)] for c in ("doc_id", "text"))
    kept = near_duplicates(docs, percent).where("kept").select("doc_id", "text_key").distinct()
    working = docs.toDF(*columns).withColumn("row_id", F.col(doc_id)).withColumn("row_key", F.unhex(F.md5(text)))
    same = working.row_id.eqNullSafe(kept.doc_id) & working.row_key.eqNullSafe(kept.text_key)
    return working.join(kept, same, "left_semi").dropDuplicates(["row_id", "row_key"]).select(*columns).toDF(*docs.columns)
