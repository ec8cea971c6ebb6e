"""Repeated word passages: every window of words that also starts earlier in the corpus is removed.

The windows are the edges of a de Bruijn graph over words. A run of windows with one anchor is a path without branches as
long as all its occurrences read alike; they are merged into one row with the coordinates of the first, its source. Paths
with the same anchor meet in one shard, where their windows are compared. Source coordinates (doc_id, row, word) decide which
occurrence is the first, and joins carry the verdict back to every occurrence. An anchor with more than CROWD paths has no
shard: the first place of each of its windows is an aggregate by the window's hash.

Order: documents without an id come first; different texts under one id are ordered by a hash. Rows that are equal in id and
text are one document, so neither repeats the other. A null text has no words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewatch.llm.repeats import join_repeated, join_steps, merge_spans, repeated_runs, single_windows, with_row_key
from tidewatch.llm.words import SPACED, flat, mix, range_hashes, slices, split_words

WINDOW = 20
_GRAM = 5
_BYTES = 6
#: Paths with one anchor that are compared in one task.
CROWD = 5000


def _words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(column, SPACED)
    return words.hashes, words.first


def _window_hashes(units: np.ndarray) -> Callable[[int, int, bool], bytes]:
    """Six bytes of each window's hash: enough, as only windows with the same anchor are compared. All eight if it is crowded."""
    at = np.arange(max(0, len(units) - WINDOW + 1))
    whole = range_hashes(units, at, at + WINDOW)
    short = np.ascontiguousarray(whole.view(np.uint8).reshape(-1, 8)[:, :_BYTES])
    return lambda start, size, crowded: (whole if crowded else short)[start : start + size].tobytes()


def _whole_hashes(paths: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    raw, offsets = flat(paths)
    return raw.view(np.uint64), np.diff(offsets) // 8


def _late_windows(paths: pa.Table) -> pa.RecordBatch:
    """Per path: spans [first, last) of windows that stand earlier in another path, or in this one."""
    anchor, row, start = (np.asarray(paths[c]) for c in ("anchor", "row", "start"))
    documents = list(zip(paths["doc_id"].to_pylist(), row.tolist()))
    rank = {d: i for i, d in enumerate(sorted(set(documents), key=lambda d: (d[0] is not None, d)))}
    order = np.fromiter(map(rank.__getitem__, documents), dtype=np.int64, count=len(documents))
    data = np.frombuffer(b"".join(paths["payload"].to_pylist()), np.uint8).reshape(-1, _BYTES)
    hashes = np.zeros((len(data), 8), dtype=np.uint8)
    hashes[:, :_BYTES] = data
    size = np.fromiter(map(len, paths["payload"].to_pylist()), dtype=np.int64) // _BYTES
    path = np.repeat(np.arange(len(size)), size)
    step = np.arange(len(path)) - np.repeat(np.cumsum(size) - size, size)
    window = hashes.view(np.uint64).ravel() + mix(anchor.view(np.uint64))[path]
    by = np.lexsort((start[path] + step, order[path], window))
    late = np.zeros(len(path) + 1, dtype=bool)
    late[by[1:][window[by][1:] == window[by][:-1]]] = True
    edge = step == 0
    first = np.flatnonzero(late[:-1] & (edge | ~np.concatenate(([False], late[:-2]))))
    last = np.flatnonzero(late[:-1] & (np.append(edge[1:], True) | ~late[1:]))
    spans = pa.StructArray.from_arrays([pa.array(step[first]), pa.array(step[last] + 1)], names=["first", "last"])
    offsets = np.searchsorted(path[first], np.arange(len(size) + 1))
    return pa.RecordBatch.from_arrays(
        [*(paths[c].combine_chunks() for c in ("anchor", "content", "row", "start")), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), spans)],
        names=["anchor", "content", "source", "source_start", "late"])


def _compare_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by anchor; a comparison ends where the anchor changes."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        for part in slices(iter([batch]), "payload"):
            anchors = np.asarray(part["anchor"])
            if held and np.asarray(held[-1]["anchor"])[-1] != anchors[-1]:
                cut = int(np.searchsorted(anchors, anchors[-1]))
                yield _late_windows(pa.Table.from_batches([*held, part.slice(0, cut)]))
                held = [part.slice(cut)]
            else:
                held.append(part)
    if held:
        yield _late_windows(pa.Table.from_batches(held))


def _first_places(paths: DataFrame) -> DataFrame:
    """The same rows as from ``_compare_paths``, without bringing the paths of an anchor together."""
    place = F.struct("doc_id", "row", (F.col("start") + F.col("step")).alias("word"))
    windows = single_windows(paths, _whole_hashes).withColumn("place", place).drop("doc_id")
    first = windows.groupBy("anchor", "window").agg(F.min("place").alias("earliest"), F.count("*").alias("times")).where("times > 1")
    late = F.col("times").isNotNull() & ~F.col("place").eqNullSafe(F.col("earliest"))
    # Each path keeps a row, as its copies are late even if it is not.
    kept = join_repeated(windows, first, "left").where(late | (F.col("step") == 0))
    steps = kept.groupBy("anchor", "content", F.col("row").alias("source"), F.col("start").alias("source_start")).agg(
        F.collect_list(F.when(late, F.col("step"))).alias("steps"))
    return join_steps(steps).withColumnRenamed("spans", "late")


def late_spans(docs: DataFrame) -> DataFrame:
    """Per row of ``with_row_key`` that repeats something: the spans (start, end) of words that stand earlier elsewhere."""
    runs = repeated_runs(docs, _words, WINDOW, _GRAM, _window_hashes, CROWD)
    paths = runs.groupBy("anchor", "content").agg(
        F.min(F.struct("doc_id", "row", "start")).alias("first"), F.first("payload").alias("payload"), F.first("crowded").alias("crowded"))
    of = lambda kind: paths.where(kind).select("anchor", "content", "first.*", "payload")
    compared = of("not crowded").repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        _compare_paths, "anchor long, content long, source long, source_start long, late array<struct<first: long, last: long>>")
    found = compared.unionByName(_first_places(of("crowded")))
    places = runs.select("anchor", "content", "row", "start", "size").join(found, ["anchor", "content"])
    whole = F.array(F.struct(F.lit(0).cast("long").alias("first"), F.col("size").alias("last")))
    own = (F.col("row") == F.col("source")) & (F.col("start") == F.col("source_start"))
    spans = places.select("row", "start", F.explode(F.when(own, F.col("late")).otherwise(whole)).alias("span"))
    span = F.struct((F.col("start") + F.col("span.first")).alias("start"), (F.col("start") + F.col("span.last") + WINDOW - 1).alias("end"))
    return spans.groupBy("row").agg(F.collect_set(span).alias("spans"))


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_words, n_removed and kept (the remaining words, joined by one space)."""
    docs = with_row_key(docs)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            totals, removed, kept = [], [], []
            for text, spans in zip(batch["text"], batch["spans"]):
                words = text.as_buffer().to_pybytes().split() if text.is_valid else []
                runs = merge_spans([(s["start"], s["end"]) for s in spans.as_py() or ()])
                totals.append(len(words))
                removed.append(sum(b - a for a, b in runs))
                for a, b in reversed(runs):
                    del words[a:b]
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                                             names=["doc_id", "n_words", "n_removed", "kept"])

    schema = T.StructType([docs.schema["doc_id"], *T.StructType.fromDDL("n_words long, n_removed long, kept string")])
    return docs.join(late_spans(docs), "row", "left").select("doc_id", "text", "spans").mapInArrow(cut, schema)
