"""Passages that occur more than once in a corpus: where they may lie, and how to cut them out.

Any two equal windows (runs of a fixed number of words or bytes) hold the same smallest hashed n-gram. Neighbouring windows
mostly share it, so a text falls into short runs of windows, each known by that n-gram, its anchor. Only runs whose anchor
occurs again can hold a repeated window. This filter is exact, and it sends one narrow row per run through a shuffle instead
of one per window.

Runs with one anchor can be compared in one task, unless the anchor is crowded: a passage that stands in a large share of all
documents, each time with other text around it, has about one distinct run per document. The windows of such runs are dealt
out by their own hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewatch.llm.words import mix, range_hashes, slices

#: Hashed units (words or bytes) of a text column, and the offset at which those of each text start.
Split = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

#: From the units of some texts: the payload of a run, given its start, size and whether its anchor is crowded.
Payload = Callable[[np.ndarray], Callable[[int, int, bool], bytes]]

#: Hashes of the windows in a column of payloads, and how many each payload has.
Windows = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


@dataclass
class Runs:
    """Runs of windows with one anchor: text, first window, number of windows, anchor, and whether the anchor stands there
    more than once, as in periodic text."""

    text: np.ndarray
    start: np.ndarray
    size: np.ndarray
    anchor: np.ndarray
    periodic: np.ndarray


def find_runs(units: np.ndarray, offsets: np.ndarray, window: int, gram: int) -> Runs:
    """The runs of every text; positions count from the first text."""
    n, reach = len(units), window - gram + 1  # n-grams per window
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    at = np.flatnonzero(offsets[text + 1] - np.arange(n) >= window)
    if not len(at):
        return Runs(*(np.empty(0, np.int64) for _ in range(3)), np.empty(0, np.uint64), np.empty(0, bool))
    grams = range_hashes(units, np.arange(n - gram + 1), np.arange(gram, n + 1))
    least, span = grams, 1
    while 2 * span <= reach:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    rest = reach - span
    least = np.minimum(least[: len(least) - rest], least[rest:])[at]
    new = np.ones(len(at), dtype=bool)
    new[1:] = (least[1:] != least[:-1]) | (at[1:] != at[:-1] + 1) | (text[at[1:]] != text[at[:-1]])
    first = np.flatnonzero(new)
    size = np.diff(np.append(first, len(at)))
    start, anchor = at[first], least[first]
    spans = size + reach - 1
    edges = np.cumsum(spans) - spans
    inside = np.repeat(start - edges, spans) + np.arange(spans.sum())
    times = np.add.reduceat((grams[inside] == np.repeat(anchor, spans)).astype(np.int32), edges)
    return Runs(text[start], start, size, anchor, times > 1)


def _pairs(text: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """One number for each (text, anchor); a rare clash only adds a candidate."""
    return mix(anchor.view(np.uint64) ^ mix(text.astype(np.uint64) + np.uint64(1)))


def with_row_key(docs: DataFrame) -> DataFrame:
    """doc_id, text and row, a hash that names the row; equal rows share it."""
    return docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), "text")


def repeated_runs(docs: DataFrame, split: Split, window: int, gram: int, payload: Payload, crowd: int) -> DataFrame:
    """Runs whose anchor occurs again: doc_id, row, anchor, content (a hash of all units), start, size, periodic, crowded, payload.

    ``docs`` comes from ``with_row_key``. An anchor with more than ``crowd`` runs is crowded; long periodic runs count as several.
    """
    reach = window - gram + 1

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            runs = find_runs(*split(batch["text"]), window, gram)
            row = np.asarray(batch["row"])[runs.text]
            times = np.where(runs.periodic, 1 + -(-runs.size // reach), 1)
            yield pa.RecordBatch.from_arrays([pa.array(runs.anchor.view(np.int64)), pa.array(row), pa.array(times)],
                                             names=["anchor", "row", "times"])

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            units, offsets = split(batch["text"])
            runs = find_runs(units, offsets, window, gram)
            own = _pairs(runs.text, runs.anchor.view(np.int64))
            few, many = (np.isin(own, _pairs(np.repeat(np.arange(batch.num_rows), np.asarray(batch[c].value_lengths())),
                                             np.asarray(batch[c].flatten()))) for c in ("anchors", "crowded"))
            keep = np.flatnonzero(few | many)
            crowded = many[keep]
            text, start, size = runs.text[keep], runs.start[keep], runs.size[keep]
            content = range_hashes(units, start, start + size + window - 1)
            cut = payload(units)
            values = [cut(*run) for run in zip(start.tolist(), size.tolist(), crowded.tolist())]
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"].take(pa.array(text)), pa.array(np.asarray(batch["row"])[text]), pa.array(runs.anchor[keep].view(np.int64)),
                pa.array(content.view(np.int64)), pa.array(start - offsets[text]), pa.array(size), pa.array(runs.periodic[keep]),
                pa.array(crowded), pa.array(values, pa.binary())],
                names=["doc_id", "row", "anchor", "content", "start", "size", "periodic", "crowded", "payload"])

    found = docs.select("row", "text").mapInArrow(anchors, "anchor long, row long, times long")
    again = found.groupBy("anchor").agg(F.sum("times").alias("times")).where("times > 1") \
        .select("anchor", (F.col("times") > crowd).alias("many"))
    wanted = found.select("anchor", "row").join(again, "anchor").groupBy("row").agg(
        F.collect_set(F.when(~F.col("many"), F.col("anchor"))).alias("anchors"), F.collect_set(F.when(F.col("many"), F.col("anchor"))).alias("crowded"))
    schema = T.StructType([docs.schema["doc_id"], *T.StructType.fromDDL(
        "row long, anchor long, content long, start long, size long, periodic boolean, crowded boolean, payload binary")])
    return docs.join(wanted, "row").select("doc_id", "row", "text", "anchors", "crowded").mapInArrow(candidates, schema)


def single_windows(runs: DataFrame, windows: Windows) -> DataFrame:
    """One row for each window of each run: the columns of ``runs`` but payload, step (windows before it) and window, its hash."""
    columns = [c for c in runs.columns if c != "payload"]

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "payload"):
            hashes, sizes = windows(batch["payload"])
            run = pa.array(np.repeat(np.arange(len(sizes)), sizes))
            step = np.arange(len(hashes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            yield pa.RecordBatch.from_arrays([*(batch[c].take(run) for c in columns), pa.array(step), pa.array(hashes.view(np.int64))],
                                             names=[*columns, "step", "window"])

    return runs.mapInArrow(split, T.StructType([*(runs.schema[c] for c in columns), *T.StructType.fromDDL("step long, window long")]))


def join_repeated(windows: DataFrame, repeated: DataFrame, how: str) -> DataFrame:
    """``windows`` joined with one row per (anchor, window) that occurs more than once.

    A common window has a row in ``windows`` for each run that holds it. Spark splits such a key among tasks only if both sides
    are shuffled for the join itself; the third key makes it shuffle the aggregate again.
    """
    keyed = lambda rows: rows.withColumn("pair", F.xxhash64("anchor", "window"))
    return keyed(windows).join(keyed(repeated), ["anchor", "window", "pair"], how).drop("pair")


def join_steps(runs: DataFrame) -> DataFrame:
    """``runs`` with the array ``steps`` replaced by ``spans``, their stretches [first, last) without gaps."""
    columns = [c for c in runs.columns if c != "steps"]
    kind = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[{"first": a, "last": b} for a, b in merge_spans([(s, s + 1) for s in steps])] for steps in batch["steps"].to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in columns), pa.array(spans, kind)], names=[*columns, "spans"])

    return runs.mapInArrow(merge, T.StructType([*(runs.schema[c] for c in columns), *T.StructType.fromDDL("spans array<struct<first: long, last: long>>")]))


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted, disjoint and not touching: the same positions as the given spans [start, end)."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged
