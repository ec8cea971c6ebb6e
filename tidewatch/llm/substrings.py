"""Exact substring deduplication: every byte inside a long string that also starts somewhere else is removed.

Runs of windows whose anchor occurs again are dealt out by anchor, so all occurrences of a string of WINDOW bytes meet in one
shard. Equal runs are merged before they are sent. Each shard sorts its runs in one suffix array; neighbours that share
WINDOW bytes or more are repeats. The spans found go back to the documents, which are read on their own partitions.

An anchor with more distinct runs than one shard should hold has its windows counted by hash instead, across all tasks.

Equal rows (doc_id and text) repeat each other like any two documents. A null text is empty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewatch.llm.repeats import join_repeated, join_steps, merge_spans, repeated_runs, single_windows, with_row_key
from tidewatch.llm.suffixes import common_prefixes, suffix_array
from tidewatch.llm.words import flat, range_hashes, slices

WINDOW = 200
_GRAM = 32
#: Bytes of runs sorted at once; runs with one anchor stay together, unless they alone could be more.
SHARD_BYTES = 1 << 21
_SEPARATOR = b"\xff"  # in no UTF-8 text


def _bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    raw, offsets = flat(column)
    return raw.astype(np.uint64) + np.uint64(1), offsets


def _run_text(units: np.ndarray) -> Callable[[int, int, bool], bytes]:
    data = (units - np.uint64(1)).astype(np.uint8).tobytes()
    return lambda start, size, crowded: data[start : start + size + WINDOW - 1]


def _windows(runs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    units, offsets = _bytes(runs)
    sizes = np.diff(offsets) - WINDOW + 1
    at = np.arange(sizes.sum()) + np.repeat(offsets[:-1] - np.cumsum(sizes) + sizes, sizes)
    return range_hashes(units, at, at + WINDOW), sizes


def _repeated_windows(texts: list[bytes], copies: np.ndarray) -> list[list[tuple[int, int]]]:
    """For each distinct run: spans [first, end) of bytes in windows that occur again in it, in another run or in a copy."""
    text = np.frombuffer(_SEPARATOR.join([*texts, b""]), np.uint8)
    lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts)) + 1
    array = suffix_array(text)
    same = common_prefixes(text, array, WINDOW) >= WINDOW
    repeated = np.zeros(len(text), dtype=bool)
    repeated[array[same]] = True
    repeated[array[np.flatnonzero(same) - 1]] = True
    repeated |= np.repeat(copies > 1, lengths)
    starts = np.cumsum(lengths) - lengths
    step = np.arange(len(text)) - np.repeat(starts, lengths)
    repeated &= step + WINDOW < np.repeat(lengths, lengths)
    first = np.flatnonzero(repeated & ~np.concatenate(([False], repeated[:-1])))
    last = np.flatnonzero(repeated & ~np.concatenate((repeated[1:], [False])))
    owner = np.searchsorted(starts, first, side="right") - 1
    spans: list[list[tuple[int, int]]] = [[] for _ in texts]
    for i, a, b in zip(owner.tolist(), step[first].tolist(), step[last].tolist()):
        spans[i].append((a, b + WINDOW))
    return spans


def _sort_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of repeats in each distinct run. Rows come sorted by anchor; a shard ends where the anchor changes."""

    def sort(rows: list[tuple[int, int, int, bytes]]) -> pa.RecordBatch:
        spans = _repeated_windows([r[3] for r in rows], np.array([r[2] for r in rows]))
        found = [(r[0], r[1], a, b) for r, own in zip(rows, spans) for a, b in own]
        columns = zip(*found) if found else [[]] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["anchor", "content", "first", "last"])

    shard, size = [], 0
    for batch in batches:
        for row in zip(*(batch[c].to_pylist() for c in ("anchor", "content", "copies", "payload"))):
            if size >= SHARD_BYTES and row[0] != shard[-1][0]:
                yield sort(shard)
                shard, size = [], 0
            shard.append(row)
            size += len(row[3])
    if shard:
        yield sort(shard)


def _count_windows(runs: DataFrame) -> DataFrame:
    """The same spans as from ``_sort_shards``, without bringing the runs of an anchor together."""
    windows = single_windows(runs, _windows)
    again = windows.groupBy("anchor", "window").agg(F.sum("copies").alias("times")).where("times > 1")
    steps = join_repeated(windows, again, "left_semi").groupBy("anchor", "content").agg(F.collect_list("step").alias("steps"))
    return join_steps(steps).select("anchor", "content", F.inline("spans")).withColumn("last", F.col("last") + WINDOW - 1)


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Per row of ``with_row_key`` that holds repeats: the spans (start, end) of their bytes."""
    runs = repeated_runs(docs, _bytes, WINDOW, _GRAM, _run_text, SHARD_BYTES // (2 * WINDOW))
    distinct = runs.groupBy("anchor", "content").agg(
        F.count("*").alias("copies"), F.first("payload").alias("payload"), F.first("crowded").alias("crowded"))
    alone = distinct.where("not crowded").drop("crowded").repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        _sort_shards, "anchor long, content long, first long, last long")
    found = alone.unionByName(_count_windows(distinct.where("crowded").drop("crowded")))
    places = runs.select("anchor", "content", "row", "start").join(found, ["anchor", "content"])
    span = F.struct((F.col("start") + F.col("first")).alias("start"), (F.col("start") + F.col("last")).alias("end"))
    return places.groupBy("row").agg(F.collect_set(span).alias("spans"))


def _cut(data: bytes, spans: list[dict] | None) -> tuple[bytes, int, int]:
    """What is left of a text, the number of bytes removed and the number of removed runs."""
    runs = merge_spans([(s["start"], s["end"]) for s in spans or ()])
    edges = [0, *(e for run in runs for e in run), len(data)]
    return b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])), sum(b - a for a, b in runs), len(runs)


def remove_repeated_substrings(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_bytes, n_removed, n_spans (removed runs) and kept, the remaining bytes joined.

    A cut may fall inside a character, so ``kept`` is binary.
    """
    docs = with_row_key(docs)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [t.as_buffer().to_pybytes() if t.is_valid else b"" for t in batch["text"]]
            kept, removed, spans = zip(*map(_cut, texts, batch["spans"].to_pylist()))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(c, pa.int64()) for c in (list(map(len, texts)), removed, spans)), pa.array(kept, pa.binary())],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    schema = T.StructType([docs.schema["doc_id"], *T.StructType.fromDDL("n_bytes long, n_removed long, n_spans long, kept binary")])
    return docs.join(repeated_spans(docs), "row", "left").select("doc_id", "text", "spans").mapInArrow(cut, schema)


def cut_repeated_substrings(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns and rows; ``text`` loses every repeated substring, and the parts of characters cut by it."""
    columns = [f"_{i}" for i in range(len(docs.columns))]
    doc_id, text = (columns[docs.columns.index(c)] for c in ("doc_id", "text"))
    working = docs.toDF(*columns).withColumn("row", F.xxhash64(doc_id, text))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            at = batch.schema.get_field_index(text)
            texts = [_cut(t.encode(), s)[0].decode(errors="ignore") if s else t
                     for t, s in zip(batch[text].to_pylist(), batch["spans"].to_pylist())]
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type)).select(columns)

    found = working.join(repeated_spans(with_row_key(docs)), "row", "left").select(*columns, "spans")
    return found.mapInArrow(cut, T.StructType([working.schema[c] for c in columns])).toDF(*docs.columns)
