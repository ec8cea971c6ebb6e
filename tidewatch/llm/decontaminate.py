"""Benchmark decontamination: finds passages of test items inside training documents and removes them.

The test items' words form one generalised suffix automaton. Every document streams through it word by word while the
automaton keeps the longest run of words that also stands in an item. Where that run holds a whole window (``window``
consecutive item words, or all words of a shorter item), the window's words are hits.

The items are a stated query set: they pass through the driver in blocks of at most BLOCK_WORDS words, one automaton
each, so memory is bounded however many items there are. Documents are never shuffled.

Nulls: a null text has no words. An item without an id still marks words but is not counted as an item.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewatch.llm.words import ALPHANUMERIC_LOWER, slices, split_words
from tidewatch.session import checkpoint_dir

WINDOW = 10
BLOCK_WORDS = 200_000
_MARK = T.StructType([T.StructField("first", T.IntegerType()), T.StructField("last", T.IntegerType()),
                      T.StructField("items", T.ArrayType(T.StringType()))])


class ItemAutomaton:
    """Generalised suffix automaton over the word sequences of test items.

    ``least[s]`` is the match length from which state s holds a window; ``windows[s]`` lists the items with that window.
    """

    def __init__(self, items: list[tuple[str | None, list[int]]], window: int) -> None:
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        order = sorted(range(1, len(self.next)), key=self.length.__getitem__)
        holder = [0] * len(self.next)  # the state, up the links, whose strings include those of window length
        for s in order:
            up = self.link[s]
            holder[s] = s if self.length[up] < window <= self.length[s] else holder[up]
        self.holder = holder
        self.windows: dict[int, set[str]] = {}
        self.short: dict[int, tuple[int, set[str]]] = {}
        for item, words in items:
            s = 0
            for i, word in enumerate(words):
                s = self.next[s][word]
                if i + 1 >= window:
                    self.windows.setdefault(holder[s], set()).add(item)
            if 0 < len(words) < window:
                self.short.setdefault(s, (len(words), set()))[1].add(item)
        never = 1 << 60
        self.least = [never] * len(self.next)
        for s in order:
            own = min(self.short[s][0] if s in self.short else never, window if self.length[s] >= window else never)
            self.least[s] = min(own, self.least[self.link[s]])
        self.shortest = min([len(words) for _, words in items if words] + [window])

    def _extend(self, last: int, word: int) -> int:
        following, link, length = self.next, self.link, self.length
        if word in following[last]:  # an earlier item already holds this string
            there = following[last][word]
            return there if length[there] == length[last] + 1 else self._split(last, word, there)
        state = len(following)
        following.append({})
        link.append(0)
        length.append(length[last] + 1)
        p = last
        while p >= 0 and word not in following[p]:
            following[p][word] = state
            p = link[p]
        if p >= 0:
            there = following[p][word]
            link[state] = there if length[there] == length[p] + 1 else self._split(p, word, there)
        return state

    def _split(self, p: int, word: int, there: int) -> int:
        copy = len(self.next)
        self.next.append(dict(self.next[there]))
        self.link.append(self.link[there])
        self.length.append(self.length[p] + 1)
        self.link[there] = copy
        while p >= 0 and self.next[p].get(word) == there:
            self.next[p][word] = copy
            p = self.link[p]
        return copy

    def marks(self, words: list[int], base: int) -> Iterator[tuple[int, int, set[str]]]:
        """(first word, last word, items) of each window found; positions count from base."""
        following, link, length, least = self.next, self.link, self.length, self.least
        state = matched = 0
        for i, word in enumerate(words):
            step = following[state].get(word)
            while step is None and state:
                state = link[state]
                matched = length[state]
                step = following[state].get(word)
            if step is None:
                continue
            state, matched = step, matched + 1
            if matched >= least[state]:
                yield from self._found(state, matched, base + i)

    def _found(self, state: int, matched: int, at: int) -> Iterator[tuple[int, int, set[str]]]:
        if matched >= self.window:
            yield at - self.window + 1, at, self.windows[self.holder[state]]
        while state > 0:
            size, items = self.short.get(state, (0, None))
            if items and size <= matched:
                yield at - size + 1, at, items
            state = self.link[state]


def _blocks(items: DataFrame, window: int) -> Iterator[tuple[np.ndarray, ItemAutomaton]]:
    """Per block of items: the sorted hashes of its words and the automaton over their places in that list."""

    def built(block: list[tuple[str | None, np.ndarray]]) -> tuple[np.ndarray, ItemAutomaton]:
        known = np.unique(np.concatenate([words for _, words in block]))
        return known, ItemAutomaton([(i, np.searchsorted(known, words).tolist()) for i, words in block], window)

    block, size = [], 0
    for row in items.select(F.col("item_id").cast("string"), "text").where("text is not null").toLocalIterator():
        words = split_words(pa.array([row[1]]), ALPHANUMERIC_LOWER).hashes
        if block and size + len(words) > BLOCK_WORDS:
            yield built(block)
            block, size = [], 0
        if len(words):
            block.append((row[0], words))
            size += len(words)
    if block:
        yield built(block)


def _marker(shared):
    """Adds the marks of one block's automaton to those in the column ``marks``."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, automaton = shared.value
        for batch in slices(batches):
            words = split_words(batch["text"], ALPHANUMERIC_LOWER)
            place = np.minimum(np.searchsorted(known, words.hashes), len(known) - 1)
            found = known[place] == words.hashes
            first = np.zeros(len(found) + 1, dtype=bool)
            first[words.first] = True  # a run of known words ends with its text
            begins = np.flatnonzero(found & (first[:-1] | ~np.concatenate(([False], found))[:-1]))
            ends = np.flatnonzero(found & (first[1:] | ~np.concatenate((found, [False]))[1:])) + 1
            long = ends - begins >= automaton.shortest
            marks = batch["marks"].to_pylist()
            owner = np.searchsorted(words.first, begins[long], side="right") - 1
            for a, b, text in zip(begins[long].tolist(), ends[long].tolist(), owner.tolist()):
                base = a - int(words.first[text])
                marks[text] = marks[text] + [{"first": x, "last": y, "items": sorted(i for i in items if i is not None)}
                                             for x, y, items in automaton.marks(place[a:b].tolist(), base)]
            at = batch.schema.get_field_index("marks")
            yield batch.set_column(at, batch.schema.field(at), pa.array(marks, type=batch.schema.field(at).type))

    return mark


def mark_items(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with ``marks``: one (first word, last word, items) entry for each test-item window in ``text``."""
    spark = docs.sparkSession
    docs = docs.withColumn("marks", F.array().cast(T.ArrayType(_MARK)))
    for count, block in enumerate(_blocks(items, window)):
        if count:  # one automaton in memory at a time
            checkpoint_dir(spark)
            docs = docs.checkpoint()
        docs = docs.mapInArrow(_marker(spark.sparkContext.broadcast(block)), docs.schema)
    return docs


def _covered(marks: list[dict]) -> list[tuple[int, int]]:
    """The marked words as disjoint runs [first, end), in order."""
    runs: list[tuple[int, int]] = []
    for first, last in sorted((m["first"], m["last"]) for m in marks):
        if runs and first <= runs[-1][1]:
            runs[-1] = (runs[-1][0], max(runs[-1][1], last + 1))
        else:
            runs.append((first, last + 1))
    return runs


def contamination_report(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document: doc_id, n_words, n_hit (words inside an item's window) and items (sorted ids, as strings)."""

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            marks = batch["marks"].to_pylist()
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.array(split_words(batch["text"], ALPHANUMERIC_LOWER).counts(), pa.int64()),
                pa.array([sum(b - a for a, b in _covered(m)) for m in marks], pa.int64()),
                pa.array([sorted({i for x in m for i in x["items"]}) for m in marks], pa.list_(pa.string()))],
                names=["doc_id", "n_words", "n_hit", "items"])

    schema = T.StructType([docs.schema["doc_id"], *T.StructType.fromDDL("n_words long, n_hit long, items array<string>")])
    return mark_items(docs.select("doc_id", "text"), items, window).mapInArrow(report, schema)


def remove_items(docs: DataFrame, items: DataFrame, window: int = WINDOW, max_coverage: float = 0.5) -> DataFrame:
    """``docs`` with all columns, without the test items' passages.

    Each run of hit words is cut out of ``text``. A document loses its row if hits cover more than ``max_coverage`` of its
    words. Documents without hits stay as they are.
    """
    columns = docs.columns
    fields = [f"c{i}" for i in range(len(columns))]
    text = fields[columns.index("text")]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            hit = np.flatnonzero(np.asarray(pc.list_value_length(batch["marks"])) > 0)
            if len(hit):
                words = split_words(batch["text"], ALPHANUMERIC_LOWER)
                texts, keep = batch["text"].to_pylist(), np.ones(batch.num_rows, dtype=bool)
                for i in hit.tolist():
                    first, total = int(words.first[i]), int(words.first[i + 1] - words.first[i])
                    runs = _covered(batch["marks"][i].as_py())
                    keep[i] = sum(b - a for a, b in runs) <= max_coverage * total
                    raw, start, parts, done = texts[i].encode(), int(words.offsets[i]), [], 0
                    for a, b in runs:
                        parts.append(raw[done : int(words.starts[first + a]) - start])
                        done = int(words.ends[first + b - 1]) - start
                    texts[i] = b"".join([*parts, raw[done:]]).decode()
                at = batch.schema.get_field_index("text")
                batch = batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))
                batch = batch.filter(pa.array(keep))
            yield batch.drop_columns(["marks"])

    # Working names keep any column of the documents apart from ``marks``.
    renamed = docs.toDF(*fields).withColumnRenamed(text, "text")
    schema = renamed.schema
    return mark_items(renamed, items, window).mapInArrow(cut, schema).toDF(*columns)
