"""BPE encoding and decoding with reuse of chunks that documents share.

A text is cut where its content says so: before the white space that follows a word. Each chunk is known by its rolling
hash and encoded once per Python worker, which keeps its chunks from task to task, however many documents hold it. Not every tokenizer allows every cut, so each
kind of join is tried: both sides are encoded apart and together. If the two ways disagree, texts with such a join are
repaired by encoding them whole. The result equals encoding every text whole.

Nulls are encoded like empty texts. A worker keeps at most MAX_CHUNKS encoded chunks and then starts over.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Tokenizer

from tidewatch.llm.words import SPACED, range_hashes, slices, split_words

MAX_CHUNKS = 2_000_000
#: Bytes on either side of a cut that tell kinds of joins apart, and bytes that are encoded to try one.
EDGE, REACH = 2, 24


def tokenizer_json(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """The tokenizer file's content; the folder defaults to the environment's TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class ChunkEncoder:
    """Encodes texts through a store of encoded chunks."""

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks are the parallelism
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.joins: dict[int, bool] = {}
        self._clear()

    def _clear(self) -> None:
        self.keys = np.empty(0, dtype=np.uint64)  # sorted hashes of the chunks, and the slot of each
        self.slots = np.empty(0, dtype=np.int32)
        self.ids = np.empty(1 << 16, dtype=np.int32)
        self.ends = np.zeros(1, dtype=np.int64)  # slot i holds ids[ends[i]:ends[i + 1]]

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _store(self, places: np.ndarray, keys: np.ndarray, ids: list[list[int]]) -> None:
        """Adds sorted new keys, which belong before ``places`` in the known ones."""
        ends = self.ends[-1] + np.cumsum(np.fromiter(map(len, ids), dtype=np.int64, count=len(ids)))
        while len(ids) and ends[-1] > len(self.ids):
            self.ids = np.concatenate((self.ids, np.empty_like(self.ids)))
        if len(ids):
            self.ids[self.ends[-1] : ends[-1]] = np.fromiter(chain.from_iterable(ids), dtype=np.int32)
        self.slots = np.insert(self.slots, places, np.arange(len(self.slots), len(self.slots) + len(keys), dtype=np.int32))
        self.keys = np.insert(self.keys, places, keys)
        self.ends = np.concatenate((self.ends, ends))

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All token ids, joined, and the offset at which those of each text start (one more at the end)."""
        words = split_words(column, SPACED)
        last = np.zeros(len(words.ends) + 1, dtype=bool)
        last[words.first[1:] - 1] = True  # without words, the mark falls on another text's last word or on the spare place
        cuts = np.sort(np.concatenate((words.offsets, words.ends[~last[:-1]])), kind="stable")  # two sorted runs
        cuts = cuts[np.diff(cuts, prepend=-1) > 0]
        hashes = range_hashes(words.raw.astype(np.uint64) + 1, cuts[:-1], cuts[1:])
        first = np.searchsorted(cuts, words.offsets)
        order = np.argsort(hashes, kind="stable")
        new = np.diff(hashes[order], prepend=~hashes[order[:1]]) != 0
        keys, at = hashes[order][new], order[new]
        place = np.empty(len(order), dtype=np.int64)
        place[order] = np.cumsum(new) - 1
        if len(self.keys) + len(keys) > MAX_CHUNKS:
            self._clear()
        spots = np.searchsorted(self.keys, keys)
        missing = np.ones(len(keys), dtype=bool)
        inside = spots < len(self.keys)
        missing[inside] = self.keys[spots[inside]] != keys[inside]
        data, edges = words.raw.tobytes(), cuts.tolist()
        self._store(spots[missing], keys[missing], self._encode([data[edges[i] : edges[i + 1]].decode() for i in at[missing].tolist()]))

        slots = self.slots[np.searchsorted(self.keys, keys)][place]
        begins, sizes = self.ends[slots], self.ends[slots + 1] - self.ends[slots]
        ends = np.concatenate(([0], np.cumsum(sizes)))
        ids = self.ids[np.repeat(begins - ends[:-1], sizes) + np.arange(ends[-1])]
        offsets = ends[first]
        inner = np.ones(len(cuts), dtype=bool)
        inner[first] = inner[-1] = False
        inner = np.flatnonzero(inner)  # chunks that follow another of their text
        bad = inner[~self._safe(words.raw, cuts[inner])]
        if len(bad):
            parts = np.split(ids, offsets[1:-1])
            for text in np.unique(np.searchsorted(first, bad, side="right") - 1).tolist():
                parts[text] = np.array(self._encode([column[text].as_py()])[0], dtype=np.int32)
            ids, offsets = np.concatenate(parts), np.concatenate(([0], np.cumsum([len(p) for p in parts])))
        return ids, offsets

    def _safe(self, raw: np.ndarray, cuts: np.ndarray) -> np.ndarray:
        """Whether a text may be cut at each place. Places with the same EDGE bytes around them are tried once."""
        padded = np.concatenate((np.zeros(EDGE, np.uint8), raw, np.zeros(EDGE, np.uint8))).astype(np.uint64)
        around = np.zeros(len(cuts), dtype=np.uint64)
        for i in range(2 * EDGE):
            around = around << np.uint64(8) | padded[cuts + i]
        kinds, at, place = np.unique(around, return_index=True, return_inverse=True)
        new = [(k, c) for k, c in zip(kinds.tolist(), cuts[at].tolist()) if k not in self.joins]
        if new:
            sides = [(_whole(raw[max(0, c - REACH) : c]), _whole(raw[c : c + REACH])) for _, c in new]
            left, right = (self._encode([s[i] for s in sides]) for i in (0, 1))
            both = self._encode([a + b for a, b in sides])
            self.joins.update((k, a + b == ab) for (k, _), a, b, ab in zip(new, left, right, both))
        return np.fromiter(map(self.joins.__getitem__, kinds.tolist()), dtype=bool, count=len(kinds))[place]


def _whole(raw: np.ndarray) -> str:
    """The characters that lie whole within these bytes."""
    return raw.tobytes().decode(errors="ignore")


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> ChunkEncoder:
    """This process's encoder, with the chunks that earlier tasks have encoded."""
    return ChunkEncoder(definition)


def encode_texts(docs: DataFrame, definition: str) -> DataFrame:
    """``docs`` with ``ids`` (token ids of the whole text) and ``decoded`` (those ids decoded again) in place of the text and of any
    columns of these names."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(shared.value)
        for batch in slices(batches):
            ids, offsets = encoder.encode(batch["text"])
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))
            flat, edges = ids.tolist(), offsets.tolist()
            decoded = encoder.tokenizer.decode_batch([flat[a:b] for a, b in zip(edges, edges[1:])], skip_special_tokens=False)
            others = batch.select(kept)
            yield pa.RecordBatch.from_arrays([*others.columns, lists, pa.array(decoded, pa.string())],
                                             names=[*others.schema.names, "ids", "decoded"])

    kept = [c for c in docs.columns if c not in ("text", "ids", "decoded")]
    return docs.select(*kept, "text").mapInArrow(encode, T.StructType([*(docs.schema[c] for c in kept), *T.StructType.fromDDL("ids array<int>, decoded string")]))
