"""Word-piece counts by greedy longest match, in time linear in the length of the text.

The vocabulary is a trie with failure links. Where no piece goes on, a link leads to the state that is reached after the
longest pieces are taken off the front, and a number stored with it says how many those are. So counting never steps back
and never builds a piece. Words are counted once per Python worker and looked up by their hash after that.

Words stand between white space, with A-Z lower-cased. A null text has no words and no pieces.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tidewatch.llm.words import SPACED_LOWER, slices, split_words

END = 255  # stands for the end of a word; no UTF-8 text holds this byte
MAX_WORDS = 400_000


def vocabulary(definition: str) -> set[bytes]:
    """The pieces of a byte-level tokenizer file; pieces that end a word end with the byte END."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    tokenizer = json.loads(definition)
    special = {t["content"] for t in tokenizer["added_tokens"]}
    pieces = set()
    for token in tokenizer["model"]["vocab"].keys() - special:
        body = token.removesuffix("</w>")
        pieces.add(bytes(byte_of[c] for c in body) + bytes([END] * (body != token)))
    return pieces


class PieceCounter:
    """Longest-match automaton. A single byte outside the vocabulary counts as one piece, the end of a word alone as none."""

    def __init__(self, pieces: Iterable[bytes]) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.taken = [0]  # pieces taken off when the state is left through its link
        whole: dict[int, int] = {}
        for piece in {bytes([b]) for b in range(256)}.union(pieces):
            state = 0
            for byte in piece:
                if byte not in self.next[state]:
                    self.next[state][byte] = len(self.next)
                    self.next.append({})
                    self.taken.append(0)
                state = self.next[state][byte]
            whole[state] = int(piece != bytes([END]))
        self.link = [0] * len(self.next)
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for byte, state in self.next[parent].items():
                queue.append(state)
                if state in whole:  # the state's string is a piece itself
                    self.taken[state] = whole[state]
                    continue
                taken, back = self.taken[parent], self.link[parent]
                while byte not in self.next[back]:
                    taken, back = taken + self.taken[back], self.link[back]
                self.taken[state], self.link[state] = taken, self.next[back][byte]

    def count(self, word: bytes) -> int:
        following, link, taken = self.next, self.link, self.taken
        state = total = 0
        for byte in (*word, END):
            while byte not in following[state]:
                total += taken[state]
                state = link[state]
            state = following[state][byte]
        while state:
            total += taken[state]
            state = link[state]
        return total


def count_pieces(docs: DataFrame, definition: str) -> DataFrame:
    """Per document: doc_id, n_words and n_tokens, the word pieces of the whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary(definition))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter, known = PieceCounter(shared.value), {}
        for batch in slices(batches):
            words = split_words(batch["text"], SPACED_LOWER)
            distinct, at, place = np.unique(words.hashes, return_index=True, return_inverse=True)
            if len(known) > MAX_WORDS:
                known = {}
            data, keys = words.raw.tobytes(), distinct.tolist()
            for key, a, b in zip(keys, words.starts[at].tolist(), words.ends[at].tolist()):
                if key not in known:
                    known[key] = counter.count(data[a:b].lower())
            sizes = np.fromiter(map(known.__getitem__, keys), dtype=np.int64, count=len(keys))[place]
            totals = np.diff(np.concatenate(([0], np.cumsum(sizes)))[words.first])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(words.counts(), pa.int64()), pa.array(totals, pa.int64())],
                                             names=["doc_id", "n_words", "n_tokens"])

    schema = T.StructType([docs.schema["doc_id"], *T.StructType.fromDDL("n_words long, n_tokens long")])
    return docs.select("doc_id", "text").mapInArrow(count, schema)
