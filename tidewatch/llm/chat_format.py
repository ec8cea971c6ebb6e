"""Chat conversations as training samples: one text per conversation, its token ids, and which tokens the loss counts.

A whole conversation is rendered and encoded once. The encoder reports which characters each token covers. Those spans and the
spans of the assistant's texts are both sorted, so a binary search finds the tokens of each text.

Every turn is written as ``<|turn|>role<|text|>text``; ``<|endoftext|>`` closes the conversation. These strings are single
control tokens, so no token covers both a control string and a text. In roles and texts ``<|`` is written as ``<\\|``, with one
more backslash for each that stands there already, so a text can't hold a control string and reads back unchanged.

Turns are ordered by number, null first; equal numbers by role, then text. Null roles and texts are empty. Repeated rows are
repeated turns. A conversation longer than PART_CHARS goes on in further rows, cut between turns; its tokens are those of the
whole text, since control tokens stand at every cut.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer, pre_tokenizers, processors

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|endoftext|>"
ANSWERING = "assistant"
PART_CHARS = 4_000_000
#: Characters that are encoded at once.
BATCH_CHARS = 500_000

_PLAIN = re.compile(r"<(\\*)\|")
_ESCAPED = re.compile(r"<\\(\\*)\|")


def escape(text: str) -> str:
    return _PLAIN.sub(r"<\\\1|", text) if "<" in text else text


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text) if "<" in text else text


def chat_tokenizer(definition: str) -> Tokenizer:
    """A byte-level tokenizer with the control strings as special tokens; new ones take the ids after its vocabulary."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks are the parallelism
    tokenizer = Tokenizer.from_str(definition)
    if not isinstance(tokenizer.pre_tokenizer, pre_tokenizers.ByteLevel):
        raise ValueError("the tokenizer must be a byte-level one, which keeps every character")
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)  # white space belongs to the tokens that hold it
    tokenizer.add_special_tokens([TURN, TEXT, END])
    return tokenizer


def loss_mask(tokens: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Which tokens lie in one of ``texts``. Both are sorted spans (first, end) of characters, one a row."""
    texts = texts[texts[:, 0] < texts[:, 1]]
    first = np.searchsorted(tokens[:, 1], texts[:, 0], side="right")
    end = np.searchsorted(tokens[:, 0], texts[:, 1], side="left")
    steps = np.zeros(len(tokens) + 1, dtype=np.int32)
    np.add.at(steps, first, 1)
    np.add.at(steps, end, -1)
    return np.cumsum(steps[:-1]) > 0


class _Sample:
    """A conversation, or a part of one, while its turns come in."""

    def __init__(self, conversation: int, part: int) -> None:
        self.conversation, self.part, self.pieces, self.size, self.answers = conversation, part, [], 0, []

    def add(self, role: str, text: str) -> None:
        head, body = f"{TURN}{escape(role)}{TEXT}", escape(text)
        if role == ANSWERING:
            self.answers.append((self.size + len(head), self.size + len(head) + len(body)))
        self.pieces += head, body
        self.size += len(head) + len(body)


def _samples(batches: Iterator[pa.RecordBatch]) -> Iterator[_Sample]:
    """The conversations of sorted turns."""
    sample = None
    for batch in batches:
        for conversation, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text"))):
            if sample is not None and (sample.conversation != conversation or sample.size >= PART_CHARS):
                following = sample.part + 1 if sample.conversation == conversation else 0
                if not following:
                    sample.pieces.append(END)
                yield sample
                sample = _Sample(conversation, following)
            elif sample is None:
                sample = _Sample(conversation, 0)
            sample.add(role or "", text or "")
    if sample is not None:
        sample.pieces.append(END)
        yield sample


def format_conversations(turns: DataFrame, definition: str) -> DataFrame:
    """Per conversation of ``turns`` (conv_id, turn, role, text): conv_id, part, formatted, ids and loss, a flag for each id.

    ``definition`` is a byte-level tokenizer's JSON. The parts of a long conversation follow each other in one partition.
    """
    shared = turns.sparkSession.sparkContext.broadcast(definition)
    kind = turns.schema["conv_id"]

    def encode(tokenizer: Tokenizer, samples: list[_Sample]) -> pa.RecordBatch:
        texts = ["".join(s.pieces) for s in samples]
        ids, masks = [], []
        for sample, encoded in zip(samples, tokenizer.encode_batch(texts, add_special_tokens=False)):
            ids.append(np.array(encoded.ids, dtype=np.int32))
            spans = np.fromiter(chain.from_iterable(encoded.offsets), dtype=np.int64).reshape(-1, 2)
            masks.append(loss_mask(spans, np.array(sample.answers, dtype=np.int64).reshape(-1, 2)))
        edges = pa.array(np.cumsum([0, *map(len, ids)]), pa.int32())
        return pa.RecordBatch.from_arrays([
            pa.array([s.conversation for s in samples]).cast(pa.int64()), pa.array([s.part for s in samples], pa.int32()), pa.array(texts, pa.string()),
            pa.ListArray.from_arrays(edges, pa.array(np.concatenate(ids))),
            pa.ListArray.from_arrays(edges, pa.array(np.concatenate(masks)))], names=["conv_id", "part", "formatted", "ids", "loss"])

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, waiting, size = chat_tokenizer(shared.value), [], 0
        for sample in _samples(batches):
            waiting.append(sample)
            size += sample.size
            if size >= BATCH_CHARS:
                yield encode(tokenizer, waiting)
                waiting, size = [], 0
        if waiting:
            yield encode(tokenizer, waiting)

    rows = turns.select(F.col("conv_id").cast("long"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").drop("turn")
    schema = T.StructType.fromDDL("conv_id long, part int, formatted string, ids array<int>, loss array<boolean>")
    return ordered.mapInArrow(render, schema).withColumn("conv_id", F.col("conv_id").cast(kind.dataType))


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) of every turn in a formatted text."""
    turns = formatted.removesuffix(END).split(TURN)[1:]
    return [(unescape(role), unescape(text)) for role, _, text in (t.partition(TEXT) for t in turns)]


def read_answers(tokenizer: Tokenizer, ids: np.ndarray, loss: np.ndarray) -> list[str]:
    """The texts that the loss counts, decoded from the ids under the mask."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], loss, [False])).astype(np.int8))).reshape(-1, 2)
    return [unescape(t) for t in tokenizer.decode_batch([ids[a:b].tolist() for a, b in edges], skip_special_tokens=False)]


def audit(samples: DataFrame, definition: str) -> DataFrame:
    """What a table from ``format_conversations`` holds, read back from its texts, ids and masks, to compare with the source.

    Per conversation: conv_id, n_turns, turns_sha256 (role and text of each turn, each followed by a line break), loss_chars and
    loss_sha256 (the texts that the loss counts, joined), formatted_chars.
    """
    shared = samples.sparkSession.sparkContext.broadcast(definition)
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    schema = T.StructType([samples.schema["conv_id"], *T.StructType.fromDDL(
        "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, current = chat_tokenizer(shared.value), None
        for batch in batches:
            done = []
            for i, (conversation, part, text) in enumerate(zip(*(batch[c].to_pylist() for c in names[:1] + ["part", "formatted"]))):
                if part == 0:
                    if current:
                        done.append(current)
                    current = [conversation, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                turns = read_turns(text)
                answers = read_answers(tokenizer, *(np.asarray(batch[c][i].values) for c in ("ids", "loss")))
                current[1] += len(turns)
                current[2].update("".join(f"{role}\n{said}\n" for role, said in turns).encode())
                current[3] += sum(map(len, answers))
                current[4].update("".join(answers).encode())
                current[5] += len(text)
            yield _report(done)
        if current:
            yield _report([current])

    def _report(rows: list[list]) -> pa.RecordBatch:
        values = [[v.hexdigest() if hasattr(v, "hexdigest") else v for v in row] for row in rows]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in values], kind) for i, kind in enumerate(kinds)], names=names)

    return samples.mapInArrow(read, schema)
