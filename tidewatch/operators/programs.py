"""User programs with a running state over each topic's messages, in arrival order, without putting a topic into one task.

A topic's messages are dealt into stretches of time. Each stretch is run through once from the start, to see which state it leads
to. Those states, one per stretch, are merged along the topic. Then every stretch is run again from the state it really begins with,
and gives its results. Messages stream through, so neither pass holds a stretch in memory.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewatch.operators.monitor import HOUR, with_payload
from tidewatch.operators.sequence import time_bucket
from tidewatch.schemas import MESSAGE_KEY
from tidewatch.session import materialize
from tidewatch.sources.landed import distinct_messages


@dataclass(frozen=True)
class Program:
    """What a user supplies: a start state, a step and a merge.

    ``step(state, kind, payload)`` returns the new state and a tuple of ``columns`` (DDL), or None for no result. The payload is a float for
    'number', text for 'text' and 'json', and bytes for 'binary'; a null payload is empty text.
    ``merge(earlier, later)`` is the state after two stretches of messages, given what each leads to from the start state.
    A step changes no state in place, and states can be pickled.
    """

    start: Any
    step: Callable[[Any, str, Any], tuple[Any, tuple | None]]
    merge: Callable[[Any, Any], Any]
    columns: str


def _read(state: float | None, kind: str, payload: Any) -> tuple[float | None, tuple | None]:
    if kind == "number":
        return payload, None
    return state, (payload, state) if kind == "text" and payload else None


#: Each text line with the latest number that its topic had sent.
LINES_WITH_READING = Program(None, _read, lambda earlier, later: earlier if later is None else later, "line string, reading double")

_GROUP = ["topic", "stretch"]
_ORDER = [*_GROUP, "state", "timestamp", "partition", "offset"]


def _by_stretch(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, dict]]:
    """The rows of sorted batches, each with its (topic, stretch)."""
    for batch in batches:
        for row in batch.to_pylist():
            yield (row["topic"], row["stretch"]), row


def _payload(row: dict) -> Any:
    if row["kind"] == "binary":
        return row["value"]
    return float(row["text"]) if row["kind"] == "number" else row["text"] or ""


def run_program(messages: DataFrame, program: Program = LINES_WITH_READING, stretch_seconds: int = HOUR) -> DataFrame:
    """The results of ``program`` over the distinct landed ``messages`` of each topic: topic, partition, offset and its columns."""
    staged = with_payload(messages.select(*MESSAGE_KEY, "timestamp", "value"))
    binary = F.when(F.col("kind") == "binary", F.col("value")).alias("value")
    rows = distinct_messages(staged.select(*MESSAGE_KEY, "timestamp", "kind", F.col("_text").alias("text"), binary))
    rows = materialize(rows.withColumn("stretch", time_bucket(F.col("timestamp"), stretch_seconds)))
    states = T.StructType([rows.schema["topic"], *T.StructType.fromDDL("stretch long, state binary")])

    def table(found: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], kind) for i, kind in enumerate(schema.types)], schema=schema)

    pair = pa.schema([("topic", pa.string()), ("stretch", pa.int64()), ("state", pa.binary())])

    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The state each stretch leads to from the start."""
        current, state = None, program.start
        for group, row in _by_stretch(batches):
            if group != current:
                if current:
                    yield table([(*current, pickle.dumps(state))], pair)
                current, state = group, program.start
            state = program.step(state, row["kind"], _payload(row))[0]
        if current:
            yield table([(*current, pickle.dumps(state))], pair)

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The state each stretch begins with."""
        topic, state = None, program.start
        for group, row in _by_stretch(batches):
            if group[0] != topic:
                topic, state = group[0], program.start
            yield table([(*group, pickle.dumps(state))], pair)
            state = program.merge(state, pickle.loads(row["state"]))

    results = T.StructType([*(rows.schema[c] for c in MESSAGE_KEY), *T.StructType.fromDDL(program.columns)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        schema, state = to_arrow_schema(results), None
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                if row["state"] is not None:  # comes first in its stretch
                    state = pickle.loads(row["state"])
                    continue
                state, result = program.step(state, row["kind"], _payload(row))
                if result is not None:
                    found.append((*(row[c] for c in MESSAGE_KEY), *result))
            yield table(found, schema)

    def ordered(df: DataFrame) -> DataFrame:
        return df.repartition(*_GROUP).sortWithinPartitions(*[F.col(c).desc_nulls_last() if c == "state" else F.col(c) for c in _ORDER if c in df.columns])

    reached = ordered(rows).mapInArrow(lead, states)
    begins = reached.repartition("topic").sortWithinPartitions("topic", "stretch").mapInArrow(follow, states)
    return ordered(rows.unionByName(begins, allowMissingColumns=True)).mapInArrow(run, results)
