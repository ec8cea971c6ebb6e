"""Decoding the boat topics into typed tables, with a reason for every rejection.

Rules shared by all boat payloads: the value must be UTF-8 text holding exactly
one JSON object (white space around it allowed); field names match exactly;
extra fields are ignored; a number written as a string, or any other type, is
wrong. Three policies exist for fields:

* ``reject``: a required field that is absent or null rejects the message;
* ``zero``: such a field is filled (Name '', numbers 0) instead;
* ``optional``: absent or null gives null; only a wrong type rejects.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.payload import (NUMBER_SCHEMA, as_boolean, as_double, as_string, field,
                                         payload_text, with_single_json)
from tidewatch.schemas import BOAT_COLUMNS, MESSAGE_KEY, SAILBOAT_COLUMNS, SPEEDBOAT_COLUMNS
from tidewatch.sources.landed import distinct_messages

_ZERO = {"string": "", "number": 0.0, "boolean": False}
_READ = {"string": as_string, "number": as_double, "boolean": as_boolean}


@dataclass(frozen=True)
class Field:
    wire: str          # name in the payload
    kind: str          # 'string', 'number', 'boolean' or 'vector'
    policy: str        # 'reject', 'zero' or 'optional'
    out: tuple         # output column names (two for a vector)


SPEEDBOAT_FIELDS = (
    Field("Name", "string", "reject", ("name",)),
    Field("Position", "vector", "reject", ("x", "y")),
    Field("Velocity", "vector", "reject", ("vx", "vy")),
    Field("Timestamp", "number", "reject", ("t",)),
)

SAILBOAT_FIELDS = (
    Field("Name", "string", "reject", ("name",)),
    Field("Position", "vector", "reject", ("x", "y")),
    Field("Timestamp", "number", "reject", ("t",)),
)

BOAT_FIELDS = (
    Field("Name", "string", "reject", ("name",)),
    Field("Type", "string", "optional", ("type",)),
    Field("Position", "vector", "reject", ("x", "y")),
    Field("Velocity", "vector", "optional", ("vx", "vy")),
    Field("Orientation", "number", "optional", ("orientation",)),
    Field("Timestamp", "number", "reject", ("t",)),
    Field("Colliding", "boolean", "optional", ("colliding",)),
)


def _paths(fields) -> list[tuple[str, str]]:
    """(column id, JSON path) of every payload location the fields read."""
    out = []
    for f in fields:
        out.append((f.wire, "$." + f.wire))
        if f.kind == "vector":
            out.append((f.wire + "_x", f"$.{f.wire}.x"))
            out.append((f.wire + "_y", f"$.{f.wire}.y"))
    return out


def _is_kind(schema, kind: str):
    if kind == "number":
        return schema.rlike(NUMBER_SCHEMA)
    if kind == "object":
        return schema.startswith("OBJECT")
    return schema == kind.upper()


def _scalar(cid: str, label: str, kind: str, policy: str):
    f, k = F.col("_f_" + cid), F.col("_k_" + cid)
    absent = f.isNull() | (k == "VOID")
    wrong = ~absent & ~_is_kind(k, kind)
    value = _READ[kind](f)
    if policy == "reject":
        problem = F.when(absent, F.lit(f"{label} missing")).when(wrong, F.lit(f"{label} not a {kind}"))
        out = F.when(~absent & ~wrong, value)
    elif policy == "zero":
        problem = F.when(wrong, F.lit(f"{label} not a {kind}"))
        out = F.when(absent, F.lit(_ZERO[kind])).when(~wrong, value)
    else:
        problem = F.when(wrong, F.lit(f"{label} not a {kind}"))
        out = F.when(~absent & ~wrong, value)
    return out, problem


def _vector(spec: Field):
    f, k = F.col("_f_" + spec.wire), F.col("_k_" + spec.wire)
    absent = f.isNull() | (k == "VOID")
    wrong = ~absent & ~_is_kind(k, "object")
    inner_policy = "reject" if spec.policy == "optional" else spec.policy
    x, px = _scalar(spec.wire + "_x", spec.wire + ".x", "number", inner_policy)
    y, py = _scalar(spec.wire + "_y", spec.wire + ".y", "number", inner_policy)
    if spec.policy == "reject":
        problem = F.when(absent, F.lit(f"{spec.wire} missing")) \
            .when(wrong, F.lit(f"{spec.wire} not an object")).otherwise(F.coalesce(px, py))
        return [x, y], problem
    if spec.policy == "zero":
        problem = F.when(wrong, F.lit(f"{spec.wire} not an object")).when(~absent, F.coalesce(px, py))
        return [F.when(absent, F.lit(0.0)).otherwise(x), F.when(absent, F.lit(0.0)).otherwise(y)], problem
    problem = F.when(wrong, F.lit(f"{spec.wire} not an object")).when(~absent, F.coalesce(px, py))
    return [F.when(~absent, x), F.when(~absent, y)], problem


def decode(df: DataFrame, fields, zero_fill: bool = False) -> DataFrame:
    """Decode every message (copies kept) into typed columns plus ``reason``.

    ``reason`` is null for a valid message and names the first failure
    otherwise. ``value`` is kept unchanged for quarantine. The parse, each
    field lookup and each field's JSON kind are separate projections, so each
    is computed once per row.
    """
    base = df.select(*MESSAGE_KEY, F.col("timestamp").alias("ts"), "key", "value",
                     payload_text(F.col("value")).alias("_text"))
    base = with_single_json(base, "_text", "_v")
    paths = _paths(fields)
    base = base.select("*", F.schema_of_variant(F.col("_v")).alias("_kv"),
                       *[field(F.col("_v"), p).alias("_f_" + cid) for cid, p in paths])
    base = base.select("*", *[F.schema_of_variant(F.col("_f_" + cid)).alias("_k_" + cid) for cid, _ in paths])
    v = F.col("_v")
    outs, problems = [], [
        F.when(F.col("value").isNull(), F.lit("null value")),
        F.when(F.length("value") == 0, F.lit("empty value")),
        F.when(F.col("_text").isNull(), F.lit("not UTF-8")),
        F.when(v.isNull(), F.lit("not one JSON value")),
        F.when(~F.col("_kv").startswith("OBJECT"), F.lit("not a JSON object")),
    ]
    for spec in fields:
        policy = "zero" if (zero_fill and spec.policy == "reject") else spec.policy
        spec = Field(spec.wire, spec.kind, policy, spec.out)
        if spec.kind == "vector":
            cols, problem = _vector(spec)
        else:
            col, problem = _scalar(spec.wire, spec.wire, spec.kind, spec.policy)
            cols = [col]
        outs.extend(c.alias(n) for c, n in zip(cols, spec.out))
        problems.append(problem)
    return base.select(*MESSAGE_KEY, "ts", "key", "value", *outs, F.coalesce(*problems).alias("reason"))


def _valid(decoded: DataFrame, columns) -> DataFrame:
    # The rows pass through inline, so the filter is not pushed down into
    # (and the decoding not repeated inside) it.
    rows = decoded.select(F.inline(F.array(F.struct(*columns, "reason"))))
    return rows.where(F.col("reason").isNull()).drop("reason")


def _messages(df: DataFrame) -> DataFrame:
    """Distinct messages with what decoding reads. Copies go first: payloads are hardly wider than typed rows, and the
    shuffle spreads the decoding over all tasks, however the landed files are cut."""
    return distinct_messages(df.select(*MESSAGE_KEY, "timestamp", "key", "value"))


def typed_speedboats(messages: DataFrame, zero_fill: bool = False) -> DataFrame:
    """Typed speedboat reports of valid messages; copies stay."""
    return _valid(decode(messages, SPEEDBOAT_FIELDS, zero_fill), SPEEDBOAT_COLUMNS)


def typed_sailboats(messages: DataFrame) -> DataFrame:
    """Typed sailboat position fixes of valid messages; copies stay."""
    return _valid(decode(messages, SAILBOAT_FIELDS), SAILBOAT_COLUMNS)


def ingest_speedboats(df: DataFrame, zero_fill: bool = False) -> DataFrame:
    """Typed speedboat reports: one row per distinct valid message."""
    return typed_speedboats(_messages(df), zero_fill)


def ingest_sailboats(df: DataFrame) -> DataFrame:
    """Typed sailboat position fixes: one row per distinct valid message."""
    return typed_sailboats(_messages(df))


def ingest_boats(df: DataFrame) -> DataFrame:
    """Typed unified boat records; an absent or null Colliding becomes false."""
    decoded = decode(_messages(df), BOAT_FIELDS).withColumn("colliding", F.coalesce("colliding", F.lit(False)))
    return _valid(decoded, BOAT_COLUMNS)


def rejected(df: DataFrame, fields) -> DataFrame:
    """Distinct messages that fail ``fields``, with their bytes and a reason."""
    decoded = distinct_messages(decode(df, fields).select(*MESSAGE_KEY, "value", "reason"))
    return decoded.where(F.col("reason").isNotNull())


def reject_malformed(speedboats: DataFrame, sailboats: DataFrame, boats: DataFrame) -> DataFrame:
    """Quarantine of the three boat topics: every undecodable message with a reason."""
    return (rejected(speedboats, SPEEDBOAT_FIELDS)
            .unionByName(rejected(sailboats, SAILBOAT_FIELDS))
            .unionByName(rejected(boats, BOAT_FIELDS)))


class UndecodableMessage(ValueError):
    """Raised by strict decoding when a message does not decode."""


def ingest_strict(df: DataFrame) -> DataFrame:
    """Speedboat decoding that fails the whole job on the first bad message.

    The check runs as one distributed scan before anything is returned, so a
    caller either gets the full table or an error naming an offending message;
    never a partial table.
    """
    bad = rejected(df, SPEEDBOAT_FIELDS).select(*MESSAGE_KEY, "reason").limit(1).collect()
    if bad:
        r = bad[0]
        raise UndecodableMessage(
            f"undecodable message at topic={r['topic']} partition={r['partition']} "
            f"offset={r['offset']}: {r['reason']}")
    return ingest_speedboats(df)
