"""Payload decoding as built-in column expressions.

Spark's variant parser is strict about quoting, NaN and leading zeros, but it
stops at the end of the first value and ignores what follows. To require that
a text holds exactly one JSON value, the text is parsed inside a two-element
array whose second element is a marker number; the text is one value
exactly when the parse yields two elements and the second is the marker. The
marker is made from a hash of the text, so no text can hold its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUMBER_SCHEMA = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL\(\d+,\d+\))$"


def payload_text(value: Column) -> Column:
    """The payload as text when it is valid UTF-8, else null (null stays null)."""
    return F.try_validate_utf8(value)


def _marker(text: Column) -> Column:
    """The number to append: a negative fraction whose digits are the text's hash."""
    digits = F.lpad(F.pmod(F.xxhash64(text), F.lit(10**18)).cast("string"), 18, "0")
    return F.concat(F.lit("-0.4"), digits, F.lit("2"))


def _wrapped(text: Column, marker: Column) -> Column:
    parsed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), marker, F.lit("]")))
    return F.try_variant_get(parsed, "$", "array<variant>")


def _unwrap(wrapped: Column, marker: Column) -> Column:
    ok = (F.size(wrapped) == 2) & (F.try_variant_get(F.element_at(wrapped, 2), "$", "string") == marker)
    return F.when(ok, F.element_at(wrapped, 1))


def parse_single_json(text: Column) -> Column:
    """The text parsed as a variant when it is exactly one JSON value.

    White space around the value is allowed. Null for anything else: empty
    text, bad JSON, trailing content or several values. The JSON literal null
    parses to a variant null (not a SQL null).
    """
    marker = _marker(text)
    return _unwrap(_wrapped(text, marker), marker)


def with_single_json(df: DataFrame, text: str, out: str) -> DataFrame:
    """``parse_single_json`` as staged projections, so the parse is written once in the plan."""
    staged = df.withColumn("_mk", _marker(F.col(text)))
    staged = staged.withColumn("_wr", _wrapped(F.col(text), F.col("_mk")))
    return staged.withColumn(out, _unwrap(F.col("_wr"), F.col("_mk"))).drop("_mk", "_wr")


def kind_of(v: Column) -> Column:
    """JSON kind of a variant: object, array, string, number, boolean, null; SQL null if absent."""
    return kind_of_schema(F.schema_of_variant(v))


def kind_of_schema(s: Column) -> Column:
    """JSON kind from a variant's schema text (null stays null)."""
    return (F.when(s.isNull(), F.lit(None).cast("string"))
            .when(s.startswith("OBJECT"), F.lit("object"))
            .when(s.startswith("ARRAY"), F.lit("array"))
            .when(s == "STRING", F.lit("string"))
            .when(s == "BOOLEAN", F.lit("boolean"))
            .when(s == "VOID", F.lit("null"))
            .when(s.rlike(NUMBER_SCHEMA), F.lit("number"))
            .otherwise(F.lit("other")))


def field(v: Column, path: str) -> Column:
    """The variant at a JSON path, or SQL null when the path does not exist."""
    return F.try_variant_get(v, path, "variant")


def as_double(v: Column) -> Column:
    return F.try_variant_get(v, "$", "double")


def as_string(v: Column) -> Column:
    return F.try_variant_get(v, "$", "string")


def as_boolean(v: Column) -> Column:
    return F.try_variant_get(v, "$", "boolean")
