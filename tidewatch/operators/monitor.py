"""Feed monitoring over schemaless topic traffic: payload kinds, counts, rates,
samples, user filters, stacks, archives and envelopes.

Every function takes landed messages (copies allowed) and works on distinct
messages. Order-dependent steps follow arrival order (timestamp, topic,
partition, offset).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions.payload import (NUMBER_SCHEMA, as_double, as_string, field, parse_single_json,
                                         payload_text, with_single_json)
from tidewatch.operators.sequence import carry, running_max, time_bucket
from tidewatch.schemas import MESSAGE_KEY
from tidewatch.sources.landed import arrival, distinct_messages

NUMBER_PATTERN = r"\A[0-9]+(\.[0-9]*)?\z"
HOUR = 3600


def payload_kind(value: Column) -> Column:
    """'binary', 'json', 'number' or 'text', as the topic inspector types a payload.

    Not valid UTF-8 is binary. Otherwise (a null value is the empty text):
    json when the text starts with '{' or '[' and is exactly one JSON value;
    number when digits with an optional fraction make up all of it; anything else is text.
    """
    text = F.coalesce(payload_text(value), F.lit(""))
    starts = F.substring(text, 1, 1).isin("{", "[")
    return (F.when(value.isNotNull() & ~F.is_valid_utf8(value), F.lit("binary"))
            .when(starts & parse_single_json(text).isNotNull(), F.lit("json"))
            .when(text.rlike(NUMBER_PATTERN), F.lit("number"))
            .otherwise(F.lit("text")))


def with_payload(df: DataFrame) -> DataFrame:
    """Add ``_text`` (UTF-8 text or null), ``_v`` (the single JSON value or null) and ``kind``.

    Each piece is its own projection, so the parse appears once in the plan.
    """
    staged = df.withColumn("_text", payload_text(F.col("value")))
    staged = staged.withColumn("_t0", F.coalesce(F.col("_text"), F.lit("")))
    staged = with_single_json(staged, "_t0", "_v")
    kind = (F.when(F.col("value").isNotNull() & F.col("_text").isNull(), F.lit("binary"))
            .when(F.substring("_t0", 1, 1).isin("{", "[") & F.col("_v").isNotNull(), F.lit("json"))
            .when(F.col("_t0").rlike(NUMBER_PATTERN), F.lit("number"))
            .otherwise(F.lit("text")))
    return staged.withColumn("kind", kind).drop("_t0")


def classify_payloads(messages: DataFrame) -> DataFrame:
    """One row per distinct message with its payload kind."""
    return distinct_messages(with_payload(messages.select(*MESSAGE_KEY, "value")).select(*MESSAGE_KEY, "kind"))


def byte_array_json(value: Column) -> Column:
    """The bytes as a JSON array of their values (0 to 255)."""
    codes = F.transform(F.sequence(F.lit(1), F.length(value)),
                        lambda i: F.conv(F.hex(F.substring(value, i, 1)), 16, 10).cast("int"))
    return F.when(F.length(value) == 0, F.lit("[]")).otherwise(F.to_json(codes))


def json_string(text: Column) -> Column:
    """A text as a JSON string literal."""
    arr = F.to_json(F.array(text))
    return F.substring(arr, F.lit(2), F.length(arr) - 2)


def with_line(df: DataFrame, out: str, text_fallback: Callable[[Column], Column]) -> DataFrame:
    """Add an archive or stack element: compact JSON of a JSON text (white space around it
    allowed), the byte values for non-UTF-8, else ``text_fallback`` of the text."""
    staged = with_single_json(df.withColumn("_text", payload_text(F.col("value"))), "_text", "_v")
    line = (F.when(F.col("_text").isNull(), byte_array_json(F.col("value")))
            .when(F.col("_v").isNotNull(), F.to_json(F.col("_v")))
            .otherwise(text_fallback(F.col("_text"))))
    return staged.withColumn(out, line).drop("_text", "_v")


def _passing(messages: DataFrame) -> DataFrame:
    return messages.where(F.col("value").isNotNull() & (F.length("value") > 0))


# ---------------------------------------------------------------- counts and rates

def message_count(messages: DataFrame, topics: Sequence[str] | None = None,
                  reset: dt.datetime | None = None) -> DataFrame:
    """Distinct messages of the topics since ``reset`` (all payloads count)."""
    chosen = messages if topics is None else messages.where(F.col("topic").isin(list(topics)))
    if reset is not None:
        chosen = chosen.where(F.col("timestamp") >= F.lit(reset))
    return distinct_messages(chosen.select(*MESSAGE_KEY)).agg(F.count(F.lit(1)).alias("messages"))


def message_count_per_topic(messages: DataFrame) -> DataFrame:
    """Per topic: distinct messages, first and last broker time."""
    d = distinct_messages(messages.select(*MESSAGE_KEY, "timestamp"))
    return d.groupBy("topic").agg(F.count(F.lit(1)).alias("messages"),
                                  F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"))


def _round_half_up_tenth(x: Column) -> Column:
    return F.round(x * 10, 0) / 10


def message_rate(messages: DataFrame, tick_seconds: int = HOUR) -> DataFrame:
    """Messages per tick per topic and their ten-tick average, idle ticks counting as zero.

    Ticks start at the topic's first message. The per-tick counts are an
    aggregate; gap filling and the ten-tick frame then run on that small
    table (topics x ticks), never on the message rows.
    """
    us = int(tick_seconds) * 1_000_000
    d = distinct_messages(messages.select(*MESSAGE_KEY, "timestamp"))
    bounds = d.groupBy("topic").agg(F.min("timestamp").alias("t0"), F.max("timestamp").alias("t1"))
    tick = F.floor((F.unix_micros("timestamp") - F.unix_micros("t0")) / F.lit(us)).cast("long")
    counts = d.join(bounds, "topic").groupBy("topic", tick.alias("k")).agg(F.count(F.lit(1)).alias("messages"))
    last_k = F.floor((F.unix_micros("t1") - F.unix_micros("t0")) / F.lit(us)).cast("long")
    ticks = bounds.select("topic", "t0", F.explode(F.sequence(F.lit(0).cast("long"), last_k)).alias("k"))
    filled = ticks.join(counts, ["topic", "k"], "left").withColumn("messages", F.coalesce("messages", F.lit(0)))
    frame = Window.partitionBy("topic").orderBy("k").rowsBetween(-9, 0)
    n = F.least(F.col("k") + 1, F.lit(10))
    rate = _round_half_up_tenth(F.sum("messages").over(frame) / n)
    return filled.select("topic", F.timestamp_micros(F.unix_micros("t0") + F.col("k") * F.lit(us)).alias("tick_start"),
                         F.col("messages").cast("long").alias("messages"), rate.alias("rate"))


# ---------------------------------------------------------------- filters and samples

def default_filter(value: Column) -> Column:
    """Default inspector filter: the payload is JSON."""
    return payload_kind(value) == "json"


def take_first(messages: DataFrame, n: int = 10, passes: Callable[[Column], Column] = default_filter) -> DataFrame:
    """The first ``n`` distinct messages that pass, in arrival order, ranked from 1.

    Only keys and times are shuffled; payloads are fetched for the ``n`` rows chosen.
    """
    if n <= 0:
        raise ValueError("n must be positive")
    order = [F.col(c) for c in ("timestamp", *MESSAGE_KEY)]
    flagged = messages.select(*MESSAGE_KEY, "timestamp", passes(F.col("value")).alias("_passes"))
    first = distinct_messages(flagged).where("_passes").orderBy(*order).limit(n)
    ranked = first.select(*MESSAGE_KEY, F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"))
    chosen = messages.select(*MESSAGE_KEY, "value").join(F.broadcast(ranked), MESSAGE_KEY)  # at most n rows
    return distinct_messages(chosen).select("rank", "topic", "partition", "offset", "value")


def sample_latest(messages: DataFrame, tick_seconds: int = HOUR) -> DataFrame:
    """Per topic and UTC-aligned tick, the last passing message, carried over idle ticks."""
    flagged = messages.select(*MESSAGE_KEY, "timestamp", (F.length("value") > 0).alias("_passes"))
    d = distinct_messages(flagged).withColumn("arr", arrival())
    d = d.withColumn("tick", time_bucket(F.col("timestamp"), tick_seconds))
    span = d.groupBy("topic").agg(F.min("tick").alias("k0"), F.max("tick").alias("k1"))
    good = d.where("_passes")
    last = good.groupBy("topic", "tick").agg(
        F.max_by(F.struct("partition", "offset"), F.col("arr")).alias("sample"))
    ticks = span.select("topic", F.explode(F.sequence("k0", "k1")).alias("tick"))
    grid = ticks.join(last, ["topic", "tick"], "left")
    before = Window.partitionBy("topic").orderBy("tick").rowsBetween(Window.unboundedPreceding, 0)
    grid = grid.select("topic", "tick", F.last("sample", ignorenulls=True).over(before).alias("s"),
                       F.col("sample").isNull().alias("carried"))
    us = int(tick_seconds) * 1_000_000
    return grid.where(F.col("s").isNotNull()).select(
        "topic", F.timestamp_micros(F.col("tick") * F.lit(us)).alias("tick_start"),
        F.col("s.partition").alias("partition"), F.col("s.offset").alias("offset"), "carried")


def default_expression(m: Column) -> Column:
    """Default user expression: the top-level Name of a JSON-object payload."""
    return F.when(F.schema_of_variant(m).startswith("OBJECT"), field(m, "$.Name"))


def truthy(v: Column, schema: Column) -> Column:
    """Truthiness of a JSON value given its schema text: null, false, 0, NaN and '' are falsy."""
    num = as_double(v)
    return (F.when(v.isNull() | (schema == "VOID"), F.lit(False))
            .when(schema == "BOOLEAN", F.try_variant_get(v, "$", "boolean"))
            .when(schema.rlike(NUMBER_SCHEMA), (num != 0) & ~F.isnan(num))
            .when(schema == "STRING", as_string(v) != "")
            .otherwise(F.lit(True)))


def result_text(v: Column, schema: Column) -> Column:
    """A string's text; JSON text for numbers, booleans, objects and arrays."""
    return F.when(schema == "STRING", as_string(v)).otherwise(F.to_json(v))


def _parsed_messages(messages: DataFrame) -> DataFrame:
    """Messages with ``_m``, the payload as a JSON value: parsed JSON, a number, or a text; null for other bytes."""
    staged = with_payload(messages.select(*MESSAGE_KEY, "timestamp", "value"))
    text = F.coalesce("_text", F.lit(""))
    plain = F.when(F.col("kind") == "number", text.try_cast("double").cast("string")) \
        .when(F.col("kind") == "text", json_string(text))
    value = F.when(F.col("kind") == "json", F.col("_v")).otherwise(F.try_parse_json(plain))
    return staged.withColumn("_m", value).drop("_v", "_text")


def filter_map(messages: DataFrame, expression: Callable[[Column], Column] = default_expression) -> DataFrame:
    """Replace each message by a user expression over its parsed payload; drop falsy results.

    ``expression`` maps the payload (a variant column: JSON, number or text; null for other bytes) to a variant column.
    """
    return filter_results(messages, expression).select(*MESSAGE_KEY, "result")


def filter_results(messages: DataFrame, expression: Callable[[Column], Column]) -> DataFrame:
    """Each distinct message with a result that isn't falsy: its time, ``result`` as text and ``element`` as JSON.

    Results are derived per row, then copies collapse, then falsy results are dropped.
    """
    r = _parsed_messages(messages).select(*MESSAGE_KEY, "timestamp", expression(F.col("_m")).alias("_r"))
    r = r.withColumn("_rs", F.schema_of_variant("_r"))
    r = r.select(*MESSAGE_KEY, "timestamp", truthy(F.col("_r"), F.col("_rs")).alias("_keep"),
                 result_text(F.col("_r"), F.col("_rs")).alias("result"), F.to_json("_r").alias("element"))
    return distinct_messages(r).where("_keep").drop("_keep")


def stateful_filter_map(messages: DataFrame, field_name: str = "level", bucket_seconds: int = HOUR) -> DataFrame:
    """Messages that set a new high of a numeric payload field, per topic.

    The state g is the topic's running maximum over earlier messages, kept by a
    bucketed running maximum so a busy topic is not one task.
    """
    staged = _parsed_messages(messages)
    staged = staged.withColumn("_lv", F.when(F.schema_of_variant("_m").startswith("OBJECT"),
                                             field(F.col("_m"), "$." + field_name)))
    staged = staged.withColumn("_ls", F.schema_of_variant("_lv"))
    staged = staged.select(*MESSAGE_KEY, "timestamp",
                           F.when(F.col("_ls").rlike(NUMBER_SCHEMA), as_double(F.col("_lv"))).alias("level"))
    rows = distinct_messages(staged).where("level is not null").withColumn("arr", arrival())
    rows = running_max(rows, ["topic"], "arr", F.col("level"), time_bucket(F.col("timestamp"), bucket_seconds), "g")
    return rows.where(F.col("g").isNull() | (F.col("level") > F.col("g"))).select(*MESSAGE_KEY, "level")


# ---------------------------------------------------------------- stacks and archives

def _utc_floor(ts: str, seconds: int) -> Column:
    """A timestamp floored to whole UTC periods of ``seconds``, independent of the session time zone."""
    return F.timestamp_micros(time_bucket(F.col(ts), seconds) * F.lit(int(seconds) * 1_000_000))


def stack_messages(messages: DataFrame) -> DataFrame:
    """Per topic and UTC hour, the passing messages as one JSON array in arrival order.

    Elements are first gathered and sorted per minute, then the minute pieces
    are joined per hour, so no single task sorts a whole hour of a topic.
    """
    d = with_line(_passing(messages.select(*MESSAGE_KEY, "timestamp", "value")), "e", json_string)
    d = distinct_messages(d.drop("value")).withColumn("arr", arrival())
    d = d.select("topic", "arr", _utc_floor("timestamp", HOUR).alias("hour"),
                 _utc_floor("timestamp", 60).alias("minute"), "e")
    pieces = d.groupBy("topic", "hour", "minute").agg(
        F.array_sort(F.collect_list(F.struct("arr", "e"))).alias("items"))
    pieces = pieces.select("topic", "hour", "minute", F.size("items").alias("n"),
                           F.array_join(F.transform("items", lambda s: s["e"]), ",").alias("piece"))
    hours = pieces.groupBy("topic", "hour").agg(
        F.array_sort(F.collect_list(F.struct("minute", "piece"))).alias("ps"), F.sum("n").alias("messages"))
    return hours.select("topic", "hour", F.col("messages").cast("long").alias("messages"),
                        F.concat(F.lit("["), F.array_join(F.transform("ps", lambda s: s["piece"]), ","),
                                 F.lit("]")).alias("stacked"))


def archive_lines(messages: DataFrame) -> DataFrame:
    """Distinct non-empty messages as archive lines (no numbering)."""
    d = with_line(_passing(messages.select(*MESSAGE_KEY, "timestamp", "value")), "line", lambda t: t)
    d = distinct_messages(d.drop("value")).withColumn("arr", arrival())
    return d.select("arr", "topic", "partition", "offset", "line")


def number_in_order(df: DataFrame, order: str, out: str = "seq") -> DataFrame:
    """Number rows 1.. in ``order`` without a single-partition window.

    The rows are range-partitioned by the order and materialised; each
    partition's count (one row per partition) gives its starting number.
    """
    from tidewatch.session import checkpoint_dir

    checkpoint_dir(df.sparkSession)
    pid = F.spark_partition_id()
    ranked = df.repartitionByRange(order).sortWithinPartitions(order) \
        .withColumn("_pid", pid) \
        .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33) + 1) \
        .checkpoint()
    sizes = ranked.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    starts = sizes.select("_pid", (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1))).alias("_before"))
    return ranked.join(F.broadcast(starts), "_pid") \
        .withColumn(out, (F.coalesce("_before", F.lit(0)) + F.col("_pos")).cast("long")) \
        .drop("_pid", "_pos", "_before")


def archive_feed(messages: DataFrame) -> DataFrame:
    """Archive lines numbered from 1 in arrival order across topics."""
    lines = number_in_order(archive_lines(messages), "arr")
    return lines.select("seq", "topic", "partition", "offset", "line")


def write_archive(archive: DataFrame, path: str, max_lines: int = 100_000) -> None:
    """Write archive lines as text in ``seq`` order, starting a new file every ``max_lines``."""
    (archive.repartitionByRange("seq").sortWithinPartitions("seq").select("line")
     .write.mode("errorifexists").option("maxRecordsPerFile", max_lines).text(path))


# ---------------------------------------------------------------- envelopes

_ENVELOPE_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
                     "timeZone": "UTC"}


def _envelope_head(df: DataFrame) -> Column:
    headers = F.when(F.size("headers") > 0, F.transform(
        "headers", lambda h: F.struct(h["key"].alias("key"),
                                      F.coalesce(F.make_valid_utf8(h["value"]), F.lit("")).alias("value"))))
    head = F.struct(
        F.coalesce(F.make_valid_utf8("key"), F.lit("")).alias("key"),
        headers.alias("headers"),
        F.struct("topic", "partition", "offset", F.lit(None).cast("string").alias("error")).alias("partition"),
        F.col("timestamp").alias("timestamp"),
        F.col("timestampType").alias("timestampType"))
    text = F.to_json(head, _ENVELOPE_OPTIONS)
    return F.substring(text, F.lit(1), F.length(text) - 1)


def export_envelopes(messages: DataFrame, mode: str = "json") -> DataFrame:
    """Each distinct message as a JSON envelope with its metadata.

    Fields in order: key, headers, partition {topic, partition, offset,
    error}, timestamp (RFC 3339, UTC), timestampType, value. With mode 'json'
    the payload text is spliced in as it is (a non-JSON payload makes the
    envelope invalid JSON); with 'text' it is a JSON string, with 'binary' a
    base64 JSON string.
    """
    if mode not in ("json", "text", "binary"):
        raise ValueError(f"mode must be 'json', 'text' or 'binary', not {mode!r}")
    d = distinct_messages(messages)
    if mode == "text":
        value = json_string(F.coalesce(F.make_valid_utf8("value"), F.lit("")))
    elif mode == "binary":
        b64 = F.regexp_replace(F.coalesce(F.base64("value"), F.lit("")), r"[\r\n]", "")
        value = F.concat(F.lit('"'), b64, F.lit('"'))
    else:
        value = F.coalesce(F.make_valid_utf8("value"), F.lit(""))
    env = F.concat(_envelope_head(d), F.lit(',"value":'), value, F.lit("}"))
    return d.select(*MESSAGE_KEY, env.alias("envelope"), "timestamp")


# ---------------------------------------------------------------- landing checks

def duplicate_messages(tables: dict[str, DataFrame]) -> DataFrame:
    """Messages landed more than once, per table, with the number of copies."""
    out = None
    for name, df in tables.items():
        dup = df.groupBy(*MESSAGE_KEY).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1) \
            .select(F.lit(name).alias("table"), *MESSAGE_KEY, "copies")
        out = dup if out is None else out.unionByName(dup)
    return out


def offset_gaps(tables: dict[str, DataFrame], bucket_offsets: int = 1 << 20) -> DataFrame:
    """Maximal runs of missing offsets inside each landed (table, topic, partition).

    The previous offset comes from the bucketed ``carry`` over offset ranges,
    so one busy partition is spread over many tasks.
    """
    out = None
    for name, df in tables.items():
        offs = df.select("topic", "partition", "offset").distinct()
        prev = carry(offs, ["topic", "partition"], "offset", F.col("offset"),
                     F.floor(F.col("offset") / F.lit(bucket_offsets)).cast("long"), "_prev")
        gaps = prev.where(F.col("_prev").isNotNull() & (F.col("offset") - F.col("_prev") > 1)).select(
            F.lit(name).alias("table"), "topic", "partition", (F.col("_prev") + 1).alias("gap_start"),
            (F.col("offset") - 1).alias("gap_end"), (F.col("offset") - F.col("_prev") - 1).alias("missing"))
        out = gaps if out is None else out.unionByName(gaps)
    return out
