"""Landed topic tables: messages in the broker record layout.

A landed table may hold copies of a message (equal in every column, same
topic, partition and offset). Arrival order is (timestamp, topic, partition,
offset); within one topic it reduces to (timestamp, partition, offset).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.schemas import MESSAGE, MESSAGE_KEY


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    """Read a landed topic table with the fixed broker schema (no inference)."""
    return spark.read.schema(MESSAGE).parquet(path)


def read_landed_stream(spark: SparkSession, path: str, files_per_batch: int | None = 1) -> DataFrame:
    """Read a folder of landed message files as a stream, oldest file first."""
    reader = spark.readStream.schema(MESSAGE).format("parquet")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(path)


def arrival(prefix: str = "") -> Column:
    """The arrival order of a message as one orderable struct."""
    return F.struct(
        F.col(prefix + "timestamp").alias("ts"),
        F.col(prefix + "topic").alias("topic"),
        F.col(prefix + "partition").alias("partition"),
        F.col(prefix + "offset").alias("offset"),
    )


def distinct_messages(df: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset).

    Copies are equal in every column, so any one of them stands for the
    message. The aggregate is combined map-side, so a message landed many times
    does not pile up in one task.
    """
    return df.dropDuplicates(MESSAGE_KEY)


def scan_feed(df: DataFrame) -> DataFrame:
    """All eight broker columns of every distinct message, unchanged."""
    return distinct_messages(df).select(*[f.name for f in MESSAGE.fields])


def subscribe(df: DataFrame, topics: Sequence[str] | None, start: str = "earliest") -> DataFrame:
    """Messages of the listed topics, as a subscription from ``start`` would see them.

    An empty list, or a topic with no message in the table, is refused. On a
    landed table, 'earliest' yields every distinct message of the topics and
    'latest' yields none, since nothing arrives after the subscription point.
    """
    if start not in ("earliest", "latest"):
        raise ValueError(f"start must be 'earliest' or 'latest', not {start!r}")
    if topics is None:
        raise ValueError("no topics to subscribe to")
    wanted = list(dict.fromkeys(topics))
    if not wanted:
        raise ValueError("no topics to subscribe to")
    present = {r["topic"] for r in
               df.where(F.col("topic").isin(wanted)).select("topic").distinct().collect()}
    missing = [t for t in wanted if t not in present]
    if missing:
        raise ValueError(f"unknown topics: {', '.join(missing)}")
    chosen = df.where(F.col("topic").isin(wanted))
    if start == "latest":
        chosen = chosen.where(F.lit(False))
    return distinct_messages(chosen)


def all_topics(df: DataFrame) -> list[str]:
    """The distinct topic names of a table (a small list: one per topic)."""
    return sorted(r["topic"] for r in df.select("topic").distinct().collect())
