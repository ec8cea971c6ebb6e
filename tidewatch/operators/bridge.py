"""The topic bridge: several routes, each with its own topics, message form and numbered output."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.operators.monitor import export_envelopes, number_in_order
from tidewatch.schemas import MESSAGE_KEY
from tidewatch.sources.landed import arrival, distinct_messages, subscribe


@dataclass(frozen=True)
class Route:
    """Messages of ``topics``, as raw payloads or, with ``details``, as envelopes with a json, text or binary value."""

    name: str
    topics: Sequence[str]
    details: bool = False
    type: str = "json"


DEFAULT_ROUTES = (
    Route("fleet", ("boat_data",)),
    Route("crew", ("boat_data", "harbor_log", "ops_alerts"), details=True, type="text"),
    Route("engine", ("engine_raw", "harbor_log"), details=True, type="binary"),
)


def _relayed(messages: DataFrame, route: Route) -> DataFrame:
    chosen = subscribe(messages, route.topics)
    if route.details:
        rows = export_envelopes(chosen, route.type).withColumn("payload", F.lit(None).cast("binary"))
    else:
        rows = distinct_messages(chosen).withColumn("payload", F.coalesce("value", F.lit(b""))) \
            .withColumn("envelope", F.lit(None).cast("string"))
    return rows.select(F.lit(route.name).alias("route"), *MESSAGE_KEY, "payload", "envelope", arrival().alias("arr"))


def relay_routes(messages: DataFrame, routes: Sequence[Route] = DEFAULT_ROUTES) -> DataFrame:
    """Every route's messages: route, seq (from 1 in arrival order), topic, partition, offset, payload, envelope.

    Refused: no route, a repeated name, an unknown type, a route without topics or with an unknown topic.
    """
    if not routes or len({r.name for r in routes}) < len(routes):
        raise ValueError("routes need names of their own")
    if unknown := {r.type for r in routes} - {"json", "text", "binary"}:
        raise ValueError(f"unknown message types: {', '.join(sorted(unknown))}")
    rows = reduce(DataFrame.unionByName, (_relayed(messages, r) for r in routes))
    numbered = number_in_order(rows.withColumn("_order", F.struct("route", "arr")), "_order", "_place")
    first = numbered.groupBy("route").agg(F.min("_place").alias("_first"))  # one row per route
    return numbered.join(F.broadcast(first), "route").select(
        "route", (F.col("_place") - F.col("_first") + 1).alias("seq"), *MESSAGE_KEY, "payload", "envelope")


def write_routes(relayed: DataFrame, routes: Sequence[Route], path: str) -> None:
    """Each route to its own folder below ``path``, files and rows in seq order."""
    for route in routes:
        relayed.where(F.col("route") == route.name).orderBy("seq").write.mode("errorifexists").parquet(f"{path}/{route.name}")
