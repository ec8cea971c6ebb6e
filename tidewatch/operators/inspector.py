"""The topic inspector's session over a subscription, as one batch plan.

In order: count every message, apply the user expression (dropping falsy
results), record each result as an archive line, stack the results, and stop after ``n`` passing messages.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.operators import monitor
from tidewatch.schemas import MESSAGE_KEY
from tidewatch.session import materialize
from tidewatch.sources.landed import arrival, distinct_messages, subscribe


def session(messages: DataFrame, topics: Sequence[str] | None = None,
            expression: Callable[[Column], Column] = monitor.default_expression, n: int = 10) -> DataFrame:
    """First ``n`` passing messages with rank, result, archive line, running stack and the count.

    ``line`` is the result as recorded, ``stacked`` the JSON array of results up to that rank. ``counted`` is the number of
    distinct messages up to the one at which the session stops, or all if fewer than ``n`` pass.
    """
    chosen = subscribe(messages, topics) if topics is not None else messages
    results = monitor.filter_results(chosen, expression).withColumn("arr", arrival())
    first = materialize(results.orderBy("arr").limit(n))
    seen = distinct_messages(chosen.select(*MESSAGE_KEY, "timestamp"))
    last = first.agg(F.max("arr").alias("last"), F.count("*").alias("n"))  # one row
    seen = seen.join(F.broadcast(last), (F.col("n") < n) | (arrival() <= F.col("last")))
    upto = Window.orderBy("arr").rowsBetween(Window.unboundedPreceding, 0)
    return first.select(
        F.row_number().over(Window.orderBy("arr")).cast("int").alias("rank"), "topic", "partition", "offset",
        "result", F.col("result").alias("line"),
        F.concat(F.lit("["), F.array_join(F.collect_list("element").over(upto), ","), F.lit("]")).alias("stacked"),
        F.lit(seen.count()).cast("long").alias("counted"))
