"""Boat names that are likely one transmitter spelled several ways."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions.text import fold_names


def name_variants(*typed_tables: DataFrame) -> DataFrame:
    """Exact names whose folded form (NFC, trimmed, case-folded) another exact name shares.

    Counting runs on the message rows; folding runs once per distinct name.
    ``messages`` counts distinct valid messages carrying the exact name.
    """
    keys = ["topic", "partition", "offset", "name"]
    rows = typed_tables[0].select(*keys)
    for t in typed_tables[1:]:
        rows = rows.unionByName(t.select(*keys))
    per_name = rows.distinct().groupBy("name").agg(F.count(F.lit(1)).alias("messages"))
    folded = per_name.withColumn("normalized", fold_names(F.col("name")))
    shared = Window.partitionBy("normalized")
    return (folded.withColumn("_spellings", F.count(F.lit(1)).over(shared))
            .where(F.col("_spellings") > 1)
            .select("name", "normalized", "messages"))
