"""Corrections to a published fleet table when messages land late.

The table is split by broker day. A correction rewrites only the days that it touches. Rows that no longer hold stay as marked rows, so
applying corrections again changes nothing, and a day never runs empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.schemas import ENRICHED_COLUMNS, MESSAGE_KEY

COMPARED = ["x", "y", "vx", "vy", "t", "colliding"]
_COLUMNS = [*ENRICHED_COLUMNS, "colliding", "day"]


def publish(fleet: DataFrame, path: str) -> None:
    """Write flagged fleet rows (with ``arr``) to a new table split by broker day."""
    rows = fleet.withColumn("day", F.to_date("arr.ts")).select(*_COLUMNS, F.lit(False).alias("removed"))
    rows.repartitionByRange("day", "topic", "partition", "offset").write.partitionBy("day").mode("errorifexists").parquet(path)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """The rows that hold, with their broker day."""
    return spark.read.parquet(path).where("not removed").select(*_COLUMNS)


def corrections(published: DataFrame, right: DataFrame) -> DataFrame:
    """The rows in which two fleet tables differ, with ``change``: 'added', 'removed' or 'changed'.

    Rows hold the values of ``right``, or if removed, those of ``published``. Equal infinities and two missing values are no difference.
    """
    side = lambda df, name: df.select(*MESSAGE_KEY, F.struct(*[c for c in _COLUMNS if c not in MESSAGE_KEY]).alias(name))
    both = side(published, "old").join(side(right, "new"), MESSAGE_KEY, "full")
    same = F.lit(True)
    for c in COMPARED:
        same &= F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}"))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(~same, "changed")
    found = both.withColumn("change", change).where(F.col("change").isNotNull()).withColumn("row", F.coalesce("new", "old"))
    return found.select(*MESSAGE_KEY, "change", "row.*")


def apply_corrections(found: DataFrame, path: str) -> None:
    """Put ``found`` (written out, since it is read several times) into the published table at ``path``."""
    spark = found.sparkSession
    days = [r["day"] for r in found.select("day").distinct().collect()]
    if not days:
        return
    stored = spark.read.parquet(path).where(F.col("day").isin(days)).join(found.select(*MESSAGE_KEY), MESSAGE_KEY, "left_anti")
    rows = stored.unionByName(found.withColumn("removed", F.col("change") == "removed").drop("change"))
    rows.repartitionByRange("day", "topic", "partition", "offset").write.partitionBy("day").mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").parquet(path)
