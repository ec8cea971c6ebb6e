"""Joins whose keys may be shared by a large part of all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_SHARE = 1000


def join_groups(rows: DataFrame, groups: DataFrame, keys: Sequence[str], size: str, total: int) -> DataFrame:
    """``rows`` with the other columns of the row in ``groups`` that has the same keys. Nulls are equal; every key must be there.

    ``size`` is how many of the ``total`` rows a group meets. Groups with over a thousandth of all rows, so fewer than HOT_SHARE,
    are broadcast, and their rows stay where they are. The rest is joined by a shuffle.
    """
    others = [c for c in groups.columns if c not in (*keys, size)]
    named = groups.select(*[F.col(k).alias(f"_{k}") for k in keys], *others, (F.col(size) * HOT_SHARE > total).alias("_hot"))
    few, many = F.broadcast(named.where("_hot").drop("_hot")), named.where("not _hot").drop("_hot")
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    joined = rows.join(few, same).unionByName(rows.join(few, same, "left_anti").join(many, same))
    return joined.drop(*[f"_{k}" for k in keys])
