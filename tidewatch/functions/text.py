"""Per-value text helpers that Spark has no built-in for (run as Arrow-batched pandas UDFs)."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


def fold_names(names: Column) -> Column:
    """Unicode NFC, outer white space trimmed, then case-folded (null stays null).

    The function is built here so it is shipped to executors by value and
    needs no installed package there.
    """
    def fold(batch: pd.Series) -> pd.Series:
        import unicodedata
        return batch.map(lambda s: unicodedata.normalize("NFC", s).strip().casefold(), na_action="ignore")

    return pandas_udf(fold, T.StringType())(names)
