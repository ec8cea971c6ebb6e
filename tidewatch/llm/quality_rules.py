"""Quality rules: counts per document, failure rates per host, and the hosts' verdicts on their documents.

Each document is counted once on whole texts. Rule failures are summed per host, so the join back carries one narrow row
per host. A host's failure rate is shrunk towards the rate of all hosts by a beta prior that is estimated from the spread
between hosts: a host with three pages is not condemned for two bad ones.

Nulls: a null text has no words; documents without a host form one host of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewatch.llm.words import SPACED, mix, range_hashes, slices, split_words
from tidewatch.session import materialize

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]

#: Rules that a document fails by itself, whatever its host.
BASE_RULES = {
    "short": "n_words < 50",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
}
#: Rules that count against a host; a document that fails one is dropped if its host fails it as a habit.
HOST_RULES = {
    "symbols": "10 * n_symbols > n_words",
    "duplicate_lines": "10 * n_dup_lines > 3 * n_lines",
    "odd_word_length": "word_chars not between 3 * n_words and 12 * n_words",
}
HOST_LIMIT = 0.05


def _totals(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of flags[bounds[i]:bounds[i + 1]]."""
    return np.diff(np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))[bounds])


def _repeats(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    found = np.zeros(len(keys), dtype=bool)
    found[order[1:][same]] = True
    found[order[:-1][same]] = True
    return found


def _count(column: pa.Array) -> list[np.ndarray]:
    """The columns of _COUNTS for one column of texts."""
    words = split_words(column, SPACED)
    raw, offsets, owner = words.raw, words.offsets, words.text_of()
    characters = np.concatenate(([0], np.cumsum((raw & 0xC0) != 0x80)))
    at, hashes = words.windows(3)
    again = at[_repeats(mix(hashes + owner[at].astype(np.uint64)))]
    repeated = np.zeros(len(owner), dtype=bool)
    for i in range(3):
        repeated[again + i] = True

    breaks = np.flatnonzero(raw == 10)
    starts = np.union1d(offsets[:-1][np.diff(offsets) > 0], breaks + 1)
    starts = starts[starts < len(raw)]
    ends = np.concatenate((starts[1:], [len(raw)]))[: len(starts)]
    ends = ends - (raw[ends - 1] == 10)
    filled = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[filled], ends[filled]
    text = np.searchsorted(offsets, starts, side="right") - 1
    _, first = np.unique(mix(range_hashes(raw.astype(np.uint64) + 1, starts, ends) + text.astype(np.uint64)), return_index=True)
    later = np.ones(len(starts), dtype=bool)
    later[first] = False
    lines = np.searchsorted(text, np.arange(len(offsets)))
    return [words.counts(), _totals(characters[words.ends] - characters[words.starts], words.first),
            _totals(_SYMBOLS[raw], offsets), np.diff(lines), _totals(later, lines), _totals(repeated, words.first)]


def count_features(docs: DataFrame, host: str = "source") -> DataFrame:
    """Per document: doc_id, host and the counts that the rules use.

    n_repeat_words counts words inside three-word windows that the text holds twice or more; n_dup_lines counts lines
    with a word that equal an earlier line.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            counts = [pa.array(c, pa.int64()) for c in _count(batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["host"], *counts], names=["doc_id", "host", *_COUNTS])

    docs = docs.select("doc_id", F.col(host).cast("string").alias("host"), "text")
    return docs.mapInArrow(count, T.StructType([docs.schema["doc_id"], docs.schema["host"],
                                                *(T.StructField(c, T.LongType()) for c in _COUNTS)]))


def host_rates(features: DataFrame) -> DataFrame:
    """Per host: n_docs and, for each host rule, its failure rate shrunk by an empirical beta prior."""
    sums = features.groupBy("host").agg(F.count(F.lit(1)).alias("n_docs"),
                                        *(F.sum(F.expr(r).cast("long")).alias(k) for k, r in HOST_RULES.items()))
    share = {k: F.col(k) / F.col("n_docs") for k in HOST_RULES}
    spread = sums.agg(F.avg(1 / F.col("n_docs")).alias("noise"),
                      *((F.sum(k) / F.sum("n_docs")).alias(f"mean_{k}") for k in HOST_RULES),
                      *(F.var_pop(share[k]).alias(f"var_{k}") for k in HOST_RULES)).first()

    def shrunk(k: str) -> Column:
        mean = spread[f"mean_{k}"] or 0.0
        within = mean * (1 - mean)  # variance of one document's failure
        between = max((spread[f"var_{k}"] or 0.0) - within * (spread["noise"] or 0.0), 1e-6)
        strength = max(within / between - 1, 1.0)  # documents' worth of prior belief
        return ((F.col(k) + strength * mean) / (F.col("n_docs") + strength)).alias(f"{k}_rate")

    return sums.select("host", "n_docs", *map(shrunk, HOST_RULES))


def judge_documents(docs: DataFrame, host: str = "source") -> DataFrame:
    """The documents' counts with base_failed and kept.

    A document is dropped if it fails a base rule, or fails a host rule that its host's shrunk rate says is the host's
    habit (above HOST_LIMIT). Clean documents of a bad host stay.
    """
    features = materialize(count_features(docs, host))
    base = F.lit(False)
    for rule in BASE_RULES.values():
        base = base | F.expr(rule)
    habit = F.lit(False)
    for name, rule in HOST_RULES.items():
        habit = habit | (F.expr(rule) & (F.col(f"{name}_rate") > HOST_LIMIT))
    rates = host_rates(features).withColumnRenamed("host", "_host")
    judged = features.join(rates, F.col("host").eqNullSafe(F.col("_host")), "left").drop("_host")
    return judged.withColumn("base_failed", base).withColumn("kept", ~base & ~habit)
