"""Corpus jobs over a folder of tables: each applies one operator with production parameters to a whole table.

Every function takes (spark, folder) and returns one row per document or page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.decontaminate import contamination_report
from tidewatch.llm.main_text import main_texts
from tidewatch.llm.near_duplicates import near_duplicates
from tidewatch.llm.passages import remove_repeated_passages
from tidewatch.llm.quality_rules import judge_documents
from tidewatch.llm.resampling import resample
from tidewatch.llm.substrings import remove_repeated_substrings
from tidewatch.llm.token_counts import count_pieces
from tidewatch.llm.tokens import encode_texts, tokenizer_json
from tidewatch.llm.toxicity import fit, score
from tidewatch.llm.vector_codes import compress, digest, with_label_errors


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of the benchmark's items, how many of their words, and from which items."""
    report = contamination_report(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return report.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                         F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                         (F.col("n_hit") > 0).alias("contaminated"))


def host_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of every document and whether it is kept, given its own failures and its source's habits."""
    return judge_documents(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document. A fifth of the documents, chosen by a checksum of the id, is held out from learning."""
    docs = _table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))
    labels = _table(spark, folder, "labels").where(~held_out).select("doc_id", F.col("toxic").alias("label"))
    return score(docs, fit(docs, labels)).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_resampling(spark: SparkSession, folder: str) -> DataFrame:
    """Importance of every document for a corpus like the documents labelled as good, and whether it is drawn."""
    return resample(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the text they decode to."""
    rows = encode_texts(_table(spark, folder, "documents").select("doc_id", "text"), tokenizer_json())
    listed = F.array_join(F.col("ids").cast("array<string>"), " ")
    return rows.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to, and the one document kept of it."""
    return near_duplicates(_table(spark, folder, "documents")).drop("text_key")


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every web page, without the site's navigation, notices, adverts and comments."""
    texts = main_texts(_table(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once passages that stand earlier in the corpus are gone."""
    return remove_repeated_passages(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once all byte strings that stand in more than one place are gone."""
    return remove_repeated_substrings(_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def word_piece_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and word pieces of every document."""
    return count_pieces(_table(spark, folder, "documents"), tokenizer_json())


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """A short code for every embedding, its error, the error of all embeddings with its label, and a digest of the codebooks."""
    codes, books = compress(_table(spark, folder, "embeddings"))
    return with_label_errors(codes).select("vec_id", "code", "error", "label_error", F.lit(digest(books)).alias("codebooks_sha256"))
