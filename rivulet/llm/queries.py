"""The corpus operations over a folder of tables, one function per query.

Each takes the session and the folder that holds ``documents.parquet`` and
the other tables, works on every row, and returns one row per input row.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm import (bpe, decontamination, divergence, html, licences, packing, quality, scoring, sharding,
                         similarity, token_counts)
from rivulet.llm.storage import stored


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text measures of every document and whether the quality rules keep it."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "lang", "text")
    measured = stored(quality.measure(documents, keep_text=False))
    scores, cutoffs = quality.learn(measured, _table(spark, tables_dir, "labels"))
    return quality.judge(measured, scores, cutoffs).select(
        "doc_id", *[f"measures.{c}" for c in quality.COUNTS], "base_failed", "kept")


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in every document, and how many words they cover."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontamination.find_matches(documents, _table(spark, tables_dir, "benchmark"), keep_text=False)
    items = F.array_sort(F.array_distinct(F.col("matches.item")))
    return found.select(
        "doc_id", "n_words", decontamination.words_hit("matches").alias("n_hit"),
        F.size(items).cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"),
        (F.size("matches") > 0).alias("contaminated"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicate texts that every document belongs to."""
    return similarity.near_duplicates(_table(spark, tables_dir, "documents").select("doc_id", "text"))


def token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every text's token ids and of what they decode to."""
    encoded = bpe.encode_texts(
        _table(spark, tables_dir, "documents").select("doc_id", "text"),
        os.path.join(os.environ["TOKENIZER_DIR"], bpe.MULTILINGUAL), keep_text=False, decode=True)
    return encoded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes that keep equal texts together."""
    text = F.coalesce("text", F.lit(""))
    rows = _table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("group"))
    return sharding.assign_shards(rows, 16, "size", "group").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = _table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return html.extract(pages).select("page_id", "url", "text", F.char_length("text").cast("bigint").alias("n_chars"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every text under a bigram model of four fifths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    texts = _table(spark, tables_dir, "documents").select(
        "doc_id", "text", F.coalesce(~held_out, F.lit(True)).alias("training"))
    return scoring.score(texts).select(
        "doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
        "base_score", "score")


def licence_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in every document that has any, with their family."""
    return licences.find_notices(_table(spark, tables_dir, "documents").select("doc_id", "text"))


def packed_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The token ids of all documents in rows of equal length."""
    return packing.pack(_table(spark, tables_dir, "documents").select("doc_id", "text"),
                        os.path.join(os.environ["TOKENIZER_DIR"], bpe.MULTILINGUAL))


def token_counts_of_documents(spark: SparkSession, tables_dir: str, limit: int = 4096) -> DataFrame:
    """Tokens of every document under the piece vocabulary, and whether they exceed a context of ``limit``."""
    documents = _table(spark, tables_dir, "documents").select(
        "doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return token_counts.count_tokens(
        documents, os.path.join(os.environ["TOKENIZER_DIR"], token_counts.PIECES), keep_text=False).withColumn(
        "over_limit", F.col("n_tokens") > limit)


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the word use of each source is from the others of its language, and by which words."""
    return divergence.audit_sources(_table(spark, tables_dir, "documents"))
