"""Jobs over a folder of text tables: each takes a session and the folder and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citysense.llm import (
    decontamination, infilling, near_duplicates, pieces, pii, quality, secret_scan, sharding, spans, token_files, toxicity,
)
from citysense.session import scratch_path, table_path


#: Texts that reach a Python worker at once; long ones would otherwise add up.
TEXTS_PER_BATCH = 1000


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXTS_PER_BATCH)
    return spark.read.parquet(table_path(tables_dir, name))


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans of personal data in every document, with counts and a digest of the formal kinds."""
    found = read_table(spark, tables_dir, "documents").select("doc_id", pii.find_pii(F.col("text")).alias("found"))
    formal = spans.of_kinds(F.col("found"), pii.FORMAL_KINDS)
    return found.select(
        "doc_id", *[spans.count(F.col("found"), k).alias(f"n_{k}") for k in pii.FORMAL_KINDS],
        spans.digest(formal).alias("base_sha256"), spans.listing(F.col("found")).alias("spans"),
        F.array_join(F.transform("found", lambda s: s["score"].cast("string")), ",").alias("scores"))


def find_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans of secrets in every document, with counts and a digest of the known forms."""
    found = secret_scan.scan_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    known = ["assign", "access", "hex"]
    return found.select(
        "doc_id", *[spans.count(F.col("secrets"), k).alias(f"n_{k}") for k in known],
        spans.digest(spans.of_kinds(F.col("secrets"), known)).alias("base_sha256"), spans.listing(F.col("secrets")).alias("spans"))


def shard_documents(spark: SparkSession, tables_dir: str, shards: int = 8, seed: int = 17) -> DataFrame:
    """Write all documents into shuffled shards and list where each one went, and where it would
    go with one more shard."""
    docs = read_table(spark, tables_dir, "documents")
    placed = sharding.write_shards(docs, scratch_path(spark, "shards"), shards=shards, seed=seed)
    return placed.select(
        "doc_id", sharding.text_bytes().alias("size"), F.crc32(F.coalesce(F.col("text"), F.lit(""))).alias("text_crc32"),
        F.lit("key").alias("law"), "shard", "slot", sharding.shard_of(F.col("doc_id"), shards + 1, seed).alias("grown_shard"))


def piece_model(folder: str | None = None) -> str:
    """The SentencePiece model in a folder of tokenizer files (default: $TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_documents(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Token counts and digests of every document's piece ids and of the text decoded from them."""
    docs = read_table(spark, tables_dir, "documents")
    return docs.select("doc_id", pieces.encode_pieces(F.col("text"), model_path or piece_model()).alias("e")).select(
        "doc_id", F.col("e.n_ids").alias("n_tokens"), F.sha2("e.ids", 256).alias("ids_sha256"), F.sha2("e.decoded", 256).alias("decoded_sha256"))


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shingle count and group of near duplicates of every document."""
    return near_duplicates.near_duplicate_groups(read_table(spark, tables_dir, "documents"), words=3, similarity=0.9)


def key_remainder(key: str, parts: int) -> Column:
    """A fixed part of the rows by the CRC-32 of the key's decimal text, for held-out scoring."""
    return F.pmod(F.crc32(F.col(key).cast("string")), F.lit(parts))


def score_document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document by models fitted without the held-out fifth of the labels."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").where(key_remainder("doc_id", 5) != 0).select("doc_id", F.col("toxic").alias("label"))
    scored = toxicity.score_toxicity(docs, toxicity.fit(docs, labels), out="score")
    return scored.select("doc_id", (key_remainder("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def score_document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document by voters that exclude the held-out quarter of the labels."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").where(key_remainder("doc_id", 4) != 2).select("doc_id", F.col("quality").alias("label"))
    scored = quality.score_quality(docs, quality.fit(docs, labels), out="score")
    return scored.select("doc_id", (key_remainder("doc_id", 4) == 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in documents, one row for each document and item."""
    return decontamination.find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def write_document_tokens(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None, end_id: int = 2) -> DataFrame:
    """Store the token ids of all documents in files, and describe what is read back from them."""
    folder = scratch_path(spark, "tokens")
    with open(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), "rb") as file:
        token_files.write_token_files(read_table(spark, tables_dir, "documents"), folder, file.read(), end_id)
    return token_files.read_token_files(spark, folder).select(
        F.col("key").alias("doc_id"), "start", F.col("n_ids").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def infill_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill-in-the-middle examples of all documents, with digests of each and of the text restored from it."""
    made = infilling.add_infilling(read_table(spark, tables_dir, "documents").select("doc_id", "text")).select("doc_id", "infilled.*")
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(infilling.restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
