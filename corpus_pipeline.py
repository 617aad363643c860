"""Prepare a document table for training: drop toxic texts, repeats and benchmark leaks, remove
personal data, and encode what is left.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame; its result is written before
the next stage reads it. All stages but the last keep the columns of the documents.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citysense.llm import decontamination, jobs, near_duplicates, pieces, pii, toxicity
from citysense.operators.joins import broadcast_if_small
from citysense.session import scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents whose toxicity is below one half."""
    labels = jobs.read_table(spark, tables_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    model = toxicity.fit(docs.select("doc_id", "text"), labels)
    return toxicity.score_toxicity(docs, model, out="toxicity_score").where("toxicity_score < 0.5").drop("toxicity_score")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares 0.8 of its 5-word shingles.

    Documents without an id can't be told apart, so all of them stay."""
    named = docs.where("doc_id is not null")
    firsts = near_duplicates.near_duplicate_groups(named, words=5, similarity=0.8).where("doc_id = component_id").select("doc_id")
    return near_duplicates.keep_listed(named, firsts).union(docs.where("doc_id is null"))


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    leaks = decontamination.find_leaks(docs, jobs.read_table(spark, tables_dir, "benchmark")).select("doc_id").distinct()
    path = scratch_path(spark, "leaks")
    leaks.write.parquet(path)
    return docs.join(broadcast_if_small(spark.read.parquet(path)), "doc_id", "left_anti").select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by its kind and count the characters anew."""
    return pii.redact_pii(docs).withColumn("n_chars", F.length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Piece ids of each document, and whether decoding them gives its text again."""
    encoded = docs.select("doc_id", "text", pieces.encode_pieces(F.col("text"), jobs.piece_model()).alias("e"))
    return encoded.select(
        "doc_id", F.col("e.n_ids").alias("n_tokens"), F.when(F.col("e.n_ids") > 0, F.split("e.ids", ",").cast("array<int>")).otherwise(F.array().cast("array<int>")).alias("ids"),
        (F.col("e.decoded") == F.coalesce("text", F.lit(""))).alias("round_trip"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_leaks),
    ("personal_data", redact_personal_data),
    ("piece_encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a tables folder."""
    docs, base = jobs.read_table(spark, tables_dir, "documents"), scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{base}/{name}")
        docs = spark.read.parquet(f"{base}/{name}")
    return docs
