"""Shuffle a table into training shards, in two passes.

Pass one scatters the records by a seeded hash into buckets that fit in memory. Pass two
shuffles each bucket with a seeded Fisher-Yates shuffle and writes it as one file of its
shard. Rows that shared a source, a topic or a text end up far apart, and no task ever holds
more than a bucket.

The shard of a record depends on its key and the number of shards alone: every shard bids a
hash of the key, and the highest bid wins. A further shard wins records from the others, and
no record moves between those.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKET_BYTES = 24 << 20


def text_bytes(text: str = "text") -> Column:
    """UTF-8 bytes of the text (null: none) plus 1, so empty records count too."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def shard_of(key: Column, shards: int, seed: int) -> Column:
    bids = F.array(*[F.xxhash64(key, F.lit(seed), F.lit(s)) for s in range(shards)])
    return (F.array_position(bids, F.array_max(bids)) - 1).cast("int")


def write_shards(docs: DataFrame, path: str, key: str = "doc_id", text: str = "text", shards: int = 8, seed: int = 17, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Write all rows below `path` as Parquet, by shard and bucket, and read them back.

    The result has the columns of `docs` and shard, bucket, slot: the place in the shard, from 0
    without gaps. A file holds its rows in slot order. Columns of these names in `docs` are
    replaced. Null keys share a shard; rows with equal keys are told apart by their text. An
    empty table gives no rows. `path` must not exist."""
    size = docs.agg(F.sum(text_bytes(text))).first()[0] or 0
    buckets = max(1, math.ceil(size / shards / bucket_bytes))
    docs = docs.drop("shard", "bucket", "slot")
    scattered = docs.withColumn("shard", shard_of(F.col(key), shards, seed)).withColumn(
        "bucket", F.pmod(F.xxhash64(F.col(key), F.col(text), F.lit(seed), F.lit("bucket")), F.lit(buckets)).cast("int"))
    schema = scattered.withColumn("slot", F.lit(0).cast("long")).schema

    def shuffle(group: tuple, rows: pa.Table) -> pa.Table:
        shard, bucket = (v.as_py() for v in group)
        order = _stable_order(rows, key, text)
        rng = np.random.default_rng([seed, shard, bucket])
        last = range(len(order) - 1, 0, -1)
        for i, j in zip(last, rng.integers(0, np.array(last, np.int64) + 1).tolist()):
            order[i], order[j] = order[j], order[i]
        return rows.take(pa.array(order)).append_column("slot", pa.array(np.arange(len(order)), pa.int64()))

    shuffled = scattered.groupBy("shard", "bucket").applyInArrow(shuffle, schema)
    shuffled.sortWithinPartitions("shard", "bucket", "slot").write.partitionBy("shard", "bucket").parquet(path)
    return read_shards(docs.sparkSession, path, schema)


def _stable_order(rows: pa.Table, key: str, text: str) -> list[int]:
    """Row numbers by key, then text: a task that runs again shuffles the same sequence."""
    return pc.sort_indices(rows.select([key, text]).rename_columns(["k", "t"]), [("k", "ascending"), ("t", "ascending")]).to_pylist()


def read_shards(spark: SparkSession, path: str, schema) -> DataFrame:
    """The written rows, with slots that run through all buckets of a shard."""
    rows = spark.read.schema(schema).parquet(path)
    sizes = rows.groupBy("shard", "bucket").count()
    before = sizes.selectExpr("shard", "bucket", "sum(count) over (partition by shard order by bucket) - count as before")
    return rows.join(F.broadcast(before), ["shard", "bucket"]).withColumn("slot", F.col("slot") + F.col("before")).drop("before").select(schema.names)
