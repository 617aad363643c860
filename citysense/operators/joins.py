"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citysense.settings import BROADCAST_MAX_ROWS, BROADCAST_MAX_ROWS_SETTING


def is_small(dim: DataFrame, max_rows: int | None = None) -> bool:
    """Whether ``dim`` has at most the broadcast bound of rows."""
    if max_rows is None:
        max_rows = int(dim.sparkSession.conf.get(BROADCAST_MAX_ROWS_SETTING,
                                                 str(BROADCAST_MAX_ROWS)))
    return dim.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(dim: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Broadcast a dimension only after checking its size.

    Counts at most ``max_rows + 1`` rows of the (static) dimension; beyond
    the bound the plain DataFrame is returned and Spark joins with a shuffle.
    The bound defaults to the session setting ``citysense.broadcast.maxRows``
    or ``BROADCAST_MAX_ROWS``.
    """
    return F.broadcast(dim) if is_small(dim, max_rows) else dim


#: A key with more than one in so many rows is busy; its rows are spread over so many tasks.
BUSY_SHARE = 1000
BUSY_TASKS = 64


def busy_keys(rows: DataFrame, key: str) -> list:
    """Keys that hold more than 1 / BUSY_SHARE of the rows each, so fewer than BUSY_SHARE."""
    counts = rows.groupBy(key).count().persist()
    try:
        total = counts.agg(F.sum("count")).first()[0] or 0
        busy = counts.where((F.col("count") > total / BUSY_SHARE) & F.col(key).isNotNull())
        return [row[0] for row in busy.select(key).collect()]
    finally:
        counts.unpersist()


def left_join_dimension(rows: DataFrame, key: str, dim: DataFrame, dim_key: str) -> DataFrame:
    """Left join of facts with a dimension; every column of both is kept.

    A small dimension is broadcast. A larger one is joined with a shuffle, in which a key with a
    large share of the facts would fill one task. So the rows of such keys are dealt to several
    tasks, each of which gets the key's dimension rows. Streaming facts can't be counted first;
    they are joined plainly.
    """
    on_key = rows[key] == dim[dim_key]
    if is_small(dim):
        return rows.join(F.broadcast(dim), on_key, "left")
    busy = [] if rows.isStreaming else busy_keys(rows, key)
    if not busy:
        return rows.join(dim, on_key, "left")
    dealt = rows.withColumn("_task", F.when(F.col(key).isin(busy), F.monotonically_increasing_id() % BUSY_TASKS).otherwise(0))
    every = F.sequence(F.lit(0), F.lit(BUSY_TASKS - 1))
    copies = dim.withColumn("_copy", F.explode(F.when(F.col(dim_key).isin(busy), every).otherwise(F.array(F.lit(0)))))
    joined = dealt.join(copies, (dealt[key] == copies[dim_key]) & (F.col("_task") == F.col("_copy")), "left")
    return joined.drop("_task", "_copy")
