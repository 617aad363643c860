"""Ordered computations that stay distributed when one key is huge.

A window partitioned by a key puts all of that key's rows in one task; a
node that sends a third of all readings would then dominate the job. The
helpers here partition by ``(key, bucket)`` instead, where the bucket is a
coarse slice of the ordering column (a day of time, say), and stitch the
buckets together through a small per-bucket summary whose size depends on
the time span, not on the data volume.

Global positions use range partitioning: Spark samples the sort keys, each
task sorts one contiguous range, and the small table of per-task counts
gives every task its starting offset.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citysense.operators.joins import broadcast_if_small
from citysense.session import cut_lineage


def with_previous(df: DataFrame, keys: list[str], order: list[str], bucket: str,
                  values: list[str]) -> DataFrame:
    """Add ``prev_<v>`` for each value column: the previous row's value per key
    in ``order`` (NULL for a key's first row). NULL keys form one key.

    ``bucket`` names a column that is non-decreasing along ``order``.
    """
    wb = Window.partitionBy(*keys, bucket).orderBy(*order)
    local = df.select("*", *[F.lag(v).over(wb).alias(f"_lp_{v}") for v in values],
                      (F.row_number().over(wb) == 1).alias("_first"))
    fields = ([F.col(c).alias(f"_o{i}") for i, c in enumerate(order)]
              + [F.col(v).alias(f"_v_{v}") for v in values])
    last = df.groupBy(*keys, bucket).agg(F.max(F.struct(*fields)).alias("_last"))
    wk = Window.partitionBy(*keys).orderBy(bucket)
    last = last.select(*[F.col(k).alias(f"_k_{k}") for k in keys],
                       F.col(bucket).alias("_k_bucket"),
                       F.lag("_last").over(wk).alias("_prev_last"))
    cond = reduce(lambda a, b: a & b,
                  [local[k].eqNullSafe(last[f"_k_{k}"]) for k in keys]
                  + [local[bucket] == last["_k_bucket"]])
    j = local.join(last, cond, "left")
    out = j.select(*df.columns, *[
        F.when(F.col("_first"), F.col(f"_prev_last._v_{v}")).otherwise(F.col(f"_lp_{v}"))
        .alias(f"prev_{v}") for v in values])
    return out


def default_partitions(df: DataFrame) -> int:
    spark = df.sparkSession
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")),
               spark.sparkContext.defaultParallelism)


def sorted_by_range(df: DataFrame, order: list[Column], num_partitions: int | None = None) -> DataFrame:
    """Rows in one global order: partitions hold consecutive ranges, each sorted. Rows equal in
    every ordering column must be interchangeable; they may lie in several partitions, so even
    one row repeated a huge number of times is spread over many tasks."""
    n = num_partitions or default_partitions(df)
    # The tie column only splits repeats. It follows from the scan, so a repeated task gives it again.
    tied = df.withColumn("_tie", F.monotonically_increasing_id())
    return tied.repartitionByRange(n, *order, "_tie").sortWithinPartitions(*order, "_tie").drop("_tie")


def with_global_position(df: DataFrame, order: list[Column], out: str = "seq",
                         num_partitions: int | None = None) -> DataFrame:
    """Add the 1-based position of each row in the total ``order`` (see ``sorted_by_range``).

    Rows are shuffled once; each then gets its place in its partition, and a small table with
    one row per partition says how many rows came before.
    """
    placed = cut_lineage(sorted_by_range(df, order, num_partitions)
                         .withColumn("_at", F.monotonically_increasing_id()))
    return number_runs(placed.withColumn("_run", F.shiftright("_at", 33)), "_run", "_run", "_at", out)


def number_runs(df: DataFrame, run: str, run_order: str, at: str, out: str) -> DataFrame:
    """Number rows that lie in runs without gaps: ``at`` grows by one from row to row of a ``run``,
    and ``run_order`` orders the runs. There must be few runs, such as partitions or files; they
    are ordered in one task. Drops the columns given."""
    runs = df.groupBy(F.col(run).alias("_r")).agg(F.min(run_order).alias("_o"), F.min(at).alias("_first"), F.count("*").alias("_n"))
    earlier = Window.orderBy("_o").rowsBetween(Window.unboundedPreceding, -1)
    starts = runs.select("_r", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) + 1 - F.col("_first")).alias("_shift"))
    rest = [c for c in df.columns if c not in (run, run_order, at)]
    return df.join(broadcast_if_small(starts), df[run] == starts["_r"]).select((F.col(at) + F.col("_shift")).alias(out), *rest)


def with_cumulative_weight(df: DataFrame, order: list, weight: str,
                           out: str = "cum", num_partitions: int | None = None) -> DataFrame:
    """Add the running total of ``weight`` over the global ``order``
    (inclusive of the row). Order columns (names or sort expressions) must
    identify a row."""
    n = num_partitions or default_partitions(df)
    tagged = cut_lineage(df.repartitionByRange(n, *order)
                         .withColumn("_pid", F.spark_partition_id()))
    wp = (Window.partitionBy("_pid").orderBy(*order)
          .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = tagged.withColumn("_local", F.sum(weight).over(wp))
    totals = tagged.groupBy("_pid").agg(F.sum(weight).alias("_t"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(F.col("_pid").alias("_opid"),
                            F.coalesce(F.sum("_t").over(w), F.lit(0)).alias("_off"))
    j = local.join(F.broadcast(offsets), local["_pid"] == offsets["_opid"])
    return j.select(*df.columns, (F.col("_off") + F.col("_local")).alias(out))


def weighted_group_median(weighted: DataFrame, key: str, x: str, weight: str,
                          out: str) -> DataFrame:
    """Exact median of ``x`` per ``key`` where each row stands for ``weight``
    copies (mean of the two middle values when the count is even), from a
    global weighted rank; no group is gathered into one task.
    Returns ``key, n, out``."""
    ranked = with_cumulative_weight(weighted.select(key, x, F.col(weight).alias("_w")),
                                    [key, x], "_w", "_cum")
    base = ranked.groupBy(key).agg(F.min(F.col("_cum") - F.col("_w")).alias("_base"),
                                   F.sum("_w").alias("n"))
    r = ranked.join(broadcast_if_small(base), key)
    lo = F.col("_cum") - F.col("_w") - F.col("_base") + 1
    hi = F.col("_cum") - F.col("_base")
    k1 = F.floor((F.col("n") + 1) / 2)
    k2 = F.floor(F.col("n") / 2) + 1
    hit1 = (lo <= k1) & (k1 <= hi)
    hit2 = (lo <= k2) & (k2 <= hi)
    picked = r.where(hit1 | hit2).select(
        key, "n", F.when(hit1, F.col(x)).alias("_a"), F.when(hit2, F.col(x)).alias("_b"))
    return picked.groupBy(key).agg(F.first("n").alias("n"),
                                   ((F.max("_a") + F.max("_b")) / 2).alias(out))


def exact_group_median(values: DataFrame, key: str, x: str, out: str) -> DataFrame:
    """Exact median of ``x`` per ``key`` over raw rows; copies of a value are
    counted first. Returns ``key, n, out``."""
    pa = values.groupBy(key, x).agg(F.count(F.lit(1)).alias("_n"))
    return weighted_group_median(pa, key, x, "_n", out)


def with_segment_ids(df: DataFrame, keys: list[str], order: list[str], bucket: str,
                     values: list[str], breaks, out: str = "segment") -> DataFrame:
    """Number maximal segments per key along ``order`` (1, 2, ...).

    ``breaks(prev, cur)`` gets two dicts of columns (the previous and the
    current row's ``values``) and says whether the current row starts a new
    segment; a key's first row always does. One window pass per
    (key, bucket) numbers breaks locally; a per-bucket summary, small and
    ordered by bucket, decides whether each bucket's first row breaks from
    the previous bucket and how many segments came before.
    """
    wb = Window.partitionBy(*keys, bucket).orderBy(*order)
    cum = wb.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first = F.row_number().over(wb) == 1
    prev = {v: F.lag(v).over(wb) for v in values}
    cur = {v: F.col(v) for v in values}
    local = df.select("*", first.alias("_first"),
                      F.when(first, F.lit(0)).otherwise(breaks(prev, cur).cast("int")).alias("_brk"))
    local = local.withColumn("_cum", F.sum("_brk").over(cum))
    fields = ([F.col(c).alias(f"_o{i}") for i, c in enumerate(order)]
              + [F.col(v).alias(f"_v_{v}") for v in values])
    summary = local.groupBy(*keys, bucket).agg(
        F.min(F.struct(*fields)).alias("_head"), F.max(F.struct(*fields)).alias("_tail"),
        F.sum("_brk").alias("_n"))
    wk = Window.partitionBy(*keys).orderBy(bucket)
    prev_tail = F.lag("_tail").over(wk)
    head_brk = F.when(prev_tail.isNull(), F.lit(1)).otherwise(
        breaks({v: prev_tail[f"_v_{v}"] for v in values},
               {v: F.col("_head")[f"_v_{v}"] for v in values}).cast("int"))
    summary = summary.select(*keys, bucket, head_brk.alias("_hb"), "_n")
    before = wk.rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(
        *[F.col(k).alias(f"_k_{k}") for k in keys], F.col(bucket).alias("_k_bucket"), "_hb",
        F.coalesce(F.sum(F.col("_hb") + F.col("_n")).over(before), F.lit(0)).alias("_off"))
    cond = reduce(lambda a, b: a & b,
                  [local[k].eqNullSafe(summary[f"_k_{k}"]) for k in keys]
                  + [local[bucket] == summary["_k_bucket"]])
    j = local.join(summary, cond, "left")
    return j.select(*df.columns,
                    (F.col("_off") + F.col("_hb") + F.col("_cum")).cast("bigint").alias(out))
