"""A trie of the turns that conversations share from their start.

Each distinct sequence of first turns is a node. Conversations are cut into blocks of a few
turns; one row holds a block, with a column for each turn in it. A ROLLUP over these columns
then aggregates every prefix in the block at once. A later block is keyed by the node in which
the block before it ends, so conversations of any length take a single pass.

Turns are known by two 64-bit hashes of their place, role and text, and a node by those of its
turns, XORed. With N nodes the chance that any two are confused is about N * N / 2**129.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citysense.operators.joins import broadcast_if_small
from citysense.operators.sequence import default_partitions
from citysense.session import cut_lineage

#: Turns in one block.
BLOCK = 8
#: Conversation ids are joined to lists within ranges of so many ids.
ID_RANGE = 65_536
_WORD = r"[^\x20\x09-\x0D]+"


def _lay_out(rows: DataFrame, order: list[Column]) -> DataFrame:
    """Sort rows by conversation and order over many tasks. Adds `at`, which grows along the
    order, and `part`, the task. Equal rows may go to different tasks, so none is overfull."""
    spread = rows.withColumn("tie", F.monotonically_increasing_id())
    sorted_rows = spread.repartitionByRange(default_partitions(rows), "conv_id", *order, "tie").sortWithinPartitions("conv_id", *order, "tie")
    return cut_lineage(sorted_rows.drop("tie").select("*", F.monotonically_increasing_id().alias("at"), F.spark_partition_id().alias("part")))


def _running(rows: DataFrame, values: dict[str, Column], fold: Callable, merge: Callable, backwards: bool = False) -> DataFrame:
    """Add columns with the fold (a sum, say) of each value over a conversation's rows up to this
    one, or from this one on. What a conversation's other parts hold comes from a broadcast table
    with fewer rows than there are parts, since parts are consecutive."""
    way = "desc" if backwards else "asc"
    inside = Window.partitionBy("conv_id", "part").orderBy(getattr(F.col("at"), way)()).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy(getattr(F.col("part"), way)()).rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy("conv_id", "part").agg(*[fold(value).alias(name) for name, value in values.items()])
    others = totals.select(
        F.col("conv_id").alias("other"), F.col("part").alias("other_part"), F.count("*").over(earlier).alias("before"),
        *[fold(name).over(earlier).alias(f"other_{name}") for name in values]).where("before > 0").drop("before")
    own = rows.select("*", *[fold(value).over(inside).alias(name) for name, value in values.items()])
    return own.join(F.broadcast(others), F.col("conv_id").eqNullSafe(F.col("other")) & (F.col("part") == F.col("other_part")), "left").select(
        *[F.col(c) for c in rows.columns], *[merge(F.col(name), F.coalesce(f"other_{name}", F.lit(0))).alias(name) for name in values])


def number_turns(turns: DataFrame) -> DataFrame:
    """Turns with their `place` in the conversation, from 1: conv_id, place, role, text.

    They are ordered by turn (null first); those with one number by role, then by a hash of the
    text. Null roles and texts become empty."""
    role, text = [F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    rows = turns.select("conv_id", "turn", role, text).withColumn("mark", F.xxhash64("text"))
    laid = _lay_out(rows, [F.col("turn").asc_nulls_first(), F.col("role"), F.col("mark")])
    return _running(laid, {"place": F.lit(1)}, F.sum, lambda a, b: a + b).select("conv_id", "place", "role", "text")


def _paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each turn, and one with place 0 for each conversation: the hashes of the turn
    (x, y), those of the node that it leads to (node_x, node_y), and the words of its text."""
    role, text = [F.coalesce(c, F.lit("")) for c in ("role", "text")]
    said = turns.select(
        "conv_id", F.lit(1).alias("kind"), "turn", role.alias("role"), F.xxhash64(text).alias("mark"), F.xxhash64(F.lit(1), text).alias("mark2"), F.regexp_count(text, F.lit(_WORD)).alias("words"))
    begun = conversations.select("conv_id", F.lit(0).alias("kind"), *[F.lit(None).cast(said.schema[c].dataType).alias(c) for c in said.columns[2:]])
    laid = _lay_out(begun.union(said), [F.col("kind"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("mark"), F.col("mark2")])
    placed = _running(laid, {"place": F.lit(1)}, F.sum, lambda a, b: a + b).withColumn("place", F.col("place") - 1)
    x, y = [F.when(F.col("kind") == 0, 0).otherwise(F.xxhash64(F.lit(seed), "place", "role", "mark", "mark2")) for seed in (2, 3)]
    hashed = placed.select("conv_id", "part", "at", "place", x.alias("x"), y.alias("y"), "words")
    return cut_lineage(_running(hashed, {"node_x": F.col("x"), "node_y": F.col("y")}, F.bit_xor, lambda a, b: a.bitwiseXOR(b)))


def _blocks(paths: DataFrame) -> DataFrame:
    """One row for each block of turns of a conversation, with the node before it (from_x, from_y)
    and its turns as columns t1, t2 and so on."""
    slot = F.when(F.col("place") == 0, -1).otherwise((F.col("place") - 1) % BLOCK)
    cut = paths.select("*", F.floor(F.greatest(F.col("place") - 1, F.lit(0)) / BLOCK).alias("block"), slot.alias("slot"))
    held = [F.max(F.when(F.col("slot") == i, F.col(c))).alias(f"{c}{i + 1}") for i in range(BLOCK) for c in ("x", "y", "words")]
    before = [F.max(F.when(F.col("slot") <= 0, F.col(f"node_{c}").bitwiseXOR(F.col(c)))).alias(f"from_{c}") for c in ("x", "y")]
    turns = [F.when(F.col(f"x{i}").isNotNull(), F.struct(F.col(f"x{i}").alias("x"), F.col(f"y{i}").alias("y"), F.col(f"words{i}").alias("words"))).alias(f"t{i}") for i in range(1, BLOCK + 1)]
    return cut.groupBy("conv_id", "block").agg(*before, *held).select("conv_id", "block", "from_x", "from_y", *turns)


def _nodes(paths: DataFrame) -> DataFrame:
    """Every prefix with its members' number and smallest id."""
    turns = ", ".join(f"t{i}" for i in range(1, BLOCK + 1))
    rolled = paths.sparkSession.sql(
        f"""SELECT block, from_x, from_y, {turns}, {BLOCK} - bit_count(grouping_id()) AS level,
                   min(conv_id) AS conv_id, count(*) AS n_convs
            FROM {{blocks}} GROUP BY block, from_x, from_y, ROLLUP ({turns})""", blocks=_blocks(paths))
    last = F.get(F.array(*[F.col(f"t{i}") for i in range(1, BLOCK + 1)]), F.col("level") - 1)
    found = rolled.withColumn("last", last).where("last is not null or (level = 0 and block = 0)")

    def folded(c: str) -> Column:
        node = F.col(f"from_{c}")
        for i in range(1, BLOCK + 1):
            node = node.bitwiseXOR(F.coalesce(F.col(f"t{i}.{c}"), F.lit(0)))
        return node

    nodes = found.select((F.col("block") * BLOCK + F.col("level")).alias("depth"), folded("x").alias("node_x"), folded("y").alias("node_y"), "last", "conv_id", "n_convs")
    return nodes.select(
        "node_x", "node_y", "depth", "conv_id", "n_convs", F.coalesce("last.words", F.lit(0)).cast("long").alias("words"),
        *[F.when(F.col("depth") > 0, F.col(f"node_{c}").bitwiseXOR(F.col(f"last.{c}"))).alias(f"parent_{c}") for c in ("x", "y")])


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The trie of turns (conv_id, turn, role, text), as two tables.

    Nodes: node_x, node_y (its key); depth; conv_id, its smallest member; parent_conv_id, that of
    its parent (null for the root); n_convs, members; n_children; n_leaves, childless nodes in its
    subtree; saved_tokens, words that needn't be read again when every prefix is read once.
    Ends: conv_id, node_x, node_y, the node in which each conversation ends.

    Turns are ordered as in `number_turns`; every row is one turn, also a repeated one. List
    conversations without turns in `conversations` (conv_id); they end at the root. Rows without
    a conv_id are one conversation. No conversations give no nodes."""
    known = turns.select("conv_id")
    if conversations is not None:
        known = known.union(conversations.select("conv_id"))
    paths = _paths(turns, known.distinct())
    nodes = cut_lineage(_nodes(paths))
    parents = nodes.where("depth > 0").groupBy(F.col("parent_x").alias("node_x"), F.col("parent_y").alias("node_y")).agg(F.count("*").alias("n_children"))
    counted = nodes.join(parents, ["node_x", "node_y"], "left").fillna(0, ["n_children"])
    # Each node is charged to its smallest member, so a subtree's sums are those of its members
    # from the node on.
    charged = counted.select(
        F.col("conv_id").alias("owner"), F.col("depth").alias("place"), (F.col("n_children") == 0).cast("long").alias("leaf"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved"))
    own = paths.join(charged, F.col("conv_id").eqNullSafe(F.col("owner")) & (paths["place"] == charged["place"]), "left")
    sums = _running(
        own.select("conv_id", "part", "at", "node_x", "node_y", F.coalesce("leaf", F.lit(0)).alias("leaf"), F.coalesce("saved", F.lit(0)).alias("saved")),
        {"n_leaves": F.col("leaf"), "saved_tokens": F.col("saved")}, F.sum, lambda a, b: a + b, backwards=True)
    subtrees = sums.where("n_leaves > 0 or saved_tokens > 0").groupBy("node_x", "node_y").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    above = nodes.join(parents.select("node_x", "node_y"), ["node_x", "node_y"], "left_semi").select(
        F.col("node_x").alias("parent_x"), F.col("node_y").alias("parent_y"), F.col("conv_id").alias("parent_conv_id"))
    whole = counted.join(subtrees, ["node_x", "node_y"]).join(broadcast_if_small(above), ["parent_x", "parent_y"], "left")
    ends = paths.groupBy("conv_id").agg(F.max(F.struct("place", "node_x", "node_y")).alias("end")).select("conv_id", "end.node_x", "end.node_y")
    return whole.select("node_x", "node_y", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"), ends


def digest_ends(ends: DataFrame) -> DataFrame:
    """SHA-256 (lower-case hex) of the ids that end in each node, ascending and joined by commas.

    A node's list may be of any length: ids are joined within ranges, and the hash is fed with one
    range after the other."""
    listed = ends.groupBy("node_x", "node_y", F.floor(F.col("conv_id") / ID_RANGE).alias("range")).agg(F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids"))
    schema = "node_x long, node_y long, ends_sha256 string"

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for x, y, ids in zip(*[batch.column(c).to_pylist() for c in ("node_x", "node_y", "ids")]):
                if (x, y) == node:
                    state.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, state.hexdigest()))
                node, state = (x, y), hashlib.sha256(ids.encode())
            yield _digests(done)
        if node:
            yield _digests([(*node, state.hexdigest())])

    return listed.repartition("node_x", "node_y").sortWithinPartitions("node_x", "node_y", "range").mapInArrow(digest, schema)


def _digests(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    x, y, digests = zip(*rows) if rows else ((), (), ())
    return pa.record_batch([pa.array(x, pa.int64()), pa.array(y, pa.int64()), pa.array(digests, pa.string())], ["node_x", "node_y", "ends_sha256"])


def describe_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each node of `build_trie`, without its key but with `ends_sha256` of
    `digest_ends`, the digest of no ids where no conversation ends."""
    nodes, ends = build_trie(turns, conversations)
    none = hashlib.sha256().hexdigest()
    return nodes.join(digest_ends(ends), ["node_x", "node_y"], "left").fillna(none, ["ends_sha256"]).drop("node_x", "node_y")
