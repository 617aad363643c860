"""Documents whose word shingles overlap almost entirely, by a vertically partitioned join.

All shingles have one global order, that of their hashes. Cutting it into fragments cuts each
document's set into segments. Two sets with a Jaccard similarity of 0.9 differ in at most a
19th of their summed sizes (a ninth for 0.8); with one fragment more than that, some segment is
equal in both.
So documents are grouped by equal segments, and only members of a group can link. A line that
many documents share puts nobody in one group, because segments mix shingles from everywhere.

Many groups hold texts that have little more than one short segment in common. A bit sketch of
each set, far smaller than the set, tells at least how many shingles two sets differ in. Members
that it proves too far apart are separated before any sets are moved.

The sets of the others are compared with one member of their group: overlaps are counted for
each fragment of the order and summed for each pair. From then on a member is known by the
shingles in which it differs from the group's common text, that is from those shingles that most
members have. These few shingles tell exactly how far any two members are apart, so one task
finds the links of a whole group from them.

Some groups of near copies are too large for that. There the member with the least difference
from the common text links to every member that it can link to at all. Two others can only link
if their differences have a shingle in common: otherwise the differences add up, and the first
member would be nearer to both. So the members are grouped again by those shingles. A shingle
that most members have belongs to the common text, so these groups are half as large at most,
and soon all are small enough. A group whose members are all connected by links already needs no
more comparison. No link is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citysense.llm.arrow_text import mix, slices
from citysense.llm.components import components
from citysense.llm.shingles import shingle_sets
from citysense.operators.joins import broadcast_if_small
from citysense.session import scratch_path

#: With more fragments than this, empty segments can't hide a link.
MOST_WITH_GAPS = 24
#: Fragments for which overlaps are counted separately.
COUNTED_FRAGMENTS = 4
#: Sketches are compared in groups up to this size; larger ones go on with all their members.
SKETCHED_MEMBERS = 4096
#: Groups with up to so many members and differing shingles are settled by one task each.
SETTLED_MEMBERS = 4096
SETTLED_SHINGLES = 1 << 21


class Nearness:
    """What a least Jaccard similarity says about the sizes and differences of linked sets.

    From common >= similarity * union follows: weight * apart <= spared * sum of sizes."""

    def __init__(self, similarity: float) -> None:
        near = Fraction(str(similarity))
        if not 0 < near < 1:
            raise ValueError(f"similarity must be between 0 and 1: {similarity}")
        self.common, self.union = near.numerator, near.denominator
        self.spared, self.weight = ((1 - near) / (1 + near)).as_integer_ratio()
        # Sizes up to each limit are cut into equally many fragments. Sets up to the first can only be equal.
        smallest = max((self.weight - 1) // (2 * self.spared), 1)
        self.size_limits = np.unique([int(smallest * 1.5 ** k) for k in range(60)])

    def apart(self, total: int) -> int:
        """In how many shingles two linked sets may differ, given the sum of their sizes."""
        return total * self.spared // self.weight

    def largest(self, size: int) -> int:
        """Size of the largest set that one of this size can link to."""
        return size * self.union // self.common

    def may_differ(self) -> Column:
        """In how many shingles a set of this `size` may differ from one that it links to."""
        largest = F.col("size") + F.floor(F.col("size") * self.union / self.common)
        return F.floor(largest * self.spared / self.weight)


def segment_marks(shingles: np.ndarray, near: Nearness) -> np.ndarray:
    """A hash of every segment. Linked sets have one in common.

    A set is cut as its own size class is, and as those of all larger sets that it can link to.
    An empty segment says nothing. So a set that could differ from a linked one in all its other
    segments adds these with any one shingle left out: some pair of segments then differs in one.
    If there are so few segments that each could differ in two, it also leaves out any two. With
    more than MOST_WITH_GAPS fragments that can't happen by chance: every difference would have
    to hit another segment until none is left (24! / 24**24, or 5e-10)."""
    size, marks = len(shingles), []
    largest = near.largest(size)
    first, last = np.searchsorted(near.size_limits, [size, largest])
    for at in range(first, last + 1):
        limit = int(near.size_limits[at])
        fragments = near.apart(2 * limit) + 1
        if fragments == 1 or not size:
            continue
        place = ((shingles >> np.uint64(32)) * np.uint64(fragments)) >> np.uint64(32)
        cuts = np.flatnonzero(np.diff(place, prepend=place[0] + np.uint64(1)))
        parts = mix(shingles)
        sums = np.add.reduceat(parts, cuts)
        salt = place[cuts] * np.uint64(0x9E3779B97F4A7C15) + np.uint64(at)
        marks.append(mix(sums + salt))
        differ = near.apart(size + min(largest, limit))
        if len(cuts) <= differ and fragments <= MOST_WITH_GAPS:
            lengths = np.diff(cuts, append=size)
            left_out = np.repeat(sums + salt, lengths) - parts
            marks.append(mix(left_out[np.repeat(lengths > 1, lengths)]))
            if 2 * len(cuts) <= differ:
                for start, length in zip(cuts[lengths > 2], lengths[lengths > 2]):
                    a, b = np.triu_indices(length, 1)
                    marks.append(mix(left_out[start + a] - parts[start + b]))
    return np.concatenate(marks) if marks else np.zeros(0, np.uint64)


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """For each of at least 2 bits a shingle, whether an odd number of shingles falls on it.

    A shingle that only one of two sets has changes one bit, so sets differ in at least as many
    shingles as their sketches do in bits. This also holds after halving both with `_folded`."""
    bits = max(1 << int(2 * len(shingles) - 1).bit_length(), 64) if len(shingles) else 64
    odd = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.uint64)


def _folded(sketch: np.ndarray, words: int) -> np.ndarray:
    while len(sketch) > words:
        sketch = sketch[:len(sketch) // 2] ^ sketch[len(sketch) // 2:]
    return sketch


def sketched_pairs(sizes: np.ndarray, sketches: list[np.ndarray], near: Nearness) -> list[tuple[int, int]]:
    """Divide a group into families, given as pairs (leader, member) of places in the group.

    Members whose sketches allow a link are in one family, so each member is in one at most.
    Those that can link to nobody are in none."""
    words = min(map(len, sketches))
    rows = np.array([_folded(s, words) for s in sketches])
    waiting, found = np.arange(len(sizes)), []
    while len(waiting):
        leader, waiting = int(waiting[0]), waiting[1:]
        queue = [leader]
        while queue and len(waiting):
            at = queue.pop()
            apart = np.bitwise_count(rows[waiting] ^ rows[at]).sum(axis=1, dtype=np.int64)
            linkable = apart <= (sizes[waiting] + sizes[at]) * near.spared // near.weight
            reached, waiting = waiting[linkable].tolist(), waiting[~linkable]
            found += [(leader, member) for member in reached]
            queue += reached
    return found


def linking_pairs(sizes: np.ndarray, apart: list[np.ndarray], near: Nearness) -> list[tuple[int, int]]:
    """Links that connect all members of a family that any links connect, as pairs of places.

    `apart` holds the shingles in which each member differs from one and the same set. Whoever is
    reached by a link isn't compared again, so near copies take few comparisons."""
    members, lengths = len(sizes), [len(a) for a in apart]
    shingles, codes = np.unique(np.concatenate(apart), return_inverse=True)
    owners = np.repeat(np.arange(members), lengths)
    common = np.flatnonzero(2 * np.bincount(codes, minlength=len(shingles)) > members)
    if len(common):  # the differences from what most members have are fewer
        lacking = np.ones((members, len(common)), bool)
        told = np.isin(codes, common)
        lacking[owners[told], np.searchsorted(common, codes[told])] = False
        who, what = np.nonzero(lacking)
        owners, codes = np.concatenate([owners[~told], who]), np.concatenate([codes[~told], common[what]])
    by_shingle, by_owner = np.argsort(codes, kind="stable"), np.argsort(owners, kind="stable")
    holders, own = owners[by_shingle], codes[by_owner]
    shingle_ends = np.cumsum(np.bincount(codes, minlength=len(shingles)))
    counts = np.bincount(owners, minlength=members)
    ends = np.cumsum(counts)
    stray = near.weight * counts - near.spared * sizes
    waiting, found = np.ones(members, bool), []
    for first in np.argsort(stray, kind="stable"):
        queue = [first] if waiting[first] else []
        waiting[first] = False
        while queue and waiting.any():
            at = queue.pop()
            alike = [holders[shingle_ends[c - 1] if c else 0:shingle_ends[c]] for c in own[ends[at] - counts[at]:ends[at]]]
            shared = np.bincount(np.concatenate(alike), minlength=members) if alike else 0
            reached = np.flatnonzero(waiting & (stray + stray[at] <= 2 * near.weight * shared))
            waiting[reached] = False
            found += [(int(at), int(other)) for other in reached]
            queue += reached.tolist()
    return found


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.zeros(len(arrays) + 1, np.int32)
    np.cumsum([len(a) for a in arrays], out=offsets[1:])
    values = np.concatenate(arrays) if arrays else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64)))


def _shingle_index(batches: Iterator[pa.RecordBatch], words: int, near: Nearness) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in slices(whole)):
        sets = list(shingle_sets(batch.column("text"), words))
        sums = [(int(np.sum(mix(s))), int(np.sum(mix(s ^ np.uint64(0x5851F42D4C957F2D))))) for s in sets]
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
            pa.array([a.to_bytes(8) + b.to_bytes(8) for a, b in sums], pa.binary()), _lists([segment_marks(s, near) for s in sets]),
            pa.array([parity_sketch(s).tobytes() for s in sets], pa.binary()),
        ], names=["doc_id", "n_shingles", "set_hash", "marks", "sketch"])


def _fragments(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    limits = np.array([(i << 64) // COUNTED_FRAGMENTS for i in range(1, COUNTED_FRAGMENTS)], np.uint64)
    for batch in (part for whole in batches for part in slices(whole)):
        sets = list(shingle_sets(batch.column("text"), words))
        segments = [part for s in sets for part in np.split(s, np.searchsorted(s, limits))]
        ids = np.repeat(batch.column("doc_id").to_numpy(), COUNTED_FRAGMENTS)
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids), pa.array(np.repeat([len(s) for s in sets], COUNTED_FRAGMENTS), pa.int64()),
             pa.array(np.tile(np.arange(COUNTED_FRAGMENTS, dtype=np.int32), batch.num_rows)), _lists(segments)], names=["doc", "size", "fragment", "shingles"])


def _led(groups: DataFrame) -> DataFrame:
    """Pairs of the smallest member of each group (key, doc) with every other one."""
    groups = groups.repartition("key")  # both uses below read this one shuffle
    leaders = groups.groupBy("key").agg(F.min("doc").alias("leader"), F.max("doc").alias("last")).where("leader < last")
    return groups.join(leaders.select("key", "leader"), "key").where("leader < doc").select("leader", "doc").distinct()


def _near_pairs(pairs: DataFrame, index: DataFrame, near: Nearness) -> DataFrame:
    """The pairs of `_led`, without members whose sketches prove that they link to nobody there.
    Members that aren't near the leader but may be near each other get a leader of their own."""
    def divided(group: pa.Table) -> pa.Table:
        group = group.sort_by("doc")
        docs = group.column("doc").to_numpy()
        sketches = [np.frombuffer(s, np.uint64) for s in group.column("sketch").to_pylist()]
        found = np.array(sketched_pairs(group.column("size").to_numpy(), sketches, near), np.int64).reshape(-1, 2)
        return pa.table({"leader": docs[found[:, 0]], "doc": docs[found[:, 1]]})

    counted = pairs.join(pairs.groupBy("leader").agg(F.count("*").alias("partners")), "leader")
    few = F.col("partners") < SKETCHED_MEMBERS
    small = counted.where(few).select("leader", "doc")
    members = small.union(small.select("leader", F.col("leader").alias("doc")).distinct())
    sketched = members.join(index.select(F.col("doc_id").alias("doc"), F.col("n_shingles").alias("size"), "sketch"), "doc")
    return sketched.groupBy("leader").applyInArrow(divided, "leader long, doc long").union(counted.where(~few).select("leader", "doc")).distinct()


def _uncovered(pairs: DataFrame) -> DataFrame:
    """The pairs without those of leaders whose whole group is also in the group of a smaller leader."""
    members = pairs.union(pairs.select("leader", "leader").distinct())
    homes = members.groupBy("doc").agg(F.min("leader").alias("home"))
    groups = members.join(homes, "doc").groupBy("leader").agg(F.min("home").alias("low"), F.max("home").alias("high"))
    return pairs.join(groups.where("low < high or low = leader").select("leader"), "leader", "left_semi")


def _families(pairs: DataFrame, segments: DataFrame) -> DataFrame:
    """Leaders and their partners with the shingles in which they differ from the leader: family,
    doc, size, apart. Overlaps are taken fragment by fragment and put together for each pair."""
    ours = segments.withColumnRenamed("shingles", "own")
    theirs = segments.select(F.col("doc").alias("family"), "fragment", F.col("shingles").alias("led"))
    members = pairs.select(F.col("leader").alias("family"), "doc").union(pairs.select("leader", "leader").distinct())
    partial = members.join(ours, "doc").join(theirs, ["family", "fragment"]).select("family", "doc", "size", _either("own", "led").alias("apart"))
    return partial.groupBy("family", "doc").agg(F.max("size").alias("size"), F.array_distinct(F.flatten(F.collect_list("apart"))).alias("apart"))


def _settled(families: DataFrame, near: Nearness) -> DataFrame:
    """Links (a, b) that connect all linked members of each family."""
    def linked(family: pa.Table) -> pa.Table:
        docs = family.column("doc").to_numpy()
        apart = family.column("apart").combine_chunks()
        found = np.array(linking_pairs(family.column("size").to_numpy(), [a.values.to_numpy() for a in apart], near), np.int64).reshape(-1, 2)
        return pa.table({"a": docs[found[:, 0]], "b": docs[found[:, 1]]})

    return families.groupBy("family").applyInArrow(linked, "a long, b long")


def _either(a: str, b: str) -> Column:
    """What only one of two sets has."""
    return F.concat(F.array_except(a, b), F.array_except(b, a))


def _judged(families: DataFrame, near: Nearness, kept: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Express differences against the common text of each family, and tell who links to its
    nearest member: family, doc, size, apart, center, links.

    Two sets link when the number of shingles that only one has is at most a fixed part of the
    sum of their sizes. A member's `stray` is its own part in that comparison. Members that differ
    from all others in more shingles than a linked set may are left out. `kept` writes a table
    and reads it again."""
    told = families.select("family", "doc", F.explode("apart").alias("shingle"))
    counted = told.groupBy("family", "shingle").agg(F.count("*").alias("count"), F.min("doc").alias("doc"))
    alone = counted.where("count = 1").groupBy("family", "doc").agg(F.count("*").alias("alone")).join(
        families.select("family", "doc", "size"), ["family", "doc"]).where(F.col("alone") > near.may_differ()).select("family", "doc")
    families = families.join(broadcast_if_small(kept(alone, "alone")), ["family", "doc"], "left_anti")
    sizes = families.groupBy("family").agg(F.count("*").alias("members"))
    common = (
        families.select("family", F.explode("apart").alias("shingle")).groupBy("family", "shingle").count()
        .join(sizes, "family").where("2 * count > members").groupBy("family").agg(F.collect_list("shingle").alias("common")))
    moved = families.join(common, "family", "left").withColumn("common", F.coalesce("common", F.array().cast("array<long>")))
    moved = moved.select("family", "doc", "size", _either("apart", "common").alias("apart")).withColumn("stray", near.weight * F.size("apart") - near.spared * F.col("size"))
    nearest = moved.groupBy("family").agg(F.min(F.struct("stray", "doc")).alias("nearest"))
    return moved.join(nearest, "family").select(
        "family", "doc", "size", "apart", F.col("nearest.doc").alias("center"), (F.col("stray") + F.col("nearest.stray") <= 0).alias("links"))


def _split(judged: DataFrame, near: Nearness) -> DataFrame:
    """Smaller families of members that differ from the common text in one shingle alike, where
    not all are in one `component` of the links found so far. Linked sets share one of their first differences, as many as linked
    sets may differ in and one more. This holds in any order; here the rarest in the family come
    first, so the new families are small. Of families with the same members one is enough."""
    several = [F.min("component").alias("low"), F.max("component").alias("high")]
    open_families = judged.groupBy("family").agg(*several).where("low < high").select("family")
    told = judged.join(open_families, "family").select("family", "doc", "size", "component", F.explode("apart").alias("shingle"))
    counted = told.withColumn("count", F.count("*").over(Window.partitionBy("family", "shingle")))
    rarest = F.slice(F.array_sort(F.collect_list(F.struct("count", "shingle"))), F.lit(1), (near.may_differ() + 1).cast("int"))
    first = counted.groupBy("family", "doc", "size", "component").agg(rarest.alias("rarest"))
    keys = first.select("family", "doc", "component", F.explode(F.filter("rarest", lambda s: s["count"] > 1)).alias("s")).withColumn("key", F.xxhash64("family", "s.shingle"))
    member = F.xxhash64("doc")
    alike = keys.groupBy("key").agg(*several, F.bit_xor(member).alias("x"), F.sum(member.cast("decimal(38,0)")).alias("y"))
    alike = alike.where("low < high").groupBy("x", "y").agg(F.min("key").alias("key")).select("key")
    return keys.join(alike, "key").select("key", "family", "doc").join(judged, ["family", "doc"]).select(F.col("key").alias("family"), "doc", "size", "apart")


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 3, similarity: float = 0.9) -> DataFrame:
    """For each document: the key's column, n_shingles, component_id.

    Two documents link when the Jaccard similarity of their distinct shingles of `words` words
    is `similarity` or more; component_id is the smallest key that a document reaches by links, itself included.
    Words are split at white space, A-Z count as a-z. Documents with fewer words are one shingle;
    those without words or text have none and link with nothing. Keys are unique integers. An
    empty table gives no rows."""
    spark, near = docs.sparkSession, Nearness(similarity)
    base = scratch_path(spark, "near-duplicates")

    def kept(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{base}/{name}")
        return spark.read.parquet(f"{base}/{name}")

    texts = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    index = kept(texts.mapInArrow(lambda batches: _shingle_index(batches, words, near), "doc_id long, n_shingles long, set_hash binary, marks array<long>, sketch binary"), "index")
    filled = index.where("n_shingles > 0")
    classes = filled.groupBy("set_hash").agg(F.min("doc_id").alias("first"))
    first_of = kept(filled.select("doc_id", "set_hash").join(classes, "set_hash").select("doc_id", "first"), "classes")
    groups = (
        filled.select("doc_id", "marks").join(broadcast_if_small(first_of.where("doc_id = first").select("doc_id")), "doc_id")
        .select(F.explode("marks").alias("key"), F.col("doc_id").alias("doc")))
    pairs = kept(_uncovered(kept(_near_pairs(kept(_led(groups), "led"), index, near), "near-pairs")), "pairs")
    wanted = pairs.select(F.col("doc").alias("doc_id")).union(pairs.select("leader")).distinct()
    segments = kept(texts.join(broadcast_if_small(wanted), "doc_id", "left_semi").mapInArrow(lambda batches: _fragments(batches, words), "doc long, size long, fragment int, shingles array<long>"), "segments")
    families, links, level = kept(_families(pairs, segments), "families"), None, 0
    while True:
        crowded = (F.count("*") > SETTLED_MEMBERS) | (F.sum(F.size("apart")) > SETTLED_SHINGLES)
        large = broadcast_if_small(kept(families.groupBy("family").agg(crowded.alias("crowded")).where("crowded").select("family"), f"large-{level}"))
        found = kept(_settled(families.join(large, "family", "left_anti"), near), f"links-{level}")
        links = found if links is None else links.union(found)
        if large.isEmpty():
            break
        judged = kept(_judged(families.join(large, "family", "left_semi"), near, lambda rows, name: kept(rows, f"{name}-{level}")), f"judged-{level}")
        links = links.union(judged.where("links and doc <> center").select("center", "doc"))
        joined = kept(components(links), f"components-{level}")
        placed = judged.join(broadcast_if_small(joined), F.col("doc") == F.col("node"), "left").withColumn("component", F.coalesce("component", "doc")).drop("node")
        families, level = kept(_split(placed, near), f"families-{level}"), level + 1
    joined = kept(components(links), "components")
    grown = first_of.join(joined, first_of["first"] == joined["node"], "left").select("doc_id", F.coalesce("component", "first").alias("component"))
    return index.select("doc_id", "n_shingles").join(grown.select("doc_id", "component"), "doc_id", "left").select(
        F.col("doc_id").alias(key), "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def keep_listed(docs: DataFrame, keys: DataFrame, key: str = "doc_id") -> DataFrame:
    """The rows of `docs` whose key is listed. The keys are written first, so that Spark knows
    their size and moves the texts only if the list is too long to send to every task."""
    path = scratch_path(docs.sparkSession, "kept-keys")
    keys.select(key).write.parquet(path)
    return docs.join(broadcast_if_small(docs.sparkSession.read.parquet(path)), key, "left_semi").select(docs.columns)
