"""Find benchmark items that leaked into documents, also reworded ones.

Items and documents are cut into passages of 32 words, every 16 words. The items' passages are
weighted by TF-IDF, and a randomised singular value decomposition, computed over distributed
passages, gives a latent space. Document passages are mapped into it; a high cosine with an
item's passage makes a candidate. The longest common subsequence of words between the item and
the text around the passage then decides: nearly the whole item in order is a leak, and half of
it is one if the item's answer, its last words, is there too.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citysense.llm import arrow_text

STEP = 16
#: Words are hashed to so many features, which bounds the size of every model.
FEATURES = 1 << 16
#: Items are searched in blocks of about this many; each block has its own latent space. With
#: more passages than dimensions, items that resemble no other would fall out of it.
DIMENSIONS, ITEMS_AT_ONCE = 512, 250
#: Features in more than this share of the passages carry no weight.
COMMON_SHARE = 0.1
#: Low enough for short items of which only every other word is left.
LEAST_COSINE = 0.1
#: Shares of an item's words found in order: enough alone, and enough with its answer.
COPIED, REWORDED = 0.8, 0.5
ANSWER_WORDS = 5
#: Words of texts and items that are counted at once when candidates are compared.
COUNTED_AT_ONCE = 1 << 20


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = arrow_text.buffer(texts)
    starts, ends, first = arrow_text.words(data, offsets)
    return arrow_text.hashes(data, starts, ends), first


def _features(words: np.ndarray) -> np.ndarray:
    return (words % np.uint64(FEATURES)).astype(np.int64)


def _item_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, first = _words(batch.column("text"))
        rows = [(item, _features(words[i:min(i + 2 * STEP, b)]).tolist())
                for item, a, b in zip(batch.column("item_id").to_pylist(), first[:-1], first[1:]) for i in range(a, max(b - STEP, a + 1), STEP) if b > a]
        yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.list_(pa.int64()))], names=["item_id", "features"])


def _matrix(features: pa.Array, place: np.ndarray, weight: np.ndarray, basis: np.ndarray) -> tuple[np.ndarray, ...]:
    """Unit TF-IDF rows times a basis; also each entry's row, its weight and its feature's place
    among the features in use."""
    flat, sizes = place[features.flatten().to_numpy()], np.diff(features.offsets.to_numpy())
    row = np.repeat(np.arange(len(sizes)), sizes)
    norm = np.sqrt(np.maximum(np.bincount(row, weight[flat] ** 2, len(sizes)), 1e-12))
    entry = (weight[flat] / norm[row]).astype(np.float32)
    out = np.zeros((len(sizes), basis.shape[1]), np.float32)
    np.add.at(out, row, entry[:, None] * basis[flat])
    return out, row, entry, flat


def _rows_by_feature(passages: DataFrame, place: np.ndarray, weight: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """A'A times a basis, where A has the passages as rows. Tasks send sums for the features they
    have; these are added up by feature."""
    context = passages.sparkSession.sparkContext
    given, width = context.broadcast((place, weight, basis)), basis.shape[1]

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(given.value[1]), width), np.float32)
        for batch in batches:
            product, row, entry, flat = _matrix(batch.column("features"), *given.value)
            np.add.at(total, flat, entry[:, None] * product[row])
        kept = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(kept), pa.array([v.tobytes() for v in total[kept]], pa.binary())], names=["feature", "sums"])

    def added(rows: pd.DataFrame) -> pd.DataFrame:
        own, feature = np.unique(rows["feature"], return_inverse=True)
        total = np.zeros((len(own), width), np.float32)
        np.add.at(total, feature, np.frombuffer(b"".join(rows["sums"]), np.float32).reshape(-1, width))
        return pd.DataFrame({"feature": own, "sums": [v.tobytes() for v in total]})

    sums = passages.mapInArrow(partial, "feature long, sums binary").groupBy(F.expr("feature % 64")).applyInPandas(added, "feature long, sums binary").toArrow()
    out = np.zeros_like(basis)
    if sums.num_rows:
        out[sums["feature"].to_numpy()] = np.frombuffer(b"".join(sums["sums"].to_pylist()), np.float32).reshape(-1, width)
    return out


def randomised_svd(passages: DataFrame, place: np.ndarray, weight: np.ndarray, rank: int, seed: int = 5) -> np.ndarray:
    """Leading right singular vectors (a row for each feature in use, `rank` columns at most) of the passages'
    TF-IDF matrix: a random start, two power iterations, then the small problem that is left."""
    basis = np.random.default_rng(seed).standard_normal((len(weight), rank), np.float32)
    for _ in range(2):
        basis = np.linalg.qr(_rows_by_feature(passages, place, weight, basis))[0]
    small = basis.T @ _rows_by_feature(passages, place, weight, basis)
    values, turn = np.linalg.eigh((small + small.T) / 2)
    return (basis @ turn[:, values > 1e-6 * max(values.max(), 1e-6)]).astype(np.float32)


def _places(words: list[int]) -> dict[int, int]:
    """Where each word stands, as the bits of a number."""
    places: dict[int, int] = {}
    for i, word in enumerate(words):
        places[word] = places.get(word, 0) | 1 << i
    return places


def _common_words(places: dict[int, int], length: int, other: list[int], least: int = 0) -> int:
    """Length of the longest common subsequence, one row of the table as the bits of a number;
    0 if too few words are common for `least`."""
    hits = [places[word] for word in other if word in places]
    if len(hits) < least:
        return 0
    every = (1 << length) - 1
    row = every
    for hit in hits:
        found = row & hit
        row = (row + found | row - found) & every
    return length - row.bit_count()


def _word_counts(features: list[np.ndarray], size: int) -> tuple[np.ndarray, np.ndarray]:
    """For items given by the places of their words: a number for each distinct word of an item, from 1
    (by item and place; 0: not in the item), and how often the item has it (by item and number)."""
    distinct = [np.unique(own, return_counts=True) for own in features]
    most = max(len(own) for own, _ in distinct)
    numbers = np.zeros((len(features), size), np.min_scalar_type(most))
    counts = np.zeros((len(features), most + 1), np.int32)
    for i, (own, count) in enumerate(distinct):
        numbers[i, own] = np.arange(1, len(own) + 1)
        counts[i, 1:len(own) + 1] = count
    return numbers, counts


def _shared_words(used: np.ndarray, start: np.ndarray, end: np.ndarray, item: np.ndarray, numbers: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How many words each stretch of text shares with its item in whatever order, each word at most
    as often as the item has it. No common subsequence is longer."""
    out, width = np.zeros(len(start), np.int64), counts.shape[1]
    cost = np.cumsum(end - start + width)
    first = 0
    while first < len(start):
        stop = max(int(np.searchsorted(cost, (cost[first - 1] if first else 0) + COUNTED_AT_ONCE, side="right")), first + 1)
        own, sizes = item[first:stop], (end - start)[first:stop]
        stretch = np.repeat(np.arange(stop - first), sizes)
        at = np.arange(len(stretch)) + (start[first:stop] - np.cumsum(sizes) + sizes)[stretch]
        number = numbers[own[stretch], used[at]]
        inside = np.flatnonzero(number)
        found = np.bincount(stretch[inside] * width + number[inside], minlength=len(own) * width).reshape(-1, width)
        out[first:stop] = np.minimum(found, counts[own]).sum(axis=1)
        first = stop
    return out


def _block_scores(affinity: np.ndarray, word: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum of the affinity rows of each block's words. Blocks have at most STEP words, so the
    first words of all blocks are added, then the second ones, and so on."""
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = starts[order], sizes[order]
    total = np.zeros((len(order), affinity.shape[1]), np.float32)
    for k in range(int(sizes[0]) if len(sizes) else 0):
        more = np.searchsorted(-sizes, -k)  # blocks with over k words
        total[:more] += affinity[word[starts[:more] + k]]
    out = np.empty_like(total)
    out[order] = total
    return out


def _is_leak(match: tuple[float, float, bool]) -> bool:
    """Whether a match (cosine, common share, answered) is a leak."""
    return match[1] >= COPIED or match[2]


def _search(batches: Iterator[pa.RecordBatch], index: tuple) -> Iterator[pa.RecordBatch]:
    weight, place, affinity, query_items, items, word_counts = index
    lengths = np.array([items[i][1] for i in query_items.tolist()])
    rows = {i: k for k, i in enumerate(items)}
    item_rows = np.array([rows[i] for i in query_items.tolist()])
    for batch in (part for whole in batches for part in arrow_text.slices(whole)):
        words, first = _words(batch.column("text"))
        counts = np.diff(first)
        blocks = -(-counts // STEP)
        begin = np.cumsum(blocks) - blocks
        found: dict[tuple[int, int], tuple[float, float, bool]] = {}
        if len(words):
            row = np.repeat(np.arange(len(counts)), counts)
            block = begin[row] + (np.arange(len(words)) - first[row]) // STEP
            features = _features(words)
            given = weight[features]
            used = place[features]
            known = np.flatnonzero((used >= 0) & (given > 0))
            total, inside = (np.bincount(block[at], given[at].astype(np.float64) ** 2, int(blocks.sum())) for at in (slice(None), known))
            of = np.repeat(np.arange(len(counts)), blocks)
            pair = np.append(of[1:] == of[:-1], False)  # a passage is a block and the next one of its text
            both = lambda v: v + np.where(pair, np.append(v[1:], 0), 0)
            total, inside = both(total), both(inside)
            # A cosine can't exceed the root of the share that known words have in the norm.
            likely = np.flatnonzero((inside > 0) & (inside >= LEAST_COSINE ** 2 * total))
            at_known = np.searchsorted(block[known], np.arange(len(of) + 1))
            known_word = place[features[known]]
            for passage in np.array_split(likely, max(1, len(likely) // 2000)):
                needed = np.union1d(passage, passage[pair[passage]] + 1)
                scores = _block_scores(affinity, known_word, at_known[needed], at_known[needed + 1] - at_known[needed])
                own = np.searchsorted(needed, passage)
                cosines = scores[own]
                cosines[pair[passage]] += scores[own[pair[passage]] + 1]
                cosines /= np.sqrt(total[passage])[:, None].astype(np.float32)
                p, q = np.nonzero(cosines >= LEAST_COSINE)
                r = of[passage[p]]
                middle = first[r] + (passage[p] - begin[r]) * STEP
                start, end = np.maximum(first[r], middle - lengths[q]), np.minimum(first[r + 1], middle + 2 * STEP + lengths[q])
                enough = _shared_words(used, start, end, item_rows[q], *word_counts) >= REWORDED * lengths[q]
                for r, item, start, end, cosine in zip(*(v[enough].tolist() for v in (r, query_items[q], start, end, cosines[p, q]))):
                    places, length, answer, answer_length = items[item]
                    old = found.get((r, item), (0.0, 0.0, False))
                    if old[1] == 1:
                        continue
                    near = words[start:end].tolist()
                    share = _common_words(places, length, near, ceil(REWORDED * length)) / length
                    if share >= REWORDED:
                        answered = _common_words(answer, answer_length, near) == answer_length
                        found[r, item] = max(old, (cosine, share, answered), key=lambda x: (_is_leak(x), *x[1:]))
        leaks = [(r, item, *v) for (r, item), v in found.items() if _is_leak(v)]
        ids = batch.column("doc_id").take(pa.array([x[0] for x in leaks], pa.int64()))
        rest = [pa.array([x[k] for x in leaks], kind) for k, kind in ((1, pa.int64()), (2, pa.float64()), (3, pa.float64()), (4, pa.bool_()))]
        yield pa.RecordBatch.from_arrays([ids, *rest], names=["doc_id", "item_id", "cosine", "common_share", "answered"])


def _index(items: DataFrame) -> tuple | None:
    """What a search for a block of items needs; its size is bounded by FEATURES and the block."""
    passages = items.mapInArrow(_item_passages, "item_id long, features array<long>").persist()
    counted = passages.select(F.explode(F.array_distinct("features")).alias("feature")).groupBy("feature").count().toArrow()
    told = passages.toArrow()
    if not told.num_rows:
        return None
    seen = np.zeros(FEATURES)
    seen[counted["feature"].to_numpy()] = counted["count"].to_numpy()
    weight = np.where(seen > max(COMMON_SHARE * told.num_rows, 2), 0, np.log((1 + told.num_rows) / (1 + seen)) + 1).astype(np.float32)
    used = np.flatnonzero(seen)
    place = np.full(FEATURES, -1, np.int32)
    place[used] = np.arange(len(used))
    axes = randomised_svd(passages, place, weight[used], min(DIMENSIONS, told.num_rows, len(used)))
    passages.unpersist()
    queries = _matrix(told["features"].combine_chunks(), place, weight[used], axes)[0]
    queries /= np.maximum(np.linalg.norm(queries, axis=1, keepdims=True), 1e-9)
    # What a word adds to the cosine with each item's passage, by way of the latent space.
    affinity = (axes * weight[used][:, None]) @ queries.T
    texts = items.toArrow()
    words, first = _words(texts["text"].combine_chunks())
    lists = {i: words[a:b].tolist() for i, a, b in zip(texts["item_id"].to_pylist(), first[:-1], first[1:])}
    answers = {i: w[-ANSWER_WORDS:] for i, w in lists.items()}
    # One place more than in use: the last one is for words that no item has.
    word_counts = _word_counts([place[_features(words[a:b])] for a, b in zip(first[:-1], first[1:])], len(used) + 1)
    return weight, place, affinity, told["item_id"].to_numpy(), {i: (_places(w), len(w), _places(answers[i]), len(answers[i])) for i, w in lists.items()}, word_counts


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Documents that contain benchmark items: doc_id, item_id, cosine, common_share (of the item's
    words, found in order), answered.

    Letter case doesn't matter. docs: doc_id, text. items: item_id, text; items without words or id are skipped. Clean
    documents, null and empty texts have no rows."""
    items = items.select(F.col("item_id").cast("long"), F.lower(F.col("text").cast("string")).alias("text")).where("item_id is not null and text is not null").dropDuplicates(["item_id"])
    blocks = max(1, ceil(items.count() / ITEMS_AT_ONCE))
    schema = "doc_id long, item_id long, cosine double, common_share double, answered boolean"
    found = docs.sparkSession.createDataFrame([], schema)
    texts = docs.select(F.col("doc_id").cast("long"), F.lower(F.col("text").cast("string")).alias("text"))
    for k in range(blocks):
        index = _index(items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == k))
        if index is not None:
            shared = docs.sparkSession.sparkContext.broadcast(index)
            found = found.union(texts.mapInArrow(lambda batches, shared=shared: _search(batches, shared.value), schema))
    return found
