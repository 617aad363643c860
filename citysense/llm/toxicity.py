"""Toxicity by two Kneser-Ney language models, one of toxic and one of ordinary texts.

The models predict each byte of a word from the five before it, so they also know insults by
their stems. Each class counts its own six-byte strings; what a class has rarely seen is
smoothed with continuation counts that both share and that come from all documents, labelled
or not.

The toxic model takes over the ordinary one's estimate where it has no counts of its own, so
only strings that toxic texts have tell the classes apart. An insult is a few words in a long
text: the words with a clear ratio are summed and the sum is normalised by the text's length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citysense.llm import arrow_text

ORDER = 6
#: Taken off every count. A string that one toxic text has once says nothing about toxicity.
DISCOUNTS = {"toxic": 1.5, "ordinary": 0.75}
#: Labelled texts that the class counts may use; beyond it, a sample by hash of the key.
MOST_LABELLED = 200_000
#: Strings that a task holds, half of them distinct, before it hands on their counts.
MOST_HELD = 600_000
#: Bytes of text that are split into words at once; the arrays for it take about 30 times as much.
BYTES_AT_ONCE = 1 << 19

_GRAM = np.uint64((1 << 8 * ORDER) - 1)
_CONTEXT = np.uint64((1 << 8 * (ORDER - 1)) - 1)


def _distinct_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Six-byte strings of the distinct words of a batch: the strings, where each word's begin,
    for each word of the texts its distinct word, and each text's first word. Words start after
    zero bytes and end with a space."""
    data, offsets = arrow_text.buffer(texts)
    data = arrow_text.LOWER[data]
    starts, ends, first = arrow_text.words(data, offsets)
    _, index, which = np.unique(arrow_text.hashes(data, starts, ends), return_index=True, return_inverse=True)
    starts, lengths = starts[index], (ends - starts)[index]
    sizes = lengths + ORDER
    begin = np.cumsum(sizes) - sizes
    padded = np.zeros(int(sizes.sum()) + 8, np.uint8)
    within = np.arange(int(lengths.sum())) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    padded[np.repeat(begin + ORDER - 1, lengths) + within] = data[np.repeat(starts, lengths) + within]
    padded[begin + sizes - 1] = 0x20
    at = np.arange(int(lengths.sum()) + len(lengths)) + np.repeat(np.arange(len(lengths)) * (ORDER - 1), lengths + 1)
    grams = np.ndarray((len(padded) - 7,), "<u8", padded, strides=(1,))[at] & _GRAM
    return grams, np.cumsum(lengths + 1) - lengths - 1, which, first


def _merged(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    grams, which = np.unique(np.concatenate([g for g, _ in held]), return_inverse=True)
    return grams, np.stack([np.bincount(which, np.concatenate([c[k] for _, c in held]), len(grams)).astype(np.int64) for k in (0, 1)])


def _rows(grams: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    for i in range(0, len(grams), 100_000):
        part = slice(i, i + 100_000)
        yield pa.RecordBatch.from_arrays([pa.array(grams[part].view(np.int64)), *(pa.array(c[part]) for c in counts)], names=["gram", "toxic", "ordinary"])


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Strings of each task with how often toxic and ordinary texts have them (also 0). A string
    may have several rows, whose counts add up."""
    held: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in (part for whole in batches for part in arrow_text.slices(whole, limit=BYTES_AT_ONCE)):
        grams, begin, which, first = _distinct_words(batch.column("text"))
        if not len(grams):
            continue
        toxic = np.repeat(batch.column("label").fill_null(-1).to_numpy(zero_copy_only=False), np.diff(first))
        lengths = np.diff(begin, append=len(grams))
        counts = np.stack([np.repeat(np.bincount(which[toxic == k], minlength=len(begin)), lengths) for k in (1, 0)])
        held.append(_merged([(grams, counts)]))
        if sum(len(g) for g, _ in held) > MOST_HELD:
            held[:] = [_merged(held)]
            if len(held[0][0]) > MOST_HELD // 2:
                yield from _rows(*held.pop())
    if held:
        yield from _rows(*_merged(held))


def _table(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Rows (key, ratio) as ascending keys and their ratios, 12 bytes a row. Only strings of toxic
    labelled texts have rows, so there are at most as many as those texts have bytes and words.
    One more key, which no string has, ends the table."""
    told = rows.select("key", F.col("ratio").cast("float")).toArrow()
    keys, ratios = told["key"].to_numpy().view(np.uint64), told["ratio"].to_numpy()
    order = np.argsort(keys)
    return np.append(keys[order], np.uint64(2 ** 64 - 1)), np.append(ratios[order], np.float32(0))


def _found(table: tuple[np.ndarray, np.ndarray], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.searchsorted(table[0], keys)
    return table[0][at] == keys, table[1][at]


def fit(docs: DataFrame, labels: DataFrame) -> tuple:
    """Log-likelihood ratios of strings, and of contexts for strings that neither class has seen.

    docs: doc_id, text. labels: doc_id, label (1 toxic, 0 ordinary, null: unknown)."""
    labels = labels.where("label is not null").select("doc_id", F.col("label").cast("int").alias("label"))
    share = MOST_LABELLED / max(labels.count(), 1)
    if share < 1:
        labels = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    told = docs.join(F.broadcast(labels), "doc_id", "left").select("text", "label")
    counts = told.mapInArrow(_counted, "gram long, toxic long, ordinary long").groupBy("gram").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")).persist()
    low = lambda column, n: F.col(column).bitwiseAND(F.lit((1 << 8 * n) - 1))
    # Shared backoff: in how many contexts a four-byte string occurs, whatever the class.
    shared = counts.select(F.shiftright("gram", 8).alias("five")).distinct().groupBy(F.shiftright("five", 8).alias("four")).agg(F.count("*").alias("before"))
    totals = shared.groupBy(low("four", ORDER - 3).alias("three")).agg(F.sum("before").alias("all"))
    shared = shared.withColumn("three", low("four", ORDER - 3)).join(totals, "three").select("four", (F.col("before") / F.col("all")).alias("backoff"))
    seen = counts.where("toxic + ordinary > 0").withColumn("context", low("gram", ORDER - 1)).withColumn("four", F.shiftright("gram", 16))
    kinds = lambda c: F.sum(F.least(F.col(c), F.lit(DISCOUNTS[c])))
    contexts = seen.groupBy("context").agg(*[f(c).alias(f"{name}_{c}") for c in DISCOUNTS for name, f in (("all", F.sum), ("spare", kinds))])

    def chance(c: str, backoff: Column) -> Column:
        """Discounted share of a string in its context; what is taken off goes to the backoff."""
        kept = F.greatest(F.col(c) - DISCOUNTS[c], F.lit(0.0))
        return F.when(F.col(f"all_{c}") > 0, (kept + F.col(f"spare_{c}") * backoff) / F.col(f"all_{c}")).otherwise(backoff)

    ordinary = chance("ordinary", F.col("backoff"))
    strings = seen.where("toxic > 0").join(contexts, "context").join(shared, "four").withColumn("plain", ordinary).select(
        F.col("gram").alias("key"), F.log(chance("toxic", F.col("plain")) / F.col("plain")).alias("ratio"))
    unseen = contexts.where("all_toxic > 0").select(
        F.col("context").alias("key"), F.log(F.col("spare_toxic") / F.col("all_toxic")).alias("ratio"))
    model = _table(strings), _table(unseen)
    counts.unpersist()
    return model


def word_ratios(model: tuple, texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text the log-likelihood ratio of every word."""
    grams, begin, which, first = _distinct_words(texts)
    ratios = np.zeros(0)
    if len(grams):
        known, ratio = _found(model[0], grams)
        nearly, spare = _found(model[1], grams & _CONTEXT)
        ratios = np.add.reduceat(np.where(known, ratio, np.where(nearly, spare, 0)).astype(np.float64), begin)[which]
    for a, b in zip(first[:-1], first[1:]):
        yield ratios[a:b]


#: A word counts as evidence from this log-likelihood ratio on.
LEAST_RATIO = 2.0
#: Evidence, normalised by length, at which a text is as likely toxic as not, and how sharply
#: the score turns there. Both come from held-out labelled texts.
MIDDLE, STEEPNESS = 1.0, 5.0
#: Added to every length, so that one odd word in a short text doesn't decide.
SHORT_TEXT_WORDS = 20


def text_score(ratios: np.ndarray) -> float:
    """0 to 1. The sum over a text's telling words is normalised by the root of its length, as
    chance adds up with the root of the number of words."""
    evidence = ratios[ratios > LEAST_RATIO].sum() / np.sqrt(len(ratios) + SHORT_TEXT_WORDS)
    return float(1 / (1 + np.exp(-STEEPNESS * (evidence - MIDDLE))))


def score_toxicity(docs: DataFrame, model: tuple, text: str = "text", out: str = "toxicity") -> DataFrame:
    """Add each text's toxicity, 0 to 1; null and empty texts get almost 0. A column named `out`
    is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            parts = arrow_text.slices(pa.RecordBatch.from_arrays([pa.array(texts, pa.string(), from_pandas=True)], names=["text"]), limit=BYTES_AT_ONCE)
            yield pd.Series([text_score(r) for part in parts for r in word_ratios(shared.value, part.column(0))], dtype="float64")

    return docs.withColumn(out, scored(F.col(text)))
