"""Text quality by the votes of similar labelled texts.

A text becomes a TF-IDF vector of its terms: pairs of neighbouring character kinds (letters,
capitals, digits, marks, line breaks) and repeats of a word within a few words. A singular value
decomposition of the labelled texts' vectors gives the latent space. There every text is
compared with all labelled texts at once, in blocks of exact cosines, and each of them votes
with its label, weighted by a high power of the cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citysense.llm import arrow_text

#: Labelled texts that vote; beyond it, a sample by hash of the key.
MOST_VOTERS = 8000
DIMENSIONS = 48
#: Weight of a vote: the cosine squared this many times.
SQUARINGS = 6
#: How far back a word counts as repeated.
REPEAT_DISTANCES = (1, 2, 3)

_KIND = np.full(256, 5, np.int64)  # bytes of letters outside ASCII
_KIND[:128] = [8 + b % 8 for b in range(128)]
_KIND[ord("a"):ord("z") + 1], _KIND[ord("A"):ord("Z") + 1], _KIND[ord("0"):ord("9") + 1] = 0, 1, 2
for _kind, _marks in ((3, " \t"), (4, "\n\r"), (6, "."), (7, ",")):
    _KIND[[ord(c) for c in _marks]] = _kind
KINDS = 16
TERMS = KINDS * KINDS + len(REPEAT_DISTANCES)


def term_vectors(texts: pa.Array) -> np.ndarray:
    """One row for each text: the logarithm of 1 plus each term's count in 1000 characters."""
    data, offsets = arrow_text.buffer(texts)
    rows, sizes = len(texts), np.diff(offsets)
    counts = np.zeros((rows, TERMS), np.float32)
    if len(data) > 1:
        row = np.repeat(np.arange(rows), sizes)
        kinds = _KIND[data]
        pairs = (row[1:] * KINDS + kinds[:-1]) * KINDS + kinds[1:]
        counts[:, :KINDS * KINDS] = np.bincount(pairs[row[1:] == row[:-1]], minlength=rows * KINDS * KINDS).reshape(rows, -1)
        starts, ends, first = arrow_text.words(data, offsets)
        words, of = arrow_text.hashes(data, starts, ends), np.repeat(np.arange(rows), np.diff(first))
        for k, far in enumerate(REPEAT_DISTANCES):
            same = (words[far:] == words[:-far]) & (of[far:] == of[:-far])
            counts[:, KINDS * KINDS + k] = np.bincount(of[far:][same], minlength=rows)
    return np.log1p(counts * (1000 / np.maximum(sizes, 1))[:, None]).astype(np.float32)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def _vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in arrow_text.slices(whole)):
        raw = [v.tobytes() for v in term_vectors(batch.column("text"))]
        yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(raw, pa.binary())], names=["label", "vector"])


def fit(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
    """The map into the latent space, the voters' places in it and their labels; None without labels.

    docs: doc_id, text. labels: doc_id, label (1 good, 0 bad, null: unknown)."""
    labels = labels.where("label is not null").select("doc_id", F.col("label").cast("int").alias("label"))
    share = MOST_VOTERS / max(labels.count(), 1)
    if share < 1:
        labels = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    told = docs.join(F.broadcast(labels), "doc_id").select("text", "label").mapInArrow(_vectors, "label int, vector binary").toArrow()
    if not told.num_rows:
        return None
    terms = np.frombuffer(b"".join(told["vector"].to_pylist()), np.float32).reshape(-1, TERMS)
    weight = np.log((1 + len(terms)) / (1 + (terms > 0).sum(axis=0))).astype(np.float32) + 1
    _, _, axes = np.linalg.svd(_unit(terms * weight), full_matrices=False)
    to_latent = (weight[:, None] * axes[:DIMENSIONS].T).astype(np.float32)
    return to_latent, _unit(terms @ to_latent), told["label"].to_numpy().astype(np.float32)


def score_quality(docs: DataFrame, model: tuple | None, text: str = "text", out: str = "quality") -> DataFrame:
    """Add each text's quality: the weighted share of good labels among all voters, 0 to 1. Texts
    unlike any voter, and all texts without a model, get the voters' plain share or 0.5; null
    counts as empty. A column named `out` is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # MOST_VOTERS bounds its size

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.string(), from_pandas=True)], names=["text"])
            yield pd.Series([s for part in arrow_text.slices(batch) for s in _votes(shared.value, part.column(0))], dtype="float64")

    return docs.withColumn(out, scored(F.col(text)))


def _votes(model: tuple | None, texts: pa.Array, block: int = 256) -> Iterator[float]:
    if model is None:
        yield from [0.5] * len(texts)
        return
    to_latent, voters, labels = model
    places = _unit(term_vectors(texts) @ to_latent)
    for i in range(0, len(places), block):
        weights = np.maximum(places[i:i + block] @ voters.T, 0)
        for _ in range(SQUARINGS):
            np.square(weights, out=weights)
        total = weights.sum(axis=1)
        yield from np.clip((weights @ labels + 1e-6 * labels.mean()) / (total + 1e-6), 0, 1).tolist()
