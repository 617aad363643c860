"""Document fingerprints from closed syncmers.

A stretch of 16 bytes is an anchor when the smallest of its inner 8-byte strings, by hash,
lies at its first or last place. Whether a stretch is an anchor depends on its own bytes
alone, so an edit moves no anchor that it doesn't touch. A fingerprint lists the anchors with the
smallest hashes in text order: 64, or one in 32 in a text with more than 2,048. Comparing two lists
tells how much text they share in the same order, also when that is a small part of a long text.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from citysense.llm.arrow_text import mix

ANCHOR, INNER = 16, 8
#: Anchors kept: at least KEPT, if there are as many, and one in SHARE.
KEPT, SHARE = 64, 32


def fingerprint(text: str | None) -> str:
    """Eight hex digits for each anchor. A text too short for any anchor counts as one anchor;
    an empty or null text has none."""
    raw = (text or "").encode(errors="replace")
    if not raw:
        return ""
    hashes = np.zeros(0, np.uint32)
    places = len(raw) - ANCHOR + 1
    if places > 0:
        inner = mix(np.ndarray((len(raw) - INNER + 1,), "<u8", raw, strides=(1,)).astype(np.uint64))
        two = np.minimum(inner[:-1], inner[1:])
        four = np.minimum(two[:-2], two[2:])
        lowest = np.minimum(np.minimum(four[:-4], four[4:])[:places], inner[INNER:])
        at = np.flatnonzero((inner[:places] == lowest) | (inner[INNER:] == lowest))
        hashes = (mix(inner[at] * np.uint64(3) + inner[at + INNER]) >> np.uint64(32)).astype(np.uint32)
    if not len(hashes):
        padded = np.frombuffer(raw + bytes(-len(raw) % 8), "<u8")
        whole = mix(np.cumsum(mix(padded + np.arange(len(padded), dtype=np.uint64)))[-1:] + np.uint64(len(raw)))
        hashes = (whole >> np.uint64(32)).astype(np.uint32)
    _, first = np.unique(hashes, return_index=True)
    return hashes[np.sort(first[:max(KEPT, len(first) // SHARE)])].astype(">u4").tobytes().hex()


def likeness(a: str, b: str) -> float:
    """Share of text that two fingerprints have in common, in order: 0 to 1.

    Up to the hash where the shorter selection ends, both list all their anchors, which is a fair
    sample of the texts. Those found in both, on the longest run that keeps the order, give the
    share of the union, and from it twice the common part over the sum of both."""
    if a == b:
        return 1.0
    x, y = ([f[i:i + 8] for i in range(0, len(f), 8)] for f in (a, b))
    ends_at = min((max(f) for f in (x, y) if len(f) >= KEPT), default="g")  # "g": after all hex digits
    sample = {h for h in {*x, *y} if h <= ends_at}
    place = {h: i for i, h in enumerate(y) if h in sample}
    ends: list[int] = []
    for i in (place[h] for h in x if h in place):
        k = bisect_left(ends, i)
        ends[k:k + 1] = [i]
    return 2 * len(ends) / (len(sample) + len(ends))


def add_fingerprint(text: Column) -> Column:
    """Fingerprints of a text column (see ``fingerprint``); null texts count as empty."""
    @F.pandas_udf("string")
    def made(texts: pd.Series) -> pd.Series:
        return texts.map(fingerprint)

    return made(text)


def compare_fingerprints(a: Column, b: Column) -> Column:
    """Likeness of two fingerprint columns, 0 to 1; a null fingerprint counts as an empty text's."""
    @F.pandas_udf("double")
    def compared(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([likeness(x or "", y or "") for x, y in zip(left, right)], dtype="float64")

    return compared(a, b)
