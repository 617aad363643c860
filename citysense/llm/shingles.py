"""Sets of word shingles as sorted 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from citysense.llm import arrow_text


def shingle_sets(texts: pa.Array, size: int = 3) -> Iterator[np.ndarray]:
    """For each text its distinct shingles of `size` words, ascending by hash.

    A-Z count as a-z. A text with fewer words is one shingle; one without words has none."""
    data, offsets = arrow_text.buffer(texts)
    starts, ends, first = arrow_text.words(data, offsets)
    words = arrow_text.hashes(arrow_text.LOWER[data], starts, ends)
    joined = np.zeros(len(words), np.uint64)
    for i in range(size):
        joined[:len(words) - i] = joined[:len(words) - i] * np.uint64(0x9E3779B97F4A7C15) + words[i:]
    joined = arrow_text.mix(joined)
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= size:
            yield np.unique(joined[a:b - size + 1])
        elif b > a:
            yield arrow_text.mix(np.sum(words[a:b] * np.arange(1, b - a + 1, dtype=np.uint64), keepdims=True) + np.uint64(b - a))
        else:
            yield words[:0]
