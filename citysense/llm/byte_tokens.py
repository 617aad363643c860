"""Encoding with byte-level vocabularies of the tokenizers library.

The library splits texts at word ends before it looks for pieces, so a text can be cut before
every white space that follows another character, and between a letter and a punctuation mark
(but an apostrophe). Each distinct stretch is encoded by the
library once and remembered; the rest are array operations over a batch of texts. Whether the
remembered stretches spell the batch is checked byte by byte.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa

from citysense.llm.arrow_text import buffer, hashes, slices, words

#: Distinct stretches that one Python worker remembers, at about 50 bytes each.
REMEMBERED = 500_000
#: Bytes of text that are encoded at once; the arrays for it take about 40 times as much.
BYTES_AT_ONCE = 1 << 19
#: Stretches that the library encodes at once; its own results take about 1 KB for each.
_AT_ONCE = 2_000
#: Last bytes of white space outside ASCII, by how many there are.
_WIDE_SPACES = {2: [0xC285, 0xC2A0], 3: [0xE19A80, *range(0xE28080, 0xE2808B), 0xE280A8, 0xE280A9, 0xE280AF, 0xE2819F, 0xE38080]}

_MARK, _LETTER = np.zeros(256, bool), np.zeros(256, bool)
_MARK[list(b".,;:!?")] = True
_LETTER[list(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")] = True


def _gather(pool: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The runs of the pool that begin at `starts`, one after the other."""
    ends = np.cumsum(counts)
    return pool[np.repeat(starts - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)]


class TokenMemory:
    """Encodes Arrow columns of texts; `tokenizer_json` is the content of the library's file."""

    def __init__(self, tokenizer_json: bytes) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker on each core already
        from tokenizers import Tokenizer
        self.library = Tokenizer.from_buffer(tokenizer_json)
        self.forget()

    def forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        #: For each key: where its text and its ids start in the pools, and how many there are.
        self.places = np.zeros((0, 4), np.int32)
        self.text, self.ids = np.zeros(0, np.uint8), np.zeros(0, np.uint32)
        #: Whether a stretch came again after the batch that it was learnt from.
        self.again = np.zeros(0, bool)

    def _forget_rare(self) -> None:
        """Keep the stretches that came again, unless they are too many as well."""
        keys, places, text, ids = self.keys[self.again], self.places[self.again], self.text, self.ids
        self.forget()
        if len(keys) <= REMEMBERED // 2 and places[:, 1].sum() <= 4 * REMEMBERED:
            self.keys, self.again = keys, np.zeros(len(keys), bool)
            self.text, self.ids = _gather(text, *places.T[:2]), _gather(ids, *places.T[2:])
            places[:, ::2] = np.cumsum(places[:, 1::2], axis=0) - places[:, 1::2]
            self.places = places

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Every text start and every other place where a text can be cut."""
        _, ends, _ = words(data, offsets)
        wide = ends[data[ends - 1] >= 0x80]
        for length, spaces in _WIDE_SPACES.items():
            last = sum(data[np.maximum(wide - 1 - i, 0)].astype(np.int64) << (8 * i) for i in range(length))
            ends = np.setdiff1d(ends, wide[np.isin(last, spaces)], assume_unique=True) if np.isin(last, spaces).any() else ends
        cut = np.zeros(len(data) + 1, bool)
        np.logical_and(_MARK[data[1:]], _LETTER[data[:-1]], out=cut[1:-1])
        cut[ends] = True
        cut[offsets] = True
        return np.flatnonzero(cut)

    def _learn(self, data: np.ndarray, keys: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        """Encode stretches of the data; their hashes are new and ascending."""
        found, sizes = [], []
        for i in range(0, len(keys), _AT_ONCE):
            texts = [data[s:e].tobytes().decode() for s, e in zip(starts[i:i + _AT_ONCE], ends[i:i + _AT_ONCE])]
            lists = [e.ids for e in self.library.encode_batch(texts, add_special_tokens=False)]
            found.append(np.fromiter(chain.from_iterable(lists), np.uint32))
            sizes.append(np.fromiter(map(len, lists), np.int64, len(lists)))
        counts = np.concatenate(sizes)
        lengths = ends - starts
        places = np.stack([len(self.text) + np.cumsum(lengths) - lengths, lengths, len(self.ids) + np.cumsum(counts) - counts, counts], axis=1)
        at = np.searchsorted(self.keys, keys)
        self.keys, self.places = np.insert(self.keys, at, keys), np.insert(self.places, at, places, axis=0)
        self.again = np.insert(self.again, at, False)
        self.text = np.concatenate([self.text, _gather(data, starts, lengths)])
        self.ids = np.concatenate([self.ids, *found])

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and how many each text has."""
        batch = pa.RecordBatch.from_arrays([column], names=["text"])
        parts = [self._encode(part.column(0)) for part in slices(batch, limit=BYTES_AT_ONCE)]
        return np.concatenate([np.zeros(0, np.uint32), *(ids for ids, _ in parts)]), np.concatenate([np.zeros(0, np.int64), *(counts for _, counts in parts)])

    def _encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = buffer(column)
        if len(self.keys) > REMEMBERED or len(self.text) > 16 * REMEMBERED:
            self._forget_rare()
        cuts = self._cuts(data, offsets)
        starts, ends = cuts[:-1], cuts[1:]
        keys, sample, kind = np.unique(hashes(data, starts, ends), return_index=True, return_inverse=True)
        at = np.searchsorted(self.keys, keys)
        new = at == len(self.keys)
        new[~new] = self.keys[at[~new]] != keys[~new]
        self.again[at[~new]] = True
        if new.any():
            self._learn(data, keys[new], starts[sample[new]], ends[sample[new]])
        text, length, first, count = self.places[np.searchsorted(self.keys, keys)][kind].T
        if not (np.array_equal(length, ends - starts) and np.array_equal(_gather(self.text, text, length), data)):
            return self._encode_whole(data, offsets)  # two stretches have the same hash
        total = np.concatenate([[0], np.cumsum(count)])
        return _gather(self.ids, first, count), np.diff(total[np.searchsorted(cuts, offsets)])

    def _encode_whole(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        found = [self.library.encode(data[s:e].tobytes().decode(), add_special_tokens=False).ids for s, e in zip(offsets[:-1], offsets[1:])]
        return np.array([i for ids in found for i in ids], np.uint32), np.array([len(ids) for ids in found], np.int64)


@lru_cache(maxsize=1)
def token_memory(tokenizer_json: bytes) -> TokenMemory:
    """One memory for each Python worker, which its tasks share one after the other."""
    return TokenMemory(tokenizer_json)
