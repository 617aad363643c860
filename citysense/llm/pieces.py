"""SentencePiece encoding and decoding for merge-type (BPE) vocabularies.

Encoding keeps an agenda of adjacent symbol pairs, ordered by the score of the piece that
they would form, then by place. The best pair is merged, its new neighbours join the agenda,
and stale entries are skipped when they come up. For short texts the agenda is a plain list with one
entry for each pair. Characters without a piece become bytes.

Merges never cross a place where no piece of the vocabulary has the two characters side by
side after a letter, such as before a space. Texts are cut there, and each distinct stretch
is merged once and remembered. When the memory is full, stretches that haven't come again are forgotten.

The sentencepiece library encodes every distinct stretch too when it is first merged, and in every
Arrow batch some whole texts; a difference is an error.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from math import inf

import pandas as pd
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = "▁"
#: Distinct stretches that one Python worker remembers.
REMEMBERED = 500_000
#: Up to so many characters, looking through a list of all pairs is faster than keeping a heap.
SHORT = 24
#: Stretches that the library encodes at once; longer lists of ids would slow garbage collection.
COMPARED_AT_ONCE = 2_000
#: Each batch compares texts with the library until they hold this share of its characters.
COMPARED_SHARE = 0.02


class MergeVocabulary:
    """Encodes and decodes with the pieces and scores of a SentencePiece BPE model."""

    def __init__(self, library: sentencepiece.SentencePieceProcessor) -> None:
        size = library.vocab_size()
        self.pieces = [library.id_to_piece(i) for i in range(size)]
        plain = [i for i in range(size) if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i) or library.is_unused(i))]
        self.ids = {self.pieces[i]: i for i in plain}
        self.costs = {self.pieces[i]: -library.get_score(i) for i in plain}
        self.unknown = library.unk_id()
        self.bytes = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.byte_of = {i: b for b, i in enumerate(self.bytes) if library.is_byte(i)}
        if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in self.ids):
            raise ValueError("pieces that reach over a space aren't supported")
        self.shown = [p.replace(SPACE, " ") for p in self.pieces]
        self.library = library
        self.unchecked: list[tuple[str, list[int]]] = []
        #: The ids, joined by commas, of stretches of late and of those that may be forgotten next.
        self.known: dict[str, str] = {}
        self.older: dict[str, str] = {}
        #: What the ids of a stretch decode to, where that isn't the stretch itself.
        self.changed: dict[str, str] = {}

    def merge(self, text: str) -> list[int]:
        """Ids of one stretch, by merging the cheapest adjacent pair until none is left."""
        out: list[int] = []
        for symbol in self._merge_short(text) if len(text) <= SHORT else self._merge_long(text):
            if symbol in self.ids:
                out.append(self.ids[symbol])
            elif symbol:
                out += [self.bytes[b] for b in symbol.encode()] if self.byte_of else [self.unknown]
        return out

    def _merge_short(self, text: str) -> list[str]:
        cost, symbols = self.costs.get, list(text)
        agenda = [cost(a + b, inf) for a, b in pairwise(text)]
        while agenda and (least := min(agenda)) < inf:
            i = agenda.index(least)
            del agenda[i]
            symbols[i] = pair = symbols[i] + symbols.pop(i + 1)
            if i < len(agenda):
                agenda[i] = cost(pair + symbols[i + 1], inf)
            if i:
                agenda[i - 1] = cost(symbols[i - 1] + pair, inf)
        return symbols

    def _merge_long(self, text: str) -> list[str]:
        costs, symbols = self.costs, list(text)
        n = len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        agenda = []
        for i in range(n - 1):
            pair = symbols[i] + symbols[i + 1]
            if pair in costs:
                agenda.append((costs[pair], i, pair))
        heapq.heapify(agenda)
        while agenda:
            _, i, pair = heapq.heappop(agenda)
            j = after[i]
            if j >= n or not symbols[i] or symbols[i] + symbols[j] != pair:
                continue
            symbols[i], symbols[j] = pair, ""
            j = after[i] = after[j]
            if j < n:
                before[j] = i
                right = pair + symbols[j]
                if right in costs:
                    heapq.heappush(agenda, (costs[right], i, right))
            h = before[i]
            if h >= 0:
                left = symbols[h] + pair
                if left in costs:
                    heapq.heappush(agenda, (costs[left], h, left))
        return symbols

    def encode_and_decode(self, text: str) -> tuple[str, int, str]:
        """The ids of a text joined by commas, how many they are, and what they decode to."""
        if not text:
            return "", 0, ""
        if len(self.known) >= REMEMBERED // 2:
            self.known, self.older = {}, self.known
            self.changed = {part: shown for part, shown in self.changed.items() if part in self.older}
        known, parts = self.known.get, _STRETCH.findall(SPACE + text.replace(" ", SPACE))
        ids = ",".join([known(part) or self._recall(part) for part in parts])
        if self.changed.keys().isdisjoint(parts):
            decoded = text.replace(SPACE, " ")
        else:
            decoded = "".join([self.changed.get(part, part.replace(SPACE, " ")) for part in parts]).removeprefix(" ")
        return ids, ids.count(",") + 1, decoded

    def _recall(self, part: str) -> str:
        """The ids of a stretch that isn't among those of late; it joins them."""
        found = self.older.get(part)
        if found is None:
            ids = self.merge(part)
            self.unchecked.append((part, ids))
            if len(self.unchecked) >= COMPARED_AT_ONCE:
                self.check_new()
            found, shown = ",".join(map(str, ids)), self.spell(ids)
            if shown != part.replace(SPACE, " "):
                self.changed[part] = shown
        self.known[part] = found
        return found

    def check_new(self) -> None:
        """Compare the stretches merged since the last call with the library, all in one call."""
        # The library puts a space before a text, so a space alone can't be given to it.
        new, self.unchecked = [(part, ids) for part, ids in self.unchecked if part != SPACE], []
        expected = self.library.encode([part[1:].replace(SPACE, " ") for part, _ in new], num_threads=1)
        for (part, ids), right in zip(new, expected):
            if ids != right:
                raise ValueError(f"ids differ from the sentencepiece library's: {part[:80]!r}")

    def encode(self, text: str) -> list[int]:
        return [int(i) for i in self.encode_and_decode(text)[0].split(",") if i]

    def spell(self, ids: list[int]) -> str:
        """What the pieces of these ids say, one after the other; byte pieces join to characters."""
        if self.byte_of.keys().isdisjoint(ids):
            return "".join([self.shown[i] for i in ids])
        raw = b"".join([bytes((self.byte_of[i],)) if i in self.byte_of else self.shown[i].encode() for i in ids])
        return raw.decode(errors="replace")

    def decode(self, ids: list[int]) -> str:
        """The text of a list of ids, without the space that encoding puts first."""
        return self.spell(ids).removeprefix(" ")


_STRETCH = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")

ENCODED = "struct<ids string, n_ids bigint, decoded string>"


@lru_cache(maxsize=1)
def _loaded(model: bytes) -> tuple[sentencepiece.SentencePieceProcessor, MergeVocabulary]:
    """Once for each Python worker."""
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    return library, MergeVocabulary(library)


def _compare(library: sentencepiece.SentencePieceProcessor, texts: list[str], encoded: list[tuple[str, int, str]]) -> None:
    left = COMPARED_SHARE * sum(map(len, texts))
    for text, (ids, _, decoded) in zip(texts, encoded):
        if len(text) <= left:
            left -= len(text)
            expected = library.encode(text)
            if ids != ",".join(map(str, expected)) or decoded != library.decode(expected):
                raise ValueError(f"ids differ from the sentencepiece library's: {text[:80]!r}")


def encode_pieces(text: Column, model_path: str) -> Column:
    """Encode a text column and decode the ids again: struct<ids, n_ids, decoded>, with the ids
    as decimal numbers joined by commas, without begin or end ids. Null texts count as empty and
    have no ids. The model file is read here and travels with the query."""
    with open(model_path, "rb") as file:
        model = file.read()

    @F.pandas_udf(ENCODED)
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        library, vocabulary = _loaded(model)
        for batch in batches:
            texts = batch.fillna("").tolist()
            rows = [vocabulary.encode_and_decode(text) for text in texts]
            vocabulary.check_new()
            _compare(library, texts, rows)
            yield pd.DataFrame(rows, columns=["ids", "n_ids", "decoded"])

    return encoded(text)
