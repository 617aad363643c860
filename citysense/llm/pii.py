"""Personal data in texts: patterns propose spans, checksums confirm them, context scores them.

Every kind has a pattern that proposes spans and a check that a span must pass: Luhn for
payment cards, remainder 97 for IBANs, value ranges for network addresses and US social
security numbers. A score starts from the kind's own certainty and moves with words near the
span ("tel", "ssn", "order no"). Kinds whose form alone proves little (national phone numbers,
social security numbers) are kept only with a supporting word nearby.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN = "array<struct<kind string, start int, end int, score double>>"

#: Kinds found by their form and check alone.
FORMAL_KINDS = ["email", "ip", "card", "phone"]
KINDS = [*FORMAL_KINDS, "iban", "local_phone", "ssn"]

_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A look-behind keeps long digit runs linear: a match can only begin where a run begins.
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
_LOCAL_PHONE = re.compile(r"(?<![0-9+(])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])")
_SSN = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")

#: What a kind's form proves by itself.
BASE_SCORE = {"email": 0.9, "ip": 0.7, "card": 0.8, "phone": 0.7, "iban": 0.9, "local_phone": 0.4, "ssn": 0.4}
#: Words near a span that support its kind.
SUPPORT = {
    "email": "mail email e-mail contact correo courriel", "ip": "ip host server address login",
    "card": "card visa mastercard credit debit karte tarjeta carte",
    "phone": "phone tel call mobile fax telefon teléfono téléphone",
    "iban": "iban bank account konto cuenta compte",
    "local_phone": "phone tel call mobile fax telefon teléfono téléphone",
    "ssn": "ssn social security",
}
#: Words near a span that speak for another meaning.
DOUBT = "version order invoice isbn serial part ref"
CONTEXT_CHARS, SUPPORT_STEP, DOUBT_STEP, KEEP_SCORE = 40, 0.3, 0.2, 0.5

_any_word = lambda words: re.compile(r"\b(?:" + "|".join(map(re.escape, words.split())) + r")\b", re.IGNORECASE)
_SUPPORT = {kind: _any_word(words) for kind, words in SUPPORT.items()}
_DOUBT = _any_word(DOUBT)


def passes_luhn(digits: str) -> bool:
    """Every second digit from the right counts twice, less 9 if over 9; the sum ends in 0."""
    total = sum(map(int, digits[-1::-2])) + sum((0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[int(d)] for d in digits[-2::-2])
    return total % 10 == 0


def passes_mod97(iban: str) -> bool:
    """The first four characters go last, letters count from 10; the remainder by 97 is 1."""
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Every address has one "@", so start there and walk left over what may precede it."""
    done = 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            done = m.end()
            yield start, done


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _proposed(text: str) -> Iterator[tuple[str, int, int]]:
    """Confirmed spans of every kind, in the order of KINDS, then by start."""
    if "@" in text:
        for start, end in _emails(text):
            yield "email", start, end
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or "0") <= 255 for part in m.groups()):
            yield "ip", *m.span()
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(d := _digits(m.group())) <= 19 and passes_luhn(d):
            yield "card", *m.span()
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= len(_digits(m.group())) <= 15:
                yield "phone", *m.span()
    for m in _IBAN.finditer(text):
        if passes_mod97(m.group().replace(" ", "")):
            yield "iban", *m.span()
    for m in _LOCAL_PHONE.finditer(text):
        yield "local_phone", *m.span()
    for m in _SSN.finditer(text):
        if m.group()[:3] not in ("000", "666") and m.group()[0] != "9":
            yield "ssn", *m.span()


def find_spans(text: str | None) -> list[tuple[str, int, int, float]]:
    """(kind, start, end, score) of every kept span. Formal kinds are always kept; the score
    tells how sure they are. Others need KEEP_SCORE and may not overlap a formal one."""
    found: list[tuple[str, int, int, float]] = []
    taken: list[tuple[int, int]] = []
    for kind, start, end in _proposed(text or ""):
        near = f"{text[max(0, start - CONTEXT_CHARS):start]} {text[end:end + CONTEXT_CHARS]}"
        score = BASE_SCORE[kind] + SUPPORT_STEP * bool(_SUPPORT[kind].search(near)) - DOUBT_STEP * bool(_DOUBT.search(near))
        if kind in FORMAL_KINDS:
            taken.append((start, end))
        elif score < KEEP_SCORE or any(s < end and start < e for s, e in taken):
            continue
        found.append((kind, start, end, round(min(max(score, 0.0), 1.0), 2)))
    return found


def find_pii(text: Column) -> Column:
    """Spans of personal data in a text column: array<struct<kind, start, end, score>>, offsets
    in code points, end exclusive, ordered as KINDS, then by start. Null and empty texts have none."""

    @F.pandas_udf(SPAN)
    def spans(texts: pd.Series) -> pd.Series:
        return texts.map(find_spans)

    return spans(text)


def redact_pii(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace every span by its kind in square brackets, e.g. [EMAIL]; overlapping spans become
    one, named after the first. Null texts stay null; all columns stay in place."""

    @F.pandas_udf("string")
    def redacted(texts: pd.Series) -> pd.Series:
        return texts.map(_redact, na_action="ignore")

    return docs.withColumn(text, redacted(F.col(text)))


def _redact(text: str) -> str:
    parts, done = [], 0
    for kind, start, end, _ in sorted(find_spans(text), key=lambda s: (s[1], -s[2])):
        if start >= done:
            parts += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join(parts) + text[done:]
