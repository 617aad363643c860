"""Decoding of broker messages into typed reading fields.

A message value is UTF-8 JSON ``{"ts": .., "node_id": .., "sensor_path": ..,
"value_hrf": ..}`` sent by the feed producer. Producers retry, reorder keys,
repeat keys, quote numbers and cut payloads short, so every step here yields
NULL for input it cannot read instead of failing the batch.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from citysense.settings import AIR_QUALITY_PATTERNS

WIRE_FIELDS = ("ts", "node_id", "sensor_path", "value_hrf")
_WIRE_TEXT_SCHEMA = "ts string, node_id string, sensor_path string, value_hrf string"

# An optional minus sign followed by digits: the only accepted `ts` text.
_INTEGER_TEXT = r"^-?[0-9]+\z"
# A JSON-style decimal number with optional exponent; no hex, suffixes or spaces.
_DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# A plain decimal number: sign, digits and a point only. Archive board ids
# such as 0000182261E1 look like exponent notation and must stay text.
_PLAIN_DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"


def _bare_word(word: str) -> str:
    """Pattern of a word outside any string, after what lies before it ($1). It reads on from the
    last match and over whole strings, so a text is read once; its groups are possessive, which
    Java matches in a loop, so texts may be long."""
    string = r'"(?:[^"\\]++|\\.)*+"'
    return rf'(?s)\G((?:[^"{word[0]}]++|{string}|{word[0]}(?!{word[1:]}\s*+[,}}\]]))*+){word}'


_BARE_NAN, _BARE_NULL = _bare_word("NaN"), _bare_word("null")
# Stands for a null while repeated keys are read: a string of one NUL character.
_NULL_MARK = "\0"


def decode_payload(value: Column) -> Column:
    """Message bytes as text; invalid UTF-8 sequences become U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def json_ready(text: Column) -> Column:
    """Payload text for parsing: a bare ``NaN`` value becomes the string
    ``"NaN"``, so every JSON reader takes the document and the field's text
    is ``NaN``. Only payloads that contain ``NaN`` at all pay for the pattern."""
    return F.when(text.contains("NaN"), F.regexp_replace(text, _BARE_NAN, '$1"NaN"')).otherwise(text)


def _key_repeated(text: Column, key: str) -> Column:
    """True when the quoted key occurs at least twice in the text."""
    token = f'"{key}"'
    first = F.locate(token, text)
    return (first > 0) & (F.call_function("locate", F.lit(token), text, first + 1) > 0)


def key_repeated(text: Column) -> Column:
    """True when any of the four wire keys occurs twice in the text."""
    cond = None
    for key in WIRE_FIELDS:
        c = _key_repeated(text, key)
        cond = c if cond is None else (cond | c)
    return cond


def _end_mark(text: Column) -> Column:
    return F.xxhash64(text).cast("string")


def parse_wire_json(text: Column) -> Column:
    """All four top-level fields as text, from one JSON parse, as an array (a
    repeated key keeps its last occurrence here; see ``first_occurrence``).

    The parser stops at the end of the first value. So the payload is put into a
    list before an end mark, its own hash; text after the object makes the parse fail,
    adds elements or hides the mark.
    """
    return F.from_json(F.concat(F.lit("["), text, F.lit(',{"ts":"'), _end_mark(text), F.lit('"}]')), f"array<struct<{_WIRE_TEXT_SCHEMA.replace(' string', ': string')}>>",
                       {"allowSingleQuotes": "false"})


def first_occurrence(text: Column, parsed: Column, repeated: Column, key: str) -> Column:
    """Field text where a repeated key counts at its first occurrence; NULL
    unless the text is exactly one object.

    Only payloads that repeat a key are re-read with ``get_json_object``,
    which keeps the first occurrence that isn't null; so nulls are marked.
    """
    marked = F.regexp_replace(text, _BARE_NULL, r'$1"\\u0000"')
    first = F.get_json_object(marked, f"$.{key}")
    whole = (F.size(parsed) == 2) & (F.get(parsed, F.lit(1))["ts"] == _end_mark(text))
    return F.when(whole & F.get(parsed, F.lit(0)).isNotNull(),
                  F.when(repeated, F.nullif(first, F.lit(_NULL_MARK))).otherwise(F.get(parsed, F.lit(0))[key]))


def ts_from_text(text: Column) -> Column:
    """bigint epoch seconds when the text is an optional minus and digits."""
    return F.when(text.rlike(_INTEGER_TEXT), text.try_cast("bigint"))


def float_from_text(text: Column) -> Column:
    """Nearest 32-bit float of a decimal number; NULL for NA, NaN, infinity,
    other text and magnitudes beyond the float range."""
    f = F.when(text.rlike(_DECIMAL_TEXT), text.try_cast("float"))
    return F.when(~F.isnan(f) & (F.abs(f) != F.lit(float("inf"))), f)


def plain_float_from_text(text: Column) -> Column:
    """Nearest 32-bit float of a plain decimal number (no exponent), else NULL."""
    f = F.when(text.rlike(_PLAIN_DECIMAL_TEXT), text.try_cast("float"))
    return F.when(~F.isnan(f) & (F.abs(f) != F.lit(float("inf"))), f)


def plain_double_from_text(text: Column) -> Column:
    """Nearest double of a plain decimal number (no exponent), else NULL."""
    d = F.when(text.rlike(_PLAIN_DECIMAL_TEXT), text.try_cast("double"))
    return F.when(~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d)


def round_reading(value: Column) -> Column:
    """Round a 32-bit reading half away from zero to 2 places.

    The float is rounded as a float (so 2.675f gives 2.67), then carried
    through decimal(18,2) so the double is the one nearest the 2-place
    decimal. Magnitudes of 1e16 or more do not fit and become NULL.
    """
    return F.round(value, 2).try_cast("decimal(18,2)").cast("double")


def round_coordinate(value: Column) -> Column:
    """Snap a decimal coordinate half-up to 2 places (a 0.01 degree grid)."""
    return F.round(value, 2).cast("double")


def air_quality_filter(path: Column, patterns=AIR_QUALITY_PATTERNS) -> Column:
    """Case-sensitive LIKE match on any pattern; a NULL path never matches."""
    cond = None
    for p in patterns:
        c = path.like(p)
        cond = c if cond is None else (cond | c)
    return F.coalesce(cond, F.lit(False))
