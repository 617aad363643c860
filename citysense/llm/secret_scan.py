"""Secrets in texts: known forms, and strings that look randomly generated.

Known forms are assignments to a password-like name, access key ids and long hexadecimal
runs. Other long strings of letters, digits and `+/_=-` go through a battery of randomness
tests in the alphabet of their inferred encoding: chi-squared uniformity, runs above and
below the middle, and correlation of neighbouring characters. Fisher's method combines the
three p-values. A string counts as ordinary text when the battery rejects randomness.

How small a p-value must be for that depends on the string's length: longer strings give
the tests more power, so each length band has its own Benjamini-Hochberg threshold. It
bounds the share of truly random strings (missed secrets) among those dismissed in the band.

All work is done by column expressions; the only thing that reaches the driver is one
threshold for each length band.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_ACCESS = "AKIA[A-Z0-9]{14,}"
_HEX = "[0-9a-f]{16,}"
_CANDIDATE = "[A-Za-z0-9+/_=-]{20,}"
LEAST_ASSIGNED = 12

#: Kinds in the order that breaks ties between spans with one start.
KINDS = ["assign", "access", "hex", "random"]

#: Encodings by the pattern that a whole string must fit; the first that fits is inferred.
ALPHABETS = [
    ("^[0-9a-f]+$", "0123456789abcdef"),
    ("^[0-9A-F]+$", "0123456789ABCDEF"),
    ("^[A-Z2-7]+=*$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    ("^[A-Za-z]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"),
    ("^[A-Za-z0-9]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"),
    ("", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_"),
]
#: Lengths at which a new band begins.
BANDS = [20, 32, 48, 80]
MISSED_SHARE = 0.05
#: P-values are counted by their -log10 in steps of 1 / FINENESS, up to FARTHEST.
FINENESS, FARTHEST = 100, 30

_SPANS = "array<struct<start:int,rank:int,kind:string,end:int>>"


def _located(text: Column, pattern: str, kind: str, value: Column | None = None, least: int = 0) -> Column:
    """Spans of a pattern's matches. The text between matches and the matches themselves
    alternate, so adding up their lengths gives every position in one scan of each."""
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    kept = F.transform(value, lambda v: F.length(v) >= least) if value is not None else F.transform(hits, lambda h: F.lit(True))
    sizes = F.zip_with(F.transform(hits, F.length), kept, lambda n, k: F.struct(n.alias("n"), k.alias("kept")))
    steps = F.filter(
        F.zip_with(F.split(text, pattern, -1), sizes, lambda gap, hit: F.struct(F.length(gap).alias("gap"), hit["n"].alias("n"), hit["kept"].alias("kept"))),
        lambda s: s["n"].isNotNull())

    def step(done: Column, s: Column) -> Column:
        start = done["at"] + s["gap"]
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), F.lit(kind).alias("kind"), (start + s["n"]).alias("end"))
        return F.struct((start + s["n"]).alias("at"), F.when(s["kept"], F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans"))

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))
    return F.aggregate(steps, nothing, step, lambda done: done["spans"])


def _below(z: Column) -> Column:
    """The standard normal distribution function, by a logistic curve of a cubic."""
    return 1 / (1 + F.exp(-1.5976 * z - 0.07056 * z * z * z))


def _two_sided(z: Column) -> Column:
    return F.least(F.lit(1.0), 2 * _below(-F.abs(z)))


def _inferred(token: Column) -> Column:
    """Place in ALPHABETS of the first encoding that a string fits."""
    place = F.lit(len(ALPHABETS) - 1)
    for i, (pattern, _) in reversed(list(enumerate(ALPHABETS[:-1]))):
        place = F.when(token.rlike(pattern), F.lit(i)).otherwise(place)
    return place


def _bin_shares() -> Column:
    """For each alphabet the shares of its characters that fall into five equal bins."""
    shares = [[sum(int((i + 0.5) / len(a) * 5) == b for i in range(len(a))) / len(a) for b in range(5)] for _, a in ALPHABETS]
    return F.array(*[F.array(*map(F.lit, row)) for row in shares])


def _randomness(token: Column) -> Column:
    """Combined p-value, under randomness, of the three tests on one string."""
    def then(value: Column, use) -> Column:  # names an intermediate value, so that it is computed once
        return F.get(F.transform(F.array(value), use), F.lit(0))

    def tests(x: Column) -> Column:
        u, shares, n = x["u"], x["shares"], F.size(x["u"]).cast("double")
        chi = F.lit(0.0)
        for b in range(5):
            seen = F.size(F.filter(u, lambda v: (v >= b / 5) & (v < (b + 1) / 5)))
            expected = n * F.get(shares, F.lit(b))
            chi = chi + (seen - expected) * (seen - expected) / expected
        uniform = F.exp(-chi / 2) * (1 + chi / 2)  # chi-squared with four degrees of freedom
        high = F.size(F.filter(u, lambda v: v >= 0.5)).cast("double")
        pairs = F.zip_with(F.slice(u, F.lit(1), F.size(u) - 1), F.slice(u, F.lit(2), F.size(u) - 1), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
        runs = 1 + F.size(F.filter(pairs, lambda p: (p["a"] >= 0.5) != (p["b"] >= 0.5)))
        mean = 2 * high * (n - high) / n + 1
        spread = F.sqrt((mean - 1) * (mean - 2) / (n - 1))
        sides = F.when(spread > 0, _two_sided((runs - mean) / spread)).otherwise(F.pow(F.lit(2.0), 1 - n))
        product = F.aggregate(pairs, F.lit(0.0), lambda t, p: t + (p["a"] - 0.5) * (p["b"] - 0.5))
        serial = _two_sided(12 * product / F.sqrt(n - 1))
        return -(F.log(F.greatest(uniform, F.lit(1e-30))) + F.log(F.greatest(sides, F.lit(1e-30))) + F.log(F.greatest(serial, F.lit(1e-30))))

    def scaled(x: Column) -> Column:
        letters = F.get(F.array(*[F.lit(a) for _, a in ALPHABETS]), x["place"])
        u = F.transform(F.split(x["token"], ""), lambda c: (F.greatest(F.instr(letters, c), F.lit(1)) - 0.5) / F.length(letters))
        return F.struct(u.alias("u"), F.get(_bin_shares(), x["place"]).alias("shares"))

    bare = F.regexp_replace(token, "=+$", "")
    sized = F.struct(bare.alias("token"), _inferred(bare).alias("place"))
    half = then(then(then(sized, scaled), tests), lambda h: F.exp(-h) * (1 + h + h * h / 2))
    return F.greatest(half, F.lit(10.0 ** -FARTHEST))


def _band(length: Column) -> Column:
    return sum((F.when(length >= b, 1).otherwise(0) for b in BANDS[1:]), F.lit(0))


def _candidates(text: Column, known: Column) -> Column:
    """Long strings with letters that touch no known span: start, end, band, level."""
    far = F.transform(_located(text, _CANDIDATE, "random"), lambda s: F.struct(s["start"], s["end"], F.substring(text, s["start"] + 1, s["end"] - s["start"]).alias("token")))
    lettered = F.filter(far, lambda s: s["token"].rlike("[A-Za-z]")
                     & ~F.exists(known, lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])))
    return F.transform(lettered, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), _band(s["end"] - s["start"]).alias("band"),
        F.floor(-F.log10(_randomness(s["token"])) * FINENESS).cast("int").alias("level")))


def known_secrets(text: Column) -> Column:
    """Spans of the known forms. A match that is too short is dropped and not tried again."""
    return F.concat(
        _located(text, _ASSIGN, "assign", F.regexp_extract_all(text, F.lit(_ASSIGN), F.lit(2)), LEAST_ASSIGNED),
        _located(text, _ACCESS, "access"), _located(text, _HEX, "hex"))


def dismissal_levels(candidates: DataFrame, share: float = MISSED_SHARE) -> dict[int, int]:
    """From which level on a string of each length band counts as ordinary text.

    candidates: band, level. Counting by level first leaves at most FARTHEST * FINENESS rows a
    band, however many strings there are."""
    counted = candidates.groupBy("band", "level").count()
    rows = counted.selectExpr(
        "band", "level", "sum(count) over (partition by band order by level desc) as rank", "sum(count) over (partition by band) as total")
    passed = rows.where(F.pow(F.lit(10.0), -F.col("level") / FINENESS) <= share * F.col("rank") / F.col("total"))
    return {r["band"]: r["level"] for r in passed.groupBy("band").agg(F.min("level").alias("level")).collect()}


def scan_secrets(docs: DataFrame, text: str = "text", out: str = "secrets") -> DataFrame:
    """Add the spans of secrets: array<struct<start, rank, kind, end>>, offsets in code points,
    end exclusive, by start, then as KINDS. Null and empty texts have none. A column named `out`
    is replaced. The randomness thresholds come from all rows, so this reads the texts twice."""
    body = F.coalesce(F.col(text), F.lit(""))
    found = docs.withColumn(out, known_secrets(body))
    tried = found.select(F.explode(_candidates(body, F.col(out))).alias("c")).select("c.band", "c.level")
    levels = dismissal_levels(tried)

    def kept(c: Column) -> Column:
        least = F.lit(FARTHEST * FINENESS + 1)
        for band, level in levels.items():
            least = F.when(c["band"] == band, level).otherwise(least)
        return c["level"] < least

    random = F.transform(F.filter(_candidates(body, F.col(out)), kept), lambda c: F.struct(
        c["start"].alias("start"), F.lit(KINDS.index("random")).alias("rank"), F.lit("random").alias("kind"), c["end"].alias("end")))
    return found.withColumn(out, F.array_sort(F.concat(F.col(out), random)))
