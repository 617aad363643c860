"""Fill-in-the-middle examples: a text is cut at two line ends and its middle moved to the end.

A pattern made for each row cuts the text: so many lines, so many more, and the rest. Its
counted groups are possessive, so Java matches them in a loop and texts of any length fit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: A line with its line break, or what follows the last one.
LINE = r"(?:[^\n]*\n|[^\n]+)"


def _draws(key: Column, seed: int) -> list[Column]:
    """Four numbers below 2**32 that depend on the row's key and the seed only."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def add_infilling(docs: DataFrame, key: str = "doc_id", text: str = "text", out: str = "infilled",
                  seed: int = 7, percent: int = 100, suffix_first_percent: int = 50) -> DataFrame:
    """Add a column with the example made from each text: struct<n, form, output, prefix_chars,
    middle_chars>; a column of that name is replaced.

    n: lines of the text. output: <P>prefix<S>suffix<M>middle (form `psm`), the suffix first
    (<S>suffix<P>prefix<M>middle, `spm`), or the text itself (`plain`). The lengths are code
    points, null for plain texts. `percent` of the rows are changed, and of those
    `suffix_first_percent` put the suffix first. Empty and null texts and texts that contain a
    marker stay plain. Rows with one key get the same draws; a null key counts as an empty one."""
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != out]).alias("row"), F.coalesce(F.col(text), F.lit("")).alias("text"), F.array(*_draws(F.col(key), seed)).alias("draws"))
    counted = rows.select("*", F.regexp_count("text", F.lit(LINE)).cast("long").alias("n"))
    marked = F.col("text").contains(PREFIX) | F.col("text").contains(SUFFIX) | F.col("text").contains(MIDDLE)
    cuts = [F.col("draws")[i] % (F.col("n") + 1) for i in (0, 1)]
    form = F.when((F.col("text") == "") | marked | (F.col("draws")[2] % 100 >= percent), "plain").when(F.col("draws")[3] % 100 < suffix_first_percent, "spm").otherwise("psm")
    drawn = counted.select("row", "text", "n", form.alias("form"), F.least(*cuts).alias("low"), F.greatest(*cuts).alias("high"))
    lines = lambda count: F.concat(F.lit(f"({LINE}{{"), count.cast("string"), F.lit("}+)"))
    pattern = F.concat(F.lit(r"(?s)\A"), lines(F.col("low")), lines(F.col("high") - F.col("low")), F.lit(r"(.*)\z"))
    moved = F.when(F.col("form") == "psm", f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2").otherwise(f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2")
    made = drawn.select("row", "n", "form", F.when(F.col("form") == "plain", F.col("text")).otherwise(F.regexp_replace("text", pattern, moved)).alias("output"))
    at = {marker: F.locate(marker, F.col("output")) for marker in (PREFIX, SUFFIX, MIDDLE)}
    prefix = F.when(F.col("form") == "psm", at[SUFFIX]).when(F.col("form") == "spm", at[MIDDLE]) - at[PREFIX] - len(PREFIX)
    middle = F.when(F.col("form") != "plain", F.length("output") - at[MIDDLE] - len(MIDDLE) + 1)
    return made.select("row.*", F.struct("n", "form", "output", prefix.cast("long").alias("prefix_chars"), middle.cast("long").alias("middle_chars")).alias(out))


def restore(output: Column, form: Column) -> Column:
    """The exact text that an example was made from."""
    parts = F.split(output, "<[PSM]>", -1)
    part = lambda i: F.get(parts, F.lit(i))
    return F.when(form == "psm", F.concat(part(1), part(3), part(2))).when(form == "spm", F.concat(part(2), part(3), part(1))).otherwise(output)
