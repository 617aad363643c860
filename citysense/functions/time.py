"""Time parsing and conversion; all instants are UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from citysense.settings import DIGEST_TIME_FORMAT


def epoch_seconds_exact(ts: Column) -> Column:
    """Epoch seconds of a timestamp as a double, fraction kept."""
    return F.unix_micros(ts) / F.lit(1_000_000.0)


def utc_day(epoch_s: Column) -> Column:
    """UTC calendar date of epoch seconds."""
    return F.to_date(F.timestamp_seconds(epoch_s))


def hour_start(epoch_s: Column) -> Column:
    """Start of the UTC hour containing epoch seconds ``epoch_s``."""
    return (F.floor(epoch_s / F.lit(3600)) * 3600).cast("bigint")


def parse_digest_time(text: Column) -> Column:
    """Digest time text ``yyyy/MM/dd HH:mm:ss`` (UTC); NULL when unparsable."""
    return F.try_to_timestamp(text, F.lit(DIGEST_TIME_FORMAT))


_ISO_INSTANT = (r"^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2}:\d{2})(\.\d+)?"
                r"(Z|[+-]\d{2}:\d{2})?\z")


def parse_iso_instant(text: Column) -> Column:
    """ISO-8601 ``YYYY-MM-DDTHH:MM:SS[.fff][Z|+HH:MM]`` to a UTC timestamp.

    No offset means UTC; an offset is honoured. Other text gives NULL.
    """
    ok = text.rlike(_ISO_INSTANT)
    date = F.regexp_extract(text, _ISO_INSTANT, 1)
    clock = F.regexp_extract(text, _ISO_INSTANT, 2)
    frac = F.regexp_extract(text, _ISO_INSTANT, 3)
    zone = F.regexp_extract(text, _ISO_INSTANT, 4)
    local = F.try_to_timestamp(F.concat(date, F.lit(" "), clock, frac),
                               F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS]"))
    frac_len = F.length(frac) - 1
    # try_to_timestamp reads at most 6 fraction digits; extra digits are cut.
    local = F.when(frac_len > 6, F.try_to_timestamp(
        F.concat(date, F.lit(" "), clock, F.substring(frac, 1, 7)),
        F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS]"))).otherwise(local)
    sign = F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    offset_s = F.when((zone == "") | (zone == "Z"), F.lit(0)).otherwise(
        sign * (F.substring(zone, 2, 2).cast("int") * 3600
                + F.substring(zone, 5, 2).cast("int") * 60))
    utc_micros = F.unix_micros(local) - offset_s.cast("bigint") * 1_000_000
    return F.when(ok & local.isNotNull(), F.timestamp_micros(utc_micros))


def format_cursor(ts: Column) -> Column:
    """A cursor as 19-character ISO text, fraction cut."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
