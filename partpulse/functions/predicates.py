"""Row predicates and time helpers used across the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SERIES = ("mfr_name", "part_number")

# Manufacturer names containing this substring are excluded by the daily
# detectors and by weekly trending (a path-traversal artefact of the loader).
TRAVERSAL = "../"


def has_part_number(part_number: Column | str = "part_number") -> Column:
    """True when the part number is neither NULL nor the empty string.

    A part number made only of white space still counts.
    """
    c = F.col(part_number) if isinstance(part_number, str) else part_number
    return F.nullif(c, F.lit("")).isNotNull()


def clean_manufacturer(mfr_name: Column | str = "mfr_name", pattern: str | None = TRAVERSAL) -> Column:
    """True when the name is not NULL and, if a pattern is given, lacks it.

    The pattern is a plain substring, matched case-sensitively anywhere in
    the name, so ``ab/c`` and ``a..b`` are kept while ``x/../y`` is not.
    """
    c = F.col(mfr_name) if isinstance(mfr_name, str) else mfr_name
    keep = c.isNotNull()
    if pattern:
        keep = keep & ~c.contains(pattern)
    return keep


def unix_day(ts: Column | str) -> Column:
    """Days since 1970-01-01 of a timestamp's UTC date, independent of the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int")


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(unix_day(ts))


def day_cutoff_micros(day: Column | str, hour: int) -> Column:
    """Microseconds since the epoch of ``day`` at ``hour``:00 UTC."""
    c = F.col(day) if isinstance(day, str) else day
    return (F.unix_date(c).cast("long") * 86_400 + hour * 3_600) * 1_000_000
