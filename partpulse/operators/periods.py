"""As-of periods: the days or weeks a detector run reports on.

Every detector run is driven by a small ``periods`` frame with one row per
as-of period, so a single day, a backfill range and a list of requested days
all use the same plan.  Window bounds are plain integer offsets from the
period's day and week ordinals, which come from the calendar; week ordinals
are never derived from day ordinals.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class CalendarError(ValueError):
    """The calendar cannot drive the detectors (for example a repeated day)."""


DAY = "day"
WEEK = "week"


def day_periods(calendar: DataFrame, first_ord: int, last_ord: int) -> DataFrame:
    """Calendar days with ``first_ord <= date_ord <= last_ord``; a reversed range is empty."""
    return calendar.filter(F.col("date_ord").between(first_ord, last_ord)).select(
        "date_ord", "calendar_date", "year", "week_ord", "week_desc"
    )


def representative_days(calendar: DataFrame) -> DataFrame:
    """One row per week: its earliest calendar day and that day's labels.

    A week spanning New Year therefore takes the earlier year.
    """
    first = F.min_by(F.struct("calendar_date", "date_ord", "year", "week_desc"), F.col("calendar_date"))
    return (
        calendar.groupBy("week_ord")
        .agg(first.alias("d"))
        .select(
            "week_ord",
            F.col("d.calendar_date").alias("processing_date"),
            F.col("d.date_ord").alias("date_ord"),
            F.col("d.year").alias("year"),
            F.col("d.week_desc").alias("week_desc"),
        )
    )


def week_periods(calendar: DataFrame, first_week: int, last_week: int) -> DataFrame:
    """One row per calendar week in ``first_week..last_week`` with its representative day."""
    in_range = calendar.filter(F.col("week_ord").between(first_week, last_week))
    return representative_days(in_range)


def as_of_day(calendar: DataFrame, as_of: dt.date | str) -> DataFrame:
    """The calendar row of one as-of day, as a one-row (or empty) periods frame."""
    day = dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    return calendar.filter(F.col("calendar_date") == F.lit(day)).select(
        "date_ord", "calendar_date", "year", "week_ord", "week_desc"
    )


def as_of_week(calendar: DataFrame, week_ord: int) -> DataFrame:
    """The periods frame of one week."""
    return week_periods(calendar, week_ord, week_ord)


def week_of_day(calendar: DataFrame, as_of: dt.date | str) -> DataFrame:
    """The periods frame of the week that contains ``as_of`` (empty if the day is unknown)."""
    day = as_of_day(calendar, as_of).select("week_ord")
    return representative_days(calendar.join(day, "week_ord", "left_semi"))


@dataclass(frozen=True)
class PeriodSet:
    """A periods frame plus the few scalars the plan needs, gathered in one small job.

    ``grain`` is ``day`` (key ``date_ord``) or ``week`` (key ``week_ord``).
    ``count`` bounds every bridge built from it, which is what makes the
    broadcasts safe, and ``min_*``/``max_*`` give literal scan ranges.
    """

    frame: DataFrame
    grain: str
    count: int
    min_day: int | None
    max_day: int | None
    min_week: int | None
    max_week: int | None

    @property
    def key(self) -> str:
        return "date_ord" if self.grain == DAY else "week_ord"

    @property
    def empty(self) -> bool:
        return self.count == 0


def resolve(periods: DataFrame, grain: str) -> PeriodSet:
    """Validate a periods frame and collect its bounds.

    Fails when a period key or, for days, a calendar date occurs twice:
    joining such a calendar would silently double every sum.
    """
    key = "date_ord" if grain == DAY else "week_ord"
    stats = periods.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct(key).alias("keys"),
        F.count_distinct("calendar_date" if grain == DAY else key).alias("dates"),
        F.min("date_ord").alias("min_day"),
        F.max("date_ord").alias("max_day"),
        F.min("week_ord").alias("min_week"),
        F.max("week_ord").alias("max_week"),
    ).first()
    if stats["n"] != stats["keys"] or stats["n"] != stats["dates"]:
        raise CalendarError(f"an as-of {grain} occurs more than once in the calendar")
    return PeriodSet(
        frame=periods,
        grain=grain,
        count=int(stats["n"]),
        min_day=stats["min_day"],
        max_day=stats["max_day"],
        min_week=stats["min_week"],
        max_week=stats["max_week"],
    )


def offsets_bridge(
    frame: DataFrame,
    anchor: str,
    target: str,
    first_back: int,
    last_back: int,
    bucket_len: int | None = None,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Expand each distinct ``anchor`` into the ordinals ``anchor - first_back .. anchor - last_back``.

    Returns ``(anchor, *carry, target[, bucket])``.  ``bucket`` numbers
    consecutive runs of ``bucket_len`` ordinals from the oldest, starting at
    0.  The bridge turns the per-period range filters into one equi-join,
    which keeps the plan a broadcast hash join whatever the number of periods.
    """
    out = frame.select(anchor, *carry).distinct().select(
        anchor,
        *carry,
        F.explode(F.sequence(F.col(anchor) - first_back, F.col(anchor) - last_back)).alias(target),
    )
    if bucket_len is not None:
        start = F.col(anchor) - first_back
        out = out.withColumn("bucket", F.floor((F.col(target) - start) / F.lit(bucket_len)).cast("int"))
    return out
