"""Roll the raw click fact up to the grains every detector is built on.

The fact has no key: every delivered row counts, repeats included.  Usable
rows have a part number that is neither NULL nor empty and a date key the
calendar knows.  Rolling up to series x day first (with map-side partial
aggregation, so a hot manufacturer or a hot day collapses before the
shuffle) makes every later step work on a table bounded by
series x calendar days rather than by raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partpulse.functions.predicates import SERIES, clean_manufacturer, has_part_number

def attach_calendar(clicks: DataFrame, calendar: DataFrame, columns: tuple[str, ...] = ("date_ord", "week_ord")) -> DataFrame:
    """Inner-join the fact to the calendar on ``date_key``; unknown keys vanish."""
    cal = calendar.select("date_key", *columns)
    # Stating the not-NULL filters on every calendar column keeps the
    # inferred filters the same in every branch, so Spark reuses one
    # rollup exchange (one fact scan) when several windows read it.
    for c in columns:
        cal = cal.filter(F.col(c).isNotNull())
    return clicks.join(cal, "date_key", "inner")


def usable_rows(
    clicks: DataFrame,
    calendar: DataFrame,
    key_range: tuple[int, int] | None = None,
    name_pattern: str | None = None,
    require_name: bool = False,
    columns: tuple[str, ...] = ("date_ord", "week_ord"),
) -> DataFrame:
    """Fact rows a detector can use, with their day and week ordinals.

    ``key_range`` is an inclusive literal ``date_key`` range taken from the
    calendar; it reaches the Parquet scan as a pushed filter so a backfill
    reads only the days its windows touch.  ``require_name`` and
    ``name_pattern`` drop NULL or excluded manufacturer names before the
    rollup, since those series can never be reported.
    """
    rows = clicks.filter(has_part_number())
    if key_range is not None:
        rows = rows.filter(F.col("date_key").between(key_range[0], key_range[1]))
    if require_name or name_pattern:
        rows = rows.filter(clean_manufacturer(pattern=name_pattern))
    return attach_calendar(rows, calendar, columns)


def daily_rollup(usable: DataFrame) -> DataFrame:
    """One row per series and day: ``clicks`` (NULL if all NULL) and ``rows``."""
    return usable.groupBy(*SERIES, "date_ord", "week_ord").agg(
        F.sum("clicks").alias("clicks"), F.count(F.lit(1)).alias("rows")
    )


def weekly_rollup(daily: DataFrame) -> DataFrame:
    """One row per series and calendar week, summed from the daily rollup."""
    return daily.groupBy(*SERIES, "week_ord").agg(
        F.sum("clicks").alias("clicks"), F.sum("rows").alias("rows")
    )


def daily_clicks(clicks: DataFrame, calendar: DataFrame) -> DataFrame:
    """The whole fact at series x day grain; a NULL manufacturer is its own group."""
    return daily_rollup(usable_rows(clicks, calendar)).select(
        *SERIES, "date_ord", "week_ord", "clicks", "rows"
    )


def weekly_clicks(clicks: DataFrame, calendar: DataFrame) -> DataFrame:
    """The whole fact at series x calendar week grain.

    Summed straight from usable rows (one shuffle); weeks without rows are
    absent, never zero.
    """
    usable = usable_rows(clicks, calendar, columns=("week_ord",))
    return usable.groupBy(*SERIES, "week_ord").agg(
        F.sum("clicks").alias("clicks"), F.count(F.lit(1)).alias("rows")
    )
