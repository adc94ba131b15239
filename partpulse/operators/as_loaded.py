"""Daily detectors as a scheduled run would have seen them, from records loaded by its start.

A run for as-of day ``D`` starts at ``D`` 06:00 UTC and sees only records
whose ``loaded_at`` is earlier.  Each record therefore has a *visible-from*
ordinal: the first as-of day whose run sees it.

Every total of records that become visible together therefore enters the windows when
both its day and its visible-from ordinal allow it.  Baselines need the square of each
weekly sum, so every version of such a sum (a new load that changes it) changes them on the
first day it is both visible and inside the baseline window, and takes the same out again
on the first day the week leaves the window.  Running sums per series (see ``spans``) give the moments of the visible baseline and the recent window
together.  The work is proportional to the rolled-up rows, not to days x window length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partpulse.functions.predicates import SERIES, day_cutoff_micros, utc_date
from partpulse.operators.detectors import DetectorSpec, flag_rows, flagged_spans, needed_key_range
from partpulse.operators.periods import DAY, PeriodSet
from partpulse.operators.rollups import usable_rows
from partpulse.operators.spans import NEVER, by_series, standing

RUN_HOUR_UTC = 6


def with_visibility(clicks: DataFrame, calendar: DataFrame, hour: int = RUN_HOUR_UTC) -> DataFrame:
    """Add ``visible_from``: the first calendar day whose ``hour``:00 UTC run sees the record.

    A record loaded before that hour on its load day is visible the same
    day, otherwise from the next day.  Load days after the calendar's end
    are never visible; load days before its start are always visible.
    """
    bounds = calendar.agg(F.min("calendar_date").alias("lo"), F.max("calendar_date").alias("hi")).first()
    load_day = utc_date("loaded_at")
    days = calendar.select(F.col("calendar_date").alias("load_day"), F.col("date_ord").alias("load_ord"))
    rows = clicks.withColumn("load_day", load_day).join(days, "load_day", "left")
    late_in_day = F.unix_micros(F.col("loaded_at")) >= day_cutoff_micros("load_day", hour)
    visible = (
        F.when(F.col("load_ord").isNotNull(), F.col("load_ord") + late_in_day.cast("int"))
        .when(F.col("load_day") < F.lit(bounds["lo"]), F.lit(-NEVER))
        .otherwise(F.lit(NEVER))
    )
    return rows.withColumn("visible_from", visible).drop("load_day", "load_ord")


def visible_rollup(clicks: DataFrame, calendar: DataFrame, periods: PeriodSet, specs: tuple[DetectorSpec, ...]) -> DataFrame:
    """Series x day x visible-from rollup of the usable rows the windows touch."""
    key_range = needed_key_range(calendar, [(periods, s) for s in specs])
    patterns = {s.name_pattern for s in specs}
    shared = patterns.pop() if len(patterns) == 1 else None
    usable = usable_rows(with_visibility(clicks, calendar), calendar, key_range, name_pattern=shared, require_name=True)
    return visible_totals(usable.filter(F.col("visible_from") <= F.lit(periods.max_day if periods.max_day is not None else -NEVER)))


def visible_totals(usable: DataFrame) -> DataFrame:
    """Totals per series, day and visible-from ordinal."""
    return usable.groupBy(*SERIES, "date_ord", "week_ord", "visible_from").agg(
        F.sum("clicks").alias("clicks"), F.count(F.lit(1)).alias("rows")
    )


def detect_as_loaded(clicks: DataFrame, calendar: DataFrame, periods: PeriodSet, spec: DetectorSpec) -> DataFrame:
    """Daily detector results for every period, seeing only records loaded before each run."""
    return detect_visible(visible_rollup(clicks, calendar, periods, (spec,)), calendar, periods, spec)


def detect_visible(daily_v: DataFrame, calendar: DataFrame, periods: PeriodSet, spec: DetectorSpec) -> DataFrame:
    """``detect_as_loaded`` from ``visible_totals``, which may hold several rows for one key."""
    if periods.grain != DAY or spec.grain != DAY:
        raise ValueError("as-loaded results are defined for daily detectors")
    spans = standing(by_series(daily_v), calendar, periods, [spec], "visible_from", flags_only=True)
    return flag_rows(flagged_spans(spans, spec), periods, spec)
