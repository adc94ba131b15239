"""How long to wait for late records: the flags of each day as a function of the load delay.

A run for day ``A`` that waits ``k`` days sees the records loaded before ``A`` 06:00 UTC
plus ``k`` days.  A flag can only change at a delay at which a record of its windows
arrives.  Running sums per series (see ``spans``) give the windows at these delays; the
detector doesn't run once for each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from partpulse.functions.predicates import SERIES, day_cutoff_micros, unix_day, utc_date
from partpulse.operators.as_loaded import RUN_HOUR_UTC, visible_totals
from partpulse.operators.detectors import (
    TRENDING_DAILY,
    UNDERPERFORMING_DAILY,
    DetectorSpec,
    needed_key_range,
    outside_band,
)
from partpulse.operators.periods import DAY, PeriodSet, day_periods, resolve
from partpulse.operators.rollups import usable_rows
from partpulse.operators.spans import by_series, delayed
from partpulse.plans.backfill import DAILY_RANGE
from partpulse.sources.tables import Warehouse

DETECTORS = {"underperforming": UNDERPERFORMING_DAILY, "trending": TRENDING_DAILY}


def arrived_totals(clicks: DataFrame, calendar: DataFrame, periods: PeriodSet) -> DataFrame:
    """Totals per series, day and first run that sees them, however long after the calendar's end that is."""
    key_range = needed_key_range(calendar, [(periods, spec) for spec in DETECTORS.values()])
    usable = usable_rows(clicks, calendar, key_range, UNDERPERFORMING_DAILY.name_pattern, require_name=True)
    # Ordinals count days, so one day of the calendar tells how far they are from Unix days.
    offset = calendar.agg(F.min("date_ord") - F.unix_date(F.min("calendar_date"))).first()[0] or 0
    late_in_day = F.unix_micros("loaded_at") >= day_cutoff_micros(utc_date("loaded_at"), RUN_HOUR_UTC)
    return visible_totals(usable.withColumn("visible_from", unix_day("loaded_at") + late_in_day.cast("int") + F.lit(offset)))


def delayed_statistics(totals: DataFrame, calendar: DataFrame, periods: PeriodSet, spec: DetectorSpec) -> DataFrame:
    """The detector's statistics per ``as_of`` day and series, for each ``delay`` at which they may change a flag.

    They hold until the next delay; before the first one, there is no flag.  The columns are
    those that ``outside_band`` takes.
    """
    sums = delayed(totals, calendar, periods, spec, "visible_from")
    return sums.withColumnsRenamed({c: c.replace("r0_", "r_") for c in sums.columns})


def flag_history(totals: DataFrame, calendar: DataFrame, periods: PeriodSet, spec: DetectorSpec) -> DataFrame:
    """(as_of, series, delay, flagged, before, at_last) for each delay at which a flag may change."""
    ordered = Window.partitionBy("as_of", *SERIES).orderBy("delay")
    states = delayed_statistics(totals, calendar, periods, spec)
    flags = states.select("as_of", *SERIES, "delay", F.coalesce(outside_band(spec), F.lit(False)).alias("flagged"))
    at_last = F.last("flagged").over(ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return flags.select("*", F.lag("flagged", 1, False).over(ordered).alias("before"), at_last.alias("at_last"))


def changes_by_delay(clicks: DataFrame, calendar: DataFrame, periods: PeriodSet) -> DataFrame:
    """Per detector, week of the as-of day and delay: flags raised and cleared, and those still to change.

    ``open_changes`` counts the flags that differ from the ones on all records.  Each
    change makes a flag differ or agree, and in the end all agree, so the number is
    what the later delays settle.
    """
    # All steps keep the series together, so its rows are shuffled once, before they are multiplied.
    totals = by_series(arrived_totals(clicks, calendar, periods))
    weeks = periods.frame.select(F.col("date_ord").alias("as_of"), "week_ord")
    result = None
    for name, spec in DETECTORS.items():
        changed = flag_history(totals, calendar, periods, spec).where("delay > 0 and flagged != before").join(F.broadcast(weeks), "as_of")
        count = lambda condition: F.count(F.when(condition, 1))
        agrees = F.col("flagged") == F.col("at_last")
        found = changed.groupBy("week_ord", "delay").agg(
            count(F.col("flagged")).alias("raised"), count(~F.col("flagged")).alias("cleared"), (count(agrees) - count(~agrees)).alias("settled")
        )
        found = found.select(F.lit(name).alias("detector"), "*")
        result = found if result is None else result.unionByName(found)
    later = Window.partitionBy("detector", "week_ord").orderBy("delay").rowsBetween(1, Window.unboundedFollowing)
    open_changes = F.coalesce(F.sum("settled").over(later), F.lit(0)).alias("open_changes")
    return result.select("detector", "week_ord", F.col("delay").alias("delay_days"), "raised", "cleared", open_changes)


def late_restatement_by_week(spark: SparkSession, folder: str, first_ord: int = DAILY_RANGE[0], last_ord: int = DAILY_RANGE[1]) -> DataFrame:
    """How many daily flags change with each further day of waiting, per week, to choose a rerun horizon."""
    warehouse = Warehouse(spark, folder)
    calendar = warehouse.calendar()
    periods = resolve(day_periods(calendar, first_ord, last_ord), DAY)
    return changes_by_delay(warehouse.clicks(), calendar, periods)
