"""Which parts drive a manufacturer's clicks out of their usual band.

The weekly detectors are applied to whole manufacturers.  Each flagged week is then split
over the manufacturer's parts: the part changes add up to the manufacturer's.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partpulse.functions.numeric import STAT, rounded_ratio
from partpulse.functions.predicates import SERIES, clean_manufacturer
from partpulse.operators.detectors import (
    BELOW,
    TRENDING_WEEKLY,
    UNDERPERFORMING_WEEKLY,
    DetectorSpec,
    baseline_moments,
    baseline_statistics,
    outside_band,
    prepare_rollup,
)
from partpulse.operators.periods import WEEK, PeriodSet, resolve, week_periods
from partpulse.operators.ranking import with_rank
from partpulse.plans.backfill import WEEKLY_RANGE
from partpulse.sources.tables import Warehouse

DETECTORS = {"underperforming": UNDERPERFORMING_WEEKLY, "trending": TRENDING_WEEKLY}


def window_totals(weekly: DataFrame, periods: PeriodSet, spec: DetectorSpec) -> DataFrame:
    """Per as-of week and series, moments of the baseline (``b_*``) and the recent weeks' ``r_n`` and ``r_total``.

    A series with rows in only one of the two windows has NULLs for the other.
    """
    recent_weeks = replace(spec, baseline_first=spec.recent_first, baseline_last=spec.recent_last)
    recent = baseline_moments(weekly, periods, recent_weeks).select("week_ord", *SERIES, F.col("b_n").alias("r_n"), F.col("b_total").alias("r_total"))
    return baseline_moments(weekly, periods, spec).join(recent, ["week_ord", *SERIES], "full_outer")


def moved_manufacturers(weekly: DataFrame, periods: PeriodSet, spec: DetectorSpec) -> DataFrame:
    """(week_ord, mfr_name, manufacturer_change, base_weeks, recent_weeks) of each manufacturer that ``spec`` flags."""
    whole = weekly.groupBy("mfr_name", "week_ord").agg(F.sum("clicks").alias("clicks")).withColumn("part_number", F.lit(""))
    judged = baseline_statistics(window_totals(whole, periods, spec), spec.divisor).withColumns(
        {"r_mean": rounded_ratio("r_total", "r_n"), "r_total": F.when(F.col("r_n") > 0, F.col("r_total").cast("long"))}
    )
    recent = F.col("r_mean" if spec.direction == BELOW else "r_total")
    change = (recent - F.col("b_mean")).cast(STAT).alias("manufacturer_change")
    return judged.where(outside_band(spec)).select("week_ord", "mfr_name", change, F.col("b_n").alias("base_weeks"), F.col("r_n").alias("recent_weeks"))


def part_changes(weekly: DataFrame, periods: PeriodSet, spec: DetectorSpec) -> DataFrame:
    """Each flagged manufacturer's change, split over the parts with a row in either window."""
    if spec.name_pattern:
        weekly = weekly.where(clean_manufacturer(pattern=spec.name_pattern))
    moved = moved_manufacturers(weekly, periods, spec)
    per_week = lambda total, weeks: rounded_ratio(F.coalesce(total, F.lit(0)), weeks)
    parts = window_totals(weekly, periods, spec).join(moved, ["week_ord", "mfr_name"]).select(
        "week_ord",
        *SERIES,
        "manufacturer_change",
        per_week("b_total", "base_weeks").alias("historic_clicks"),
        per_week("r_total", "recent_weeks").alias("recent_clicks"),
    )
    return parts.withColumn("part_change", (F.col("recent_clicks") - F.col("historic_clicks")).cast(STAT))


def manufacturer_move_drivers(spark: SparkSession, folder: str, first_week: int = WEEKLY_RANGE[0], last_week: int = WEEKLY_RANGE[1]) -> DataFrame:
    """Weeks in which a manufacturer's clicks left their band, with each part's share, largest first."""
    warehouse = Warehouse(spark, folder)
    calendar = warehouse.calendar()
    periods = resolve(week_periods(calendar, first_week, last_week), WEEK)
    weekly = prepare_rollup(warehouse.clicks(), calendar, [(periods, spec) for spec in DETECTORS.values()]).weekly
    under, trend = [part_changes(weekly, periods, spec).select(F.lit(name).alias("detector"), "*") for name, spec in DETECTORS.items()]
    along = F.col("part_change") * F.signum("manufacturer_change").cast("int")
    ranked = with_rank(under.unionByName(trend), ["detector", "week_ord", "mfr_name"], [along.desc(), F.col("part_number").asc()], "driver_rank")
    return ranked.withColumn("driver_rank", F.col("driver_rank").cast("int"))
