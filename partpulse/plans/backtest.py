"""How often the daily detectors' flags prove right in the four weeks that follow.

For several band widths, a flag is compared with the same test on the mean of the
next four weeks.  Wide bands flag less and are right more often; the report shows
that trade, so that users can choose the number of standard deviations.
"""

from __future__ import annotations

from dataclasses import replace
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partpulse.functions.predicates import SERIES
from partpulse.operators.detectors import (
    BELOW,
    TRENDING_DAILY,
    UNDERPERFORMING_DAILY,
    DetectorSpec,
    Rollup,
    prepare_rollup,
)
from partpulse.operators.periods import DAY, PeriodSet, day_periods, resolve
from partpulse.operators.spans import each_period, standing
from partpulse.plans.backfill import DAILY_RANGE
from partpulse.sources.tables import Warehouse

SIGMAS = ("0.5", "1.0", "1.5", "2.0", "3.0")
#: The as-of day and the 27 days after it, measured like the recent window.
NEXT_WEEKS = replace(UNDERPERFORMING_DAILY, name="next_weeks", recent_first=0, recent_last=-27)


def candidates(rollup: Rollup, periods: PeriodSet, spec: DetectorSpec, flags_only: bool = False) -> DataFrame:
    """(date_ord, series, b_mean, b_sd, b_confidence, recent, later, confidence_met) that ``spec`` can judge.

    With ``flags_only``, only those that it flags.
    """
    windows = [spec, NEXT_WEEKS]
    recent = "r0_mean" if spec.direction == BELOW else "r0_total"
    spans = standing(rollup.daily, rollup.calendar, periods, windows, flags_only=flags_only)
    spans = spans.select(
        *SERIES, "since", "until", "b_mean", "b_sd", "b_confidence", F.col(recent).alias("recent"), F.coalesce("r1_mean", F.lit(0)).alias("later"), (F.col("b_confidence") >= spec.threshold).alias("confidence_met")
    )
    if flags_only:
        spans = spans.where(beyond(spec, "recent", F.lit(spec.sigmas)))
    return each_period(spans, F.broadcast(periods.frame.select("date_ord")), "date_ord")


def beyond(spec: DetectorSpec, value: str, sigmas: Column) -> Column:
    """Whether ``value`` lies outside the baseline's band of ``sigmas`` deviations, on the side that ``spec`` reports."""
    band = F.col("b_sd") * sigmas
    return F.col(value) < F.col("b_mean") - band if spec.direction == BELOW else F.col(value) > F.col("b_mean") + band


def hit_counts(rows: DataFrame, spec: DetectorSpec) -> DataFrame:
    """Candidates, flags, later shifts and both, for each band width and confidence."""
    width = F.explode(F.array(*[F.lit(Decimal(s)).cast("decimal(2,1)") for s in SIGMAS]))
    rows = rows.withColumn("sigmas", width)
    outside = lambda value: beyond(spec, value, F.col("sigmas"))
    return rows.groupBy("sigmas", "confidence_met").agg(
        F.count(F.lit(1)).alias("candidates"),
        F.count_if(outside("recent")).alias("flagged"),
        F.count_if(outside("later")).alias("held"),
        F.count_if(outside("recent") & outside("later")).alias("flagged_held"),
    )


def detector_backtest(spark: SparkSession, folder: str, first_ord: int = DAILY_RANGE[0], last_ord: int = DAILY_RANGE[1]) -> DataFrame:
    """Precision and recall of both daily detectors over a range of days, by band width."""
    w = Warehouse(spark, folder)
    periods = resolve(day_periods(w.calendar(), first_ord, last_ord), DAY)
    specs = {"underperforming": UNDERPERFORMING_DAILY, "trending": TRENDING_DAILY}
    rollup = prepare_rollup(w.clicks(), w.calendar(), [(periods, s) for s in (*specs.values(), NEXT_WEEKS)])
    under, trend = [hit_counts(candidates(rollup, periods, s), s).select(F.lit(name).alias("detector"), "*") for name, s in specs.items()]
    ratio = lambda whole: F.try_divide(F.col("flagged_held").cast("double"), F.col(whole).cast("double"))
    return under.unionByName(trend).withColumns({"precision": ratio("flagged"), "recall": ratio("held")})
