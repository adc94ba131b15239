"""How likely a daily flag is to hold over the four weeks that follow.

The estimate is the share of earlier flags that held among those alike: first by how much
of the baseline has data, then also by the size of the limit that the recent clicks
crossed.  Each share is drawn towards that of the wider group, as if ``PRIOR`` more flags
had held at its rate, so small groups don't mislead.  Only flags whose four weeks ended
before the first scored day are counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from partpulse.functions.predicates import SERIES
from partpulse.operators.detectors import BELOW, DetectorSpec, Rollup, prepare_rollup
from partpulse.operators.periods import DAY, PeriodSet, day_periods, resolve
from partpulse.plans.backfill import DAILY_RANGE
from partpulse.plans.backtest import NEXT_WEEKS, beyond, candidates
from partpulse.plans.delays import DETECTORS
from partpulse.sources.tables import Warehouse

FIRST_SCORED = 4915
PRIOR = 100
#: Percent of baseline weeks with data per group.
COVERAGE_BAND = 15
#: Limits are grouped by powers of two, from an eighth of a click to 512.
LIMIT_POWERS = (-3, 9)


def judged_flags(rollup: Rollup, periods: PeriodSet, detector: str, spec: DetectorSpec) -> DataFrame:
    """The flags of ``spec`` with their groups (``coverage``, ``limit``) and whether they ``held``."""
    one = F.lit(1)
    edge = (F.col("b_mean") + F.col("b_sd") * (-1 if spec.direction == BELOW else 1)).cast("double")
    low, high = LIMIT_POWERS
    power = F.floor(F.log2(F.greatest(edge, F.lit(2.0**low)))).cast("int")
    return candidates(rollup, periods, spec, flags_only=True).select(
        F.lit(detector).alias("detector"),
        "date_ord",
        *SERIES,
        F.floor(F.col("b_confidence") / COVERAGE_BAND).cast("int").alias("coverage"),
        F.least(power, F.lit(high)).alias("limit"),
        beyond(spec, "later", one).alias("held"),
    )


def held_shares(flags: DataFrame) -> DataFrame:
    """(detector, coverage, limit, share): the smoothed share of ``flags`` that held.

    Rows with NULL for ``limit``, or for both groups, stand for the wider groups.
    """
    counts = flags.groupBy("detector", "coverage", "limit").agg(F.count("*").alias("n"), F.count_if("held").alias("h"))
    total = lambda name, *keys: F.sum(name).over(Window.partitionBy("detector", *keys))
    overall = total("h") / total("n")
    by_coverage = (total("h", "coverage") + PRIOR * overall) / (total("n", "coverage") + PRIOR)
    nothing = F.lit(None).cast("int")
    steps = [(nothing, nothing, "overall"), (F.col("coverage"), nothing, "wide"), (F.col("coverage"), F.col("limit"), "narrow")]
    shares = counts.select("*", overall.alias("overall"), by_coverage.alias("wide")).withColumn("narrow", (F.col("h") + PRIOR * F.col("wide")) / (F.col("n") + PRIOR))
    levels = F.inline(F.array(*[F.struct(c.alias("coverage"), e.alias("limit"), F.col(s).alias("share")) for c, e, s in steps]))
    return shares.select("detector", levels).distinct()


def hold_probabilities(flags: DataFrame, first_scored: int) -> DataFrame:
    """``flags`` from ``first_scored`` on, with ``hold_probability`` learnt from those settled before it.

    It is 0.5 for a detector without earlier flags.
    """
    settled = flags.where(F.col("date_ord") < first_scored + NEXT_WEEKS.recent_last)
    shares = held_shares(settled)
    scored = flags.where(F.col("date_ord") >= first_scored)
    # At most one row for each group, whatever the number of flags.
    for name, keys, condition in (
        ("narrow", ["detector", "coverage", "limit"], "limit is not null"),
        ("wide", ["detector", "coverage"], "limit is null and coverage is not null"),
        ("overall", ["detector"], "coverage is null"),
    ):
        scored = scored.join(F.broadcast(shares.where(condition).select(*keys, F.col("share").alias(name))), keys, "left")
    probability = F.coalesce("narrow", "wide", "overall", F.lit(0.5)).alias("hold_probability")
    return scored.select("detector", "date_ord", *SERIES, probability, "held")


def flag_hold_probability(
    spark: SparkSession, folder: str, first_ord: int = DAILY_RANGE[0], last_ord: int = DAILY_RANGE[1], first_scored: int = FIRST_SCORED
) -> DataFrame:
    """Score the daily flags from ``first_scored`` on, likeliest to hold nearest to 1."""
    w = Warehouse(spark, folder)
    periods = resolve(day_periods(w.calendar(), first_ord, last_ord), DAY)
    rollup = prepare_rollup(w.clicks(), w.calendar(), [(periods, s) for s in (*DETECTORS.values(), NEXT_WEEKS)])
    under, trend = [judged_flags(rollup, periods, name, spec) for name, spec in DETECTORS.items()]
    return hold_probabilities(under.unionByName(trend), first_scored)
