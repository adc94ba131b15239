"""A burst-robust baseline: iterated three-sigma clipping of the baseline weeks.

A single promotional burst inflates both the mean and the standard
deviation of a 26-week baseline, which hides later slumps.  Clipping drops
every baseline week more than three standard deviations from the mean of
the weeks still kept, and repeats until a round drops nothing.

Each series has at most 26 baseline weeks, so its weeks are gathered into
one bounded array, and the rounds run on the arrays of many series together
with NumPy: one shuffle for the weekly rollup, one for the gathering, and no
per-round job.  The outlier test is exact
integer arithmetic: ``|x - m| > 3s`` is evaluated as
``(n*x - S)^2 > 9*(n*Q - S^2)`` over the count ``n``, sum ``S`` and sum of
squares ``Q`` of the kept weeks, so no rounding can move a week across the
threshold.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partpulse.functions.numeric import WIDE, checked_int, rounded_ratio, rounded_stddev_pop
from partpulse.functions.predicates import SERIES
from partpulse.operators.detectors import (
    UNDERPERFORMING_DAILY,
    DetectorSpec,
    Rollup,
    prepare_rollup,
)
from partpulse.operators.periods import DAY, day_periods, resolve
from partpulse.operators.rollups import usable_rows
from partpulse.operators.spans import baseline_spans, each_period, standing
from partpulse.plans.backfill import DAILY_RANGE
from partpulse.sources.tables import Warehouse

STANDARD_WEEK = 441
BASELINE_WEEKS = 26
CLIP_SIGMAS = 3


def week_key_range(calendar: DataFrame, first_week: int, last_week: int) -> tuple[int, int]:
    """Inclusive ``date_key`` range of a week-ordinal range, for a pushed-down fact filter."""
    row = calendar.filter(F.col("week_ord").between(first_week, last_week)).agg(
        F.min("date_key").alias("lo"), F.max("date_key").alias("hi")
    ).first()
    return (1, 0) if row["lo"] is None else (int(row["lo"]), int(row["hi"]))


def _moments(xs: Column) -> tuple[Column, Column, Column]:
    zero = F.lit(0).cast(WIDE)
    n = F.size(xs).cast(WIDE)
    total = F.aggregate(xs, zero, lambda a, x: (a + x.cast(WIDE)).cast(WIDE))
    squares = F.aggregate(xs, zero, lambda a, x: (a + x.cast(WIDE) * x.cast(WIDE)).cast(WIDE))
    return n, total, squares


def clip(xs: Column, sigmas: int = CLIP_SIGMAS) -> Column:
    """Iterated clipping of a bounded array of integers: struct of ``kept`` values and ``rounds`` that dropped any.

    Every dropping round removes at least one value and the value nearest the mean is never
    dropped, so the rounds always end.  The arrays of a batch are clipped together.
    """

    @F.arrow_udf("struct<kept:array<bigint>,rounds:int>")
    def clipped(lists: pa.Array) -> pa.Array:
        lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
        owner = np.repeat(np.arange(len(lists)), lengths)
        x = lists.flatten().to_numpy(zero_copy_only=False)
        if np.abs(x.astype(float)).max(initial=0) * max(2 * sigmas * lengths.max(initial=0), len(x) ** 0.5) >= 2**31:
            # Squares may not fit in 64 bits, so these are summed as Python integers.
            x = x.astype(object)
        rounds = np.zeros(len(lists), np.int32)
        while True:
            ends = np.searchsorted(owner, np.arange(len(lists) + 1))
            n = np.diff(ends)
            total, squares = (np.diff(np.append(np.zeros(1, x.dtype), np.cumsum(v))[ends]) for v in (x, x * x))
            limit = (n * squares - total * total) * sigmas**2
            kept = ((n[owner] * x - total[owner]) ** 2 <= limit[owner]).astype(bool)
            if kept.all():
                values = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x, pa.int64()))
                return pa.StructArray.from_arrays([values, pa.array(rounds)], ["kept", "rounds"])
            rounds[np.unique(owner[~kept])] += 1
            owner, x = owner[kept], x[kept]

    return clipped(xs)


def clipped_baseline(weekly: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Clipped mean and deviation per ``keys`` from the (bounded) baseline weekly sums."""
    gathered = weekly.groupBy(*keys).agg(F.collect_list("clicks").alias("xs"))
    clipped = gathered.select(*keys, F.size("xs").alias("weeks_total"), clip(F.col("xs")).alias("c"))
    n, total, squares = _moments(F.col("c.kept"))
    return clipped.select(
        *keys,
        F.col("weeks_total").cast("int").alias("weeks_total"),
        F.size("c.kept").cast("int").alias("weeks_kept"),
        F.col("c.rounds").cast("int").alias("rounds"),
        rounded_ratio(total, n).alias("clipped_mean"),
        rounded_stddev_pop(n, total, squares).alias("clipped_sd"),
    )


def clipped_baseline_iterated(spark: SparkSession, folder: str, week_ord: int = STANDARD_WEEK) -> DataFrame:
    """Burst-robust baseline of every named series over the 26 weeks before ``week_ord``."""
    w = Warehouse(spark, folder)
    calendar = w.calendar()
    first, last = week_ord - BASELINE_WEEKS, week_ord - 1
    usable = usable_rows(
        w.clicks(), calendar, week_key_range(calendar, first, last), require_name=True, columns=("week_ord",)
    ).filter(F.col("week_ord").between(first, last))
    weekly = usable.groupBy(*SERIES, "week_ord").agg(F.sum("clicks").alias("clicks"))
    return clipped_baseline(weekly.filter(F.col("clicks").isNotNull()))


def with_clipped(spans: DataFrame, rollup: Rollup, spec: DetectorSpec) -> DataFrame:
    """``spans`` of daily windows with ``clipped_mean``, ``clipped_sd`` and ``weeks_dropped`` of their baselines.

    None of ``n`` values lies more than ``sqrt(n - 1)`` deviations from their mean, so only
    baselines of more than ten weeks are clipped; for the others, the plain values hold.
    """
    clippable = F.col("b_n") > CLIP_SIGMAS**2 + 1
    weekly = rollup.weekly.where("clicks is not null").join(F.broadcast(baseline_spans(rollup.calendar, spec)), "week_ord")
    weeks = weekly.groupBy(*SERIES).agg(F.collect_list(F.struct("opens", "closes", F.col("clicks").alias("x"))).alias("weeks"))
    held = F.filter("weeks", lambda w: (w["opens"] <= F.col("since")) & (w["closes"] > F.col("since")))
    # One clipping serves all spans with the same baseline.
    baseline = [*SERIES, "b_mean", "b_sd", "b_n", "xs"]
    long = spans.where(clippable).join(weeks.where(F.size("weeks") > CLIP_SIGMAS**2 + 1), list(SERIES))
    long = long.withColumn("xs", F.transform(held, lambda w: w["x"])).drop("weeks")
    others = [c for c in long.columns if c not in baseline]
    once = long.groupBy(*baseline).agg(F.collect_list(F.struct(*others)).alias("spans")).withColumn("c", clip(F.col("xs")))
    once = once.withColumns(dict(zip(("n", "total", "squares"), _moments(F.col("c.kept")))))
    n, total, squares = F.col("n"), F.col("total"), F.col("squares")
    clipped = [rounded_ratio(total, n).alias("clipped_mean"), rounded_stddev_pop(n, total, squares).alias("clipped_sd"), (F.size("xs") - F.size("c.kept")).alias("weeks_dropped")]
    long = once.select(*[c for c in baseline if c != "xs"], *clipped, F.inline("spans"))
    short = spans.where(~clippable).withColumns({"clipped_mean": F.col("b_mean"), "clipped_sd": F.col("b_sd"), "weeks_dropped": F.lit(0)})
    return short.unionByName(long)


def clipped_detector_daily(spark: SparkSession, folder: str, first_ord: int = DAILY_RANGE[0], last_ord: int = DAILY_RANGE[1]) -> DataFrame:
    """Daily underperforming parts by the plain or the clipped baseline, to compare the two.

    A burst week widens the plain band, so slumps after a promotion show up
    only against the clipped baseline.
    """
    w, spec = Warehouse(spark, folder), UNDERPERFORMING_DAILY
    periods = resolve(day_periods(w.calendar(), first_ord, last_ord), DAY)
    rollup = prepare_rollup(w.clicks(), w.calendar(), [(periods, spec)])
    rows = with_clipped(standing(rollup.daily, rollup.calendar, periods, [spec]), rollup, spec)
    rows = rows.withColumnsRenamed({"r0_mean": "r_mean", "r0_drop": "r_drop"})
    below = lambda mean, sd: F.col(mean) - F.col(sd) > F.col("r_mean")
    rows = rows.withColumns({"in_plain": below("b_mean", "b_sd"), "in_clipped": below("clipped_mean", "clipped_sd")})
    flagged = each_period(rows.where("in_plain or in_clipped"), F.broadcast(periods.frame.select("date_ord")), "date_ord")
    return flagged.select(
        "date_ord",
        *SERIES,
        "in_plain",
        "in_clipped",
        F.col("b_mean").alias("plain_mean"),
        F.col("b_sd").alias("plain_sd"),
        "clipped_mean",
        "clipped_sd",
        "weeks_dropped",
        F.col("r_mean").alias("recent_mean_clicks_per_week"),
        checked_int("r_drop", "recent_drop_in_clicks").alias("recent_drop_in_clicks"),
        (F.col("b_confidence") >= spec.threshold).alias("confidence_met"),
    )
