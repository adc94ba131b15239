"""Weekly click forecasts chosen per series by backtest, and flags against them.

Every series gets a small set of candidate forecasters computed from its own
recent weeks, with weeks without clicks counted as zero:

* ``mean``: the trailing 26-week mean over weeks that have rows (the plain
  baseline the detectors use),
* ``median26`` and ``median8``: medians of the last 26 and 8 weeks,
* ``recent4``: the mean of the last 4 weeks.

The candidate with the smallest absolute error when backtested on the four
weeks before the forecast origin (trained only on weeks before those) is
used for the next four weeks.  Medians minimize absolute error and follow
intermittent demand better than a mean over active weeks; the backtest
keeps the mean wherever it is the better predictor.

A series' training history is bounded by the backtest and baseline windows
(30 weeks), so it is gathered into one small map per series and all
candidates are computed as JVM higher-order functions on it: one shuffle
for the weekly rollup, one for the gathering, no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partpulse.functions.predicates import SERIES
from partpulse.operators.rollups import usable_rows
from partpulse.plans.profiles import baseline_stats
from partpulse.plans.robust import week_key_range
from partpulse.sources.tables import Warehouse

STANDARD_WEEK = 441
HORIZON = 4
BASELINE_WEEKS = 26
MIN_CONFIDENCE = 50
CANDIDATES = ("mean", "median26", "median8", "recent4")
# Training looks back this far from the backtest origin.
LOOKBACK = BASELINE_WEEKS + HORIZON


def _filled(history: Column, first: Column, last: Column) -> Column:
    """Weekly clicks of weeks ``first..last`` from a week->clicks map, zero where absent or NULL."""
    return F.transform(F.sequence(first, last), lambda k: F.coalesce(F.element_at(history, k), F.lit(0)).cast("double"))


def _median(xs: Column) -> Column:
    s = F.array_sort(xs)
    n = F.size(s)
    lo = F.element_at(s, F.floor((n + 1) / 2).cast("int"))
    hi = F.element_at(s, F.floor(n / 2).cast("int") + 1)
    return (lo + hi) / 2


def _mean(xs: Column) -> Column:
    return F.aggregate(xs, F.lit(0.0), lambda a, x: a + x) / F.size(xs)


def candidates(history: Column, origin: Column) -> Column:
    """The candidate forecasts made at week ``origin`` from the weeks before it, as a struct."""
    active = F.map_filter(
        history, lambda k, v: (k >= origin - BASELINE_WEEKS) & (k < origin) & v.isNotNull()
    )
    observed = F.transform(F.map_values(active), lambda v: v.cast("double"))
    return F.struct(
        F.when(F.size(observed) > 0, _mean(observed)).otherwise(F.lit(0.0)).alias("mean"),
        _median(_filled(history, origin - BASELINE_WEEKS, origin - 1)).alias("median26"),
        _median(_filled(history, origin - 8, origin - 1)).alias("median8"),
        _mean(_filled(history, origin - HORIZON, origin - 1)).alias("recent4"),
    )


def series_histories(weekly: DataFrame, week_ord: int) -> DataFrame:
    """Per eligible series: a map of week -> clicks (NULL kept) over its training weeks.

    Eligible: rows in at least half of the 26 baseline weeks before ``week_ord``.
    """
    base = F.col("week_ord").between(week_ord - BASELINE_WEEKS, week_ord - 1)
    gathered = weekly.groupBy(*SERIES).agg(
        F.map_from_entries(F.collect_list(F.struct("week_ord", "clicks"))).alias("history"),
        F.count(F.when(base, 1)).alias("base_weeks"),
    )
    return gathered.filter(F.floor(F.col("base_weeks") * 100 / BASELINE_WEEKS) >= MIN_CONFIDENCE)


def _pick(values: Column, method: Column) -> Column:
    names = F.array(*[F.lit(c) for c in CANDIDATES])
    return F.element_at(F.map_from_arrays(names, F.array(*[values[c] for c in CANDIDATES])), method)


def _abs_error(actual: Column, forecast: Column) -> Column:
    return F.aggregate(actual, F.lit(0.0), lambda a, x: a + F.abs(x - forecast))


def choose(histories: DataFrame, week_ord: int) -> DataFrame:
    """Backtest every candidate on the four weeks before ``week_ord``; keep the best per series.

    Adds ``method`` (ties go to the earlier candidate, the plain mean first),
    its mean absolute backtest error ``backtest_mae`` and the forecast
    ``level`` made at ``week_ord`` with that method, never negative.
    """
    origin = week_ord - HORIZON
    back = candidates(F.col("history"), F.lit(origin))
    actual = _filled(F.col("history"), F.lit(origin), F.lit(week_ord - 1))
    errors = [_abs_error(actual, back[name]).alias(name) for name in CANDIDATES]
    best = F.lit(CANDIDATES[0])
    best_err = F.col(f"err.{CANDIDATES[0]}")
    for name in CANDIDATES[1:]:
        better = F.col(f"err.{name}") < best_err
        best = F.when(better, F.lit(name)).otherwise(best)
        best_err = F.when(better, F.col(f"err.{name}")).otherwise(best_err)
    now = candidates(F.col("history"), F.lit(week_ord))
    return (
        histories.select("*", F.struct(*errors).alias("err"))
        .withColumn("method", best)
        .withColumn("backtest_mae", best_err / HORIZON)
        .withColumn("level", F.greatest(F.lit(0.0), _pick(now, F.col("method"))))
        .drop("err")
    )


def training_weekly(warehouse: Warehouse, week_ord: int, through: int | None = None) -> DataFrame:
    """Series x week click sums of the training weeks before ``week_ord`` (named manufacturers only).

    ``through`` extends the range to a later week, to carry actuals along.
    """
    calendar = warehouse.calendar()
    first, last = week_ord - LOOKBACK, max(week_ord - 1, through if through is not None else week_ord - 1)
    usable = usable_rows(
        warehouse.clicks(), calendar, week_key_range(calendar, first, last), require_name=True, columns=("week_ord",)
    ).filter(F.col("week_ord").between(first, last))
    return usable.groupBy(*SERIES, "week_ord").agg(F.sum("clicks").alias("clicks"))


def fitted(warehouse: Warehouse, week_ord: int) -> DataFrame:
    """Eligible series with their chosen method, backtest error and forecast level from ``week_ord``."""
    return choose(series_histories(training_weekly(warehouse, week_ord), week_ord), week_ord)


RESIDUAL_SIGMAS = 3.0
# Backtest errors below one click a week are treated as one click.
MIN_SCALE = 1.0


def residuals(weekly: DataFrame, week_ord: int) -> DataFrame:
    """Each eligible series' clicks in week ``week_ord`` against its forecast from the weeks before.

    ``weekly`` holds series x week sums through ``week_ord``.  ``scale`` is
    the chosen method's mean absolute backtest error (at least one click);
    ``score`` is the residual in units of that scale.
    """
    model = choose(series_histories(weekly, week_ord), week_ord)
    actual = F.coalesce(F.element_at("history", F.lit(week_ord)), F.lit(0)).cast("double")
    scale = F.greatest(F.col("backtest_mae"), F.lit(MIN_SCALE))
    return model.select(
        *SERIES,
        F.lit(week_ord).alias("week_ord"),
        "method",
        actual.alias("actual"),
        F.col("level").alias("forecast"),
        (actual - F.col("level")).alias("residual"),
        scale.alias("scale"),
    ).withColumn("score", F.col("residual") / F.col("scale"))


def flag_residuals(scored: DataFrame, sigmas: float = RESIDUAL_SIGMAS) -> DataFrame:
    """Rows whose residual exceeds ``sigmas`` backtest errors, marked ``above`` or ``below``."""
    flagged = scored.filter(F.abs("score") > sigmas)
    return flagged.withColumn("direction", F.when(F.col("residual") > 0, "above").otherwise("below"))


def forecast_residual_flags(spark: SparkSession, folder: str, as_of_week: int = STANDARD_WEEK) -> DataFrame:
    """Parts whose last complete week before ``as_of_week`` departs from their learned forecast.

    A part is flagged ``above`` or ``below`` when its clicks in week
    ``as_of_week - 1`` differ from the forecast made from the weeks before by
    more than three times the forecast's own backtest error, so a part with
    erratic history needs a larger move than a steady one.
    """
    week = as_of_week - 1
    return flag_residuals(residuals(training_weekly(Warehouse(spark, folder), week, through=week), week))


def weekly_click_forecast(spark: SparkSession, folder: str, week_ord: int = STANDARD_WEEK) -> DataFrame:
    """Forecast weekly clicks of weeks ``week_ord``..``week_ord``+3 for every well-covered named series."""
    model = fitted(Warehouse(spark, folder), week_ord)
    ahead = F.explode(F.sequence(F.lit(week_ord), F.lit(week_ord + HORIZON - 1)))
    return model.select(*SERIES, ahead.alias("week_ord"), F.col("level").alias("forecast"))


def weekly_click_forecast_eval(spark: SparkSession, folder: str, week_ord: int = STANDARD_WEEK) -> DataFrame:
    """Per manufacturer, the error of the weekly forecast and of the trailing mean over the weeks forecast.

    Both are mean absolute errors over all forecast series and weeks; a week
    without rows had no clicks.
    """
    held_out = training_weekly(Warehouse(spark, folder), week_ord, through=week_ord + HORIZON - 1)
    trailing = baseline_stats(spark, folder, week_ord).select(*SERIES, F.col("mean_a").cast("double").alias("trailing"))
    compared = (
        weekly_click_forecast(spark, folder, week_ord)
        .join(held_out, [*SERIES, "week_ord"], "left")
        .join(trailing, list(SERIES), "left")
        .fillna(0, ["clicks", "trailing"])
    )
    errors = compared.groupBy("mfr_name").agg(
        F.count_if(F.col("week_ord") == week_ord).alias("series"),
        F.sum("clicks").alias("actual_clicks"),
        F.avg(F.abs(F.col("clicks") - F.col("trailing"))).alias("trailing_mean_mae"),
        F.avg(F.abs(F.col("clicks") - F.col("forecast"))).alias("forecast_mae"),
    )
    return errors.withColumn("forecast_better", F.col("forecast_mae") < F.col("trailing_mean_mae"))
