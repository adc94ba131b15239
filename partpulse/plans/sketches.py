"""Bounded-error profiles of the whole fact: distinct counts, quantiles, heavy parts.

These answer sizing questions (how many parts does a manufacturer carry,
how are weekly clicks spread, which parts dominate, how long do loads lag)
without sorting or collecting any group.  Distinct counts use HyperLogLog++
(``approx_count_distinct``) and quantiles use Spark's mergeable quantile
summaries (``percentile_approx``): both keep a small fixed-size state per
group that is built map-side and merged after the shuffle, so a manufacturer
holding a third of all rows costs one sketch, not a third of the data in
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partpulse.functions.predicates import SERIES, unix_day
from partpulse.operators.rollups import attach_calendar, usable_rows
from partpulse.operators.rollups import weekly_clicks as rollup_weekly_clicks
from partpulse.sources.tables import Warehouse

# HyperLogLog++ relative standard deviation: 1% keeps every estimate well
# inside a 5% error bound (five standard deviations).
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most n / 10,000, far inside 1%.
QUANTILE_ACCURACY = 10_000
# A heavy part draws at least this share of all usable clicks.
HEAVY_SHARE = 0.001


def approx_series_per_manufacturer(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct part numbers per named manufacturer, with its exact usable row count."""
    w = Warehouse(spark, folder)
    rows = usable_rows(w.clicks(), w.calendar(), require_name=True, columns=("week_ord",))
    return rows.groupBy("mfr_name").agg(
        F.approx_count_distinct("part_number", rsd=DISTINCT_RSD).cast("double").alias("est_parts"),
        F.count(F.lit(1)).alias("rows"),
    )


def approx_weekly_click_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of weekly clicks per part, by manufacturer.

    The series x week rollup comes first (partially aggregated map-side);
    the quantile summaries then run over that bounded table.
    """
    w = Warehouse(spark, folder)
    weekly = rollup_weekly_clicks(w.clicks(), w.calendar()).filter(
        F.col("mfr_name").isNotNull() & F.col("clicks").isNotNull()
    )
    q = F.percentile_approx("clicks", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        weekly.groupBy("mfr_name")
        .agg(F.count(F.lit(1)).alias("weeks"), q.alias("q"))
        .select(
            "mfr_name",
            "weeks",
            F.col("q")[0].cast("long").alias("p50"),
            F.col("q")[1].cast("long").alias("p90"),
            F.col("q")[2].cast("long").alias("p99"),
        )
    )


def heavy_series(usable: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Series whose click sum is at least ``share`` of all clicks in ``usable``.

    Per-series sums are exact and partially aggregated before the shuffle;
    the grand total is a scalar subquery over those sums, so the fact is
    scanned once and no group is gathered in one place.
    """
    sums = usable.groupBy(*SERIES).agg(F.sum("clicks").alias("s")).filter(F.col("s").isNotNull())
    total = sums.agg(F.sum("s")).scalar()
    return sums.filter(F.col("s") >= F.lit(share) * total).select(
        *SERIES, F.col("s").cast("double").alias("est_clicks")
    )


def approx_heavy_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Parts drawing at least a thousandth of all usable clicks, with their click sums."""
    w = Warehouse(spark, folder)
    return heavy_series(usable_rows(w.clicks(), w.calendar(), columns=("week_ord",)))


def approx_load_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 99th percentile of load delay in days, per month of click dates.

    Every fact row with a known day counts, usable or not: the question is
    how long loads keep arriving for a month.
    """
    w = Warehouse(spark, folder)
    rows = attach_calendar(w.clicks(), w.calendar(), ("calendar_date",))
    lag = unix_day("loaded_at") - F.unix_date("calendar_date")
    q = F.percentile_approx(lag, [0.5, 0.99], QUANTILE_ACCURACY)
    return (
        rows.groupBy(F.date_format("calendar_date", "yyyy-MM").alias("month"))
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
        .select("month", "rows", F.col("q")[0].cast("int").alias("lag_p50"), F.col("q")[1].cast("int").alias("lag_p99"))
    )
