"""What the daily runs would have reported at the time, and what late records changed since.

``*_as_loaded`` reproduce a 06:00 UTC run for every day of a range from the
records loaded before it; ``restatement_changes`` compares those first
results with the results on the complete fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partpulse.functions.predicates import SERIES
from partpulse.operators.as_loaded import detect_as_loaded
from partpulse.operators.detectors import POOR_BODY, TREND_BODY, TRENDING_DAILY, UNDERPERFORMING_DAILY, DetectorSpec
from partpulse.operators.periods import DAY, day_periods, resolve
from partpulse.plans.backfill import DAILY_RANGE, daily_results
from partpulse.sources.tables import Warehouse


def as_loaded(warehouse: Warehouse, spec: DetectorSpec, first_ord: int, last_ord: int) -> DataFrame:
    calendar = warehouse.calendar()
    periods = resolve(day_periods(calendar, first_ord, last_ord), DAY)
    return detect_as_loaded(warehouse.clicks(), calendar, periods, spec)


def underperforming_daily_as_loaded(spark: SparkSession, folder: str, first_ord: int = DAILY_RANGE[0], last_ord: int = DAILY_RANGE[1]) -> DataFrame:
    """Daily underperforming results as each day's 06:00 UTC run would have produced them."""
    return as_loaded(Warehouse(spark, folder), UNDERPERFORMING_DAILY, first_ord, last_ord)


def trending_daily_as_loaded(spark: SparkSession, folder: str, first_ord: int = DAILY_RANGE[0], last_ord: int = DAILY_RANGE[1]) -> DataFrame:
    """Daily trending results as each day's 06:00 UTC run would have produced them."""
    return as_loaded(Warehouse(spark, folder), TRENDING_DAILY, first_ord, last_ord)


def changes(first: DataFrame, final: DataFrame, detector: str, values: tuple[str, ...]) -> DataFrame:
    """Rows added, removed or changed between the first and the final result of each day."""
    keys = ["date_ord", *SERIES]
    a = first.select(*keys, F.struct(*values).alias("was"))
    b = final.select(*keys, F.struct(*values).alias("now"))
    both = a.join(b, keys, "full_outer")
    change = (
        F.when(F.col("was").isNull(), "added")
        .when(F.col("now").isNull(), "removed")
        .when(F.col("was") != F.col("now"), "changed")
    )
    return both.select(F.lit(detector).alias("detector"), "date_ord", *SERIES, change.alias("change")).filter(F.col("change").isNotNull())


def restatement_changes(spark: SparkSession, folder: str, first_ord: int = DAILY_RANGE[0], last_ord: int = DAILY_RANGE[1]) -> DataFrame:
    """Daily flags that late-arriving records changed, per detector."""
    w = Warehouse(spark, folder)
    final = daily_results(w, first_ord, last_ord)
    poor_values = tuple(c for c in POOR_BODY if c not in SERIES)
    trend_values = tuple(c for c in TREND_BODY if c not in SERIES)
    u = changes(as_loaded(w, UNDERPERFORMING_DAILY, first_ord, last_ord), final.underperforming, "underperforming", poor_values)
    t = changes(as_loaded(w, TRENDING_DAILY, first_ord, last_ord), final.trending, "trending", trend_values)
    return u.unionByName(t)
