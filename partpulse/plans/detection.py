"""Single-period detector jobs and the reports built directly on them.

Each job reads one warehouse folder (``part_clicks``, ``day_calendar``) and
returns a lazy DataFrame.  A single period is just a periods frame with one
row, so these jobs share every operator with the backfills.

The default as-of day, 1998-06-17 (day 4915, week 441), is the checking day
of the bundled sample warehouse; pass ``as_of`` or ``week_ord`` to run any
other period.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from partpulse.operators.detectors import (
    DECLINING_UNDERPERFORMING_DAILY,
    TRENDING_DAILY,
    TRENDING_WEEKLY,
    UNDERPERFORMING_DAILY,
    UNDERPERFORMING_WEEKLY,
    DetectorSpec,
    run_detector,
)
from partpulse.operators.periods import DAY, WEEK, as_of_day, as_of_week, resolve
from partpulse.sources.tables import Warehouse

STANDARD_AS_OF = dt.date(1998, 6, 17)
STANDARD_WEEK = 441


def detect_day(warehouse: Warehouse, spec: DetectorSpec, as_of: dt.date | str = STANDARD_AS_OF) -> DataFrame:
    """Run a daily detector as of one day; an unknown day gives no rows, a repeated one fails."""
    calendar = warehouse.calendar()
    periods = resolve(as_of_day(calendar, as_of), DAY)
    return run_detector(warehouse.clicks(), calendar, periods, spec)


def detect_week(warehouse: Warehouse, spec: DetectorSpec, week_ord: int = STANDARD_WEEK) -> DataFrame:
    """Run a weekly detector for one week ordinal."""
    calendar = warehouse.calendar()
    periods = resolve(as_of_week(calendar, week_ord), WEEK)
    return run_detector(warehouse.clicks(), calendar, periods, spec)


def underperforming_daily(spark: SparkSession, folder: str, as_of: dt.date | str = STANDARD_AS_OF) -> DataFrame:
    """Parts whose mean over four rolling 7-day buckets fell below the 26-week mean minus one sd."""
    return detect_day(Warehouse(spark, folder), UNDERPERFORMING_DAILY, as_of)


def trending_daily(spark: SparkSession, folder: str, as_of: dt.date | str = STANDARD_AS_OF) -> DataFrame:
    """Parts whose clicks in the last 7 days exceed the 25-week mean plus one sd."""
    return detect_day(Warehouse(spark, folder), TRENDING_DAILY, as_of)


def underperforming_weekly(spark: SparkSession, folder: str, week_ord: int = STANDARD_WEEK) -> DataFrame:
    """Parts whose mean over the last four calendar weeks fell below the 26-week mean minus one sd."""
    return detect_week(Warehouse(spark, folder), UNDERPERFORMING_WEEKLY, week_ord)


def trending_weekly(spark: SparkSession, folder: str, week_ord: int = STANDARD_WEEK) -> DataFrame:
    """Parts whose clicks in the last complete week exceed the 25-week mean plus one sd."""
    return detect_week(Warehouse(spark, folder), TRENDING_WEEKLY, week_ord)


def declining_underperforming(spark: SparkSession, folder: str, as_of: dt.date | str = STANDARD_AS_OF) -> DataFrame:
    """Daily underperformers whose clicks are still falling (earliest bucket above the latest)."""
    return detect_day(Warehouse(spark, folder), DECLINING_UNDERPERFORMING_DAILY, as_of)


def order_trending(trending: DataFrame) -> DataFrame:
    """Trending rows by manufacturer, largest excess first, then part number."""
    return trending.orderBy(
        F.col("mfr_name").asc(), F.col("delta_more_than_one_stddev").desc(), F.col("part_number").asc()
    )


def ordered_trending(spark: SparkSession, folder: str, as_of: dt.date | str = STANDARD_AS_OF) -> DataFrame:
    """The daily trending report in reading order: manufacturer, then largest excess."""
    return order_trending(trending_daily(spark, folder, as_of))


def top_trending(trending: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` trending parts with the largest excess within each manufacturer.

    The ranking window is partitioned by manufacturer but only sees flagged
    rows, a small set; ties are broken by part number so ranks are stable.
    """
    w = Window.partitionBy("mfr_name").orderBy(F.col("delta_more_than_one_stddev").desc(), F.col("part_number").asc())
    return (
        trending.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select(
            "mfr_name",
            "part_number",
            F.col("rank").cast("int").alias("rank"),
            "delta_more_than_one_stddev",
            "clicks_this_week",
            "confidence_met",
        )
    )


def top_trending_per_manufacturer(spark: SparkSession, folder: str, as_of: dt.date | str = STANDARD_AS_OF, k: int = 5) -> DataFrame:
    """Top-``k`` daily trending parts per manufacturer."""
    return top_trending(trending_daily(spark, folder, as_of), k)
