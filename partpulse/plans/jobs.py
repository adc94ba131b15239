"""Table-writing jobs: the daily refresh, resumable backfills, period reruns.

The result tables live under one ``root`` (see :class:`ResultTables`).
Each job states its write semantics:

* the daily refresh drops and recreates both daily tables for one day;
* a resumable backfill records completed periods in a progress table, so a
  restart skips them and rewrites any half-written period in place;
* a period rerun replaces exactly the requested periods, clearing those
  whose new result is empty.

Work is always set-based over a periods frame; the only driver-side loop is
over chunks of periods in a resumable backfill, which bounds how much work a
restart can lose.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from partpulse.operators.detectors import (
    TRENDING_DAILY,
    TRENDING_WEEKLY,
    UNDERPERFORMING_DAILY,
    UNDERPERFORMING_WEEKLY,
    run_detectors,
)
from partpulse.operators.periods import DAY, WEEK, as_of_day, day_periods, resolve, week_periods
from partpulse.plans.backfill import DAILY_RANGE, WEEKLY_RANGE, daily_results
from partpulse.plans.detection import STANDARD_AS_OF
from partpulse.plans.tables import (
    POOR_DAY_TABLE,
    POOR_WEEK_TABLE,
    TREND_DAY_TABLE,
    TREND_WEEK_TABLE,
    ResultTables,
)
from partpulse.sources.tables import Warehouse
from partpulse.sources.shared import new_folder

UNDERPERFORMING = "underperforming"
TRENDING = "trending"


def today(spark: SparkSession) -> dt.date:
    """The session's current date, resolved once per job."""
    return spark.range(1).select(F.current_date()).first()[0]


def daily_refresh(
    warehouse: Warehouse,
    tables: ResultTables,
    as_of: dt.date | str | None = None,
    halves: tuple[str, ...] = (UNDERPERFORMING, TRENDING),
) -> None:
    """Replace the daily tables with one as-of day's flagged parts.

    ``as_of`` defaults to today.  A day the calendar lacks recreates the
    tables empty; a day it holds twice fails before anything is dropped.
    The underperforming half runs first.  Each half drops and recreates its
    table, then inserts with the declared types, so an overflow leaves that
    table existing and empty.
    """
    day = as_of if as_of is not None else today(warehouse.spark)
    calendar = warehouse.calendar()
    periods = resolve(as_of_day(calendar, day), DAY)
    under, trend = run_detectors(
        warehouse.clicks(), calendar, [(periods, UNDERPERFORMING_DAILY), (periods, TRENDING_DAILY)]
    )
    if UNDERPERFORMING in halves:
        tables.replace(POOR_DAY_TABLE, under)
    if TRENDING in halves:
        tables.replace(TREND_DAY_TABLE, trend)


def daily_refresh_underperforming(spark: SparkSession, folder: str, as_of: dt.date | str = STANDARD_AS_OF) -> DataFrame:
    """Run the underperforming half of the daily refresh into new tables; return the table."""
    tables = ResultTables(spark, new_folder(spark, "daily-refresh"))
    daily_refresh(Warehouse(spark, folder), tables, as_of, (UNDERPERFORMING,))
    return tables.read(POOR_DAY_TABLE)


def daily_refresh_trending(spark: SparkSession, folder: str, as_of: dt.date | str = STANDARD_AS_OF) -> DataFrame:
    """Run the whole daily refresh (underperforming, then trending) into new tables; return the trending table."""
    tables = ResultTables(spark, new_folder(spark, "daily-refresh"))
    daily_refresh(Warehouse(spark, folder), tables, as_of)
    return tables.read(TREND_DAY_TABLE)


# ---------------------------------------------------------------- resumable backfills


def _progress_path(tables: ResultTables, grain: str, run: str) -> str:
    return f"{tables.root}/_progress/{run}/{grain}"


def completed_periods(tables: ResultTables, grain: str, run: str) -> set[int]:
    """Period ordinals that the backfill ``run`` has recorded as complete."""
    try:
        done = tables.spark.read.schema("period_ord int, completed_at timestamp").parquet(_progress_path(tables, grain, run))
        return {r[0] for r in done.select("period_ord").distinct().collect()}
    except AnalysisException:
        return set()


def _record(tables: ResultTables, grain: str, run: str, periods: list[int]) -> None:
    rows = tables.spark.createDataFrame([(p,) for p in periods], "period_ord int").withColumn("completed_at", F.current_timestamp())
    rows.write.mode("append").parquet(_progress_path(tables, grain, run))


def resumable_backfill(
    warehouse: Warehouse,
    tables: ResultTables,
    grain: str,
    first: int,
    last: int,
    run: str,
    chunk: int = 64,
    max_chunks: int | None = None,
) -> bool:
    """Backfill both tables of ``grain`` for ``first..last`` so that a restart completes it exactly once.

    Periods are processed in chunks.  Each chunk computes both halves in one
    set-based plan, overwrites exactly its periods in both tables (so a
    half-written period from an interrupted run is replaced, never
    doubled), and only then records its periods as complete.  A restart
    skips the periods complete under the same name ``run``; a new name computes
    all of them again, as after a change of the fact.  ``max_chunks`` stops after that many chunks,
    for time-boxed runs; the function returns whether the range is done.
    """
    calendar = warehouse.calendar()
    if grain == DAY:
        frame = day_periods(calendar, first, last)
        key, specs, names = "date_ord", (UNDERPERFORMING_DAILY, TRENDING_DAILY), (POOR_DAY_TABLE, TREND_DAY_TABLE)
    else:
        frame = week_periods(calendar, first, last)
        key, specs, names = "week_ord", (UNDERPERFORMING_WEEKLY, TRENDING_WEEKLY), (POOR_WEEK_TABLE, TREND_WEEK_TABLE)
    wanted = sorted(r[0] for r in frame.select(key).distinct().collect())
    done = completed_periods(tables, grain, run)
    remaining = [p for p in wanted if p not in done]
    for i in range(0, len(remaining), chunk):
        if max_chunks is not None and i // chunk >= max_chunks:
            return False
        part = remaining[i : i + chunk]
        periods = resolve(frame.filter(F.col(key).isin(part)), grain)
        results = run_detectors(warehouse.clicks(), calendar, [(periods, s) for s in specs])
        for name, rows in zip(names, results):
            tables.replace_periods(name, rows, part)
        _record(tables, grain, run, part)
    return True


def _range_rows(tables: ResultTables, name: str, key: str, first: int, last: int) -> DataFrame:
    return tables.read(name).filter(F.col(key).between(first, last))


def backfill_daily_resume(spark: SparkSession, folder: str, first_ord: int = DAILY_RANGE[0], last_ord: int = DAILY_RANGE[1]) -> DataFrame:
    """A daily backfill stopped after two chunks and restarted; the underperforming table for the range."""
    warehouse = Warehouse(spark, folder)
    tables = ResultTables(spark, new_folder(spark, "resume-daily"))
    resumable_backfill(warehouse, tables, DAY, first_ord, last_ord, "history", chunk=62, max_chunks=2)
    resumable_backfill(warehouse, tables, DAY, first_ord, last_ord, "history", chunk=62)
    return _range_rows(tables, POOR_DAY_TABLE, "date_ord", first_ord, last_ord)


def backfill_weekly_resume(spark: SparkSession, folder: str, first_week: int = WEEKLY_RANGE[0], last_week: int = WEEKLY_RANGE[1]) -> DataFrame:
    """A weekly backfill stopped after one chunk and restarted; the trending table for the range."""
    warehouse = Warehouse(spark, folder)
    tables = ResultTables(spark, new_folder(spark, "resume-weekly"))
    resumable_backfill(warehouse, tables, WEEK, first_week, last_week, "history", chunk=12, max_chunks=1)
    resumable_backfill(warehouse, tables, WEEK, first_week, last_week, "history", chunk=12)
    return _range_rows(tables, TREND_WEEK_TABLE, "week_ord", first_week, last_week)


def rerun_days(warehouse: Warehouse, tables: ResultTables, first_ord: int, last_ord: int) -> None:
    """Recompute days ``first_ord..last_ord`` into both daily tables, replacing those days completely."""
    results = daily_results(warehouse, first_ord, last_ord)
    days = sorted(r[0] for r in results.periods.frame.select("date_ord").collect())
    tables.replace_periods(POOR_DAY_TABLE, results.underperforming, days)
    tables.replace_periods(TREND_DAY_TABLE, results.trending, days)


# ---------------------------------------------------------------- overflow check

DECIMAL_COLUMNS = {
    UNDERPERFORMING: ["historic_mean_clicks_per_week", "historic_stdev_per_week", "recent_mean_clicks_per_week"],
    TRENDING: ["historic_mean_clicks", "historic_std_dev", "delta_more_than_one_stddev"],
}
INT_COLUMNS = {
    UNDERPERFORMING: ["confidence", "recent_drop_in_clicks"],
    TRENDING: ["confidence", "clicks_this_week"],
}


def overflow_rows(rows: DataFrame, detector: str, key: str = "date_ord") -> DataFrame:
    """Values of ``rows`` that the declared result types cannot hold, one row per value."""
    cols = DECIMAL_COLUMNS[detector] + INT_COLUMNS[detector]
    values = [F.col(c).cast("decimal(38,4)") for c in cols]
    long = rows.select(key, "mfr_name", "part_number", *[v.alias(c) for v, c in zip(values, cols)]).unpivot(
        [key, "mfr_name", "part_number"], cols, "column_name", "value"
    )
    too_big = F.when(F.col("column_name").isin(DECIMAL_COLUMNS[detector]), F.abs("value") >= 10_000).otherwise(
        ~F.col("value").between(-(2**31), 2**31 - 1)
    )
    return long.filter(too_big).select(F.lit(detector).alias("detector"), key, "mfr_name", "part_number", "column_name", "value")


def schema_overflow_check(spark: SparkSession, folder: str, first_ord: int = DAILY_RANGE[0], last_ord: int = DAILY_RANGE[1]) -> DataFrame:
    """Daily backfill values the declared result-table types cannot hold, found before any write."""
    warehouse = Warehouse(spark, folder)
    calendar = warehouse.calendar()
    periods = resolve(day_periods(calendar, first_ord, last_ord), DAY)
    under, trend = run_detectors(
        warehouse.clicks(), calendar, [(periods, UNDERPERFORMING_DAILY), (periods, TRENDING_DAILY)], narrow=False
    )
    return overflow_rows(under, UNDERPERFORMING).unionByName(overflow_rows(trend, TRENDING))
