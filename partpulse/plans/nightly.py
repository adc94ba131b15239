"""The nightly run: take in new records, set unusable ones aside, detect, and log the night.

The run of a day starts at 06:00 UTC and takes the records loaded before it that no
earlier run took.  The tables lie under one root:

* ``clicks/outcome=clean`` and ``clicks/outcome=quarantine``: the records taken, by
  ``night``; a quarantined one has its ``reason``;
* the daily result tables (see :class:`ResultTables`);
* ``load_log``: one row for each finished night.

The log is written last.  A night without a log row isn't finished: the next call does
it again and overwrites whatever the stopped one left.  A finished night is never
touched again.  Nights that are due together are computed in one pass, in which each
sees only the records that were taken by then.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partpulse.operators.as_loaded import NEVER, detect_visible, visible_totals, with_visibility
from partpulse.operators.detectors import TRENDING_DAILY, UNDERPERFORMING_DAILY, needed_key_range
from partpulse.operators.periods import DAY, PeriodSet, day_periods, resolve
from partpulse.operators.rollups import usable_rows
from partpulse.plans.backfill import DAILY_RANGE
from partpulse.plans.quality import FACT_COLUMNS, quarantine_reason, with_calendar_flag
from partpulse.plans.tables import POOR_DAY_TABLE, TREND_DAY_TABLE, ResultTables
from partpulse.sources.shared import new_folder
from partpulse.sources.tables import Warehouse

CLICKS = "clicks"
LOG = "load_log"
TAKEN_SCHEMA = "date_key bigint, mfr_name string, part_number string, clicks bigint, loaded_at timestamp, reason string, outcome string, night int"
LOG_SCHEMA = (
    "date_ord int, calendar_date date, rows_taken bigint, rows_quarantined bigint, days_changed bigint,"
    " oldest_day date, clicks bigint, underperforming_rows bigint, trending_rows bigint"
)


def _read(tables: ResultTables, name: str, schema: str) -> DataFrame:
    try:
        return tables.spark.read.schema(schema).parquet(tables.path(name))
    except AnalysisException:
        return tables.spark.createDataFrame([], schema)


def load_log(tables: ResultTables) -> DataFrame:
    """One row for each finished night."""
    return _read(tables, LOG, LOG_SCHEMA)


def taken_clicks(tables: ResultTables) -> DataFrame:
    """Every record taken, with the ``night`` that took it, its ``outcome`` and ``reason``."""
    return _read(tables, CLICKS, TAKEN_SCHEMA)


def take_new_clicks(warehouse: Warehouse, tables: ResultTables, nights: list[int], last_night: int | None) -> None:
    """Store the records that each of ``nights`` takes, given the last night that is finished."""
    arrived = with_visibility(warehouse.clicks(), warehouse.calendar())
    new = arrived.where((F.col("visible_from") > (-NEVER - 1 if last_night is None else last_night)) & (F.col("visible_from") <= nights[-1]))
    night = F.element_at(F.filter(F.lit(nights), lambda n: n >= F.col("visible_from")), 1).alias("night")
    judged = with_calendar_flag(warehouse, new.select(*FACT_COLUMNS, night)).withColumn("reason", quarantine_reason())
    outcome = F.when(F.col("reason").isNull(), "clean").otherwise("quarantine").alias("outcome")
    rows = judged.select(*FACT_COLUMNS, "reason", outcome, "night").hint("rebalance", F.col("night"), F.col("outcome"))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("outcome", "night").parquet(tables.path(CLICKS))


def detect_nights(warehouse: Warehouse, tables: ResultTables, periods: PeriodSet) -> None:
    """Store the results of each night on the clean records taken by then."""
    calendar, specs = warehouse.calendar(), {POOR_DAY_TABLE: UNDERPERFORMING_DAILY, TREND_DAY_TABLE: TRENDING_DAILY}
    clean = taken_clicks(tables).where((F.col("outcome") == "clean") & (F.col("night") <= periods.max_day))
    key_range = needed_key_range(calendar, [(periods, spec) for spec in specs.values()])
    usable = usable_rows(clean.withColumnRenamed("night", "visible_from"), calendar, key_range, UNDERPERFORMING_DAILY.name_pattern, require_name=True)
    totals = visible_totals(usable)
    days = [r[0] for r in periods.frame.select("date_ord").collect()]
    for name, spec in specs.items():
        tables.replace_periods(name, detect_visible(totals, calendar, periods, spec), days)


def night_summaries(warehouse: Warehouse, tables: ResultTables, periods: PeriodSet) -> DataFrame:
    """The log rows of ``periods``, counted from the stored tables."""
    in_range = lambda column: F.col(column).between(periods.min_day, periods.max_day)
    days = warehouse.calendar().select("date_key", F.col("calendar_date").alias("day"))
    taken = taken_clicks(tables).where(in_range("night")).join(days, "date_key", "left")
    clean = F.col("outcome") == "clean"
    summary = taken.groupBy(F.col("night").alias("date_ord")).agg(
        F.count("*").alias("rows_taken"),
        F.count(F.when(~clean, 1)).alias("rows_quarantined"),
        F.count_distinct(F.when(clean, F.col("day"))).alias("days_changed"),
        F.min(F.when(clean, F.col("day"))).alias("oldest_day"),
        F.sum(F.when(clean, F.col("clicks"))).alias("clicks"),
    )
    log = periods.frame.select("date_ord", "calendar_date").join(summary, "date_ord", "left")
    for name, column in ((POOR_DAY_TABLE, "underperforming_rows"), (TREND_DAY_TABLE, "trending_rows")):
        log = log.join(tables.read(name).where(in_range("date_ord")).groupBy("date_ord").agg(F.count("*").alias(column)), "date_ord", "left")
    columns = [c.split()[0] for c in LOG_SCHEMA.split(",")]
    return log.fillna(0).select(*columns)


def run_nights(warehouse: Warehouse, tables: ResultTables, first_ord: int, last_ord: int, at_once: int = 64) -> None:
    """Do the nights from ``first_ord`` to ``last_ord`` that aren't finished, in order.

    The very first night takes all records loaded before it.  Nights before the last
    finished one are not made up for: their records went to the night after them.
    ``at_once`` nights are computed and logged together, so a stop loses no more.
    """
    calendar = warehouse.calendar()
    last_night = load_log(tables).agg(F.max("date_ord")).first()[0]
    due = day_periods(calendar, first_ord if last_night is None else max(first_ord, last_night + 1), last_ord)
    nights = sorted(r[0] for r in due.select("date_ord").collect())
    for i in range(0, len(nights), at_once):
        part = nights[i : i + at_once]
        periods = resolve(due.where(F.col("date_ord").between(part[0], part[-1])), DAY)
        take_new_clicks(warehouse, tables, part, last_night)
        detect_nights(warehouse, tables, periods)
        night_summaries(warehouse, tables, periods).coalesce(1).write.mode("append").parquet(tables.path(LOG))
        last_night = part[-1]


def nightly_load_cycle(spark: SparkSession, folder: str, first_ord: int = DAILY_RANGE[0], last_ord: int = DAILY_RANGE[1]) -> DataFrame:
    """Replay the nightly run for every day of a range into new tables; return the log."""
    tables = ResultTables(spark, new_folder(spark, "nightly"))
    run_nights(Warehouse(spark, folder), tables, first_ord, last_ord)
    return load_log(tables)
