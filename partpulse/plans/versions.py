"""Daily flags kept up to date as late records arrive, with every published version.

The run of a day starts at 06:00 UTC and publishes the flags of all days up to its own, on
the records loaded before it.  Only what differs from the run before is stored:

* ``flag_changes``, by ``run``: the new values of a flag, or NULLs where it is gone;
* ``flag_runs``: the finished runs, written last.  A run that isn't listed there is done
  again and overwrites what it left; a finished run is never touched again.

What run N showed for a flag is its latest change up to N.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from partpulse.functions.numeric import STAT
from partpulse.functions.predicates import SERIES
from partpulse.operators.detectors import BELOW, DetectorSpec, outside_band
from partpulse.operators.periods import DAY, PeriodSet, day_periods, resolve
from partpulse.operators.spans import by_series
from partpulse.plans.backfill import DAILY_RANGE
from partpulse.plans.delays import DETECTORS, arrived_totals, delayed_statistics
from partpulse.sources.shared import new_folder
from partpulse.sources.tables import Warehouse

CHANGES = "flag_changes"
RUNS = "flag_runs"
VALUES = ("historic_mean", "historic_sd", "confidence", "recent_clicks", "change")
FLAG = ("detector", "date_ord", *SERIES)
CHANGES_SCHEMA = (
    "detector string, date_ord int, mfr_name string, part_number string, historic_mean decimal(18,4), historic_sd decimal(18,4),"
    " confidence int, recent_clicks decimal(18,4), change decimal(18,4), run int"
)


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def finished_runs(spark: SparkSession, root: str) -> DataFrame:
    """The days (``run``) whose runs are finished."""
    return _read(spark, f"{root}/{RUNS}", "run int")


def flag_changes(totals: DataFrame, calendar: DataFrame, periods: PeriodSet, detector: str, spec: DetectorSpec) -> DataFrame:
    """Each run at which a flag of ``periods`` appears, changes its values or goes (NULLs)."""
    recent = F.col("r_mean" if spec.direction == BELOW else "r_total")
    change = F.col("r_drop") if spec.direction == BELOW else recent - (F.col("b_mean") + F.col("b_sd") * spec.sigmas)
    columns = [F.col("b_mean"), F.col("b_sd"), F.col("b_confidence"), recent.cast(STAT), change.cast(STAT)]
    values = F.when(outside_band(spec), F.struct(*[c.alias(name) for c, name in zip(columns, VALUES)])).alias("values")
    run = (F.col("as_of") + F.col("delay")).alias("run")
    states = delayed_statistics(totals, calendar, periods, spec).select(F.lit(detector).alias("detector"), F.col("as_of").alias("date_ord"), *SERIES, run, values)
    before = F.lag("values").over(Window.partitionBy(*FLAG).orderBy("run"))
    changed = states.withColumn("before", before).where(~F.col("values").eqNullSafe(F.col("before")))
    return changed.select(*FLAG, *[F.col(f"values.{name}").alias(name) for name in VALUES], "run")


def publish_runs(warehouse: Warehouse, root: str, first_ord: int, last_ord: int) -> None:
    """Do the runs up to ``last_ord`` that aren't finished; together they publish the days from ``first_ord``.

    A day published before can only change for series of which records arrived since, so
    only those are computed again.  Runs that are due together are computed in one pass.
    """
    spark, calendar = warehouse.spark, warehouse.calendar()
    last_run = finished_runs(spark, root).agg(F.max("run")).first()[0]
    new = resolve(day_periods(calendar, first_ord if last_run is None else last_run + 1, last_ord), DAY)
    if new.empty:
        return
    old = resolve(day_periods(calendar, first_ord, new.min_day - 1), DAY)
    parts = []
    for periods in (new, old):
        if periods.empty:
            continue
        totals = arrived_totals(warehouse.clicks(), calendar, periods).where(F.col("visible_from") <= last_ord)
        if periods is old:
            arrived = totals.where(F.col("visible_from") >= new.min_day).select(*SERIES).distinct()
            totals = totals.join(arrived, list(SERIES), "left_semi")
        totals = by_series(totals)
        parts += [flag_changes(totals, calendar, periods, name, spec) for name, spec in DETECTORS.items()]
    due = reduce(DataFrame.unionByName, parts).where(F.col("run").between(new.min_day, last_ord))
    writer = due.hint("rebalance", F.col("run")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("run").parquet(f"{root}/{CHANGES}")
    new.frame.select(F.col("date_ord").alias("run")).coalesce(1).write.mode("append").parquet(f"{root}/{RUNS}")


def published_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every flag, with the first and last run that published it."""
    last_run = finished_runs(spark, root).agg(F.max("run")).first()[0]
    changes = _read(spark, f"{root}/{CHANGES}", CHANGES_SCHEMA).where(F.col("run") <= F.lit(last_run))
    until = F.coalesce(F.lead("run").over(Window.partitionBy(*FLAG).orderBy("run")) - 1, F.lit(last_run)).cast("int")
    spans = changes.select(*FLAG, F.col("run").alias("first_run"), until.alias("last_run"), *VALUES)
    return spans.where("historic_mean is not null")


def corrected_flag_history(spark: SparkSession, folder: str, first_ord: int = DAILY_RANGE[0], last_ord: int = DAILY_RANGE[1]) -> DataFrame:
    """Publish every day's run of a range into a new table; return all versions of all flags."""
    root = new_folder(spark, "flag-versions")
    publish_runs(Warehouse(spark, folder), root, first_ord, last_ord)
    return published_versions(spark, root)
