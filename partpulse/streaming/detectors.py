"""Daily detector results emitted from the record stream at each day's 06:00 UTC.

Each micro-batch adds the totals of its records, per series, day and first run
that may see them, to an arrival table and notes its load-time range.  Once the stream has reached a day's 06:00 UTC (the latest
load time seen is at or past it), every record the run of that day may see
has arrived, so the day is computed once, from the arrived records loaded
before its cutoff, and never revised.  All days that become due in a batch
are computed together by the as-loaded detector plan, which reads only the
weeks in their windows.  Emissions and the
list of emitted days are written per batch id, so a replayed batch rewrites
its own output and a restart emits no day twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partpulse.functions.predicates import day_cutoff_micros
from partpulse.operators.as_loaded import RUN_HOUR_UTC, detect_visible, visible_totals, with_visibility
from partpulse.operators.detectors import TRENDING_DAILY, UNDERPERFORMING_DAILY, DetectorSpec
from partpulse.operators.periods import DAY, resolve
from partpulse.operators.rollups import usable_rows
from partpulse.sources.tables import Warehouse, table_path
from partpulse.streaming.clicks import click_stream, read_batches, run_available, write_batch
from partpulse.sources.shared import new_folder

ARRIVED_SCHEMA = "mfr_name string, part_number string, date_ord int, visible_from int, clicks bigint, rows bigint, week_ord int"


def emit_daily_stream(stream: DataFrame, calendar: DataFrame, spec: DetectorSpec, target: str, hour: int = RUN_HOUR_UTC) -> None:
    """Run ``spec`` for each day once the stream has passed that day's cutoff; write emissions under ``target``."""
    spark = stream.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        usable = usable_rows(with_visibility(batch, calendar, hour), calendar, name_pattern=spec.name_pattern, require_name=True)
        # Otherwise every task writes a small file for each week.
        write_batch(visible_totals(usable).hint("rebalance", F.col("week_ord")), f"{target}/arrived", batch_id, "week_ord")
        span = batch.agg(F.min("loaded_at").alias("first"), F.max("loaded_at").alias("last"))
        write_batch(span, f"{target}/progress", batch_id)
        seen = read_batches(spark, f"{target}/progress", "first timestamp, last timestamp").filter(F.col("batch_id") <= batch_id)
        bounds = seen.agg(F.min("first").alias("lo"), F.max("last").alias("hi")).first()
        if bounds["hi"] is None:
            return
        emitted = read_batches(spark, f"{target}/emitted", "date_ord int").filter(F.col("batch_id") < batch_id)
        cutoff = F.timestamp_micros(day_cutoff_micros("calendar_date", hour))
        due = calendar.filter(cutoff.between(F.lit(bounds["lo"]), F.lit(bounds["hi"]))).join(
            emitted.select("date_ord"), "date_ord", "left_anti"
        )
        periods = resolve(due.select("date_ord", "calendar_date", "year", "week_ord", "week_desc"), DAY)
        if periods.empty:
            write_batch(spark.createDataFrame([], "date_ord int"), f"{target}/emitted", batch_id)
            return
        arrived = read_batches(spark, f"{target}/arrived", ARRIVED_SCHEMA).filter(F.col("batch_id") <= batch_id).drop("batch_id")
        arrived = arrived.filter(F.col("week_ord").between(periods.min_week - spec.baseline_first, periods.max_week))
        write_batch(detect_visible(arrived, calendar, periods, spec), f"{target}/emissions", batch_id)
        write_batch(periods.frame.select("date_ord"), f"{target}/emitted", batch_id)

    run_available(stream.writeStream.foreachBatch(handle), f"{target}/_checkpoint")


def emissions(spark: SparkSession, target: str, spec: DetectorSpec) -> DataFrame:
    """Every day's emitted rows."""
    from partpulse.plans.tables import POOR_DAY_TABLE, SCHEMAS, TREND_DAY_TABLE

    schema = SCHEMAS[POOR_DAY_TABLE if spec is UNDERPERFORMING_DAILY else TREND_DAY_TABLE]
    ddl = ", ".join(f"{f.name} {f.dataType.simpleString().replace('decimal(8,4)', 'decimal(18,4)')}" for f in schema.fields)
    return read_batches(spark, f"{target}/emissions", ddl).drop("batch_id")


def _streamed(spark: SparkSession, folder: str, spec: DetectorSpec, name: str) -> DataFrame:
    w = Warehouse(spark, folder)
    target = new_folder(spark, name)
    emit_daily_stream(click_stream(spark, table_path(folder, "part_clicks")), w.calendar(), spec, target)
    return emissions(spark, target, spec)


def streaming_trending_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily trending parts emitted from the record stream at each day's 06:00 UTC."""
    return _streamed(spark, folder, TRENDING_DAILY, "stream-trending")


def streaming_underperforming_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily underperforming parts emitted from the record stream at each day's 06:00 UTC."""
    return _streamed(spark, folder, UNDERPERFORMING_DAILY, "stream-underperforming")


__all__ = ["emit_daily_stream", "emissions", "streaming_trending_daily", "streaming_underperforming_daily"]
