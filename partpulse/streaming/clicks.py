"""Structured Streaming jobs over the click record stream.

Records arrive in load order.  A batch may be replayed after a failure, since
Structured Streaming repeats the last uncommitted batch from its checkpoint.
Every sink here writes the same rows to the same place then, so a restart
neither loses nor repeats a record.

* ``daily_totals_stream`` maintains a table of per-series daily totals, with one
  row for each series and day.  A batch reads and rewrites only the weeks that its
  records touch.  It first saves their totals in a folder of its own, from which a
  replay starts again.
* ``weekly_totals_stream`` admits a record to its week while it is loaded
  at most a fixed time after the week ends and diverts later records to a
  side table.  The admission test depends only on the record and its week,
  so the totals do not depend on how the stream is batched, and a week's
  total cannot change once its deadline has passed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from partpulse.functions.predicates import SERIES
from partpulse.operators.rollups import usable_rows
from partpulse.sources.tables import CLICKS_SCHEMA, Warehouse, table_path
from partpulse.sources.shared import new_folder

DEFAULT_GRACE = dt.timedelta(days=7)


def exact_glob(path: str) -> str:
    """A Hadoop glob matching exactly ``path``, so the file source accepts a single file too.

    A path that already is a glob is returned unchanged.
    """
    path = path.rstrip("/")
    if any(c in path for c in "*?[{"):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def click_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The click fact read as a stream with its declared schema."""
    reader = spark.readStream.schema(CLICKS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(exact_glob(path))


def write_batch(df: DataFrame, root: str, batch_id: int, *partition_by: str) -> None:
    """Write one micro-batch's rows as partition ``batch_id`` of ``root``, replacing a replayed batch."""
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{root}/batch_id={batch_id}")


def read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """All batch partitions under ``root`` (empty when nothing was written)."""
    try:
        return spark.read.schema(f"{schema}, batch_id long").parquet(root)
    except AnalysisException:
        return spark.createDataFrame([], f"{schema}, batch_id long")


def run_available(stream_writer, checkpoint: str) -> None:
    """Process everything available now, then stop; restartable from ``checkpoint``."""
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


DAILY_SCHEMA = "mfr_name string, part_number string, date_ord int, clicks bigint, rows bigint, week_ord int"
WEEKLY_SCHEMA = "mfr_name string, part_number string, week_ord int, clicks bigint, rows bigint"


def _stored_totals(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(DAILY_SCHEMA).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], DAILY_SCHEMA)


def _totals_before(spark: SparkSession, target: str, weeks: list[int], batch_id: int) -> DataFrame:
    """The totals of ``weeks`` as they were before ``batch_id``, also if that batch is replayed.

    Two places take turns, as only the last batch can be replayed.  A place names its
    batch once its totals are complete; until then, the batch hasn't touched the table.
    """
    saved, mark = (f"{target}/{name}/place={batch_id % 2}" for name in ("_before", "_saved"))
    try:
        complete = spark.read.schema("batch long").parquet(mark).first()["batch"] == batch_id
    except (AnalysisException, TypeError):
        complete = False
    if not complete:
        _stored_totals(spark, f"{target}/totals").where(F.col("week_ord").isin(weeks)).write.mode("overwrite").parquet(saved)
        spark.range(1).select(F.lit(batch_id).cast("long").alias("batch")).coalesce(1).write.mode("overwrite").parquet(mark)
    return _stored_totals(spark, saved)


def merge_daily_totals(usable: DataFrame, target: str, batch_id: int) -> None:
    """Add one batch of usable records to the totals of their days."""
    keys = [*SERIES, "date_ord", "week_ord"]
    changes = usable.groupBy(*keys).agg(F.sum("clicks").alias("clicks"), F.count(F.lit(1)).alias("rows"))
    # At most the calendar's weeks; a batch of fresh records touches one or two.
    weeks = [r["week_ord"] for r in usable.select("week_ord").distinct().collect()]
    if not weeks:
        return
    before = _totals_before(usable.sparkSession, target, weeks, batch_id)
    totals = before.unionByName(changes).groupBy(*keys).agg(F.sum("clicks").alias("clicks"), F.sum("rows").alias("rows"))
    writer = totals.hint("rebalance", F.col("week_ord")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("week_ord").parquet(f"{target}/totals")


def daily_totals_stream(stream: DataFrame, calendar: DataFrame, target: str) -> None:
    """Maintain per-series daily totals of usable records under ``target``, however late the records are."""
    usable = usable_rows(stream, calendar)
    run_available(usable.writeStream.foreachBatch(lambda df, batch_id: merge_daily_totals(df, target, batch_id)), f"{target}/_checkpoint")


def current_daily_totals(spark: SparkSession, target: str) -> DataFrame:
    """The maintained table: one row for each series and day."""
    return _stored_totals(spark, f"{target}/totals").select(*SERIES, "date_ord", "week_ord", "clicks", "rows")


def week_deadlines(calendar: DataFrame, grace: dt.timedelta = DEFAULT_GRACE) -> DataFrame:
    """Per week: the admission deadline, the Monday after the week at 00:00 UTC plus ``grace``."""
    ends = calendar.groupBy("week_ord").agg(F.max("calendar_date").alias("last_day"))
    micros = (F.unix_date(F.date_add("last_day", 1)).cast("long") * 86_400 * 1_000_000) + int(grace.total_seconds() * 1_000_000)
    return ends.select("week_ord", micros.alias("deadline_micros"))


def weekly_totals_stream(stream: DataFrame, calendar: DataFrame, target: str, grace: dt.timedelta = DEFAULT_GRACE) -> None:
    """Weekly totals of records loaded by their week's deadline; later records go to ``target``/late."""
    deadlines = week_deadlines(calendar, grace)
    usable = usable_rows(stream, calendar, columns=("week_ord",)).join(deadlines, "week_ord")
    admitted = F.unix_micros("loaded_at") <= F.col("deadline_micros")

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("admitted", admitted)
        partial = rows.filter("admitted").groupBy(*SERIES, "week_ord").agg(
            F.sum("clicks").alias("clicks"), F.count(F.lit(1)).alias("rows")
        )
        write_batch(partial, f"{target}/admitted", batch_id)
        late = rows.filter(~F.col("admitted")).select("date_key", *SERIES, "clicks", "loaded_at", "week_ord")
        write_batch(late, f"{target}/late", batch_id)

    run_available(usable.writeStream.foreachBatch(handle), f"{target}/_checkpoint")


def current_weekly_totals(spark: SparkSession, target: str) -> DataFrame:
    """Admitted weekly totals: the per-batch partial sums added up."""
    parts = read_batches(spark, f"{target}/admitted", WEEKLY_SCHEMA)
    return parts.groupBy(*SERIES, "week_ord").agg(F.sum("clicks").alias("clicks"), F.sum("rows").alias("rows"))


def late_rows(spark: SparkSession, target: str) -> DataFrame:
    """The side table of usable records that arrived after their week's deadline."""
    return read_batches(
        spark, f"{target}/late", "date_key bigint, mfr_name string, part_number string, clicks bigint, loaded_at timestamp, week_ord int"
    ).drop("batch_id")


def streaming_daily_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the whole fact into maintained daily totals and return the table."""
    w = Warehouse(spark, folder)
    target = new_folder(spark, "stream-daily")
    daily_totals_stream(click_stream(spark, table_path(folder, "part_clicks")), w.calendar(), target)
    return current_daily_totals(spark, target)


def streaming_weekly_clicks_watermarked(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the whole fact into deadline-closed weekly totals and return them."""
    w = Warehouse(spark, folder)
    target = new_folder(spark, "stream-weekly")
    weekly_totals_stream(click_stream(spark, table_path(folder, "part_clicks")), w.calendar(), target)
    return current_weekly_totals(spark, target)
