"""Streaming jobs: batching and restarts must not change the results."""

from __future__ import annotations

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from helpers import spark_rows
from partpulse.operators.as_loaded import detect_as_loaded
from partpulse.operators.detectors import TRENDING_DAILY
from partpulse.operators.periods import DAY, resolve
from partpulse.operators.rollups import daily_clicks, usable_rows
from partpulse.sources.tables import Warehouse
from partpulse.streaming import clicks as sc
from partpulse.streaming import detectors as sd


def _split_by_load(spark, odd, folder, parts=3):
    """Write the fact as ``parts`` files in load order, like a loader landing files over time."""
    fact = Warehouse(spark, odd).clicks()
    ordered = fact.withColumn("k", F.ntile(parts).over(Window.orderBy("loaded_at")))
    paths = []
    for i in range(1, parts + 1):
        path = f"{folder}/part-{i:03d}.parquet"
        ordered.filter(F.col("k") == i).drop("k").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _stage(spark, src_paths, dest, upto):
    """Copy the first ``upto`` load files into the folder the stream watches, each only once.

    A loader lands every file once; copying a landed file again would give it
    new file names, which the stream rightly reads as new records.
    """
    for p in src_paths[:upto]:
        landed = f"{dest}/{p.rsplit('/', 1)[1]}"
        if not os.path.exists(landed):
            spark.read.parquet(p).coalesce(1).write.parquet(landed)


def test_daily_totals_survive_batching_and_restart(spark, odd, tmp_path):
    files = _split_by_load(spark, odd, str(tmp_path / "src"))
    watched, target = str(tmp_path / "in"), str(tmp_path / "out")
    calendar = Warehouse(spark, odd).calendar()
    _stage(spark, files, watched, 1)
    sc.daily_totals_stream(sc.click_stream(spark, watched + "/*", max_files_per_trigger=1), calendar, target)
    _stage(spark, files, watched, 3)
    sc.daily_totals_stream(sc.click_stream(spark, watched + "/*", max_files_per_trigger=1), calendar, target)
    want = spark_rows(daily_clicks(Warehouse(spark, odd).clicks(), calendar))
    assert spark_rows(sc.current_daily_totals(spark, target)) == want


def test_replayed_batch_counts_once(spark, odd, tmp_path):
    w, target = Warehouse(spark, odd), str(tmp_path / "totals")
    usable = usable_rows(w.clicks(), w.calendar())
    early, late = usable.where("date_key % 2 = 0"), usable.where("date_key % 2 = 1")
    for batch_id, rows in enumerate([early, late, late.limit(0)]):
        sc.merge_daily_totals(rows, target, batch_id)
        sc.merge_daily_totals(rows, target, batch_id)
    want = daily_clicks(w.clicks(), w.calendar())
    assert spark_rows(spark.read.parquet(f"{target}/totals"), want.columns) == spark_rows(want)


def test_weekly_totals_split_admitted_and_late(spark, odd, tmp_path):
    files = _split_by_load(spark, odd, str(tmp_path / "src"))
    watched, target = str(tmp_path / "in"), str(tmp_path / "out")
    w = Warehouse(spark, odd)
    _stage(spark, files, watched, 3)
    sc.weekly_totals_stream(sc.click_stream(spark, watched + "/*", max_files_per_trigger=1), w.calendar(), target)
    one = str(tmp_path / "one")
    sc.weekly_totals_stream(sc.click_stream(spark, watched + "/*"), w.calendar(), one)
    assert spark_rows(sc.current_weekly_totals(spark, target)) == spark_rows(sc.current_weekly_totals(spark, one))
    admitted = sc.current_weekly_totals(spark, target).agg(F.sum("rows")).first()[0]
    late = sc.late_rows(spark, target).count()
    usable = daily_clicks(w.clicks(), w.calendar()).agg(F.sum("rows")).first()[0]
    assert admitted + late == usable and late > 0


def test_streamed_trending_equals_as_loaded(spark, odd, tmp_path):
    files = _split_by_load(spark, odd, str(tmp_path / "src"))
    watched, target = str(tmp_path / "in"), str(tmp_path / "out")
    w = Warehouse(spark, odd)
    calendar = w.calendar()
    _stage(spark, files, watched, 2)
    sd.emit_daily_stream(sc.click_stream(spark, watched + "/*", max_files_per_trigger=1), calendar, TRENDING_DAILY, target)
    _stage(spark, files, watched, 3)
    sd.emit_daily_stream(sc.click_stream(spark, watched + "/*", max_files_per_trigger=1), calendar, TRENDING_DAILY, target)
    got = sd.emissions(spark, target, TRENDING_DAILY)
    assert got.groupBy("date_ord", "mfr_name", "part_number").count().filter("count > 1").count() == 0
    span = w.clicks().agg(F.min("loaded_at"), F.max("loaded_at")).first()
    cutoff = F.timestamp_micros((F.unix_date("calendar_date").cast("long") * 86400 + 6 * 3600) * 1_000_000)
    days = calendar.filter(cutoff.between(F.lit(span[0]), F.lit(span[1])))
    want = detect_as_loaded(w.clicks(), calendar, resolve(days.select("date_ord", "calendar_date", "year", "week_ord", "week_desc"), DAY), TRENDING_DAILY)
    assert spark_rows(got) == spark_rows(want)
