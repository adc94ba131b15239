"""Write semantics of the result-table jobs on small hand-made warehouses."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import fixtures as fx
from partpulse.operators.as_loaded import detect_as_loaded
from partpulse.functions.numeric import checked_decimal
from partpulse.operators.detectors import UNDERPERFORMING_DAILY, run_detectors
from partpulse.operators.periods import DAY, CalendarError, as_of_day, resolve
from partpulse.plans.backfill import append_daily_backfill, daily_results
from partpulse.plans.jobs import daily_refresh, rerun_days, resumable_backfill
from partpulse.plans.tables import POOR_DAY_TABLE, TREND_DAY_TABLE, ResultTables
from partpulse.sources.tables import Warehouse

AS_OF = dt.date(1998, 6, 17)


def _warehouse(spark, tmp_path, rows, calendar=None):
    folder = tmp_path / "warehouse"
    fx.clicks(spark, rows).write.parquet(str(folder / "part_clicks.parquet"))
    (calendar if calendar is not None else fx.calendar(spark)).write.parquet(str(folder / "day_calendar.parquet"))
    return Warehouse(spark, str(folder))


@pytest.fixture
def small(spark, tmp_path):
    rows = fx.weeks("drop", "415..436=100, 437=40, 438=30, 439=20, 440=10") + fx.weeks("spike", "415..427=10, 428..439=12, 440=50")
    return _warehouse(spark, tmp_path, rows)


def test_refresh_replaces_and_is_repeatable(spark, small, tmp_path):
    tables = ResultTables(spark, str(tmp_path / "out"))
    daily_refresh(small, tables, AS_OF)
    first = sorted(tables.read(POOR_DAY_TABLE).collect()), sorted(tables.read(TREND_DAY_TABLE).collect())
    daily_refresh(small, tables, AS_OF)
    second = sorted(tables.read(POOR_DAY_TABLE).collect()), sorted(tables.read(TREND_DAY_TABLE).collect())
    assert first == second
    assert [r.part_number for r in first[0]] == ["drop"] and [r.part_number for r in first[1]] == ["spike"]
    assert str(tables.read(POOR_DAY_TABLE).schema["historic_mean_clicks_per_week"].dataType) == "DecimalType(8,4)"


def test_refresh_for_unknown_day_recreates_empty(spark, small, tmp_path):
    tables = ResultTables(spark, str(tmp_path / "out"))
    daily_refresh(small, tables, AS_OF)
    daily_refresh(small, tables, dt.date(2030, 1, 1))
    assert tables.read(POOR_DAY_TABLE).count() == 0 and tables.read(TREND_DAY_TABLE).count() == 0


def test_refresh_overflow_fails_and_leaves_table_empty(spark, tmp_path):
    w = _warehouse(spark, tmp_path, fx.weeks("big", "430=10000, 440=20001"))
    tables = ResultTables(spark, str(tmp_path / "out"))
    with pytest.raises(Exception, match="decimal"):
        daily_refresh(w, tables, AS_OF)
    assert tables.read(TREND_DAY_TABLE).count() == 0


def test_refresh_with_repeated_day_fails(spark, tmp_path):
    cal = fx.calendar(spark)
    doubled = cal.unionByName(cal.filter(F.col("calendar_date") == F.lit(AS_OF)))
    w = _warehouse(spark, tmp_path, fx.weeks("drop", "415..436=100, 440=10"), doubled)
    with pytest.raises(CalendarError):
        daily_refresh(w, ResultTables(spark, str(tmp_path / "out")), AS_OF)


def test_append_twice_doubles(spark, small, tmp_path):
    tables = ResultTables(spark, str(tmp_path / "out"))
    r = daily_results(small, 4900, 4930)
    append_daily_backfill(tables, r)
    once = tables.read(POOR_DAY_TABLE).count()
    append_daily_backfill(tables, r)
    assert tables.read(POOR_DAY_TABLE).count() == 2 * once > 0


def test_resume_replaces_half_written_days(spark, small, tmp_path):
    full = ResultTables(spark, str(tmp_path / "full"))
    assert resumable_backfill(small, full, "day", 4900, 4930, "first", chunk=8)
    want = sorted(full.read(POOR_DAY_TABLE).collect())

    tables = ResultTables(spark, str(tmp_path / "stopped"))
    assert not resumable_backfill(small, tables, "day", 4900, 4930, "first", chunk=8, max_chunks=1)
    # A stop while the next chunk was being written: some of its rows landed, unrecorded.
    partial = full.read(POOR_DAY_TABLE).filter(F.col("date_ord").between(4908, 4910))
    tables.append(POOR_DAY_TABLE, partial)
    assert resumable_backfill(small, tables, "day", 4900, 4930, "first", chunk=8)
    assert resumable_backfill(small, tables, "day", 4900, 4930, "first", chunk=8)
    assert sorted(tables.read(POOR_DAY_TABLE).collect()) == want


def test_new_run_replaces_days_that_became_empty(spark, small, tmp_path):
    tables = ResultTables(spark, str(tmp_path / "out"))
    assert resumable_backfill(small, tables, "day", 4900, 4930, "first")
    assert tables.read(POOR_DAY_TABLE).count() > 0
    restated = Warehouse(spark, small.folder)
    restated._frames["part_clicks"] = small.clicks().filter("part_number != 'drop'")
    assert resumable_backfill(restated, tables, "day", 4900, 4930, "second")
    assert tables.read(POOR_DAY_TABLE).count() == 0


def test_backfill_overflow_leaves_both_tables_unchanged(spark, tmp_path):
    # One series drops; another one jumps beyond what the trending table can hold.
    w = _warehouse(spark, tmp_path, fx.weeks("drop", "415..436=100, 437..440=10") + fx.weeks("big", "430=10000, 440=20001"))
    tables = ResultTables(spark, str(tmp_path / "out"))
    results = daily_results(w, 4915, 4915)
    assert results.underperforming.count() == 1
    with pytest.raises(Exception, match="decimal"):
        append_daily_backfill(tables, results)
    assert tables.read(POOR_DAY_TABLE).count() == 0 and tables.read(TREND_DAY_TABLE).count() == 0


def test_large_period_is_written_as_several_files(spark, tmp_path):
    tables = ResultTables(spark, str(tmp_path / "out"))
    rows = spark.range(20_000).selectExpr(
        "1998 year", "date '1998-06-17' calendar_date", "4915 date_ord", "sha2(cast(id as string), 256) mfr_name", "'p' part_number", "1.0 historic_mean_clicks",
        "1.0 historic_std_dev", "100 confidence", "5 clicks_this_week", "3.0 delta_more_than_one_stddev", "true confidence_met",
    )
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
    try:
        tables.append(TREND_DAY_TABLE, rows.repartition(8))
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert len(tables.read(TREND_DAY_TABLE).inputFiles()) > 2 and tables.read(TREND_DAY_TABLE).count() == 20_000


def test_as_loaded_equals_plain_near_the_end_of_the_calendar(spark):
    calendar = fx.calendar(spark).filter("date_ord <= 4929")
    early = dt.datetime(1995, 1, 1)
    rows = [(*r, early) for r in fx.weeks("drop", "415..436=100, 437=40, 438=30, 439=20, 440=10")]
    periods = resolve(as_of_day(calendar, AS_OF), DAY)
    clicks = fx.clicks(spark, rows)
    plain = run_detectors(clicks, calendar, [(periods, UNDERPERFORMING_DAILY)])[0]
    loaded = detect_as_loaded(clicks, calendar, periods, UNDERPERFORMING_DAILY)
    assert [r.confidence for r in loaded.collect()] == [r.confidence for r in plain.collect()] == [100]


def test_rerun_clears_days_that_became_empty(spark, small, tmp_path):
    tables = ResultTables(spark, str(tmp_path / "out"))
    r = daily_results(small, 4900, 4930)
    append_daily_backfill(tables, r)
    append_daily_backfill(tables, r)
    keep = daily_results(small, 4931, 4935)
    append_daily_backfill(tables, keep)
    outside = sorted(tables.read(POOR_DAY_TABLE).filter("date_ord > 4930").collect())
    # The rerun sees a fact where the drop never happened, so those days are now empty.
    flat = Warehouse(spark, small.folder)
    flat_clicks = flat.clicks().filter(F.col("part_number") != "drop")
    flat._frames["part_clicks"] = flat_clicks
    rerun_days(flat, tables, 4900, 4930)
    inside = tables.read(POOR_DAY_TABLE).filter("date_ord between 4900 and 4930")
    assert inside.count() == 0
    assert sorted(tables.read(POOR_DAY_TABLE).filter("date_ord > 4930").collect()) == outside


def test_replaced_periods_hold_nothing_else_for_any_reader(spark, small, tmp_path):
    tables = ResultTables(spark, str(tmp_path / "out"))
    rerun_days(small, tables, 4913, 4916)
    before = tables.read(POOR_DAY_TABLE)
    kept = before.where("date_ord != 4915").collect()
    assert {r.date_ord for r in before.collect()} == {4913, 4914, 4915, 4916}
    tables.replace_periods(POOR_DAY_TABLE, before.where("date_ord = 4916"), [4915, 4916, 4917])
    assert sorted(tables.read(POOR_DAY_TABLE).collect()) == sorted(kept)
    assert spark.read.parquet(tables.path(POOR_DAY_TABLE)).count() == len(kept)


def test_decimals_are_narrowed_without_wide_arithmetic(spark):
    checked = checked_decimal("v", 8, 4, "v").alias("v")
    values = lambda *texts: spark.createDataFrame([(Decimal(t) if t else None,) for t in texts], "v decimal(18,5)")
    fits = values("9999.99994", "-9999.99994", "0.00005", None).select(checked)
    assert [r.v for r in fits.collect()] == [Decimal("9999.9999"), Decimal("-9999.9999"), Decimal("0.0001"), None]
    assert "decimal(38" not in fits._jdf.queryExecution().analyzed().toString()
    for text in ("9999.99995", "-10000"):
        with pytest.raises(Exception, match="does not fit in decimal"):
            values(text).select(checked).collect()
