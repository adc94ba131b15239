"""Probabilities that flags hold: better than one rate for all, and blind to the future."""

from __future__ import annotations

from pyspark.sql import functions as F

import fixtures as fx
from partpulse.plans.backfill import daily_flags, daily_results
from partpulse.plans.backtest import detector_backtest
from partpulse.plans.holding import flag_hold_probability, hold_probabilities
from partpulse.sources.tables import Warehouse

SCHEMA = "detector string, date_ord int, mfr_name string, part_number string, coverage int, limit int, held boolean"


def test_scores_beat_the_rate_of_earlier_flags(spark, sf001):
    rows = flag_hold_probability(spark, sf001).collect()
    flags = daily_flags(daily_results(Warehouse(spark, sf001), 4915, 4990)).collect()
    assert sorted(tuple(r[:4]) for r in rows) == sorted((r.detector, r.date_ord, r.mfr_name, r.part_number) for r in flags)

    def counts(first, last):
        by = detector_backtest(spark, sf001, first, last).where("sigmas = 1").groupBy("detector")
        return {r.detector: (r.held, r.flagged) for r in by.agg(F.sum("flagged_held").alias("held"), F.sum("flagged").alias("flagged")).collect()}

    held = {d: (sum(r.held for r in rows if r.detector == d), sum(r.detector == d for r in rows)) for d in ("underperforming", "trending")}
    assert held == counts(4915, 4990)
    rate = {d: h / n for d, (h, n) in counts(4744, 4887).items()}
    assert len(rows) > 1000 and all(0 <= r.hold_probability <= 1 for r in rows)
    assert sum((r.hold_probability - r.held) ** 2 for r in rows) < 0.95 * sum((rate[r.detector] - r.held) ** 2 for r in rows)


def test_later_clicks_change_no_score(spark, sf0001, tmp_path):
    day = 4950
    key = next(r[0] for r in fx.calendar_rows() if r[2] == day)
    clicks = spark.read.parquet(f"{sf0001}/part_clicks.parquet")
    clicks.withColumn("clicks", F.when(F.col("date_key") >= key, F.col("clicks") * 50 + 7).otherwise(F.col("clicks"))).write.parquet(f"{tmp_path}/part_clicks.parquet")
    spark.read.parquet(f"{sf0001}/day_calendar.parquet").write.parquet(f"{tmp_path}/day_calendar.parquet")
    scores = lambda folder: {tuple(r[:4]): r.hold_probability for r in flag_hold_probability(spark, folder).where(f"date_ord <= {day}").collect()}
    assert scores(sf0001) == scores(str(tmp_path)) != {}


def test_groups_fall_back_to_wider_ones(spark):
    earlier = [("trending", 4800, "m", f"p{i}", 3, 2, i < 30) for i in range(100)] + [("trending", 4801, "m", f"p{i}", 5, 2, True) for i in range(100)]
    unsettled = [("trending", 4888, "m", "p", 3, 2, True)] * 50
    new = [("trending", 4915, "m", "a", 3, 2, True), ("trending", 4915, "m", "b", 3, 7, True), ("trending", 4915, "m", "c", 0, 0, False), ("underperforming", 4915, "m", "d", 3, 2, True)]
    got = {r.part_number: round(r.hold_probability, 6) for r in hold_probabilities(spark.createDataFrame(earlier + unsettled + new, SCHEMA), 4915).collect()}
    wide = (30 + 100 * 0.65) / 200
    assert got == {"a": round((30 + 100 * wide) / 200, 6), "b": wide, "c": 0.65, "d": 0.5}
    assert hold_probabilities(spark.createDataFrame([], SCHEMA), 4915).count() == 0
