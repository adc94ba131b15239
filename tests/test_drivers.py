"""Manufacturers that leave their band, and the parts behind it."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from helpers import assert_same
from partpulse.operators.ranking import with_rank
from partpulse.plans.drivers import manufacturer_move_drivers
from partpulse.reference_sql import reference_sql


def test_matches_sql(spark, odd):
    assert_same(manufacturer_move_drivers(spark, odd), odd, reference_sql("manufacturer_move_drivers"))


def test_part_changes_add_up(spark, sf0001):
    rows = manufacturer_move_drivers(spark, sf0001, 430, 441)
    sums = rows.groupBy("detector", "week_ord", "mfr_name").agg(
        F.first("manufacturer_change").alias("whole"), F.sum("part_change").alias("parts"), F.count("*").alias("n"), F.max("driver_rank").alias("last")
    )
    found = sums.collect()
    assert {r.detector for r in found} == {"underperforming", "trending"}
    assert all(abs(r.whole - r.parts) <= (r.n + 1) * 0.0001 and r["last"] == r.n for r in found)


def test_rank_of_a_group_that_spans_many_tasks(spark):
    numbers = random.Random(3).sample(range(10**6), 5000)
    rows = spark.createDataFrame([("hot" if n % 10 else f"g{n % 7}", n) for n in numbers], "g string, n int")
    got = {(r.g, r.n): r.rank for r in with_rank(rows, ["g"], [F.col("n").desc()], "rank").collect()}
    want, counts = {}, {}
    for n in sorted(numbers, reverse=True):
        g = "hot" if n % 10 else f"g{n % 7}"
        counts[g] = counts.get(g, 0) + 1
        want[g, n] = counts[g]
    assert got == want
