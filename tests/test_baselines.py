"""Baseline moments as running sums, against sums over each window."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from partpulse.operators.detectors import TRENDING_WEEKLY, UNDERPERFORMING_WEEKLY, baseline_moments
from partpulse.operators.periods import WEEK, resolve


def periods(spark, weeks):
    rows = [(w, 7 * w, 2000) for w in weeks]
    return resolve(spark.createDataFrame(rows, "week_ord int, date_ord int, year int"), WEEK)


def test_moments_equal_the_sums_of_each_window(spark):
    rng = random.Random(4)
    weekly = {}
    for part in range(12):
        for week in rng.sample(range(380, 470), rng.choice([1, 2, 10, 60])):
            weekly[f"m{part % 3}", f"p{part}", week] = rng.choice([None, 0, 7, -3, rng.randrange(10**10)])
    frame = spark.createDataFrame([(*k, v, 1) for k, v in weekly.items()], "mfr_name string, part_number string, week_ord int, clicks long, rows long")
    for spec in (UNDERPERFORMING_WEEKLY, TRENDING_WEEKLY):
        for weeks in (range(400, 436), [380, 402, 470, 497], [441], []):
            want = {}
            for as_of in weeks:
                for (mfr, part, week), clicks in weekly.items():
                    if as_of - 26 <= week <= as_of - spec.baseline_last:
                        want.setdefault((as_of, mfr, part), []).append(clicks)
            filled = {k: [c for c in v if c is not None] for k, v in want.items()}
            want = {k: (len(v), len(filled[k]), sum(filled[k]), sum(c * c for c in filled[k])) for k, v in want.items()}
            got = baseline_moments(frame, periods(spark, weeks), spec).withColumns({c: F.coalesce(c, F.lit(0)) for c in ("b_total", "b_squares")})
            assert {(r.week_ord, r.mfr_name, r.part_number): (r.b_weeks, r.b_n, int(r.b_total), int(r.b_squares)) for r in got.collect()} == want
