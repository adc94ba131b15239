"""Iterated clipping checked against an exact brute-force implementation."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from helpers import duckdb_frame
from partpulse.plans import robust
from partpulse.reference_sql import reference_sql

USABLE = "(" + reference_sql("usable_clicks") + ")"


def _clip_exact(xs):
    kept, rounds = list(xs), 0
    while True:
        n = len(kept)
        m = Fraction(sum(kept), n)
        var = sum((Fraction(x) - m) ** 2 for x in kept) / n
        nxt = [x for x in kept if (x - m) ** 2 <= 9 * var]
        if len(nxt) == len(kept):
            return kept, rounds
        kept, rounds = nxt, rounds + 1


def _round4(v: float | Fraction) -> Decimal:
    if isinstance(v, Fraction):
        return (Decimal(v.numerator) / Decimal(v.denominator)).quantize(Decimal("0.0001"), ROUND_HALF_UP)
    return Decimal(repr(v)).quantize(Decimal("0.0001"), ROUND_HALF_UP)


def _expected(weekly_rows):
    out = {}
    for key, xs in weekly_rows.items():
        kept, rounds = _clip_exact(xs)
        n = len(kept)
        m = Fraction(sum(kept), n)
        sd = float(sum((Fraction(x) - m) ** 2 for x in kept) / n) ** 0.5
        out[key] = (len(xs), n, rounds, _round4(m), _round4(sd))
    return out


def _got(df):
    return {
        (r["mfr_name"], r["part_number"]): (r["weeks_total"], r["weeks_kept"], r["rounds"], r["clipped_mean"], r["clipped_sd"])
        for r in df.collect()
    }


def test_small_series_with_a_burst_and_a_constant(spark):
    # Made-up weekly sums: one series with a single burst week, one constant, one with two tiers.
    weekly = {
        ("m", "burst"): [10] * 10 + [1000],
        ("m", "flat"): [5, 5, 5],
        ("m", "tiers"): [1] * 20 + [50, 52, 400],
        ("m", "one"): [7],
        ("m", "negative"): [-3, 4, 0, 2, -1, 900, -800],
    }
    rows = [(k[0], k[1], w, x) for k, xs in weekly.items() for w, x in enumerate(xs)]
    df = spark.createDataFrame(rows, "mfr_name string, part_number string, week_ord int, clicks bigint")
    got = _got(robust.clipped_baseline(df))
    assert got == _expected(weekly)
    assert got[("m", "burst")][:3] == (11, 10, 1)
    assert got[("m", "flat")][2] == 0


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_clipped_baseline_matches_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    w = robust.STANDARD_WEEK
    frame = duckdb_frame(
        folder,
        f"SELECT mfr_name, part_number, week_ord, SUM(clicks)::BIGINT AS s FROM {USABLE} u "
        f"WHERE mfr_name IS NOT NULL AND week_ord BETWEEN {w - 26} AND {w - 1} GROUP BY ALL HAVING SUM(clicks) IS NOT NULL",
    )
    weekly: dict = {}
    for r in frame.itertuples():
        weekly.setdefault((r.mfr_name, r.part_number), []).append(int(r.s))
    got = _got(robust.clipped_baseline_iterated(spark, folder))
    want = _expected(weekly)
    assert got == want
    assert any(v[2] > 0 for v in want.values()) or which == "odd"


def test_clipping_is_exact_in_every_batch(spark):
    # Made up for the test: bursts among small and among very large counts, and lists without any.
    lists = [[5] * 20 + [900], [4 * 10**9 + i % 2 for i in range(20)] + [9 * 10**9], [1, 2, 3], [], [7]]
    frame = spark.createDataFrame([(i, xs) for i, xs in enumerate(lists)], "i int, xs array<bigint>").coalesce(1)
    got = {r["i"]: (r["c"]["kept"], r["c"]["rounds"]) for r in frame.select("i", robust.clip(F.col("xs")).alias("c")).collect()}
    assert got == {0: (lists[0][:-1], 1), 1: (lists[1][:-1], 1), 2: (lists[2], 0), 3: ([], 0), 4: ([7], 0)}
