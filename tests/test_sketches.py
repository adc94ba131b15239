"""Bounded-error profiles checked against exact answers computed by brute force."""

from __future__ import annotations

import math

import pytest

from helpers import duckdb_frame
from partpulse.plans import sketches
from partpulse.reference_sql import reference_sql

USABLE = "(" + reference_sql("usable_clicks") + ")"


def _by_key(df, key):
    return {tuple(r[k] for k in key): r for r in df.collect()}


def _rank_ok(values, q, got):
    """True when ``got`` sits at a sorted position within q*n +- 0.01*n."""
    n = len(values)
    lo, hi = math.floor(q * n - 0.01 * n), math.ceil(q * n + 0.01 * n)
    return any(v == got for v in values[max(lo, 1) - 1 : min(hi, n)])


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_distinct_parts_within_five_percent(spark, request, which):
    folder = request.getfixturevalue(which)
    exact = duckdb_frame(
        folder,
        f"SELECT mfr_name, COUNT(DISTINCT part_number) AS n, COUNT(*) AS rows FROM {USABLE} u "
        "WHERE mfr_name IS NOT NULL GROUP BY mfr_name",
    )
    got = _by_key(sketches.approx_series_per_manufacturer(spark, folder), ["mfr_name"])
    assert len(got) == len(exact)
    for _, r in exact.iterrows():
        g = got[(r["mfr_name"],)]
        assert g["rows"] == r["rows"]
        assert abs(g["est_parts"] - r["n"]) <= 0.05 * r["n"]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_weekly_click_quantiles_within_rank_error(spark, request, which):
    folder = request.getfixturevalue(which)
    weekly = duckdb_frame(
        folder,
        f"SELECT mfr_name, SUM(clicks)::BIGINT AS c FROM {USABLE} u GROUP BY mfr_name, part_number, week_ord "
        "HAVING mfr_name IS NOT NULL AND SUM(clicks) IS NOT NULL",
    )
    groups = {m: sorted(g["c"].tolist()) for m, g in weekly.groupby("mfr_name")}
    got = _by_key(sketches.approx_weekly_click_quantiles(spark, folder), ["mfr_name"])
    assert set(k[0] for k in got) == set(groups)
    for m, values in groups.items():
        g = got[(m,)]
        assert g["weeks"] == len(values)
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            assert _rank_ok(values, q, g[col]), (m, col)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_heavy_parts_cover_every_heavy_series(spark, request, which):
    folder = request.getfixturevalue(which)
    sums = duckdb_frame(
        folder,
        f"SELECT mfr_name, part_number, SUM(clicks)::DOUBLE AS s FROM {USABLE} u GROUP BY ALL HAVING SUM(clicks) IS NOT NULL",
    )
    total = sums["s"].sum()
    exact = {(r["mfr_name"] if isinstance(r["mfr_name"], str) else None, r["part_number"]): r["s"] for _, r in sums.iterrows()}
    got = {(r["mfr_name"], r["part_number"]): r["est_clicks"] for r in sketches.approx_heavy_parts(spark, folder).collect()}
    must = {k for k, s in exact.items() if s >= 0.001 * total}
    assert must <= set(got)
    for k, est in got.items():
        assert exact[k] >= 0.0009 * total
        assert abs(est - exact[k]) <= 0.01 * abs(exact[k])


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_load_lag_quantiles_within_rank_error(spark, request, which):
    folder = request.getfixturevalue(which)
    lags = duckdb_frame(
        folder,
        "SELECT strftime(c.calendar_date, '%Y-%m') AS month, "
        "(CAST(f.loaded_at AT TIME ZONE 'UTC' AS DATE) - c.calendar_date)::INT AS lag "
        "FROM part_clicks f JOIN day_calendar c ON f.date_key = c.date_key",
    )
    groups = {m: sorted(g["lag"].tolist()) for m, g in lags.groupby("month")}
    got = _by_key(sketches.approx_load_lag_quantiles(spark, folder), ["month"])
    assert set(k[0] for k in got) == set(groups)
    for m, values in groups.items():
        g = got[(m,)]
        assert g["rows"] == len(values)
        assert _rank_ok(values, 0.5, g["lag_p50"]) and _rank_ok(values, 0.99, g["lag_p99"]), m
