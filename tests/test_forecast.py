"""Forecasts: held-out accuracy against the trailing mean, and the per-series choice on built series."""

from __future__ import annotations

from collections import defaultdict

import pytest

from helpers import duckdb_frame
from partpulse.plans import forecast, profiles
from partpulse.reference_sql import reference_sql

USABLE = "(" + reference_sql("usable_clicks") + ")"
W = forecast.STANDARD_WEEK


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_forecast_beats_trailing_mean_on_held_out_weeks(spark, request, which):
    folder = request.getfixturevalue(which)
    fc = forecast.weekly_click_forecast(spark, folder).toPandas()
    assert (fc["forecast"] >= 0).all()
    evaluation = duckdb_frame(
        folder,
        f"""
        WITH wk AS (SELECT mfr_name, part_number, week_ord, SUM(clicks) AS s FROM {USABLE} u GROUP BY ALL),
        base AS (SELECT mfr_name, part_number, AVG(s) AS m FROM wk
                 WHERE mfr_name IS NOT NULL AND week_ord BETWEEN {W - 26} AND {W - 1} GROUP BY ALL
                 HAVING floor(COUNT(*) * 100 / 26) >= 50)
        SELECT b.mfr_name, b.part_number, g.week_ord, COALESCE(wk.s, 0) AS actual, COALESCE(b.m, 0) AS mean_forecast
        FROM base b CROSS JOIN range({W}, {W + 4}) g(week_ord)
        LEFT JOIN wk ON wk.mfr_name = b.mfr_name AND wk.part_number = b.part_number AND wk.week_ord = g.week_ord
        """,
    )
    merged = evaluation.merge(fc, on=["mfr_name", "part_number", "week_ord"], how="left")
    assert len(fc) == len(evaluation) and merged["forecast"].notna().all()
    mae = (merged["actual"] - merged["forecast"]).abs().mean()
    baseline = (merged["actual"] - merged["mean_forecast"]).abs().mean()
    assert mae <= baseline


def _weekly(spark, series):
    rows = [("m", part, week, clicks) for part, weeks in series.items() for week, clicks in weeks.items()]
    return spark.createDataFrame(rows, "mfr_name string, part_number string, week_ord int, clicks bigint")


def test_choice_follows_backtest_on_built_series(spark):
    # Made-up weekly histories over the 30 training weeks before W.
    first = W - forecast.LOOKBACK
    series = {
        # 2 clicks a week with one burst of 200: the burst lifts the mean, not the median
        "bursty": {**{w: 2 for w in range(first, W)}, W - 20: 200},
        # steady at 20 with a NULL week: every candidate is 20, the tie goes to the mean
        "steady": {**{w: 20 for w in range(first, W)}, W - 10: None},
        # a level shift to 100 eight weeks before W: the recent candidates follow it
        "shifted": {w: (5 if w < W - 8 else 100) for w in range(first, W)},
        # too few baseline weeks: not forecast at all
        "sparse": {w: 3 for w in range(W - 5, W)},
    }
    model = {r["part_number"]: r for r in forecast.choose(forecast.series_histories(_weekly(spark, series), W), W).collect()}
    assert set(model) == {"bursty", "steady", "shifted"}
    assert model["steady"]["method"] == "mean" and model["steady"]["level"] == 20.0
    assert model["bursty"]["method"] == "median26" and model["bursty"]["level"] == 2.0
    assert model["shifted"]["method"] in ("median8", "recent4") and model["shifted"]["level"] == 100.0


def test_residual_flags_mark_a_jump_and_spare_steady_parts(spark):
    first = W - 1 - forecast.LOOKBACK
    series = {
        "jump": {**{w: 10 for w in range(first, W - 1)}, W - 1: 90},
        "steady": {w: 10 for w in range(first, W)},
        "drop": {**{w: 50 + (w % 3) for w in range(first, W - 1)}, W - 1: 0},
    }
    scored = {r["part_number"]: r for r in forecast.residuals(_weekly(spark, series), W - 1).collect()}
    assert scored["jump"]["forecast"] == 10.0 and scored["jump"]["residual"] == 80.0
    assert scored["steady"]["residual"] == 0.0
    flagged = {r["part_number"]: r["direction"] for r in forecast.flag_residuals(forecast.residuals(_weekly(spark, series), W - 1)).collect()}
    assert flagged == {"jump": "above", "drop": "below"}


def test_evaluation_per_manufacturer(spark, sf0001):
    week = 441
    clicks = {(r.mfr_name, r.part_number, r.week_ord): r.clicks or 0 for r in profiles.weekly_clicks(spark, sf0001).collect()}
    means = {(r.mfr_name, r.part_number): float(r.mean_a or 0) for r in profiles.baseline_stats(spark, sf0001, week).collect()}
    errors = defaultdict(list)
    for r in forecast.weekly_click_forecast(spark, sf0001, week).collect():
        actual = clicks.get((r.mfr_name, r.part_number, r.week_ord), 0)
        errors[r.mfr_name].append((actual, abs(actual - means[r.mfr_name, r.part_number]), abs(actual - r.forecast)))
    got = forecast.weekly_click_forecast_eval(spark, sf0001, week).collect()
    assert {r.mfr_name for r in got} == set(errors)
    for r in got:
        own = errors[r.mfr_name]
        assert (r.series, r.actual_clicks) == (len(own) // 4, sum(e[0] for e in own))
        assert r.trailing_mean_mae == pytest.approx(sum(e[1] for e in own) / len(own))
        assert r.forecast_mae == pytest.approx(sum(e[2] for e in own) / len(own))
    assert sum(r.series * r.forecast_mae for r in got) <= sum(r.series * r.trailing_mean_mae for r in got)
