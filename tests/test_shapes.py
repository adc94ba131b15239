"""Series shapes: change points against a brute-force scan, profile classes on built series."""

from __future__ import annotations

import math

import pandas as pd
import pytest

from helpers import duckdb_frame
from partpulse.plans import shapes
from partpulse.reference_sql import reference_sql

USABLE = "(" + reference_sql("usable_clicks") + ")"


def _brute_changes(weekly: dict, h=shapes.CHANGE_HALF_WINDOW, threshold=shapes.CHANGE_THRESHOLD):
    out = {}
    for key, weeks in weekly.items():
        first, last = min(weeks), max(weeks)
        x = {w: float(weeks.get(w) or 0) for w in range(first, last + 1)}
        scores = {}
        for t in range(first + h, last - h + 2):
            b = [x[w] for w in range(t - h, t)]
            a = [x[w] for w in range(t, t + h)]
            lb, la = sum(b) / h, sum(a) / h
            var = (sum(v * v for v in b) / h - lb**2) + (sum(v * v for v in a) / h - la**2)
            scores[t] = (la - lb) / math.sqrt(max(var, shapes.VARIANCE_FLOOR) / h)
        found = []
        for t, s in scores.items():
            before = [abs(scores[u]) for u in range(t - h, t) if u in scores]
            after = [abs(scores[u]) for u in range(t + 1, t + h + 1) if u in scores]
            if abs(s) >= threshold and all(abs(s) > v for v in before) and all(abs(s) >= v for v in after):
                found.append(t)
        for i, t in enumerate(sorted(found)):
            out[(key, t)] = (i + 1, round(scores[t], 9))
    return out


def _weekly_frame(spark, series):
    rows = [("m", part, w, v) for part, weeks in series.items() for w, v in weeks.items()]
    return spark.createDataFrame(rows, "mfr_name string, part_number string, week_ord int, clicks bigint")


def test_change_points_on_built_series(spark):
    # Made-up weekly clicks: a step up, a flat line, and a drop to silence inside the span.
    series = {
        "step": {w: (2 if w < 120 else 30) for w in range(100, 140)},
        "flat": {w: 7 for w in range(100, 140)},
        "silence": {**{w: 25 for w in range(100, 115)}, **{139: 1}},
    }
    got = {
        (r["part_number"], r["change_week"]): (r["segment"], round(r["score"], 9))
        for r in shapes.change_points(shapes.filled_weekly(_weekly_frame(spark, series))).collect()
    }
    assert got == _brute_changes(series)
    assert ("step", 120) in got and not any(k[0] == "flat" for k in got)
    assert ("silence", 115) in got


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_change_points_match_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    frame = duckdb_frame(folder, f"SELECT mfr_name, part_number, week_ord, SUM(clicks)::BIGINT AS s FROM {USABLE} u GROUP BY ALL")
    weekly: dict = {}
    for r in frame.itertuples():
        name = r.mfr_name if isinstance(r.mfr_name, str) else None
        s = None if pd.isna(r.s) else int(r.s)
        weekly.setdefault((name, r.part_number), {})[int(r.week_ord)] = s
    want = _brute_changes(weekly)
    got = {
        ((r["mfr_name"], r["part_number"]), r["change_week"]): (r["segment"], round(r["score"], 9))
        for r in shapes.series_change_points(spark, folder).collect()
    }
    assert got == want and len(want) > 0


def test_profile_classes_of_built_series(spark):
    seed = 12345

    def noise():
        nonlocal seed
        seed = (seed * 1103515245 + 12345) % (2**31)
        return seed % 40

    # Made-up weekly profiles, one per class.
    series = {
        "steady": {w: 50 + (w % 3) for w in range(0, 60)},
        "bursty": {**{w: 1 for w in range(0, 60)}, 30: 500},
        "declining": {w: 200 - 3 * w for w in range(0, 60)},
        "growing": {w: 10 + 3 * w for w in range(0, 60)},
        "seasonal": {w: round(100 + 60 * math.sin(2 * math.pi * w / 52)) for w in range(0, 156)},
        "volatile": {w: noise() for w in range(0, 60)},
        "sparse": {w: 5 for w in range(0, 5)},
    }
    got = {r["part_number"]: r["profile"] for r in shapes.classify(shapes.profile_features(shapes.filled_weekly(_weekly_frame(spark, series)))).collect()}
    assert got == {k: k for k in series}


def test_series_are_shuffled_once(spark):
    # Made-up weekly clicks with gaps, one of them a year long.
    weekly = _weekly_frame(spark, {"gaps": {100: 5, 103: None, 160: 7}, "single": {120: -2}})
    filled = shapes.filled_weekly(weekly)
    assert shapes.profile_features(weekly).exceptAll(shapes.profile_features(filled)).isEmpty()
    assert filled.count() == 62 and filled.agg({"clicks": "sum"}).first()[0] == 10
    for df in (shapes.change_points(filled), shapes.profile_features(weekly)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 1 and "Join" not in plan
