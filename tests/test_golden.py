"""Hand-worked cases for window edges, ties, thresholds, NULLs and dirty keys."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

import fixtures as fx
from partpulse.operators.detectors import (
    TRENDING_DAILY,
    TRENDING_WEEKLY,
    UNDERPERFORMING_DAILY,
    UNDERPERFORMING_WEEKLY,
    run_detector,
)
from partpulse.operators.periods import DAY, WEEK, CalendarError, as_of_day, as_of_week, resolve

AS_OF = dt.date(1998, 6, 17)

CASES = {
    "drop": "415..436=100, 437=40, 438=30, 439=20, 440=10",
    "rebound": "415..436=100, 437=10, 438=20, 439=30, 440=40",
    "spike": "415..427=10, 428..439=12, 440=50",
    "flat": "415..440=10",
    "silent": "415..436=100",
    "zero": "415..436=100, 440=0",
    "new": "440=500",
    "single": "430=5, 440=6",
    "tie_up": "430=10, 431=20, 440=20",
    "tie_down": "430=20, 440=10",
    "p12": "425..435=100, 440=10",
    "p13": "424..435=100, 440=10",
    "t12": "428..439=10, 440=20",
    "t13": "427..439=10, 440=20",
    "edges": "414=9000, 415=10, 439=10, 440=11, 441=9000",
    "split": "430=4, 430=6, 440=7, 440=8",
    "nulls": "415..436=100, 437=NULL, 438=20, 440=10",
    "grain": "415..439=10, 1998-06-08=70, 1998-06-16=30, 1998-06-17=999",
    "bucket": "415..436=100, 1998-05-19=50, 1998-05-20=8, 1998-05-26=4, 1998-06-16=2",
}

U = {
    "drop": ("88.4615", "27.4131", 100, "25.0000", 30, True),
    "rebound": ("88.4615", "27.4131", 100, "25.0000", -30, True),
    "zero": ("95.6522", "20.3931", 88, "0.0000", 0, True),
    "p12": ("92.5000", "24.8747", 46, "10.0000", 0, False),
    "p13": ("93.0769", "23.9822", 50, "10.0000", 0, True),
    "nulls": ("92.9167", "23.5371", 96, "15.0000", 10, True),
}
U_DAILY = {**U, "bucket": ("94.2500", "20.6019", 92, "7.0000", 10, True)}
U_WEEKLY = {**U, "bucket": ("94.2500", "20.6019", 92, "31.0000", 54, True)}
T = {
    "spike": ("10.9600", "0.9992", 100, 50, "38.0408", True),
    "single": ("5.0000", "0.0000", 4, 6, "1.0000", False),
    "t12": ("10.0000", "0.0000", 48, 20, "10.0000", False),
    "t13": ("10.0000", "0.0000", 52, 20, "10.0000", True),
    "edges": ("10.0000", "0.0000", 8, 11, "1.0000", False),
    "split": ("10.0000", "0.0000", 4, 15, "5.0000", False),
    "big": ("10000.0000", "0.0000", 4, 20001, "10001.0000", False),
}
T_DAILY = {**T, "grain": ("10.0000", "0.0000", 100, 30, "20.0000", True)}
T_WEEKLY = {**T, "grain": ("10.0000", "0.0000", 100, 70, "60.0000", True)}


@pytest.fixture(scope="module")
def golden(spark):
    rows = []
    for name, spec in CASES.items():
        rows += fx.weeks(name, spec)
    rows += fx.weeks("big", "430=10000, 440=20001")
    return fx.clicks(spark, rows), fx.calendar(spark)


def _run(golden, spec):
    clicks, cal = golden
    if spec.grain == DAY:
        periods = resolve(as_of_day(cal, AS_OF), DAY)
    else:
        periods = resolve(as_of_week(cal, 441), WEEK)
    return run_detector(clicks, cal, periods, spec)


def _body(df, cols):
    out = {}
    for r in df.collect():
        vals = []
        for c in cols:
            v = r[c]
            vals.append(str(v) if isinstance(v, Decimal) else v)
        out[r["part_number"]] = tuple(vals)
    return out


POOR = ["historic_mean_clicks_per_week", "historic_stdev_per_week", "confidence", "recent_mean_clicks_per_week", "recent_drop_in_clicks", "confidence_met"]
TREND = ["historic_mean_clicks", "historic_std_dev", "confidence", "clicks_this_week", "delta_more_than_one_stddev", "confidence_met"]


@pytest.mark.parametrize(
    "spec,cols,expected",
    [
        (UNDERPERFORMING_DAILY, POOR, U_DAILY),
        (UNDERPERFORMING_WEEKLY, POOR, U_WEEKLY),
        (TRENDING_DAILY, TREND, T_DAILY),
        (TRENDING_WEEKLY, TREND, T_WEEKLY),
    ],
    ids=lambda v: getattr(v, "name", None),
)
def test_golden_cases(golden, spec, cols, expected):
    got = _body(_run(golden, spec), cols)
    assert got == expected


def test_daily_labels(golden):
    df = _run(golden, UNDERPERFORMING_DAILY)
    assert {(r.year, r.calendar_date, r.date_ord) for r in df.collect()} == {(1998, AS_OF, 4915)}


def test_weekly_labels(golden):
    df = _run(golden, TRENDING_WEEKLY)
    assert {(r.year, r.week_desc, r.week_ord) for r in df.collect()} == {(1998, "Week of 1998-06-15", 441)}


@pytest.mark.parametrize(
    "mfr,part,flags",
    [
        ("acme", None, set()),
        ("acme", "", set()),
        ("acme", " ", {"ud", "uw", "td", "tw"}),
        ("x/../y", "k", {"uw"}),
        ("ab/c", "k", {"ud", "uw", "td", "tw"}),
        ("a..b", "k", {"ud", "uw", "td", "tw"}),
        ("", "k", {"ud", "uw", "td", "tw"}),
        (None, "k", set()),
    ],
)
def test_dirty_keys(spark, mfr, part, flags):
    # The drop and the spike live in two series that share the dirty value.
    if part == "k":
        rows = fx.weeks("k1", CASES["drop"], mfr=mfr) + fx.weeks("k2", CASES["spike"], mfr=mfr)
    else:
        rows = fx.weeks(part, CASES["drop"], mfr="acme") + fx.weeks(part, CASES["spike"], mfr="acme2")
    golden = (fx.clicks(spark, rows), fx.calendar(spark))
    got = set()
    for tag, spec in (("ud", UNDERPERFORMING_DAILY), ("uw", UNDERPERFORMING_WEEKLY), ("td", TRENDING_DAILY), ("tw", TRENDING_WEEKLY)):
        if _run(golden, spec).count():
            got.add(tag)
    assert got == flags


def test_unknown_date_key_is_ignored(spark):
    rows = fx.weeks("drop", CASES["drop"]) + [(19980230, "acme", "drop", 100000)]
    golden = (fx.clicks(spark, rows), fx.calendar(spark))
    assert _body(_run(golden, UNDERPERFORMING_DAILY), POOR)["drop"] == U["drop"]


def test_as_of_missing_gives_empty_result(spark, golden):
    clicks, cal = golden
    periods = resolve(as_of_day(cal, dt.date(2030, 1, 1)), DAY)
    df = run_detector(clicks, cal, periods, UNDERPERFORMING_DAILY)
    assert df.count() == 0
    assert tuple(df.columns) == UNDERPERFORMING_DAILY.columns


def test_as_of_twice_fails(spark, golden):
    clicks, cal = golden
    doubled = cal.unionByName(cal.filter("calendar_date = date'1998-06-17'"))
    with pytest.raises(CalendarError):
        resolve(as_of_day(doubled, AS_OF), DAY)
