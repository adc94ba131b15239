"""Runs that see only what was loaded by then: nights, first results, and flags by load delay."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest

import fixtures as fx
from plain import DAYS, daily_flags
from partpulse.plans import as_loaded, delays, nightly
from partpulse.plans.backfill import daily_weekly_agreement
from partpulse.plans.jobs import schema_overflow_check
from partpulse.plans.tables import POOR_DAY_TABLE, TREND_DAY_TABLE, ResultTables
from partpulse.sources.tables import Warehouse
from partpulse.streaming.clicks import click_stream, current_weekly_totals, late_rows, weekly_totals_stream
from partpulse.streaming.detectors import streaming_underperforming_daily

FIRST, LAST = 4910, 4921
DATES = {row[2]: row[1] for row in fx.calendar_rows()}


def six(day: int) -> dt.datetime:
    return dt.datetime.combine(DATES[day], dt.time(6))


def made_rows() -> list[tuple]:
    rng = random.Random(12)
    rows = []
    for part in range(14):
        for day in rng.sample(range(FIRST - 190, LAST + 3), 75):
            wait = rng.choice([1, 1, 2, 2, 3, 9, 30])
            loaded = six(day) + dt.timedelta(days=wait, microseconds=rng.choice([-1, 0, 1, 10**9]))
            rows.append((fx.key(DATES[day]), f"m{part % 2}", f"p{part}", rng.choice([None, 0, -2, *range(1, 40)]), loaded))
    rows += [(r[0], "m/../y", *r[2:]) for r in rows]
    early = six(FIRST - 50)
    rows += [(None, "m0", "p0", 1, early), (20031301, "m0", "p0", 2, six(FIRST + 2)), (19980601, None, "p1", 3, early), (19980601, "m1", "", 4, six(FIRST + 3))]
    rows += [(19980601, "m/../x", "p1", 5, early), (19980610, "m1", "p3", 6, dt.datetime(2004, 1, 1)), rows[0], rows[0]]
    return rows


@pytest.fixture(scope="module")
def rows():
    return made_rows()


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("late"))
    fx.clicks(spark, rows).write.parquet(f"{folder}/part_clicks.parquet")
    fx.calendar(spark).write.parquet(f"{folder}/day_calendar.parquet")
    return folder


def seen(rows, day, delay=0):
    return [r for r in rows if r[4] < six(day) + dt.timedelta(days=delay)]


def names(detector):
    return ("historic_mean_clicks_per_week", "historic_stdev_per_week", "recent_mean_clicks_per_week") if detector == "underperforming" else ("historic_mean_clicks", "historic_std_dev", "clicks_this_week")


@pytest.mark.parametrize("detector", ["underperforming", "trending"])
def test_first_results(spark, rows, folder, detector):
    run = getattr(as_loaded, f"{detector}_daily_as_loaded")
    mean, sd, recent = names(detector)
    got = {(r.date_ord, r.mfr_name, r.part_number): (r[mean], r[sd], r.confidence, r[recent], r["recent_drop_in_clicks"] if detector == "underperforming" else 0) for r in run(spark, folder, FIRST, LAST).collect()}
    assert got == {(day, *series): values for day in range(FIRST, LAST + 1) for series, values in daily_flags(seen(rows, day), day, detector).items()}
    assert got


def test_restatements(spark, rows, folder):
    want = set()
    for detector in ("underperforming", "trending"):
        for day in range(FIRST, LAST + 1):
            first, final = daily_flags(seen(rows, day), day, detector), daily_flags(rows, day, detector)
            for series in first.keys() | final.keys():
                change = "added" if series not in first else "removed" if series not in final else "changed" if first[series] != final[series] else None
                if change:
                    want.add((detector, day, *series, change))
    got = {tuple(r) for r in as_loaded.restatement_changes(spark, folder, FIRST, LAST).collect()}
    assert got == want and {r[4] for r in got} == {"added", "removed", "changed"}


def test_flags_by_delay(spark, rows, folder):
    want = {}
    for detector in ("underperforming", "trending"):
        changes, still_open = {}, Counter()
        for day in range(FIRST, LAST + 1):
            week, final = DAYS[fx.key(DATES[day])][1], set(daily_flags(rows, day, detector))
            before, longest = set(daily_flags(seen(rows, day), day, detector)), 60
            for delay in [*range(1, longest), 3000]:
                now = set(daily_flags(seen(rows, day, delay), day, detector))
                if delay == 3000 and now != before:
                    delay = next(k for k in range(2000, 3000) if set(daily_flags(seen(rows, day, k), day, detector)) == now)
                if now != before:
                    counts = changes.setdefault((week, delay), [0, 0])
                    counts[0] += len(now - before)
                    counts[1] += len(before - now)
                still_open[week, delay] += len(now ^ final)
                before = now
        want |= {(detector, *k): (*v, still_open[k]) for k, v in changes.items()}
    got = {tuple(r[:3]): tuple(r[3:]) for r in delays.late_restatement_by_week(spark, folder, FIRST, LAST).collect()}
    assert got == want and any(v[2] for v in got.values())


def test_clicks_just_above_the_limit_trend_at_any_delay(spark, tmp_path):
    day = FIRST + 5
    # Weeks of 2, 3 and 4 clicks put the limit near 3.8, which 4 clicks pass but wouldn't if it were rounded.
    made = [(fx.thursday(w), "m", "p", 2 + w % 3, six(FIRST - 9)) for w in range(400, 439)]
    made.append((DATES[day - 1], "m", "p", 4, six(day) + dt.timedelta(days=1)))
    fx.clicks(spark, made).write.parquet(f"{tmp_path}/part_clicks.parquet")
    fx.calendar(spark).write.parquet(f"{tmp_path}/day_calendar.parquet")
    rows = [(fx.key(r[0]), *r[1:]) for r in made]
    assert daily_flags(rows, day, "trending") and not daily_flags(seen(rows, day), day, "trending")
    got = delays.late_restatement_by_week(spark, str(tmp_path), day, day).where("detector = 'trending'").collect()
    assert [tuple(r)[2:] for r in got] == [(2, 1, 0, 0)]


def test_streamed_days_are_as_they_were_first_seen(spark, rows, folder):
    streamed = streaming_underperforming_daily(spark, folder).where(f"date_ord between {FIRST} and {LAST}").collect()
    got = [(r.date_ord, r.mfr_name, r.part_number, r.recent_mean_clicks_per_week) for r in streamed]
    flags = {day: daily_flags(seen(rows, day), day, "underperforming") for day in range(FIRST, LAST + 1)}
    assert sorted(got) == sorted((day, *series, values[3]) for day, found in flags.items() for series, values in found.items())


def test_on_mondays_only_the_names_differ(spark, rows, folder):
    mondays = [day for day in range(FIRST - 100, LAST + 1) if DATES[day].weekday() == 0]
    want = set()
    for day in mondays:
        for mfr, part in daily_flags(rows, day, "underperforming", any_name=True):
            daily = "../" not in mfr
            want.add((day, DAYS[fx.key(DATES[day])][1], mfr, part, daily, True, True if daily else None))
    assert {tuple(r) for r in daily_weekly_agreement(spark, folder, FIRST - 100, LAST).collect()} == want
    assert {r[4] for r in want} == {True, False}


def test_values_beyond_the_declared_types(spark, tmp_path):
    rows = [(fx.key(fx.thursday(w)), "m", part, n) for w in range(416, 441) for part, n in (("high", 30_000 + 7 * w), ("low", w % 3), ("fits", 9_000))]
    rows += [(fx.key(fx.thursday(w)), "m", "high", 5) for w in range(437, 441) for _ in range(2)]
    rows += [(fx.key(fx.thursday(440)), "m", "low", 3_000_000_000), (fx.key(fx.thursday(440)), "m", "fits", -8_000)]
    fx.clicks(spark, [(dt.datetime.strptime(str(r[0]), "%Y%m%d").date(), *r[1:]) for r in rows]).write.parquet(f"{tmp_path}/part_clicks.parquet")
    fx.calendar(spark).write.parquet(f"{tmp_path}/day_calendar.parquet")
    want = set()
    for day in (4913, 4914):
        for detector in ("underperforming", "trending"):
            for series, (mean, sd, confidence, recent, drop) in daily_flags(rows, day, detector).items():
                low = detector == "underperforming"
                decimals = dict(zip(names(detector), (mean, sd, recent))) if low else {**dict(zip(names(detector), (mean, sd))), "delta_more_than_one_stddev": recent - mean - sd}
                whole = {"recent_drop_in_clicks": drop} if low else {"clicks_this_week": recent}
                want |= {(detector, day, *series, c, v) for c, v in decimals.items() if abs(v) >= 10_000}
                want |= {(detector, day, *series, c, v) for c, v in whole.items() if not -(2**31) <= v < 2**31}
    assert {tuple(r) for r in schema_overflow_check(spark, str(tmp_path), 4913, 4914).collect()} == want
    assert {r[4] for r in want} >= {"clicks_this_week", "delta_more_than_one_stddev"}


def test_a_week_closes_seven_days_after_its_end(spark, tmp_path):
    deadline = dt.datetime(1998, 6, 29)
    tick = dt.timedelta(microseconds=1)
    day = dt.date(1998, 6, 21)
    rows = [(day, "m", "p", 1, deadline), (day, "m", "p", 2, deadline + tick), (day, "m", "p", 4, deadline - tick), (day, "m", "q", 8, deadline + tick)]
    fx.clicks(spark, rows).write.parquet(f"{tmp_path}/clicks")
    weekly_totals_stream(click_stream(spark, f"{tmp_path}/clicks"), fx.calendar(spark), str(tmp_path / "out"))
    assert [tuple(r) for r in current_weekly_totals(spark, str(tmp_path / "out")).collect()] == [("m", "p", 441, 5, 2)]
    assert sorted(r.clicks for r in late_rows(spark, str(tmp_path / "out")).collect()) == [2, 8]


def contents(tables):
    clicks = nightly.taken_clicks(tables).collect()
    return [Counter(map(str, rows)) for rows in (clicks, nightly.load_log(tables).collect(), tables.read(POOR_DAY_TABLE).collect(), tables.read(TREND_DAY_TABLE).collect())]


def test_nights_survive_a_stop_and_a_repeat(spark, rows, folder, tmp_path, monkeypatch):
    warehouse, tables = Warehouse(spark, folder), ResultTables(spark, str(tmp_path / "stopped"))
    nightly.run_nights(warehouse, tables, FIRST, FIRST + 3)
    with monkeypatch.context() as patched:
        patched.setattr(nightly, "night_summaries", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            nightly.run_nights(warehouse, tables, FIRST, FIRST + 6)
    for _ in range(2):
        nightly.run_nights(warehouse, tables, FIRST, LAST)
    whole = ResultTables(spark, str(tmp_path / "whole"))
    nightly.run_nights(warehouse, whole, FIRST, LAST)
    assert contents(tables) == contents(whole)

    log = {r.date_ord: tuple(r[1:]) for r in nightly.load_log(whole).collect()}
    taken = []
    for day in range(FIRST, LAST + 1):
        new = list((Counter(seen(rows, day)) - Counter(taken)).elements())
        taken += new
        clean = [r for r in new if r[0] in DAYS and r[1] is not None and r[2]]
        days = {r[0] for r in clean}
        oldest = dt.datetime.strptime(str(min(days)), "%Y%m%d").date() if days else None
        flags = [len(daily_flags(taken, day, d)) for d in ("underperforming", "trending")]
        assert log[day] == (DATES[day], len(new), len(new) - len(clean), len(days), oldest, sum(r[3] or 0 for r in clean), *flags)
    reasons = Counter(r.reason for r in nightly.taken_clicks(whole).collect())
    assert {k: reasons[k] for k in reasons if k} == {"date_key_null": 1, "date_key_unknown": 1, "mfr_name_null": 1, "part_number_missing": 1}
