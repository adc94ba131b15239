"""Detector plans must shuffle the rows of a series before they are multiplied by the windows."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

import fixtures as fx
import numpy as np
from partpulse.operators.as_loaded import detect_as_loaded
from partpulse.operators.detectors import TRENDING_DAILY, UNDERPERFORMING_DAILY, prepare_rollup, run_detector, run_spans
from partpulse.operators.periods import DAY, day_periods, resolve
from partpulse.operators.spans import _mean, by_series, within_periods
from partpulse.plans.backfill import both_flagged_spans, flag_streaks, flag_transitions
from partpulse.plans.backtest import NEXT_WEEKS, candidates
from partpulse.plans.delays import arrived_totals, delayed_statistics
from plain import daily_flags

# Made up for the test: a slump, a jump, a week without a count and a part with gaps.
ROWS = fx.weeks("slump", "410..436=100, 437..440=40, 441=NULL") + fx.weeks("jump", "410..438=10, 439=90") + fx.weeks("gaps", "412=7, 420=9, 436=1, 439=50")


def shuffled_by(df) -> list[str]:
    """What each shuffle of the plan is by, from the last to the first."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line.split("Exchange ", 1)[1] for line in plan.splitlines() if "Exchange hashpartitioning" in line]


def test_windows_are_summed_without_a_shuffle_per_period(spark):
    clicks, calendar = fx.clicks(spark, ROWS), fx.calendar(spark)
    periods = resolve(day_periods(calendar, 4890, 4930), DAY)
    rollup = prepare_rollup(clicks, calendar, [(periods, UNDERPERFORMING_DAILY), (periods, NEXT_WEEKS)])
    totals = by_series(arrived_totals(clicks, calendar, periods))
    for df in (
        run_detector(clicks, calendar, periods, UNDERPERFORMING_DAILY),
        detect_as_loaded(clicks, calendar, periods, TRENDING_DAILY),
        candidates(rollup, periods, UNDERPERFORMING_DAILY),
        delayed_statistics(totals, calendar, periods, UNDERPERFORMING_DAILY),
    ):
        late = [keys for keys in shuffled_by(df) if "as_of" in keys or "period" in keys or "delay" in keys]
        assert not late
        assert "REPARTITION_BY_COL" in shuffled_by(df)[0]


def test_flags_of_a_range_match_plain_python(spark):
    calendar = fx.calendar(spark)
    periods = resolve(day_periods(calendar, 4880, 4930), DAY)
    rows = [(fx.key(day), *rest) for day, *rest in ROWS]
    for name, spec in (("underperforming", UNDERPERFORMING_DAILY), ("trending", TRENDING_DAILY)):
        got = {(r["date_ord"], r["mfr_name"], r["part_number"]) for r in run_detector(fx.clicks(spark, ROWS), calendar, periods, spec).collect()}
        want = {(day, *series) for day in range(4880, 4931) for series in daily_flags(rows, day, name)}
        assert got == want and want


def test_window_changes_are_never_sorted_as_rows(spark):
    clicks, calendar = fx.clicks(spark, ROWS), fx.calendar(spark)
    periods = resolve(day_periods(calendar, 4890, 4930), DAY)
    for detect in (run_detector, detect_as_loaded):
        plan = detect(clicks, calendar, periods, UNDERPERFORMING_DAILY)._jdf.queryExecution().optimizedPlan().toString()
        assert "windowspecdefinition(mfr_name" not in plan


def test_late_changes_are_never_rows_of_their_own(spark):
    clicks, calendar = fx.clicks(spark, ROWS), fx.calendar(spark)
    periods = resolve(day_periods(calendar, 4890, 4930), DAY)
    totals = by_series(arrived_totals(clicks, calendar, periods))
    for spec in (UNDERPERFORMING_DAILY, TRENDING_DAILY):
        plan = delayed_statistics(totals, calendar, periods, spec)._jdf.queryExecution().optimizedPlan().toString()
        assert "explode" not in plan and "windowspecdefinition(mfr_name" not in plan


def test_squares_beyond_64_bits_stay_exact(spark):
    # Made up for the test: weekly clicks whose squares need more than 64 bits.
    rows = fx.weeks("huge", "412..436=5000000001, 437..440=4999999990")
    periods = resolve(day_periods(fx.calendar(spark), 4915, 4915), DAY)
    found = run_detector(fx.clicks(spark, rows), fx.calendar(spark), periods, UNDERPERFORMING_DAILY).first()
    values = [5000000001] * 22 + [4999999990] * 4
    mean = sum(values) / 26
    assert abs(float(found["historic_mean_clicks_per_week"]) - mean) < 0.001
    assert abs(float(found["historic_stdev_per_week"]) - (sum((v - mean) ** 2 for v in values) / 26) ** 0.5) < 0.001


def test_statistics_take_no_wide_decimals(spark):
    clicks, calendar = fx.clicks(spark, ROWS), fx.calendar(spark)
    periods = resolve(day_periods(calendar, 4890, 4930), DAY)
    for detect in (run_detector, detect_as_loaded):
        for spec in (UNDERPERFORMING_DAILY, TRENDING_DAILY):
            plan = detect(clicks, calendar, periods, spec)._jdf.queryExecution().optimizedPlan().toString()
            assert "decimal(38,0)" not in plan


def test_means_round_half_away_from_zero():
    # Made up for the test: 1 / 32 and 3 / 32 end in a half at the fifth place.
    totals, counts = [1, -1, 3, -3, 7, 0, 2_000_000_000, 5], [32, 32, 32, 32, 26, 4, 7, 0]
    want = [(Decimal(t) / n).quantize(Decimal("0.0001"), ROUND_HALF_UP) if n else None for t, n in zip(totals, counts)]
    for kind in (np.int64, object):
        assert _mean(np.array(totals, kind), np.array(counts, kind)).to_pylist() == want


def test_streaks_take_no_row_per_day_and_end_where_a_day_is_skipped(spark):
    calendar, skipped = fx.calendar(spark), 4910
    periods = resolve(day_periods(calendar, 4880, 4930).where(f"date_ord != {skipped}"), DAY)
    rows = [(fx.key(day), *rest) for day, *rest in ROWS]
    found = run_spans(fx.clicks(spark, ROWS), calendar, [(periods, UNDERPERFORMING_DAILY), (periods, TRENDING_DAILY)])
    for name, spans in zip(("underperforming", "trending"), found):
        streaks = flag_streaks(within_periods(spans, periods))
        assert "explode" not in streaks._jdf.queryExecution().optimizedPlan().toString()
        runs = [(r["part_number"], r["first_date_ord"], r["last_date_ord"]) for r in streaks.collect()]
        days = {(part, day) for day in range(4880, 4931) if day != skipped for _, part in daily_flags(rows, day, name)}
        assert {(part, day) for part, first, last in runs for day in range(first, last + 1)} == days and days
        assert not {(part, last + 1) for part, _, last in runs} & days


def test_transitions_take_no_row_per_day(spark):
    calendar = fx.calendar(spark)
    periods = resolve(day_periods(calendar, 4880, 4930), DAY)
    rows = [(fx.key(day), *rest) for day, *rest in ROWS]
    spans = run_spans(fx.clicks(spark, ROWS), calendar, [(periods, UNDERPERFORMING_DAILY)])[0]
    changes = flag_transitions(flag_streaks(spans), 4880, 4930)
    assert "explode" not in changes._jdf.queryExecution().optimizedPlan().toString()
    flags = [{part for _, part in daily_flags(rows, day, "underperforming")} for day in range(4880, 4931)]
    want = {(day, part, "raised") for day in range(4881, 4931) for part in flags[day - 4880] - flags[day - 4881]}
    want |= {(day, part, "cleared") for day in range(4881, 4931) for part in flags[day - 4881] - flags[day - 4880]}
    assert {(r["date_ord"], r["part_number"], r["change"]) for r in changes.collect()} == want and want


def test_parts_flagged_by_both_detectors_are_matched_by_spans(spark):
    # Made up for the test: a slump that ends with a jump.
    clicks = ROWS + fx.weeks("back", "410..436=100, 437..439=5, 440=170")
    calendar = fx.calendar(spark)
    periods = resolve(day_periods(calendar, 4880, 4930), DAY)
    under, trend = run_spans(fx.clicks(spark, clicks), calendar, [(periods, UNDERPERFORMING_DAILY), (periods, TRENDING_DAILY)])
    both = both_flagged_spans(under, trend, periods)
    assert all("date_ord" not in keys or "week_ord" in keys for keys in shuffled_by(both))
    rows = [(fx.key(day), *rest) for day, *rest in clicks]
    want = {(day, part) for day in range(4880, 4931) for _, part in daily_flags(rows, day, "underperforming").keys() & daily_flags(rows, day, "trending").keys()}
    assert {(r["date_ord"], r["part_number"]) for r in both.collect()} == want and want
