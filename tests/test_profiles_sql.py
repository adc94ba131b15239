"""Window, rollup and profile jobs against independent SQL over the sample warehouse."""

from __future__ import annotations

import pytest

from helpers import assert_same
from partpulse.plans import profiles
from partpulse.reference_sql import reference_sql

JOBS = {
    "window_bounds": profiles.window_bounds,
    "day_periods": profiles.day_periods_job,
    "week_periods": profiles.week_periods_job,
    "weekly_clicks": profiles.weekly_clicks,
    "daily_clicks": profiles.daily_clicks,
    "rolling_bucket_clicks": profiles.rolling_bucket_clicks,
    "recent_bucket_mean_drop": profiles.recent_bucket_mean_drop,
    "recent_total_clicks": profiles.recent_total_clicks,
    "baseline_stats": profiles.baseline_stats,
    "rolling_baseline_all_weeks": profiles.rolling_baseline_all_weeks,
    "series_coverage": profiles.series_coverage,
    "manufacturer_weekly_clicks": profiles.manufacturer_weekly_clicks,
    "confidence_histogram": profiles.confidence_histogram,
    "silent_series": profiles.silent_series,
    "new_series": profiles.new_series,
    "late_row_report": profiles.late_row_report,
}


@pytest.mark.parametrize("name", ["weekly_clicks", "series_coverage", "late_row_report", "new_series"])
def test_odd_tables(spark, odd, name):
    assert_same(JOBS[name](spark, odd), odd, reference_sql(name))
