"""Detector comparisons: cleaned names, clipped baselines and later outcomes."""

from __future__ import annotations

import shutil

import pandas as pd
import pytest

from helpers import assert_same, duck_records
from partpulse.plans import backtest, cleaned
from partpulse.reference_sql import reference_sql
from partpulse.sources.tables import Warehouse

FIRST, LAST = 4905, 4912
DAYS = f"date_ord BETWEEN {FIRST} AND {LAST}"
DETECTORS = {
    "underperforming": ("underperforming_days", "historic_mean_clicks_per_week", "historic_stdev_per_week"),
    "trending": ("trending_days", "historic_mean_clicks", "historic_std_dev"),
}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_backtest_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(backtest.detector_backtest(spark, folder, FIRST, LAST), folder, reference_sql("detector_backtest", periods=DAYS))


def test_wider_bands_never_flag_more(spark, sf001):
    rows = backtest.detector_backtest(spark, sf001, FIRST, LAST).orderBy("detector", "confidence_met", "sigmas").collect()
    for a, b in zip(rows, rows[1:]):
        if (a["detector"], a["confidence_met"]) == (b["detector"], b["confidence_met"]):
            assert a["flagged"] >= b["flagged"] and a["held"] >= b["held"]


def _flags(folder):
    for detector, (sql, mean, sd) in DETECTORS.items():
        for r in duck_records(folder, reference_sql(sql, periods=DAYS)):
            yield detector, r["date_ord"], r["mfr_name"], r["part_number"], r[mean], r[sd], r["confidence"]


def test_names_fold_by_batch(spark):
    names = spark.createDataFrame([(" Ab  C ",), (None,), ("ab c",), ("",)], "name string").coalesce(1)
    assert [r[0] for r in names.select(cleaned.folded("name")).collect()] == ["ab c", None, "ab c", ""]


def test_cleaned_detection_computes_flags_and_names_once(spark, sf001):
    plan_of = lambda df: df._jdf.queryExecution().optimizedPlan().toString().splitlines()
    plan = plan_of(cleaned.cleaned_series_detection(spark, sf001, FIRST, LAST))
    # Two detectors, each on the fact as it is and on the cleaned one.
    assert sum("ArrowEvalPython [summed(" in line for line in plan) == 4
    clicks = Warehouse(spark, sf001).clicks()
    plan = plan_of(cleaned.with_folded_names(clicks, clicks).where("part_number != ''"))
    distinct = next(i for i, line in enumerate(plan) if "Aggregate [" in line)
    assert not any("folded(" in line for line in plan[distinct:])
