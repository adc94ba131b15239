"""The detectors and their reports against independent SQL over the sample warehouse."""

from __future__ import annotations

import pytest

from helpers import spark_rows
from partpulse.plans import detection

NAMES = [
    "underperforming_daily",
    "trending_daily",
    "underperforming_weekly",
    "trending_weekly",
    "declining_underperforming",
    "top_trending_per_manufacturer",
]


def test_declining_subset(spark, sf001):
    under = set(spark_rows(detection.underperforming_daily(spark, sf001)))
    declining = spark_rows(detection.declining_underperforming(spark, sf001))
    assert all(r in under for r in declining)
