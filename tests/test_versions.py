"""Published versions of daily flags, against one plain detector run per day and night."""

from __future__ import annotations

from collections import Counter

import pytest

from plain import daily_flags
from test_late_records import FIRST, folder, rows, seen
from partpulse.plans import versions
from partpulse.sources.tables import Warehouse

LAST = FIRST + 9


def published(rows, run):
    """(detector, day, series) and values of everything that the run shows."""
    found = {}
    for detector in ("underperforming", "trending"):
        for day in range(FIRST, run + 1):
            for series, (mean, sd, confidence, recent, drop) in daily_flags(seen(rows, run), day, detector).items():
                change = drop if detector == "underperforming" else recent - mean - sd
                found[detector, day, *series] = (mean, sd, confidence, recent, change)
    return found


def test_each_run_can_be_reproduced(spark, rows, folder):
    got = versions.corrected_flag_history(spark, folder, FIRST, LAST).collect()
    spans = {}
    for run in range(FIRST, LAST + 1):
        shown = {tuple(r[:4]): tuple(r[6:]) for r in got if r.first_run <= run <= r.last_run}
        assert shown == published(rows, run)
    for r in got:
        spans.setdefault(tuple(r[:4]), []).append((r.first_run, r.last_run, tuple(r[6:])))
    assert any(len(s) > 1 for s in spans.values())
    for flag in spans.values():
        flag.sort()
        assert all(a[1] < b[0] and (a[1] + 1 < b[0] or a[2] != b[2]) for a, b in zip(flag, flag[1:]))


def test_runs_survive_a_stop_and_a_repeat(spark, folder, tmp_path, monkeypatch):
    warehouse, root = Warehouse(spark, folder), str(tmp_path / "nightly")
    versions.publish_runs(warehouse, root, FIRST, FIRST + 2)
    with monkeypatch.context() as patched:
        patched.setattr(versions, "flag_changes", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            versions.publish_runs(warehouse, root, FIRST, FIRST + 3)
    for last in (FIRST + 3, FIRST + 3, LAST, LAST):
        versions.publish_runs(warehouse, root, FIRST, last)
    whole = versions.corrected_flag_history(spark, folder, FIRST, LAST)
    assert Counter(versions.published_versions(spark, root).collect()) == Counter(whole.collect())
