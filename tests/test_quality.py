"""Data-quality and refresh-request jobs against SQL, brute force and hand-made rows."""

from __future__ import annotations

import unicodedata
from collections import defaultdict

import pytest

from helpers import assert_same
import fixtures as fx
from partpulse.plans import quality, requests
from partpulse.reference_sql import reference_sql
from partpulse.sources.tables import SchemaMismatch, read_clicks

JOBS = {
    "click_row_checks": quality.click_row_checks,
    "click_quarantine": quality.click_quarantine,
    "calendar_validation": quality.calendar_validation,
    "unknown_date_keys": quality.unknown_date_keys,
    "repeated_row_report": quality.repeated_row_report,
    "refresh_request_validation": requests.refresh_request_validation,
    "requested_periods": requests.requested_periods,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_sql(spark, odd, name):
    assert_same(JOBS[name](spark, odd), odd, reference_sql(name))


def test_quarantine_plus_clean_is_input(spark, odd, tmp_path):
    from partpulse.sources.tables import Warehouse

    w = Warehouse(spark, odd)
    root = str(tmp_path / "split")
    quality.split_quarantine(w, root)
    quarantined = quality.read_outcome(spark, root, "quarantine").drop("reason")
    clean = quality.read_clean(spark, root)
    both = quarantined.unionByName(clean)
    assert both.count() == w.clicks().count()
    assert both.exceptAll(w.clicks()).count() == 0 and w.clicks().exceptAll(both).count() == 0


def test_quarantine_of_a_clean_fact_is_empty(spark, tmp_path):
    folder = str(tmp_path / "warehouse")
    fx.clicks(spark, fx.weeks("good", "430=5")).write.parquet(f"{folder}/part_clicks.parquet")
    fx.calendar(spark).write.parquet(f"{folder}/day_calendar.parquet")
    assert quality.click_quarantine(spark, folder).count() == 0


def _fold(name: str) -> str:
    return " ".join(unicodedata.normalize("NFC", name).casefold().split())


def test_name_variants_brute_force(spark, odd):
    rows = read_clicks(spark, f"{odd}/part_clicks.parquet").select("mfr_name").collect()
    counts = defaultdict(int)
    for r in rows:
        if r.mfr_name is not None:
            counts[r.mfr_name] += 1
    groups = defaultdict(set)
    for name in counts:
        groups[_fold(name)].add(name)
    want = {(f, n, counts[n], len(ns)) for f, ns in groups.items() if len(ns) > 1 for n in ns}
    got = {(r.folded_name, r.mfr_name, r.rows, r.variants) for r in quality.manufacturer_name_variants(spark, odd).collect()}
    assert got == want


def test_name_variants_laws(spark, tmp_path):
    # Invented manufacturer names for the test.
    from partpulse.sources.tables import CLICKS_SCHEMA
    import datetime as dt

    names = ["Émile Parts", "Émile Parts", "ÉMILE PARTS ", "Émile  Parts", "../Émile Parts", "Other"]
    rows = [(19980101, n, "p", 1, dt.datetime(1998, 1, 2)) for n in names]
    folder = tmp_path / "w"
    spark.createDataFrame(rows, CLICKS_SCHEMA).write.parquet(str(folder / "part_clicks.parquet"))
    got = {r.mfr_name: r.variants for r in quality.manufacturer_name_variants(spark, str(folder)).collect()}
    assert got == {n: 4 for n in names[:4]}


def test_declared_schema_is_enforced(spark, tmp_path):
    import datetime as dt

    path = str(tmp_path / "bad.parquet")
    spark.createDataFrame([(1, "a", "p", 1.5, dt.datetime(1998, 1, 1))], "date_key long, mfr_name string, part_number string, clicks double, loaded_at timestamp").write.parquet(path)
    with pytest.raises(SchemaMismatch):
        read_clicks(spark, path)
    missing = str(tmp_path / "missing.parquet")
    spark.createDataFrame([(1, "a")], "date_key long, mfr_name string").write.parquet(missing)
    with pytest.raises(SchemaMismatch):
        read_clicks(spark, missing)
