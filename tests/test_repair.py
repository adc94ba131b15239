"""Audit and repair of stored result tables."""

from __future__ import annotations

import os

import pytest

from test_late_records import FIRST, folder, rows
from partpulse.plans.backfill import append_daily_backfill, append_weekly_backfill, daily_results, weekly_results
from partpulse.plans.repair import repair_history
from partpulse.plans.tables import TREND_DAY_TABLE, WIDE_SCHEMAS, ResultTables
from partpulse.sources.tables import Warehouse

DAYS, WEEKS = (FIRST, FIRST + 3), (440, 441)


def files(root):
    return sorted(os.path.join(d, f) for d, _, names in os.walk(root) for f in names)


@pytest.mark.parametrize("schemas", [None, WIDE_SCHEMAS])
def test_faults_are_counted_and_repaired(spark, folder, tmp_path, schemas):
    warehouse = Warehouse(spark, folder)
    tables = ResultTables(spark, str(tmp_path / "tables"), *([schemas] if schemas else []))
    append_daily_backfill(tables, daily_results(warehouse, FIRST, FIRST + 5))
    append_weekly_backfill(tables, weekly_results(warehouse, *WEEKS))
    whole = {name: sorted(map(str, tables.read(name).collect())) for name in tables.schemas}

    held = tables.read(TREND_DAY_TABLE).collect()
    day = next(d for d in range(DAYS[0], DAYS[1] + 1) if sum(r.date_ord == d for r in held) > 1)
    first, second, *others = [r for r in held if r.date_ord == day]
    changed = {**second.asDict(), "confidence": second.confidence + 1}
    stale = {**first.asDict(), "part_number": "gone"}
    wrong = [tuple(changed.values()), tuple(changed.values()), tuple(stale.values()), *map(tuple, others)]
    tables.replace_periods(TREND_DAY_TABLE, spark.createDataFrame(wrong, tables.schemas[TREND_DAY_TABLE]), [day])

    audit = {(r.table_name, r.period_ord): tuple(r[2:]) for r in repair_history(warehouse, tables, DAYS, WEEKS).collect()}
    assert audit.pop((TREND_DAY_TABLE, day)) == (len(wrong), 1, len(others), 1, 1, 1)
    assert len(audit) == 3 + 4 + 2 + 2 and all(r[0] == r[2] and not any((r[1], *r[3:])) for r in audit.values())
    assert {name: sorted(map(str, tables.read(name).collect())) for name in tables.schemas} == whole

    before = files(tables.root)
    repair_history(warehouse, tables, DAYS, WEEKS)
    assert files(tables.root) == before


def test_tables_that_were_never_written(spark, folder, tmp_path):
    warehouse, tables = Warehouse(spark, folder), ResultTables(spark, str(tmp_path / "none"))
    audit = repair_history(warehouse, tables, DAYS, WEEKS).where(f"table_name = '{TREND_DAY_TABLE}'").collect()
    assert sum(r.missing for r in audit) == tables.read(TREND_DAY_TABLE).count() > 0
    assert all(r.stored_rows == 0 for r in audit)
