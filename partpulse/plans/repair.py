"""Audit stored result tables against what they should hold, and repair them in place.

Tables filled by hand-run scripts drift: a range is appended twice, late records are
missing, or one week's rows stand under every week.  The audit compares each period with
the rows of a fresh backfill; the repair rewrites only the periods that differ.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partpulse.functions.predicates import SERIES
from partpulse.plans.backfill import DAILY_RANGE, WEEKLY_RANGE, daily_results, weekly_results
from partpulse.plans.tables import (
    PERIOD_COLUMN,
    POOR_DAY_TABLE,
    POOR_WEEK_TABLE,
    TREND_DAY_TABLE,
    TREND_WEEK_TABLE,
    ResultTables,
    conform,
)
from partpulse.sources.shared import stored
from partpulse.sources.tables import Warehouse

FAULTS = ("surplus", "changed", "stale", "missing")


def audit_table(name: str, held: DataFrame, right: DataFrame, periods: DataFrame) -> DataFrame:
    """Per period of ``periods``, how the rows ``held`` compare with the ``right`` ones.

    ``surplus`` counts repeated rows of a series.  A series is ``same`` if all its rows
    equal the right one, else ``changed``; ``stale`` if it should have none, and
    ``missing`` if it has none.
    """
    period = PERIOD_COLUMN[name]
    key = [period, *SERIES]
    values = F.struct(*[c for c in right.columns if c not in key])
    # All rows of a series are equal if the smallest and the largest are.
    found = held.groupBy(*key).agg(F.count("*").alias("n"), F.min(values).alias("low"), F.max(values).alias("high"))
    both = found.join(right.select(*key, values.alias("right")), key, "full_outer")
    stored_here, wanted = F.col("n").isNotNull(), F.col("right").isNotNull()
    same = stored_here & wanted & F.col("low").eqNullSafe(F.col("right")) & F.col("high").eqNullSafe(F.col("right"))
    counts = both.groupBy(period).agg(
        F.sum("n").alias("stored_rows"),
        F.sum(F.col("n") - 1).alias("surplus"),
        F.count_if(same).alias("same"),
        F.count_if(stored_here & wanted & ~same).alias("changed"),
        F.count_if(stored_here & ~wanted).alias("stale"),
        F.count_if(~stored_here).alias("missing"),
    )
    every = periods.select(period).join(counts, period, "left").fillna(0)
    return every.select(F.lit(name).alias("table_name"), F.col(period).alias("period_ord"), *counts.columns[1:])


def repair_history(warehouse: Warehouse, tables: ResultTables, days: tuple[int, int] = DAILY_RANGE, weeks: tuple[int, int] = WEEKLY_RANGE) -> DataFrame:
    """Make the four tables hold exactly the right rows for ``days`` and ``weeks``; return the audit from before.

    Periods outside these ranges stay as they are.  A stopped repair can be run again: the
    periods that it finished are then found to be right.
    """
    daily, weekly = daily_results(warehouse, *days), weekly_results(warehouse, *weeks)
    wanted = {
        POOR_DAY_TABLE: (daily.underperforming, daily.periods),
        TREND_DAY_TABLE: (daily.trending, daily.periods),
        POOR_WEEK_TABLE: (weekly.underperforming, weekly.periods),
        TREND_WEEK_TABLE: (weekly.trending, weekly.periods),
    }
    right = {name: stored(conform(rows, tables.schemas[name]), "right-rows") for name, (rows, _) in wanted.items()}
    audits = [audit_table(name, tables.read(name), right[name], periods.frame) for name, (_, periods) in wanted.items()]
    # The audit is written down first, since the repair changes what it reads.
    audit = stored(reduce(DataFrame.unionByName, audits), "audit")
    wrong = audit.where(" + ".join(FAULTS) + " > 0").select("table_name", "period_ord").collect()
    for name, rows in right.items():
        periods = sorted(r.period_ord for r in wrong if r.table_name == name)
        if periods:
            tables.replace_periods(name, rows.where(F.col(PERIOD_COLUMN[name]).isin(periods)), periods)
    return audit
