"""Fill all result tables of a warehouse: the current day, then the daily and weekly history."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partpulse.functions.numeric import STAT
from partpulse.plans.backfill import (
    DAILY_RANGE,
    WEEKLY_RANGE,
    append_daily_backfill,
    append_weekly_backfill,
    daily_results,
    weekly_results,
)
from partpulse.plans.jobs import daily_refresh
from partpulse.plans.tables import PERIOD_COLUMN, SCHEMAS, ResultTables
from partpulse.sources.tables import Warehouse


def build_history(
    warehouse: Warehouse,
    tables: ResultTables,
    as_of: dt.date | str,
    days: tuple[int, int] = DAILY_RANGE,
    weeks: tuple[int, int] = WEEKLY_RANGE,
) -> None:
    """Replace the daily tables with ``as_of``, then append the history of ``days`` and ``weeks``.

    A second run leaves the daily tables as they are and appends the weekly
    rows once more, since weekly tables are never replaced.
    """
    daily_refresh(warehouse, tables, as_of)
    append_daily_backfill(tables, daily_results(warehouse, *days))
    append_weekly_backfill(tables, weekly_results(warehouse, *weeks))


def stored_flags(tables: ResultTables) -> DataFrame:
    """Every row of the four result tables, under common column names."""

    def rows(name: str) -> DataFrame:
        _, _, _, mfr, part, mean, sd, confidence, recent, change, met = SCHEMAS[name].names
        return tables.read(name).select(
            F.lit(name).alias("table_name"),
            F.col(PERIOD_COLUMN[name]).alias("period_ord"),
            mfr,
            part,
            F.col(mean).cast(STAT).alias("historic_mean"),
            F.col(sd).cast(STAT).alias("historic_sd"),
            confidence,
            F.col(recent).cast(STAT).alias("recent_clicks"),
            F.col(change).cast(STAT).alias("change"),
            met,
        )

    return reduce(DataFrame.unionByName, map(rows, SCHEMAS))
