"""Small hand-built inputs: a calendar and click rows placed on chosen weeks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from partpulse.sources.tables import CALENDAR_SCHEMA, CLICKS_SCHEMA

DAY_EPOCH = dt.date(1985, 1, 1)
WEEK_EPOCH = dt.date(1990, 1, 1)
LOADED = dt.datetime(2002, 1, 1)


def calendar_rows(first: dt.date = dt.date(1994, 1, 3), last: dt.date = dt.date(2002, 12, 29)) -> list[tuple]:
    rows = []
    d = first
    while d <= last:
        week = (d - WEEK_EPOCH).days // 7
        monday = WEEK_EPOCH + dt.timedelta(days=7 * week)
        rows.append((int(d.strftime("%Y%m%d")), d, (d - DAY_EPOCH).days, week, d.year, f"Week of {monday.isoformat()}"))
        d += dt.timedelta(days=1)
    return rows


def calendar(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(calendar_rows(), CALENDAR_SCHEMA)


def thursday(week_ord: int) -> dt.date:
    return WEEK_EPOCH + dt.timedelta(days=7 * week_ord + 3)


def key(d: dt.date) -> int:
    return int(d.strftime("%Y%m%d"))


def clicks(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """``rows`` are (date, mfr_name, part_number, clicks[, loaded_at])."""
    full = [(key(r[0]) if isinstance(r[0], dt.date) else r[0], r[1], r[2], r[3], r[4] if len(r) > 4 else LOADED) for r in rows]
    return spark.createDataFrame(full, CLICKS_SCHEMA)


def weeks(part: str, spec: str, mfr: str = "acme") -> list[tuple]:
    """Rows from a compact spec like ``'415..436=100, 437=40'`` (Thursday of each week)."""
    out = []
    for item in spec.split(","):
        lhs, rhs = item.strip().split("=")
        value = None if rhs == "NULL" else int(rhs)
        if ".." in lhs:
            a, b = (int(x) for x in lhs.split(".."))
            ws = range(a, b + 1)
        elif "-" in lhs:
            out.append((dt.date.fromisoformat(lhs), mfr, part, value))
            continue
        else:
            ws = [int(lhs)]
        out.extend((thursday(w), mfr, part, value) for w in ws)
    return out
