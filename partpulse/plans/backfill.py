"""Backfills: detector results for every period of a range, as one set-based job.

A backfill is the same plan as a single run, with a periods frame holding
the whole range.  The fact is scanned once (restricted to the days the
windows touch), rolled up once and shared by both halves, and baselines are
computed once per distinct as-of week however many days the range holds.

Default ranges are day ordinals 4744..4990 (1997-12-28 to 1998-08-31) and
week ordinals 417..451 (1997-12-29 to 1998-08-30).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from partpulse.functions.numeric import checked_int
from partpulse.functions.predicates import SERIES
from partpulse.operators.detectors import (
    TRENDING_DAILY,
    TRENDING_WEEKLY,
    UNDERPERFORMING_DAILY,
    UNDERPERFORMING_WEEKLY,
    run_detectors,
    run_spans,
)
from partpulse.operators.periods import (
    DAY,
    WEEK,
    PeriodSet,
    day_periods,
    representative_days,
    resolve,
    week_of_day,
    week_periods,
)
from partpulse.operators.spans import each_period, within_periods
from partpulse.plans.tables import (
    POOR_DAY_TABLE,
    POOR_WEEK_TABLE,
    TREND_DAY_TABLE,
    TREND_WEEK_TABLE,
    ResultTables,
    conform,
)
from partpulse.sources.shared import new_folder, stored
from partpulse.sources.tables import Warehouse

DAILY_RANGE = (4744, 4990)
WEEKLY_RANGE = (417, 451)
TRENDING_ANCHOR = dt.date(1998, 6, 17)


@dataclass(frozen=True)
class DailyResults:
    periods: PeriodSet
    underperforming: DataFrame
    trending: DataFrame


@dataclass(frozen=True)
class WeeklyResults:
    periods: PeriodSet
    underperforming: DataFrame
    trending: DataFrame


def daily_results(warehouse: Warehouse, first_ord: int = DAILY_RANGE[0], last_ord: int = DAILY_RANGE[1], clicks: DataFrame | None = None) -> DailyResults:
    """Both daily detectors for every day of ``first_ord..last_ord``, over one shared rollup."""
    calendar = warehouse.calendar()
    periods = resolve(day_periods(calendar, first_ord, last_ord), DAY)
    under, trend = run_detectors(
        warehouse.clicks() if clicks is None else clicks,
        calendar,
        [(periods, UNDERPERFORMING_DAILY), (periods, TRENDING_DAILY)],
    )
    return DailyResults(periods, under, trend)


def weekly_results(warehouse: Warehouse, first_week: int = WEEKLY_RANGE[0], last_week: int = WEEKLY_RANGE[1]) -> WeeklyResults:
    """Both weekly detectors for every week of the range, each week anchored on itself."""
    calendar = warehouse.calendar()
    periods = resolve(week_periods(calendar, first_week, last_week), WEEK)
    under, trend = run_detectors(
        warehouse.clicks(), calendar, [(periods, UNDERPERFORMING_WEEKLY), (periods, TRENDING_WEEKLY)]
    )
    return WeeklyResults(periods, under, trend)


def anchored_weekly_trending(warehouse: Warehouse, anchor: dt.date | str, first_week: int, last_week: int) -> DataFrame:
    """The weekly trending backfill as the loop literally runs it.

    Trending rows are computed once for the anchor day's week and repeated
    once per loop week, all labelled with the anchor week; no history is
    produced.  An anchor missing from the calendar gives no rows.
    """
    calendar = warehouse.calendar()
    periods = resolve(week_of_day(calendar, anchor), WEEK)
    rows = run_detectors(warehouse.clicks(), calendar, [(periods, TRENDING_WEEKLY)])[0]
    loops = max(0, last_week - first_week + 1)
    copies = F.explode(F.sequence(F.lit(1), F.lit(loops))) if loops else F.explode(F.array().cast("array<int>"))
    return rows.select("*", copies.alias("_loop")).drop("_loop")


# ---------------------------------------------------------------- appending jobs


def _appended(spark: SparkSession, name: str, table: str, rows: DataFrame, by_position: bool = False) -> DataFrame:
    tables = ResultTables(spark, new_folder(spark, name))
    tables.append(table, rows, by_position=by_position)
    return tables.read(table)


def _append_halves(tables: ResultTables, halves: dict[str, DataFrame]) -> None:
    """Append to several tables, or to none if a value doesn't fit its declared type."""
    ready = {name: stored(conform(rows, tables.schemas[name]), name) for name, rows in halves.items()}
    for name, rows in ready.items():
        tables.append(name, rows)


def append_daily_backfill(tables: ResultTables, results: DailyResults) -> None:
    """Append both halves: underperforming first, then trending."""
    _append_halves(tables, {POOR_DAY_TABLE: results.underperforming, TREND_DAY_TABLE: results.trending})


def append_weekly_backfill(tables: ResultTables, results: WeeklyResults) -> None:
    """Append both weekly halves; the underperforming table is filled by column position."""
    under = results.underperforming.toDF(*tables.schemas[POOR_WEEK_TABLE].names)
    _append_halves(tables, {POOR_WEEK_TABLE: under, TREND_WEEK_TABLE: results.trending})


def backfill_daily_underperforming(spark: SparkSession, folder: str, first_ord: int = DAILY_RANGE[0], last_ord: int = DAILY_RANGE[1]) -> DataFrame:
    """Append underperforming rows for every day of the range to a new daily table; return them."""
    results = daily_results(Warehouse(spark, folder), first_ord, last_ord)
    return _appended(spark, "backfill-daily", POOR_DAY_TABLE, results.underperforming)


def backfill_daily_trending(spark: SparkSession, folder: str, first_ord: int = DAILY_RANGE[0], last_ord: int = DAILY_RANGE[1]) -> DataFrame:
    """Append both halves for every day of the range to new daily tables; return the trending one."""
    tables = ResultTables(spark, new_folder(spark, "backfill-daily"))
    append_daily_backfill(tables, daily_results(Warehouse(spark, folder), first_ord, last_ord))
    return tables.read(TREND_DAY_TABLE)


def backfill_weekly_underperforming(spark: SparkSession, folder: str, first_week: int = WEEKLY_RANGE[0], last_week: int = WEEKLY_RANGE[1]) -> DataFrame:
    """Append weekly underperforming rows (by column position) for every week of the range."""
    results = weekly_results(Warehouse(spark, folder), first_week, last_week)
    return _appended(spark, "backfill-weekly", POOR_WEEK_TABLE, results.underperforming, by_position=True)


def backfill_weekly_trending(spark: SparkSession, folder: str, first_week: int = WEEKLY_RANGE[0], last_week: int = WEEKLY_RANGE[1]) -> DataFrame:
    """Append weekly trending rows for every week of the range, each week anchored on itself."""
    tables = ResultTables(spark, new_folder(spark, "backfill-weekly"))
    append_weekly_backfill(tables, weekly_results(Warehouse(spark, folder), first_week, last_week))
    return tables.read(TREND_WEEK_TABLE)


def backfill_weekly_trending_anchored(
    spark: SparkSession,
    folder: str,
    anchor: dt.date | str = TRENDING_ANCHOR,
    first_week: int = WEEKLY_RANGE[0],
    last_week: int = WEEKLY_RANGE[1],
) -> DataFrame:
    """The literal weekly trending loop: the anchor week's rows appended once per loop week."""
    rows = anchored_weekly_trending(Warehouse(spark, folder), anchor, first_week, last_week)
    return _appended(spark, "backfill-weekly-anchored", TREND_WEEK_TABLE, rows)


# ---------------------------------------------------------------- reports over a backfill


def daily_summary(results: DailyResults) -> DataFrame:
    """One progress row per processed day, with the rows each half produced (0 when none)."""
    def counts(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("date_ord").agg(
            F.count(F.lit(1)).alias(name), F.count(F.when(F.col("confidence_met"), 1)).alias(f"{name}_confident")
        )

    u = counts(results.underperforming, "underperforming_rows")
    t = counts(results.trending, "trending_rows")
    days = results.periods.frame.select("date_ord", "calendar_date")
    out = days.join(u, "date_ord", "left").join(t, "date_ord", "left")
    def z(c: str):
        return F.coalesce(F.col(c), F.lit(0)).cast("long")

    return out.select(
        "date_ord",
        "calendar_date",
        z("underperforming_rows").alias("underperforming_rows"),
        z("trending_rows").alias("trending_rows"),
        (z("underperforming_rows_confident") + z("trending_rows_confident")).alias("confident_rows"),
    )


def weekly_summary(results: WeeklyResults) -> DataFrame:
    """One progress row per processed week, with its representative day and row counts."""
    u = results.underperforming.groupBy("week_ord").agg(F.count(F.lit(1)).alias("u"))
    t = results.trending.groupBy("week_ord").agg(F.count(F.lit(1)).alias("t"))
    weeks = results.periods.frame.select("week_ord", "processing_date")
    return weeks.join(u, "week_ord", "left").join(t, "week_ord", "left").select(
        "week_ord",
        "processing_date",
        F.coalesce("u", F.lit(0)).cast("long").alias("underperforming_rows"),
        F.coalesce("t", F.lit(0)).cast("long").alias("trending_rows"),
    )


def backfill_daily_summary(spark: SparkSession, folder: str, first_ord: int = DAILY_RANGE[0], last_ord: int = DAILY_RANGE[1]) -> DataFrame:
    """Progress lines of the daily backfill."""
    return daily_summary(daily_results(Warehouse(spark, folder), first_ord, last_ord))


def backfill_weekly_summary(spark: SparkSession, folder: str, first_week: int = WEEKLY_RANGE[0], last_week: int = WEEKLY_RANGE[1]) -> DataFrame:
    """Progress lines of the weekly backfill."""
    return weekly_summary(weekly_results(Warehouse(spark, folder), first_week, last_week))


def both_flagged(under: DataFrame, trend: DataFrame, key: str) -> DataFrame:
    """Series flagged by both detectors in the same period."""
    u = under.select(key, "mfr_name", "part_number", "recent_mean_clicks_per_week", "recent_drop_in_clicks", F.col("confidence_met").alias("u_conf"))
    t = trend.select(key, "mfr_name", "part_number", "clicks_this_week", "delta_more_than_one_stddev", F.col("confidence_met").alias("t_conf"))
    return u.join(t, [key, "mfr_name", "part_number"]).select(
        key,
        "mfr_name",
        "part_number",
        "recent_mean_clicks_per_week",
        "recent_drop_in_clicks",
        "clicks_this_week",
        "delta_more_than_one_stddev",
        (F.col("u_conf") & F.col("t_conf")).alias("both_confident"),
    )


def both_flagged_daily(spark: SparkSession, folder: str, first_ord: int = DAILY_RANGE[0], last_ord: int = DAILY_RANGE[1]) -> DataFrame:
    """Parts flagged underperforming and trending on the same day across the range.

    Spans of flagged days are matched by series, and only their common days become rows.
    """
    warehouse = Warehouse(spark, folder)
    calendar = warehouse.calendar()
    periods = resolve(day_periods(calendar, first_ord, last_ord), DAY)
    under, trend = run_spans(warehouse.clicks(), calendar, [(periods, UNDERPERFORMING_DAILY), (periods, TRENDING_DAILY)])
    return both_flagged_spans(under, trend, periods)


def both_flagged_spans(under: DataFrame, trend: DataFrame, periods: PeriodSet) -> DataFrame:
    """``both_flagged`` for each day of ``periods``, from the spans of both daily detectors."""
    u = under.select(*SERIES, "since", "until", "r_mean", "r_drop", "confidence_met")
    t = trend.select(*SERIES, F.col("since").alias("t_since"), F.col("until").alias("t_until"), "r_total", "delta", F.col("confidence_met").alias("t_conf"))
    both = u.join(t, list(SERIES)).where((F.col("since") <= F.col("t_until")) & (F.col("t_since") <= F.col("until")))
    both = both.withColumns({"since": F.greatest("since", "t_since"), "until": F.least("until", "t_until")})
    return each_period(both, F.broadcast(periods.frame.select("date_ord", "calendar_date")), "date_ord").select(
        "date_ord",
        "calendar_date",
        *SERIES,
        F.col("r_mean").alias("recent_mean_clicks_per_week"),
        checked_int("r_drop", "recent_drop_in_clicks").alias("recent_drop_in_clicks"),
        F.col("r_total").cast("int").alias("clicks_this_week"),
        F.col("delta").alias("delta_more_than_one_stddev"),
        (F.col("confidence_met") & F.col("t_conf")).alias("both_confident"),
    )


def both_flagged_weekly(spark: SparkSession, folder: str, first_week: int = WEEKLY_RANGE[0], last_week: int = WEEKLY_RANGE[1]) -> DataFrame:
    """Parts flagged by both weekly detectors in the same week across the range."""
    r = weekly_results(Warehouse(spark, folder), first_week, last_week)
    return both_flagged(r.underperforming, r.trending, "week_ord")


def daily_flags(results: DailyResults) -> DataFrame:
    """(detector, series, date_ord, confidence_met) for every flagged row of both daily halves."""
    cols = ["mfr_name", "part_number", "date_ord", "confidence_met"]
    return results.underperforming.select(F.lit("underperforming").alias("detector"), *cols).unionByName(
        results.trending.select(F.lit("trending").alias("detector"), *cols)
    )


def daily_flag_spans(warehouse: Warehouse, first_ord: int, last_ord: int) -> dict[str, DataFrame]:
    """Per daily detector, the flags of ``first_ord..last_ord`` as spans of consecutive calendar days."""
    calendar = warehouse.calendar()
    periods = resolve(day_periods(calendar, first_ord, last_ord), DAY)
    found = run_spans(warehouse.clicks(), calendar, [(periods, UNDERPERFORMING_DAILY), (periods, TRENDING_DAILY)])
    return {name: within_periods(spans, periods) for name, spans in zip(("underperforming", "trending"), found)}


def flag_streaks(flags: DataFrame) -> DataFrame:
    """Maximal runs of consecutive flagged days per series, from spans of flagged days.

    The flags never become one row per day, so only their spans are shuffled.
    """
    w = Window.partitionBy(*SERIES).orderBy("since")
    begins = F.coalesce(F.col("since") > F.lag("until").over(w) + 1, F.lit(True))
    runs = flags.withColumn("begins", begins.cast("int")).withColumn("run", F.sum("begins").over(w))
    days = F.col("until") - F.col("since") + 1
    return runs.groupBy(*SERIES, "run").agg(
        F.min("since").alias("first_date_ord"),
        F.max("until").alias("last_date_ord"),
        F.sum(days).cast("int").alias("days"),
        F.sum(F.when(F.col("confidence_met"), days).otherwise(0)).cast("int").alias("confident_days"),
    ).drop("run")


def flag_transitions(streaks: DataFrame, first_ord: int, last_ord: int) -> DataFrame:
    """Days on which a series became flagged ('raised') or stopped being flagged ('cleared').

    A flag is raised on the first day of its streak and cleared on the day after the last.
    """
    change = lambda day, name: F.struct(day.alias("date_ord"), F.lit(name).alias("change"))
    both = F.array(change(F.col("first_date_ord"), "raised"), change(F.col("last_date_ord") + 1, "cleared"))
    return streaks.select(*SERIES, F.inline(both)).where(F.col("date_ord").between(first_ord + 1, last_ord)).select("date_ord", *SERIES, "change")


def flag_streaks_daily(spark: SparkSession, folder: str, first_ord: int = DAILY_RANGE[0], last_ord: int = DAILY_RANGE[1]) -> DataFrame:
    """Runs of consecutive flagged days, per detector and series."""
    flags = daily_flag_spans(Warehouse(spark, folder), first_ord, last_ord)
    under, trend = [flag_streaks(spans).select(F.lit(name).alias("detector"), "*") for name, spans in flags.items()]
    return under.unionByName(trend)


def flag_transitions_daily(spark: SparkSession, folder: str, first_ord: int = DAILY_RANGE[0], last_ord: int = DAILY_RANGE[1]) -> DataFrame:
    """Day-over-day flag changes, per detector and series."""
    flags = daily_flag_spans(Warehouse(spark, folder), first_ord, last_ord)
    under, trend = [
        flag_transitions(flag_streaks(spans), first_ord, last_ord).select(F.lit(name).alias("detector"), "*") for name, spans in flags.items()
    ]
    return under.unionByName(trend)


def manufacturer_flag_counts(spark: SparkSession, folder: str, first_ord: int = DAILY_RANGE[0], last_ord: int = DAILY_RANGE[1]) -> DataFrame:
    """Per day and manufacturer, how many parts each daily detector flagged."""
    flags = daily_flags(daily_results(Warehouse(spark, folder), first_ord, last_ord))
    is_u = F.col("detector") == "underperforming"
    is_t = F.col("detector") == "trending"
    return flags.groupBy("date_ord", "mfr_name").agg(
        F.count(F.when(is_u, 1)).alias("underperforming_parts"),
        F.count(F.when(is_t, 1)).alias("trending_parts"),
        F.count(F.when(is_u & F.col("confidence_met"), 1)).alias("confident_underperforming"),
        F.count(F.when(is_t & F.col("confidence_met"), 1)).alias("confident_trending"),
    )


def daily_weekly_agreement(spark: SparkSession, folder: str, first_ord: int = DAILY_RANGE[0], last_ord: int = DAILY_RANGE[1]) -> DataFrame:
    """On the first day of each week, daily versus weekly underperforming results.

    On such a day the four rolling buckets are exactly the four previous
    calendar weeks, so the two detectors should agree except that only the
    daily one drops manufacturer names containing '../'.
    """
    warehouse = Warehouse(spark, folder)
    calendar = warehouse.calendar()
    firsts = calendar.groupBy("week_ord").agg(F.min("date_ord").alias("date_ord"))
    days = day_periods(calendar, first_ord, last_ord).join(firsts, ["week_ord", "date_ord"], "left_semi")
    day_set = resolve(days, DAY)
    weeks = resolve(representative_days(calendar.join(days.select("week_ord"), "week_ord", "left_semi")), WEEK)
    under_d, under_w = run_detectors(warehouse.clicks(), calendar, [(day_set, UNDERPERFORMING_DAILY), (weeks, UNDERPERFORMING_WEEKLY)])
    stats = ["historic_mean_clicks_per_week", "historic_stdev_per_week", "confidence", "recent_mean_clicks_per_week", "recent_drop_in_clicks"]
    d = under_d.select("date_ord", "mfr_name", "part_number", *[F.col(c).alias(f"d_{c}") for c in stats])
    d = d.join(days.select("date_ord", "week_ord"), "date_ord")
    w = under_w.select("week_ord", "mfr_name", "part_number", *[F.col(c).alias(f"w_{c}") for c in stats])
    w = w.join(days.select("date_ord", "week_ord"), "week_ord")
    joined = d.join(w, ["date_ord", "week_ord", "mfr_name", "part_number"], "full_outer")
    in_d = F.col("d_confidence").isNotNull()
    in_w = F.col("w_confidence").isNotNull()
    same = F.lit(True)
    for c in stats:
        same = same & (F.col(f"d_{c}") == F.col(f"w_{c}"))
    return joined.select(
        "date_ord", "week_ord", "mfr_name", "part_number",
        in_d.alias("in_daily"), in_w.alias("in_weekly"),
        F.when(in_d & in_w, same).alias("same_values"),
    )
