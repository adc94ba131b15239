"""Window inspection and series profiles: the intermediate grains the detectors see.

These jobs expose the building blocks of the detectors (window bounds,
rollups, baseline moments, recent buckets) and profile series coverage so a
reader can see why a part was or was not flagged.  Each is one or two
aggregations over the series x day rollup; none collects data to the driver
beyond the as-of day's ordinals.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partpulse.functions.numeric import rounded_ratio, rounded_stddev_pop
from partpulse.functions.predicates import SERIES, unix_day
from partpulse.operators.detectors import (
    PRESETS,
    UNDERPERFORMING_DAILY,
    baseline_moments,
    baseline_statistics,
    detect,
    prepare_rollup,
)
from partpulse.operators.periods import DAY, WEEK, PeriodSet, as_of_day, day_periods, resolve, week_periods
from partpulse.operators.rollups import daily_clicks as rollup_daily_clicks
from partpulse.operators.rollups import attach_calendar, daily_rollup, usable_rows
from partpulse.operators.rollups import weekly_clicks as rollup_weekly_clicks
from partpulse.plans.backfill import DAILY_RANGE, WEEKLY_RANGE
from partpulse.plans.detection import STANDARD_AS_OF, STANDARD_WEEK
from partpulse.sources.tables import Warehouse

WIDE = "decimal(38,0)"


def _as_of(warehouse: Warehouse, as_of: dt.date | str) -> PeriodSet:
    return resolve(as_of_day(warehouse.calendar(), as_of), DAY)


# ---------------------------------------------------------------- periods


def window_bounds(spark: SparkSession, folder: str, as_of: dt.date | str = STANDARD_AS_OF) -> DataFrame:
    """Baseline and recent window bounds of the four detector presets as of one day."""
    periods = _as_of(Warehouse(spark, folder), as_of).frame
    parts = []
    for spec in PRESETS.values():
        anchor = F.col("date_ord") if spec.recent_unit == DAY else F.col("week_ord")
        parts.append(
            periods.select(
                F.lit(spec.name).alias("detector"),
                (F.col("week_ord") - spec.baseline_first).alias("baseline_first_week"),
                (F.col("week_ord") - spec.baseline_last).alias("baseline_last_week"),
                F.lit(spec.divisor).alias("divisor"),
                (anchor - spec.recent_first).alias("recent_first"),
                (anchor - spec.recent_last).alias("recent_last"),
                F.lit(spec.recent_unit).alias("recent_unit"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def day_periods_job(spark: SparkSession, folder: str, first_ord: int = DAILY_RANGE[0], last_ord: int = DAILY_RANGE[1]) -> DataFrame:
    """The as-of days of a day-ordinal range with their labels and week."""
    return day_periods(Warehouse(spark, folder).calendar(), first_ord, last_ord).select(
        "date_ord", "calendar_date", "year", "week_ord"
    )


def week_periods_job(spark: SparkSession, folder: str, first_week: int = WEEKLY_RANGE[0], last_week: int = WEEKLY_RANGE[1]) -> DataFrame:
    """The as-of weeks of a week-ordinal range, each with its representative (earliest) day."""
    return week_periods(Warehouse(spark, folder).calendar(), first_week, last_week).select(
        "week_ord", "processing_date", "year", "week_desc"
    )


# ---------------------------------------------------------------- rollups


def weekly_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """The whole fact at series x calendar week grain."""
    w = Warehouse(spark, folder)
    return rollup_weekly_clicks(w.clicks(), w.calendar())


def daily_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """The whole fact at series x day grain."""
    w = Warehouse(spark, folder)
    return rollup_daily_clicks(w.clicks(), w.calendar())


def _clicks_on(warehouse: Warehouse, days: Column) -> DataFrame:
    """The fact from the first to the last calendar day that fulfils a condition.

    The two date keys are literals, so the Parquet scan skips all other days.
    """
    first, last = warehouse.calendar().filter(days).agg(F.min("date_key"), F.max("date_key")).first()
    return warehouse.clicks().filter(F.col("date_key").between(first or 1, last or 0))


def _window_rollup(warehouse: Warehouse, days: Column) -> DataFrame:
    """Series x day rollup of the usable rows on those days (NULL manufacturers kept as a group)."""
    return daily_rollup(usable_rows(_clicks_on(warehouse, days), warehouse.calendar()))


def rolling_buckets(daily: DataFrame, as_of_ord: int, days: int = 28, bucket_len: int = 7) -> DataFrame:
    """Per series, click sums of the rolling 7-day buckets before an as-of day (0 is the oldest)."""
    start = as_of_ord - days
    recent = daily.filter(F.col("date_ord").between(start, as_of_ord - 1))
    return recent.groupBy(*SERIES, F.floor((F.col("date_ord") - start) / bucket_len).cast("int").alias("bucket")).agg(
        F.sum("clicks").alias("clicks"), F.sum("rows").alias("rows")
    )


def rolling_bucket_clicks(spark: SparkSession, folder: str, as_of: dt.date | str = STANDARD_AS_OF) -> DataFrame:
    """Rolling-bucket click sums per series before an as-of day, as the daily underperforming detector sees them."""
    w = Warehouse(spark, folder)
    d = _as_of(w, as_of).min_day
    if d is None:
        return rolling_buckets(_window_rollup(w, F.lit(False)), 0)
    return rolling_buckets(_window_rollup(w, F.col("date_ord").between(d - 28, d - 1)), d)


def bucket_mean_drop(buckets: DataFrame) -> DataFrame:
    """Recent mean and drop per series from its bucket sums, unflagged parts included."""
    masked = F.when(F.col("clicks").isNotNull(), F.col("bucket"))
    agg = buckets.groupBy(*SERIES).agg(
        F.count(F.lit(1)).cast("int").alias("buckets"),
        F.count("clicks").alias("n"),
        F.sum(F.col("clicks").cast(WIDE)).alias("total"),
        F.min_by("clicks", masked).alias("first_value"),
        F.max_by("clicks", masked).alias("last_value"),
        F.min(masked).alias("first_bucket"),
        F.max(masked).alias("last_bucket"),
    )
    return agg.select(
        *SERIES,
        "buckets",
        rounded_ratio("total", "n").alias("recent_mean"),
        (F.col("first_value") - F.col("last_value")).alias("recent_drop"),
        "first_bucket",
        "last_bucket",
    )


def recent_bucket_mean_drop(spark: SparkSession, folder: str, as_of: dt.date | str = STANDARD_AS_OF) -> DataFrame:
    """Recent mean and drop over the four rolling buckets for every series active in them."""
    return bucket_mean_drop(rolling_bucket_clicks(spark, folder, as_of))


def recent_total_clicks(spark: SparkSession, folder: str, as_of: dt.date | str = STANDARD_AS_OF) -> DataFrame:
    """Clicks in the seven days before an as-of day and in the last complete calendar week."""
    w = Warehouse(spark, folder)
    p = _as_of(w, as_of)
    if p.empty:
        return _window_rollup(w, F.lit(False)).select(*SERIES, F.lit(None).cast("long").alias("clicks_7_days"), F.lit(None).cast("long").alias("clicks_last_week"))
    d, wk = p.min_day, p.min_week
    in7 = F.col("date_ord").between(d - 7, d - 1)
    inw = F.col("week_ord") == wk - 1
    return (
        _window_rollup(w, in7 | inw)
        .filter(in7 | inw)
        .groupBy(*SERIES)
        .agg(F.sum(F.when(in7, F.col("clicks"))).alias("clicks_7_days"), F.sum(F.when(inw, F.col("clicks"))).alias("clicks_last_week"))
    )


def _baseline_weeks(as_of_week: int) -> Column:
    return F.col("week_ord").between(as_of_week - 26, as_of_week - 1)


def two_window_baseline(weekly: DataFrame, as_of_week: int) -> DataFrame:
    """Baseline moments of every series over weeks W-26..W-1 (window A) and W-26..W-2 (window B)."""
    base = weekly.filter(_baseline_weeks(as_of_week))
    in_b = F.col("week_ord") <= as_of_week - 2
    x = F.col("clicks").cast(WIDE)
    agg = base.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("wa"),
        F.count("clicks").alias("na"),
        F.sum(x).alias("sa"),
        F.sum(x * x).alias("qa"),
        F.count(F.when(in_b, 1)).alias("wb"),
        F.count(F.when(in_b, F.col("clicks"))).alias("nb"),
        F.sum(F.when(in_b, x)).alias("sb"),
        F.sum(F.when(in_b, x * x)).alias("qb"),
    )
    return agg.select(
        *SERIES,
        F.col("wa").cast("int").alias("weeks_a"),
        rounded_ratio("sa", "na").alias("mean_a"),
        rounded_stddev_pop("na", "sa", "qa").alias("sd_a"),
        F.floor(F.col("wa") * 100 / 26).cast("int").alias("confidence_a"),
        F.col("wb").cast("int").alias("weeks_b"),
        rounded_ratio("sb", "nb").alias("mean_b"),
        rounded_stddev_pop("nb", "sb", "qb").alias("sd_b"),
        F.floor(F.col("wb") * 100 / 25).cast("int").alias("confidence_b"),
    )


def baseline_stats(spark: SparkSession, folder: str, week_ord: int = STANDARD_WEEK) -> DataFrame:
    """Baseline statistics per series for one as-of week over both baseline windows."""
    w = Warehouse(spark, folder)
    return two_window_baseline(rollup_weekly_clicks(_clicks_on(w, _baseline_weeks(week_ord)), w.calendar()), week_ord)


def rolling_baseline_all_weeks(spark: SparkSession, folder: str) -> DataFrame:
    """The 26-week trailing baseline of every series for every calendar week.

    The output is inherently 26 rows per weekly row (one per later week
    whose baseline it falls in); the week bridge is broadcast and bounded
    by calendar weeks x 26.
    """
    w = Warehouse(spark, folder)
    calendar = w.calendar()
    weeks = resolve(calendar.select("week_ord").distinct().withColumn("date_ord", F.lit(None).cast("int")), WEEK)
    weekly = rollup_weekly_clicks(w.clicks(), calendar)
    stats = baseline_statistics(baseline_moments(weekly, weeks, UNDERPERFORMING_DAILY), 26)
    return stats.select(
        "week_ord",
        *SERIES,
        F.col("b_weeks").cast("int").alias("weeks"),
        F.col("b_mean").alias("mean_clicks_per_week"),
        F.col("b_sd").alias("stdev_per_week"),
        F.col("b_confidence").alias("confidence"),
    )


# ---------------------------------------------------------------- coverage


def series_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """How much history backs each series: span, active days and weeks, rows and clicks."""
    w = Warehouse(spark, folder)
    usable = usable_rows(w.clicks(), w.calendar(), columns=("date_ord", "week_ord", "calendar_date"))
    weekly = usable.groupBy(*SERIES, "week_ord").agg(
        F.min("calendar_date").alias("first_date"),
        F.max("calendar_date").alias("last_date"),
        F.count_distinct("date_ord").alias("days"),
        F.count(F.lit(1)).alias("rows"),
        F.sum("clicks").alias("clicks"),
    )
    return weekly.groupBy(*SERIES).agg(
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.sum("days").alias("days"),
        F.count(F.lit(1)).alias("weeks"),
        F.sum("rows").alias("rows"),
        F.sum("clicks").alias("clicks"),
        F.max("clicks").alias("max_week_clicks"),
    )


def manufacturer_weekly_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly click totals per manufacturer, with the number of its parts active that week.

    Rolled up from the series x week grain, where each row is one active
    part, so no distinct count is needed even for the largest manufacturer.
    """
    weekly = weekly_clicks(spark, folder)
    return weekly.groupBy("mfr_name", "week_ord").agg(
        F.sum("clicks").alias("clicks"), F.count(F.lit(1)).alias("parts"), F.sum("rows").alias("rows")
    )


def confidence_histogram(spark: SparkSession, folder: str, as_of: dt.date | str = STANDARD_AS_OF) -> DataFrame:
    """Series per baseline coverage level at one as-of day, and how many of them were flagged."""
    w = Warehouse(spark, folder)
    periods = _as_of(w, as_of)
    rollup = prepare_rollup(w.clicks(), w.calendar(), [(periods, UNDERPERFORMING_DAILY)])
    week = periods.min_week if periods.min_week is not None else -(10**6)
    clicks = _clicks_on(w, _baseline_weeks(week))
    base = two_window_baseline(rollup_weekly_clicks(clicks, w.calendar()), week).filter(F.col("mfr_name").isNotNull())
    flagged = detect(rollup, periods, UNDERPERFORMING_DAILY).select(*SERIES, F.lit(1).alias("flag"))
    return (
        base.join(flagged, list(SERIES), "left")
        .groupBy(F.col("confidence_a").alias("confidence"))
        .agg(F.count(F.lit(1)).alias("series"), F.count("flag").alias("flagged"))
        .withColumn("confident", F.col("confidence") >= 50)
    )


def silent_series(spark: SparkSession, folder: str, as_of: dt.date | str = STANDARD_AS_OF) -> DataFrame:
    """Well-covered series with no usable row in the 28 days before the as-of day.

    The underperforming detector can never flag them: it needs a recent row.
    """
    w = Warehouse(spark, folder)
    p = _as_of(w, as_of)
    d = p.min_day if p.min_day is not None else -(10**6)
    wk = p.min_week if p.min_week is not None else -(10**6)
    # A well-covered series was last active within its baseline, so older rows don't matter.
    clicks = _clicks_on(w, F.col("week_ord").between(wk - 26, wk))
    usable = usable_rows(clicks, w.calendar(), require_name=True, columns=("date_ord", "week_ord", "calendar_date"))
    base = two_window_baseline(
        usable.groupBy(*SERIES, "week_ord").agg(F.sum("clicks").alias("clicks")), wk
    ).filter(F.col("confidence_a") >= 50)
    activity = usable.groupBy(*SERIES).agg(
        F.count(F.when(F.col("date_ord").between(d - 28, d - 1), 1)).alias("recent_rows"),
        F.max(F.when(F.col("date_ord") < d - 28, F.col("calendar_date"))).alias("last_active_date"),
    )
    return (
        base.join(activity, list(SERIES))
        .filter(F.col("recent_rows") == 0)
        .select(
            *SERIES,
            F.col("mean_a").alias("historic_mean_clicks_per_week"),
            F.col("sd_a").alias("historic_stdev_per_week"),
            F.col("confidence_a").alias("confidence"),
            "last_active_date",
        )
    )


def new_series(spark: SparkSession, folder: str, as_of: dt.date | str = STANDARD_AS_OF) -> DataFrame:
    """Series active in the last seven days with no row in the trending baseline weeks.

    The trending detector can never flag them: it needs a baseline row.
    """
    w = Warehouse(spark, folder)
    p = _as_of(w, as_of)
    d = p.min_day if p.min_day is not None else -(10**6)
    wk = p.min_week if p.min_week is not None else -(10**6)
    usable = usable_rows(w.clicks(), w.calendar(), require_name=True, columns=("date_ord", "week_ord", "calendar_date"))
    in7 = F.col("date_ord").between(d - 7, d - 1)
    agg = usable.groupBy(*SERIES).agg(
        F.count(F.when(in7, 1)).alias("recent_rows"),
        F.sum(F.when(in7, F.col("clicks"))).alias("clicks_7_days"),
        F.count(F.when(F.col("week_ord").between(wk - 26, wk - 2), 1)).alias("baseline_rows"),
        F.min("calendar_date").alias("first_date"),
        F.count(F.when(F.col("week_ord") < wk - 26, 1)).alias("prior_rows"),
    )
    return agg.filter((F.col("recent_rows") > 0) & (F.col("baseline_rows") == 0)).select(
        *SERIES, "clicks_7_days", "first_date", "prior_rows"
    )


def late_row_report(spark: SparkSession, folder: str) -> DataFrame:
    """How late click records arrive, per calendar week of the clicks.

    ``lag_days`` is the UTC load date minus the click day.  Grouping by week
    collapses map-side to at most one row per week per task.
    """
    w = Warehouse(spark, folder)
    rows = attach_calendar(w.clicks(), w.calendar(), ("week_ord", "calendar_date"))
    lag = (unix_day("loaded_at") - F.unix_date("calendar_date")).alias("lag_days")
    rows = rows.select("week_ord", "clicks", "loaded_at", lag)
    late = F.col("lag_days") > 2
    return rows.groupBy("week_ord").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(late, 1)).alias("late_rows"),
        F.coalesce(F.sum(F.when(late, F.col("clicks"))), F.lit(0)).cast("long").alias("late_clicks"),
        F.max("lag_days").cast("int").alias("max_lag_days"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
