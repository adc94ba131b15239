"""The shape of each series' weekly clicks: level shifts and profile classes.

Both jobs work on the weekly rollup and count each week without a row between a
series' first and last active week as zero clicks.  Everything after the rollup is
window functions partitioned by series (a series has at most one row per calendar
week, so no partition can grow with the raw data) and per-series aggregates.

* ``series_change_points`` compares the mean of the ``h`` weeks before each
  week with the mean of the ``h`` weeks from it on (a two-sample t score
  with a variance floor) and reports weeks whose score passes a threshold and
  is the largest within ``h`` weeks on either side.  Consecutive change
  points split the series into segments of stable level.
* ``series_profile_clusters`` summarizes each normalized profile with a few
  features (variation, trend, burst share, year-over-year correlation) and
  assigns the first class whose rule matches: sparse, bursty, declining,
  growing, seasonal, steady, else volatile.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from partpulse.functions.predicates import SERIES
from partpulse.operators.rollups import weekly_clicks as rollup_weekly_clicks
from partpulse.sources.tables import Warehouse

# Weeks on each side of a candidate change.
CHANGE_HALF_WINDOW = 8
# Minimum |t| score of a reported change.
CHANGE_THRESHOLD = 4.0
# Variance floor (clicks^2) so that flat stretches need a real move to count.
VARIANCE_FLOOR = 1.0

# Profile class rules.
MIN_ACTIVE_WEEKS = 8
BURST_SHARE = 0.2
TREND_PER_YEAR = 0.3
TREND_R2 = 0.3
SEASONAL_CORR = 0.5
STEADY_CV = 0.5


def filled_weekly(weekly: DataFrame) -> DataFrame:
    """Series x week clicks from each series' first to last active week, zero where absent or NULL.

    Each row also makes the empty weeks up to the next one, so the series stay in their partitions.
    """
    series = Window.partitionBy(*SERIES)
    following = F.lead("week_ord").over(series.orderBy("week_ord"))
    gaps = weekly.select(
        *SERIES,
        F.col("week_ord").alias("active_week"),
        "clicks",
        F.min("week_ord").over(series).alias("first_week"),
        F.max("week_ord").over(series).alias("last_week"),
        F.coalesce(following - 1, F.col("week_ord")).alias("until"),
    )
    grid = gaps.withColumn("week_ord", F.explode(F.sequence("active_week", "until")))
    clicks = F.when(F.col("week_ord") == F.col("active_week"), F.col("clicks"))
    return grid.select(*SERIES, "week_ord", "first_week", "last_week", F.coalesce(clicks, F.lit(0)).cast("double").alias("clicks"))


def change_points(filled: DataFrame, h: int = CHANGE_HALF_WINDOW, threshold: float = CHANGE_THRESHOLD) -> DataFrame:
    """Weeks where a series' level shifts, with the levels before and after and the t score."""
    by_week = Window.partitionBy(*SERIES).orderBy("week_ord")
    before = by_week.rangeBetween(-h, -1)
    after = by_week.rangeBetween(0, h - 1)
    x = F.col("clicks")
    scored = filled.select(
        *SERIES,
        "week_ord",
        "first_week",
        "last_week",
        (F.sum(x).over(before) / h).alias("level_before"),
        (F.sum(x).over(after) / h).alias("level_after"),
        (F.sum(x * x).over(before) / h).alias("sq_before"),
        (F.sum(x * x).over(after) / h).alias("sq_after"),
    ).filter((F.col("week_ord") - h >= F.col("first_week")) & (F.col("week_ord") + h - 1 <= F.col("last_week")))
    var = (
        (F.col("sq_before") - F.col("level_before") ** 2) + (F.col("sq_after") - F.col("level_after") ** 2)
    )
    denom = F.sqrt(F.greatest(var, F.lit(VARIANCE_FLOOR)) / h)
    scored = scored.withColumn("score", (F.col("level_after") - F.col("level_before")) / denom)
    strength = F.abs("score")
    peak = scored.select(
        "*",
        F.max(strength).over(by_week.rangeBetween(-h, -1)).alias("max_before"),
        F.max(strength).over(by_week.rangeBetween(1, h)).alias("max_after"),
    )
    is_peak = (
        (strength >= threshold)
        & (F.col("max_before").isNull() | (strength > F.col("max_before")))
        & (F.col("max_after").isNull() | (strength >= F.col("max_after")))
    )
    changes = peak.filter(is_peak)
    return changes.select(
        *SERIES,
        F.col("week_ord").alias("change_week"),
        F.row_number().over(by_week).alias("segment"),
        "level_before",
        "level_after",
        "score",
    )


def week_starts(calendar: DataFrame) -> DataFrame:
    """First calendar date of every week ordinal."""
    return calendar.groupBy("week_ord").agg(F.min("calendar_date").alias("change_date"))


def series_change_points(spark: SparkSession, folder: str) -> DataFrame:
    """Level shifts in every series' weekly clicks over the whole fact, dated by the week they start.

    ``segment`` numbers the segment that begins at the change (the segment
    before the first change is 0).
    """
    w = Warehouse(spark, folder)
    calendar = w.calendar()
    changes = change_points(filled_weekly(rollup_weekly_clicks(w.clicks(), calendar)))
    starts = week_starts(calendar)
    return changes.join(starts, changes.change_week == starts.week_ord, "left").select(
        *SERIES, "change_week", "change_date", "segment", "level_before", "level_after", "score"
    )


def profile_features(weekly: DataFrame) -> DataFrame:
    """Shape features of each series' weekly profile from its first to its last active week.

    Weeks without a row count as zero clicks.  They add nothing to the sums of clicks, and the
    sums over week numbers follow from the length of the profile, so no row is made for them.
    """
    series = Window.partitionBy(*SERIES)
    year_before = series.orderBy("week_ord").rangeBetween(-52, -52)
    rows = weekly.select(*SERIES, "week_ord", F.coalesce("clicks", F.lit(0)).cast("double").alias("clicks"))
    rows = rows.select(
        "*",
        F.min("week_ord").over(series).alias("first_week"),
        F.max("week_ord").over(series).alias("last_week"),
        F.sum("clicks").over(year_before).alias("year_ago"),
    )
    x, t = F.col("clicks"), (F.col("week_ord") - F.col("first_week")).cast("double")
    # The weeks that have one a year before them, and those that have one a year after.
    px, y = F.when(F.col("week_ord") - 52 >= F.col("first_week"), x), F.when(F.col("week_ord") + 52 <= F.col("last_week"), x)
    total = lambda value: F.coalesce(F.sum(value), F.lit(0.0))
    feats = rows.groupBy(*SERIES).agg(
        (F.max("last_week") - F.min("first_week") + 1).cast("long").alias("n"),
        F.count(F.lit(1)).alias("filled"),
        F.count(F.when(x != 0, 1)).alias("active_weeks"),
        F.sum(x).alias("sx"),
        F.sum(x * x).alias("sxx"),
        F.max(x).alias("highest"),
        F.sum(t * x).alias("stx"),
        total(px).alias("mx"),
        total(px * px).alias("mxx"),
        total(y).alias("my"),
        total(y * y).alias("myy"),
        total(x * F.col("year_ago")).alias("mxy"),
    )
    n = F.col("n").cast("double")
    feats = feats.withColumns({
        "peak": F.when(F.col("filled") < F.col("n"), F.greatest("highest", F.lit(0.0))).otherwise(F.col("highest")),
        "st": n * (n - 1) / 2,
        "stt": n * (n - 1) * (2 * n - 1) / 6,
        "m": F.greatest(F.col("n") - 52, F.lit(0)),
    })
    c = F.col
    # Moments give every statistic; zero spreads yield NULL instead of a division error.
    var_x = c("n") * c("sxx") - c("sx") * c("sx")
    var_t = c("n") * c("stt") - c("st") * c("st")
    cov_tx = c("n") * c("stx") - c("st") * c("sx")
    mean = F.try_divide(c("sx"), c("n"))
    cov_xy = c("m") * c("mxy") - c("mx") * c("my")
    spread_xy = (c("m") * c("mxx") - c("mx") * c("mx")) * (c("m") * c("myy") - c("my") * c("my"))
    return feats.select(
        *SERIES,
        c("n").cast("int").alias("span_weeks"),
        c("active_weeks").cast("int").alias("active_weeks"),
        c("sx").alias("total"),
        F.try_divide(F.sqrt(F.greatest(var_x, F.lit(0.0))) / c("n"), F.when(mean != 0, mean)).alias("cv"),
        F.try_divide(F.try_divide(cov_tx, F.when(var_t != 0, var_t)) * 52, F.when(mean != 0, mean)).alias("trend_per_year"),
        F.try_divide(cov_tx * cov_tx, F.when(var_t * var_x != 0, var_t * var_x)).alias("trend_r2"),
        F.try_divide(c("peak"), F.when(c("sx") != 0, c("sx"))).alias("peak_share"),
        F.when(c("m") >= 52, F.try_divide(cov_xy, F.when(spread_xy > 0, F.sqrt(spread_xy)))).alias("year_corr"),
    )


def classify(features: DataFrame) -> DataFrame:
    """Add ``profile``: the first class whose rule matches."""
    c = F.col
    label = (
        F.when((c("active_weeks") < MIN_ACTIVE_WEEKS) | (c("total") <= 0), "sparse")
        .when(c("peak_share") >= BURST_SHARE, "bursty")
        .when((c("trend_per_year") <= -TREND_PER_YEAR) & (c("trend_r2") >= TREND_R2), "declining")
        .when((c("trend_per_year") >= TREND_PER_YEAR) & (c("trend_r2") >= TREND_R2), "growing")
        .when(c("year_corr") >= SEASONAL_CORR, "seasonal")
        .when(c("cv") <= STEADY_CV, "steady")
        .otherwise("volatile")
    )
    return features.withColumn("profile", label)


def series_profile_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every series with its shape features and profile class, over the whole fact."""
    w = Warehouse(spark, folder)
    return classify(profile_features(rollup_weekly_clicks(w.clicks(), w.calendar())))
