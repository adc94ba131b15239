"""The four demand-shift detectors as presets of one set-based plan.

For every as-of period and every series (manufacturer, part number):

1. sum clicks per series and calendar week over the baseline weeks; weeks
   with no rows are absent, never zero;
2. take the mean and population standard deviation of those weekly sums,
   each rounded to four places, and ``confidence`` = the truncated
   percentage of baseline weeks that have a row;
3. measure the recent window: the mean of up to four 7-day (or weekly)
   buckets for the underperforming detectors, the plain sum for trending;
4. keep series present in both windows whose recent measure lies strictly
   below ``mean - sd`` (underperforming) or strictly above ``mean + sd``
   (trending), and label them with the period.

A part that goes completely silent has no recent row and is therefore never
flagged underperforming; a part with no baseline row is never flagged
trending.  An explicit zero-click row does count.

The plan is the same for one period or thousands: each rolled-up row enters and
leaves the windows at known periods, and running sums per series over these few
changes give every window (see ``spans``).  So the rows are shuffled once, whatever
the number of periods, and only flagged spans are expanded to their periods.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partpulse.functions.numeric import INT_MAX, INT_MIN, STAT, checked_int, rounded_ratio, rounded_stddev_pop
from partpulse.functions.predicates import SERIES, TRAVERSAL, clean_manufacturer
from partpulse.operators.periods import DAY, WEEK, CalendarError, PeriodSet, offsets_bridge
from partpulse.operators.rollups import daily_rollup, usable_rows, weekly_rollup
from partpulse.operators.sizing import bounded_broadcast
from partpulse.operators.spans import by_series, each_period, standing

BELOW = "below"
ABOVE = "above"
BUCKET_MEAN = "bucket_mean"
TOTAL = "sum"


@dataclass(frozen=True)
class DetectorSpec:
    """Parameters of one detector.

    Offsets count back from the as-of ordinal and are inclusive: a baseline
    of ``(26, 1)`` covers weeks ``W-26 .. W-1``.  ``recent_unit`` is ``day``
    (offsets from the as-of day ordinal) or ``week`` (from the week ordinal).
    """

    name: str
    direction: str
    grain: str
    baseline_first: int
    baseline_last: int
    divisor: int
    recent_unit: str
    recent_first: int
    recent_last: int
    measure: str
    bucket_len: int = 1
    sigmas: int = 1
    threshold: int = 50
    name_pattern: str | None = TRAVERSAL
    declining_only: bool = False

    @property
    def buckets(self) -> int:
        span = self.recent_first - self.recent_last + 1
        return span // self.bucket_len if self.measure == BUCKET_MEAN else 1

    @property
    def body(self) -> tuple[str, ...]:
        return POOR_BODY if self.direction == BELOW else TREND_BODY

    @property
    def prefix(self) -> tuple[str, ...]:
        return DAY_PREFIX if self.grain == DAY else WEEK_PREFIX

    @property
    def columns(self) -> tuple[str, ...]:
        return self.prefix + self.body


DAY_PREFIX = ("year", "calendar_date", "date_ord")
WEEK_PREFIX = ("year", "week_desc", "week_ord")
POOR_BODY = (
    "mfr_name",
    "part_number",
    "historic_mean_clicks_per_week",
    "historic_stdev_per_week",
    "confidence",
    "recent_mean_clicks_per_week",
    "recent_drop_in_clicks",
    "confidence_met",
)
TREND_BODY = (
    "mfr_name",
    "part_number",
    "historic_mean_clicks",
    "historic_std_dev",
    "confidence",
    "clicks_this_week",
    "delta_more_than_one_stddev",
    "confidence_met",
)

UNDERPERFORMING_DAILY = DetectorSpec(
    name="underperforming_daily",
    direction=BELOW,
    grain=DAY,
    baseline_first=26,
    baseline_last=1,
    divisor=26,
    recent_unit=DAY,
    recent_first=28,
    recent_last=1,
    measure=BUCKET_MEAN,
    bucket_len=7,
)
TRENDING_DAILY = DetectorSpec(
    name="trending_daily",
    direction=ABOVE,
    grain=DAY,
    baseline_first=26,
    baseline_last=2,
    divisor=25,
    recent_unit=DAY,
    recent_first=7,
    recent_last=1,
    measure=TOTAL,
)
UNDERPERFORMING_WEEKLY = DetectorSpec(
    name="underperforming_weekly",
    direction=BELOW,
    grain=WEEK,
    baseline_first=26,
    baseline_last=1,
    divisor=26,
    recent_unit=WEEK,
    recent_first=4,
    recent_last=1,
    measure=BUCKET_MEAN,
    bucket_len=1,
    name_pattern=None,
)
TRENDING_WEEKLY = DetectorSpec(
    name="trending_weekly",
    direction=ABOVE,
    grain=WEEK,
    baseline_first=26,
    baseline_last=2,
    divisor=25,
    recent_unit=WEEK,
    recent_first=1,
    recent_last=1,
    measure=TOTAL,
)
DECLINING_UNDERPERFORMING_DAILY = replace(UNDERPERFORMING_DAILY, name="declining_underperforming", declining_only=True)

PRESETS = {
    s.name: s
    for s in (UNDERPERFORMING_DAILY, TRENDING_DAILY, UNDERPERFORMING_WEEKLY, TRENDING_WEEKLY)
}


# ---------------------------------------------------------------- planning


Plan = tuple[PeriodSet, "DetectorSpec"]


def needed_key_range(calendar: DataFrame, plans: list[Plan]) -> tuple[int, int]:
    """Inclusive ``date_key`` range that the windows of all ``plans`` touch.

    Computed from the calendar in one small job, so the fact scan gets a
    literal range filter it can push to Parquet.  Also fails when a date key
    in that range is repeated, since it would double every joined fact row.
    Empty period sets contribute nothing; with none left the range is empty.
    """
    touched: Column | None = None
    for periods, spec in plans:
        if periods.empty:
            continue
        base = F.col("week_ord").between(periods.min_week - spec.baseline_first, periods.max_week - spec.baseline_last)
        if spec.recent_unit == DAY:
            recent = F.col("date_ord").between(periods.min_day - spec.recent_first, periods.max_day - spec.recent_last)
        else:
            recent = F.col("week_ord").between(periods.min_week - spec.recent_first, periods.max_week - spec.recent_last)
        cond = base | recent
        touched = cond if touched is None else touched | cond
    if touched is None:
        return (1, 0)
    row = (
        calendar.filter(touched)
        .agg(
            F.min("date_key").alias("lo"),
            F.max("date_key").alias("hi"),
            F.count(F.lit(1)).alias("n"),
            F.count_distinct("date_key").alias("keys"),
        )
        .first()
    )
    if row["n"] != row["keys"]:
        raise CalendarError("a date key occurs more than once in the calendar")
    if row["lo"] is None:
        return (1, 0)
    return (int(row["lo"]), int(row["hi"]))


@dataclass(frozen=True)
class Rollup:
    """The daily series rollup shared by several detectors and period sets."""

    daily: DataFrame
    name_pattern: str | None
    calendar: DataFrame

    @property
    def weekly(self) -> DataFrame:
        return weekly_rollup(self.daily)


def prepare_rollup(clicks: DataFrame, calendar: DataFrame, plans: list[Plan]) -> Rollup:
    """Scan the fact once for all ``plans``: usable rows in the touched range, rolled up by day.

    NULL manufacturer names are dropped before the shuffle (they can never
    match in the final join).  The name pattern is applied at the scan only
    when every detector uses it; otherwise each detector filters its copy.
    """
    patterns = {spec.name_pattern for _, spec in plans}
    shared = patterns.pop() if len(patterns) == 1 else None
    key_range = needed_key_range(calendar, plans)
    usable = usable_rows(clicks, calendar, key_range, name_pattern=shared, require_name=True)
    return Rollup(by_series(daily_rollup(usable)), shared, calendar)


# ---------------------------------------------------------------- windows


def baseline_moments(weekly: DataFrame, periods: PeriodSet, spec: DetectorSpec) -> DataFrame:
    """Baseline moments per (as-of week, series): weeks with a row, and exact sums.

    Returns ``week_ord`` (the as-of week), the series, ``b_weeks`` (weekly
    rows, including all-NULL weeks), ``b_n`` (non-NULL sums), ``b_total`` and
    ``b_squares``.

    Windows of different as-of weeks overlap, so a weekly row is added to a
    running sum in the first as-of week whose baseline holds it and taken out
    again after the last one.  Two rows per weekly row are shuffled, whatever
    the length of the window.  Between two changes the moments stand for every
    as-of week.
    """
    wide = F.col("clicks").cast("decimal(38,0)")
    weekly = weekly.select(*SERIES, "week_ord", F.lit(1).alias("w"), F.col("clicks").isNotNull().cast("int").alias("n"), wide.alias("t"), (wide * wide).alias("q"))
    sums = [F.sum(c).alias(name) for c, name in (("w", "b_weeks"), ("n", "b_n"), ("t", "b_total"), ("q", "b_squares"))]
    if periods.min_week == periods.max_week:
        in_window = F.col("week_ord").between(periods.min_week - spec.baseline_first, periods.min_week - spec.baseline_last) if periods.count else F.lit(False)
        return weekly.where(in_window).groupBy(*SERIES).agg(*sums).withColumn("week_ord", F.lit(periods.min_week).cast("int"))

    signed = lambda at, sign: F.struct((F.col("week_ord") + at).alias("since"), *[(F.col(c) * sign).alias(c) for c in "wntq"])
    changes = weekly.select(*SERIES, F.inline(F.array(signed(spec.baseline_last, 1), signed(spec.baseline_first + 1, -1))))
    ordered = Window.partitionBy(*SERIES).orderBy("since")
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = changes.select(*SERIES, "since", F.lead("since").over(ordered).alias("until"), *[F.sum(c).over(so_far).alias(c) for c in "wntq"])
    # Of the changes in one week, only the last has a span of its own.
    first, last = F.greatest("since", F.lit(periods.min_week)), F.least(F.col("until") - 1, F.lit(periods.max_week))
    standing = running.where((F.col("w") > 0) & (first <= last)).withColumn("week_ord", F.explode(F.sequence(first, last)))
    asked = bounded_broadcast(periods.frame.select("week_ord").distinct(), periods.count)
    return standing.join(asked, "week_ord", "left_semi").select("week_ord", *SERIES, *[F.col(c).alias(name) for c, name in zip("wntq", ("b_weeks", "b_n", "b_total", "b_squares"))])


def baseline_statistics(moments: DataFrame, divisor: int) -> DataFrame:
    """Rounded mean and sd plus confidence from baseline moments."""
    return moments.select(
        "*",
        rounded_ratio("b_total", "b_n").alias("b_mean"),
        rounded_stddev_pop("b_n", "b_total", "b_squares").alias("b_sd"),
        F.floor(F.col("b_weeks") * 100 / F.lit(divisor)).cast("int").alias("b_confidence"),
    )


def recent_measure(source: DataFrame, periods: PeriodSet, spec: DetectorSpec, visible_from: str | None = None) -> DataFrame:
    """The recent measure per (period key, series), in one aggregation.

    ``source`` is the daily rollup for a day window and the weekly rollup
    for a week window.  Bucket sums are conditional sums inside a single
    ``groupBy``, so the recent side needs one shuffle whatever the number of
    buckets.  Output columns: the period key, the series, and either
    ``r_total`` (sum) or ``r_mean``/``r_drop`` (bucket mean).  With
    ``visible_from``, a source row counts for a period only when that column
    (the first period whose run could see the row) is at most the period.
    """
    ord_col = "date_ord" if spec.recent_unit == DAY else "week_ord"
    key = periods.key
    anchors = periods.frame.select(F.col(ord_col).alias("anchor"), F.col(key).alias("period"))
    bridge = offsets_bridge(
        anchors, "anchor", ord_col, spec.recent_first, spec.recent_last, bucket_len=spec.bucket_len, carry=("period",)
    )
    bound = periods.count * (spec.recent_first - spec.recent_last + 1)
    extra = [visible_from] if visible_from else []
    joined = source.select(*SERIES, ord_col, "clicks", *extra).join(bounded_broadcast(bridge, bound), ord_col)
    if visible_from:
        joined = joined.filter(F.col(visible_from) <= F.col("period"))
    if spec.measure == TOTAL:
        return joined.groupBy(F.col("period").alias(key), *SERIES).agg(F.sum("clicks").alias("r_total"))
    sums = [F.sum(F.when(F.col("bucket") == i, F.col("clicks"))).alias(f"r_b{i}") for i in range(spec.buckets)]
    agg = joined.groupBy(F.col("period").alias(key), *SERIES).agg(*sums)
    cols = [F.col(f"r_b{i}") for i in range(spec.buckets)]
    present = sum((c.isNotNull().cast("int") for c in cols), F.lit(0))
    total = sum((F.coalesce(c.cast("decimal(38,0)"), F.lit(0)) for c in cols), F.lit(0).cast("decimal(38,0)"))
    first = F.coalesce(*cols)
    last = F.coalesce(*reversed(cols))
    return agg.select(
        key,
        *SERIES,
        rounded_ratio(total, present).alias("r_mean"),
        (first - last).alias("r_drop"),
    )


# ---------------------------------------------------------------- detector


def _labels(periods: PeriodSet, spec: DetectorSpec) -> DataFrame:
    if spec.grain == DAY:
        return periods.frame.select("date_ord", "calendar_date", "year", "week_ord")
    return periods.frame.select("week_ord", "week_desc", "year")


def detect(rollup: Rollup, periods: PeriodSet, spec: DetectorSpec, narrow: bool = True) -> DataFrame:
    """Flagged rows of ``spec`` for every period, with statistics as ``decimal(18,4)``.

    Columns are the period labels followed by the detector body, in the
    order of the result tables.  With ``narrow`` (the default) the click
    count and drop are ``int`` and a value beyond int fails the job; without
    it they stay ``bigint`` so an overflow check can report them instead.
    """
    return flag_rows(detect_spans(rollup, periods, spec), periods, spec, narrow)


def detect_spans(rollup: Rollup, periods: PeriodSet, spec: DetectorSpec) -> DataFrame:
    """``flagged_spans`` of every series."""
    if periods.grain != spec.grain:
        raise ValueError(f"{spec.name} runs on {spec.grain} periods, got {periods.grain}")
    daily = rollup.daily
    if spec.name_pattern and rollup.name_pattern != spec.name_pattern:
        daily = daily.filter(clean_manufacturer(pattern=spec.name_pattern))
    return flagged_spans(standing(daily, rollup.calendar, periods, [spec], flags_only=True), spec)


def flagged_spans(spans: DataFrame, spec: DetectorSpec) -> DataFrame:
    """Those ``standing`` statistics that ``spec`` flags, from ``since`` to ``until``.

    The band is tested once for each span, not for each of its periods.  Trending totals
    that don't fit in an int are kept, since ``flags_that_fit`` must fail on them.
    """
    spans = spans.withColumnsRenamed({c: c.replace("r0_", "r_") for c in spans.columns})
    kept = outside_band(spec)
    if spec.direction == ABOVE:
        spans = spans.withColumn("delta", (F.col("r_total") - (F.col("b_mean") + F.col("b_sd") * spec.sigmas)).cast(STAT))
        kept = kept | ~F.col("r_total").between(INT_MIN, INT_MAX)
    elif spec.declining_only:
        kept = kept & (F.col("r_drop") > 0)
    return spans.where(kept).withColumn("confidence_met", F.col("b_confidence") >= spec.threshold)


def flags_that_fit(flagged: DataFrame, spec: DetectorSpec, narrow: bool = True) -> DataFrame:
    """The flags among ``flagged_spans``; with ``narrow``, a trending total beyond int fails the job."""
    if spec.direction == BELOW:
        return flagged
    fits = checked_int("r_total", "clicks_this_week").isNotNull() if narrow else F.lit(True)
    return flagged.where(fits & (F.col("delta") > 0))


def flag_rows(flagged: DataFrame, periods: PeriodSet, spec: DetectorSpec, narrow: bool = True) -> DataFrame:
    """The result rows of ``flagged_spans``: one for each of ``periods``."""
    labels = bounded_broadcast(_labels(periods, spec), periods.count)
    rows = flags_that_fit(each_period(flagged, labels, periods.key), spec, narrow)
    as_int = checked_int if narrow else (lambda c, what: F.col(c))
    if spec.direction == BELOW:
        recent = [F.col("r_mean"), as_int("r_drop", "recent_drop_in_clicks")]
    else:
        recent = [as_int("r_total", "clicks_this_week"), F.col("delta")]
    values = [*map(F.col, (*SERIES, "b_mean", "b_sd", "b_confidence")), *recent, F.col("confidence_met")]
    return rows.select(*spec.prefix, *[v.alias(name) for v, name in zip(values, spec.body)])


def outside_band(spec: DetectorSpec) -> Column:
    """Whether the recent measure lies beyond the baseline's band, on the side that ``spec`` reports."""
    width = F.col("b_sd") * spec.sigmas
    if spec.direction == BELOW:
        return F.col("b_mean") - width > F.col("r_mean")
    return F.col("r_total") > F.col("b_mean") + width


def run_detector(clicks: DataFrame, calendar: DataFrame, periods: PeriodSet, spec: DetectorSpec) -> DataFrame:
    """Scan, roll up and detect for one spec."""
    return detect(prepare_rollup(clicks, calendar, [(periods, spec)]), periods, spec)


def run_detectors(clicks: DataFrame, calendar: DataFrame, plans: list[Plan], narrow: bool = True) -> list[DataFrame]:
    """Several detectors over one shared fact scan and rollup, one result per plan."""
    rollup = prepare_rollup(clicks, calendar, plans)
    return [detect(rollup, periods, spec, narrow) for periods, spec in plans]


def run_spans(clicks: DataFrame, calendar: DataFrame, plans: list[Plan]) -> list[DataFrame]:
    """Like ``run_detectors``, but the flags as spans of periods (see ``flags_that_fit``)."""
    rollup = prepare_rollup(clicks, calendar, plans)
    return [flags_that_fit(detect_spans(rollup, periods, spec), spec) for periods, spec in plans]
