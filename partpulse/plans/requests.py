"""Operator refresh requests: validate them and turn them into as-of periods.

Requests name a grain (day or week) and a date range.  Valid ones expand to
the calendar days they cover; overlapping and repeated requests collapse to
each period once, so a whole queue of requests becomes one detector run
over one periods frame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partpulse.operators.detectors import UNDERPERFORMING_DAILY, run_detector
from partpulse.operators.periods import DAY, representative_days, resolve
from partpulse.sources.tables import Warehouse

GRAINS = ("day", "week")


def normalized_requests(requests: DataFrame) -> DataFrame:
    """``grain_norm`` (trimmed of Unicode white space, lower-cased, NULL unless day or week) and ``last_norm``."""
    trimmed = F.lower(F.regexp_replace(F.col("grain"), r"(?U)^\s+|\s+$", ""))
    return requests.select(
        "request_id",
        F.when(trimmed.isin(*GRAINS), trimmed).alias("grain_norm"),
        "first_date",
        F.coalesce("last_date", "first_date").alias("last_norm"),
    )


def covered_days(requests: DataFrame, calendar: DataFrame) -> DataFrame:
    """(request_id, calendar day row) for every calendar day inside each forward range.

    Each range is clipped to the calendar's first and last day before it is
    expanded, so a bogus range cannot generate more rows than the calendar
    has days; the expanded days then meet the calendar by an equi-join.
    """
    bounds = calendar.agg(F.min("calendar_date").alias("lo"), F.max("calendar_date").alias("hi")).first()
    if bounds["lo"] is None:
        return requests.sparkSession.createDataFrame([], "request_id bigint, calendar_date date, date_ord int, week_ord int")
    clipped = requests.filter(F.col("first_date").isNotNull() & (F.col("last_norm") >= F.col("first_date"))).select(
        "request_id",
        F.greatest("first_date", F.lit(bounds["lo"])).alias("lo"),
        F.least("last_norm", F.lit(bounds["hi"])).alias("hi"),
    ).filter(F.col("lo") <= F.col("hi"))
    days = clipped.select("request_id", F.explode(F.sequence("lo", "hi")).alias("calendar_date"))
    cal = calendar.select("calendar_date", "date_ord", "week_ord")
    return days.join(cal, "calendar_date")


def validate_requests(requests: DataFrame, calendar: DataFrame) -> DataFrame:
    """One row per request with its normalized grain and range, status and period count."""
    norm = normalized_requests(requests)
    days = covered_days(norm, calendar)
    per_request = days.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("days"), F.count_distinct("week_ord").alias("weeks")
    )
    out = norm.join(per_request, "request_id", "left")
    status = (
        F.when(F.col("grain_norm").isNull(), "bad_grain")
        .when(F.col("first_date").isNull(), "no_first_date")
        .when(F.col("last_norm") < F.col("first_date"), "reversed")
        .when(F.coalesce("days", F.lit(0)) == 0, "no_calendar_day")
        .otherwise("ok")
    )
    periods = F.when(status != "ok", F.lit(0)).when(F.col("grain_norm") == "day", F.col("days")).otherwise(F.col("weeks"))
    return out.select("request_id", "grain_norm", "first_date", "last_norm", status.alias("status"), periods.cast("int").alias("periods"))


def requested_periods_of(requests: DataFrame, calendar: DataFrame) -> DataFrame:
    """The distinct (grain, period_ord) pairs valid requests ask for, with how many requests cover each."""
    ok = validate_requests(requests, calendar).filter(F.col("status") == "ok").select("request_id", "grain_norm")
    days = covered_days(normalized_requests(requests), calendar).join(ok, "request_id")
    period = F.when(F.col("grain_norm") == "day", F.col("date_ord")).otherwise(F.col("week_ord"))
    periods = days.groupBy(F.col("grain_norm").alias("grain"), period.alias("period_ord")).agg(
        F.count_distinct("request_id").alias("requests")
    )
    firsts = representative_days(calendar).select(F.col("week_ord").alias("period_ord"), F.col("processing_date").alias("week_first"))
    day_dates = calendar.select(F.col("date_ord").alias("period_ord"), F.col("calendar_date").alias("day_date"))
    out = periods.join(day_dates, "period_ord", "left").join(firsts, "period_ord", "left")
    label = F.when(F.col("grain") == "day", F.col("day_date")).otherwise(F.col("week_first"))
    return out.select("grain", F.col("period_ord").cast("int"), label.alias("label_date"), "requests")


def refresh_request_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Every refresh request with its normalized grain and range, status and period count."""
    w = Warehouse(spark, folder)
    return validate_requests(w.requests(), w.calendar())


def requested_periods(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct as-of periods that valid refresh requests ask for."""
    w = Warehouse(spark, folder)
    return requested_periods_of(w.requests(), w.calendar())


def requested_daily_underperforming(spark: SparkSession, folder: str) -> DataFrame:
    """Daily underperforming results for every day valid requests ask for, each day once."""
    w = Warehouse(spark, folder)
    calendar = w.calendar()
    days = requested_periods_of(w.requests(), calendar).filter(F.col("grain") == "day").select(F.col("period_ord").alias("date_ord"))
    periods = calendar.join(days, "date_ord", "left_semi").select("date_ord", "calendar_date", "year", "week_ord", "week_desc")
    return run_detector(w.clicks(), calendar, resolve(periods, DAY), UNDERPERFORMING_DAILY)
