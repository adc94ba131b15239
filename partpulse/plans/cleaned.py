"""Daily detectors on a cleaned fact: one spelling for each name, and no doubled deliveries.

Spelling variants split the clicks of a part over several series, and records
delivered twice inflate them.  The comparison shows which flags come from such
faults and which hold without them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partpulse.functions.predicates import SERIES
from partpulse.plans.backfill import DAILY_RANGE, daily_flags, daily_results
from partpulse.plans.quality import folded
from partpulse.sources.tables import Warehouse

# Spark moves filters on deterministic results before the DISTINCT, where each record would be folded.
folded_once = F.pandas_udf(folded.func, folded.returnType).asNondeterministic()


def with_folded_names(rows: DataFrame, clicks: DataFrame) -> DataFrame:
    """``rows``, of series in ``clicks``, with manufacturer and part in folded form; each series is folded once.

    The series are read from the fact, so that ``rows`` aren't computed twice.
    """
    series = clicks.select(*SERIES).distinct()
    names = series.select(F.struct(*SERIES).alias("_raw"), *[folded_once(c).alias(f"_{c}") for c in SERIES])
    same = [F.col(c).eqNullSafe(F.col(f"_raw.{c}")) for c in SERIES]
    return rows.join(names, same).select(*[F.col(f"_{c}").alias(c) if c in SERIES else c for c in rows.columns])


def cleaned_clicks(clicks: DataFrame) -> DataFrame:
    """The fact with folded names; of rows that then agree in every column, one stays."""
    return with_folded_names(clicks, clicks).dropDuplicates()


def cleaned_series_detection(spark: SparkSession, folder: str, first_ord: int = DAILY_RANGE[0], last_ord: int = DAILY_RANGE[1]) -> DataFrame:
    """Series flagged on the cleaned fact, on the fact as it is, or on both."""
    warehouse = Warehouse(spark, folder)
    key = ["detector", "date_ord", *SERIES]
    raw = with_folded_names(daily_flags(daily_results(warehouse, first_ord, last_ord)), warehouse.clicks()).groupBy(key).agg(F.count(F.lit(1)).alias("raw_series"))
    results = daily_results(warehouse, first_ord, last_ord, clicks=cleaned_clicks(warehouse.clicks()))

    def flagged(detector: str, rows: DataFrame, mean: str, sd: str) -> DataFrame:
        return rows.select(F.lit(detector).alias("detector"), *key[1:], F.col(mean).alias("historic_mean"), F.col(sd).alias("historic_sd"), "confidence")

    cleaned = flagged("underperforming", results.underperforming, "historic_mean_clicks_per_week", "historic_stdev_per_week").unionByName(
        flagged("trending", results.trending, "historic_mean_clicks", "historic_std_dev")
    )
    return cleaned.join(raw, key, "full_outer").select(
        *key,
        F.col("confidence").isNotNull().alias("in_cleaned"),
        F.coalesce("raw_series", F.lit(0)).cast("long").alias("raw_series"),
        "historic_mean",
        "historic_sd",
        "confidence",
    )
