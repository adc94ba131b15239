"""Data-quality jobs over the click fact and the calendar.

The detectors silently drop unusable rows (unknown date keys, missing part
numbers, NULL manufacturers) and count every repeated record.  These jobs
make that visible: per-check row counts, a quarantine split of the fact,
calendar fitness checks, and reports of unknown keys, repeats and
manufacturer-name variants.  Every check is an aggregation that combines
map-side, so a hot key or a large group of copies never lands whole in one
task.
"""

from __future__ import annotations

import unicodedata
from functools import reduce
from operator import or_

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from partpulse.functions.predicates import TRAVERSAL
from partpulse.sources.tables import CLICKS_SCHEMA, Warehouse
from partpulse.sources.shared import new_folder

FACT_COLUMNS = [f.name for f in CLICKS_SCHEMA.fields]

# Java regex classes with UNICODE_CHARACTER_CLASS, so \s covers Unicode white space.
BLANK = r"(?U)^\s+$"
PADDED = r"(?U)^\s|\s$"


def _known_keys(warehouse: Warehouse) -> DataFrame:
    keys = warehouse.calendar().select("date_key").distinct().withColumn("known", F.lit(True))
    return keys


def with_calendar_flag(warehouse: Warehouse, clicks: DataFrame | None = None) -> DataFrame:
    """Fact rows plus ``known``: whether the calendar has their date key."""
    fact = warehouse.clicks() if clicks is None else clicks
    return fact.join(_known_keys(warehouse), "date_key", "left").withColumn("known", F.coalesce("known", F.lit(False)))


def row_checks() -> dict:
    """Name and predicate of each row-level check; checks overlap and are counted independently."""
    return {
    "date_key_null": F.col("date_key").isNull(),
    "date_key_unknown": F.col("date_key").isNotNull() & ~F.col("known"),
    "part_number_null": F.col("part_number").isNull(),
    "part_number_empty": F.col("part_number") == "",
    "part_number_blank": (F.col("part_number") != "") & F.col("part_number").rlike(BLANK),
    "part_number_padded": F.col("part_number").rlike(PADDED) & ~F.col("part_number").rlike(BLANK),
    "mfr_name_null": F.col("mfr_name").isNull(),
    "mfr_name_traversal": F.col("mfr_name").contains(TRAVERSAL),
    "clicks_null": F.col("clicks").isNull(),
    "clicks_negative": F.col("clicks") < 0,
    }


def click_row_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Rows failing each data-quality check, with the share of all rows.

    Every check depends only on a row's own five values, so the fact is
    first grouped by all five columns (NULL equal to NULL); each check is
    then a weighted count over the groups, and ``repeated_row`` is the sum
    of group sizes beyond the first.  One scan, one shuffle.
    """
    w = Warehouse(spark, folder)
    groups = with_calendar_flag(w).groupBy(*FACT_COLUMNS, "known").agg(F.count(F.lit(1)).alias("n"))
    checks = row_checks()
    sums = [F.sum(F.when(cond, F.col("n")).otherwise(0)).alias(name) for name, cond in checks.items()]
    sums.append(F.sum(F.col("n") - 1).alias("repeated_row"))
    sums.append(F.sum("n").alias("rows_total"))
    totals = groups.agg(*sums).na.fill(0)
    names = list(checks) + ["repeated_row"]
    long = totals.unpivot(["rows_total"], names, "check", "rows")
    return long.select(
        "check",
        F.col("rows").cast("long").alias("rows"),
        F.col("rows_total").cast("long").alias("rows_total"),
        F.when(F.col("rows_total") > 0, F.col("rows") / F.col("rows_total")).otherwise(F.lit(0.0)).alias("share"),
    )


def quarantine_reason(known: str = "known"):
    """The first reason no detector can use a row, or NULL for a usable row."""
    return (
        F.when(F.col("date_key").isNull(), "date_key_null")
        .when(~F.col(known), "date_key_unknown")
        .when(F.nullif(F.col("part_number"), F.lit("")).isNull(), "part_number_missing")
        .when(F.col("mfr_name").isNull(), "mfr_name_null")
    )


def split_quarantine(warehouse: Warehouse, out_root: str) -> None:
    """Write the fact split into quarantined rows (with reason) and the clean remainder.

    One job writes both tables as the two partitions of ``out_root``
    (``outcome=quarantine`` and ``outcome=clean``), so the fact is scanned
    once and the two parts always come from the same read.
    """
    rows = with_calendar_flag(warehouse).withColumn("reason", quarantine_reason())
    rows = rows.withColumn("outcome", F.when(F.col("reason").isNull(), "clean").otherwise("quarantine"))
    rows.select(*FACT_COLUMNS, "reason", "outcome").write.mode("overwrite").partitionBy("outcome").parquet(out_root)


def read_outcome(spark: SparkSession, root: str, outcome: str) -> DataFrame:
    """One part of a split fact; empty where no row had that outcome."""
    schema = StructType([*CLICKS_SCHEMA.fields, StructField("reason", StringType()), StructField("outcome", StringType())])
    return spark.read.schema(schema).parquet(root).where(F.col("outcome") == outcome).drop("outcome")


def click_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows no detector can use, each with its reason; the clean rest is stored beside them."""
    root = new_folder(spark, "quarantine")
    split_quarantine(Warehouse(spark, folder), root)
    return read_outcome(spark, root, "quarantine")


def read_clean(spark: SparkSession, root: str) -> DataFrame:
    """The clean fact written by :func:`split_quarantine`, in the declared five columns."""
    return read_outcome(spark, root, "clean").drop("reason")


def calendar_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Violations of each calendar fitness check; all zero on a valid calendar.

    The ordinal-gap check orders the whole calendar in one window; the
    calendar holds one row per day, so that partition is small by nature.
    """
    cal = Warehouse(spark, folder).calendar()
    monday = F.date_sub(F.col("calendar_date"), F.pmod(F.dayofweek("calendar_date") + 5, 7))
    c = cal.withColumn("monday", monday).withColumn("rid", F.monotonically_increasing_id())
    by_key = Window.partitionBy("date_key")
    by_date = Window.partitionBy("calendar_date")
    by_monday = Window.partitionBy("monday")
    by_week = Window.partitionBy("week_ord")
    ordered = Window.orderBy("calendar_date", "date_ord", "rid")
    c = c.select(
        "*",
        (F.count(F.lit(1)).over(by_key) > 1).alias("date_key_repeated"),
        (F.count(F.lit(1)).over(by_date) > 1).alias("date_repeated"),
        (F.size(F.collect_set("week_ord").over(by_monday)) > 1).alias("split_a"),
        (F.size(F.collect_set("monday").over(by_week)) > 1).alias("split_b"),
        F.lag("date_ord").over(ordered).alias("prev_ord"),
    )
    checks = {
        "date_key_repeated": F.col("date_key_repeated"),
        "date_repeated": F.col("date_repeated"),
        "date_key_mismatch": F.col("date_key") != F.date_format("calendar_date", "yyyyMMdd").cast("long"),
        "date_ord_gap": F.col("prev_ord").isNotNull() & (F.col("date_ord") != F.col("prev_ord") + 1),
        "week_split": F.col("split_a") | F.col("split_b"),
        "year_mismatch": F.col("year") != F.year("calendar_date"),
        "week_desc_mismatch": F.col("week_desc") != F.concat(F.lit("Week of "), F.date_format("monday", "yyyy-MM-dd")),
        "null_value": reduce(or_, [F.col(x).isNull() for x in ("date_key", "calendar_date", "date_ord", "week_ord", "year", "week_desc")]),
    }
    counts = c.agg(*[F.count(F.when(F.coalesce(cond, F.lit(False)), 1)).alias(name) for name, cond in checks.items()])
    return counts.unpivot([], list(checks), "check", "violations").select("check", F.col("violations").cast("long"))


def unknown_date_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Fact date keys that match no calendar day, with the rows and clicks lost through them."""
    w = Warehouse(spark, folder)
    lost = w.clicks().join(_known_keys(w), "date_key", "left_anti")
    per_series = lost.groupBy("date_key", "mfr_name", "part_number").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("clicks").alias("clicks"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    return per_series.groupBy("date_key").agg(
        F.sum("rows").alias("rows"),
        F.sum("clicks").alias("clicks"),
        F.count(F.lit(1)).alias("series"),
        F.min("first_loaded_at").alias("first_loaded_at"),
        F.max("last_loaded_at").alias("last_loaded_at"),
    )


def repeated_row_report(spark: SparkSession, folder: str) -> DataFrame:
    """Records delivered more than once: same-load copies and later replays.

    Two-level aggregation (first per load time, then per record) keeps even
    a huge group of copies pre-aggregated on the map side.
    """
    keys = ["date_key", "mfr_name", "part_number", "clicks"]
    loads = Warehouse(spark, folder).clicks().groupBy(*keys, "loaded_at").agg(F.count(F.lit(1)).alias("n"))
    groups = loads.groupBy(*keys).agg(
        F.sum("n").alias("copies"),
        F.count(F.lit(1)).alias("loads"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    return groups.filter(F.col("copies") >= 2).select(
        *keys,
        "copies",
        "loads",
        (F.col("copies") - F.col("loads")).alias("same_load_extra"),
        "first_loaded_at",
        "last_loaded_at",
    )


def fold_name(name: str) -> str:
    """NFC, then full Unicode case folding, then trimmed and single-spaced white space."""
    return " ".join(unicodedata.normalize("NFC", name).casefold().split())


@F.pandas_udf(StringType())
def folded(names: pd.Series) -> pd.Series:
    """Folded names; each distinct name of a batch is folded once, and NULL stays NULL."""
    codes, distinct = pd.factorize(names)
    return pd.Series([*map(fold_name, distinct), None], dtype=object).take(codes)


def manufacturer_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Raw manufacturer names that differ only in case, white space or Unicode form.

    Names are first reduced to distinct values with their row counts (a
    map-side combined aggregation), so the Python folding helper only sees
    one row per distinct raw name.
    """
    names = (
        Warehouse(spark, folder)
        .clicks()
        .filter(F.col("mfr_name").isNotNull())
        .groupBy("mfr_name")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("folded_name", folded("mfr_name"))
    )
    variants = Window.partitionBy("folded_name")
    return (
        names.withColumn("variants", F.count(F.lit(1)).over(variants))
        .filter(F.col("variants") >= 2)
        .select("folded_name", "mfr_name", "rows", F.col("variants").cast("long"))
    )
