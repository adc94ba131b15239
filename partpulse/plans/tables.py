"""Result tables: typed Parquet tables partitioned by period ordinal.

The four result tables hold flagged parts stamped with their as-of period.
Each is a Parquet folder partitioned by ``date_ord`` (daily tables) or
``week_ord`` (weekly tables), so appends, period replacement and readers
that filter one period all work per partition.  Rows are conformed to the
declared column types before writing; a value a declared type cannot hold
fails the whole write job, and a failed job commits no files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    ShortType,
    StringType,
    StructField,
    StructType,
)
from pyspark.errors import AnalysisException

from partpulse.functions.numeric import STAT, checked_decimal, checked_int
from partpulse.sources.shared import stored

POOR_DAY_TABLE = "poor_performing_parts_by_mfr_day"
TREND_DAY_TABLE = "trending_parts_by_mfr_day"
POOR_WEEK_TABLE = "poor_performing_parts_by_mfr_week"
TREND_WEEK_TABLE = "trending_parts_by_mfr_week"

_DEC = DecimalType(8, 4)

_DAY_PREFIX = [StructField("year", ShortType()), StructField("calendar_date", DateType()), StructField("date_ord", IntegerType())]
_WEEK_PREFIX = [StructField("year", ShortType()), StructField("week_desc", StringType()), StructField("week_ord", IntegerType())]
_POOR = [
    StructField("mfr_name", StringType()),
    StructField("part_number", StringType()),
    StructField("historic_mean_clicks_per_week", _DEC),
    StructField("historic_stdev_per_week", _DEC),
    StructField("confidence", IntegerType()),
    StructField("recent_mean_clicks_per_week", _DEC),
    StructField("recent_drop_in_clicks", IntegerType()),
    StructField("confidence_met", BooleanType()),
]
_TREND = [
    StructField("mfr_name", StringType()),
    StructField("part_number", StringType()),
    StructField("historic_mean_clicks", _DEC),
    StructField("historic_std_dev", _DEC),
    StructField("confidence", IntegerType()),
    StructField("clicks_this_week", IntegerType()),
    StructField("delta_more_than_one_stddev", _DEC),
    StructField("confidence_met", BooleanType()),
]

SCHEMAS: dict[str, StructType] = {
    POOR_DAY_TABLE: StructType(_DAY_PREFIX + _POOR),
    TREND_DAY_TABLE: StructType(_DAY_PREFIX + _TREND),
    POOR_WEEK_TABLE: StructType(_WEEK_PREFIX + _POOR),
    TREND_WEEK_TABLE: StructType(_WEEK_PREFIX + _TREND),
}
#: The same tables for clicks and deviations of 10,000 and more.
WIDE_SCHEMAS = {
    name: StructType([StructField(f.name, STAT if f.dataType == _DEC else f.dataType) for f in schema]) for name, schema in SCHEMAS.items()
}
PERIOD_COLUMN = {
    POOR_DAY_TABLE: "date_ord",
    TREND_DAY_TABLE: "date_ord",
    POOR_WEEK_TABLE: "week_ord",
    TREND_WEEK_TABLE: "week_ord",
}


def conform(df: DataFrame, schema: StructType, by_position: bool = False) -> DataFrame:
    """Cast ``df`` to ``schema``, failing on any value the declared type cannot hold.

    ``by_position`` matches columns by position, like an INSERT without a
    column list; otherwise by name.
    """
    if by_position:
        if len(df.columns) != len(schema.fields):
            raise ValueError(f"{len(df.columns)} columns cannot fill {len(schema.fields)} declared columns")
        df = df.toDF(*[f.name for f in schema.fields])
    cols = []
    for field in schema.fields:
        c = F.col(field.name)
        t = field.dataType
        if isinstance(t, DecimalType):
            cols.append(checked_decimal(c, t.precision, t.scale, field.name).alias(field.name))
        elif isinstance(t, IntegerType):
            cols.append(checked_int(c.cast("long"), field.name).alias(field.name))
        else:
            cols.append(c.cast(t).alias(field.name))
    return df.select(*cols)


class ResultTables:
    """The result tables of one warehouse, stored under ``root``, with the column types of ``schemas``."""

    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, StructType] = SCHEMAS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = schemas

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        try:
            self._stored(name)
            return True
        except AnalysisException:
            return False

    def read(self, name: str) -> DataFrame:
        """The table's rows in declared column order; a table never written reads as empty."""
        schema = self.schemas[name]
        try:
            df = self._stored(name)
        except AnalysisException:
            return self.spark.createDataFrame([], schema)
        return df.select(*[f.name for f in schema.fields])

    def _stored(self, name: str) -> DataFrame:
        return self.spark.read.schema(self.schemas[name]).parquet(self.path(name))

    def _write(self, name: str, rows: DataFrame, mode: str, dynamic: bool = False) -> None:
        # Rows of a period go to few files; a period with many rows is split over several tasks.
        col = PERIOD_COLUMN[name]
        writer = rows.hint("rebalance", F.col(col)).write.mode(mode).partitionBy(col)
        if dynamic:
            writer = writer.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.path(name))

    def replace(self, name: str, df: DataFrame) -> None:
        """Drop and recreate the table, then insert ``df``.

        The table is first recreated empty, then filled by one append job; if
        that job fails (for example on a type overflow) the table is left
        existing and empty.
        """
        schema = self.schemas[name]
        self._write(name, self.spark.createDataFrame([], schema), "overwrite")
        self.append(name, df)

    def append(self, name: str, df: DataFrame, by_position: bool = False) -> None:
        """Append ``df`` without deduplication, creating the table on first write.

        All periods of ``df`` are written by one job, so they land together or
        not at all.
        """
        self._write(name, conform(df, self.schemas[name], by_position), "append")

    def replace_periods(self, name: str, df: DataFrame, periods: list[int]) -> None:
        """Make each of ``periods`` hold exactly the rows of ``df`` for it.

        Only the partitions of these periods are written.  The new rows are
        computed before the table is touched; then periods with rows are
        overwritten together, and those that lost all their rows are emptied.
        """
        col = PERIOD_COLUMN[name]
        rows = stored(conform(df, self.schemas[name]), "period-rows")
        filled = {r[0] for r in rows.select(col).distinct().collect()}
        self._write(name, rows, "overwrite", dynamic=True)
        held = self._stored(name).where(F.col(col).isin(periods)).select(col).distinct().collect()
        for period in sorted({r[0] for r in held} - filled):
            self._empty_period(name, period)

    def _empty_period(self, name: str, period: int) -> None:
        col = PERIOD_COLUMN[name]
        nothing = self.spark.createDataFrame([], self.schemas[name]).drop(col)
        nothing.write.mode("overwrite").parquet(f"{self.path(name)}/{col}={period}")


class CatalogTables(ResultTables):
    """The result tables as tables of a catalog schema; each is created on its first write."""

    def __init__(self, spark: SparkSession, schema: str):
        super().__init__(spark, spark.catalog.getDatabase(schema).locationUri)
        self.schema = schema

    def _stored(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.schema}.{name}")

    def _write(self, name: str, rows: DataFrame, mode: str, dynamic: bool = False) -> None:
        table, col = f"{self.schema}.{name}", PERIOD_COLUMN[name]
        rows = rows.hint("rebalance", F.col(col))
        if dynamic and self.exists(name):
            # Only this setting keeps the other periods; catalog tables ignore the writer's option.
            setting = "spark.sql.sources.partitionOverwriteMode"
            before = self.spark.conf.get(setting)
            self.spark.conf.set(setting, "dynamic")
            try:
                rows.select(*self._stored(name).columns).write.insertInto(table, overwrite=True)
            finally:
                self.spark.conf.set(setting, before)
        else:
            rows.write.mode(mode).format("parquet").partitionBy(col).saveAsTable(table)

    def _empty_period(self, name: str, period: int) -> None:
        self.spark.sql(f"ALTER TABLE {self.schema}.{name} DROP PARTITION ({PERIOD_COLUMN[name]} = {period})")
