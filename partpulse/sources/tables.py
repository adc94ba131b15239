"""Readers for the warehouse inputs, each with its declared schema.

The click fact, the day calendar and the refresh-request log are read from
Parquet (or any Spark-readable path) with a declared schema.  The file's
own schema is checked first, so a missing or mistyped column fails the job
instead of silently reading as NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

CLICKS_SCHEMA = StructType(
    [
        StructField("date_key", LongType()),
        StructField("mfr_name", StringType()),
        StructField("part_number", StringType()),
        StructField("clicks", LongType()),
        StructField("loaded_at", TimestampType()),
    ]
)

CALENDAR_SCHEMA = StructType(
    [
        StructField("date_key", LongType()),
        StructField("calendar_date", DateType()),
        StructField("date_ord", IntegerType()),
        StructField("week_ord", IntegerType()),
        StructField("year", ShortType()),
        StructField("week_desc", StringType()),
    ]
)

REQUESTS_SCHEMA = StructType(
    [
        StructField("request_id", LongType()),
        StructField("requested_at", TimestampType()),
        StructField("grain", StringType()),
        StructField("first_date", DateType()),
        StructField("last_date", DateType()),
    ]
)


class SchemaMismatch(ValueError):
    """A source lacks a declared column or stores it with another type."""


def _check(found: StructType, declared: StructType, source: str) -> None:
    have: dict[str, DataType] = {f.name: f.dataType for f in found.fields}
    for field in declared.fields:
        if field.name not in have:
            raise SchemaMismatch(f"{source}: column {field.name} is missing")
        if have[field.name] != field.dataType:
            raise SchemaMismatch(
                f"{source}: column {field.name} is {have[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )


def read_declared(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read ``path`` as Parquet with ``schema``, after checking the stored schema.

    The stored schema comes from the file footers, so no data is scanned for
    the check.  Only the declared columns are returned, in declared order.
    """
    _check(spark.read.parquet(path).schema, schema, path)
    return spark.read.schema(schema).parquet(path)


def read_clicks(spark: SparkSession, path: str) -> DataFrame:
    """The raw click fact: one row per delivered record, repeats included."""
    return read_declared(spark, path, CLICKS_SCHEMA)


def read_calendar(spark: SparkSession, path: str) -> DataFrame:
    """The day calendar that supplies day and week ordinals and labels."""
    return read_declared(spark, path, CALENDAR_SCHEMA)


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """The operator log of requested refreshes."""
    return read_declared(spark, path, REQUESTS_SCHEMA)


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as ``name.parquet`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_catalog_table(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """The declared columns of a catalog table, after checking its schema."""
    df = spark.table(table)
    _check(df.schema, schema, table)
    return df.select(*schema.names)


class Warehouse:
    """The three inputs of one warehouse folder, each read (and schema-checked) once."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._frames: dict[str, DataFrame] = {}

    def _get(self, name: str, schema: StructType) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self._read(name, schema)
        return self._frames[name]

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return read_declared(self.spark, table_path(self.folder, name), schema)

    def clicks(self) -> DataFrame:
        return self._get("part_clicks", CLICKS_SCHEMA)

    def calendar(self) -> DataFrame:
        return self._get("day_calendar", CALENDAR_SCHEMA)

    def requests(self) -> DataFrame:
        return self._get("refresh_requests", REQUESTS_SCHEMA)


class CatalogWarehouse(Warehouse):
    """The inputs as catalog tables: ``CatalogWarehouse(spark, part_clicks="sales.clicks", day_calendar="sales.days")``."""

    def __init__(self, spark: SparkSession, **tables: str):
        super().__init__(spark, "")
        self.tables = tables

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return read_catalog_table(self.spark, self.tables[name], schema)
