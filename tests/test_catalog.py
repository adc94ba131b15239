"""The full history built from and into catalog tables."""

from __future__ import annotations

import uuid

import pytest
from partpulse.plans.tables import POOR_DAY_TABLE, POOR_WEEK_TABLE, TREND_DAY_TABLE, TREND_WEEK_TABLE
from partpulse.sources.tables import CatalogWarehouse, SchemaMismatch

DAYS, WEEKS, AS_OF = (4900, 4902), (439, 440), "1998-09-01"
SQL = {
    POOR_DAY_TABLE: "underperforming_days",
    TREND_DAY_TABLE: "trending_days",
    POOR_WEEK_TABLE: "underperforming_weeks",
    TREND_WEEK_TABLE: "trending_weeks",
}


@pytest.fixture
def schema(spark, sf001):
    """A new catalog schema that holds the sample fact and calendar under names of its own."""
    name = f"shop_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE SCHEMA {name}")
    spark.catalog.createTable(f"{name}.clicks", f"{sf001}/part_clicks.parquet", "parquet")
    spark.catalog.createTable(f"{name}.days", f"{sf001}/day_calendar.parquet", "parquet")
    yield name
    spark.sql(f"DROP SCHEMA {name} CASCADE")


def test_catalog_table_with_other_columns_fails(spark, schema):
    with pytest.raises(SchemaMismatch):
        CatalogWarehouse(spark, part_clicks=f"{schema}.days").clicks()
