"""Input readers with declared schemas."""

from partpulse.sources.tables import (
    CALENDAR_SCHEMA,
    CLICKS_SCHEMA,
    REQUESTS_SCHEMA,
    SchemaMismatch,
    Warehouse,
    read_calendar,
    read_clicks,
    read_declared,
    read_requests,
    table_path,
)

__all__ = [
    "CALENDAR_SCHEMA",
    "CLICKS_SCHEMA",
    "REQUESTS_SCHEMA",
    "SchemaMismatch",
    "Warehouse",
    "read_calendar",
    "read_clicks",
    "read_declared",
    "read_requests",
    "table_path",
]
