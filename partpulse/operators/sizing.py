"""Broadcast only what has a checked size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Calendar-derived tables (periods, window bridges) have at most one row per
# calendar day times the longest window (28 days), which stays far below this.
BROADCAST_ROW_LIMIT = 2_000_000


def bounded_broadcast(df: DataFrame, row_bound: int, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when its known row bound is under ``limit``.

    ``row_bound`` is an upper bound the caller derives from the calendar
    (for example periods x window length), not a guess.  Above the limit the
    frame is returned unmarked and Spark chooses a shuffle join instead.
    """
    return F.broadcast(df) if row_bound <= limit else df
