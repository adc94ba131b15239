"""Column-level helpers: exact decimal statistics, checked casts and row predicates."""

from partpulse.functions.numeric import (
    STAT,
    checked_decimal,
    checked_int,
    rounded_ratio,
    rounded_stddev_pop,
)
from partpulse.functions.predicates import (
    SERIES,
    TRAVERSAL,
    clean_manufacturer,
    day_cutoff_micros,
    has_part_number,
    unix_day,
    utc_date,
)

__all__ = [
    "STAT",
    "SERIES",
    "TRAVERSAL",
    "checked_decimal",
    "checked_int",
    "clean_manufacturer",
    "day_cutoff_micros",
    "has_part_number",
    "rounded_ratio",
    "rounded_stddev_pop",
    "unix_day",
    "utc_date",
]
