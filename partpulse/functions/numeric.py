"""Exact decimal helpers shared by the detectors.

Baseline and recent statistics are compared after rounding to four places,
and exact ties are common (two baseline weeks put mean +/- sd exactly on the
two observations).  Spark's ``avg`` and ``stddev_pop`` return doubles, so
these helpers work from exact integer moments instead and round half away
from zero, which is what the result tables expect.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType

STAT = DecimalType(18, 4)
WIDE = DecimalType(38, 0)
INT_MIN = -(2**31)
INT_MAX = 2**31 - 1


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rounded_ratio(num: Column | str, den: Column | str, scale: int = 4) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` places, exactly.

    ``num`` is an integer-valued sum, ``den`` a positive count.  Returns NULL
    when ``den`` is 0 or NULL or ``num`` is NULL.  The quotient is formed with
    integer arithmetic, so no intermediate rounding can create a false half.
    """
    num = _col(num).cast(WIDE)
    den = _col(den).cast(WIDE)
    unit = 10**scale
    two_den = den * F.lit(2)
    magnitude = F.abs(num) * F.lit(2 * unit).cast(WIDE) + den
    quotient = ((magnitude - F.pmod(magnitude, two_den)) / two_den).cast(WIDE)
    signed = F.when(num < 0, -quotient).otherwise(quotient)
    value = (signed / F.lit(unit)).cast(STAT)
    return F.when(den > 0, value)


def rounded_stddev_pop(n: Column | str, total: Column | str, squares: Column | str, scale: int = 4) -> Column:
    """Population standard deviation from exact moments, rounded to ``scale``.

    ``n`` is the count of non-NULL values, ``total`` their sum and ``squares``
    the sum of their squares.  The variance numerator ``n*squares - total^2``
    is exact; only the final square root is taken in double precision.
    """
    n = _col(n).cast(WIDE)
    numerator = n * _col(squares).cast(WIDE) - _col(total).cast(WIDE) * _col(total).cast(WIDE)
    root = F.sqrt(numerator.cast("double")) / n.cast("double")
    return F.when(n > 0, F.round(root, scale).cast(STAT))


def checked_int(c: Column | str, what: str) -> Column:
    """Narrow a long to int, failing the job instead of wrapping on overflow."""
    c = _col(c)
    return F.when(
        c.isNull() | c.between(INT_MIN, INT_MAX), c.cast(IntegerType())
    ).otherwise(F.raise_error(F.lit(f"{what} does not fit in int")).cast(IntegerType()))


def checked_decimal(c: Column | str, precision: int, scale: int, what: str) -> Column:
    """Cast to ``decimal(precision, scale)``, failing the job on overflow.

    The job fails the same way whether or not the session runs in ANSI mode.
    """
    c = _col(c)
    target = DecimalType(precision, scale)
    value = c.try_cast(target)
    return F.when(c.isNull() | value.isNotNull(), value).otherwise(
        F.raise_error(F.lit(f"{what} does not fit in decimal({precision},{scale})")).cast(target)
    )
