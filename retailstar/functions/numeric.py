"""Exact sums and rounded ratios.

Summing doubles gives totals that depend on partitioning, so a rerun on another
cluster shape can move a rounded percentage or break a tie differently. Measures
are therefore summed as wide decimals, which is exact and order independent, and
turned into doubles only at the end. Ratios are divided in decimal arithmetic and
rounded half away from zero.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal type a double measure is widened to before summing; sums of it widen
# to decimal(38, 10).
SUM_TYPE = "decimal(28,10)"
# Decimal type of ratio operands: 16 integer digits and 8 decimals.
RATIO_TYPE = "decimal(24,8)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact(c: Column | str) -> Column:
    """A measure widened to the decimal type used for exact summing."""
    return _col(c).cast(SUM_TYPE)


def exact_sum(c: Column | str) -> Column:
    """Exact, partition-independent sum of a measure (NULL if all are NULL)."""
    return F.sum(exact(c))


def as_double(c: Column | str) -> Column:
    return _col(c).cast("double")


def rounded(c: Column | str, places: int) -> Column:
    """Round half away from zero; decimals round exactly, doubles by their shortest text."""
    return F.round(_col(c), places).cast("double")


def rounded_ratio(num: Column | str, den: Column | str, places: int,
                  scale: int = 1) -> Column:
    """round(num * scale / den, places), half away from zero, as a double.

    NULL when either side is NULL or the denominator is zero.
    """
    n = _col(num).cast(RATIO_TYPE)
    d = _col(den).cast(RATIO_TYPE)
    # Rounded on whole multiples of the denominator, so a quotient just below a tie never
    # becomes one: with k = scale * 10^places, the result is floor((2k|n| + |d|) / 2|d|) / 10^places.
    twice = F.abs(d) * F.lit(Decimal(2))
    total = F.abs(n) * F.lit(Decimal(2 * scale * 10 ** places)) + F.abs(d)
    whole = F.when(d != 0, (total - total % twice) / twice)
    signed = F.when((n < 0) != (d < 0), -whole).otherwise(whole)
    return signed.cast("double") / F.lit(float(10 ** places))


def percentage(num: Column | str, den: Column | str, places: int = 2) -> Column:
    """Rounded percentage num x 100 / den."""
    return rounded_ratio(num, den, places, scale=100)


def growth_pct(current: Column | str, previous: Column | str, places: int = 2) -> Column:
    """(current - previous) x 100 / previous, rounded; NULL for a zero previous."""
    return percentage(_col(current).cast(SUM_TYPE) - _col(previous).cast(SUM_TYPE),
                      previous, places)


def rounded_avg(total: Column | str, count: Column | str, places: int) -> Column:
    """An average rounded half away from zero from its exact sum and count."""
    return rounded_ratio(total, count, places)
