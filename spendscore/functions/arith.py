"""Null-safe ratios and row-wise means.

Spark runs with ANSI semantics, where dividing by zero raises. A unit with no
population or a zero budget must yield NULL, not fail the job, so every ratio
here goes through ``try_divide``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator as double; NULL when either is NULL or the denominator is 0."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def share_of_total(part: Column | str, whole: Column | str) -> Column:
    """Fraction of a row's total taken by one part (e.g. health budget over total budget)."""
    return ratio(part, whole)


def per_capita(amount: Column | str, population: Column | str) -> Column:
    """Amount per head of population."""
    return ratio(amount, population)


def rate_per_base(events: Column | str, population: Column | str, base: float) -> Column:
    """Events per ``base`` people: divides first, then multiplies."""
    return ratio(events, population) * F.lit(float(base))


def period_mean(columns: Sequence[Column | str]) -> Column:
    """Row-wise mean of the given columns as double; NULL when any of them is NULL.

    Values are widened to double before adding, left to right, so large counts
    cannot overflow.
    """
    cols = [_col(c).cast("double") for c in columns]
    total = cols[0]
    for c in cols[1:]:
        total = total + c
    return total / F.lit(float(len(cols)))
