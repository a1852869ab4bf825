"""Parsing of amounts printed as text.

Budget documents print money with comma groups (``8,029,370,014``), use ``-``
for nil, and the extraction sometimes fuses two amounts into one cell. These
helpers turn such text into numbers without ever throwing: anything that is not
a plain digit string becomes NULL, so one bad cell cannot fail a large job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendscore.functions.keys import strip_space

# \z is the very end; $ would also match before a final line break.
_DIGITS = r"\A[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _without_commas(text: Column | str) -> Column:
    return F.replace(_col(text).cast("string"), F.lit(","), F.lit(""))


def is_grouped_number(text: Column | str) -> Column:
    """True when the text, with commas removed, is one or more ASCII digits (NULL stays NULL)."""
    return _without_commas(text).rlike(_DIGITS)


def parse_amount(text: Column | str, nil_as_zero: bool = False) -> Column:
    """Comma-grouped text to double.

    Only an all-digit string (after removing commas) parses; ``-``, blanks,
    signs, decimals, fused amounts and NULL give NULL. With ``nil_as_zero`` the
    exact text ``-`` gives 0.0 instead.
    """
    digits = _without_commas(text)
    parsed = F.when(digits.rlike(_DIGITS), digits.cast("double"))
    if nil_as_zero:
        parsed = F.when(_col(text) == F.lit("-"), F.lit(0.0)).otherwise(parsed)
    return parsed


def parse_amount_exact(text: Column | str, nil_as_zero: bool = False) -> Column:
    """Like :func:`parse_amount` but to a 64-bit integer, for exact sums.

    Digit strings too long for a bigint give NULL rather than an error.
    """
    digits = _without_commas(text)
    parsed = F.when(digits.rlike(_DIGITS), digits.try_cast("bigint"))
    if nil_as_zero:
        parsed = F.when(_col(text) == F.lit("-"), F.lit(0).cast("bigint")).otherwise(parsed)
    return parsed


def split_first_space(text: Column | str) -> tuple[Column, Column]:
    """Split a cell at its first run of white space into two trimmed parts.

    ``'1,000 20'`` gives (``'1,000'``, ``'20'``); ``'7'`` gives (``'7'``, NULL);
    NULL gives (NULL, NULL). Anything after the first run stays in the second
    part, so no text is lost.
    """
    parts = F.split(strip_space(_col(text)), r"\s+", 2)
    return F.get(parts, 0), F.get(parts, 1)
