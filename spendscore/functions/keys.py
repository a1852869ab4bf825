"""Unit keys derived from free-text unit names.

Sources spell the same unit differently: upper or lower case, padding, a
trailing tab, a ``County`` suffix. ``unit_key`` folds those differences so the
sources join; ``compact_key`` additionally drops punctuation and inner spaces so
that spellings which still differ (``Red Bay`` and ``Redbay``) can be found.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White-space characters stripped from both ends of names and cells.
WHITE_SPACE = " \t\n\r\f\x0b"


def strip_space(text: Column) -> Column:
    """Remove leading and trailing white space of any kind (plain ``trim`` only drops spaces)."""
    return F.trim(text, F.lit(WHITE_SPACE))


def unit_key(name: Column | str, suffix: str = "county") -> Column:
    """Join key of a unit name.

    Lowercases, strips white space, removes one trailing ``' ' + suffix`` and
    strips again, so ``'  Foo County\\t'``, ``'FOO'`` and ``'foo county'`` all give
    ``'foo'``. A NULL name gives a NULL key. Plain string functions only (no
    regular expressions), since this runs on every row of every source.
    """
    col = F.col(name) if isinstance(name, str) else name
    folded = strip_space(F.lower(col))
    tail = f" {suffix}"
    cut = F.when(
        F.endswith(folded, F.lit(tail)), F.substring(folded, F.lit(1), F.length(folded) - F.lit(len(tail)))
    ).otherwise(folded)
    return strip_space(cut)


def letters_key(key: Column | str) -> Column:
    """The key with every character that is not a letter or digit of any script removed."""
    col = F.col(key) if isinstance(key, str) else key
    return F.regexp_replace(col, r"[^\p{L}\p{N}]", "")


def compact_key(key: Column | str) -> Column:
    """The key with every character that is not an ASCII letter or digit removed."""
    col = F.col(key) if isinstance(key, str) else key
    return F.regexp_replace(col, "[^A-Za-z0-9]", "")
