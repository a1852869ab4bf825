"""Comparison helpers: order-insensitive row multisets with a float tolerance."""

from __future__ import annotations

import math
from collections import Counter


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def as_multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_rows(spark_rows, ref_rows):
    a, b = as_multiset(spark_rows), as_multiset(ref_rows)
    if a != b:
        only_a = list((a - b).elements())[:5]
        only_b = list((b - a).elements())[:5]
        raise AssertionError(f"rows differ: {sum(a.values())} vs {sum(b.values())}\n"
                             f"only in Spark: {only_a}\nonly in the SQL result: {only_b}")
