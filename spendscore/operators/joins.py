"""Key joins between per-unit tables.

The per-unit tables are all aggregated by the same key, so they arrive
hash-partitioned on it and the joins below need no further shuffle; adaptive
execution turns a join into a broadcast at run time when one side proves small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_required(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner equi-join; the key columns appear once, first."""
    return left.join(right, list(keys), "inner")


def join_optional(left: DataFrame, rights: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Chain of left equi-joins; rows without a match get NULLs."""
    out = left
    for right in rights:
        out = out.join(right, list(keys), "left")
    return out


def key_coverage(left_keys: DataFrame, right_keys: DataFrame, key: str) -> DataFrame:
    """Keys found on one side only, with ``side`` = ``left_only`` or ``right_only``.

    Each input is a one-column frame of keys (duplicates and NULLs allowed);
    NULL keys are ignored.
    """
    lk = left_keys.filter(F.col(key).isNotNull()).groupBy(key).agg(F.lit(True).alias("__l"))
    rk = right_keys.filter(F.col(key).isNotNull()).groupBy(key).agg(F.lit(True).alias("__r"))
    both = lk.join(rk, key, "full_outer")
    side = F.when(F.col("__r").isNull(), F.lit("left_only")).when(F.col("__l").isNull(), F.lit("right_only"))
    return both.select(key, side.alias("side")).filter(F.col("side").isNotNull())
