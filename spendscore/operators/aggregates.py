"""Profiling and summary aggregates.

Each operator is a single aggregate over the input (partial aggregation on
every partition, a small final merge), reshaped to one row per column or
group afterwards. None of them collects rows to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



def distinct_count(column: Column | str) -> Column:
    """Exact number of distinct values with NULL counted as one value.

    ``count(DISTINCT x)`` skips NULL, so one is added when a NULL is present.
    """
    c = F.col(column) if isinstance(column, str) else column
    return F.count_distinct(c) + F.coalesce(F.max(F.when(c.isNull(), 1).otherwise(0)), F.lit(0))


def null_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per column: ``column_name``, ``null_count`` (NaN is not NULL), ``rows``."""
    columns = list(columns or df.columns)
    counts = [F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in columns]
    agg = df.agg(F.count(F.lit(1)).alias("__rows"), *counts)
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("null_count")) for c in columns]
    return agg.select(F.explode(F.array(*pairs)).alias("p"), F.col("__rows").alias("rows")).select(
        "p.column_name", "p.null_count", "rows"
    )


def summary_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per numeric column: n, mean, sample stddev (NULL when n < 2), min, max."""
    stats = []
    for c in columns:
        x = F.col(f"`{c}`").cast("double")
        stats.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.count(x).alias("n"),
                F.avg(x).alias("mean"),
                F.stddev_samp(x).alias("stddev"),
                F.min(x).alias("min"),
                F.max(x).alias("max"),
            ).alias(c)
        )
    return df.agg(F.array(*stats).alias("s")).select(F.explode("s").alias("s")).select("s.*")


def histogram(df: DataFrame, column: str, bins: int = 10) -> DataFrame:
    """Equal-width bins between the global min and max of the non-NULL values.

    Bin of x: ``floor((x - lo) / (hi - lo) * bins)``, capped at ``bins - 1`` so the
    maximum lands in the last bin; everything is bin 0 when lo = hi. One row per
    non-empty bin with its bounds and ``n_units``.
    """
    values = df.select(F.col(column).alias("__x")).filter(F.col("__x").isNotNull())
    lo, hi = values.select(F.min("__x")).scalar(), values.select(F.max("__x")).scalar()
    width = hi - lo
    raw_bin = F.floor(F.try_divide(F.col("__x") - lo, width) * F.lit(float(bins)))
    bin_col = F.least(F.coalesce(raw_bin, F.lit(0)), F.lit(bins - 1)).cast("int")
    counts = values.groupBy(bin_col.alias("bin")).agg(F.count(F.lit(1)).alias("n_units"))
    n = F.lit(float(bins))
    return counts.select(
        "bin",
        (lo + F.col("bin") * width / n).alias("lower"),
        (lo + (F.col("bin") + 1) * width / n).alias("upper"),
        "n_units",
    )


def pearson(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Pearson's r for each (x, y) pair over rows where both are non-NULL.

    r = covar_pop / (stddev_pop(x) * stddev_pop(y)); NULL when fewer than two
    complete rows or a deviation is zero. All pairs share one aggregate.
    """
    stats = []
    for x, y in pairs:
        both = F.col(x).isNotNull() & F.col(y).isNotNull()
        xv = F.when(both, F.col(x).cast("double"))
        yv = F.when(both, F.col(y).cast("double"))
        n = F.count(xv)
        sx, sy = F.stddev_pop(xv), F.stddev_pop(yv)
        r = F.when((n >= 2) & (sx != 0) & (sy != 0), F.try_divide(F.covar_pop(xv, yv), sx * sy))
        stats.append(F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"), n.alias("n"), r.alias("r")))
    return df.agg(F.array(*stats).alias("s")).select(F.explode("s").alias("s")).select("s.*")
