"""Long/wide reshaping of indicator panels.

Pivots are written as conditional aggregates over an explicit list of
indicator values: one partial-aggregated shuffle, a schema that does not depend
on the data, and no extra job to discover the values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pivot_indicators(
    df: DataFrame,
    keys: Sequence[str],
    indicator: str,
    value: Column | str,
    columns: dict[str, str],
    agg: str = "max",
) -> DataFrame:
    """One row per key, one column per indicator (``indicator text -> column``).

    Each cell is the ``agg`` (``max`` or ``min``) of the non-NULL values of that
    key and indicator, so duplicates resolve the same way on every run; NULL
    where the key lacks the indicator. Rows with a NULL indicator are ignored,
    and keys with no indicator rows at all do not appear.
    """
    fn = {"max": F.max, "min": F.min}[agg]
    val = F.col(value) if isinstance(value, str) else value
    cells = [
        fn(F.when(F.col(indicator) == F.lit(text), val)).alias(out) for text, out in columns.items()
    ]
    return df.filter(F.col(indicator).isNotNull()).groupBy(*keys).agg(*cells)


def unpivot(
    df: DataFrame,
    ids: Sequence[str],
    measures: dict[str, Column | str],
    name_col: str,
    value_col: str,
) -> DataFrame:
    """Wide to long: one row per input row and measure (``label -> expression``).

    NULL values are kept as rows.
    """
    args: list[Column] = [F.lit(len(measures))]
    for label, expr in measures.items():
        args.append(F.lit(label))
        args.append(F.col(expr) if isinstance(expr, str) else expr)
    return df.select(*ids, F.stack(*args).alias(name_col, value_col))


def year_columns_to_rows(
    df: DataFrame,
    ids: dict[str, str],
    year_columns: dict[int, str],
    year_col: str = "year",
    value_col: str = "amount",
) -> DataFrame:
    """One row per input row and year column (``year -> column``), NULL amounts kept."""
    args: list[Column] = [F.lit(len(year_columns))]
    for year, c in year_columns.items():
        args.append(F.lit(int(year)))
        args.append(F.col(c).cast("double"))
    return df.select(
        *[F.col(src).alias(out) for out, src in ids.items()],
        F.stack(*args).alias(year_col, value_col),
    )
