"""Row filters and column operators for cleaning extracted tables.

All predicates are built-in expressions (no Python per row), so they stay in
whole-stage code generation and run on every partition independently.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscore.functions.amounts import is_grouped_number
from spendscore.functions.names import normalize_names


def any_cell_contains(cells: Sequence[str], texts: Sequence[str]) -> Column:
    """True when any cell contains any of the texts (case-sensitive); NULL cells never match."""
    hits = [F.coalesce(F.col(c).contains(t), F.lit(False)) for c in cells for t in texts]
    return reduce(lambda a, b: a | b, hits)


def drop_header_rows(df: DataFrame, cells: Sequence[str], texts: Sequence[str]) -> DataFrame:
    """Drop rows where any cell contains any of the header texts."""
    return df.filter(~any_cell_contains(cells, texts))


def keep_numeric_rows(df: DataFrame, column: str) -> DataFrame:
    """Keep rows whose cell is all ASCII digits once commas are removed."""
    return df.filter(is_grouped_number(column))


def all_blank(cells: Sequence[str]) -> Column:
    """True when every cell is NULL."""
    return reduce(lambda a, b: a & b, [F.col(c).isNull() for c in cells])


def drop_blank_rows(df: DataFrame, cells: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with every (given) cell NULL."""
    return df.filter(~all_blank(list(cells or df.columns)))


def drop_incomplete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows missing any of the columns (NULL or NaN)."""
    return df.dropna(subset=list(columns))


def filter_equal(df: DataFrame, conditions: dict[str, object]) -> DataFrame:
    """Keep rows matching every ``column == value`` (pushed into the Parquet scan)."""
    cond = reduce(lambda a, b: a & b, [F.col(c) == F.lit(v) for c, v in conditions.items()])
    return df.filter(cond)


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Rename every column with :func:`spendscore.functions.normalize_names`."""
    return df.toDF(*normalize_names(df.columns))


def assign_column_names(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Name columns by position; extra columns keep their names, missing ones are added as NULL."""
    cols = [F.col(f"`{c}`").alias(n) for c, n in zip(df.columns, names)]
    cols += [F.col(f"`{c}`") for c in df.columns[len(names):]]
    cols += [F.lit(None).cast("string").alias(n) for n in names[len(df.columns):]]
    return df.select(*cols)


def rename_columns(df: DataFrame, mapping: dict[str, str], strict: bool = False) -> DataFrame:
    """Rename columns; an absent source name is ignored unless ``strict``."""
    if strict:
        missing = [c for c in mapping if c not in df.columns]
        if missing:
            raise ValueError(f"columns not found: {missing}")
    return df.withColumnsRenamed(mapping)


def union_by_position(frames: Sequence[DataFrame]) -> DataFrame:
    """Append frames by column position, padding narrower frames with NULL columns."""
    names = [f"c{i}" for i in range(max(len(f.columns) for f in frames))]
    padded = [assign_column_names(f, names) for f in frames]
    return reduce(lambda a, b: a.unionByName(b), padded)


def union_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """Append frames by column name; a column missing from a frame becomes NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
