"""Work in a global order: ranks, ranks within groups, running totals and medians.

``row_number()`` over an unpartitioned window sends every row to one task. Here
the rows are range-partitioned on the full sort order instead (Spark samples
the sort keys to pick balanced cut points, and a unique tie-break column splits
even a heavily tied score across partitions), sorted within each partition, and
numbered by position. The layout is checkpointed once so that positions and the
per-partition counts come from the same materialised data; the counts (one row
per partition, a bounded table) are summed into offsets and broadcast back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendscore.session import checkpoint_dir, materialize

_POS = "__pos"
_PART = "__part"
_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits
# Largest per-(partition, group) summary that is broadcast to every task.
BROADCAST_SUMMARY_ROWS = 100_000
# Groups above this many rows are numbered across partitions, not in one task.
HOT_GROUP_ROWS = 1_000_000


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _laid_out(df: DataFrame, order: Sequence[Column], partitions: int | None) -> DataFrame:
    """Range-partition on ``order``, sort within partitions, tag positions, checkpoint."""
    checkpoint_dir(df.sparkSession)
    laid = (
        df.repartitionByRange(_partitions(df, partitions), *order)
        .sortWithinPartitions(*order)
        .withColumn(_POS, F.monotonically_increasing_id())
    )
    return laid.checkpoint(eager=True)


def _part_of(pos: Column) -> Column:
    return F.shiftright(pos, _LOCAL_BITS)


def _local_of(pos: Column) -> Column:
    return pos.bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))


def rank_rows(
    df: DataFrame, order: Sequence[Column], rank_col: str = "rank", partitions: int | None = None
) -> DataFrame:
    """Append ``rank_col`` = 1..N in ``order`` (a total order: end it with a unique key).

    Equivalent to ``row_number().over(Window.orderBy(*order))`` without the
    single-partition window.
    """
    laid = _laid_out(df, order, partitions)
    counts = laid.groupBy(_part_of(F.col(_POS)).alias(_PART)).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PART, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    ranked = laid.join(F.broadcast(offsets), _part_of(laid[_POS]) == offsets[_PART])
    rank = F.col("__offset") + _local_of(F.col(_POS)) + F.lit(1)
    return ranked.select(*df.columns, rank.cast("bigint").alias(rank_col))


def rank_within(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column],
    rank_col: str = "rank",
    partitions: int | None = None,
) -> DataFrame:
    """Append ``rank_col`` = 1.. within each group of ``groups``, in ``order``.

    Meant for a bounded number of groups that may each hold a large share of
    the rows (clusters, segments): one group spreads over many partitions. The
    summary has one row per (partition, group) pair present; it is broadcast
    when small and shuffle-joined otherwise. For many small groups,
    ``row_number().over(Window.partitionBy(...))`` is the better plan.
    """
    full = [F.col(g).asc_nulls_last() for g in groups] + list(order)
    laid = _laid_out(df, full, partitions)
    part = _part_of(F.col(_POS))
    summary = laid.groupBy(part.alias(_PART), *groups).agg(
        F.count(F.lit(1)).alias("__n"), F.min(_POS).alias("__first")
    )
    before = Window.partitionBy(*groups).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(
        F.col(_PART).alias("__s_part"),
        *[F.col(g).alias(f"__s_{g}") for g in groups],
        F.col("__first"),
        F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__before"),
    )
    cond = _part_of(laid[_POS]) == summary["__s_part"]
    for g in groups:
        cond = cond & laid[g].eqNullSafe(summary[f"__s_{g}"])
    # The summary has at most partitions + groups - 1 rows; broadcast it only
    # when that count is small, else join it by shuffle.
    small = summary.count() <= BROADCAST_SUMMARY_ROWS
    joined = laid.join(F.broadcast(summary) if small else summary, cond)
    rank = F.col("__before") + (F.col(_POS) - F.col("__first")) + F.lit(1)
    return joined.select(*df.columns, rank.cast("bigint").alias(rank_col))


def split_hot_groups(df: DataFrame, groups: Sequence[str], hot_rows: int = HOT_GROUP_ROWS) -> tuple[DataFrame, DataFrame | None]:
    """The rows of ordinary groups, and those of groups with more than ``hot_rows`` rows (None without such groups).

    Group sizes are counted first (combined map-side, so a huge group costs one
    row per partition). The list of large groups is at most ``rows / hot_rows``
    long; it is broadcast when small and shuffle-joined otherwise.
    """
    sizes = df.groupBy(*groups).agg(F.count(F.lit(1)).alias("__group_rows"))
    hot = materialize(sizes.filter(F.col("__group_rows") > hot_rows).select(*groups))
    n_hot = hot.count()
    if n_hot == 0:
        return df, None
    marks = hot.select(*[F.col(g).alias(f"__h_{g}") for g in groups], F.lit(True).alias("__hot"))
    cond = None
    for g in groups:
        eq = df[g].eqNullSafe(marks[f"__h_{g}"])
        cond = eq if cond is None else cond & eq
    tagged = df.join(F.broadcast(marks) if n_hot <= BROADCAST_SUMMARY_ROWS else marks, cond, "left")
    return tagged.filter(F.col("__hot").isNull()).select(*df.columns), tagged.filter(F.col("__hot")).select(*df.columns)


def number_within(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column],
    rank_col: str = "rank",
    hot_rows: int = HOT_GROUP_ROWS,
    partitions: int | None = None,
) -> DataFrame:
    """Append ``rank_col`` = 1.. within each group of ``groups`` in ``order``, for groups of any size.

    Same result as ``row_number().over(Window.partitionBy(*groups).orderBy(*order))``.
    Groups of at most ``hot_rows`` rows keep the window partitioned by group, where
    a task holds whole small groups; the few larger ones, which a window would put
    in one task, go through ``rank_within`` and spread over range partitions.
    """
    ordinary, hot = split_hot_groups(df, groups, hot_rows)
    window = Window.partitionBy(*groups).orderBy(*order)
    numbered = ordinary.withColumn(rank_col, F.row_number().over(window).cast("bigint"))
    return numbered if hot is None else numbered.unionByName(rank_within(hot, groups, order, rank_col, partitions))


# How the parts of a running value are put together, and the value before the first row.
_COMBINE = {
    "sum": (F.sum, lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))),
    "min": (F.min, F.least),
    "max": (F.max, F.greatest),
}


def before_each(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column],
    values: dict[str, tuple[str, str]],
    partitions: int | None = None,
) -> DataFrame:
    """Append running values over the rows that come before each row in ``order``, within its group.

    ``values`` maps a new column to ("sum", "min" or "max", column). Before a
    group's first row a sum is 0 and the others are NULL; NULL values are skipped.
    Groups may be of any size: rows are laid out by range, every partition runs on
    its own, and what the partitions before it hold is added from a summary with
    at most one row per partition and group.
    """
    laid = _laid_out(df, [F.col(g).asc_nulls_last() for g in groups] + list(order), partitions)
    laid = laid.withColumn(_PART, _part_of(F.col(_POS)))
    totals = laid.groupBy(_PART, *groups).agg(*[_COMBINE[how][0](c).alias(f"__t_{out}") for out, (how, c) in values.items()])
    before = Window.partitionBy(*groups).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    earlier = totals.select(
        F.col(_PART).alias("__e_part"),
        *[F.col(g).alias(f"__e_{g}") for g in groups],
        *[_COMBINE[how][0](f"__t_{out}").over(before).alias(f"__t_{out}") for out, (how, _) in values.items()],
    )
    here = Window.partitionBy(_PART, *groups).orderBy(_POS).rowsBetween(Window.unboundedPreceding, -1)
    own = laid.withColumns({f"__o_{out}": _COMBINE[how][0](c).over(here) for out, (how, c) in values.items()})
    cond = F.col(_PART) == F.col("__e_part")
    for g in groups:
        cond = cond & F.col(g).eqNullSafe(F.col(f"__e_{g}"))
    small = earlier.count() <= BROADCAST_SUMMARY_ROWS
    joined = own.join(F.broadcast(earlier) if small else earlier, cond)
    found = [_COMBINE[how][1](F.col(f"__t_{out}"), F.col(f"__o_{out}")).alias(out) for out, (how, _) in values.items()]
    return joined.select(*df.columns, *found)


def exact_median(df: DataFrame, column: str) -> float | None:
    """The exact median of the non-NULL values, the mean of the middle two for an even number; None without values.

    Equal values are counted together first, so no partition has to hold them all.
    """
    counts = df.filter(F.col(column).isNotNull()).groupBy(F.col(column).cast("double").alias("value")).agg(F.count(F.lit(1)).alias("n"))
    placed = before_each(counts, [], [F.col("value").asc()], {"before": ("sum", "n")})
    rows = placed.agg(F.max(F.col("before") + F.col("n"))).first()[0]
    if not rows:
        return None
    low, high = (rows - 1) // 2, rows // 2
    middle = placed.filter((F.col("before") <= high) & (F.col("before") + F.col("n") > low)).agg(F.min("value"), F.max("value")).first()
    return (middle[0] + middle[1]) / 2


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``; planned as a per-partition top-k, then a merge."""
    return df.orderBy(*order).limit(k)


def ranks_of_rows(
    df: DataFrame, score: str, key: str, rows: Sequence[tuple[object, float]]
) -> dict[object, int]:
    """Global ranks, in (score descending NULL last, key ascending) order, of a few (key, score) rows.

    One aggregate pass with one counter per row: a row's rank is one plus the
    number of rows ahead of it. Meant for a handful of rows (a bottom-k list),
    where sorting every row to rank a few would be wasted work.
    """
    if not rows:
        return {}
    s, k = F.col(score), F.col(key)
    counters = []
    for i, (row_key, row_score) in enumerate(rows):
        ahead = s.isNotNull() & ((s > F.lit(row_score)) | ((s == F.lit(row_score)) & (k < F.lit(row_key))))
        counters.append(F.count_if(ahead).alias(f"r{i}"))
    counts = df.agg(*counters).first()
    return {row_key: int(counts[i]) + 1 for i, (row_key, _) in enumerate(rows)}
