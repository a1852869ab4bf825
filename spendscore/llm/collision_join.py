"""Near-duplicate vectors found by counting collisions of projections.

Two close vectors lie close together on every line that they are projected on;
two others do so on a few lines only. Vectors are projected on many random lines.
For a query vector, a window around it on each line, found in the sorted
projections, holds its collisions there; pairs that collide on enough lines are
verified by their cosine. The width of the windows and the number of lines are
set so that a pair at the threshold is missed about once in a million.

Vectors meet only where several lines agree: further lines part the vectors of a
label into cells, by the side of each line that they lie on, and only vectors of
one cell are compared. A pair may be parted by one of the lines, so this is done
over with other lines until a pair at the threshold is missed about once in
100,000. The number of lines follows from the size of the largest label, so that
cells keep their size and the work grows with the table, not with its square.

Equal vectors are handled as one. A task counts the links of its vectors and
reports those that hold a component together, so that the pairs of a dense group
are never listed.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscore.llm.components import components
from spendscore.session import materialize
from spendscore.sources.tables import read_table

LEAST_COSINE = 0.98
LINES = 24
#: Half a window's width in standard deviations of a threshold pair's distance on a line, and collisions asked for.
WINDOW = 3.0
COLLISIONS = 20
#: Vectors of a cell on average, and those compared in one task.
CELL_ROWS = 512
BLOCK = 1024
#: How often all lines may part a pair at the threshold.
MISSED = 1e-5
#: Pairs verified at once.
PAIRS = 100_000


def usable(vector: Column) -> Column:
    """Whether a vector can be compared: it has finite components only, and not just zeros."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _lines(dimension: int) -> np.ndarray:
    return np.random.default_rng(11).standard_normal((dimension, LINES))


def _half_width(cosine: float, deviations: float) -> float:
    return deviations * math.sqrt(2 - 2 * cosine)


def candidate_pairs(a: np.ndarray, b: np.ndarray, half_width: float) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``a`` and ``b`` of the unit vectors that collide on at least ``COLLISIONS`` lines."""
    lines = _lines(a.shape[1])
    counts = np.zeros((len(a), len(b)), dtype=np.int8)
    for on_a, on_b in zip((a @ lines).T, (b @ lines).T, strict=True):
        order = np.argsort(on_b)
        window = np.zeros((len(a), len(b) + 1), dtype=np.int8)
        rows = np.arange(len(a))
        window[rows, np.searchsorted(on_b[order], on_a - half_width)] += 1
        window[rows, np.searchsorted(on_b[order], on_a + half_width, side="right")] -= 1
        counts[:, order] += np.cumsum(window[:, :-1], axis=1, dtype=np.int8)
    return np.nonzero(counts >= COLLISIONS)


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """The vectors at length 1. They are first divided by their largest component, as its square may be too small to hold."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def cell_lines(rows: int, cosine: float) -> tuple[int, int]:
    """How many lines part ``rows`` vectors into cells, and how often that is done over with others."""
    lines = min(max(0, math.ceil(math.log2(max(rows, 1) / CELL_ROWS))), 30)
    together = (1 - math.acos(min(cosine, 1.0)) / math.pi) ** lines  # a pair's chance to be parted by none
    return lines, math.ceil(math.log(MISSED) / math.log(1 - together)) if together < 1 else 1


def cells_of(units: np.ndarray, lines: int, rounds: int) -> np.ndarray:
    """The cell of each vector in every round."""
    above = units @ np.random.default_rng(13).standard_normal((units.shape[1], lines * rounds)) > 0
    return above.reshape(len(units), rounds, lines) @ (1 << np.arange(lines))


def _linked(ids: np.ndarray, copies: np.ndarray, i: np.ndarray, j: np.ndarray) -> pd.DataFrame:
    """Each vector's number of links among the pairs of places (i, j), and its smallest relative."""
    links = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
    root = ids.copy()
    while True:  # the smallest id spreads along the links
        before = root.copy()
        np.minimum.at(root, i, before[j])
        np.minimum.at(root, j, before[i])
        if np.array_equal(root, before):
            break
    return pd.DataFrame({"id": ids, "links": links.astype(np.int64), "root": root})[links > 0]


def link_vectors(vectors: DataFrame, cosine: float = LEAST_COSINE) -> DataFrame:
    """Rows (id, links, root) for parts of the linked vectors of equal label and length.

    ``vectors`` has the columns id, label, size, vector and copies (how many equal
    vectors a row stands for). ``links`` must be summed by id; (id, root) are links
    that keep each component together.
    """
    largest = vectors.groupBy("label", "size").count().agg(F.max("count")).first()[0] or 0
    lines, rounds = cell_lines(largest, cosine)

    def cells(column: pd.Series) -> pd.Series:
        out = pd.Series([None] * len(column), dtype=object)
        for _, places in out.groupby(column.map(len)).groups.items():  # vectors of one length at a time
            found = cells_of(unit_vectors(np.array(column[places].tolist(), dtype=float)), lines, rounds)
            out[places] = list(found.astype(np.int32))
        return out

    placed = materialize(vectors.withColumn("cells", F.pandas_udf(cells, "array<int>")("vector")))
    keys = ["label", "size", "round", "cell"]
    dealt = placed.select("*", F.posexplode("cells").alias("round", "cell"))
    # A cell with very many vectors is cut into blocks, and every two of its blocks meet in a task of their own.
    crowded = dealt.groupBy(*keys).count().filter(F.col("count") > BLOCK)
    crowded = crowded.select(*keys, F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")).toDF(*keys, "blocks")
    dealt = dealt.join(crowded, keys, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.withColumns({"left": F.least("block", "other"), "right": F.greatest("block", "other")})

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        block, left, right = group["block"].to_numpy(), group["left"].iloc[0], group["right"].iloc[0]
        first, second = np.flatnonzero(block == left), np.flatnonzero(block == right)
        units, cells = unit_vectors(np.array(group["vector"].tolist(), dtype=float)), np.array(group["cells"].tolist())
        i, j = candidate_pairs(units[first], units[second], _half_width(cosine, WINDOW))
        i, j = first[i], second[j]
        # A pair counts once: in the first round that has both in one cell.
        keep = np.ones(len(i), dtype=bool) if left != right else i < j
        for earlier in range(group["round"].iloc[0]):
            keep &= cells[i, earlier] != cells[j, earlier]
        i, j = i[keep], j[keep]
        parts = (slice(k, k + PAIRS) for k in range(0, len(i), PAIRS))
        close = np.concatenate([np.zeros(0, dtype=bool), *(np.einsum("nd,nd->n", units[i[p]], units[j[p]]) >= cosine for p in parts)])
        return _linked(group["id"].to_numpy(), group["copies"].to_numpy(), i[close], j[close])

    columns = ["id", "copies", "vector", "cells", "block"]
    return dealt.select(*keys, "left", "right", *columns).groupBy(*keys, "left", "right").applyInPandas(compare, "id long, links long, root long")


def near_duplicate_vectors(df: DataFrame, id_col: str, vector_col: str, label_col: str, cosine: float = LEAST_COSINE) -> DataFrame:
    """One row per row of ``df``: vec_id, n_links, component_id and whether it is the one to keep.

    Vectors link when their labels are equal and their cosine, in double precision,
    is at least ``cosine``. A component is named by its smallest id; a vector without
    links is its own. Unusable vectors (NULL, zero or with a NULL or non-finite
    component) and rows with a NULL id or label link with nothing. Repeated rows are
    vectors of their own with one id. An empty table stays empty.
    """
    vectors = df.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    vectors = vectors.filter(F.col("id").isNotNull() & F.col("label").isNotNull() & usable(F.col("vector")))
    # Equal vectors have equal hashes of 128 bits; the smallest id stands for them.
    same = ["label", "size", "hash", "hash2"]
    vectors = materialize(
        vectors.withColumns({"size": F.size("vector"), "hash": F.xxhash64("vector"), "hash2": F.xxhash64(F.lit(1), "vector")})
    )
    groups = materialize(vectors.groupBy(*same).agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies")).toDF(*same, "first", "copies"))
    rows = vectors.join(groups, same)
    members = rows.groupBy("id").agg(F.min("first").alias("first"), F.max("copies").alias("copies"))
    found = materialize(link_vectors(rows.filter("id = first").dropDuplicates(same).select("id", "label", "size", "vector", "copies"), cosine))
    counts = found.groupBy(F.col("id").alias("first")).agg(F.sum("links").alias("links"))
    relatives = components(found.select("id", "root")).toDF("first", "component")
    all_rows = df.select(F.col(id_col).cast("long").alias("id")).join(members, "id", "left")
    all_rows = all_rows.join(counts, "first", "left").join(relatives, "first", "left")
    component = F.coalesce("component", "first", "id")
    return all_rows.select(
        F.col("id").alias("vec_id"),
        (F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )


def deduplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicates among all embeddings of equal label."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding", "label")
