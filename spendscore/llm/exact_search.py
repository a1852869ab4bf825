"""The exact nearest neighbours by inner product of whole-numbered vectors.

Vectors are handled from the longest down, as no inner product is larger than the
product of both lengths: once a query has its neighbours, shorter vectors can't
change them and are never looked at. All vectors are turned so that the first
coordinates hold most of their length (by the singular vectors of a sample). An
inner product of those coordinates, and the product of the lengths left over in
the others, bound the whole one from above; only pairs whose bound reaches the
worst neighbour so far get their exact score.

Vectors are dealt out in blocks of falling length and queries in groups, both of
bounded size. First every query meets the longest vectors; the scores that it
finds are the bar that decides which other blocks it meets at all.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendscore.operators.ranking import rank_within
from spendscore.session import materialize
from spendscore.sources.tables import read_table

NEIGHBOURS = 20
#: Numbers in a block of vectors and in a group of queries.
BLOCK_NUMBERS = 1 << 20
GROUP_NUMBERS = 1 << 18
#: Vectors that a group of queries looks at together.
STEP = 512
#: Vectors that the turn is fitted on; any turn gives the same neighbours.
SAMPLE_ROWS = 4096
#: Share of the squared length that the first coordinates hold.
LEADING_SHARE = 0.8
#: Squared lengths up to which all products fit 64-bit whole numbers, and doubles without rounding.
LARGEST, EXACT_IN_DOUBLES = 2.0**62, 2.0**53
#: What the partial products may be off by, as a share of both lengths.
ROUNDING = 1e-6

_NO_SCORE, _NO_ID = np.iinfo(np.int64).min, np.iinfo(np.int64).max


def fit_turn(sample: np.ndarray) -> tuple[np.ndarray, int]:
    """An orthogonal matrix of the sample's singular vectors, largest first, and how many lead."""
    _, values, turn = np.linalg.svd(sample, full_matrices=True)
    power = np.cumsum(values**2)
    leading = int(np.searchsorted(power, LEADING_SHARE * power[-1])) + 1
    return turn.T, min(leading, sample.shape[1])


class Neighbours:
    """The best ``k`` vectors of each query so far, best first."""

    def __init__(self, query_ids: np.ndarray, k: int):
        self.query_ids = query_ids
        self.scores = np.full((len(query_ids), k), _NO_SCORE)
        self.ids = np.full((len(query_ids), k), _NO_ID)

    def add(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Takes in one scored vector for each entry of ``queries`` (places of queries, in any order)."""
        changed = np.unique(queries)
        k = self.ids.shape[1]
        queries = np.concatenate([queries, np.repeat(changed, k)])
        scores = np.concatenate([scores, self.scores[changed].ravel()])
        ids = np.concatenate([ids, self.ids[changed].ravel()])
        order = np.lexsort((ids, ~scores, queries))  # ~x falls where x rises, without overflow
        first = np.searchsorted(queries[order], changed)
        best = order[first[:, None] + np.arange(k)]
        self.scores[changed], self.ids[changed] = scores[best], ids[best]


def search_block(
    ids: np.ndarray, vectors: np.ndarray, found: Neighbours, queries: np.ndarray, bars: np.ndarray, turn: np.ndarray, leading: int
) -> None:
    """Adds to ``found`` all vectors of a block, longest first, that can be among a query's neighbours.

    ``bars`` are scores that a query's neighbours are known to reach.
    """
    k = found.ids.shape[1]
    lengths, wanted = np.linalg.norm(vectors.astype(float), axis=1), np.linalg.norm(queries.astype(float), axis=1)
    turned, asked = vectors @ turn, queries @ turn
    rest, asked_rest = (np.linalg.norm(x[:, leading:], axis=1) for x in (turned, asked))
    for start in range(0, len(ids), STEP):
        part = slice(start, start + STEP)
        bars = np.maximum(bars, found.scores[:, -1])
        reach = wanted * lengths[start] * (1 + ROUNDING)
        live = np.flatnonzero(reach >= bars)
        if not len(live):
            break  # all vectors from here on are shorter still
        bound = asked[live, :leading] @ turned[part, :leading].T + np.outer(asked_rest[live], rest[part])
        bound += ROUNDING * np.outer(wanted[live], lengths[part])
        i, j = np.nonzero(bound >= bars[live, None])
        if len(i) * 8 > bound.size:  # most pairs are left, as at the start: one product of both matrices is faster
            exact = _products(queries[live], vectors[part], float(reach[live].max(initial=0)))
            exact[ids[part] == found.query_ids[live, None]] = _NO_SCORE
            least = np.partition(exact, -k, axis=1)[:, -k, None] if exact.shape[1] > k else _NO_SCORE
            i, j = np.nonzero((exact >= np.maximum(least, bars[live, None])) & (exact != _NO_SCORE))
            scores = exact[i, j]
        else:
            scores = np.einsum("nd,nd->n", queries[live[i]], vectors[part][j])
        i, new = live[i], ids[part][j]
        worst, last = found.scores[i, -1], found.ids[i, -1]
        better = ((scores > worst) | ((scores == worst) & (new < last))) & (new != found.query_ids[i])
        if better.any():
            found.add(i[better], scores[better], new[better])


def _products(queries: np.ndarray, vectors: np.ndarray, largest: float) -> np.ndarray:
    """All inner products as whole numbers; doubles are exact, and faster, where no sum can exceed their precision."""
    if largest < EXACT_IN_DOUBLES:
        return (queries.astype(float) @ vectors.astype(float).T).astype(np.int64)
    return queries @ vectors.T


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.array(vectors.tolist(), dtype=np.int64)


def exact_nearest(df: DataFrame, id_col: str, vector_col: str, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` vectors of ``df`` with the largest inner product, without exception, for every row of ``queries``.

    Both tables hold whole-numbered vectors under the same two column names. Rows
    whose id or vector is NULL or whose vector holds a NULL, or is longer than
    2**31, take no part; a vector meets those with as many components only, and
    never one with its own id. Ties go to the smaller id. Of repeated vectors each
    counts, of repeated queries the largest. Empty tables give no rows. Columns: query_id, rank (from 1), vec_id, score.
    """

    def kept(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<long>").alias("vector"))
        rows = rows.filter("id is not null and vector is not null and forall(vector, x -> x is not null)")
        square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
        return rows.withColumns({"square": square, "size": F.size("vector")}).filter(F.col("square") <= LARGEST)

    vectors = materialize(kept(df))
    every = max(1, vectors.count() // SAMPLE_ROWS)
    sample = vectors.filter((F.col("size") > 0) & (F.pmod(F.xxhash64("id"), F.lit(every)) == 0)).limit(2 * SAMPLE_ROWS)
    turns = {size: fit_turn(_matrix(rows["vector"]).astype(float)) for size, rows in sample.select("size", "vector").toPandas().groupby("size")}
    ranked = rank_within(vectors, ["size"], [F.col("square").desc(), F.col("id")], "place")
    blocks = materialize(ranked.withColumn("block", F.floor((F.col("place") - 1) * F.col("size") / BLOCK_NUMBERS).cast("int")))
    longest = blocks.groupBy("size", "block").agg(F.sqrt(F.max("square"))).toDF("size", "block", "longest")

    asked = materialize(kept(queries.groupBy(id_col).agg(F.max(vector_col).alias(vector_col))))
    numbers = asked.agg(F.sum("size")).first()[0] or 0
    groups = max(1, math.ceil(numbers / GROUP_NUMBERS))
    asked = asked.withColumns({"group": F.pmod(F.xxhash64("id", F.lit(7)), F.lit(groups)).cast("int"), "bar": F.lit(_NO_SCORE)})

    def meet(vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if vectors.empty or queries.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        vectors = vectors.sort_values(["square", "id"], ascending=[False, True])
        size = vectors["size"].iloc[0]
        turn, leading = turns.get(size) or (np.eye(size), size)  # a length too rare for the sample stays unturned
        found = Neighbours(queries["id"].to_numpy(), k)
        bars = queries["bar"].to_numpy()
        search_block(vectors["id"].to_numpy(), _matrix(vectors["vector"]), found, _matrix(queries["vector"]), bars, turn, leading)
        rows = pd.DataFrame({"query_id": np.repeat(found.query_ids, k), "vec_id": found.ids.ravel(), "score": found.scores.ravel()})
        return rows[rows["vec_id"] != _NO_ID]

    def search(queries: DataFrame) -> DataFrame:
        """The neighbours that ``queries`` find in the blocks that their column ``block`` names."""
        keys = ["size", "group", "block"]
        pairs = queries.select(*keys).distinct().toDF(*keys)
        left = blocks.join(pairs, ["size", "block"]).groupBy(*keys)
        return left.cogroup(queries.groupBy(*keys)).applyInPandas(meet, "query_id long, vec_id long, score long")

    head = asked.withColumn("block", F.lit(0))
    first = materialize(search(head))
    bars = first.groupBy("query_id").agg(F.count(F.lit(1)).alias("n"), F.min("score").alias("reached"))
    known = asked.join(bars, asked["id"] == bars["query_id"], "left").drop("query_id")
    known = known.withColumn("bar", F.when(F.col("n") >= k, F.col("reached")).otherwise(F.col("bar"))).drop("n", "reached")
    # Later blocks meet only the queries for which their longest vector could still matter.
    reach = F.sqrt("square") * F.col("longest") * (1 + ROUNDING) >= F.col("bar")
    others = materialize(known.join(longest.filter("block > 0"), "size").filter(reach).drop("longest"))
    found = first.union(search(others))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def whole_numbers(vector: str, scale: int = 64) -> Column:
    """Each component times ``scale``, rounded down; NULL where a component is NULL or not finite."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def search_embeddings_exactly(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest of all embeddings, in 64ths, for every one whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", whole_numbers("embedding").alias("vector"))
    return exact_nearest(vectors, "vec_id", "vector", vectors.filter("vec_id % 20 = 0"))
