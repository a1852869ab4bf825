"""Nearest neighbours by inner product, from navigable small-world graphs.

The vectors are dealt out to shards by a hash. Each shard has a hierarchical
navigable small-world (HNSW) graph, stored as flat arrays of neighbour places, one
per layer. A search descends the layers greedily and then keeps a beam of the best
vectors on the lowest one; the shards' answers are merged. Both building and
searching handle many vectors at once.

Every query has to ask every shard, and asking a large one hardly takes longer, so
shards grow with the square root of the table, as far as memory allows. Queries
come to a shard's graph in groups of bounded size, each in a task of its own.

One more coordinate gives all vectors of a shard equal length, so that the
largest inner product with a query is also the nearest place.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendscore.llm.collision_join import unit_vectors, usable
from spendscore.session import materialize
from spendscore.sources.tables import read_table

NEIGHBOURS = 20
#: Vectors in a shard for each unit of the table's square root, and numbers in the largest shard.
SHARD_GROWTH = 64
SHARD_NUMBERS = 1 << 24
#: Links of a vector on upper layers; the lowest has twice as many.
LINKS = 16
#: Width of the beam while building, and while searching for each unit of the square root of a shard's vectors.
BUILD_BEAM = 64
SEARCH_BEAM = 1.5
#: Vectors whose links are mended at once, queries sent to a graph together, and marks of what queries have seen.
MEND_BLOCK = 256
QUERY_GROUP = 4096
SEEN = 1 << 26


def _beam_search(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, entry: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and products of the ``beam`` best vectors found for each query, best first; -1 fills up."""
    part = max(1, SEEN // (len(vectors) + 1))
    if len(queries) > part:
        found = [_beam_search(vectors, links, queries[a : a + part], entry[a : a + part], beam) for a in range(0, len(queries), part)]
        return np.concatenate([places for places, _ in found]), np.concatenate([products for _, products in found])
    n, rows = len(queries), np.arange(len(queries))[:, None]
    seen = np.zeros((n, len(vectors) + 1), dtype=bool)  # the last column stands for no vector
    seen[:, -1] = True
    places = np.full((n, beam), -1, dtype=np.int64)
    products = np.full((n, beam), -np.inf, dtype=np.float32)
    fresh = np.zeros((n, beam), dtype=bool)
    places[:, 0], fresh[:, 0] = entry, True
    products[:, 0] = np.einsum("nd,nd->n", queries, vectors[entry])
    seen[rows[:, 0], entry] = True
    active = np.arange(n)
    while len(active):
        best = np.where(fresh[active], products[active], -np.inf).argmax(axis=1)
        at = places[active, best]
        fresh[active, best] = False
        around = links[at]
        new = ~seen[active[:, None], around]
        seen[active[:, None], around] = True
        own = np.einsum("nld,nd->nl", vectors[around], queries[active])
        own[~new] = -np.inf
        all_products = np.concatenate([products[active], own], axis=1)
        keep = np.argpartition(-all_products, beam - 1, axis=1)[:, :beam]
        products[active] = np.take_along_axis(all_products, keep, axis=1)
        places[active] = np.take_along_axis(np.concatenate([places[active], around], axis=1), keep, axis=1)
        fresh[active] = np.take_along_axis(np.concatenate([fresh[active], new], axis=1), keep, axis=1)
        fresh[active] &= np.isfinite(products[active])
        active = active[fresh[active].any(axis=1)]
    order = np.argsort(-products, axis=1, kind="stable")
    products = np.take_along_axis(products, order, axis=1)
    return np.where(np.isfinite(products), np.take_along_axis(places, order, axis=1), -1), products


def _diverse(vectors: np.ndarray, places: np.ndarray, products: np.ndarray, links: int) -> np.ndarray:
    """Up to ``links`` neighbours of each row's candidates (best first), those nearer to a chosen one coming last."""
    found = vectors[places]
    between = np.einsum("nad,nbd->nab", found, found)
    chosen = np.zeros(places.shape, dtype=bool)
    for k in range(places.shape[1]):
        covered = (chosen & (between[:, k] > products[:, k, None])).any(axis=1)
        chosen[:, k] = (places[:, k] >= 0) & ~covered & (chosen.sum(axis=1) < links)
    order = np.argsort(np.where(places < 0, 2, ~chosen), axis=1, kind="stable")[:, :links]
    return np.take_along_axis(places, order, axis=1)


def _layer(vectors: np.ndarray, members: np.ndarray, links: int) -> np.ndarray:
    """The neighbours of every member on one layer, as places among all vectors; -1 fills up."""
    own = vectors[members]
    padded = np.concatenate([own, np.zeros((1, own.shape[1]), dtype=own.dtype)])  # place -1 is a zero vector
    graph = np.full((len(own) + 1, links), -1, dtype=np.int32)
    done = 0
    while done < len(own):
        # The first vectors see each other; later ones come in batches and search what is there.
        batch = np.arange(done, min(len(own), max(2 * BUILD_BEAM, done + done // 4)))
        if not done:
            products = own[batch] @ own[batch].T
            np.fill_diagonal(products, -np.inf)
            places = np.argsort(-products, axis=1)[:, : max(len(batch) - 1, 1)]
            products = np.take_along_axis(products, places, axis=1)
            places = np.where(np.isfinite(products), places, -1)
        else:
            places, products = _beam_search(padded, graph, own[batch], np.zeros(len(batch), dtype=np.int64), BUILD_BEAM)
            near = own[batch] @ own[batch].T  # those that come with them count as well
            np.fill_diagonal(near, -np.inf)
            top = np.argsort(-near, axis=1)[:, : links]
            places = np.concatenate([places, batch[top]], axis=1)
            products = np.concatenate([products, np.take_along_axis(near, top, axis=1)], axis=1)
            order = np.argsort(-products, axis=1, kind="stable")[:, :BUILD_BEAM]
            places, products = np.take_along_axis(places, order, axis=1), np.take_along_axis(products, order, axis=1)
            places = np.where(np.isfinite(products), places, -1)
        graph[batch] = -1
        picked = _diverse(padded, places, products, links)
        graph[batch, : picked.shape[1]] = picked
        # Links back; a vector with too many keeps the most diverse ones.
        target, source = graph[batch].ravel(), np.repeat(batch, links)
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        changed, first, count = np.unique(target, return_index=True, return_counts=True)
        for a in range(0, len(changed), MEND_BLOCK):
            nodes, begin, number = changed[a : a + MEND_BLOCK], first[a : a + MEND_BLOCK], np.minimum(count[a : a + MEND_BLOCK], 2 * links)
            slots = np.arange(number.max())
            back = np.where(slots < number[:, None], source[np.minimum(begin[:, None] + slots, len(source) - 1)], -1)
            back = np.where((back[:, :, None] == graph[nodes][:, None, :]).any(axis=2), -1, back)
            both = np.concatenate([graph[nodes], back], axis=1)
            weight = np.where(both >= 0, np.einsum("nld,nd->nl", padded[both], own[nodes]), -np.inf)
            order = np.argsort(-weight, axis=1, kind="stable")
            both, weight = np.take_along_axis(both, order, axis=1), np.take_along_axis(weight, order, axis=1)
            graph[nodes] = _diverse(padded, both, weight, links)
        done = batch[-1] + 1
    return np.where(graph[:-1] >= 0, np.append(members, -1)[graph[:-1]], -1)


def build_graph(vectors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """The layers of a graph over ``vectors`` from the lowest up: members and their flat neighbour arrays."""
    level = np.floor(-np.log(np.random.default_rng(5).random(len(vectors)) + 1e-12) / math.log(LINKS)).astype(int)
    layers = []
    for k in range(level.max(initial=0) + 1):
        members = np.flatnonzero(level >= k)
        layers.append((members, _layer(vectors, members, 2 * LINKS if k == 0 else LINKS)))
    return layers


def search_graph(vectors: np.ndarray, layers: list[tuple[np.ndarray, np.ndarray]], queries: np.ndarray, beam: int) -> np.ndarray:
    """Places of the best vectors for each query, best first; -1 fills up."""
    padded = np.concatenate([vectors, np.zeros((1, vectors.shape[1]), dtype=vectors.dtype)])
    entry = np.full(len(queries), layers[-1][0][0], dtype=np.int64)
    for k in range(len(layers) - 1, -1, -1):
        members, neighbours = layers[k]
        links = np.full((len(padded), neighbours.shape[1]), -1, dtype=np.int64)
        links[members] = neighbours
        places, _ = _beam_search(padded, links, queries, entry, beam if k == 0 else 1)
        entry = places[:, 0]
    return places


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.array(vectors.tolist(), dtype=np.float64)


def store_graphs(vectors: DataFrame) -> DataFrame:
    """One row per shard of ``vectors`` (size, shard, id, vector): its ids, vectors and graph as flat arrays."""

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id")
        exact = _matrix(rows["vector"])
        layers = [{"members": m.astype(np.int64).tobytes(), "links": n.astype(np.int32).tobytes()} for m, n in build_graph(flat_vectors(exact))]
        stored = {"ids": rows["id"].to_numpy(dtype=np.int64).tobytes(), "vectors": exact.tobytes(), "layers": layers}
        return pd.DataFrame([{"size": rows["size"].iloc[0], "shard": rows["shard"].iloc[0], **stored}])

    schema = "size int, shard int, ids binary, vectors binary, layers array<struct<members: binary, links: binary>>"
    return vectors.groupBy("size", "shard").applyInPandas(build, schema)


def flat_vectors(exact: np.ndarray) -> np.ndarray:
    """The vectors with one more coordinate that makes all of them equally long, at length 1."""
    exact = exact / np.abs(exact).max()
    norms = np.einsum("nd,nd->n", exact, exact)
    level = np.sqrt(np.maximum(norms.max() - norms, 0))[:, None]
    return (np.concatenate([exact, level], axis=1) / math.sqrt(norms.max())).astype(np.float32)


def nearest(df: DataFrame, id_col: str, vector_col: str, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` vectors of ``df`` with the largest inner product found for every row of ``queries``.

    ``queries`` has the same two columns; a vector is never its own neighbour.
    Ties go to the smaller id. Unusable vectors (NULL, zero or with a NULL or
    non-finite component) and NULL ids take no part, neither do vectors of another
    length than the query. Repeated vectors count each, of repeated queries the
    largest; empty tables give no rows. Columns: query_id, rank (from 1), vec_id, score.
    """

    def kept(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
        return rows.filter(F.col("id").isNotNull() & usable(F.col("vector"))).withColumn("size", F.size("vector"))

    # No more than k + 1 equal vectors can be among a query's neighbours, and those with the smallest ids come first.
    copies = Window.partitionBy("vector").orderBy("id")
    vectors = kept(df).withColumn("copy", F.row_number().over(copies)).filter(F.col("copy") <= k + 1).drop("copy")
    vectors = materialize(vectors)
    rows, longest = vectors.agg(F.count(F.lit(1)), F.max("size")).first()
    shards = max(1, math.ceil(rows / min(SHARD_GROWTH * math.sqrt(rows + 1), SHARD_NUMBERS / (longest or 1))))
    graphs = materialize(store_graphs(vectors.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"))))

    asked = materialize(kept(queries).groupBy("id", "size").agg(F.max("vector").alias("vector")))
    groups = max(1, math.ceil(asked.count() / QUERY_GROUP))
    asked = asked.withColumn("group", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(groups)).cast("int"))
    asked = asked.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    offered = graphs.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))

    def search(stored: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if stored.empty or asked.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        graph = stored.iloc[0]
        ids = np.frombuffer(graph["ids"], dtype=np.int64)
        exact = np.frombuffer(graph["vectors"], dtype=np.float64).reshape(len(ids), -1)
        layers = []
        for layer in graph["layers"]:
            members = np.frombuffer(layer["members"], dtype=np.int64)
            layers.append((members, np.frombuffer(layer["links"], dtype=np.int32).reshape(len(members), -1)))
        query_ids, wanted = asked["id"].to_numpy(), _matrix(asked["vector"])
        beam = max(2 * k, BUILD_BEAM, int(SEARCH_BEAM * math.sqrt(len(ids))))
        places = search_graph(flat_vectors(exact), layers, np.pad(unit_vectors(wanted), ((0, 0), (0, 1))).astype(np.float32), beam)
        score = np.stack([exact[found] @ query for found, query in zip(places, wanted, strict=True)])
        score[(places < 0) | (ids[places] == query_ids[:, None])] = -np.inf
        order = np.lexsort((ids[places], -score), axis=1)[:, :k]
        score, found = np.take_along_axis(score, order, axis=1), np.take_along_axis(ids[places], order, axis=1)
        out = pd.DataFrame({"query_id": np.repeat(query_ids, score.shape[1]), "vec_id": found.ravel(), "score": score.ravel()})
        return out[np.isfinite(out["score"])]

    keys = ["size", "shard", "group"]
    found = offered.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest of all embeddings for every one whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return nearest(vectors, "vec_id", "embedding", vectors.filter("vec_id % 20 = 0"))
