"""Sharding by vector bin packing: bytes, tokens and rows balanced jointly.

Rows with equal texts form a group that stays in one shard where it fits. Each
group is a vector of its bytes, tokens and rows. Vectors are placed one by one,
largest first, in the shard where the dot product of the vector with the
shard's residual capacity is highest.

The placing itself handles a bounded number of vectors, however many groups
there are: only groups of some weight are placed by themselves. The many light
ones are first gathered into cells by a hash of their text. A group of more
than half a shard is cut by row, so that no key is too large to balance.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscore.operators.ranking import rank_within
from spendscore.session import materialize
from spendscore.sources.tables import read_table

SHARDS = 24
#: Cells of light groups for each shard. A group as heavy as an average cell is placed by itself.
CELLS_PER_SHARD = 256
#: Added to the bytes of every text, as the record's header.
ROW_BYTES = 8
#: What counts as a token where texts aren't encoded: a word of Latin letters, some digits, or any other sign.
TOKEN = r"[A-Za-z]+|[0-9]{1,3}|[^\sA-Za-z0-9]"


def place(loads: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each load vector. Capacities are equal shares of the sums."""
    loads = loads / np.maximum(loads.sum(axis=0), 1) * shards
    residual = np.ones((shards, loads.shape[1]))
    chosen = np.zeros(len(loads), dtype=np.int64)
    for i in np.argsort(-loads.max(axis=1), kind="stable"):
        chosen[i] = shard = int(np.argmax(residual @ loads[i]))
        residual[shard] -= loads[i]
    return chosen


def assign_shards(df: DataFrame, text: Column, measures: dict[str, Column], row_key: Column, shards: int) -> DataFrame:
    """``df`` with column ``shard`` (0 to ``shards`` - 1), balanced in rows and in the given measures.

    Rows of equal ``text`` share a shard unless they weigh more than half of one;
    then ``row_key`` deals them out. NULL texts are a group like any other. An
    empty table stays empty. A column ``shard`` of ``df`` is replaced.
    """
    spark = df.sparkSession
    names = [*measures, "rows"]
    keyed = df.withColumn("__group", F.xxhash64(text))
    sums = [F.sum(measure).alias(name) for name, measure in measures.items()]
    groups = materialize(keyed.groupBy("__group").agg(*sums, F.count(F.lit(1)).alias("rows")))
    totals = groups.agg(*[F.sum(name).alias(name) for name in names]).first()
    share = {name: (totals[name] or 1) / shards for name in names}
    weight = F.greatest(*[F.col(name) / F.lit(share[name]) for name in names])
    cells = shards * CELLS_PER_SHARD
    heavy = weight > 1 / CELLS_PER_SHARD
    cell = F.pmod("__group", F.lit(cells))
    # At most len(names) * cells heavy groups can exist, and there are `cells` cells.
    units = groups.select(
        F.when(heavy, F.col("__group")).alias("__hash"), F.when(~heavy, cell).alias("__cell"), *names
    )
    rows = units.groupBy("__hash", "__cell").agg(*[F.sum(name).alias(name) for name in names]).orderBy("__hash", "__cell").collect()
    parts = []  # (hash, cell, how many parts, which part, load)
    for row in rows:
        load = np.array([row[name] for name in names], dtype=float)
        heaviest = max(load[i] / share[name] for i, name in enumerate(names))
        n = min(row["rows"], math.ceil(heaviest * 8)) if row["__hash"] is not None and heaviest > 0.5 else 1
        parts += [(row["__hash"], row["__cell"], n, k, load / n) for k in range(n)]
    chosen = place(np.array([part[4] for part in parts]).reshape(-1, len(names)), shards)
    placed = [(*part[:4], int(shard)) for part, shard in zip(parts, chosen, strict=True)]
    table = spark.createDataFrame(placed, "__hash long, __cell long, parts int, part int, shard int")
    by_hash = table.filter("__hash is not null").groupBy("__hash").agg(
        F.sort_array(F.collect_list(F.struct("part", "shard"))).alias("__own")
    )
    by_cell = table.filter("__cell is not null").select("__cell", F.col("shard").alias("__cell_shard"))
    joined = keyed.withColumn("__group_cell", cell)
    joined = joined.join(F.broadcast(by_hash), F.col("__group") == F.col("__hash"), "left")
    joined = joined.join(F.broadcast(by_cell), F.col("__group_cell") == F.col("__cell"), "left")
    own = F.get("__own", F.pmod(F.xxhash64(row_key), F.size("__own")).cast("int"))["shard"]
    return joined.select(*[F.col(c) for c in df.columns if c != "shard"], F.coalesce(own, F.col("__cell_shard")).alias("shard"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard of 24 and its place there, with nearly equal bytes in all shards.

    Words, groups of up to three digits and single other signs stand for tokens, in
    prose as in code, and in scripts without spaces.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_table(spark, data_dir, "documents").select(
        F.col("doc_id").cast("long"),
        (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.regexp_count(text, F.lit(TOKEN)).cast("long").alias("tokens"),
        F.xxhash64("text").alias("text_hash"),
    )
    docs = materialize(docs)
    measures = {"bytes": F.col("size"), "tokens": F.col("tokens")}
    sharded = materialize(assign_shards(docs, F.col("text_hash"), measures, F.col("doc_id"), SHARDS))
    return rank_within(sharded, ["shard"], [F.col("doc_id").asc_nulls_last()], "slot").select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        (F.col("slot") - 1).alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
