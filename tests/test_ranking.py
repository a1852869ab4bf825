"""Distributed ranks equal single-partition row numbers, whatever the layout."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from spendscore.operators.ranking import rank_rows, rank_within


def _rows(n, seed=7):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        score = None if i % 11 == 0 else float(rnd.choice([1, 2, 3, 3, 3, 4.5, 7]))  # heavy ties and NULLs
        out.append((f"k{i:05d}", i % 3, score))
    rnd.shuffle(out)
    return out


def test_rank_rows_matches_row_number(spark):
    df = spark.createDataFrame(_rows(3000), "key string, grp int, score double").repartition(5)
    order = [F.col("score").desc_nulls_last(), F.col("key").asc()]
    got = {r.key: r.rank for r in rank_rows(df, order, "rank", partitions=7).collect()}
    want = {r.key: r.rn for r in df.withColumn("rn", F.row_number().over(Window.orderBy(*order))).collect()}
    assert got == want
    assert sorted(got.values()) == list(range(1, 3001))


def test_rank_within_matches_partitioned_row_number(spark):
    df = spark.createDataFrame(_rows(2000, seed=3), "key string, grp int, score double").repartition(3)
    order = [F.col("score").desc_nulls_last(), F.col("key").asc()]
    got = {r.key: r.rank for r in rank_within(df, ["grp"], order, "rank", partitions=6).collect()}
    w = Window.partitionBy("grp").orderBy(*order)
    want = {r.key: r.rn for r in df.withColumn("rn", F.row_number().over(w)).collect()}
    assert got == want


def test_rank_of_empty_and_single_row(spark):
    order = [F.col("score").desc(), F.col("key").asc()]
    empty = spark.createDataFrame([], "key string, score double")
    assert rank_rows(empty, order).collect() == []
    one = spark.createDataFrame([("a", 1.0)], "key string, score double")
    assert [r.rank for r in rank_rows(one, order).collect()] == [1]


def test_ranks_of_rows_match_full_ranking(spark):
    from spendscore.operators.ranking import ranks_of_rows

    df = spark.createDataFrame(_rows(1500, seed=11), "key string, grp int, score double")
    order = [F.col("score").desc_nulls_last(), F.col("key").asc()]
    full = {r.key: r.rn for r in df.withColumn("rn", F.row_number().over(Window.orderBy(*order))).collect()}
    picked = [(r.key, r.score) for r in df.filter(F.col("score").isNotNull()).orderBy("score", "key").limit(12).collect()]
    assert ranks_of_rows(df, "score", "key", picked) == {k: full[k] for k, _ in picked}


def test_rank_within_without_broadcast(spark, monkeypatch):
    from spendscore.operators import ranking

    monkeypatch.setattr(ranking, "BROADCAST_SUMMARY_ROWS", 0)
    df = spark.createDataFrame(_rows(800, seed=5), "key string, grp int, score double")
    order = [F.col("score").desc_nulls_last(), F.col("key").asc()]
    got = {r.key: r.rank for r in rank_within(df, ["grp"], order, "rank", partitions=4).collect()}
    w = Window.partitionBy("grp").orderBy(*order)
    assert got == {r.key: r.rn for r in df.withColumn("rn", F.row_number().over(w)).collect()}


def _mixed_groups(seed=13):
    """Two large groups (one with a NULL key), many small ones, tied and NULL scores."""
    rnd = random.Random(seed)
    out = []
    for i in range(900):
        grp = None if i < 300 else (7 if i < 600 else i % 97)
        score = None if i % 13 == 0 else float(rnd.choice([1, 2, 2, 5]))
        out.append((f"k{i:05d}", grp, score))
    rnd.shuffle(out)
    return out


def test_number_within_matches_row_number_with_hot_groups(spark):
    from spendscore.operators.ranking import number_within

    df = spark.createDataFrame(_mixed_groups(), "key string, grp int, score double").repartition(4)
    order = [F.col("score").desc_nulls_last(), F.col("key").asc()]
    w = Window.partitionBy("grp").orderBy(*order)
    want = {r.key: r.rn for r in df.withColumn("rn", F.row_number().over(w)).collect()}
    for hot_rows in (50, 10_000):  # both large groups split off, then none
        got = number_within(df, ["grp"], order, "rank", hot_rows=hot_rows, partitions=5)
        assert dict(got.dtypes)["rank"] == "bigint"
        assert {r.key: r.rank for r in got.collect()} == want


def test_number_within_hot_list_shuffle_joined(spark, monkeypatch):
    from spendscore.operators import ranking

    monkeypatch.setattr(ranking, "BROADCAST_SUMMARY_ROWS", 0)
    df = spark.createDataFrame(_mixed_groups(seed=2), "key string, grp int, score double")
    order = [F.col("score").desc_nulls_last(), F.col("key").asc()]
    w = Window.partitionBy("grp").orderBy(*order)
    got = {r.key: r.rank for r in ranking.number_within(df, ["grp"], order, "rank", hot_rows=50).collect()}
    assert got == {r.key: r.rn for r in df.withColumn("rn", F.row_number().over(w)).collect()}
