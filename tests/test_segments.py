"""K-Means segments: separated blobs, stable numbering, fewer points than clusters, quadrants."""

from __future__ import annotations

import random

from spendscore.operators import segments
from spendscore.operators.segments import classify_quadrants, kmeans_segments, label_segments, nearest_centre


def _blobs(n_per=50, seed=1):
    rnd = random.Random(seed)
    centres = [(0.0, 0.0), (200.0, 5.0), (100.0, 10.0), (300.0, 0.0)]
    rows = []
    for ci, (x, y) in enumerate(centres):
        for j in range(n_per):
            rows.append((f"b{ci}_{j}", x + rnd.uniform(-1, 1), y + rnd.uniform(-1, 1), ci))
    return rows


def test_blobs_recovered_and_numbered_by_centre(spark):
    df = spark.createDataFrame(_blobs(), "key string, x double, y double, blob int")
    out = kmeans_segments(df, ["x", "y"], key="key", k=4).collect()
    by_blob = {}
    for r in out:
        by_blob.setdefault(r.blob, set()).add(r.prediction)
    assert all(len(v) == 1 for v in by_blob.values())
    # ids follow ascending centre x: blob 0 (x=0), blob 2 (x=100), blob 1 (x=200), blob 3 (x=300)
    assert {b: next(iter(p)) for b, p in by_blob.items()} == {0: 0, 2: 1, 1: 2, 3: 3}


def test_every_row_nearest_its_group_mean(spark):
    rnd = random.Random(5)
    rows = [(f"u{i}", rnd.gauss(3000, 900), rnd.random()) for i in range(400)]
    df = spark.createDataFrame(rows, "key string, spend double, outcome double")
    out = kmeans_segments(df, ["spend", "outcome"], key="key").collect()
    means = {}
    for r in out:
        s = means.setdefault(r.prediction, [0.0, 0.0, 0])
        s[0] += r.spend
        s[1] += r.outcome
        s[2] += 1
    centres = {p: (a / n, b / n) for p, (a, b, n) in means.items()}
    for r in out:
        d = {p: (r.spend - c[0]) ** 2 + (r.outcome - c[1]) ** 2 for p, c in centres.items()}
        assert d[r.prediction] <= min(d.values()) + 1e-4


def test_fewer_distinct_points_than_clusters(spark):
    df = spark.createDataFrame([("a", 1.0, 1.0), ("b", 5.0, 5.0), ("c", 5.0, 5.0)], "key string, x double, y double")
    out = {r.key: r.prediction for r in kmeans_segments(df, ["x", "y"], key="key", k=4).collect()}
    assert out["b"] == out["c"] and out["a"] != out["b"]
    assert set(out.values()) == {0, 1}


def test_incomplete_rows_get_no_segment(spark):
    df = spark.createDataFrame([("a", 1.0, 1.0), ("b", None, 5.0), ("c", 9.0, 9.0)], "key string, x double, y double")
    out = {r.key: r.prediction for r in kmeans_segments(df, ["x", "y"], key="key", k=2).collect()}
    assert out == {"a": 0, "b": None, "c": 1}


def test_nearest_centre_ties_go_to_lower_index(spark):
    df = spark.createDataFrame([(5.0, 0.0)], "x double, y double")
    assert df.select(nearest_centre(["x", "y"], [(0.0, 0.0), (10.0, 0.0)])).first()[0] == 0


def test_groups_do_not_depend_on_the_session(spark):
    rnd = random.Random(9)
    rows = [(f"u{i}", rnd.gauss(3000, 900), rnd.random()) for i in range(300)]
    before, found = spark.conf.get("spark.sql.shuffle.partitions"), []
    try:
        for partitions in (1, 4, 8):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            df = spark.createDataFrame(rows, "key string, spend double, outcome double").repartition(partitions)
            found.append(sorted((r.key, r.prediction) for r in kmeans_segments(df, ["spend", "outcome"], key="key").collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found[0] == found[1] == found[2]


def test_larger_tables_are_fitted_in_more_partitions(spark, monkeypatch):
    monkeypatch.setattr(segments, "FIT_PARTITION_ROWS", 10)
    df = spark.createDataFrame(_blobs(), "key string, x double, y double, blob int")
    out = {(r.blob, r.prediction) for r in kmeans_segments(df, ["x", "y"], key="key", k=4).collect()}
    assert out == {(0, 0), (2, 1), (1, 2), (3, 3)}


def test_quadrants_and_labels(spark):
    rows = [("a", 1.0, 0.9, 0), ("b", 1.0, 0.1, 0), ("c", 9.0, 0.9, 1), ("d", 9.0, 0.1, 1)]
    df = spark.createDataFrame(rows, "key string, spend double, outcome double, seg int")
    q = {r.key: r.quadrant for r in classify_quadrants(df, "spend", "outcome").collect()}
    assert q == {"a": "Highly efficient", "b": "Under-resourced", "c": "Efficient", "d": "Inefficient"}
    labels = {r.seg: r.label for r in label_segments(df, "seg", "spend", "outcome").collect()}
    assert labels == {0: "Highly efficient", 1: "Efficient"}
