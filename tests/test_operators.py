"""Operators on small invented rows: sources and sinks, unions, reshaping, profiles, edge cases."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from spendscore.operators.aggregates import distinct_count, histogram, null_profile, pearson, summary_stats
from spendscore.operators.filters import (
    assign_column_names,
    drop_blank_rows,
    drop_header_rows,
    keep_numeric_rows,
    rename_columns,
    union_by_name,
    union_by_position,
)
from spendscore.operators.joins import join_optional, join_required, key_coverage
from spendscore.operators.reshape import pivot_indicators, unpivot
from spendscore.sources.tables import csv_export, csv_scan


def test_csv_round_trip_drops_vectors(spark):
    # Invented amounts with quoted commas, written to a path with spaces and parentheses.
    folder = os.path.join(tempfile.mkdtemp(prefix="csv-"), "out (v1), final")
    df = spark.createDataFrame([("a", "1,000", [1.0, 2.0]), ("b", None, [3.0, 4.0])], "k string, amt string, f array<double>")
    with pytest.raises(ValueError):
        csv_export(df, folder)
    csv_export(df, folder, without=["f"])
    back = csv_scan(spark, folder, schema="k string, amt string")
    assert sorted(tuple(r) for r in back.collect()) == [("a", "1,000"), ("b", None)]
    inferred = csv_scan(spark, folder)
    assert inferred.columns == ["k", "amt"]


@pytest.mark.parametrize("columns", [1, 2])
def test_csv_keeps_every_text(spark, columns):
    # Odd texts made up for the test: quotes, line breaks, outer white space, signs that other dialects treat apart.
    odd = [" lead", "trail ", 'a"b', '"q"', '"', '""', "x,y", ",", "a\nb", "a\r\nb", "a\rb", "\n", "\r", "\ttab\t", " ", "#c",
           "\\", 'a\\"b', "a\\", "NaN", "null", "é’ 漢🙂", "\x00z", "'", "\x0b", "\x85", "\ufeffb", '"\n"\n', None, None]
    df = spark.createDataFrame([(t, i / 3) for i, t in enumerate(odd)], "t string, d double").select("t", "d").coalesce(2)
    df = df if columns == 2 else df.select("t")
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "odd")
    csv_export(df, path)
    back = [tuple(r) for r in csv_scan(spark, path, df.schema).collect()]
    assert sorted(back, key=repr) == sorted([tuple(r) for r in df.collect()], key=repr)


def test_unions(spark):
    a = spark.createDataFrame([("x", "1")], "p string, q string")
    b = spark.createDataFrame([("y", "2", "3")], "r string, s string, t string")
    pos = union_by_position([a, b])
    assert pos.columns == ["c0", "c1", "c2"]
    assert sorted(tuple(r) for r in pos.collect()) == [("x", "1", None), ("y", "2", "3")]
    named = union_by_name([a, spark.createDataFrame([("z",)], "q string")])
    assert sorted((tuple(r) for r in named.collect()), key=str) == [("x", "1"), (None, "z")]


def test_names_and_renames(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    assert assign_column_names(df, ["County", "Total_Budget", "Health_Total"]).columns == [
        "County", "Total_Budget", "Health_Total"]
    assert rename_columns(df, {"a": "x", "missing": "y"}).columns == ["x", "b"]
    with pytest.raises(ValueError):
        rename_columns(df, {"missing": "y"}, strict=True)


def test_row_filters(spark):
    rows = [("County", "Total Budget"), ("Alpha", "1,200"), ("Beta", None), (None, None), ("Gamma", "-5"),
            ("Delta", "1.5"), ("Eps", "")]
    df = spark.createDataFrame(rows, "c0 string, c1 string")
    headers_gone = drop_header_rows(df, ["c0", "c1"], ["County", "Total Budget"])
    assert headers_gone.count() == 6  # the NULL-cell rows stay
    assert [r.c0 for r in keep_numeric_rows(df, "c1").collect()] == ["Alpha"]
    assert drop_blank_rows(df).count() == 6


def test_pivot_then_unpivot_round_trip(spark):
    long = spark.createDataFrame(
        [("a", "x", 1.0), ("a", "y", 2.0), ("b", "x", 3.0), ("b", None, 9.0), ("a", "x", 0.5)],
        "k string, ind string, v double",
    )
    wide = pivot_indicators(long, ["k"], "ind", "v", {"x": "x", "y": "y"})
    got = {r.k: (r.x, r.y) for r in wide.collect()}
    assert got == {"a": (1.0, 2.0), "b": (3.0, None)}  # duplicates resolve to the larger value
    back = unpivot(wide, ["k"], {"x": "x", "y": "y"}, "ind", "v").filter(F.col("v").isNotNull())
    assert sorted(tuple(r) for r in back.collect()) == [("a", "x", 1.0), ("a", "y", 2.0), ("b", "x", 3.0)]


def test_joins_and_coverage(spark):
    left = spark.createDataFrame([("a", 1), ("b", 2)], "k string, l int")
    right = spark.createDataFrame([("a", 10), ("c", 30)], "k string, r int")
    assert [tuple(r) for r in join_required(left, right, ["k"]).collect()] == [("a", 1, 10)]
    assert sorted(tuple(r) for r in join_optional(left, [right], ["k"]).collect()) == [("a", 1, 10), ("b", 2, None)]
    cov = sorted(tuple(r) for r in key_coverage(left.select("k"), right.select("k"), "k").collect())
    assert cov == [("b", "left_only"), ("c", "right_only")]


def test_profiles(spark):
    df = spark.createDataFrame([(1.0, None), (float("nan"), "x"), (None, "x")], "a double, b string")
    prof = {r.column_name: (r.null_count, r.rows) for r in null_profile(df).collect()}
    assert prof == {"a": (1, 3), "b": (1, 3)}  # NaN is not NULL
    assert df.agg(distinct_count("b")).first()[0] == 2  # NULL counts as one value
    one = spark.createDataFrame([(5.0,)], "a double")
    stats = summary_stats(one, ["a"]).first()
    assert (stats.n, stats.mean, stats.stddev, stats.min, stats.max) == (1, 5.0, None, 5.0, 5.0)


def test_histogram_edges(spark):
    df = spark.createDataFrame([(0.0,), (5.0,), (10.0,), (None,)], "x double")
    got = {r.bin: r.n_units for r in histogram(df, "x", 2).collect()}
    assert got == {0: 1, 1: 2}
    const = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    assert [(r.bin, r.lower, r.upper, r.n_units) for r in histogram(const, "x", 10).collect()] == [(0, 3.0, 3.0, 2)]


def test_pearson_edges(spark):
    df = spark.createDataFrame([(1.0, 2.0, 7.0), (2.0, 4.0, 7.0), (3.0, None, 7.0)], "x double, y double, c double")
    got = {(r.x, r.y): (r.n, r.r) for r in pearson(df, [("x", "y"), ("x", "c")]).collect()}
    assert got[("x", "y")][0] == 2 and got[("x", "y")][1] == pytest.approx(1.0)
    assert got[("x", "c")] == (3, None)
