"""The layered pipeline: bronze, silver, gold and export, rerun after rerun."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from spendscore.operators.aggregates import distinct_count
from spendscore.plans import bronze, gold
from spendscore.plans.units import RAW_TABLES
from spendscore.session import storage_dir
from spendscore.sources.tables import table_overwrite, table_scan


def test_bronze_ingest_reports_every_table(spark, small_dir):
    report = {r.bronze_table: r for r in bronze.bronze_ingest(spark, small_dir).collect()}
    assert set(report) == {f"bronze_{t}" for t in RAW_TABLES}
    for t in RAW_TABLES:
        assert report[f"bronze_{t}"].rows == spark.read.parquet(os.path.join(small_dir, f"{t}.parquet")).count()
    assert report["bronze_budget_allocation"].column_names[0] == "County"
    assert report["bronze_census_population"].column_names == [
        "administrative_unit", "background_characteristic", "units", "y2019"]
    assert report["bronze_budget_breakdown"].column_names[0] == "unnamed_0"


def test_table_overwrite_replaces(spark):
    root = storage_dir(spark)
    first = spark.createDataFrame([(1,), (2,)], "x int")
    table_overwrite(first, root, "scratch", "t")
    again = table_overwrite(first.filter("x = 1"), root, "scratch", "t")
    assert again.count() == 1
    assert spark.table("scratch.t").count() == 1


def test_a_reader_and_a_failed_write_keep_the_old_table(spark):
    root = tempfile.mkdtemp(prefix="tables-")
    table_overwrite(spark.createDataFrame([(1,), (2,)], "x int"), root, "scratch", "kept")
    reader = spark.table("scratch.kept")
    failing = spark.createDataFrame([(1,), (0,)], "x int").select(F.assert_true(F.col("x") > 0).isNull().cast("int").alias("x"))
    with pytest.raises(Exception, match="is not true"):
        table_overwrite(failing, root, "scratch", "kept")
    assert spark.table("scratch.kept").count() == 2
    table_overwrite(spark.createDataFrame([(3,)], "x int"), root, "scratch", "kept")
    assert sorted(r.x for r in reader.collect()) == [1, 2]  # a read that began before the switch
    assert [r.x for r in table_scan(spark, "scratch", "kept").collect()] == [3]


def test_full_refresh_stores_the_null_counts(spark, small_dir):
    table_overwrite(spark.createDataFrame([("old", -1)], "column_name string, n long"), storage_dir(spark), "silver", "county_master_nulls")
    gold.full_refresh_run(spark, small_dir)
    names = [r.column_name for r in spark.table("silver.county_master_nulls").collect()]
    assert sorted(names) == sorted(spark.table("silver.county_master").columns)


def test_full_refresh_is_idempotent(spark, small_dir):
    first = {r.county_clean: r for r in gold.full_refresh_run(spark, small_dir).collect()}
    second = gold.full_refresh_run(spark, small_dir).collect()
    assert len(second) == len(first)
    assert {r.county_clean: r for r in second} == first
    root = storage_dir(spark)
    stored = spark.table("gold.county_efficiency")
    assert stored.count() == len(first)
    export = spark.read.option("header", "true").csv(os.path.join(root, "export", "county_efficiency_csv"))
    assert export.count() == len(first) and "features" not in export.columns
    assert len(export.columns) == 30


def test_gold_segmented_laws(spark, small_dir):
    seg = gold.gold_segmented(spark, small_dir)
    rows = seg.collect()
    assert all(r.health_spend_per_capita is not None and r.outcome_score is not None for r in rows)
    assert {r.prediction for r in rows} <= {0, 1, 2, 3}
    means = {}
    for r in rows:
        m = means.setdefault(r.prediction, [0.0, 0.0, 0])
        m[0] += r.health_spend_per_capita
        m[1] += r.outcome_score
        m[2] += 1
    centres = {p: (a / n, b / n) for p, (a, b, n) in means.items()}
    ordered = sorted(centres, key=lambda p: centres[p])
    assert ordered == sorted(centres)
    for r in rows:
        d = {p: (r.health_spend_per_capita - c[0]) ** 2 + (r.outcome_score - c[1]) ** 2 for p, c in centres.items()}
        assert d[r.prediction] <= min(d.values()) + 1e-4
    assert rows[0].features == [rows[0].health_spend_per_capita, rows[0].outcome_score]


def test_export_ranks_are_recomputed(spark, small_dir):
    rows = gold.efficiency_export(spark, small_dir).collect()
    ranks = sorted(r.efficiency_rank for r in rows)
    assert ranks == list(range(1, len(rows) + 1))
    ordered = sorted(rows, key=lambda r: (-r.efficiency_score, r.county_clean))
    assert [r.efficiency_rank for r in ordered] == list(range(1, len(rows) + 1))


def test_bronze_collision_fails(spark, tmp_path):
    data = tmp_path / "data"
    data.mkdir()
    bad = spark.createDataFrame([(1, 2)], "`A B` int, `a_b` int")
    with pytest.raises(ValueError):
        from spendscore.operators.filters import normalize_column_names
        normalize_column_names(bad)


def test_table_entry_follows_schema_and_folder(spark):
    first, second = tempfile.mkdtemp(prefix="tables-"), tempfile.mkdtemp(prefix="tables-")
    table_overwrite(spark.createDataFrame([(1,)], "a int"), first, "scratch", "t")
    table_overwrite(spark.createDataFrame([(1, 2)], "a int, b int"), first, "scratch", "t")
    assert spark.table("scratch.t").columns == ["a", "b"]
    table_overwrite(spark.createDataFrame([(7, 8)], "a int, b int"), second, "scratch", "t")
    assert [tuple(r) for r in spark.table("scratch.t").collect()] == [(7, 8)]


def test_counts_of_an_empty_source_are_zero(spark):
    assert spark.createDataFrame([], "a string").agg(distinct_count("a")).first()[0] == 0
