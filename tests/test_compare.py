"""Comparisons of units, yearly panels and the budget book, on small rows against plain versions."""

from __future__ import annotations

import itertools
import os
import random
import statistics
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendscore.operators.ranking import before_each, exact_median
from spendscore.operators.regression import fit_linear
from spendscore.plans import bronze, budget_book, compare, panel


@pytest.mark.parametrize("partitions", [1, 5])
def test_running_values_before_each_row(spark, partitions):
    rnd = random.Random(3)
    rows = [(rnd.choice(["hot"] * 8 + ["a", None]), i, rnd.choice([None, 1, 2, 3, 50])) for i in range(300)]
    df = spark.createDataFrame(rows, "g string, i int, v int")
    values = {"total": ("sum", "v"), "low": ("min", "v"), "high": ("max", "v")}
    for r in before_each(df, ["g"], [F.col("i").asc()], values, partitions).collect():
        before = [v for g, i, v in rows if g == r.g and i < r.i and v is not None]
        assert (r.total, r.low, r.high) == (sum(before), min(before, default=None), max(before, default=None))


@pytest.mark.parametrize("values", [[], [None], [3.0], [1.0, 2.0], [5.0] * 40 + [1.0, 9.0], [4.0, None, 1.0, 8.0, 2.0], [-1.0, -1.0, 7.0, 8.0]])
def test_median_of_odd_and_even_counts(spark, values):
    known = [v for v in values if v is not None]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    assert exact_median(df, "v") == (statistics.median(known) if known else None)


def test_frontier_matches_all_pairs(spark):
    rnd = random.Random(4)
    units = [(f"u{i}", float(rnd.randint(0, 12)), rnd.randint(0, 8) / 8, float(rnd.randint(1, 9))) for i in range(150)]
    df = spark.createDataFrame(units, "county_clean string, health_spend_per_capita double, outcome_score double, population_2019 double")
    found = {r.county_clean: r for r in compare.frontier(df).collect()}
    assert len(found) == len(units)
    for name, spend, outcome, people in units:
        best = min((-y, x, n) for n, x, y, _ in units if x <= spend)
        least = min(x for _, x, y, _ in units if y >= outcome)
        r = found[name]
        assert (r.best_outcome, r.benchmark_unit, r.least_spend) == (-best[0], best[2], least)
        assert (r.outcome_gap, r.possible_saving) == (-best[0] - outcome, (spend - least) * people)
        better = any((x <= spend and y > outcome) or (x < spend and y >= outcome) for _, x, y, _ in units)
        assert r.on_frontier == (not better)
    assert compare.frontier(df.limit(0)).count() == 0


def _gini(units):
    people, money = sum(p for _, p in units), sum(x * p for x, p in units)
    return sum(p * q * abs(x - y) for (x, p), (y, q) in itertools.product(units, units)) / (2 * people * money)


def test_gini_matches_all_pairs_and_ignores_splits(spark):
    rnd = random.Random(5)
    regions = {"hot": [(float(rnd.randint(1, 40)), float(rnd.randint(1, 9))) for _ in range(200)], "one": [(7.0, 3.0)],
               "even": [(2.5, 1.0)] * 5, "two": [(0.0, 1.0), (10.0, 1.0)]}
    rows = [(g, x, p) for g, units in regions.items() for x, p in units]
    split = [(g, x, p / 2) for g, x, p in rows for _ in range(2)]
    for table in (rows, split):
        out = compare.gini(spark.createDataFrame([*table, ("none", 0.0, 4.0)], "g string, x double, p double"), "g", "x", "p")
        found = {r.g: r for r in out.collect()}
        for g, units in regions.items():
            assert found[g].gini == pytest.approx(_gini(units), abs=1e-12)
        assert found["one"].gini == found["even"].gini == 0.0 and found["none"].gini is None
        assert found["two"].gini == 0.5 and found["two"].mean == 5.0


def test_least_squares_matches_numpy(spark):
    rng = np.random.default_rng(6)
    x = rng.standard_normal((60, 3)) * [1, 1e6, 1e-3] + [5, 1e7, 0]
    y = x @ [2, 3e-6, 400] + rng.standard_normal(60)
    rows = [(*map(float, a), float(b)) for a, b in zip(x, y)] + [(1.0, None, 1.0, 1.0), (1.0, 1.0, 1.0, None)]
    df = spark.createDataFrame(rows, "a double, b double, c double, y double").repartition(7)
    fit = fit_linear(df, "y", ["a", "b", "c"])
    design = np.column_stack([np.ones(60), x])
    expected, residual = np.linalg.lstsq(design, y)[:2]
    errors = np.sqrt(np.diag(np.linalg.inv(design.T @ design)) * residual / 56)
    assert fit.n == 60
    assert list(fit.coefficients.values()) == pytest.approx(list(expected), rel=1e-6)
    assert list(fit.std_errors.values()) == pytest.approx(list(errors), rel=1e-6)
    assert fit.r_squared == pytest.approx(1 - residual[0] / ((y - y.mean()) ** 2).sum())
    dependent = df.withColumn("c", F.col("a") * 3 - F.col("b") / 7)
    constant = df.withColumn("c", F.lit(0.1))
    for bad in (dependent, constant, df.limit(4)):
        assert fit_linear(bad, "y", ["a", "b", "c"]).coefficients is None


def test_shortages_use_medians_of_all_units(spark):
    units = [("a", "Inefficient", 0.1), ("b", "Under-resourced", 0.2), ("c", "Efficient", 0.9), ("d", "Highly efficient", 0.8),
             ("e", "Inefficient", 0.3), ("f", "Inefficient", 0.3)]
    supply = [("a", 1.0, 10.0), ("b", 5.0, 2.0), ("c", 9.0, 30.0), ("d", 5.0, 20.0), ("e", None, 1.0), ("other", 0.0, 0.0)]
    out = compare.shortages(
        spark.createDataFrame(units, "county_clean string, quadrant string, outcome_score double"),
        spark.createDataFrame(supply, "county_clean string, facilities double, workers double"),
    )
    found = {r.county_clean: (r.facilities_median, r.workers_median, r.shortage) for r in out.collect()}
    assert found == {"a": (5.0, 10.0, "facilities"), "b": (5.0, 10.0, "workers"), "e": (5.0, 10.0, None), "f": (5.0, 10.0, None)}


def _yearly(spark, data_dir):
    return spark.read.parquet(os.path.join(data_dir, "yearly_indicators.parquet"))


def test_panel_has_every_year_and_one_trend(spark, odd_dir):
    rows = panel.score_years(panel.unit_years(_yearly(spark, odd_dir), panel.SCORED)).collect()
    by_unit: dict[str, dict] = {}
    for r in rows:
        by_unit.setdefault(r.county_clean, {})[r.year] = r
    assert all(sorted(years) == list(range(2016, 2022)) for years in by_unit.values()) and "nadora" not in by_unit
    for years in by_unit.values():
        known = [(y, r.efficiency_score) for y, r in years.items() if r.efficiency_score is not None]
        assert len({r.score_trend for r in years.values()}) == 1
        if len(known) < 2:
            assert years[2016].score_trend is None
        else:
            assert years[2016].score_trend == pytest.approx(np.polyfit(*zip(*known), 1)[0], abs=1e-6)


def test_panel_keeps_units_without_values_and_repeated_rows_once(spark):
    spend, *rates = panel.SCORED
    rows = [(unit, text, *[value + year for year in range(6)]) for unit, value in (("Low County", 10.0), ("high", 20.0)) for text in panel.SCORED]
    rows += [*rows, (" LOW", spend, *[1.0] * 6), ("blank", spend, *[None] * 6), ("other", "Unknown", *[5.0] * 6)]
    rows += [(None, spend, *[99.0] * 6), ("Nadora", rates[0], *[99.0] * 6), ("unnamed", None, *[99.0] * 6)]
    df = spark.createDataFrame(rows, "Administrative_Unit string, Indicator string, " + ", ".join(f"Y{y} double" for y in panel.YEARS))
    found = {(r.county_clean, r.year): r for r in panel.score_years(panel.unit_years(df, panel.SCORED)).collect()}
    assert set(found) == set(itertools.product(("low", "high", "blank", "other", "unnamed"), panel.YEARS))
    for (unit, year), r in found.items():
        if unit in ("low", "high"):
            assert r.health_spend_per_capita == {"low": 10, "high": 20}[unit] + year - 2016
            assert (r.efficiency_rank, r.rank_change) == ({"low": 1, "high": 2}[unit], None if year == 2016 else 0)
        else:
            assert [*r][2:] == [None] * 9


def test_forecast_beats_the_last_score_and_knows_nothing_of_its_year(spark, small_dir):
    yearly = _yearly(spark, small_dir)
    first = panel.forecast_scores(panel.unit_years(yearly, panel.SCORED))
    errors = {r.method: r.median_error for r in panel.forecast_errors(first).collect()}
    assert errors["forecast"] < errors["last score repeated"]
    changed = yearly.withColumn("Y2021", F.when(F.col("Y2021") % 2 > 1, F.col("Y2021") * 9))
    again = {r.county_clean: r for r in panel.forecast_scores(panel.unit_years(changed, panel.SCORED)).collect()}
    rows = first.collect()
    assert len(again) == len(rows)
    for r in rows:
        assert np.isfinite(r.forecast_2021) and again[r.county_clean].forecast_2021 == pytest.approx(r.forecast_2021)
        assert (r.forecast_2022 is None) <= (r.actual_2021 is None)


def test_budget_book_puts_fused_cells_back(spark):
    # Budget rows made up for the test: fused cells, misread digits, repeated pages, headers and notes.
    pages = [
        ("a.pdf", 1, "County", "Total Budget", "Health Allocation", None, None, None, None),
        ("a.pdf", 1, "Red Bay County", "1,000", "90", "50", "40", None, None),
        ("a.pdf", 1, "Fused", "1,000  90", "50", "40", None, None, None),
        ("a.pdf", 1, "Later", "1,000", "90", "50  40", None, None, None),
        ("a.pdf", 1, "Misread", "1,2O0", "90", "-", "40", None, None),
        ("a.pdf", 1, "Total", "9", "9", "9", "9", None, None),
        ("a.pdf", 1, "Note: nothing", None, None, None, None, None, None),
        ("a.pdf", 1, None, "5", "5", "5", "5", None, None),
        ("b.pdf", 1, None, "Personnel Operations", "drugs", None, None, None, None),
        ("b.pdf", 1, "RED BAY", "10 20", "5", "15", "-", "30  -", "10"),
        ("b.pdf", 1, "Fused", "10 20", "5", "15", "1", "30 10", "0"),
        ("b.pdf", 1, "Alone", "7", "-", "x", None, "- -", "-"),
    ]
    df = spark.createDataFrame(pages, "source_file string, page_no int, " + ", ".join(f"c{i} string" for i in range(7)))
    for table in (df, df.union(df)):
        book = {r[0]: tuple(r[1:]) for r in budget_book.budget_book(table).collect()}
        assert book == {
            "red bay": (1000, 90, 50, 40, 10, 20, 5, 15, 0, 30, 0, 10, True),
            "fused": (1000, 90, 50, 40, 10, 20, 5, 15, 1, 30, 10, 0, False),
            "later": (1000, 90, 50, 40, *[None] * 9),
            "misread": (None, 90, None, 40, *[None] * 9),
            "alone": (*[None] * 4, 7, None, 0, None, None, 0, 0, 0, None),
        }


def test_sources_survive_the_way_through_csv(spark, small_dir):
    # Odd names made up for the test take the place of real ones in one source.
    folder = tempfile.mkdtemp(prefix="sources-")
    odd = ['"Quoted, twice"', "line\nbreak", "carriage\r\nreturn", "\ttab ", " padded ", "été 漢 🙂", "", None, "County"]
    for name in bronze.RAW_TABLES:
        df = spark.read.parquet(os.path.join(small_dir, f"{name}.parquet"))
        if name == "budget_allocation":
            df = spark.createDataFrame([(t, "1", None, t, "2") for t in odd * 2], df.schema)
        df.write.parquet(os.path.join(folder, f"{name}.parquet"))
    report = {(r.bronze_table, r.column_name): r for r in bronze.csv_source_load(spark, folder).collect()}
    stored = spark.table("bronze.bronze_budget_allocation")
    assert sorted((r.County or "") for r in stored.collect()) == sorted((t or "") for t in odd * 2)
    county = report["bronze_budget_allocation", "County"]
    known = [t for t in odd if t]
    assert (county.column_type, county.rows, county.filled, county.distinct_values) == ("string", 18, 14, 7)
    assert county.characters == 2 * sum(map(len, known))
    assert report["bronze_budget_allocation", "Health_Total"].characters == 0
    mortality = spark.read.parquet(os.path.join(small_dir, "mortality_indicators.parquet"))
    assert spark.table("bronze.bronze_mortality_indicators").exceptAll(mortality).count() == 0
    assert report["bronze_mortality_indicators", "Y2019"].characters is None


def test_column_report_of_odd_values_and_empty_tables(spark):
    rows = [("é ", 1, 0.0), ("é ", None, -0.0), ("", 2, float("nan")), (None, 2, float("nan")), (None, None, None)]
    odd = spark.createDataFrame(rows, "a string, `b.c` long, d double")
    stored = {"odd": odd, "empty": odd.limit(0), "numbers": odd.select("d", "d").toDF("x", "y")}
    report = bronze.column_report(stored)
    assert {tuple(r) for r in report.collect()} == {
        ("bronze_odd", "a", "string", 5, 3, 2, 4), ("bronze_odd", "b.c", "bigint", 5, 3, 2, None), ("bronze_odd", "d", "double", 5, 4, 2, None),
        ("bronze_empty", "a", "string", 0, 0, 0, 0), ("bronze_empty", "b.c", "bigint", 0, 0, 0, None), ("bronze_empty", "d", "double", 0, 0, 0, None),
        ("bronze_numbers", "x", "double", 5, 4, 2, None), ("bronze_numbers", "y", "double", 5, 4, 2, None),
    }
