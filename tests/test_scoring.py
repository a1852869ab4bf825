"""The efficiency model on worked examples of invented rows."""

from __future__ import annotations

import pytest

from spendscore.operators.scoring import ScoreSpec, score_units
from spendscore.plans.gold import rank_efficiency

SCHEMA = ("county_clean string, health_spend_per_capita double, infant_mortality_rate double, "
          "maternal_mortality_rate double, under_5_mortality_rate double")


def _score(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    return {r.county_clean: r for r in rank_efficiency(score_units(df, ScoreSpec())).collect()}


def test_worked_example_with_tie_and_incomplete_row(spark):
    rows = [
        ("a", 100.0, 20.0, 200.0, 40.0),
        ("b", 200.0, 10.0, 100.0, 20.0),
        ("c", 200.0, 10.0, 100.0, 20.0),
        ("d", 300.0, 30.0, 300.0, 60.0),
        ("e", 500.0, None, 200.0, 40.0),  # sets the spend maximum but has no outcome
    ]
    got = _score(spark, rows)
    assert got["a"].spend_norm == 0 and got["a"].outcome_score == 0.5
    assert got["a"].cost_efficiency == pytest.approx(50.0)
    assert got["b"].spend_norm == pytest.approx(0.25)
    assert got["b"].cost_efficiency == pytest.approx(1 / 0.26)
    assert got["b"].efficiency_score == pytest.approx(100 * (1 / 0.26) / 50)
    assert got["d"].efficiency_score == 0
    assert got["e"].outcome_score is None and got["e"].efficiency_score is None
    assert [got[k].efficiency_rank for k in "abcde"] == [1, 2, 3, 4, 5]


def test_scores_worked_out_by_hand(spark):
    # Spending runs from 1,000 to 2,000, so its norms are 0, 0.09, 0.49, 0.99 and 1; each rate runs over a round range.
    rows = [
        ("cheap", 1000.0, 9.0, 90.0, 18.0, 0.1, 10.0, 100.0),
        ("good value", 1090.0, 2.0, 20.0, 4.0, 0.8, 8.0, 80.0),
        ("middling", 1490.0, 5.0, 50.0, 10.0, 0.5, 1.0, 10.0),
        ("best outcome", 1990.0, 0.0, 0.0, 0.0, 1.0, 1.0, 10.0),
        ("worst", 2000.0, 10.0, 100.0, 20.0, 0.0, 0.0, 0.0),
    ]
    got = _score(spark, [r[:5] for r in rows])
    for name, *_, outcome, efficiency, score in rows:
        found = got[name].outcome_score, got[name].cost_efficiency, got[name].efficiency_score
        assert found == pytest.approx((outcome, efficiency, score), abs=1e-9)


def test_constant_and_null_columns_give_null_norms(spark):
    rows = [("a", 5.0, 1.0, None, 3.0), ("b", 5.0, 2.0, None, 4.0)]
    got = _score(spark, rows)
    assert got["a"].spend_norm is None and got["a"].maternal_mortality_norm is None
    assert got["a"].efficiency_score is None


def test_empty_input_gives_no_rows(spark):
    assert _score(spark, []) == {}


def test_weights_and_offset_change_the_score(spark):
    rows = [("a", 100.0, 20.0, 200.0, 40.0), ("b", 200.0, 10.0, 300.0, 20.0), ("c", 300.0, 30.0, 100.0, 60.0)]
    df = spark.createDataFrame(rows, SCHEMA)
    base = {r.county_clean: r.outcome_score for r in score_units(df).collect()}
    heavy = {r.county_clean: r.outcome_score for r in score_units(df, ScoreSpec(weights=(2.0, 1.0, 1.0))).collect()}
    assert base["b"] == pytest.approx((1.0 + 0.0 + 1.0) / 3)
    assert heavy["b"] == pytest.approx((2.0 + 0.0 + 1.0) / 4)


def test_preview_keeps_units_without_scores(spark, tmp_path):
    from spendscore.plans import reports

    # Invented tables: twelve units, only two with mortality rates, so most scores are NULL.
    d = str(tmp_path)
    units = [f"Unit {i:02d}" for i in range(12)]
    spark.createDataFrame([(u, "1,000", f"{100 + i}", "60", "40") for i, u in enumerate(units)],
                          "County string, Total_Budget string, Health_Total string, Health_Recurrent string, "
                          "Health_Development string").write.parquet(f"{d}/budget_allocation.parquet")
    spark.createDataFrame([(u, "Total Population", "Number", 1000 + i) for i, u in enumerate(units)],
                          "Administrative_Unit string, Background_Characteristic string, Units string, Y2019 long"
                          ).write.parquet(f"{d}/census_population.parquet")
    rates = [(u, ind, v) for u, base in ((units[0], 10.0), (units[1], 20.0))
             for ind, v in (("Infant Mortality Rate (Per 1,000 Live Births)", base),
                            ("Under 5 Mortality Rate (Per 1,000 Live Births)", base * 2),
                            ("Maternal Mortality Rate (Per 100,000 Live Births)", base * 30))]
    spark.createDataFrame(rates, "County string, Indicator string, Y2019 double").write.parquet(
        f"{d}/mortality_indicators.parquet")
    spark.createDataFrame([], "Administrative_Unit string, Indicator string, Units string, Y2016 long, Y2017 long, "
                              "Y2018 long, Y2019 long, Y2020 long").write.parquet(f"{d}/hospital_outcomes.parquet")
    rows = reports.preview_rows(spark, d).collect()
    assert len(rows) == 10
    assert sorted(r.efficiency_rank for r in rows) == list(range(1, 11))
    assert len(reports.top_k_efficiency(spark, d).collect()) == 2
