"""Queries without result SQL, checked against brute-force computations in Python."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from conftest import run_duckdb
from spendscore.plans import gold, quality, reports, sensitivity
from spendscore.plans.units import UNIT_NAME_COLUMNS, sql_unit_key


@pytest.fixture(scope="module", params=["small", "odd"])
def data_dir(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


@pytest.fixture(scope="module")
def segments(spark, data_dir):
    return [r.asDict() for r in gold.segment(gold.scored_from_dir(spark, data_dir)).collect()]


def test_approx_distinct_within_five_percent(spark, data_dir):
    got = {r.source_table: r.approx_keys for r in quality.approx_distinct_units(spark, data_dir).collect()}
    for source, col in UNIT_NAME_COLUMNS.items():
        _, rows = run_duckdb(data_dir, f"SELECT count(DISTINCT {sql_unit_key(col)}) FROM {source}")
        exact = rows[0][0]
        assert abs(got[source] - exact) <= 0.05 * exact


def test_approx_quantiles_rank_error(spark, data_dir):
    values = sorted(r.health_spend_per_capita for r in gold.scored_from_dir(spark, data_dir).collect()
                    if r.health_spend_per_capita is not None)
    n = len(values)
    for r in reports.approx_spend_quantiles(spark, data_dir).collect():
        target = math.ceil(r.q * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == r.value]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_sensitivity_base_matches_gold(spark, data_dir):
    gold_ranks = {r.county_clean: r.efficiency_rank for r in gold.gold_efficiency(spark, data_dir).collect()}
    rows = sensitivity.efficiency_sensitivity(spark, data_dir).collect()
    base = {r.county_clean: r.efficiency_rank for r in rows if r.scenario == "base"}
    assert base == gold_ranks
    base_max = defaultdict(int)
    for r in rows:
        if r.scenario == "base":
            base_max[r.county_clean] = max(base_max[r.county_clean], r.efficiency_rank)
    per_scenario = defaultdict(list)
    for r in rows:
        per_scenario[r.scenario].append(r)
        assert r.base_rank == base_max[r.county_clean]
        assert r.rank_change == r.base_rank - r.efficiency_rank
    assert set(per_scenario) == {s[0] for s in sensitivity.SCENARIOS}
    for scenario_rows in per_scenario.values():
        ordered = sorted(scenario_rows, key=lambda r: (r.efficiency_score is None, -(r.efficiency_score or 0),
                                                       r.county_clean))
        assert [r.efficiency_rank for r in ordered] == list(range(1, len(ordered) + 1))


def test_segment_views(spark, data_dir, segments):
    sizes = {r.prediction: r.n for r in reports.segment_sizes(spark, data_dir).collect()}
    want = defaultdict(int)
    for s in segments:
        want[s["prediction"]] += 1
    assert sizes == dict(want)

    prof = {r.prediction: r for r in reports.segment_profile_view(spark, data_dir).collect()}
    for p, n in want.items():
        members = [s for s in segments if s["prediction"] == p]
        assert prof[p].mean_spend == pytest.approx(sum(m["health_spend_per_capita"] for m in members) / n)
        assert prof[p].mean_outcome == pytest.approx(sum(m["outcome_score"] for m in members) / n)

    overall_spend = sum(s["health_spend_per_capita"] for s in segments) / len(segments)
    overall_outcome = sum(s["outcome_score"] for s in segments) / len(segments)
    names = {(True, True): "Efficient", (True, False): "Inefficient", (False, True): "Highly efficient",
             (False, False): "Under-resourced"}
    for r in reports.label_segments_view(spark, data_dir).collect():
        assert r.label == names[(r.mean_spend >= overall_spend, r.mean_outcome >= overall_outcome)]


def test_segment_positions_and_ranks(spark, data_dir, segments):
    def score_key(s):
        return (s["efficiency_score"] is None, -(s["efficiency_score"] or 0), s["county_clean"])

    members = {r.county_clean: r.position for r in reports.segment_members(spark, data_dir).collect()}
    ordered = sorted(segments, key=lambda s: (-s["prediction"],) + score_key(s))
    assert members == {s["county_clean"]: i + 1 for i, s in enumerate(ordered)}

    within = {r.county_clean: r.segment_rank for r in reports.rank_within_segment(spark, data_dir).collect()}
    groups = defaultdict(list)
    for s in segments:
        groups[s["prediction"]].append(s)
    for group in groups.values():
        for i, s in enumerate(sorted(group, key=score_key)):
            assert within[s["county_clean"]] == i + 1


def test_league_table(spark, data_dir):
    rows = reports.league_table_by_spend(spark, data_dir).collect()
    ordered = sorted(rows, key=lambda r: (r.health_spend_per_capita is None, -(r.health_spend_per_capita or 0),
                                          r.county_clean))
    assert [r.position for r in ordered] == list(range(1, len(rows) + 1))
    gold_ranks = {r.county_clean: r.efficiency_rank for r in gold.gold_efficiency(spark, data_dir).collect()}
    assert {r.county_clean: r.efficiency_rank for r in rows} == gold_ranks
    for r in rows:
        complete = r.health_spend_per_capita is not None and r.outcome_score is not None
        assert (r.prediction is not None) == complete


def test_scaled_segments_law(spark, data_dir):
    rows = reports.kmeans_scaled_segments(spark, data_dir).collect()
    assert all(0.0 <= r.scaled_spend <= 1.0 and 0.0 <= r.scaled_outcome <= 1.0 for r in rows)
    sums = defaultdict(lambda: [0.0, 0.0, 0])
    for r in rows:
        s = sums[r.prediction]
        s[0] += r.scaled_spend
        s[1] += r.scaled_outcome
        s[2] += 1
    means = {p: (a / n, b / n) for p, (a, b, n) in sums.items()}
    assert sorted(means, key=lambda p: means[p]) == sorted(means)
    for r in rows:
        d = {p: (r.scaled_spend - m[0]) ** 2 + (r.scaled_outcome - m[1]) ** 2 for p, m in means.items()}
        assert d[r.prediction] <= min(d.values()) + 1e-4
