"""Each job against its result SQL (DuckDB) on the small and the odd tables."""

from __future__ import annotations

import pytest

from conftest import run_duckdb
from helpers import assert_same_rows
from spendscore.plans import budget_book, compare, extracts, gold, national, panel, quality, regions, reports, silver

CASES = {
    "silver_master": (silver.master_from_dir, silver.SILVER_MASTER_SQL),
    "silver_master_compact": (silver.silver_master_compact, silver.SILVER_MASTER_COMPACT_SQL),
    "budget_parsed": (silver.budget_parsed, silver.BUDGET_PARSED_SQL),
    "population_by_unit": (silver.population_by_unit, silver.POPULATION_BY_UNIT_SQL),
    "mortality_wide": (silver.mortality_wide, silver.MORTALITY_WIDE_SQL),
    "hospital_period_means": (silver.hospital_period_means, silver.HOSPITAL_PERIOD_MEANS_SQL),
    "gold_efficiency": (gold.gold_efficiency, gold.GOLD_EFFICIENCY_SQL),
    "top_k_efficiency": (reports.top_k_efficiency, reports.TOP_K_EFFICIENCY_SQL),
    "bottom_k_efficiency": (reports.bottom_k_efficiency, reports.BOTTOM_K_EFFICIENCY_SQL),
    "best_worst_15": (reports.best_worst_15, reports.BEST_WORST_15_SQL),
    "preview_rows": (reports.preview_rows, reports.PREVIEW_ROWS_SQL),
    "spend_histogram": (reports.spend_histogram, reports.SPEND_HISTOGRAM_SQL),
    "score_histogram": (reports.score_histogram, reports.SCORE_HISTOGRAM_SQL),
    "metric_correlations": (reports.metric_correlations, reports.METRIC_CORRELATIONS_SQL),
    "spending_composition_long": (reports.spending_composition_long, reports.SPENDING_COMPOSITION_LONG_SQL),
    "mortality_breakdown_long": (reports.mortality_breakdown_long, reports.MORTALITY_BREAKDOWN_LONG_SQL),
    "classify_quadrants": (reports.classify_quadrants_view, reports.CLASSIFY_QUADRANTS_SQL),
    "quadrant_counts": (reports.quadrant_counts, reports.QUADRANT_COUNTS_SQL),
    "distinct_key_counts": (quality.distinct_key_counts, quality.DISTINCT_KEY_COUNTS_SQL),
    "null_profile": (quality.null_profile_view, quality.NULL_PROFILE_SQL),
    "summary_stats": (quality.summary_stats_view, quality.SUMMARY_STATS_SQL),
    "key_coverage": (quality.key_coverage_view, quality.KEY_COVERAGE_SQL),
    "unit_name_variants": (quality.unit_name_variants, quality.UNIT_NAME_VARIANTS_SQL),
    "unit_match_repair": (quality.unit_match_repair, quality.UNIT_MATCH_REPAIR_SQL),
    "indicator_conflicts": (quality.indicator_conflicts, quality.INDICATOR_CONFLICTS_SQL),
    "budget_reconciliation": (quality.budget_reconciliation, quality.BUDGET_RECONCILIATION_SQL),
    "clean_allocation_extract": (extracts.clean_allocation_extract, extracts.CLEAN_ALLOCATION_EXTRACT_SQL),
    "clean_breakdown_extract": (extracts.clean_breakdown_extract, extracts.CLEAN_BREAKDOWN_EXTRACT_SQL),
    "fragment_quarantine": (extracts.fragment_quarantine, extracts.FRAGMENT_QUARANTINE_SQL),
    "breakdown_split": (extracts.breakdown_split, extracts.BREAKDOWN_SPLIT_SQL),
    "facility_slice_2019": (national.facility_slice_2019, national.FACILITY_SLICE_2019_SQL),
    "professionals_period_mean": (national.professionals_period_mean, national.PROFESSIONALS_PERIOD_MEAN_SQL),
    "national_expenditure_long": (national.national_expenditure_long, national.NATIONAL_EXPENDITURE_LONG_SQL),
    "facility_ownership_mix": (national.facility_ownership_mix, national.FACILITY_OWNERSHIP_MIX_SQL),
    "expenditure_shares": (national.expenditure_shares, national.EXPENDITURE_SHARES_SQL),
    "efficiency_by_region": (regions.efficiency_by_region, regions.EFFICIENCY_BY_REGION_SQL),
    "unit_budget_book": (budget_book.unit_budget_book, budget_book.UNIT_BUDGET_BOOK_SQL),
    "frontier_benchmark": (compare.frontier_benchmark, compare.FRONTIER_BENCHMARK_SQL),
    "spending_inequality": (compare.spending_inequality, compare.SPENDING_INEQUALITY_SQL),
    "shortage_diagnosis": (compare.shortage_diagnosis, compare.SHORTAGE_DIAGNOSIS_SQL),
    "efficiency_panel": (panel.efficiency_panel, panel.EFFICIENCY_PANEL_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_result_sql(spark, small_dir, odd_dir, name, which):
    data_dir = small_dir if which == "small" else odd_dir
    fn, sql = CASES[name]
    df = fn(spark, data_dir)
    cols, ref = run_duckdb(data_dir, sql)
    assert df.columns == cols
    assert_same_rows([tuple(r) for r in df.collect()], ref)
