"""Every job of the library by name, each a function ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from spendscore.plans import (
    bronze,
    budget_book,
    compare,
    extracts,
    gold,
    national,
    panel,
    quality,
    regions,
    reports,
    sensitivity,
    silver,
)
from spendscore.streaming import allocation_stream

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # extract cleanup
    "clean_allocation_extract": extracts.clean_allocation_extract,
    "clean_breakdown_extract": extracts.clean_breakdown_extract,
    "allocation_extract_stream": allocation_stream.allocation_extract_stream,
    "fragment_quarantine": extracts.fragment_quarantine,
    "repeated_page_extracts": extracts.repeated_page_extracts,
    "breakdown_split": extracts.breakdown_split,
    "unit_budget_book": budget_book.unit_budget_book,
    # layers
    "bronze_ingest": bronze.bronze_ingest,
    "csv_source_load": bronze.csv_source_load,
    "silver_master": silver.silver_master,
    "silver_master_compact": silver.silver_master_compact,
    "budget_parsed": silver.budget_parsed,
    "population_by_unit": silver.population_by_unit,
    "mortality_wide": silver.mortality_wide,
    "hospital_period_means": silver.hospital_period_means,
    "gold_efficiency": gold.gold_efficiency,
    "gold_segmented": gold.gold_segmented,
    "efficiency_export": gold.efficiency_export,
    "full_refresh_run": gold.full_refresh_run,
    # reports
    "top_k_efficiency": reports.top_k_efficiency,
    "bottom_k_efficiency": reports.bottom_k_efficiency,
    "best_worst_15": reports.best_worst_15,
    "preview_rows": reports.preview_rows,
    "league_table_by_spend": reports.league_table_by_spend,
    "spend_histogram": reports.spend_histogram,
    "score_histogram": reports.score_histogram,
    "metric_correlations": reports.metric_correlations,
    "approx_spend_quantiles": reports.approx_spend_quantiles,
    "spending_composition_long": reports.spending_composition_long,
    "mortality_breakdown_long": reports.mortality_breakdown_long,
    "segment_sizes": reports.segment_sizes,
    "segment_profile": reports.segment_profile_view,
    "label_segments": reports.label_segments_view,
    "segment_members": reports.segment_members,
    "rank_within_segment": reports.rank_within_segment,
    "kmeans_scaled_segments": reports.kmeans_scaled_segments,
    "classify_quadrants": reports.classify_quadrants_view,
    "quadrant_counts": reports.quadrant_counts,
    "efficiency_sensitivity": sensitivity.efficiency_sensitivity,
    "efficiency_by_region": regions.efficiency_by_region,
    # comparisons and years
    "frontier_benchmark": compare.frontier_benchmark,
    "spending_inequality": compare.spending_inequality,
    "outcome_drivers": compare.outcome_drivers,
    "shortage_diagnosis": compare.shortage_diagnosis,
    "efficiency_panel": panel.efficiency_panel,
    "efficiency_forecast": panel.efficiency_forecast,
    # quality
    "distinct_key_counts": quality.distinct_key_counts,
    "approx_distinct_units": quality.approx_distinct_units,
    "null_profile": quality.null_profile_view,
    "summary_stats": quality.summary_stats_view,
    "key_coverage": quality.key_coverage_view,
    "unit_name_variants": quality.unit_name_variants,
    "unit_match_repair": quality.unit_match_repair,
    "indicator_conflicts": quality.indicator_conflicts,
    "budget_reconciliation": quality.budget_reconciliation,
    # national tables
    "facility_slice_2019": national.facility_slice_2019,
    "professionals_period_mean": national.professionals_period_mean,
    "national_expenditure_long": national.national_expenditure_long,
    "facility_ownership_mix": national.facility_ownership_mix,
    "expenditure_shares": national.expenditure_shares,
}
