"""Plan shape: filters reach the scan, no Python in the hot path, no one-task sort of all units."""

from __future__ import annotations

from spendscore.plans import bronze, gold, panel, quality, reports, silver
from spendscore.sources.tables import read_table


def _plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return df._jdf.queryExecution().executedPlan().toString()


def test_census_filter_and_columns_reach_the_scan(spark, small_dir):
    plan = _plan(silver.population_by_unit(spark, small_dir))
    assert "EqualTo(Background_Characteristic,Total Population)" in plan
    assert "EqualTo(Units,Number)" in plan
    assert "ReadSchema: struct<Administrative_Unit:string,Background_Characteristic:string,Units:string,Y2019:bigint>" in plan


def test_mortality_scan_reads_three_columns(spark, small_dir):
    plan = _plan(silver.mortality_wide(spark, small_dir))
    assert "ReadSchema: struct<County:string,Indicator:string,Y2019:double>" in plan


def test_no_python_udfs(spark, small_dir):
    for df in (
        gold.gold_efficiency(spark, small_dir),
        reports.league_table_by_spend(spark, small_dir),
        quality.unit_name_variants(spark, small_dir),
    ):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_rank_has_no_single_partition_window_over_units(spark, small_dir):
    df = gold.gold_efficiency(spark, small_dir)
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    # The only unpartitioned window runs over the per-partition counts (one row per partition).
    assert plan.count("windowspecdefinition(__part") <= 1
    assert "row_number()" not in plan


def test_column_report_counts_all_tables_in_one_aggregate(spark, small_dir):
    plan = _plan(bronze.column_report({source: read_table(spark, small_dir, source) for source in bronze.RAW_TABLES}))
    assert plan.count("FileScan parquet") == len(bronze.RAW_TABLES)
    # One exchange of counted values, one of the sums of each column.
    assert plan.count("Exchange hashpartitioning") == 2 and "Expand" not in plan


def test_panel_ranks_rows_without_the_steps_of_the_score(spark, small_dir):
    plan = _plan(panel.efficiency_panel(spark, small_dir))
    assert "outcome_score" in plan
    assert not [c for c in panel.SPEC.score_columns if c in plan and c not in ("outcome_score", "efficiency_score")]
