"""Gold layer: efficiency scores, ranks, clusters and the export.

``gold_efficiency`` scores every silver unit and ranks it; ``gold_segmented``
drops incomplete units, clusters the rest on (spend per head, outcome score)
and stores the gold table; ``efficiency_export`` re-ranks the clustered units
and writes the headed text export. ``full_refresh_run`` runs the whole chain
from raw sources, each layer read back from its stored table, so a rerun after
a failure replaces every table and never appends.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscore.operators.ranking import rank_rows
from spendscore.operators.scoring import ScoreSpec, complete_rows, score_units
from spendscore.operators.segments import kmeans_segments
from spendscore.plans.silver import MASTER_COLUMNS, MASTER_CTES_SQL, build_master, master_from_dir, store_master
from spendscore.plans.units import BUDGET, CENSUS, HOSPITAL, KEY, MORTALITY
from spendscore.session import materialize, storage_dir
from spendscore.sources.tables import csv_export, table_overwrite, table_scan

SPEC = ScoreSpec()
SCORE_COLUMNS = SPEC.score_columns
GOLD_COLUMNS = MASTER_COLUMNS + SCORE_COLUMNS + ["efficiency_rank"]
SEGMENT_FEATURES = ["health_spend_per_capita", "outcome_score"]
SEGMENTED_COLUMNS = GOLD_COLUMNS + ["features", "prediction"]
EXPORT_COLUMNS = GOLD_COLUMNS[:-1] + ["efficiency_rank", "prediction"]


def efficiency_order(score: str = "efficiency_score", key: str = KEY):
    """Score descending with NULL last, then key ascending: a total order on unique keys."""
    return [F.col(score).desc_nulls_last(), F.col(key).asc()]


def score_master(master: DataFrame, spec: ScoreSpec = SPEC) -> DataFrame:
    """Master plus the ten score columns, without ranks."""
    return score_units(master, spec)


def rank_efficiency(scored: DataFrame, rank_col: str = "efficiency_rank") -> DataFrame:
    """Append the global efficiency rank 1..N (bigint)."""
    return rank_rows(scored, efficiency_order(), rank_col)


def scored_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored units from the raw tables, without ranks (for views that do not need them).

    The master is materialised first: the score reads it three times (input
    bounds, efficiency bounds, rows) and its joins should run once. The scores
    are materialised too, so later global aggregates over them (histogram
    bounds, cluster fits, rank sampling) plan over stored rows instead of
    re-deriving the nested bounds.
    """
    return materialize(score_master(materialize(master_from_dir(spark, data_dir))))


def gold_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every silver unit with its scores and global efficiency rank."""
    return rank_efficiency(scored_from_dir(spark, data_dir)).select(*GOLD_COLUMNS)


def segment_all(scored: DataFrame) -> DataFrame:
    """All units with a K-Means ``prediction`` fitted on the complete ones (NULL for the rest)."""
    return kmeans_segments(scored, SEGMENT_FEATURES, key=KEY)


def segment(scored: DataFrame) -> DataFrame:
    """Complete units (spend and outcome present) with ``features`` and a K-Means ``prediction``."""
    clustered = kmeans_segments(complete_rows(scored, SEGMENT_FEATURES), SEGMENT_FEATURES, key=KEY)
    return clustered.withColumn("features", F.array(*[F.col(c).cast("double") for c in SEGMENT_FEATURES]))


def store_gold(ranked: DataFrame, root: str) -> DataFrame:
    """Cluster ranked units and store them as ``gold.county_efficiency`` (replacing it)."""
    segmented = segment(ranked).select(*SEGMENTED_COLUMNS)
    return table_overwrite(segmented, root, "gold", "county_efficiency")


def gold_segmented(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete units with scores, rank, feature vector and cluster; stored in the gold layer."""
    return store_gold(gold_efficiency(spark, data_dir), storage_dir(spark))


def export_rows(gold: DataFrame) -> DataFrame:
    """Gold rows without the vector, re-ranked among themselves (int rank)."""
    ranked = rank_rows(gold.drop("efficiency_rank", "features"), efficiency_order(), "efficiency_rank")
    return ranked.select(*[F.col(c).cast("int") if c == "efficiency_rank" else F.col(c) for c in EXPORT_COLUMNS])


def write_export(gold: DataFrame, root: str) -> DataFrame:
    """Write the export as a headed CSV under ``<root>/export`` and return its rows."""
    rows = table_overwrite(export_rows(gold), root, "gold", "county_efficiency_export")
    csv_export(rows, os.path.join(root, "export", "county_efficiency_csv"))
    return rows


def efficiency_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 30-column export of clustered units, ranked among complete units."""
    root = storage_dir(spark)
    return write_export(gold_segmented(spark, data_dir), root)


def full_refresh_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw sources -> bronze -> silver -> gold -> export, each layer stored and read back.

    Every write replaces its table, so a run stopped at any point and started
    again leaves the same tables and export as one clean run.
    """
    from spendscore.plans.bronze import bronze_tables

    root = storage_dir(spark)
    bronze = bronze_tables(spark, data_dir, root)
    silver = store_master(build_master(bronze[BUDGET], bronze[CENSUS], bronze[MORTALITY], bronze[HOSPITAL]), root)
    gold = store_gold(rank_efficiency(materialize(score_master(silver))), root)
    write_export(gold, root)
    return table_scan(spark, "gold", "county_efficiency_export")


# ---------------------------------------------------------------------------
# Result SQL (DuckDB): the same results stated in SQL, which the tests compare with the jobs.

SCORED_CTES_SQL = f"""{MASTER_CTES_SQL},
input_bounds AS (
  SELECT min(health_spend_per_capita) AS lo_s, max(health_spend_per_capita) AS hi_s,
         min(infant_mortality_rate) AS lo_i, max(infant_mortality_rate) AS hi_i,
         min(maternal_mortality_rate) AS lo_m, max(maternal_mortality_rate) AS hi_m,
         min(under_5_mortality_rate) AS lo_u, max(under_5_mortality_rate) AS hi_u
  FROM master
),
normed AS (
  SELECT master.*,
    CASE WHEN hi_s <> lo_s THEN (health_spend_per_capita - lo_s) / (hi_s - lo_s) END AS spend_norm,
    CASE WHEN hi_i <> lo_i THEN (infant_mortality_rate - lo_i) / (hi_i - lo_i) END AS infant_mortality_norm,
    CASE WHEN hi_m <> lo_m THEN (maternal_mortality_rate - lo_m) / (hi_m - lo_m) END AS maternal_mortality_norm,
    CASE WHEN hi_u <> lo_u THEN (under_5_mortality_rate - lo_u) / (hi_u - lo_u) END AS under5_mortality_norm
  FROM master, input_bounds
),
outcomes AS (
  SELECT *, 1.0::DOUBLE - infant_mortality_norm AS infant_score,
         1.0::DOUBLE - maternal_mortality_norm AS maternal_score,
         1.0::DOUBLE - under5_mortality_norm AS under5_score
  FROM normed
),
efficiency AS (
  SELECT *, (infant_score + maternal_score + under5_score) / 3.0::DOUBLE AS outcome_score,
         ((infant_score + maternal_score + under5_score) / 3.0::DOUBLE) / (spend_norm + 0.01::DOUBLE) AS cost_efficiency
  FROM outcomes
),
efficiency_bounds AS (
  SELECT min(cost_efficiency) AS lo_e, max(cost_efficiency) AS hi_e FROM efficiency
),
scored AS (
  SELECT efficiency.* EXCLUDE (cost_efficiency), cost_efficiency,
    CASE WHEN hi_e <> lo_e THEN (cost_efficiency - lo_e) / (hi_e - lo_e) END * 100.0::DOUBLE AS efficiency_score
  FROM efficiency, efficiency_bounds
),
gold AS (
  SELECT *, row_number() OVER (ORDER BY efficiency_score DESC NULLS LAST, county_clean ASC) AS efficiency_rank
  FROM scored
)"""

GOLD_EFFICIENCY_SQL = f"""WITH {SCORED_CTES_SQL}
SELECT {', '.join(GOLD_COLUMNS)} FROM gold"""
