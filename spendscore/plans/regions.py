"""Units compared by region.

A unit belongs to one region: the alphabetically first of those it is given, or
``unassigned``. So no unit is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscore.functions import unit_key
from spendscore.functions.keys import strip_space
from spendscore.operators.ranking import rank_rows
from spendscore.plans.gold import SCORED_CTES_SQL, scored_from_dir
from spendscore.plans.units import KEY, sql_unit_key
from spendscore.sources.tables import read_table

REGIONS = "unit_regions"
UNASSIGNED = "unassigned"


def region_of_units(regions: DataFrame) -> DataFrame:
    """One region per unit key: names in lower case without outer white space, blank ones ignored."""
    named = regions.select(unit_key("Administrative_Unit").alias(KEY), strip_space(F.lower("Region")).alias("region"))
    return named.filter(F.col(KEY).isNotNull() & (F.col("region") != "")).groupBy(KEY).agg(F.min("region").alias("region"))


def efficiency_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regions ranked by the efficiency of their scored units; all means are weighted by population."""
    measures = ["efficiency_score", "outcome_score", "health_spend_per_capita"]
    scored = scored_from_dir(spark, data_dir).filter("efficiency_score is not null").select(KEY, "population_2019", *measures)
    placed = scored.join(region_of_units(read_table(spark, data_dir, REGIONS)), KEY, "left")
    population = F.sum("population_2019")
    by_region = placed.groupBy(F.coalesce("region", F.lit(UNASSIGNED)).alias("region")).agg(
        F.count(F.lit(1)).alias("units"),
        population.alias("population"),
        *[(F.sum(F.col(m) * F.col("population_2019")) / population).alias(m) for m in measures],
    )
    return rank_rows(by_region, [F.col("efficiency_score").desc(), F.col("region").asc()], "region_rank")


# ---------------------------------------------------------------------------
# Result SQL (DuckDB): the same result stated in SQL, which the tests compare with the job.

REGION_CTES_SQL = f"""regions AS (
  SELECT {sql_unit_key('Administrative_Unit')} AS county_clean, min(lower(trim(Region, E' \\t\\n\\r'))) AS region
  FROM unit_regions WHERE trim(Region, E' \\t\\n\\r') <> '' AND Administrative_Unit IS NOT NULL GROUP BY 1
)"""

EFFICIENCY_BY_REGION_SQL = f"""WITH {SCORED_CTES_SQL}, {REGION_CTES_SQL},
by_region AS (
  SELECT coalesce(region, 'unassigned') AS region, count(*) AS units, sum(population_2019) AS population,
    sum(efficiency_score * population_2019) / sum(population_2019) AS efficiency_score,
    sum(outcome_score * population_2019) / sum(population_2019) AS outcome_score,
    sum(health_spend_per_capita * population_2019) / sum(population_2019) AS health_spend_per_capita
  FROM scored LEFT JOIN regions USING (county_clean) WHERE efficiency_score IS NOT NULL GROUP BY 1
)
SELECT *, row_number() OVER (ORDER BY efficiency_score DESC, region) AS region_rank FROM by_region"""
