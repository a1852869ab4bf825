"""Units compared with each other: what they could reach, how unequal they are, what drives them.

No job here compares pairs of units. What a unit's peers do comes from running
values in a global order, and regression and medians from mergeable aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscore.functions import ratio, unit_key
from spendscore.operators.ranking import before_each, exact_median
from spendscore.operators.regression import INTERCEPT, fit_linear
from spendscore.plans.extracts import breakdown_split
from spendscore.plans.gold import SCORED_CTES_SQL, scored_from_dir
from spendscore.plans.panel import FACILITIES, WORKERS, YEARLY, unit_years
from spendscore.plans.regions import REGION_CTES_SQL, REGIONS, UNASSIGNED, region_of_units
from spendscore.plans.reports import classify_quadrants_view
from spendscore.plans.units import KEY, sql_unit_key
from spendscore.session import materialize
from spendscore.sources.tables import read_table

SPEND, OUTCOME, POPULATION = "health_spend_per_capita", "outcome_score", "population_2019"
# The region name of the row over all units.
ALL = "all"
PREDICTORS = (SPEND, "health_share", "development_share", "personnel_share", "drugs_share")
LOW_OUTCOME = ("Inefficient", "Under-resourced")
SHORTAGE_YEAR = 2019


def frontier(units: DataFrame) -> DataFrame:
    """Each unit beside the best outcome for no more money, and the least money for no worse outcome.

    ``units`` has one row per unit, with neither value NULL. Units of equal
    spending (or equal outcome) are put together first; running over those in order
    of spending carries the best so far along.
    """
    # The best outcome first, then the cheaper unit, then the first by name: the smallest of these.
    best = F.min(F.struct((-F.col(OUTCOME)).alias("down"), F.col(SPEND).alias("spend"), F.col(KEY).alias("unit")))
    by_spend = before_each(units.groupBy(SPEND).agg(best.alias("own")), [], [F.col(SPEND).asc()], {"cheaper": ("min", "own")})
    by_spend = by_spend.select(SPEND, F.least("own", "cheaper").alias("best"))
    least = units.groupBy(OUTCOME).agg(F.min(SPEND).alias("own"))
    by_outcome = before_each(least, [], [F.col(OUTCOME).desc()], {"better": ("min", "own")})
    by_outcome = by_outcome.select(OUTCOME, F.least("own", "better").alias("least_spend"))
    joined = units.join(by_spend, SPEND).join(by_outcome, OUTCOME)
    measured = joined.select(
        KEY,
        SPEND,
        OUTCOME,
        (-F.col("best.down")).alias("best_outcome"),
        F.col("best.unit").alias("benchmark_unit"),
        (-F.col("best.down") - F.col(OUTCOME)).alias("outcome_gap"),
        "least_spend",
        ((F.col(SPEND) - F.col("least_spend")) * F.col(POPULATION)).alias("possible_saving"),
    )
    return measured.withColumn("on_frontier", (F.col("outcome_gap") == 0) & (F.col("possible_saving") == 0))


def frontier_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much better other units do for the same money, and how much less they spend for the same outcome."""
    scored = scored_from_dir(spark, data_dir).select(KEY, SPEND, OUTCOME, POPULATION)
    return frontier(scored.filter(F.col(SPEND).isNotNull() & F.col(OUTCOME).isNotNull()))


def gini(units: DataFrame, group: str, value: str, weight: str) -> DataFrame:
    """Per group: the weight, the weighted mean of ``value`` and its Gini coefficient.

    With rows in order of value, every step up from one value to the next parts
    those below it from those above, and counts once for each such pair. So sums
    over the steps give the mean difference of all pairs. NULL for a mean of 0.
    """
    totals = units.groupBy(group).agg(
        F.count(F.lit(1)).alias("units"),
        F.sum(weight).alias("weight"),
        ratio(F.sum(F.col(value) * F.col(weight)), F.sum(weight)).alias("mean"),
    )
    steps = before_each(units, [group], [F.col(value).asc()], {"below": ("sum", weight), "last": ("max", value)})
    steps = steps.join(totals.select(group, "weight"), group)
    parted = F.sum((F.col(value) - F.col("last")) * F.col("below") / F.col("weight") * (1 - F.col("below") / F.col("weight")))
    spread = steps.groupBy(group).agg(F.coalesce(parted, F.lit(0.0)).alias("difference"))
    return totals.join(spread, group).select(group, "units", "weight", "mean", ratio("difference", "mean").alias("gini"))


def spending_inequality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How unequally health money is spread over residents, in every region and over all."""
    scored = scored_from_dir(spark, data_dir).filter(F.col(SPEND).isNotNull()).select(KEY, SPEND, POPULATION)
    placed = scored.join(region_of_units(read_table(spark, data_dir, REGIONS)), KEY, "left")
    region = F.coalesce("region", F.lit(UNASSIGNED))
    both = materialize(placed.select(F.explode(F.array(region, F.lit(ALL))).alias("region"), SPEND, POPULATION))
    out = gini(both, "region", SPEND, POPULATION)
    return out.withColumnsRenamed({"weight": "population", "mean": "mean_spend"})


def driver_measures(scored: DataFrame, parts: DataFrame) -> DataFrame:
    """Scored units with the shares of their health budget that go into development, staff and drugs.

    ``parts`` has the amounts by unit name; of a repeated unit the largest count.
    """
    amounts = ["personnel_emoluments", "drugs_medical_supplies"]
    per_unit = parts.groupBy(unit_key("County").alias(KEY)).agg(*[F.max(c).alias(c) for c in amounts])
    return scored.join(per_unit, KEY, "left").withColumns(
        {
            "development_share": ratio("Health_Development", "Health_Total"),
            "personnel_share": ratio(amounts[0], "Health_Total"),
            "drugs_share": ratio(amounts[1], "Health_Total"),
        }
    )


def outcome_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How spending, health priority and budget composition together go with outcomes: one row per term of a linear model."""
    fit = fit_linear(driver_measures(scored_from_dir(spark, data_dir), breakdown_split(spark, data_dir)), OUTCOME, PREDICTORS)
    rows = []
    for term in (INTERCEPT, *PREDICTORS):
        coefficient, error = (fit.coefficients[term], fit.std_errors[term]) if fit.coefficients else (None, None)
        rows.append((term, coefficient, error, coefficient / error if error else None, fit.n, fit.r_squared))
    return spark.createDataFrame(rows, "term string, coefficient double, std_error double, t_value double, n bigint, r_squared double")


def shortages(units: DataFrame, supply: DataFrame) -> DataFrame:
    """Units of low outcome with the supply that they lack against the medians of all ``units``."""
    supplied = materialize(units.join(supply.select(KEY, "facilities", "workers"), KEY, "left"))
    medians = {f"{c}_median": F.lit(exact_median(supplied, c)).cast("double") for c in ("facilities", "workers")}
    few, short = (F.col(c) < F.col(f"{c}_median") for c in ("facilities", "workers"))
    shortage = (
        F.when(few.isNull() | short.isNull(), None)
        .when(few & short, "both").when(few, "facilities").when(short, "workers").otherwise("none")
    )
    weak = supplied.filter(F.col("quadrant").isin(*LOW_OUTCOME)).withColumns(medians)
    return weak.select(KEY, "quadrant", OUTCOME, "facilities", "workers", *medians, shortage.alias("shortage"))


def shortage_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each unit with weak outcomes is short of health facilities, health workers or both."""
    supply = unit_years(read_table(spark, data_dir, YEARLY), {FACILITIES: "facilities", WORKERS: "workers"}, [SHORTAGE_YEAR])
    supply = supply.select(KEY, F.get("facilities", F.lit(0)).alias("facilities"), F.get("workers", F.lit(0)).alias("workers"))
    return shortages(classify_quadrants_view(spark, data_dir), supply)


# ---------------------------------------------------------------------------
# Result SQL (DuckDB): the same results stated in SQL over pairs of units, which the tests compare with the jobs.

FRONTIER_BENCHMARK_SQL = f"""WITH {SCORED_CTES_SQL},
units AS MATERIALIZED (
  SELECT county_clean, health_spend_per_capita AS x, outcome_score AS y, population_2019 AS p FROM scored
  WHERE health_spend_per_capita IS NOT NULL AND outcome_score IS NOT NULL
),
best AS (
  SELECT a.county_clean, max(b.y) AS best_outcome, arg_min(b.county_clean, (-b.y, b.x, b.county_clean)) AS benchmark_unit
  FROM units a JOIN units b ON b.x <= a.x GROUP BY 1
),
least AS (SELECT a.county_clean, min(b.x) AS least_spend FROM units a JOIN units b ON b.y >= a.y GROUP BY 1)
SELECT county_clean, x AS health_spend_per_capita, y AS outcome_score, best_outcome, benchmark_unit,
  best_outcome - y AS outcome_gap, least_spend, (x - least_spend) * p AS possible_saving,
  best_outcome = y AND x = least_spend AS on_frontier
FROM units JOIN best USING (county_clean) JOIN least USING (county_clean)"""

SPENDING_INEQUALITY_SQL = f"""WITH {SCORED_CTES_SQL}, {REGION_CTES_SQL},
placed AS MATERIALIZED (
  SELECT unnest([coalesce(region, 'unassigned'), 'all']) AS region, health_spend_per_capita AS x, population_2019 AS p
  FROM scored LEFT JOIN regions USING (county_clean) WHERE health_spend_per_capita IS NOT NULL
),
totals AS (SELECT region, count(*) AS units, sum(p) AS population, sum(p * x) / sum(p) AS mean_spend FROM placed GROUP BY 1),
pairs AS (SELECT region, sum(a.p * b.p * abs(a.x - b.x)) AS difference FROM placed a JOIN placed b USING (region) GROUP BY 1)
SELECT region, units, population, mean_spend,
  CASE WHEN mean_spend <> 0 THEN difference / (2 * population * population * mean_spend) END AS gini
FROM totals JOIN pairs USING (region)"""

SHORTAGE_DIAGNOSIS_SQL = f"""WITH {SCORED_CTES_SQL},
complete AS (
  SELECT county_clean, health_spend_per_capita AS x, outcome_score FROM scored
  WHERE health_spend_per_capita IS NOT NULL AND outcome_score IS NOT NULL
),
supply AS (
  SELECT {sql_unit_key('Administrative_Unit')} AS county_clean,
    max(Y2019) FILTER (Indicator = '{FACILITIES}') AS facilities, max(Y2019) FILTER (Indicator = '{WORKERS}') AS workers
  FROM yearly_indicators GROUP BY 1
),
placed AS (
  SELECT county_clean, CASE WHEN x >= avg(x) OVER () THEN 'Inefficient' ELSE 'Under-resourced' END AS quadrant,
    outcome_score, outcome_score < avg(outcome_score) OVER () AS weak, facilities, workers,
    median(facilities) OVER () AS facilities_median, median(workers) OVER () AS workers_median
  FROM complete LEFT JOIN supply USING (county_clean)
)
SELECT county_clean, quadrant, outcome_score, facilities, workers, facilities_median, workers_median,
  CASE WHEN facilities IS NULL OR workers IS NULL THEN NULL
       WHEN facilities < facilities_median AND workers < workers_median THEN 'both'
       WHEN facilities < facilities_median THEN 'facilities' WHEN workers < workers_median THEN 'workers' ELSE 'none' END AS shortage
FROM placed WHERE weak"""
