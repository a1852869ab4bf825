"""Silver layer: one row per administrative unit.

Each source is reduced to one row per unit key by its own aggregate (a partial
aggregation on every partition, so a unit that repeats a million times still
sends one row per partition through the shuffle). The four per-unit tables are
hash-partitioned on the same key and join without another shuffle. Where a
source repeats a key, every column takes its largest non-NULL value, which
makes the result independent of row order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscore.functions import (
    letters_key,
    parse_amount,
    per_capita,
    period_mean,
    rate_per_base,
    share_of_total,
    unit_key,
)
from spendscore.operators.aggregates import null_profile
from spendscore.operators.joins import join_optional, join_required
from spendscore.operators.reshape import pivot_indicators
from spendscore.plans.units import (
    BUDGET,
    BUDGET_AMOUNTS,
    CENSUS,
    HOSPITAL,
    HOSPITAL_COLUMNS,
    KEY,
    MORTALITY,
    MORTALITY_COLUMNS,
    POPULATION_FILTER,
    TOTAL_KEYS,
    sql_amount,
    sql_unit_key,
)
from spendscore.session import storage_dir
from spendscore.sources.tables import read_table, table_overwrite

# Derives a unit's join key from its name column.
KeyFn = Callable[[Column | str], Column]

MASTER_COLUMNS = [
    KEY,
    "County",
    "Total_Budget",
    "Health_Total",
    "Health_Recurrent",
    "Health_Development",
    "health_share",
    "population_2019",
    "crude_death_rate_per_1_000_population",
    "infant_mortality_rate",
    "maternal_mortality_rate",
    "under_5_mortality_rate",
    "live_births",
    "maternal_deaths",
    "neonatal_deaths",
    "still_births",
    "health_spend_per_capita",
    "maternal_death_rate",
]


def compact_unit_key(name: Column | str) -> Column:
    """Unit key with everything but letters and digits (of any script) removed (``homa bay`` -> ``homabay``)."""
    return letters_key(unit_key(name))


def parse_budget(budget: DataFrame, key: KeyFn = unit_key) -> DataFrame:
    """Allocation table to one row per unit key with parsed amounts and the health share.

    County is the largest raw name of the key; each amount the largest parsed
    value; health_share = Health_Total / Total_Budget (NULL on a zero total).
    """
    keyed = budget.select(
        key("County").alias(KEY),
        F.col("County"),
        *[parse_amount(c).alias(c) for c in BUDGET_AMOUNTS],
    ).filter(F.col(KEY).isNotNull())
    per_unit = keyed.groupBy(KEY).agg(F.max("County").alias("County"), *[F.max(c).alias(c) for c in BUDGET_AMOUNTS])
    return per_unit.withColumn("health_share", share_of_total("Health_Total", "Total_Budget"))


def unit_population(census: DataFrame, key: KeyFn = unit_key) -> DataFrame:
    """Census to one row per unit key: the largest non-NULL total population (bigint)."""
    rows = census.filter(
        (F.col("Background_Characteristic") == POPULATION_FILTER["Background_Characteristic"])
        & (F.col("Units") == POPULATION_FILTER["Units"])
        & F.col("Administrative_Unit").isNotNull()
    )
    return rows.groupBy(key("Administrative_Unit").alias(KEY)).agg(
        F.max(F.col("Y2019").cast("bigint")).alias("population_2019")
    )


def mortality_rates(mortality: DataFrame, key: KeyFn = unit_key) -> DataFrame:
    """Long mortality table to one row per unit key with the four 2019 rates."""
    keyed = mortality.filter(F.col("County").isNotNull()).withColumn(KEY, key("County"))
    return pivot_indicators(keyed, [KEY], "Indicator", F.col("Y2019").cast("double"), MORTALITY_COLUMNS)


def hospital_means(hospital: DataFrame, key: KeyFn = unit_key) -> DataFrame:
    """Hospital outcomes to one row per unit key: mean yearly count over 2018-2020 per indicator."""
    keyed = hospital.filter(F.col("Administrative_Unit").isNotNull()).select(
        key("Administrative_Unit").alias(KEY),
        F.col("Indicator"),
        period_mean(["Y2018", "Y2019", "Y2020"]).alias("__mean"),
    )
    cells = [F.max(F.when(F.col("Indicator") == F.lit(t), F.col("__mean"))).alias(c) for t, c in HOSPITAL_COLUMNS.items()]
    return keyed.groupBy(KEY).agg(*cells)


def build_master(
    budget: DataFrame,
    census: DataFrame,
    mortality: DataFrame,
    hospital: DataFrame,
    key: KeyFn = unit_key,
) -> DataFrame:
    """Join the per-unit tables into the 18-column master.

    Units are those with both a budget row and a census population row; total
    rows are excluded. Mortality and hospital values are optional. ``key``
    derives the join key from a name (``unit_key`` or ``compact_unit_key``).
    """
    budget_units = parse_budget(budget.filter(~key("County").isin(*TOTAL_KEYS)), key)
    population = unit_population(census, key).select(KEY, F.col("population_2019").cast("double"))
    joined = join_optional(
        join_required(budget_units, population, [KEY]),
        [mortality_rates(mortality, key), hospital_means(hospital, key)],
        [KEY],
    )
    derived = joined.withColumns(
        {
            "health_spend_per_capita": per_capita("Health_Total", "population_2019"),
            "maternal_death_rate": rate_per_base("maternal_deaths", "population_2019", 100000),
        }
    )
    return derived.select(*MASTER_COLUMNS)


def master_from_dir(spark: SparkSession, data_dir: str, key: KeyFn = unit_key) -> DataFrame:
    """The silver master computed from the raw tables of ``data_dir`` (lazy, not stored)."""
    return build_master(
        read_table(spark, data_dir, BUDGET),
        read_table(spark, data_dir, CENSUS),
        read_table(spark, data_dir, MORTALITY),
        read_table(spark, data_dir, HOSPITAL),
        key,
    )


def silver_master_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The master with units matched on compact keys (letters and digits only).

    Spellings that differ only in punctuation or inner spaces (a curly
    apostrophe, a slash, ``Homa Bay`` against ``Homabay``) then name the same
    unit, so units the plain key loses come back. ``county_clean`` holds the
    compact key.
    """
    return master_from_dir(spark, data_dir, compact_unit_key)


def store_master(master: DataFrame, root: str) -> DataFrame:
    """Store the master as ``silver.county_master`` (replacing it) and return the stored table.

    The number of NULLs in each of its columns is stored beside it, as
    ``silver.county_master_nulls``.
    """
    stored = table_overwrite(master, root, "silver", "county_master")
    table_overwrite(null_profile(stored), root, "silver", "county_master_nulls")
    return stored


def silver_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver master, store it in the silver layer and return it."""
    return store_master(master_from_dir(spark, data_dir), storage_dir(spark))


def budget_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed allocation amounts and health share per unit key ('total' kept as a key)."""
    return parse_budget(read_table(spark, data_dir, BUDGET))


def population_by_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total population per unit key from the long census table."""
    return unit_population(read_table(spark, data_dir, CENSUS))


def mortality_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four mortality rates per unit key."""
    return mortality_rates(read_table(spark, data_dir, MORTALITY)).select(
        KEY,
        "infant_mortality_rate",
        "under_5_mortality_rate",
        "maternal_mortality_rate",
        "crude_death_rate_per_1_000_population",
    )


def hospital_period_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean yearly births and deaths over 2018-2020 per unit key."""
    return hospital_means(read_table(spark, data_dir, HOSPITAL)).select(
        KEY, "live_births", "still_births", "neonatal_deaths", "maternal_deaths"
    )


# ---------------------------------------------------------------------------
# Result SQL (DuckDB, tables registered as views under their own names): the same
# results stated in SQL, which the tests compare with the jobs.


def sql_compact_unit_key(name: str) -> str:
    """DuckDB text of ``compact_unit_key``."""
    return f"regexp_replace({sql_unit_key(name)}, '[^\\p{{L}}\\p{{N}}]', '', 'g')"


def _budget_sql(key) -> str:
    return f"""
budget_keyed AS (
  SELECT {key('County')} AS county_clean, County,
         {sql_amount('Total_Budget')} AS Total_Budget,
         {sql_amount('Health_Total')} AS Health_Total,
         {sql_amount('Health_Recurrent')} AS Health_Recurrent,
         {sql_amount('Health_Development')} AS Health_Development
  FROM budget_allocation WHERE County IS NOT NULL
),
budget_units AS (
  SELECT county_clean, max(County) AS County, max(Total_Budget) AS Total_Budget,
         max(Health_Total) AS Health_Total, max(Health_Recurrent) AS Health_Recurrent,
         max(Health_Development) AS Health_Development,
         CASE WHEN max(Total_Budget) <> 0 THEN max(Health_Total) / max(Total_Budget) END AS health_share
  FROM budget_keyed GROUP BY county_clean
)"""


def _population_sql(key) -> str:
    return f"""
population AS (
  SELECT {key('Administrative_Unit')} AS county_clean, CAST(max(Y2019) AS BIGINT) AS population_2019
  FROM census_population
  WHERE Background_Characteristic = 'Total Population' AND Units = 'Number' AND Administrative_Unit IS NOT NULL
  GROUP BY 1
)"""


def _mortality_sql(key) -> str:
    return f"""
mortality AS (
  SELECT {key('County')} AS county_clean,
    max(CASE WHEN Indicator = 'Infant Mortality Rate (Per 1,000 Live Births)' THEN Y2019 END) AS infant_mortality_rate,
    max(CASE WHEN Indicator = 'Under 5 Mortality Rate (Per 1,000 Live Births)' THEN Y2019 END) AS under_5_mortality_rate,
    max(CASE WHEN Indicator = 'Maternal Mortality Rate (Per 100,000 Live Births)' THEN Y2019 END)
      AS maternal_mortality_rate,
    max(CASE WHEN Indicator = 'Crude Death Rate (Per 1,000 Population)' THEN Y2019 END)
      AS crude_death_rate_per_1_000_population
  FROM mortality_indicators WHERE County IS NOT NULL AND Indicator IS NOT NULL
  GROUP BY 1
)"""


def _hospital_sql(key) -> str:
    return f"""
hospital_rows AS (
  SELECT {key('Administrative_Unit')} AS county_clean, Indicator,
         (CAST(Y2018 AS DOUBLE) + CAST(Y2019 AS DOUBLE) + CAST(Y2020 AS DOUBLE)) / 3.0 AS m
  FROM hospital_outcomes WHERE Administrative_Unit IS NOT NULL
),
hospital AS (
  SELECT county_clean,
    max(CASE WHEN Indicator = 'Live Births' THEN m END) AS live_births,
    max(CASE WHEN Indicator = 'Still Births' THEN m END) AS still_births,
    max(CASE WHEN Indicator = 'Neonatal Deaths' THEN m END) AS neonatal_deaths,
    max(CASE WHEN Indicator = 'Maternal Deaths' THEN m END) AS maternal_deaths
  FROM hospital_rows GROUP BY county_clean
)"""


def master_ctes_sql(key=sql_unit_key) -> str:
    """CTEs ending in ``master``: the 18-column silver master keyed by ``key``."""
    return f"""{_budget_sql(key)},
{_population_sql(key)},
{_mortality_sql(key)},
{_hospital_sql(key)},
master AS (
  SELECT b.county_clean, b.County, b.Total_Budget, b.Health_Total, b.Health_Recurrent, b.Health_Development,
         b.health_share, CAST(p.population_2019 AS DOUBLE) AS population_2019,
         m.crude_death_rate_per_1_000_population, m.infant_mortality_rate, m.maternal_mortality_rate,
         m.under_5_mortality_rate, h.live_births, h.maternal_deaths, h.neonatal_deaths, h.still_births,
         CASE WHEN p.population_2019 <> 0 THEN b.Health_Total / CAST(p.population_2019 AS DOUBLE) END
           AS health_spend_per_capita,
         CASE WHEN p.population_2019 <> 0 THEN h.maternal_deaths / CAST(p.population_2019 AS DOUBLE) END * 100000.0
           AS maternal_death_rate
  FROM budget_units b
  JOIN population p ON b.county_clean = p.county_clean
  LEFT JOIN mortality m ON b.county_clean = m.county_clean
  LEFT JOIN hospital h ON b.county_clean = h.county_clean
  WHERE b.county_clean <> 'total'
)"""


MASTER_CTES_SQL = master_ctes_sql()

SILVER_MASTER_SQL = f"WITH {MASTER_CTES_SQL}\nSELECT * FROM master"

SILVER_MASTER_COMPACT_SQL = f"WITH {master_ctes_sql(sql_compact_unit_key)}\nSELECT * FROM master"

BUDGET_PARSED_SQL = f"WITH {_budget_sql(sql_unit_key)}\nSELECT * FROM budget_units"

POPULATION_BY_UNIT_SQL = f"WITH {_population_sql(sql_unit_key)}\nSELECT * FROM population"

MORTALITY_WIDE_SQL = f"""WITH {_mortality_sql(sql_unit_key)}
SELECT county_clean, infant_mortality_rate, under_5_mortality_rate, maternal_mortality_rate,
       crude_death_rate_per_1_000_population FROM mortality"""

HOSPITAL_PERIOD_MEANS_SQL = f"""WITH {_hospital_sql(sql_unit_key)}
SELECT county_clean, live_births, still_births, neonatal_deaths, maternal_deaths FROM hospital"""
