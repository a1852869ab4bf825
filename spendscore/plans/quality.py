"""Data-quality checks: key counts, coverage, spelling variants, conflicts, profiles.

These make silent data loss visible: units that fail to join because their
names are spelled differently, indicators given twice with different values,
budget parts that do not add up to their totals.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscore.functions import compact_key, letters_key, parse_amount_exact, split_first_space, unit_key
from spendscore.operators.aggregates import distinct_count, null_profile, summary_stats
from spendscore.operators.joins import key_coverage
from spendscore.plans.silver import MASTER_COLUMNS, MASTER_CTES_SQL, master_from_dir
from spendscore.plans.units import (
    BREAKDOWN,
    BUDGET,
    CENSUS,
    KEY,
    MORTALITY,
    POPULATION_FILTER,
    TOTAL_KEYS,
    UNIT_NAME_COLUMNS,
    sql_amount,
    sql_strip,
    sql_unit_key,
)
from spendscore.session import materialize
from spendscore.sources.tables import read_table

def distinct_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw names and distinct unit keys per source (NULL counted as one value)."""
    rows = []
    for source, col in UNIT_NAME_COLUMNS.items():
        names = read_table(spark, data_dir, source).select(F.col(col).alias("name"))
        agg = names.select("name", unit_key("name").alias("key")).agg(
            distinct_count(F.col("name")).alias("distinct_names"),
            distinct_count(F.col("key")).alias("distinct_keys"),
        )
        rows.append(agg.select(F.lit(source).alias("source_table"), "distinct_names", "distinct_keys"))
    return reduce(lambda a, b: a.unionByName(b), rows)


def approx_distinct_units(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct non-NULL unit keys per source.

    One pass with a fixed-size sketch per partition; ``rsd`` is the target
    relative standard deviation.
    """
    rows = []
    for source, col in UNIT_NAME_COLUMNS.items():
        keys = read_table(spark, data_dir, source).select(unit_key(col).alias("key"))
        rows.append(
            keys.agg(F.approx_count_distinct("key", rsd).cast("bigint").alias("approx_keys")).select(
                F.lit(source).alias("source_table"), "approx_keys"
            )
        )
    return reduce(lambda a, b: a.unionByName(b), rows)


def null_profile_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL count of every silver master column."""
    return null_profile(master_from_dir(spark, data_dir), MASTER_COLUMNS)


NUMERIC_MASTER_COLUMNS = MASTER_COLUMNS[2:]


def summary_stats_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of each numeric master column."""
    return summary_stats(master_from_dir(spark, data_dir), NUMERIC_MASTER_COLUMNS)


def key_coverage_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit keys in the budget but not among census population rows, or the reverse."""
    budget = read_table(spark, data_dir, BUDGET).select(unit_key("County").alias(KEY))
    return key_coverage(budget, _population_keys(spark, data_dir), KEY)


def _population_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    census = read_table(spark, data_dir, CENSUS)
    return census.filter(
        (F.col("Background_Characteristic") == POPULATION_FILTER["Background_Characteristic"])
        & (F.col("Units") == POPULATION_FILTER["Units"])
    ).select(unit_key("Administrative_Unit").alias(KEY))


def unit_match_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Budget units that miss the census on the plain key but share its compact key.

    Each row pairs a budget key with a census key that differ only in
    punctuation or inner spaces (``homa bay`` and ``homabay``); joining on the
    compact key would bring these units back into the master. Only keys
    unmatched on the plain key are compared, so the join input is small.
    """
    budget = read_table(spark, data_dir, BUDGET).select(unit_key("County").alias(KEY))
    budget = budget.filter(F.col(KEY).isNotNull() & ~F.col(KEY).isin(*TOTAL_KEYS)).distinct()
    census = _population_keys(spark, data_dir).filter(F.col(KEY).isNotNull()).distinct()
    # One full join gives the keys that either side lacks in the other.
    sides = budget.withColumn("in_budget", F.lit(True)).join(census.withColumn("in_census", F.lit(True)), KEY, "full")
    lost = materialize(sides.filter("in_budget is null or in_census is null"))
    lost = lost.select(letters_key(KEY).alias("compact_key"), KEY, "in_budget").filter("compact_key <> ''")
    lost_budget = lost.filter("in_budget").select("compact_key", F.col(KEY).alias("budget_key"))
    lost_census = lost.filter("in_budget is null").select("compact_key", F.col(KEY).alias("census_key"))
    return lost_budget.join(lost_census, "compact_key").select("compact_key", "budget_key", "census_key")


def unit_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units whose spellings differ across sources beyond case, padding and the suffix.

    Pairs (compact key, unit key) are de-duplicated first (a partial aggregate,
    so a name repeated millions of times costs one row per partition), then the
    few distinct unit keys of each compact key are gathered.
    """
    names = reduce(
        lambda a, b: a.unionByName(b),
        [read_table(spark, data_dir, s).select(F.col(c).alias("name")) for s, c in UNIT_NAME_COLUMNS.items()],
    )
    keyed = names.filter(F.col("name").isNotNull()).select(unit_key("name").alias(KEY))
    pairs = keyed.select(compact_key(KEY).alias("compact_key"), KEY).distinct()
    grouped = pairs.groupBy("compact_key").agg(
        F.array_sort(F.collect_list(KEY)).alias("unit_keys"), F.count(F.lit(1)).alias("n_keys")
    )
    return grouped.filter(F.col("n_keys") >= 2)


def indicator_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit and indicator pairs of the mortality table with two or more distinct values."""
    mortality = read_table(spark, data_dir, MORTALITY).filter(
        F.col("County").isNotNull() & F.col("Indicator").isNotNull()
    )
    pairs = mortality.groupBy(unit_key("County").alias(KEY), F.col("Indicator").alias("indicator")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("Y2019").alias("n_values"),
        F.min("Y2019").alias("min_value"),
        F.max("Y2019").alias("max_value"),
    )
    return pairs.filter(F.col("n_values") >= 2)


def _part(text) -> F.Column:
    """A breakdown part: '-' is 0, otherwise an exact comma-grouped integer, else NULL."""
    return parse_amount_exact(text, nil_as_zero=True)


def _exact_sum(parts) -> F.Column:
    return reduce(lambda a, b: F.try_add(a, b), parts)


def budget_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per unit, breakdown parts against the allocation's recurrent and development totals.

    Integer arithmetic throughout, so a gap of 1 is a real gap.
    """
    breakdown = read_table(spark, data_dir, BREAKDOWN).filter(F.col("Unnamed_0").isNotNull())
    rec_a, rec_b = split_first_space("Recurrent_breakdown")
    dev_a, dev_b = split_first_space("Development_breakdown")
    parts = breakdown.select(
        unit_key("Unnamed_0").alias(KEY),
        _exact_sum([_part(rec_a), _part(rec_b), _part("Unnamed_1"), _part("Unnamed_2"), _part("Unnamed_3")]).alias(
            "recurrent_parts"
        ),
        _exact_sum([_part(dev_a), _part(dev_b), _part("Unnamed_4")]).alias("development_parts"),
    )
    parts = parts.filter(~F.col(KEY).isin(*TOTAL_KEYS)).groupBy(KEY).agg(
        F.max("recurrent_parts").alias("recurrent_parts"), F.max("development_parts").alias("development_parts")
    )
    budget = read_table(spark, data_dir, BUDGET).filter(F.col("County").isNotNull())
    totals = budget.select(
        unit_key("County").alias(KEY),
        parse_amount_exact("Health_Recurrent").alias("recurrent_total"),
        parse_amount_exact("Health_Development").alias("development_total"),
    )
    totals = totals.filter(~F.col(KEY).isin(*TOTAL_KEYS)).groupBy(KEY).agg(
        F.max("recurrent_total").alias("recurrent_total"), F.max("development_total").alias("development_total")
    )
    joined = parts.join(totals, KEY, "inner")
    return joined.select(
        KEY,
        "recurrent_parts",
        "recurrent_total",
        F.try_subtract("recurrent_parts", "recurrent_total").alias("recurrent_gap"),
        "development_parts",
        "development_total",
        F.try_subtract("development_parts", "development_total").alias("development_gap"),
    )


# ---------------------------------------------------------------------------
# Result SQL (DuckDB): the same results stated in SQL, which the tests compare with the jobs.

DISTINCT_KEY_COUNTS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{s}' AS source_table,
  count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) AS distinct_names,
  count(DISTINCT {sql_unit_key(c)}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) AS distinct_keys
FROM {s}"""
    for s, c in UNIT_NAME_COLUMNS.items()
)

NULL_PROFILE_SQL = f"""WITH {MASTER_CTES_SQL}
{' UNION ALL '.join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count, count(*) AS rows FROM master"
    for c in MASTER_COLUMNS)}"""

SUMMARY_STATS_SQL = f"""WITH {MASTER_CTES_SQL}
{' UNION ALL '.join(
    f"SELECT '{c}' AS column_name, count({c}) AS n, avg({c}) AS mean, stddev_samp({c}) AS stddev, "
    f"CAST(min({c}) AS DOUBLE) AS min, CAST(max({c}) AS DOUBLE) AS max FROM master"
    for c in NUMERIC_MASTER_COLUMNS)}"""

KEY_COVERAGE_SQL = f"""WITH l AS (SELECT DISTINCT {sql_unit_key('County')} AS k FROM budget_allocation WHERE County IS NOT NULL),
r AS (SELECT DISTINCT {sql_unit_key('Administrative_Unit')} AS k FROM census_population
      WHERE Background_Characteristic = 'Total Population' AND Units = 'Number' AND Administrative_Unit IS NOT NULL)
SELECT k AS county_clean, 'left_only' AS side FROM l WHERE k NOT IN (SELECT k FROM r)
UNION ALL
SELECT k, 'right_only' FROM r WHERE k NOT IN (SELECT k FROM l)"""

UNIT_MATCH_REPAIR_SQL = f"""WITH b AS (
  SELECT DISTINCT {sql_unit_key('County')} AS k FROM budget_allocation
  WHERE County IS NOT NULL AND {sql_unit_key('County')} <> 'total'
),
c AS (
  SELECT DISTINCT {sql_unit_key('Administrative_Unit')} AS k FROM census_population
  WHERE Background_Characteristic = 'Total Population' AND Units = 'Number' AND Administrative_Unit IS NOT NULL
),
lb AS (SELECT regexp_replace(k, '[^\\p{{L}}\\p{{N}}]', '', 'g') AS compact_key, k AS budget_key FROM b
       WHERE k NOT IN (SELECT k FROM c)),
lc AS (SELECT regexp_replace(k, '[^\\p{{L}}\\p{{N}}]', '', 'g') AS compact_key, k AS census_key FROM c
       WHERE k NOT IN (SELECT k FROM b))
SELECT lb.compact_key, budget_key, census_key FROM lb JOIN lc ON lb.compact_key = lc.compact_key WHERE lb.compact_key <> ''"""

UNIT_NAME_VARIANTS_SQL = f"""WITH names AS (
{' UNION ALL '.join(f"SELECT {c} AS name FROM {s}" for s, c in UNIT_NAME_COLUMNS.items())}
),
keys AS (SELECT DISTINCT {sql_unit_key('name')} AS k FROM names WHERE name IS NOT NULL),
pairs AS (SELECT regexp_replace(k, '[^A-Za-z0-9]', '', 'g') AS compact_key, k FROM keys)
SELECT compact_key, list_sort(list(k)) AS unit_keys, count(*) AS n_keys
FROM pairs GROUP BY compact_key HAVING count(*) >= 2"""

INDICATOR_CONFLICTS_SQL = f"""SELECT {sql_unit_key('County')} AS county_clean, Indicator AS indicator,
  count(*) AS n_rows, count(DISTINCT Y2019) AS n_values, min(Y2019) AS min_value, max(Y2019) AS max_value
FROM mortality_indicators WHERE County IS NOT NULL AND Indicator IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT Y2019) >= 2"""


def _sql_split(cell: str) -> tuple[str, str]:
    trimmed = sql_strip(cell)
    first = f"regexp_extract({trimmed}, '^(\\S*)', 1)"
    second = f"CASE WHEN regexp_matches({trimmed}, '\\s') THEN regexp_extract({trimmed}, '^\\S*\\s+(.*)$', 1) END"
    return first, second


def _sql_part(text: str) -> str:
    return sql_amount(text, nil_as_zero=True, as_type="BIGINT")


_RA, _RB = _sql_split("Recurrent_breakdown")
_DA, _DB = _sql_split("Development_breakdown")

BUDGET_RECONCILIATION_SQL = f"""WITH parts AS (
  SELECT {sql_unit_key('Unnamed_0')} AS county_clean,
    {_sql_part(_RA)} + {_sql_part(_RB)} + {_sql_part('Unnamed_1')} + {_sql_part('Unnamed_2')} + {_sql_part('Unnamed_3')}
      AS recurrent_parts,
    {_sql_part(_DA)} + {_sql_part(_DB)} + {_sql_part('Unnamed_4')} AS development_parts
  FROM budget_breakdown WHERE Unnamed_0 IS NOT NULL
),
p AS (SELECT county_clean, max(recurrent_parts) AS recurrent_parts, max(development_parts) AS development_parts
      FROM parts WHERE county_clean <> 'total' GROUP BY 1),
t AS (SELECT {sql_unit_key('County')} AS county_clean,
        max({sql_amount('Health_Recurrent', as_type='BIGINT')}) AS recurrent_total,
        max({sql_amount('Health_Development', as_type='BIGINT')}) AS development_total
      FROM budget_allocation WHERE County IS NOT NULL GROUP BY 1)
SELECT p.county_clean, recurrent_parts, recurrent_total, recurrent_parts - recurrent_total AS recurrent_gap,
       development_parts, development_total, development_parts - development_total AS development_gap
FROM p JOIN t ON p.county_clean = t.county_clean WHERE t.county_clean <> 'total'"""
