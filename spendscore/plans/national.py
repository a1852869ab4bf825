"""Views of the national tables: facilities, professionals and expenditure.

These tables have no unit key and keep a fixed size; the views are plain
projections and reshapes, one row (or one row per year) per input row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendscore.functions import period_mean, share_of_total
from spendscore.operators.reshape import year_columns_to_rows
from spendscore.plans.units import FACILITIES, NATIONAL, PROFESSIONALS
from spendscore.sources.tables import read_table

FACILITY_YEARS = {year: f"Y{year}" for year in range(2017, 2022)}
EXPENDITURE_YEARS = {year: f"Y{year}" for year in range(2017, 2025)}


def facility_slice_2019(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facility level, ownership and the 2019 count of every facility row."""
    return read_table(spark, data_dir, FACILITIES).select(
        F.col("KEPH_Level").alias("keph_level"),
        F.col("Ownership").alias("ownership"),
        F.col("Y2019").cast("bigint").alias("count_2019"),
    )


def professionals_period_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean 2018-2020 value of every professionals row (counts and rates alike)."""
    return read_table(spark, data_dir, PROFESSIONALS).select(
        F.col("Professional_by_Cadre").alias("professional_by_cadre"),
        F.col("Indicator").alias("indicator"),
        F.col("Units").alias("units"),
        period_mean(["Y2018", "Y2019", "Y2020"]).alias("avg_2018_2020"),
    )


def national_expenditure_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """National expenditure with one row per line and year, NULL amounts kept."""
    return year_columns_to_rows(
        read_table(spark, data_dir, NATIONAL),
        {"expenditure": "Expenditure", "health_services": "Health_Services"},
        EXPENDITURE_YEARS,
    )


def facility_ownership_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each ownership type among the facilities of a level, year by year.

    Total and sub-total rows don't count. Where a row repeats, its largest count
    is taken once. The share is NULL in a year without any facility.
    """
    detail = read_table(spark, data_dir, FACILITIES).filter(
        F.col("KEPH_Level").isNotNull()
        & ~F.col("Ownership").isin("Sub-Total", "Grand Total")
        & ~F.col("Type_of_Health_Facility").eqNullSafe("Total")
    )
    ids = {"keph_level": "KEPH_Level", "type": "Type_of_Health_Facility", "ownership": "Ownership"}
    counts = year_columns_to_rows(detail, ids, FACILITY_YEARS).groupBy(*ids, "year").agg(F.max("amount").alias("count"))
    mix = counts.groupBy("keph_level", "ownership", "year").agg(
        F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("facilities")
    )
    total = F.sum("facilities").over(Window.partitionBy("keph_level", "year"))
    return mix.withColumn("total", total).select("*", share_of_total("facilities", "total").alias("share")).drop("total")


def expenditure_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each expenditure line as a share of the sum of all lines of its year.

    Total and sub-total rows don't count. Where a line repeats, its largest
    amount is taken once. A NULL amount has a NULL share.
    """
    lines = national_expenditure_long(spark, data_dir).filter(~F.col("health_services").isin("TOTAL OUTLAYS", "TOTAL", "Sub-Total"))
    amounts = lines.groupBy("expenditure", "health_services", "year").agg(F.max("amount").alias("amount"))
    total = F.sum("amount").over(Window.partitionBy("year"))
    return amounts.withColumn("total", total).select("*", share_of_total("amount", "total").alias("share")).drop("total")


# ---------------------------------------------------------------------------
# Result SQL (DuckDB): the same results stated in SQL, which the tests compare with the jobs.

FACILITY_SLICE_2019_SQL = """SELECT KEPH_Level AS keph_level, Ownership AS ownership, CAST(Y2019 AS BIGINT) AS count_2019
FROM health_facilities"""

PROFESSIONALS_PERIOD_MEAN_SQL = """SELECT Professional_by_Cadre AS professional_by_cadre, Indicator AS indicator,
  Units AS units, (CAST(Y2018 AS DOUBLE) + CAST(Y2019 AS DOUBLE) + CAST(Y2020 AS DOUBLE)) / 3.0 AS avg_2018_2020
FROM health_professionals"""

NATIONAL_EXPENDITURE_LONG_SQL = "\nUNION ALL\n".join(
    f"SELECT Expenditure AS expenditure, Health_Services AS health_services, {y} AS year, "
    f"CAST({c} AS DOUBLE) AS amount FROM national_expenditure"
    for y, c in EXPENDITURE_YEARS.items()
)

FACILITY_OWNERSHIP_MIX_SQL = f"""WITH counts AS (
  SELECT KEPH_Level, Type_of_Health_Facility, Ownership, year, max(n) AS n
  FROM ({' UNION ALL '.join(f'SELECT *, {y} AS year, {c} AS n FROM health_facilities' for y, c in FACILITY_YEARS.items())})
  WHERE KEPH_Level IS NOT NULL AND Ownership NOT IN ('Sub-Total', 'Grand Total')
    AND Type_of_Health_Facility IS DISTINCT FROM 'Total'
  GROUP BY ALL
),
mix AS (
  SELECT KEPH_Level AS keph_level, Ownership AS ownership, year, CAST(coalesce(sum(n), 0) AS BIGINT) AS facilities
  FROM counts GROUP BY ALL
)
SELECT *, facilities / nullif(sum(facilities) OVER (PARTITION BY keph_level, year), 0) AS share FROM mix"""

EXPENDITURE_SHARES_SQL = f"""WITH lines AS (
  SELECT expenditure, health_services, year, max(amount) AS amount FROM ({NATIONAL_EXPENDITURE_LONG_SQL})
  WHERE health_services NOT IN ('TOTAL OUTLAYS', 'TOTAL', 'Sub-Total') GROUP BY ALL
)
SELECT *, amount / nullif(sum(amount) OVER (PARTITION BY year), 0) AS share FROM lines"""
