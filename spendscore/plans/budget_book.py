"""One numeric budget row per unit from all extracted pages.

Allocation pages give a unit's totals, breakdown pages the eight parts of its
health budget. The extractor sometimes fuses two cells of a row into one, which
shifts the cells after it to the left; splitting the fused cell puts them back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscore.functions import parse_amount_exact, split_first_space, unit_key
from spendscore.operators.filters import union_by_name
from spendscore.plans.extracts import _KINDED_SQL, PAGE, _sql_split, breakdown_pages
from spendscore.plans.units import FRAGMENTS, KEY, TOTAL_KEYS, sql_amount, sql_unit_key
from spendscore.session import storage_dir
from spendscore.sources.tables import read_table, table_overwrite

TOTALS = ("total_budget", "health_total", "health_recurrent", "health_development")
RECURRENT_PARTS = ("personnel_emoluments", "operations_maintenance", "drugs_medical_supplies", "training_expenses", "other_recurrent")
DEVELOPMENT_PARTS = ("buildings", "equipment_furniture", "grants_transfers_other")
# Where two texts were fused into one cell: two or more spaces between them.
FUSED = r"(?<=\S) {2,}(?=\S)"


def realigned(cells: list[str]) -> Column:
    """The cells of a row as an array, fused ones split, so that those after them move right."""
    return F.flatten(F.array(*[F.coalesce(F.split(F.col(c), FUSED), F.array(F.lit(None).cast("string"))) for c in cells]))


def allocation_amounts(fragments: DataFrame) -> DataFrame:
    """The four totals of every row of allocation pages, with the unit's key."""
    cells = fragments.select("c0", realigned(["c1", "c2", "c3", "c4"]).alias("cells"))
    return cells.select(unit_key("c0").alias(KEY), *[parse_amount_exact(F.get("cells", F.lit(i))).alias(c) for i, c in enumerate(TOTALS)])


def breakdown_amounts(fragments: DataFrame) -> DataFrame:
    """The eight parts of every row of breakdown pages ('-' is 0), with the unit's key."""
    cells = [*split_first_space("c1"), "c2", "c3", "c4", *split_first_space("c5"), "c6"]
    names = RECURRENT_PARTS + DEVELOPMENT_PARTS
    return fragments.select(unit_key("c0").alias(KEY), *[parse_amount_exact(c, nil_as_zero=True).alias(n) for c, n in zip(cells, names)])


def _sum(columns: tuple[str, ...]) -> Column:
    total = F.col(columns[0])
    for c in columns[1:]:
        total = total + F.col(c)
    return total


def budget_book(fragments: DataFrame) -> DataFrame:
    """One row per unit found on either kind of page, with all twelve amounts and whether they balance.

    Where a unit repeats, each amount takes its largest value, so pages extracted
    twice change nothing. Rows without a name or without any amount (headers,
    notes, blanks) and total rows are left out. ``balanced`` is NULL if a part or
    the total that it belongs to is missing.
    """
    pages = breakdown_pages(fragments)
    rows = union_by_name(
        [
            allocation_amounts(fragments.join(pages, PAGE, "left_anti")),
            breakdown_amounts(fragments.join(pages, PAGE, "left_semi")),
        ]
    )
    amounts = [*TOTALS, *RECURRENT_PARTS, *DEVELOPMENT_PARTS]
    named = rows.filter(F.coalesce(*amounts).isNotNull() & ~F.col(KEY).isin(*TOTAL_KEYS))
    per_unit = named.groupBy(KEY).agg(*[F.max(c).alias(c) for c in amounts])
    # Both are NULL if a part is; only then may one say more than the other.
    recurrent = _sum(RECURRENT_PARTS) == F.col("health_recurrent")
    development = _sum(DEVELOPMENT_PARTS) == F.col("health_development")
    complete = recurrent.isNotNull() & development.isNotNull()
    return per_unit.withColumn("balanced", F.when(complete, recurrent & development))


def unit_budget_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """The budget book of all extracted pages, stored as ``extracts.unit_budget_book``."""
    return table_overwrite(budget_book(read_table(spark, data_dir, FRAGMENTS)), storage_dir(spark), "extracts", "unit_budget_book")


# ---------------------------------------------------------------------------
# Result SQL (DuckDB): the same result stated in SQL, which the tests compare with the job.

_PART_CELLS = [*_sql_split("c1"), "c2", "c3", "c4", *_sql_split("c5"), "c6"]
_TOTAL_VALUES = ", ".join(
    f"{sql_amount(f'cells[{i + 1}]', as_type='BIGINT')} AS {c}" for i, c in enumerate(TOTALS)
)
_PART_VALUES = ", ".join(
    f"{sql_amount(cell, nil_as_zero=True, as_type='BIGINT')} AS {c}" for cell, c in zip(_PART_CELLS, RECURRENT_PARTS + DEVELOPMENT_PARTS)
)
_AMOUNTS = TOTALS + RECURRENT_PARTS + DEVELOPMENT_PARTS

UNIT_BUDGET_BOOK_SQL = f"""WITH {_KINDED_SQL},
shifted AS (
  SELECT c0, flatten(list_transform([c1, c2, c3, c4],
    lambda c: CASE WHEN c IS NULL THEN [NULL] ELSE regexp_split_to_array(regexp_replace(c, '(\\S) {{2,}}(\\S)', '\\1' || chr(1) || '\\2', 'g'), chr(1)) END)) AS cells
  FROM kinded WHERE NOT is_breakdown
),
amounts AS (
  SELECT {sql_unit_key('c0')} AS county_clean, {_TOTAL_VALUES} FROM shifted
  UNION ALL BY NAME SELECT {sql_unit_key('c0')} AS county_clean, {_PART_VALUES} FROM kinded WHERE is_breakdown
),
book AS (
  SELECT county_clean, {', '.join(f'max({c}) AS {c}' for c in _AMOUNTS)} FROM amounts
  WHERE coalesce({', '.join(_AMOUNTS)}) IS NOT NULL AND county_clean <> 'total' GROUP BY 1
)
SELECT *, CASE WHEN {' + '.join(RECURRENT_PARTS)} + health_recurrent + {' + '.join(DEVELOPMENT_PARTS)} + health_development IS NOT NULL
  THEN {' + '.join(RECURRENT_PARTS)} = health_recurrent AND {' + '.join(DEVELOPMENT_PARTS)} = health_development END AS balanced
FROM book"""
