"""Cleanup of table rows cut from budget documents.

Fragments are the rows a PDF table extractor produced: one row per printed
line, with the cells ``c0``..``c6`` left to right. Allocation pages hold five
cells (unit, total, health total, recurrent, development); breakdown pages hold
seven and carry a ``Personnel Operations`` header row. A page's kind is decided
once per (source_file, page_no): the set of breakdown pages is tiny next to
the fragments (one row per page), so the join that tags every fragment with
its kind can be turned into a broadcast by adaptive execution once that set
proves small, and otherwise runs as a shuffle join keyed on the page, whose
groups stay page-sized even when one document holds a large share of rows.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendscore.functions import parse_amount, split_first_space, strip_space
from spendscore.functions.amounts import is_grouped_number
from spendscore.operators.filters import all_blank, any_cell_contains
from spendscore.operators.ranking import HOT_GROUP_ROWS, before_each, split_hot_groups
from spendscore.plans.units import BREAKDOWN, FRAGMENTS, sql_strip
from spendscore.session import materialize, storage_dir
from spendscore.sources.tables import csv_export, read_table, table_overwrite

PAGE = ["source_file", "page_no"]
CELLS = [f"c{i}" for i in range(7)]
# Text of the header row that marks a breakdown page.
BREAKDOWN_MARK = "Personnel Operations"
# Header texts of each page kind: a row with any cell containing one is a header row.
ALLOCATION_HEADERS = ("County", "Total Budget", "Health Allocation")
BREAKDOWN_HEADERS = ("County", "medical", "emoluments maintenance", "supplies")

ALLOCATION_COLUMNS = ["County", "Total_Budget", "Health_Total", "Health_Recurrent", "Health_Development"]
BREAKDOWN_COLUMNS = [
    "County",
    "Personnel_Emoluments",
    "Operations_Maintenance",
    "Drugs_Medical_Supplies",
    "Training_Expenses",
    "Other_Recurrent",
    "Buildings",
    "Equipment_Furniture",
    "Grants_Transfers_Other",
]


def breakdown_pages(fragments: DataFrame) -> DataFrame:
    """Distinct (source_file, page_no) of pages with a ``Personnel Operations`` row."""
    return fragments.filter(F.col("c1") == F.lit(BREAKDOWN_MARK)).select(*PAGE).distinct()


def with_page_kind(fragments: DataFrame) -> DataFrame:
    """Every fragment with ``is_breakdown`` telling its page's kind."""
    marks = breakdown_pages(fragments).withColumn("__bd", F.lit(True))
    tagged = fragments.join(marks, PAGE, "left")
    return tagged.withColumn("is_breakdown", F.coalesce(F.col("__bd"), F.lit(False))).drop("__bd")


def allocation_header(cells=CELLS) -> Column:
    return any_cell_contains(cells, ALLOCATION_HEADERS)


def breakdown_header(cells=CELLS) -> Column:
    return any_cell_contains(cells, BREAKDOWN_HEADERS)


def allocation_keep(cells=CELLS) -> Column:
    """Condition keeping an allocation-page fragment: not a header row, numeric total."""
    return ~allocation_header(cells) & F.coalesce(is_grouped_number("c1"), F.lit(False))


def breakdown_keep(cells=CELLS) -> Column:
    """Condition keeping a breakdown-page fragment: not a header row, not blank."""
    return ~breakdown_header(cells) & ~all_blank(cells)


def allocation_rows(fragments: DataFrame) -> DataFrame:
    """Kept allocation-page fragments as the five-column allocation table (text as cut)."""
    return fragments.filter(allocation_keep()).select(
        *[F.col(f"c{i}").alias(name) for i, name in enumerate(ALLOCATION_COLUMNS)]
    )


def breakdown_rows(fragments: DataFrame) -> DataFrame:
    """Kept breakdown-page fragments with merged cells split into nine text columns."""
    personnel, operations = split_first_space("c1")
    buildings, equipment = split_first_space("c5")
    parts = [
        F.col("c0"),
        personnel,
        operations,
        strip_space(F.col("c2")),
        strip_space(F.col("c3")),
        strip_space(F.col("c4")),
        buildings,
        equipment,
        strip_space(F.col("c6")),
    ]
    return fragments.filter(breakdown_keep()).select(*[p.alias(n) for p, n in zip(parts, BREAKDOWN_COLUMNS)])


def _store_extract(df: DataFrame, spark: SparkSession, table: str) -> DataFrame:
    """Store a cleaned table in the extracts layer and write it as a headed CSV beside it."""
    root = storage_dir(spark)
    stored = table_overwrite(df, root, "extracts", table)
    csv_export(stored, os.path.join(root, "extracts_csv", table))
    return stored


def clean_allocation_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fragments of allocation pages cleaned into the allocation table, stored and written as CSV."""
    kinded = with_page_kind(read_table(spark, data_dir, FRAGMENTS))
    rows = allocation_rows(kinded.filter(~F.col("is_breakdown")))
    return _store_extract(rows, spark, "county_total_budget_allocation")


def clean_breakdown_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fragments of breakdown pages cleaned into the breakdown table, stored and written as CSV."""
    kinded = with_page_kind(read_table(spark, data_dir, FRAGMENTS))
    rows = breakdown_rows(kinded.filter(F.col("is_breakdown")))
    return _store_extract(rows, spark, "county_budget_breakdown")


def quarantine_reason() -> Column:
    """Why a fragment is dropped by its page kind's cleanup; NULL when it is kept."""
    header = F.when(F.col("is_breakdown"), breakdown_header()).otherwise(allocation_header())
    numeric = F.coalesce(is_grouped_number("c1"), F.lit(False))
    return (
        F.when(header, F.lit("header"))
        .when(all_blank(CELLS), F.lit("blank"))
        .when(~F.col("is_breakdown") & ~numeric, F.lit("non_numeric"))
    )


def quarantined_fragments(fragments: DataFrame) -> DataFrame:
    """Every fragment the cleanups drop, with the first reason that applies."""
    kinded = with_page_kind(fragments).withColumn("reason", quarantine_reason())
    return kinded.filter(F.col("reason").isNotNull()).select(
        "fragment_id", "source_file", "page_no", "line_no", "reason"
    )


def fragment_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dropped fragments with their reason, stored beside the cleaned tables."""
    rows = quarantined_fragments(read_table(spark, data_dir, FRAGMENTS))
    return table_overwrite(rows, storage_dir(spark), "extracts", "quarantined_fragments")


def _with_extraction(fragments: DataFrame, hot_rows: int) -> DataFrame:
    """Every fragment with ``extraction``, the number of its page's extraction that it belongs to.

    Pages of more than ``hot_rows`` fragments are spread over range partitions;
    a window would sort each of them in one task.
    """
    order = ["extracted_at", "fragment_id"]
    ordinary, hot = split_hot_groups(fragments, PAGE, hot_rows)
    in_time = Window.partitionBy(*PAGE).orderBy(*order)
    starts = F.coalesce(F.col("line_no") <= F.lag("line_no").over(in_time), F.lit(True)).cast("int")
    numbered = ordinary.withColumn("starts", starts).withColumn("extraction", F.sum("starts").over(in_time).cast("int"))
    if hot is None:
        return numbered
    by = [F.col(c).asc() for c in order]
    # The latest of all fragments before one is the fragment just before it.
    placed = before_each(hot.withColumn("place", F.struct(*order, "line_no")), PAGE, by, {"previous": ("max", "place")})
    starts = F.coalesce(F.col("line_no") <= F.col("previous.line_no"), F.lit(True)).cast("int")
    placed = placed.withColumn("starts", starts).drop("place", "previous")
    counted = before_each(placed, PAGE, by, {"extraction": ("sum", "starts")})
    return numbered.unionByName(counted.withColumn("extraction", (F.col("extraction") + F.col("starts")).cast("int")))


def page_extractions(fragments: DataFrame, hot_rows: int = HOT_GROUP_ROWS) -> DataFrame:
    """One row per extraction of a page that was extracted more than once.

    Within a page, in order of extraction time and then id, a new extraction
    starts where the line number stops rising. Each extraction gets its fragment
    count, id and time span, and an order-independent content hash (XOR of
    per-line hashes). The extraction to trust is the most complete one, and
    among equally complete ones the latest, since a re-extraction is usually
    made to replace a faulty one. Pages of more than ``hot_rows`` fragments are
    handled by many tasks, with the same result.
    """
    numbered = _with_extraction(fragments, hot_rows)
    line_hash = F.xxhash64(F.col("line_no"), *[F.col(c) for c in CELLS])
    # Read twice below (page figures, then the rows), so written once.
    per_extraction = materialize(numbered.groupBy(*PAGE, "extraction").agg(
        F.count(F.lit(1)).alias("n_fragments"),
        F.min("fragment_id").alias("first_fragment_id"),
        F.max("fragment_id").alias("last_fragment_id"),
        F.min("extracted_at").alias("extracted_from"),
        F.max("extracted_at").alias("extracted_to"),
        F.bit_xor(line_hash).alias("content_hash"),
    ))
    # The trusted extraction is the largest (n_fragments, extracted_to, extraction).
    pages = per_extraction.groupBy(*PAGE).agg(
        F.max("extraction").alias("n_extractions"),
        (F.min("content_hash") == F.max("content_hash")).alias("same_content"),
        F.max(F.struct("n_fragments", "extracted_to", "extraction"))["extraction"].alias("__trusted"),
    ).filter(F.col("n_extractions") >= 2)
    out = per_extraction.join(pages, PAGE).withColumn("trusted", F.col("extraction") == F.col("__trusted"))
    return out.select(
        *PAGE, "extraction", "n_extractions", "n_fragments",
        "first_fragment_id", "last_fragment_id", "extracted_from", "extracted_to", "content_hash",
        "same_content", "trusted",
    )


def repeated_page_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages extracted more than once, one row per extraction, with the one to trust marked."""
    return page_extractions(read_table(spark, data_dir, FRAGMENTS))


def breakdown_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The breakdown table with merged cells split and all eight parts parsed ('-' is 0)."""
    raw = read_table(spark, data_dir, BREAKDOWN)
    personnel, operations = split_first_space("Recurrent_breakdown")
    buildings, equipment = split_first_space("Development_breakdown")

    def part(c):
        return parse_amount(c, nil_as_zero=True)

    return raw.select(
        F.col("Unnamed_0").alias("County"),
        part(personnel).alias("personnel_emoluments"),
        part(operations).alias("operations_maintenance"),
        part("Unnamed_1").alias("drugs_medical_supplies"),
        part("Unnamed_2").alias("training_expenses"),
        part("Unnamed_3").alias("other_recurrent"),
        part(buildings).alias("buildings"),
        part(equipment).alias("equipment_furniture"),
        part("Unnamed_4").alias("grants_transfers_other"),
    )


# ---------------------------------------------------------------------------
# Result SQL (DuckDB): the same results stated in SQL, which the tests compare with the jobs.


def _sql_contains_any(texts) -> str:
    return "(" + " OR ".join(
        f"coalesce(contains({c}, '{t}'), false)" for c in CELLS for t in texts
    ) + ")"


def _sql_trim(cell: str) -> str:
    return sql_strip(cell)


def _sql_split(cell: str) -> tuple[str, str]:
    t = _sql_trim(cell)
    first = f"regexp_extract({t}, '^(\\S*)', 1)"
    second = f"CASE WHEN regexp_matches({t}, '\\s') THEN regexp_extract({t}, '^\\S*\\s+(.*)$', 1) END"
    return first, second


_SQL_ALL_BLANK = "(" + " AND ".join(f"{c} IS NULL" for c in CELLS) + ")"
_SQL_NUMERIC_C1 = "coalesce(regexp_matches(replace(c1, ',', ''), '^[0-9]+$'), false)"

_KINDED_SQL = """kinded AS (
  SELECT f.*, (b.source_file IS NOT NULL) AS is_breakdown
  FROM budget_fragments f
  LEFT JOIN (SELECT DISTINCT source_file, page_no FROM budget_fragments WHERE c1 = 'Personnel Operations') b
    ON f.source_file = b.source_file AND f.page_no = b.page_no
)"""

CLEAN_ALLOCATION_EXTRACT_SQL = f"""WITH {_KINDED_SQL}
SELECT c0 AS County, c1 AS Total_Budget, c2 AS Health_Total, c3 AS Health_Recurrent, c4 AS Health_Development
FROM kinded
WHERE NOT is_breakdown AND NOT {_sql_contains_any(ALLOCATION_HEADERS)} AND {_SQL_NUMERIC_C1}"""

_P1, _P2 = _sql_split("c1")
_B1, _B2 = _sql_split("c5")

CLEAN_BREAKDOWN_EXTRACT_SQL = f"""WITH {_KINDED_SQL}
SELECT c0 AS County, {_P1} AS Personnel_Emoluments, {_P2} AS Operations_Maintenance,
  {_sql_trim('c2')} AS Drugs_Medical_Supplies, {_sql_trim('c3')} AS Training_Expenses,
  {_sql_trim('c4')} AS Other_Recurrent, {_B1} AS Buildings, {_B2} AS Equipment_Furniture,
  {_sql_trim('c6')} AS Grants_Transfers_Other
FROM kinded
WHERE is_breakdown AND NOT {_sql_contains_any(BREAKDOWN_HEADERS)} AND NOT {_SQL_ALL_BLANK}"""

FRAGMENT_QUARANTINE_SQL = f"""WITH {_KINDED_SQL},
reasons AS (
  SELECT fragment_id, source_file, page_no, line_no,
    CASE WHEN (is_breakdown AND {_sql_contains_any(BREAKDOWN_HEADERS)})
              OR (NOT is_breakdown AND {_sql_contains_any(ALLOCATION_HEADERS)}) THEN 'header'
         WHEN {_SQL_ALL_BLANK} THEN 'blank'
         WHEN NOT is_breakdown AND NOT {_SQL_NUMERIC_C1} THEN 'non_numeric' END AS reason
  FROM kinded
)
SELECT * FROM reasons WHERE reason IS NOT NULL"""


def _sql_amount_part(text: str) -> str:
    digits = f"replace({text}, ',', '')"
    return (f"CASE WHEN {text} = '-' THEN 0.0 WHEN regexp_matches({digits}, '^[0-9]+$') "
            f"THEN CAST({digits} AS DOUBLE) END")


_R1, _R2 = _sql_split("Recurrent_breakdown")
_D1, _D2 = _sql_split("Development_breakdown")

BREAKDOWN_SPLIT_SQL = f"""SELECT Unnamed_0 AS County,
  {_sql_amount_part(_R1)} AS personnel_emoluments, {_sql_amount_part(_R2)} AS operations_maintenance,
  {_sql_amount_part('Unnamed_1')} AS drugs_medical_supplies, {_sql_amount_part('Unnamed_2')} AS training_expenses,
  {_sql_amount_part('Unnamed_3')} AS other_recurrent, {_sql_amount_part(_D1)} AS buildings,
  {_sql_amount_part(_D2)} AS equipment_furniture, {_sql_amount_part('Unnamed_4')} AS grants_transfers_other
FROM budget_breakdown"""
