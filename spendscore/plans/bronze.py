"""Bronze layer: the eight raw sources stored unchanged as tables.

Each source becomes ``bronze.bronze_<source>`` with all its rows, repeats
included. Column names are normalised for six sources; the allocation and
mortality tables keep theirs. A rerun replaces every table. Sources come as
Parquet tables or as headed CSV files.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendscore.operators.filters import all_blank, normalize_column_names, union_by_name
from spendscore.plans.units import BUDGET, MORTALITY, RAW_TABLES
from spendscore.session import storage_dir
from spendscore.sources.tables import csv_export, csv_scan, ensure_namespace, read_table, table_overwrite

# Sources whose column names are stored as they are.
KEEP_NAMES = (BUDGET, MORTALITY)
# Bronze tables written at the same time.
PARALLEL_WRITES = 4


def bronze_name(source: str) -> str:
    return f"bronze_{source}"


def bronze_tables(spark: SparkSession, data_dir: str, root: str) -> dict[str, DataFrame]:
    """Store every raw source of ``data_dir`` in the bronze layer; return the stored tables by source name."""
    return store_bronze(spark, {source: read_table(spark, data_dir, source) for source in RAW_TABLES}, root)


def store_bronze(spark: SparkSession, sources: dict[str, DataFrame], root: str) -> dict[str, DataFrame]:
    """Store the given sources in the bronze layer; return the stored tables by source name.

    Column names are checked for collisions before anything is written.
    """
    prepared = {s: raw if s in KEEP_NAMES else normalize_column_names(raw) for s, raw in sources.items()}
    ensure_namespace(spark, "bronze", root)
    # The eight writes are independent Spark jobs; submitting them together lets
    # small tables write while large ones still occupy the cluster.
    with ThreadPoolExecutor(max_workers=PARALLEL_WRITES) as pool:
        futures = {s: pool.submit(table_overwrite, df, root, "bronze", bronze_name(s)) for s, df in prepared.items()}
        return {s: f.result() for s, f in futures.items()}


def bronze_report(stored: dict[str, DataFrame]) -> DataFrame:
    """One row per stored table: its name, row count and column names in order."""
    rows = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(bronze_name(s)).alias("bronze_table"),
            F.col("rows"),
            F.array(*[F.lit(c) for c in df.columns]).alias("column_names"),
        )
        for s, df in stored.items()
    ]
    return reduce(lambda a, b: a.unionByName(b), rows)


def column_report(stored: dict[str, DataFrame]) -> DataFrame:
    """One row per stored table and column: its type, rows, filled and distinct values, and characters of text.

    Every row becomes one narrow row per column, with the column's place in the
    report and its value in the field of its type. Equal values are counted first,
    those of all tables in one aggregate, and every measure follows from the counts.
    """
    columns = [(source, field) for source, df in stored.items() for field in df.schema.fields]
    types = list(dict.fromkeys([T.StringType(), *[field.dataType for _, field in columns]]))
    values = [f"value{i}" for i in range(len(types))]
    cells: dict[str, list[Column]] = {source: [] for source in stored}
    titles = []
    for place, (source, field) in enumerate(columns):
        typed = [F.col(f"`{field.name}`") if field.dataType == t else F.lit(None).cast(t) for t in types]
        cells[source].append(F.struct(F.lit(place).alias("place"), *[c.alias(v) for c, v in zip(typed, values)]))
        titles.append(F.struct(
            F.lit(place).alias("place"),
            F.lit(bronze_name(source)).alias("bronze_table"),
            F.lit(field.name).alias("column_name"),
            F.lit(field.dataType.simpleString()).alias("column_type"),
            F.lit(isinstance(field.dataType, T.StringType)).alias("is_text"),
        ))
    narrow = union_by_name([df.select(F.inline(F.array(*cells[source]))) for source, df in stored.items()])
    counts = narrow.groupBy("place", *values).agg(F.count(F.lit(1)).alias("n"))
    filled = ~all_blank(values)
    measures = counts.groupBy("place").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(filled, F.col("n"))).alias("filled"),
        F.count_if(filled).alias("distinct_values"),
        F.sum(F.length(values[0]) * F.col("n")).alias("characters"),
    )
    # Columns of a table without rows have no counts, but are reported too. Both sides have one row per column.
    report = narrow.sparkSession.range(1).select(F.inline(F.array(*titles))).join(F.broadcast(measures), "place", "left")
    found = {c: F.coalesce(c, F.lit(0)) for c in measures.columns[1:]}
    found["characters"] = F.when(F.col("is_text"), found["characters"])
    return report.select("bronze_table", "column_name", "column_type", *[c.alias(name) for name, c in found.items()])


def csv_source_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the eight sources as headed CSV files, load those into the bronze tables, and report what arrived.

    The files lie under ``<storage>/incoming`` and are replaced by each run. Types
    are the sources' own, so no value is guessed at.
    """
    root = storage_dir(spark)

    def load(source: str) -> DataFrame:
        raw = read_table(spark, data_dir, source)
        path = os.path.join(root, "incoming", source)
        csv_export(raw, path)
        return csv_scan(spark, path, raw.schema)

    with ThreadPoolExecutor(max_workers=PARALLEL_WRITES) as pool:
        arrived = dict(zip(RAW_TABLES, pool.map(load, RAW_TABLES)))
    return column_report(store_bronze(spark, arrived, root))


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the eight raw sources into bronze tables and report what was stored."""
    return bronze_report(bronze_tables(spark, data_dir, storage_dir(spark)))
