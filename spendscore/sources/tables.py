"""Sources and sinks: raw Parquet extracts, CSV scans and layer tables.

Raw tables are read by name from a data folder. Layer tables (bronze, silver,
gold) are Parquet folders under a storage root, also registered in the session
catalog under ``<layer>.<table>`` so SQL users can query them. Every write
replaces the table; nothing is appended, so rerunning a job after a failure
leaves the same tables as one clean run. A write makes a new folder beside the
old one, and only once that is complete does the catalog entry move to it: a
reader, or a run that stopped halfway, never sees half a table. Old folders stay
until the storage's own retention rule removes them, so that readers can finish.

CSV files are written and read in one dialect that keeps every text as it is:
fields are quoted where needed, quotes are doubled, and NULL is an empty field.
Empty text can't be told from NULL and comes back as NULL.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Columns with vector or nested values that a text export cannot hold.
_NESTED = (T.ArrayType, T.MapType, T.StructType)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One raw table of the data folder (``<data_dir>/<name>.parquet``)."""
    return spark.read.parquet(table_path(data_dir, name))


# The CSV dialect, alike for writing and reading.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Rows in one CSV file. A file with line breaks inside fields is read by one task, so files stay small.
CSV_FILE_ROWS = 500_000


def csv_scan(
    spark: SparkSession, path: str, schema: T.StructType | str | None = None, **options: str
) -> DataFrame:
    """Read headed CSV files; with no schema the types are inferred (one extra pass).

    Fields may hold commas, quotes, line breaks and outer white space; paths may
    hold spaces, commas and parentheses. Every file is read by one task. A single
    very large file without line breaks in its fields can be split among tasks
    with ``multiLine="false"``.
    """
    reader = spark.read.options(**{**CSV_DIALECT, "multiLine": "true", **options})
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", "true").csv(path)


def layer_path(root: str, layer: str, table: str) -> str:
    return os.path.join(root, layer, table)


def ensure_namespace(spark: SparkSession, layer: str, root: str | None = None) -> None:
    """Create the catalog namespace of a layer if it is absent, located under ``root`` when given."""
    location = f" LOCATION '{os.path.join(root, layer)}'" if root else ""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{layer}`{location}")


def table_overwrite(
    df: DataFrame, root: str, layer: str, table: str, fmt: str = "parquet"
) -> DataFrame:
    """Replace ``<layer>.<table>`` with ``df`` and return the stored table.

    The data goes to a new folder under ``<root>/<layer>/<table>``, and the catalog
    entry is switched to it at the end. Reading the stored copy back cuts the
    lineage for later steps.
    """
    spark = df.sparkSession
    path = os.path.join(layer_path(root, layer, table), str(uuid.uuid4()))
    df.write.format(fmt).save(path)
    stored = spark.read.format(fmt).load(path)
    ensure_namespace(spark, layer, root)
    name = f"`{layer}`.`{table}`"
    if spark.catalog.tableExists(name) and spark.table(name).schema == stored.schema:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
    else:  # an entry can't take on other columns, so it is made anew; dropping it leaves the files
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.sql(f"CREATE TABLE {name} USING {fmt} LOCATION '{path}'")
    spark.catalog.refreshTable(name)
    return stored


def table_scan(spark: SparkSession, layer: str, table: str) -> DataFrame:
    """Read a stored layer table as its catalog entry has it now."""
    return spark.table(f"`{layer}`.`{table}`")


def csv_export(df: DataFrame, path: str, without: Sequence[str] = ()) -> None:
    """Write a headed CSV, replacing ``path``, without the columns named in ``without``.

    Any other vector or nested column is an error, since text can't hold it.
    """
    flat = df.drop(*without)
    nested = [f.name for f in flat.schema.fields if isinstance(f.dataType, _NESTED)]
    if nested:
        raise ValueError(f"a CSV can't hold these columns: {nested}")
    # A lone NULL would be a blank line, which readers skip, so a single column is always quoted.
    quote_all = str(len(flat.columns) == 1).lower()
    options = {**CSV_DIALECT, "quoteAll": quote_all, "maxRecordsPerFile": str(CSV_FILE_ROWS)}
    flat.write.mode("overwrite").options(**options).csv(path)
