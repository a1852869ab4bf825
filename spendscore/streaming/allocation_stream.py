"""Incremental allocation cleanup over a stream of extracted fragments.

Fragments arrive in any order, pages late or twice. Whether a page is an
allocation page is only certain once no ``Personnel Operations`` row can still
arrive for it, which a stream never knows. So the stream never has to decide:
each micro-batch appends two kinds of rows to one Parquet sink,

- ``row``: a fragment that passes the allocation filters (no header text,
  numeric total), with its page and the five allocation columns;
- ``mark``: the page of a fragment whose ``c1`` marks a breakdown page;

and the allocation table is read as rows anti-joined with marks on the page.
After the whole input has arrived this equals the batch cleanup exactly,
whatever the arrival order, and at any earlier point it holds exactly the
rows of pages not (yet) known to be breakdown pages.

Exactly-once: the file source records which files each batch read, and the
Parquet file sink commits each batch id once in its metadata log, so a job
stopped at any point and started again with the same checkpoint resumes
without losing or repeating a fragment. Fragments delivered again in new files are
known by their id, which the stream keeps as state.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spendscore.plans.extracts import ALLOCATION_COLUMNS, BREAKDOWN_MARK, PAGE, allocation_keep
from spendscore.plans.units import FRAGMENTS
from spendscore.session import storage_dir
from spendscore.sources.tables import table_path

SINK = "sink"
CHECKPOINT = "checkpoint"


def fragment_schema(spark: SparkSession, sample_path: str):
    """Schema of the fragment files (streams need it declared up front)."""
    return spark.read.parquet(sample_path).schema


def read_fragment_stream(
    spark: SparkSession, source: str, schema, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the fragment Parquet files of ``source``.

    ``source`` is a folder that new files land in, or a single file, which is
    watched through its folder with a file-name filter.
    """
    # By default a file much older than the newest one seen would be passed over.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if os.path.isfile(source):
        folder, name = os.path.split(source)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source)


def sink_rows(fragments: DataFrame) -> DataFrame:
    """Per fragment: a ``row`` when it passes the allocation filters, a ``mark`` on a breakdown header.

    A fragment that is neither produces nothing.
    """
    keep = allocation_keep()
    mark = F.col("c1") == F.lit(BREAKDOWN_MARK)
    kind = F.when(mark, F.lit("mark")).when(keep, F.lit("row"))
    cols = [F.col(f"c{i}").alias(name) for i, name in enumerate(ALLOCATION_COLUMNS)]
    return fragments.select(kind.alias("kind"), "fragment_id", *PAGE, *cols).filter(F.col("kind").isNotNull())


def start_allocation_stream(
    spark: SparkSession,
    source: str,
    out_dir: str,
    schema=None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the cleanup stream from ``source`` into ``<out_dir>/sink`` (checkpoint beside it).

    ``available_now`` processes what is there and stops; otherwise the query
    runs with ``processing_time`` triggers until stopped.
    """
    schema = schema or fragment_schema(spark, source)
    stream = sink_rows(read_fragment_stream(spark, source, schema, max_files_per_trigger))
    stream = stream.dropDuplicates(["fragment_id"])
    writer = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", os.path.join(out_dir, CHECKPOINT))
        .option("path", os.path.join(out_dir, SINK))
        .partitionBy("kind")
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def allocation_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The allocation rows written so far: sink rows whose page carries no breakdown mark."""
    sink = spark.read.parquet(os.path.join(out_dir, SINK))
    rows = sink.filter(F.col("kind") == "row")
    marks = sink.filter(F.col("kind") == "mark").select(*PAGE).distinct()
    return rows.join(marks, PAGE, "left_anti").select(*ALLOCATION_COLUMNS)


def stream_dir(spark: SparkSession, source: str) -> str:
    """Stable output folder of the stream over ``source``: reruns resume instead of restarting.

    A single file that was replaced under its old name is a new source, told by
    its length and time; a folder stays the same source as files arrive.
    """
    full = source if "://" in source else os.path.abspath(source)
    files = spark.read.format("binaryFile").load(source).select("path", "length", "modificationTime").limit(2).collect()
    if len(files) == 1 and files[0].path.endswith(os.path.basename(source)):
        full += f" {files[0].length} {files[0].modificationTime}"
    tag = hashlib.sha1(full.encode()).hexdigest()[:12]
    return os.path.join(storage_dir(spark), "streams", f"allocation_extract_{tag}")


def allocation_extract_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleanup stream over the fragments of ``data_dir`` until caught up; return the table."""
    source = table_path(data_dir, FRAGMENTS)
    out_dir = stream_dir(spark, source)
    query = start_allocation_stream(spark, source, out_dir)
    query.awaitTermination()
    return allocation_table(spark, out_dir)
