"""The allocation stream: any arrival order, stop and restart, no row lost or repeated."""

from __future__ import annotations

import os
import shutil
import tempfile
import time

from pyspark.sql import functions as F

from helpers import assert_same_rows
from spendscore.plans.extracts import allocation_rows, with_page_kind
from spendscore.streaming.allocation_stream import allocation_extract_stream, allocation_table, start_allocation_stream


def _split_into_files(spark, fragments, folder, n_files):
    """Write the fragments as separate files in a shuffled order (one file per arrival)."""
    shuffled = fragments.withColumn("__bucket", F.abs(F.xxhash64("fragment_id", F.lit(17))) % n_files)
    for b in range(n_files):
        part = shuffled.filter(F.col("__bucket") == b).drop("__bucket")
        part.coalesce(1).write.parquet(os.path.join(folder, f"arrival_{b:03d}"))
    return [os.path.join(folder, f"arrival_{b:03d}") for b in range(n_files)]


def test_stream_equals_batch_cleanup_across_restarts(spark, small_dir):
    fragments = spark.read.parquet(os.path.join(small_dir, "budget_fragments.parquet"))
    expected = [tuple(r) for r in allocation_rows(with_page_kind(fragments).filter(~F.col("is_breakdown"))).collect()]
    scratch = tempfile.mkdtemp(prefix="stream-test-")
    staged = _split_into_files(spark, fragments, os.path.join(scratch, "staged"), 6)
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    out_dir = os.path.join(scratch, "out")
    schema = fragments.schema

    def land(paths):
        for p in paths:
            for f in os.listdir(p):
                if f.endswith(".parquet"):
                    os.link(os.path.join(p, f), os.path.join(landing, f"{os.path.basename(p)}_{f}"))

    # First run sees half of the arrivals, one file per micro-batch, then stops.
    land(staged[:3])
    q = start_allocation_stream(spark, landing, out_dir, schema=schema, max_files_per_trigger=1)
    q.awaitTermination()
    partial = allocation_table(spark, out_dir).count()
    assert partial <= len(expected)
    # A restart with the same checkpoint picks up only the new arrivals.
    land(staged[3:])
    q = start_allocation_stream(spark, landing, out_dir, schema=schema, max_files_per_trigger=2)
    q.awaitTermination()
    assert_same_rows([tuple(r) for r in allocation_table(spark, out_dir).collect()], expected)
    # Running again with nothing new writes nothing twice.
    q = start_allocation_stream(spark, landing, out_dir, schema=schema)
    q.awaitTermination()
    assert_same_rows([tuple(r) for r in allocation_table(spark, out_dir).collect()], expected)
    ids = spark.read.parquet(os.path.join(out_dir, "sink")).groupBy("fragment_id").count()
    assert ids.filter(F.col("count") > 1).count() == 0


def test_late_and_repeated_files(spark, small_dir):
    fragments = spark.read.parquet(os.path.join(small_dir, "budget_fragments.parquet"))
    expected = [tuple(r) for r in allocation_rows(with_page_kind(fragments).filter(~F.col("is_breakdown"))).collect()]
    scratch = tempfile.mkdtemp(prefix="stream-test-")
    landing, out_dir = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    os.makedirs(landing)
    staged = _split_into_files(spark, fragments, os.path.join(scratch, "staged"), 2)
    month = 30 * 24 * 3600
    # A fresh file, then one with an old time stamp, then the first one's rows again under a new name.
    for n, (folder, age) in enumerate([(staged[0], 0), (staged[1], month), (staged[0], 0)]):
        part = next(f for f in os.listdir(folder) if f.endswith(".parquet"))
        target = os.path.join(landing, f"{n}.parquet")
        shutil.copy(os.path.join(folder, part), target)
        os.utime(target, (time.time() - age,) * 2)
        start_allocation_stream(spark, landing, out_dir, schema=fragments.schema).awaitTermination()
    assert_same_rows([tuple(r) for r in allocation_table(spark, out_dir).collect()], expected)


def test_a_replaced_table_file_gives_its_new_rows(spark, small_dir):
    fragments = spark.read.parquet(os.path.join(small_dir, "budget_fragments.parquet"))
    folder = tempfile.mkdtemp(prefix="stream-test-")

    def put(df):
        staged = tempfile.mkdtemp(prefix="stream-test-") + "/one"
        df.coalesce(1).write.parquet(staged)
        part = next(f for f in os.listdir(staged) if f.endswith(".parquet"))
        os.replace(os.path.join(staged, part), os.path.join(folder, "budget_fragments.parquet"))

    for table in (fragments.filter("page_no <= 2"), fragments.filter("page_no > 2")):
        put(table)
        expected = allocation_rows(with_page_kind(table).filter(~F.col("is_breakdown"))).collect()
        for _ in range(2):
            assert_same_rows([tuple(r) for r in allocation_extract_stream(spark, folder).collect()], [tuple(r) for r in expected])
