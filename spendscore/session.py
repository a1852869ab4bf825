"""Session set-up, checkpoint folder and layer-table location.

Jobs that must cut lineage (the distributed rank) use reliable checkpoints in
the folder the cluster names in ``spark.checkpoint.dir``. Stored layer tables go
under ``spendscore.storage.dir``, or under the checkpoint folder when that is
not set. Only a local session without either setting gets a fresh temporary
folder, so a cluster job never writes to a machine-local path.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

STORAGE_CONF = "spendscore.storage.dir"


def build_session(
    app_name: str = "spendscore",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A session with adaptive execution on, the UI off and UTC timestamps."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        # Remove checkpoint files once the DataFrames that wrote them are gone.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, taken from ``spark.checkpoint.dir``.

    A local session with no setting gets a fresh temporary folder; on a cluster
    a missing setting is an error, because checkpoints must be on shared storage.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder on storage shared by all executors")
        configured = tempfile.mkdtemp(prefix="spendscore-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def storage_dir(spark: SparkSession) -> str:
    """Root folder of the stored bronze, silver and gold tables."""
    configured = spark.conf.get(STORAGE_CONF, None)
    if configured:
        return configured
    # Spark puts a session's checkpoints in a folder of their own; tables outlive the session.
    shared = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir")
    root = os.path.join(shared or checkpoint_dir(spark), "tables")
    spark.conf.set(STORAGE_CONF, root)
    return root


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the checkpoint folder and continue from the written copy.

    Used where a plan reads the same intermediate several times (global bounds,
    then the rows themselves): the upstream joins run once, and a lost executor
    re-reads the checkpoint instead of recomputing the lineage.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
