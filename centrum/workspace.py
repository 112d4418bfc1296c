"""Where jobs keep what they write: history tables, text outputs, stream state.

All durable output lives under one shared root so that it survives the loss of
any executor. The root is, in order of preference:

1. the Spark conf ``spark.centrum.warehouse``, if set;
2. a ``centrum`` folder next to the session's checkpoint directory
   (``spark.checkpoint.dir`` / ``SparkContext.setCheckpointDir``).

Jobs never fall back to a machine-local temporary folder: without either
setting they raise, because on a cluster such a folder is not shared.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

WAREHOUSE_CONF = "spark.centrum.warehouse"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint directory; raises if none is configured."""
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        conf_dir = spark.conf.get("spark.checkpoint.dir", None)
        if conf_dir:
            spark.sparkContext.setCheckpointDir(conf_dir)
            path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "no checkpoint directory: set spark.checkpoint.dir to a shared folder"
        )
    return path


def root(spark: SparkSession) -> str:
    """Root folder of all job outputs."""
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    if configured:
        return configured.rstrip("/")
    return posixpath.join(posixpath.dirname(checkpoint_dir(spark).rstrip("/")), "centrum")


def path(spark: SparkSession, *parts: str) -> str:
    """A path under the output root."""
    return posixpath.join(root(spark), *parts)


def fresh(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the output root, for one run of a job."""
    return path(spark, "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint directory and keep it cached.

    The checkpoint cuts lineage, so a lost executor re-reads the checkpoint files
    instead of recomputing the whole plan; the cache keeps iterative jobs fast.
    The plan runs once, into the cache; the number of partitions is taken from there
    and the checkpoint is written from there. A result with fewer partitions than task
    slots (small inputs, coalesced by adaptive execution) is spread over all slots.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    slots = max(1, spark.sparkContext.defaultParallelism)
    df.persist()
    # A new Dataset over the same plan, so that its physical plan reads the cache.
    held = df.toDF(*df.columns)
    if held.rdd.getNumPartitions() < slots:
        held = held.repartition(slots)
    cut = held.checkpoint(eager=True).persist()
    df.unpersist(blocking=False)
    return cut


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing was ever written there.

    Any other failure, such as storage that doesn't answer, is raised: taken for a
    missing table, it would start a job's state afresh."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
