"""Session settings and the shared work folder.

Trip times carry no zone, so every timestamp the pipeline derives from trip
text is a TIMESTAMP_NTZ and every duration is computed from wall-clock
fields; results therefore do not depend on the session time zone. The
settings below are the ones the library is tuned for: adaptive execution
(runtime broadcast of small sides, skew-join splitting, partition
coalescing) and ANSI casts.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "bikeflow", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job-owned tables.

    It is the session's checkpoint folder (``spark.checkpoint.dir`` or
    ``SparkContext.setCheckpointDir``). On a cluster it must be set, because
    a machine-local folder is not visible to every executor; in local mode an
    unset folder is replaced by a fresh temporary one.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir() or root
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="bikeflow-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused location under the work root for one run of a job."""
    return f"{work_root(spark)}/bikeflow/{name}-{uuid.uuid4().hex[:12]}"


def spread(df, *keys: str):
    """Shuffle ``df`` by ``keys`` into as many partitions as ``spark.sql.shuffle.partitions`` says.

    Without a number, adaptive execution merges partitions up to a size that it
    measures in compressed bytes. Sorted in memory, trip rows take some thirty
    times as much, so steps that sort all rows keep their partitions apart.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def cut_lineage(df):
    """Write ``df`` to the work folder's checkpoint and return a frame reading it back.

    The frame is persisted while the checkpoint is written so it is computed
    once, then released; the result keeps ``df``'s partitioning, so later
    joins and windows on the same keys do not shuffle it again.
    """
    from pyspark import StorageLevel

    work_root(df.sparkSession)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return kept.checkpoint(eager=True)
    finally:
        kept.unpersist()
