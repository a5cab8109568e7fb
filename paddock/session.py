"""Session settings and shared storage locations.

Jobs that write datasets or cut lineage need a folder every executor can
reach.  They use ``spark.checkpoint.dir`` as the cluster names it; only a
local session without one gets a fresh folder of its own.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from pathlib import Path

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

OUTPUT_CONF = "spark.paddock.output.dir"

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # checkpoints written to cut lineage are removed once nothing refers to them
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app: str = "paddock", **conf: str) -> SparkSession:
    """A session with adaptive execution and skew handling switched on."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def share_package(spark: SparkSession) -> None:
    """Let Python workers find this package where this process did, unless they are told otherwise."""
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(__file__).parents[1]))


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from the session; when it is unset, a local session gets a new
    folder of its own, and a cluster session is refused, since a folder on
    one machine would not be visible to the others.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir()
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="paddock-ckpt-"))
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared checkpoint folder, cutting its lineage.

    The rows are cached while the checkpoint is written, so the plan runs
    once instead of once for the action and again for the checkpoint files.
    A lost executor then costs a re-read, never a recomputation.
    """
    checkpoint_dir(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()


def output_dir(spark: SparkSession, job: str, source: str) -> str:
    """Where a job writes when the caller gave no folder.

    Under ``spark.paddock.output.dir`` it is the same folder on every run over the
    same ``source``, so that a run replaces or continues what the last one left.
    Where that is unset, each run gets a new folder under the shared checkpoint folder.
    """
    base = spark.conf.get(OUTPUT_CONF, None)
    if base:
        return f"{base.rstrip('/')}/{job}-{hashlib.sha256(source.rstrip('/').encode()).hexdigest()[:12]}"
    return f"{checkpoint_dir(spark)}/paddock-output/{job}-{uuid.uuid4().hex[:12]}"
