"""Session construction and the shared work folder.

Jobs that persist state (load marks, targets, quarantines) or cut lineage write below the folder
the cluster names in ``spark.checkpoint.dir``.  That setting is read from the session; a session
that lacks it gets a fresh temporary folder only when it runs in local mode.
"""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

WORK_SUBDIR = "tessera-work"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
SHUFFLE_ROWS = 1_000_000


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "tessera") -> SparkSession:
    """A session with the settings every job here assumes: UTC time, ANSI mode, adaptive execution."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder; a new temporary folder only for local sessions without one.

    ``spark.checkpoint.dir`` is fixed when a session starts, so a folder chosen here is kept in the
    Spark context, where later calls find it.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if root:
        if current is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if current is None:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tessera-ckpt-"))
        current = sc.getCheckpointDir()
    return current.rstrip("/")


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A path below the shared work folder (nothing is created until a job writes there)."""
    base = spark.conf.get("tessera.work.dir", None) or f"{checkpoint_root(spark)}/{WORK_SUBDIR}"
    return "/".join([base.rstrip("/"), *parts])


def fresh_run_dir(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of a job: its targets, state and quarantine."""
    return work_dir(spark, job, uuid.uuid4().hex[:12])


@contextmanager
def shuffles_for(spark: SparkSession, rows: int):
    """Jobs that run within this block deal ``rows`` rows to so many tasks that each gets ``SHUFFLE_ROWS`` at most on average."""
    before = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, str(max(int(before), -(-rows // SHUFFLE_ROWS))))
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, before)


def cut_lineage(df):
    """Materialise a DataFrame in the checkpoint folder so later stages and retries start there."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
