"""Session settings and the shared work folder.

Jobs that write tables, or cut long lineage with ``checkpoint()``, put their
files under the folder the cluster names in ``spark.checkpoint.dir``; on a
cluster that folder must be shared storage every executor can reach.  Only a
local-mode session without that setting gets a private folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def builder(app_name: str = "innkeep", master: str | None = None, partitions: int | None = None):
    """A session builder with the settings these jobs are tuned for."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    b = (
        b.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    if partitions:
        b = b.config("spark.sql.shuffle.partitions", str(partitions))
    return b


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from the session.  A local-mode session without the setting gets a
    fresh private folder; any other session must name one.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get(CHECKPOINT_CONF, None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a folder on shared storage before running jobs that write"
        )
    root = tempfile.mkdtemp(prefix="innkeep-")
    sc.setCheckpointDir(root)
    spark.conf.set(CHECKPOINT_CONF, root)
    return root


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the checkpoint root for one run's output."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


#: Rows that one task of a large shuffle is meant to hold.
ROWS_PER_TASK = 500_000


def spread(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df`` shuffled by ``keys`` into tasks of at most about ``ROWS_PER_TASK`` of its ``rows``.

    Spark sizes tasks by compressed bytes.  Ids and dates shrink so well that one
    task would sort or group tens of millions of them in memory.  Tables that
    fit one task are left to Spark.
    """
    if rows <= ROWS_PER_TASK:
        return df
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(usual, -(-rows // ROWS_PER_TASK)), *keys)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably and return a DataFrame with a short plan."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def cut_lineage_all(frames: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """:func:`cut_lineage` for independent DataFrames, submitted as concurrent
    Spark jobs so small jobs share the cluster instead of queueing."""
    if len(frames) <= 1:
        return {k: cut_lineage(v) for k, v in frames.items()}
    with ThreadPoolExecutor(max_workers=len(frames)) as pool:
        futures = {k: pool.submit(cut_lineage, v) for k, v in frames.items()}
        return {k: f.result() for k, f in futures.items()}
