"""Durable scratch space for the stages of a job.

Every stage that later stages reuse is written as a Parquet table under the
folder that the cluster names in ``spark.checkpoint.dir``. A written table
survives the loss of executors and cuts the lineage, so a failure late in the
workflow never replays the scan and the cleaning. Local sessions without the
setting get a fresh temporary folder; clusters must configure a shared one.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or the directory set on the SparkContext).
    When neither is set and the master is local, a fresh temporary folder is
    made and registered; on a cluster that would be machine-local, so the
    setting is required there.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current.rstrip("/")
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} must name a shared folder on a cluster"
            )
        root = tempfile.mkdtemp(prefix="churnlab-")
        spark.sparkContext.setCheckpointDir(root)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


class RunArea:
    """A folder of one job run, holding the tables the stages write."""

    def __init__(self, spark: SparkSession, job: str, path: str | None = None):
        self.spark = spark
        if path is None:
            stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
            path = f"{checkpoint_root(spark)}/churnlab/{job}/{stamp}-{uuid.uuid4().hex[:8]}"
        self.path = path.rstrip("/")

    def table_path(self, name: str) -> str:
        return f"{self.path}/{name}"

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as the stage table ``name`` and return a scan of it."""
        target = self.table_path(name)
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        return self.spark.read.parquet(target)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.table_path(name))


def run_area(spark: SparkSession, job: str, path: str | None = None) -> RunArea:
    """Open the run folder of ``job``; a new unique folder unless ``path`` is given."""
    return RunArea(spark, job, path)


def _filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the cluster's file system."""
    fs, p = _filesystem(spark, path)
    return bool(fs.exists(p))


def child_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _filesystem(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, p = _filesystem(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def complete_subdirs(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Sub-folders of ``path`` named ``<prefix><n>`` that hold a ``_SUCCESS`` marker."""
    return [
        f"{path}/{name}"
        for name in child_dirs(spark, path)
        if name.startswith(prefix) and path_exists(spark, f"{path}/{name}/_SUCCESS")
    ]
