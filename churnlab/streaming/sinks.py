"""Idempotent micro-batch writers.

``foreachBatch`` may run a batch again after a restart, so every writer here
makes the batch's output a function of the batch id: a replay overwrites the
same folder instead of appending a second copy. A folder counts once its
``_SUCCESS`` marker exists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlab.operators.merge import VERSION, current_version
from churnlab.workarea import complete_subdirs

BATCH = "batch="


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write the rows of one micro-batch to ``root/batch=<id>``, replacing a replay."""
    df.write.mode("overwrite").parquet(f"{root}/{BATCH}{batch_id:09d}")


def write_snapshot(df: DataFrame, root: str, batch_id: int) -> None:
    """Write the whole current result as version ``batch_id`` of ``root``."""
    df.write.mode("overwrite").parquet(f"{root}/{VERSION}{batch_id + 1:06d}")


def read_batches(spark: SparkSession, root: str, schema) -> DataFrame:
    """Union of all complete micro-batch folders under ``root``."""
    paths = complete_subdirs(spark, root, BATCH)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def read_snapshot(spark: SparkSession, root: str, schema) -> DataFrame:
    """The newest complete snapshot under ``root`` (empty before the first batch)."""
    current = current_version(spark, root)
    if current is None:
        return spark.createDataFrame([], schema)
    return current
