"""Streaming reads of tables whose files keep arriving."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from churnlab.sources.tables import table_path
from churnlab.workarea import is_directory


def stream_path(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``path`` as they arrive.

    A folder is watched for new files. A single file is read through its
    parent folder with a file-name filter, since a file stream watches folders.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_directory(spark, path):
        return reader.parquet(path)
    parent, _, name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(parent)


def stream_table(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType, **options) -> DataFrame:
    return stream_path(spark, table_path(tables_dir, name), schema, **options)
