"""Steps that several corpus operators share."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Characters that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = "\\x20\\x09-\\x0D"
#: Ids up to this count (8 bytes each) may be sent to every executor.
BROADCAST_IDS = 1_000_000
_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def words(text: Column) -> Column:
    """The words of a text in order; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"[{SPACES}]+"), "")


def map_texts(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """``df.mapInArrow`` for rows that hold whole texts.

    Spark's default of 10,000 rows in a batch suits narrow rows. Texts would fill tens of
    megabytes, once in the executor and again in each Python worker, so the session gets a
    limit of 500 rows unless it has one of its own.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_ROWS, None) is None:
        conf.set(_BATCH_ROWS, "500")
    return df.mapInArrow(function, schema)


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in short batches, so that what is made from them stays small too."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def hash_buckets(rows: int, rows_per_bucket: int) -> int:
    """How many hash buckets keep each near ``rows_per_bucket`` rows."""
    return max(1, math.ceil(rows / rows_per_bucket))


def with_ids(df: DataFrame, ids: DataFrame, key: str, how: str) -> DataFrame:
    """Semi or anti join of ``df`` with a one-column frame of ids.

    The ids are counted first: a short list goes to every executor, so that the wide
    rows stay where they are; a longer one is joined by a shuffle.
    """
    return df.join(sent_if_small(ids), key, how)


def sent_if_small(narrow: DataFrame) -> DataFrame:
    """``narrow``, whose rows are a few numbers each, marked for broadcast if it is short enough."""
    return F.broadcast(narrow) if narrow.count() <= BROADCAST_IDS else narrow
