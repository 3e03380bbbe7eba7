"""Train/test splits and their summary.

The default split is a filter on a seeded hash of the id, so it is the same on
any partitioning, in any engine, and rows sharing an id land in the same
sample. The random split draws ``rand(seed)`` once per row in a single
projection, so each row is in exactly one sample; it repeats only for the same
input partitioning, which is why its input should be a written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlab.functions import qcol, split_hash, train_threshold
from churnlab.operators.quantiles import exact_percentiles

TRAIN, TEST = "train", "test"


def hash_split(df: DataFrame, id_column: str, train_fraction: float = 0.8, seed: int = 1234) -> DataFrame:
    """Add ``split``: 'test' when the id's seeded hash is at least
    ``floor(train_fraction * 2^32)``, else 'train'."""
    threshold = train_threshold(train_fraction)
    h = split_hash(qcol(id_column), seed)
    return df.withColumn("split", F.when(h >= F.lit(threshold), F.lit(TEST)).otherwise(F.lit(TRAIN)))


def random_split(df: DataFrame, train_fraction: float = 0.8, seed: int = 1234) -> DataFrame:
    """Add ``split``: each row independently 'train' with chance ``train_fraction``."""
    return df.withColumn(
        "split", F.when(F.rand(seed) < F.lit(train_fraction), F.lit(TRAIN)).otherwise(F.lit(TEST))
    )


def hash_folds(df: DataFrame, id_column: str, folds: int = 5, seed: int = 1234) -> DataFrame:
    """Add ``fold``, 1 to ``folds``, from the id's seeded hash."""
    return df.withColumn("fold", (F.lit(1) + split_hash(qcol(id_column), seed) % F.lit(folds)).cast("int"))


def time_split(df: DataFrame, time_column: str, train_percent: int = 80) -> DataFrame:
    """Add ``split`` and ``train_until``: the earliest ``train_percent`` of the rows are 'train'.

    Rows of the same time share a sample, so train holds at least that share. ``df`` is read
    twice and has no NULL in ``time_column``.
    """
    times = df.select(F.unix_micros(qcol(time_column)).alias("at"))
    last = exact_percentiles(times, ["at"], (train_percent,)).first()["value"]
    until = F.timestamp_micros(F.lit(None if last is None else int(last)).cast("long"))
    split = F.when(qcol(time_column) <= until, F.lit(TRAIN)).otherwise(F.lit(TEST))
    return df.withColumn("split", split).withColumn("train_until", until)


def split_summary(df: DataFrame, label: str = "label") -> DataFrame:
    """``(split, label, count, split_total)`` for every split and label present."""
    grouped = df.groupBy("split", qcol(label)).agg(F.count(F.lit(1)).cast("bigint").alias("count"))
    per_split = Window.partitionBy("split")
    return grouped.withColumn("split_total", F.sum("count").over(per_split).cast("bigint"))
