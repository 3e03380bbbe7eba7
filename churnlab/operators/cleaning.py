"""Removing repeated rows and wholly empty rows.

Row equality is over every column: NULL equals NULL, NaN equals NaN and text
is compared exactly. Spark's de-duplication is a hash aggregate on all
columns with map-side partial aggregation, so even a group of copies holding
a large share of the table collapses inside each map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlab.functions import all_missing, qcol


def drop_empty_rows(df: DataFrame) -> DataFrame:
    """Drop rows in which every column is NULL or NaN; empty strings are values."""
    return df.filter(~all_missing(df))


def drop_duplicates(df: DataFrame) -> DataFrame:
    """Keep one row of each set of rows equal in every column."""
    return df.dropDuplicates()


def clean(df: DataFrame) -> DataFrame:
    """Both removals. Filtering first keeps empty rows out of the shuffle;
    the order does not change the result."""
    return drop_duplicates(drop_empty_rows(df))


def row_groups(df: DataFrame) -> DataFrame:
    """Each distinct row once, with its number of copies in ``__copies``.

    One shuffle that serves both the cleaned table and the duplicate audit.
    """
    return df.groupBy(*[qcol(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("__copies"))


def clean_groups(groups: DataFrame) -> DataFrame:
    """The cleaned table, from ``row_groups``."""
    return drop_empty_rows(groups.drop("__copies"))


def duplicate_audit(df: DataFrame) -> DataFrame:
    """Row counts before and after cleaning, in one shuffle."""
    return audit_groups(row_groups(df))


def audit_groups(groups: DataFrame) -> DataFrame:
    """The duplicate audit, from ``row_groups``.

    The groups are the distinct rows before cleaning, and those not empty are
    exactly the rows that cleaning keeps (which are then also distinct).
    """
    return groups.withColumn("__empty", all_missing(groups.drop("__copies"))).agg(
        F.coalesce(F.sum("__copies"), F.lit(0)).cast("bigint").alias("total_before"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_before"),
        F.count_if(~F.col("__empty")).cast("bigint").alias("total_after"),
        F.count_if(~F.col("__empty")).cast("bigint").alias("distinct_after"),
    )
