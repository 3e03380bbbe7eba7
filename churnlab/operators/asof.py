"""Joining each row to the latest earlier event of its key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_before(rows: DataFrame, events: DataFrame, key: str, at: str, order: str, value: str) -> DataFrame:
    """``rows`` with the ``value`` of the latest event of the same ``key`` that is not
    after ``at``, or NULL; of events at the same time, the one with the greatest ``order``.

    Rows and events are sorted together within each key and the last value is
    carried forward, so the work grows with their number, not with the pairs
    that a range join would form. ``value`` is never NULL in ``events``.
    """
    both = rows.withColumn("__row", F.lit(1)).unionByName(
        events.select(key, at, order, value).withColumn("__row", F.lit(0)), allowMissingColumns=True
    )
    so_far = (
        Window.partitionBy(key).orderBy(at, "__row", order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    carried = both.withColumn(value, F.last(value, ignorenulls=True).over(so_far))
    return carried.where("__row = 1").select(*rows.columns, value)
