"""Running totals over sorted rows, without a window over a whole group.

A cumulative sum in one window sends each group to one task. Here the rows are
range-partitioned by group and order, so every partition holds one stretch of
the sorted rows, and written with their partition number. A group's total up
to a row is then the sum of its earlier stretches (one small row each) plus a
window inside the row's own stretch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlab.workarea import RunArea, run_area


def running_totals(
    rows: DataFrame, group: list[str], order: str, amounts: list[str], area: RunArea | None = None
) -> DataFrame:
    """Add ``<amount>_before``: the sum of ``amount`` over the rows of the group
    with a smaller ``order``.

    ``rows`` holds each pair of group and order once (count repeated values
    first), and no NULL in ``group``. Any number of values per group works.
    """
    area = area or run_area(rows.sparkSession, "running-totals")
    stretches = rows.repartitionByRange(*group, order).withColumn("__stretch", F.spark_partition_id())
    written = area.write(stretches, "stretches")
    keys = [*group, "__stretch"]
    earlier = Window.partitionBy(*group).orderBy("__stretch").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        written.groupBy(*keys)
        .agg(*[F.sum(a).alias(f"__{a}") for a in amounts])
        .select(*keys, *[F.coalesce(F.sum(f"__{a}").over(earlier), F.lit(0)).alias(f"__{a}") for a in amounts])
    )
    inside = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    before = [
        (F.col(f"__{a}") + F.coalesce(F.sum(a).over(inside), F.lit(0))).alias(f"{a}_before") for a in amounts
    ]
    return written.join(offsets, keys).select(*rows.columns, *before)
