"""How far the values of a column have moved since the first month.

Values are counted by month first, so a value holding a third of the rows is one row of
the comparison. Each month's values look up where the first month stood; its values are
not repeated for the months compared with it.

``ordered_shift`` and ``category_shift`` take ``(group..., month, first, <value>, n)``: ``n`` rows of ``month`` hold
the value, which is never NULL or NaN, and ``first`` is the month to compare with. They
return ``(group..., month, shift)`` for the months with values, when the first has some too.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlab.functions import as_double, category_text, column_types, is_missing
from churnlab.operators.running import running_totals
from churnlab.workarea import run_area


def _base() -> Column:
    return F.when(F.col("month") == F.col("first"), F.col("n")).otherwise(0)


def _sizes(counts: DataFrame, group: list[str]) -> DataFrame:
    """Rows of each month (n_month) and of the group's first month (n_first)."""
    months = counts.groupBy(*group, "month", "first").agg(F.sum("n").alias("n_month"))
    first = months.where("month = first").select(*group, F.col("n_month").alias("n_first"))
    return months.drop("first").join(first, group)


def ordered_shift(counts: DataFrame, group: list[str], value: str) -> DataFrame:
    """The largest difference between the two cumulative distributions of an ordered value.

    A month's distribution is flat between its own values, and the first month's never
    falls, so the largest difference lies at one of the month's values or just below it.
    """
    by_month = [*group, "month"]
    level = running_totals(counts.groupBy(*group, value).agg(F.sum(_base()).alias("base")), group, value, ["base"])
    here = running_totals(counts.select(*by_month, value, "n"), by_month, value, ["n"])
    compared = here.join(level, [*group, value]).join(_sizes(counts, group), by_month)
    gap = lambda n, base: F.abs(n / F.col("n_month") - base / F.col("n_first"))
    below = gap(F.col("n_before"), F.col("base_before"))
    upto = gap(F.col("n_before") + F.col("n"), F.col("base_before") + F.col("base"))
    return compared.groupBy(*by_month).agg(F.max(F.greatest(below, upto)).alias("shift"))


def category_shift(counts: DataFrame, group: list[str], value: str) -> DataFrame:
    """Half the sum of the differences between the shares of each value.

    The shares of both months sum to 1, so what some values gain is what others lose, and
    the gains of the month's own values are enough.
    """
    first = counts.where("month = first").select(*group, value, F.col("n").alias("base"))
    compared = counts.drop("first").join(first, [*group, value], "left").join(_sizes(counts, group), [*group, "month"])
    gain = F.col("n") / F.col("n_month") - F.coalesce("base", F.lit(0)) / F.col("n_first")
    return compared.groupBy(*group, "month").agg(F.sum(F.greatest(gain, F.lit(0.0))).alias("shift"))


def feature_drift(df: DataFrame, categorical: list[str], continuous: list[str]) -> DataFrame:
    """``(column_name, month, n, missing_share, shift)`` for every feature and ``month`` of ``df``.

    ``n`` counts the month's rows and ``missing_share`` those with NULL or NaN. The shift
    compares the other values with those of the first month; it is NULL when either month has none.
    """
    types, area = column_types(df), run_area(df.sparkSession, "feature-drift")
    missing = [F.struct(F.lit(c).alias("column_name"), F.count_if(is_missing(c, types[c])).alias("missing")) for c in [*categorical, *continuous]]
    months = df.groupBy("month").agg(F.count(F.lit(1)).alias("n"), F.array(*missing).alias("features"))
    months = months.select("month", "n", F.inline("features"))
    first = F.broadcast(df.agg(F.min("month").alias("first")))

    def shifts(columns: list[str], as_value: Callable[..., Column], shift: Callable[..., DataFrame]) -> DataFrame:
        values = [F.struct(F.lit(c).alias("column_name"), F.when(~is_missing(c, types[c]), as_value(c, types[c])).alias("value")) for c in columns]
        unpivoted = df.select("month", F.inline(F.array(*values))).where("value is not null")
        counts = unpivoted.groupBy("column_name", "month", "value").agg(F.count(F.lit(1)).alias("n")).crossJoin(first)
        return shift(area.write(counts, shift.__name__), ["column_name"], "value")

    kinds = [(categorical, category_text, category_shift), (continuous, as_double, ordered_shift)]
    found = reduce(DataFrame.unionByName, [shifts(*kind) for kind in kinds if kind[0]])
    drift = months.join(found, ["column_name", "month"], "left")
    return drift.select("column_name", "month", "n", (F.col("missing") / F.col("n")).alias("missing_share"), "shift")
