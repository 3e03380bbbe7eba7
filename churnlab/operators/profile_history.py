"""Numeric profiles that are kept current as loads arrive.

Each load is summarised once. A summary holds exact counts, sums and extremes, and two
sketches of bounded size: one of the distinct values, one of the distribution. Summaries
merge, so the one stored with a load describes all rows up to then, and the next load needs
its own rows and that summary only.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlab.functions import as_double, column_types, exact_text, is_missing, qcol
from churnlab.operators.profiling import NUMERIC_PROFILE_COLUMNS
from churnlab.operators.quantiles import PERCENTILE_COLUMNS
from churnlab.workarea import complete_subdirs

#: 2^14 registers: a relative standard error of 0.8% of the distinct count.
DISTINCT_SKETCH = 14
#: Items of a distribution sketch: percentiles are within about 0.2% of their rank.
RANK_SKETCH = 1600


def _exact_sum(name: str, dtype: T.DataType) -> Column:
    """The sum as a double; decimals and integers are added up exactly first."""
    if isinstance(dtype, (T.DecimalType, T.IntegralType)):
        scale = dtype.scale if isinstance(dtype, T.DecimalType) else 0
        return F.sum(qcol(name).cast(T.DecimalType(38, scale))).cast("double")
    return F.sum(qcol(name)).cast("double")


def summarise(rows: DataFrame, columns: list[str]) -> DataFrame:
    """One mergeable summary per continuous column, in one aggregate over ``rows``."""
    types = column_types(rows)

    def summary(name: str) -> Column:
        dtype = types[name]
        present = F.when(~is_missing(name, dtype), as_double(name, dtype))
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(qcol(name)).alias("total_obs"),
            F.count_if(qcol(name).isNull()).alias("null_obs"),
            F.count(present).alias("present_obs"),
            F.min(qcol(name)).cast("double").alias("min"),
            F.max(qcol(name)).cast("double").alias("max"),
            _exact_sum(name, dtype).alias("sum"),
            F.hll_sketch_agg(exact_text(name, dtype), DISTINCT_SKETCH).alias("values"),
            F.kll_sketch_agg_double(present, RANK_SKETCH).alias("ranks"),
        )

    wide = rows.agg(*[summary(name).alias(f"s{i}") for i, name in enumerate(columns)])
    return wide.select(F.inline(F.array(*wide.columns)))


def merge(summaries: DataFrame) -> DataFrame:
    """The summaries of each column as one."""
    sums = [F.sum(c).alias(c) for c in ("total_obs", "null_obs", "present_obs")]
    return summaries.groupBy("column_name").agg(
        *sums,
        F.min("min").alias("min"),
        F.max("max").alias("max"),
        F.sum("sum").alias("sum"),
        F.hll_union_agg("values").alias("values"),
        F.kll_merge_agg_double("ranks", RANK_SKETCH).alias("ranks"),
    )


def profile(summaries: DataFrame) -> DataFrame:
    """The summaries as rows of the numeric profile, with their other columns kept.

    Distinct values and percentiles are approximate; the rest is exact. NaN makes the
    largest value and the average NaN, and counts as one distinct value, as NULL does.
    """
    shares = F.array(*[F.lit(p / 100) for p in PERCENTILE_COLUMNS])
    at = F.when(F.col("present_obs") > 0, F.kll_sketch_get_quantile_double("ranks", shares))
    found = summaries.withColumn("__at", at)
    found = found.withColumns({name: F.col("__at")[i] for i, name in enumerate(PERCENTILE_COLUMNS.values())})
    found = found.withColumns(
        {
            "unique_obs": F.hll_sketch_estimate("values") + (F.col("null_obs") > 0).cast("bigint"),
            "missing_obs": F.col("null_obs") + F.col("total_obs") - F.col("present_obs"),
            "average": F.try_divide("sum", F.col("total_obs").cast("double")),
        }
    )
    others = [c for c in summaries.columns if c == "load_month"]
    return found.select(*others, *NUMERIC_PROFILE_COLUMNS)


class ProfileHistory:
    """The stored summaries of a table's loads, one folder for each load."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def _loads(self) -> dict[str, str]:
        """Month and folder of each load that was stored completely."""
        return {folder.rsplit("/load-", 1)[1][:10]: folder for folder in complete_subdirs(self.spark, self.path, "load-")}

    def add(self, month: str, rows: DataFrame, columns: list[str]) -> None:
        """Store the summary of all rows up to the load of ``month`` ('2026-03-01'), given the load's own rows.

        A load that is stored already is left as it is. Loads are added in order.
        """
        stored = self._loads()
        if month in stored:
            return
        if stored and max(stored) > month:
            raise ValueError(f"load {month} is older than the stored load {max(stored)}")
        summaries = summarise(rows, columns)
        if stored:
            earlier = self.spark.read.parquet(stored[max(stored)]).drop("load_month")
            summaries = merge(summaries.unionByName(earlier))
        # A new folder each time: what a failed attempt left behind is never read.
        target = f"{self.path}/load-{month}-{uuid.uuid4().hex[:8]}"
        summaries.coalesce(1).withColumn("load_month", F.lit(month).cast("date")).write.parquet(target)

    def profiles(self) -> DataFrame:
        """``(load_month, column_name, ...)``: the numeric profile after each load."""
        return profile(self.spark.read.parquet(*self._loads().values()))
