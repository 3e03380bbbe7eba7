"""Profiles of a labelled table: numeric statistics, class means, cross tabulations
and class shares.

Each report is one declarative plan over all of its columns: a wide aggregate,
or an unpivot followed by one grouped aggregate. The number of Spark jobs does
not grow with the number of columns. Class lists are the only values that
reach the Python driver; they are bounded by ``max_classes``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlab.functions import category_text, column_types, exact_text, is_missing, mean_of, qcol
from churnlab.operators.quantiles import (
    PERCENTILES,
    approx_percentiles,
    exact_percentiles,
    percentiles_wide,
)

def class_values(df: DataFrame, target: str) -> list:
    """Distinct target values, sorted with NULL last: the columns of a wide report."""
    values = [r[0] for r in df.select(qcol(target)).distinct().collect()]
    present = sorted(v for v in values if v is not None)
    return present + ([None] if None in values else [])


def target_classes(df: DataFrame, target: str) -> DataFrame:
    """The distinct target values, NULL included."""
    return df.select(qcol(target)).distinct()


def class_counts(df: DataFrame, target: str) -> DataFrame:
    """Rows per target class, NULL being a class."""
    return df.groupBy(qcol(target)).agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def class_rates(df: DataFrame, target: str, id_column: str) -> DataFrame:
    """Rows per class and their share of the rows with a non-NULL id.

    ``class_order`` numbers the classes by value, descending, NULL last. The
    share's denominator is summed inside the plan, over the few class rows.
    """
    grouped = df.groupBy(qcol(target)).agg(
        F.count(F.lit(1)).cast("bigint").alias("count"),
        F.count(qcol(id_column)).alias("__ids"),
    )
    everything = Window.partitionBy(F.lit(0))
    by_value = Window.partitionBy(F.lit(0)).orderBy(F.desc_nulls_last(qcol(target)))
    return grouped.select(
        qcol(target),
        F.col("count"),
        F.try_divide(F.col("count").cast("double"), F.sum("__ids").over(everything).cast("double")).alias(
            "count_pct"
        ),
        F.row_number().over(by_value).cast("int").alias("class_order"),
    )


def numeric_stats(df: DataFrame, continuous: list[str]) -> DataFrame:
    """``(column_name, total_obs, missing_obs, min, max, average)`` in one aggregate.

    ``total_obs`` counts non-NULL values (NaN included), ``missing_obs`` NULL or
    NaN. NaN ranks above every number, so one NaN makes ``max`` NaN; ``min``
    is NaN only when every value is.
    """
    types = column_types(df)
    aggs: list[Column] = []
    for i, c in enumerate(continuous):
        dt = types[c]
        aggs += [
            F.count(qcol(c)).alias(f"t{i}"),
            F.count_if(is_missing(c, dt)).alias(f"m{i}"),
            F.min(qcol(c)).cast("double").alias(f"lo{i}"),
            F.max(qcol(c)).cast("double").alias(f"hi{i}"),
            mean_of(c, dt).alias(f"a{i}"),
        ]
    wide = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"t{i}").cast("bigint").alias("total_obs"),
            F.col(f"m{i}").cast("bigint").alias("missing_obs"),
            F.col(f"lo{i}").alias("min"),
            F.col(f"hi{i}").alias("max"),
            F.col(f"a{i}").alias("average"),
        )
        for i, c in enumerate(continuous)
    ]
    return wide.select(F.inline(F.array(*structs)))


def distinct_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """``(column_name, unique_obs)``: distinct values compared in their own type,
    NULL counting as one value and NaN as one more; 0 in an empty table."""
    types = column_types(df)
    structs = [
        F.struct(F.lit(c).alias("column_name"), exact_text(c, types[c]).alias("key")) for c in columns
    ]
    long = df.select(F.inline(F.array(*structs)))
    found = long.distinct().groupBy("column_name").agg(F.count(F.lit(1)).alias("n"))
    listed = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return listed.join(found, "column_name", "left").select(
        "column_name", F.coalesce("n", F.lit(0)).cast("bigint").alias("unique_obs")
    )


def approx_distinct_counts(df: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """``(column_name, approx_distinct)`` for every column, from HLL sketches.

    Values are sketched as exact text (see ``exact_text``), so NaN is one value
    and text compares exactly; a character before it makes the empty text count. With ``lg_config_k = 12`` the relative standard
    error is about 1.6%; sketches keep exact coupon lists for small counts.
    The sketches are mergeable, so partial results combine without a shuffle
    of the values.
    """
    types = column_types(df)
    aggs = [
        F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), exact_text(f.name, types[f.name])), lg_config_k)).alias(f"d{i}")
        for i, f in enumerate(df.schema.fields)
    ]
    wide = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.coalesce(F.col(f"d{i}"), F.lit(0)).cast("bigint").alias("approx_distinct"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    return wide.select(F.inline(F.array(*structs)))


NUMERIC_PROFILE_COLUMNS = [
    "column_name",
    "total_obs",
    "unique_obs",
    "missing_obs",
    "min",
    "pct_1",
    "pct_5",
    "pct_10",
    "pct_25",
    "median",
    "average",
    "pct_75",
    "pct_85",
    "pct_95",
    "pct_99",
    "max",
]


def numeric_profile(df: DataFrame, continuous: list[str], exact: bool = True) -> DataFrame:
    """Report 1: one row per continuous column with its counts, extremes, mean and
    the nine percentiles (exact, or with a bounded rank error when ``exact`` is false).
    Without a continuous column the report has no rows."""
    if not continuous:
        counts = {"total_obs", "unique_obs", "missing_obs"}
        types = ["string", *["bigint" if c in counts else "double" for c in NUMERIC_PROFILE_COLUMNS[1:]]]
        schema = ", ".join(f"{c} {t}" for c, t in zip(NUMERIC_PROFILE_COLUMNS, types))
        return df.sparkSession.createDataFrame([], schema)
    stats = numeric_stats(df, continuous)
    unique = distinct_counts(df, continuous)
    if exact:
        pct = exact_percentiles(df, continuous, PERCENTILES)
    else:
        pct = approx_percentiles(df, continuous, PERCENTILES)
    joined = (
        stats.join(unique, "column_name", "left")
        .join(percentiles_wide(pct), "column_name", "left")
        .withColumn("unique_obs", F.coalesce("unique_obs", F.lit(0)).cast("bigint"))
    )
    return joined.select(*NUMERIC_PROFILE_COLUMNS)


def class_means(df: DataFrame, target: str, continuous: list[str]) -> DataFrame:
    """Report 2 in long form: ``(column_name, <target>, average)`` per column and class.

    One grouped aggregate over all columns; NULL target is a class of its own.
    Without a continuous column the report has no rows.
    """
    types = column_types(df)
    if not continuous:
        none = F.lit(None)
        empty = df.select(none.cast("string").alias("column_name"), qcol(target), none.cast("double").alias("average"))
        return empty.where(F.lit(False))
    grouped = df.groupBy(qcol(target)).agg(*[mean_of(c, types[c]).alias(f"a{i}") for i, c in enumerate(continuous)])
    structs = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"a{i}").alias("average")) for i, c in enumerate(continuous)
    ]
    return grouped.select(qcol(target), F.inline(F.array(*structs))).select("column_name", qcol(target), "average")


def _by_class(rows: DataFrame, keys: list[str], target: str) -> DataFrame:
    """``(*keys, <target>, n)``: rows of every key and class present, absent pairs as 0.

    The classes stay in the plan, however many there are.
    """
    group = [*map(qcol, keys), qcol(target)]
    counts = rows.groupBy(*group).agg(F.count(F.lit(1)).alias("n"))
    pairs = counts.select(*group[:-1]).distinct().crossJoin(counts.select(group[-1]).distinct())
    every = counts.unionByName(pairs.withColumn("n", F.lit(0).cast("bigint")))
    return every.groupBy(*group).agg(F.sum("n").cast("bigint").alias("n"))


def crosstab(df: DataFrame, feature: str, target: str) -> DataFrame:
    """``(<feature>, <target>, n)`` for every feature value present and every class
    present, NULL kept as NULL on both sides, absent pairs as 0."""
    return _by_class(df, [feature], target)


def categorical_profile(df: DataFrame, categorical: list[str], target: str) -> DataFrame:
    """Report 3: ``(column_name, value, <target>, n)`` for every categorical column.

    The columns are unpivoted to ``(column_name, value)`` and counted per class
    in one grouped aggregate, with map-side partial counts. Booleans appear as
    'true'/'false'; long text is a whole value. Without a categorical column the
    report has no rows.
    """
    types = column_types(df)
    if not categorical:
        none = F.lit(None).cast("string")
        empty = df.select(none.alias("column_name"), none.alias("value"), qcol(target), F.lit(0).cast("bigint").alias("n"))
        return empty.where(F.lit(False))
    structs = [
        F.struct(F.lit(c).alias("column_name"), category_text(c, types[c]).alias("value")) for c in categorical
    ]
    return _by_class(df.select(qcol(target), F.inline(F.array(*structs))), ["column_name", "value"], target)


def class_column_name(value) -> str:
    """Column name of a class in a wide report: its text, or '(null)' for a missing
    class, so that the text 'NULL' keeps a column of its own."""
    return "(null)" if value is None else str(value)


def pivot_by_class(long: DataFrame, index: list[str], target: str, value: str, classes: list | None = None) -> DataFrame:
    """Wide form of a per-class report: one row per ``index`` and one column per class.

    ``classes`` (default: the classes present, sorted, NULL last) fixes the
    column order. A conditional aggregate per class replaces a pivot, so NULL
    classes get a column too; absent cells are NULL.
    """
    if classes is None:
        classes = class_values(long, target)
    t = qcol(target)
    cells = [
        F.max(F.when(t.eqNullSafe(F.lit(cls)), qcol(value))).alias(class_column_name(cls)) for cls in classes
    ]
    return long.groupBy(*[qcol(c) for c in index]).agg(*cells)


def class_means_wide(df: DataFrame, target: str, continuous: list[str]) -> DataFrame:
    """Report 2 as the workflow shows it: ``column_name`` then the mean per class."""
    classes = class_values(df, target)
    return pivot_by_class(class_means(df, target, continuous), ["column_name"], target, "average", classes)


def categorical_profile_wide(df: DataFrame, categorical: list[str], target: str) -> DataFrame:
    """Report 3 as the workflow shows it: ``column_name, value`` then the count per class."""
    classes = class_values(df, target)
    long = categorical_profile(df, categorical, target)
    return pivot_by_class(long, ["column_name", "value"], target, "n", classes)
