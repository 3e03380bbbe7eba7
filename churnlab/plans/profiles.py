"""Jobs that load, clean and profile a labelled table.

Each job takes the session and the folder holding the tables, reads the table
it needs, and returns a DataFrame. Reports that scan the cleaned rows several
times write them once and profile the written copy; reports that need a single
pass run scan, de-duplication and aggregation as one job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from churnlab.config import table_spec
from churnlab.operators import cleaning, profiling, schema, value_sketches
from churnlab.operators.drift import feature_drift
from churnlab.operators.profile_history import ProfileHistory
from churnlab.operators.quantiles import exact_percentiles
from churnlab.plans.common import clean_rows, cleaned_table, spec_and_roles
from churnlab.sources.tables import read_named
from churnlab.workarea import RunArea, run_area

SUBSCRIBERS = "subscriber_churn"
OFFERS = "offer_responses"


def _continuous(spark: SparkSession, tables_dir: str, table: str = SUBSCRIBERS, passes: int = 1):
    """The cleaned table, its spec and continuous columns. Reports that scan the
    cleaned rows more than once get a written copy; single-pass reports the plan."""
    spec = table_spec(table)
    if passes > 1:
        df = cleaned_table(spark, tables_dir, table)
    else:
        df = clean_rows(spark, tables_dir, table)
    return df, spec, list(spec_and_roles(df, spec).continuous)


# --- loading and cleaning -------------------------------------------------


def load_subscriber_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored subscriber row, read with the declared schema after checking it."""
    return read_named(spark, tables_dir, SUBSCRIBERS)


def schema_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position, name and type of each subscriber column; reads no row values."""
    return schema.schema_report(read_named(spark, tables_dir, SUBSCRIBERS))


def duplicate_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total and distinct row counts before and after cleaning."""
    return cleaning.duplicate_audit(read_named(spark, tables_dir, SUBSCRIBERS))


def drop_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of each set of subscriber rows equal in every column."""
    return cleaning.drop_duplicates(read_named(spark, tables_dir, SUBSCRIBERS))


def drop_empty_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscriber rows with at least one value that is not NULL or NaN."""
    return cleaning.drop_empty_rows(read_named(spark, tables_dir, SUBSCRIBERS))


def clean_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned subscriber table, written for the later stages."""
    return cleaned_table(spark, tables_dir, SUBSCRIBERS)


def column_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Modelling role of each subscriber column from its name and type."""
    spec = table_spec(SUBSCRIBERS)
    return schema.column_roles(read_named(spark, tables_dir, SUBSCRIBERS), spec.id_column, spec.target_column)


def offer_column_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Modelling role of each offer-response column from its name and type."""
    spec = table_spec(OFFERS)
    return schema.column_roles(read_named(spark, tables_dir, OFFERS), spec.id_column, spec.target_column)


def detected_column_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roles of the columns of both labelled tables, with constants and free text found from the values."""

    def roles(table: str) -> DataFrame:
        spec = table_spec(table)
        found = value_sketches.detected_roles(clean_rows(spark, tables_dir, table), spec.id_column, spec.target_column)
        return found.select(F.lit(table).alias("table_name"), "*")

    return roles(SUBSCRIBERS).unionByName(roles(OFFERS))


def frequent_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values that hold at least one in a hundred values of a text column."""
    df, target = cleaned_table(spark, tables_dir, SUBSCRIBERS), table_spec(SUBSCRIBERS).target_column
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType) and f.name != target]
    return value_sketches.frequent_values(df, texts)


# --- report 1 and its parts ------------------------------------------------


def non_null_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-NULL values (NaN included) of each continuous column."""
    df, _, cont = _continuous(spark, tables_dir)
    return profiling.numeric_stats(df, cont).select("column_name", "total_obs")


def distinct_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct values of each continuous column, NULL and NaN one value each."""
    df, _, cont = _continuous(spark, tables_dir)
    return profiling.distinct_counts(df, cont)


def missing_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL or NaN values of each continuous column."""
    df, _, cont = _continuous(spark, tables_dir)
    return profiling.numeric_stats(df, cont).select("column_name", "missing_obs")


def min_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smallest and largest value of each continuous column (NaN ranks highest)."""
    df, _, cont = _continuous(spark, tables_dir)
    return profiling.numeric_stats(df, cont).select("column_name", "min", "max")


def column_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of each continuous column."""
    df, _, cont = _continuous(spark, tables_dir)
    return profiling.numeric_stats(df, cont).select("column_name", "average")


def exact_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact percentiles 1 .. 99 of each continuous column."""
    df, _, cont = _continuous(spark, tables_dir, passes=2)
    return exact_percentiles(df, cont)


def numeric_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report 1 of the cleaned subscriber table."""
    df, _, cont = _continuous(spark, tables_dir, passes=4)
    return profiling.numeric_profile(df, cont)


def approx_numeric_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report 1 with percentiles of bounded rank error, for very large tables."""
    df, _, cont = _continuous(spark, tables_dir, passes=3)
    return profiling.numeric_profile(df, cont, exact=False)


def approx_distinct_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct non-NULL values of every column of the cleaned table."""
    df = clean_rows(spark, tables_dir, SUBSCRIBERS)
    return profiling.approx_distinct_counts(df)


def load_profile_history(spark: SparkSession, tables_dir: str, area: RunArea | None = None) -> DataFrame:
    """Report 1 after each monthly load. Each load is read alone and merged with what is stored
    of the earlier ones; a rerun on the same ``area`` reads new loads only."""
    table = read_named(spark, tables_dir, SUBSCRIBERS)
    columns = list(spec_and_roles(table, table_spec(SUBSCRIBERS)).continuous)
    area = area or run_area(spark, "profile-history")
    history = ProfileHistory(spark, area.table_path("loads"))
    month = F.trunc("loaded_at", "month")
    months = [r[0] for r in table.select(month.alias("m")).where("m is not null").distinct().orderBy("m").collect()]
    for i, start in enumerate(months):
        in_month = (F.col("loaded_at") >= F.lit(start)) & (F.col("loaded_at") < F.add_months(F.lit(start), 1))
        # Rows without a time belong to the first load.
        load = table.where(in_month | F.col("loaded_at").isNull() if i == 0 else in_month)
        history.add(start.isoformat(), cleaning.clean(load), columns)
    return history.profiles()


# --- reports 2 to 4 -----------------------------------------------------------


def target_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct churn values of the cleaned table, NULL included."""
    df = clean_rows(spark, tables_dir, SUBSCRIBERS)
    return profiling.target_classes(df, table_spec(SUBSCRIBERS).target_column)


def class_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report 2: mean of each continuous column within each churn class."""
    df, spec, cont = _continuous(spark, tables_dir)
    return profiling.class_means(df, spec.target_column, cont)


def target_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of churn class by international-plan value, absent pairs as 0."""
    df = cleaned_table(spark, tables_dir, SUBSCRIBERS)
    return profiling.crosstab(df, "intl_plan", table_spec(SUBSCRIBERS).target_column)


def _categorical_profile(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    spec = table_spec(table)
    df = cleaned_table(spark, tables_dir, table)
    roles = spec_and_roles(df, spec)
    return profiling.categorical_profile(df, list(roles.categorical), spec.target_column)


def categorical_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report 3: counts of each categorical value by churn class."""
    return _categorical_profile(spark, tables_dir, SUBSCRIBERS)


def class_means_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report 2 with one column per churn class, for reading side by side."""
    df, spec, cont = _continuous(spark, tables_dir, passes=2)
    return profiling.class_means_wide(df, spec.target_column, cont)


def categorical_profile_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report 3 with one column per churn class, for reading side by side."""
    spec = table_spec(SUBSCRIBERS)
    df = cleaned_table(spark, tables_dir, SUBSCRIBERS)
    return profiling.categorical_profile_wide(df, list(spec_and_roles(df, spec).categorical), spec.target_column)


def feature_drift_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the values of each churn feature have moved since the first month, and how many are missing."""
    spec = table_spec(SUBSCRIBERS)
    clean = clean_rows(spark, tables_dir, SUBSCRIBERS).where("snapshot_ts is not null")
    roles = spec_and_roles(clean, spec).without(spec.exclude_features)
    month = F.trunc("snapshot_ts", "month").alias("month")
    rows = run_area(spark, "feature-months").write(clean.select(month, *roles.categorical, *roles.continuous), "rows")
    return feature_drift(rows, list(roles.categorical), list(roles.continuous))


def class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per churn class of the cleaned table."""
    df = clean_rows(spark, tables_dir, SUBSCRIBERS)
    return profiling.class_counts(df, table_spec(SUBSCRIBERS).target_column)


def _class_rates(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    spec = table_spec(table)
    df = clean_rows(spark, tables_dir, table)
    return profiling.class_rates(df, spec.target_column, spec.id_column)


def class_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report 4: rows and share of rows per churn class, ordered by class value."""
    return _class_rates(spark, tables_dir, SUBSCRIBERS)


# --- the offer-response table -------------------------------------------------


def offer_numeric_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report 1 of the cleaned offer-response table."""
    df, _, cont = _continuous(spark, tables_dir, OFFERS, passes=4)
    return profiling.numeric_profile(df, cont)


def offer_categorical_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report 3 of the cleaned offer-response table, by response class."""
    return _categorical_profile(spark, tables_dir, OFFERS)


def offer_class_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report 4 of the cleaned offer-response table."""
    return _class_rates(spark, tables_dir, OFFERS)


def offer_class_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report 2 of the cleaned offer-response table: mean of each continuous column per response class."""
    df, spec, cont = _continuous(spark, tables_dir, OFFERS)
    return profiling.class_means(df, spec.target_column, cont)
