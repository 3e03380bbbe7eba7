"""Readers for whole tables.

``load_table`` reads any format Spark knows. ``load_declared`` reads a table only
after checking its stored schema against the declared one, so that a changed
export fails before any row is read. CSV files have a module of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Declared schema of subscriber snapshots, in table order.
SUBSCRIBER_CHURN_SCHEMA = T.StructType(
    [
        T.StructField("phone_number", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("account_length", T.IntegerType()),
        T.StructField("area_code", T.IntegerType()),
        T.StructField("intl_plan", T.StringType()),
        T.StructField("vmail_plan", T.StringType()),
        T.StructField("vmail_messages", T.IntegerType()),
        T.StructField("day_mins", T.DoubleType()),
        T.StructField("day_calls", T.IntegerType()),
        T.StructField("day_charge", T.DoubleType()),
        T.StructField("eve_mins", T.DoubleType()),
        T.StructField("eve_calls", T.IntegerType()),
        T.StructField("eve_charge", T.DoubleType()),
        T.StructField("night_mins", T.DoubleType()),
        T.StructField("night_calls", T.IntegerType()),
        T.StructField("night_charge", T.DoubleType()),
        T.StructField("intl_mins", T.DoubleType()),
        T.StructField("intl_calls", T.IntegerType()),
        T.StructField("intl_charge", T.DoubleType()),
        T.StructField("custserv_calls", T.IntegerType()),
        T.StructField("monthly_fee", T.DecimalType(8, 2)),
        T.StructField("is_prepaid", T.BooleanType()),
        T.StructField("activation_date", T.DateType()),
        T.StructField("snapshot_ts", T.TimestampType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("notes", T.StringType()),
        T.StructField("churn", T.StringType()),
    ]
)

# Declared schema of retention-offer responses.
OFFER_RESPONSES_SCHEMA = T.StructType(
    [
        T.StructField("account_id", T.LongType()),
        T.StructField("phone_number", T.StringType()),
        T.StructField("offer_code", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("plan_tier", T.StringType()),
        T.StructField("tenure_months", T.IntegerType()),
        T.StructField("discount_pct", T.DoubleType()),
        T.StructField("monthly_spend", T.DecimalType(10, 2)),
        T.StructField("is_business", T.BooleanType()),
        T.StructField("currency", T.StringType()),
        T.StructField("offered_at", T.TimestampType()),
        T.StructField("responded", T.IntegerType()),
    ]
)

# Declared schema of delivered model predictions.
MODEL_SCORES_SCHEMA = T.StructType(
    [
        T.StructField("score_id", T.LongType()),
        T.StructField("config_id", T.IntegerType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("phone_number", T.StringType()),
        T.StructField("label", T.DoubleType()),
        T.StructField("prediction", T.DoubleType()),
        T.StructField("probability", T.DoubleType()),
        T.StructField("scored_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

# Declared schema of raw CSV extract lines.
EXPORT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

DECLARED_SCHEMAS = {
    "subscriber_churn": SUBSCRIBER_CHURN_SCHEMA,
    "offer_responses": OFFER_RESPONSES_SCHEMA,
    "model_scores": MODEL_SCORES_SCHEMA,
    "export_lines": EXPORT_LINES_SCHEMA,
}


class SchemaMismatch(ValueError):
    """The stored schema of a table differs from the declared one."""


def load_table(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """Read ``path`` in any Spark format, with reader options passed through."""
    return spark.read.format(fmt).options(**options).load(path)


def check_schema(actual: T.StructType, declared: T.StructType) -> None:
    """Raise ``SchemaMismatch`` unless names, order and types agree."""
    got = [(f.name, f.dataType) for f in actual.fields]
    want = [(f.name, f.dataType) for f in declared.fields]
    if got != want:
        diffs = [
            f"{i + 1}: stored {g} declared {w}"
            for i, (g, w) in enumerate(zip(got, want))
            if g != w
        ]
        if len(got) != len(want):
            diffs.append(f"stored {len(got)} columns, declared {len(want)}")
        raise SchemaMismatch("; ".join(diffs))


def load_declared(spark: SparkSession, path: str, declared: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read a table after checking its stored schema (file footers only) against ``declared``."""
    stored = spark.read.format(fmt).load(path).schema
    check_schema(stored, declared)
    return spark.read.format(fmt).schema(declared).load(path)


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_named(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir``, checked against its declared schema when known."""
    path = table_path(tables_dir, name)
    if name in DECLARED_SCHEMAS:
        return load_declared(spark, path, DECLARED_SCHEMAS[name])
    return spark.read.parquet(path)
