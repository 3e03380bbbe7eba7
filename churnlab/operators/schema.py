"""Schema reports and column roles.

Both read only the schema, never row values, so they cost no Spark job beyond
building a small DataFrame of one row per column.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from churnlab.functions import type_name

ID, TARGET, CATEGORICAL, CONTINUOUS, UNSUPPORTED = (
    "id",
    "target",
    "categorical",
    "continuous",
    "unsupported",
)


def schema_report(df: DataFrame) -> DataFrame:
    """One row per column: 1-based position, name and lower-case type name."""
    rows = [(i + 1, f.name, type_name(f.dataType)) for i, f in enumerate(df.schema.fields)]
    schema = "position int, column_name string, data_type string"
    return df.sparkSession.createDataFrame(rows, schema)


def role_of(field: T.StructField, id_column: str, target_column: str) -> str:
    """Modelling role from name and type: strings and booleans are categorical,
    numbers continuous, dates, timestamps and nested types unsupported."""
    if field.name == id_column:
        return ID
    if field.name == target_column:
        return TARGET
    dtype = field.dataType
    if isinstance(dtype, (T.StringType, T.BooleanType)):
        return CATEGORICAL
    if isinstance(dtype, T.NumericType):
        return CONTINUOUS
    return UNSUPPORTED


@dataclass(frozen=True)
class Roles:
    """Column roles of a labelled table, each list in schema order."""

    id_column: str
    target_column: str
    categorical: tuple[str, ...]
    continuous: tuple[str, ...]
    unsupported: tuple[str, ...]

    def without(self, excluded: tuple[str, ...]) -> "Roles":
        """The same roles with some feature columns left out (free text, say)."""
        return Roles(
            self.id_column,
            self.target_column,
            tuple(c for c in self.categorical if c not in excluded),
            tuple(c for c in self.continuous if c not in excluded),
            self.unsupported,
        )


def assign_roles(schema: T.StructType, id_column: str, target_column: str) -> Roles:
    names = [f.name for f in schema.fields]
    for needed in (id_column, target_column):
        if needed not in names:
            raise KeyError(f"column {needed!r} is not in the table")
    by_role: dict[str, list[str]] = {CATEGORICAL: [], CONTINUOUS: [], UNSUPPORTED: []}
    for f in schema.fields:
        role = role_of(f, id_column, target_column)
        if role in by_role:
            by_role[role].append(f.name)
    return Roles(
        id_column,
        target_column,
        tuple(by_role[CATEGORICAL]),
        tuple(by_role[CONTINUOUS]),
        tuple(by_role[UNSUPPORTED]),
    )


def column_roles(df: DataFrame, id_column: str, target_column: str) -> DataFrame:
    """One row per column: position, name, type name and modelling role."""
    assign_roles(df.schema, id_column, target_column)
    rows = [
        (i + 1, f.name, type_name(f.dataType), role_of(f, id_column, target_column))
        for i, f in enumerate(df.schema.fields)
    ]
    schema = "position int, column_name string, data_type string, role string"
    return df.sparkSession.createDataFrame(rows, schema)


def encoded_schema(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """Schema report of a modelling table, naming ML vectors 'vector'."""
    from pyspark.ml.linalg import VectorUDT

    rows = []
    for i, f in enumerate(schema.fields):
        name = "vector" if isinstance(f.dataType, VectorUDT) else type_name(f.dataType)
        rows.append((i + 1, f.name, name))
    return spark.createDataFrame(rows, "position int, column_name string, data_type string")
