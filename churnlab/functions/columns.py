"""Column expressions shared by the operators.

All of them are built-in Spark SQL expressions, so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def quote(name: str) -> str:
    """Quote a column name so that dots, spaces and backticks resolve literally."""
    return "`" + name.replace("`", "``") + "`"


def qcol(name: str) -> Column:
    """``F.col`` for a column name taken literally."""
    return F.col(quote(name))


def is_float_type(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.FloatType, T.DoubleType))


def column_types(df: DataFrame) -> dict[str, T.DataType]:
    """Column name to data type, for building per-type expressions."""
    return {f.name: f.dataType for f in df.schema.fields}


def is_missing(name: str, dtype: T.DataType) -> Column:
    """True when the value is NULL, or NaN for a floating-point column."""
    c = qcol(name)
    if is_float_type(dtype):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def all_missing(df: DataFrame) -> Column:
    """True when every column of the row is NULL or NaN."""
    checks = [is_missing(f.name, f.dataType) for f in df.schema.fields]
    if not checks:
        return F.lit(False)
    return reduce(lambda a, b: a & b, checks)


def type_name(dtype: T.DataType) -> str:
    """Lower-case SQL type name: 'string', 'int', 'bigint', 'decimal(8,2)', ..."""
    return dtype.simpleString()


def as_double(name: str, dtype: T.DataType) -> Column:
    """The column as a double; decimals and integers convert monotonically."""
    c = qcol(name)
    if isinstance(dtype, T.DoubleType):
        return c
    return c.cast("double")


def exact_text(name: str, dtype: T.DataType) -> Column:
    """A string that is equal for two values exactly when the values are equal.

    Distinct counts over an unpivoted table need one value type. Casting to
    double would merge 64-bit integers above 2^53 and wide decimals, so the
    text form of the original type is used. Floating values map -0.0 to 0.0
    (Spark groups them together) and every NaN to 'NaN'; booleans become
    'true'/'false'.
    """
    c = qcol(name)
    if is_float_type(dtype):
        c = F.when(c == 0, F.lit(0.0).cast(dtype)).otherwise(c)
    return c.cast("string")


def category_text(name: str, dtype: T.DataType) -> Column:
    """A categorical value as text: strings unchanged, booleans 'true'/'false'."""
    c = qcol(name)
    if isinstance(dtype, T.StringType):
        return c
    return c.cast("string")


def mean_of(name: str, dtype: T.DataType) -> Column:
    """Arithmetic mean as a double, taking decimals as exact values.

    A decimal mean divides the exact decimal sum by the count, which avoids
    the fixed scale that ``avg`` gives decimals. NaN makes the mean NaN.
    """
    c = qcol(name)
    if isinstance(dtype, T.DecimalType):
        exact_sum = F.sum(c.cast(T.DecimalType(38, dtype.scale)))
        return F.try_divide(exact_sum.cast("double"), F.count(c).cast("double"))
    return F.avg(c).cast("double")
