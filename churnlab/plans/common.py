"""Shared steps of the jobs over named tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlab.config import TableSpec
from churnlab.operators.cleaning import clean
from churnlab.operators.schema import Roles, assign_roles
from churnlab.sources.tables import read_named
from churnlab.workarea import RunArea, run_area


def cleaned_table(spark: SparkSession, tables_dir: str, table: str, area: RunArea | None = None) -> DataFrame:
    """Read ``table``, remove repeated and empty rows and write the result.

    Later stages scan the written table, so they neither replay the cleaning
    nor depend on executors that held it.
    """
    area = area or run_area(spark, f"clean-{table}")
    return area.write(clean(read_named(spark, tables_dir, table)), f"{table}_clean")


def clean_rows(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """The cleaned rows of ``table`` as a plan, for reports that read them once:
    scan, de-duplication and the report then run as one job, with no copy written."""
    return clean(read_named(spark, tables_dir, table))


def spec_and_roles(df: DataFrame, spec: TableSpec) -> Roles:
    return assign_roles(df.schema, spec.id_column, spec.target_column)


__all__ = ["clean_rows", "cleaned_table", "spec_and_roles", "read_named"]
