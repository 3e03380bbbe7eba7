"""Readers: whole tables in any Spark format, CSV files, and raw CSV extract lines."""

from churnlab.sources.csv_files import CsvImport, import_csv, load_csv_inferred, write_csv
from churnlab.sources.tables import (
    DECLARED_SCHEMAS,
    SchemaMismatch,
    check_schema,
    load_declared,
    load_table,
    read_named,
    table_path,
)

__all__ = [
    "DECLARED_SCHEMAS",
    "CsvImport",
    "SchemaMismatch",
    "check_schema",
    "import_csv",
    "load_csv_inferred",
    "load_declared",
    "load_table",
    "read_named",
    "table_path",
    "write_csv",
]
