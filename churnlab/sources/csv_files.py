"""Whole CSV files: written so that they can be read back, and imported with their types found.

Fields follow RFC 4180: a field with commas, quotes or line breaks stands in double quotes,
and a quote inside it is doubled. Nothing between the commas is NULL, ``""`` the empty text.
Lines may end in any of the usual ways; where they end in two characters, line breaks inside
fields become line feeds.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlab.functions import column_types, qcol
from churnlab.workarea import RunArea, run_area

FORMAT = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
READ_OPTIONS = FORMAT | {
    # A field may span lines, so a file is read by one task: import folders of many files.
    "multiLine": "true",
    # Each file's header must name the columns of the first.
    "enforceSchema": "false",
    # Spark gives this text to fields without characters; no real field holds it.
    "nullValue": "\x00null\x00",
}
WRITE_OPTIONS = FORMAT | {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
#: Rows of a written file. A task that reads whole files takes them until it has
#: ``spark.sql.files.maxPartitionBytes``, so the last one adds its full size to that.
ROWS_PER_FILE = 100_000
_MALFORMED = "__malformed_record"


def load_csv_inferred(spark: SparkSession, path: str, schema: T.StructType | None = None, **options: str) -> DataFrame:
    """CSV files with a header row. Types are inferred unless an explicit schema is given,
    which skips the extra inference pass over the data."""
    reader = spark.read.options(**{**READ_OPTIONS, **options})
    return reader.schema(schema).csv(path) if schema is not None else reader.option("inferSchema", "true").csv(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new folder of CSV files that ``import_csv`` reads back unchanged.

    Decimals come back as doubles.
    """
    df.write.options(**WRITE_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).csv(path)


@dataclass(frozen=True)
class CsvImport:
    """Imported rows, and the text of the records that don't have the columns of the header."""

    rows: DataFrame
    malformed: DataFrame


def import_csv(
    spark: SparkSession,
    path: str,
    area: RunArea | None = None,
    types_if_empty: dict[str, T.DataType] | None = None,
    **options: str,
) -> CsvImport:
    """Import a file or folder of CSV files, with names from the header and types from the values.

    The parsed records are written once to the run folder, and both results read them there.
    ``types_if_empty`` gives the types of columns that turn out to have no value at all;
    others without a value are text.
    """
    area = area or run_area(spark, "csv-import")
    schema = load_csv_inferred(spark, path, **options).schema
    checked = T.StructType([*schema.fields, T.StructField(_MALFORMED, T.StringType())])
    records = area.write(load_csv_inferred(spark, path, checked, columnNameOfCorruptRecord=_MALFORMED, **options), "records")
    good = qcol(_MALFORMED).isNull()
    rows = records.where(good).drop(_MALFORMED)
    return CsvImport(
        _with_types(rows, types_if_empty or {}),
        records.where(~good).select(qcol(_MALFORMED).alias("record")),
    )


def _with_types(rows: DataFrame, types_if_empty: dict[str, T.DataType]) -> DataFrame:
    """``rows`` with the given types where a text column has no value."""
    found = column_types(rows)
    open_ = [c for c, t in types_if_empty.items() if isinstance(found.get(c), T.StringType) and not isinstance(t, T.StringType)]
    if not open_:
        return rows
    filled = rows.agg(*[F.count(qcol(c)) for c in open_]).first()
    return rows.withColumns({c: qcol(c).cast(types_if_empty[c]) for c, n in zip(open_, filled) if not n})
