"""Streaming jobs over named tables: each streams its table until everything
available has arrived, then returns the table the stream maintains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlab.sources.csv_lines import QUARANTINE_SCHEMA, TYPED_ROW_SCHEMA
from churnlab.sources.tables import EXPORT_LINES_SCHEMA, MODEL_SCORES_SCHEMA, SUBSCRIBER_CHURN_SCHEMA
from churnlab.streaming import queries
from churnlab.streaming.sinks import read_batches, read_snapshot
from churnlab.streaming.sources import stream_table
from churnlab.workarea import RunArea, run_area

SUBSCRIBERS = "subscriber_churn"
SCORES = "model_scores"
EXPORT_LINES = "export_lines"

COUNTS_SCHEMA = "churn string, n bigint"
CONFUSION_SCHEMA = "config_id int, model_name string, label double, prediction double, n bigint"
SCORECARD_SCHEMA = (
    "config_id int, model_name string, n_rows bigint, accuracy double, auc double, precision double, recall double"
)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def streaming_clean_ingest(spark: SparkSession, tables_dir: str, area: RunArea | None = None) -> DataFrame:
    """Stream subscriber rows into the cleaned table: each new distinct, non-empty row once."""
    area = area or run_area(spark, "stream-clean")
    rows = stream_table(spark, tables_dir, SUBSCRIBERS, SUBSCRIBER_CHURN_SCHEMA)
    _run(queries.start_clean_ingest(rows, area.table_path("clean"), area.table_path("_checkpoint")))
    return spark.read.schema(SUBSCRIBER_CHURN_SCHEMA).parquet(area.table_path("clean"))


def streaming_class_counts(spark: SparkSession, tables_dir: str, area: RunArea | None = None) -> DataFrame:
    """Running churn class counts of the cleaned rows streamed so far."""
    area = area or run_area(spark, "stream-counts")
    rows = stream_table(spark, tables_dir, SUBSCRIBERS, SUBSCRIBER_CHURN_SCHEMA)
    _run(queries.start_class_counts(rows, "churn", area.table_path("counts"), area.table_path("_checkpoint")))
    return read_snapshot(spark, area.table_path("counts"), COUNTS_SCHEMA)


def streaming_confusion_matrix(spark: SparkSession, tables_dir: str, area: RunArea | None = None) -> DataFrame:
    """Running confusion cells of every model over the streamed predictions."""
    area = area or run_area(spark, "stream-confusion")
    scores = stream_table(spark, tables_dir, SCORES, MODEL_SCORES_SCHEMA)
    _run(queries.start_confusion_counts(scores, area.table_path("confusion"), area.table_path("_checkpoint")))
    return read_snapshot(spark, area.table_path("confusion"), CONFUSION_SCHEMA)


def streaming_scorecards(spark: SparkSession, tables_dir: str, area: RunArea | None = None) -> DataFrame:
    """Running scorecards of every model over the streamed predictions."""
    area = area or run_area(spark, "stream-scorecards")
    scores = stream_table(spark, tables_dir, SCORES, MODEL_SCORES_SCHEMA)
    _run(queries.start_scorecards(scores, area.table_path("scorecards"), area.table_path("_checkpoint")))
    return read_snapshot(spark, area.table_path("scorecards"), SCORECARD_SCHEMA)


def streaming_extract_ingest(spark: SparkSession, tables_dir: str, area: RunArea | None = None) -> DataFrame:
    """Stream extract lines into typed rows, with bad lines quarantined beside them."""
    area = area or run_area(spark, "stream-extracts")
    lines = stream_table(spark, tables_dir, EXPORT_LINES, EXPORT_LINES_SCHEMA)
    _run(
        queries.start_extract_ingest(
            lines, area.table_path("typed"), area.table_path("quarantine"), area.table_path("_checkpoint")
        )
    )
    return read_batches(spark, area.table_path("typed"), TYPED_ROW_SCHEMA)


def streamed_quarantine(spark: SparkSession, area: RunArea) -> DataFrame:
    """The quarantined lines written by ``streaming_extract_ingest`` into ``area``."""
    return read_batches(spark, area.table_path("quarantine"), QUARANTINE_SCHEMA)
