"""Streaming jobs: final results equal the batch results, across restarts."""

from __future__ import annotations

import tempfile

import pytest
from helpers import assert_same
from pyspark.sql import Window
from pyspark.sql import functions as F

from churnlab.plans import extracts_sql, profiles_sql, scores_sql, streams
from churnlab.sources.tables import MODEL_SCORES_SCHEMA, SUBSCRIBER_CHURN_SCHEMA, read_named
from churnlab.streaming import queries
from churnlab.streaming.sinks import read_snapshot
from churnlab.streaming.sources import stream_path
from churnlab.workarea import run_area

JOBS = [
    ("streaming_clean_ingest", streams.streaming_clean_ingest, profiles_sql.CLEAN_TABLE),
    ("streaming_class_counts", streams.streaming_class_counts, profiles_sql.CLASS_COUNTS),
    ("streaming_confusion_matrix", streams.streaming_confusion_matrix, scores_sql.CONFUSION_MATRIX),
    ("streaming_scorecards", streams.streaming_scorecards, scores_sql.MODEL_SCORECARD),
    ("streaming_extract_ingest", streams.streaming_extract_ingest, extracts_sql.EXTRACT_CSV_IMPORT),
]


@pytest.mark.parametrize("name,job,reference", JOBS, ids=[j[0] for j in JOBS])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_final_result_equals_batch(spark, request, folder, name, job, reference):
    tables_dir = request.getfixturevalue(folder)
    assert_same(job(spark, tables_dir), tables_dir, reference)


def test_extract_quarantine_written_beside(spark, sf001):
    area = run_area(spark, "stream-extracts-test")
    streams.streaming_extract_ingest(spark, sf001, area)
    assert_same(streams.streamed_quarantine(spark, area), sf001, extracts_sql.EXTRACT_CSV_QUARANTINE)


def _arrivals(spark, tables_dir, table, order, chunks=4):
    """The table cut into ``chunks`` arrival groups by ``order`` (NULLs first)."""
    df = read_named(spark, tables_dir, table)
    return df.withColumn("__chunk", F.ntile(chunks).over(Window.orderBy(F.asc_nulls_first(order))))


def _deliver(df, source, chunk):
    df.filter(F.col("__chunk") == chunk).drop("__chunk").coalesce(1).write.mode("append").parquet(source)


def test_clean_ingest_survives_restart(spark, sf001):
    source = tempfile.mkdtemp(prefix="arrivals-", dir="/tmp")
    arrivals = _arrivals(spark, sf001, "subscriber_churn", "loaded_at")
    area = run_area(spark, "stream-restart")
    sink, checkpoint = area.table_path("clean"), area.table_path("_checkpoint")
    for chunk in (1, 2):
        _deliver(arrivals, source, chunk)
    stream = stream_path(spark, source, SUBSCRIBER_CHURN_SCHEMA, max_files_per_trigger=1)
    queries.start_clean_ingest(stream, sink, checkpoint).awaitTermination()
    for chunk in (3, 4):
        _deliver(arrivals, source, chunk)
    # the first copy of a repeated row delivered again after the restart
    _deliver(arrivals.filter(F.col("__chunk") == 1).limit(50).withColumn("__chunk", F.lit(9)), source, 9)
    stream = stream_path(spark, source, SUBSCRIBER_CHURN_SCHEMA, max_files_per_trigger=1)
    queries.start_clean_ingest(stream, sink, checkpoint).awaitTermination()
    final = spark.read.schema(SUBSCRIBER_CHURN_SCHEMA).parquet(sink)
    assert_same(final, sf001, profiles_sql.CLEAN_TABLE)


def test_scorecards_survive_restart_and_redelivery(spark, sf001):
    source = tempfile.mkdtemp(prefix="arrivals-", dir="/tmp")
    arrivals = _arrivals(spark, sf001, "model_scores", "received_at", chunks=3)
    area = run_area(spark, "stream-scores-restart")
    sink, checkpoint = area.table_path("cards"), area.table_path("_checkpoint")
    _deliver(arrivals, source, 1)
    stream = stream_path(spark, source, MODEL_SCORES_SCHEMA, max_files_per_trigger=1)
    queries.start_scorecards(stream, sink, checkpoint).awaitTermination()
    for chunk in (2, 3):
        _deliver(arrivals, source, chunk)
    # every prediction of the first delivery arrives once more
    _deliver(arrivals.filter(F.col("__chunk") == 1).withColumn("__chunk", F.lit(7)), source, 7)
    stream = stream_path(spark, source, MODEL_SCORES_SCHEMA, max_files_per_trigger=1)
    queries.start_scorecards(stream, sink, checkpoint).awaitTermination()
    final = read_snapshot(spark, sink, streams.SCORECARD_SCHEMA)
    assert_same(final, sf001, scores_sql.MODEL_SCORECARD)


def test_replayed_batch_is_not_added_twice(spark):
    from churnlab.streaming.sinks import read_batches, write_batch

    root = run_area(spark, "replay").table_path("rows")
    rows = spark.range(10).withColumnRenamed("id", "k")
    write_batch(rows, root, 3)
    write_batch(rows, root, 3)
    write_batch(rows.filter("k < 4"), root, 4)
    assert read_batches(spark, root, "k bigint").count() == 14
