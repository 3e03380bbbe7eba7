"""Structured Streaming queries of the workflow.

Each builder starts a query with a checkpoint location, so a stopped or
failed query restarts where it left off: committed batches are never
repeated and uncommitted ones run again into idempotent sinks. None of them
uses a watermark, because late rows must never be dropped; the state they
keep is the set of row digests or ids seen so far, spread over the shuffle
partitions (a RocksDB state store provider suits large state).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from churnlab.functions.metrics import confusion_counts, valid_prediction
from churnlab.operators.cleaning import drop_empty_rows
from churnlab.operators.evaluation import confusion_long, scorecards
from churnlab.functions import exact_text, qcol
from churnlab.streaming.sinks import write_batch, write_snapshot

MODEL = ["config_id", "model_name"]


def _trigger(writer, once: bool):
    return writer.trigger(availableNow=True) if once else writer


def first_arrivals(rows: DataFrame) -> DataFrame:
    """Each distinct row once. The state keeps a SHA-256 digest per row, not the row;
    every value is preceded by its length, so that different rows have different texts."""
    texts = [exact_text(f.name, f.dataType) for f in rows.schema.fields]
    parts = [F.coalesce(F.concat(F.length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return rows.withColumn("__digest", F.sha2(F.concat(*parts), 256)).dropDuplicates(["__digest"]).drop("__digest")


def start_clean_ingest(rows: DataFrame, sink: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Append each new distinct, non-empty row of the stream to the Parquet table ``sink``.

    The de-duplication state remembers every row appended by its digest, so a copy arriving
    in any later batch is not appended again; the file sink commits each
    batch exactly once.
    """
    cleaned = first_arrivals(drop_empty_rows(rows))
    writer = (
        cleaned.writeStream.format("parquet")
        .outputMode("append")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, once).start()


def start_class_counts(rows: DataFrame, target: str, sink: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Keep ``(target, n)`` over the distinct, non-empty rows seen so far."""
    counts = (
        first_arrivals(drop_empty_rows(rows))
        .groupBy(qcol(target))
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    )
    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: write_snapshot(df, sink, batch_id))
    )
    return _trigger(writer, once).start()


def _running_confusion(scores: DataFrame) -> DataFrame:
    valid = scores.filter(valid_prediction(F.col("label"), F.col("prediction")))
    return (
        valid.dropDuplicates(["score_id"])
        .groupBy(*MODEL)
        .agg(*confusion_counts(F.col("label"), F.col("prediction")))
    )


def start_confusion_counts(scores: DataFrame, sink: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Keep the four confusion cells of every model current; a re-delivered
    ``score_id`` counts once, even when it arrives in a later batch."""

    def write(df: DataFrame, batch_id: int) -> None:
        write_snapshot(confusion_long(df, MODEL), sink, batch_id)

    writer = (
        _running_confusion(scores)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
    )
    return _trigger(writer, once).start()


def start_scorecards(scores: DataFrame, sink: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Keep every model's accuracy, hard AUC and class-0 precision and recall current."""

    def write(df: DataFrame, batch_id: int) -> None:
        write_snapshot(scorecards(df, MODEL), sink, batch_id)

    writer = (
        _running_confusion(scores)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
    )
    return _trigger(writer, once).start()
