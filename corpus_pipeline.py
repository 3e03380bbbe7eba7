"""Corpus preparation, from raw documents to packed training sequences.

Each stage takes the documents that the one before it kept. ``run`` writes every stage as
Parquet in the shared folder and reads it again, so a failure never goes back further than
one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.llm import exact_dedup, jaccard, language, mixing, packing
from churnlab.llm.common import documents, with_ids
from churnlab.llm.jobs import weights_in_turn
from churnlab.workarea import run_area


def _without(docs: DataFrame, dropped: DataFrame, stage: str) -> DataFrame:
    """``docs`` without the rows of the dropped ids."""
    ids = run_area(docs.sparkSession, stage).write(dropped.select("doc_id").distinct(), "dropped")
    return with_ids(docs, ids, "doc_id", "left_anti").select(docs.columns)


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters or in no known language."""
    names, models = language.train_models(docs)
    found = language.identify(language.of_documents(docs), names, models)
    return _without(docs, found.where("not kept").withColumnRenamed("record_id", "doc_id"), "language")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each text."""
    found = exact_dedup.find_copies(docs, incoming=F.xxhash64("doc_id") % 2 == 0)
    return _without(docs, found.where("not kept"), "exact-copies")


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    found = jaccard.near_copies(docs, shingle_words=5, percent=80)
    return _without(docs, found.where("component_id != doc_id"), "near-copies")


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Draw whole documents of the sources, close to their target weights, and shuffle them."""
    return mixing.mixed_documents(docs, mixing.mix(docs, weights_in_turn, whole_documents=True)[1])


def pack_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents into sequences of 1,024 tokens."""
    return packing.pack(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents."""
    area, docs = run_area(spark, "corpus"), documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = area.write(stage(spark, docs, tables_dir), name)
    return docs
