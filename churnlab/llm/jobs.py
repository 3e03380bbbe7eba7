"""Corpus jobs over named tables, each ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.llm import exact_dedup, filter_audit, jaccard, language, licenses, mixing, packing, quality, token_counts, toxicity, vector_codes
from churnlab.llm.common import documents, words
from churnlab.workarea import run_area


def pack_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in sequences of 1,024 tokens: one row for each piece, with a checksum of its ids."""
    pieces = packing.pack(documents(spark, tables_dir), os.environ["TOKENIZER_DIR"], capacity=1024)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labels; the rest are held out."""
    held_out = lambda: F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out()).select("doc_id", F.col("toxic").alias("label"))
    scored = toxicity.score_toxicity(documents(spark, tables_dir), labels)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "neighbours", "terms")


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document and every web page, by models of the documents' known languages."""
    docs, pages = documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/pages.parquet")
    names, models = language.train_models(docs)
    found = language.identify(language.of_documents(docs), names, models).withColumnRenamed("record_id", "doc_id")
    on_pages = language.identify(language.of_pages(pages), names, models).withColumnRenamed("record_id", "page_id")
    return found.unionByName(on_pages, allowMissingColumns=True)


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by a Jaccard index of 0.85 or more of their four-word shingles."""
    return jaccard.near_copies(documents(spark, tables_dir), shingle_words=4, percent=85)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base rules and resemblance to documents labelled as good, for every document."""
    trusted = spark.read.parquet(f"{tables_dir}/labels.parquet").where("quality = 1")
    return quality.judge(documents(spark, tables_dir), trusted).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score"
    )


def weights_in_turn(sources: Sequence[str | None]) -> list[float]:
    """Weights 1, 2 and 3 in turn."""
    return [float(i % 3 + 1) for i in range(len(sources))]


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write a mixture of all sources, as large as the corpus, and count its words of each document."""
    docs = documents(spark, tables_dir)
    sizes, draws = mixing.mix(docs, weights_in_turn, most_copies=3.0)
    mixed = run_area(spark, "mixture").write(mixing.mixed_documents(docs, draws), "documents")
    taken = mixed.groupBy("doc_id").agg(F.sum(F.size(words(F.col("text")))).alias("taken"))
    return sizes.join(taken, "doc_id", "left").select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licenses that every document names."""
    return licenses.scan(documents(spark, tables_dir))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with equal text. Half of the documents, chosen by a hash of their
    id, form the snapshot and the others arrive as the new batch."""
    found = exact_dedup.find_copies(documents(spark, tables_dir), incoming=F.xxhash64("doc_id") % 2 == 0)
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five filters remove from each source, in every order of the filters."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return filter_audit.audit(filter_audit.failed_filters(documents(spark, tables_dir)), labels)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a window of 512."""
    counts = token_counts.count_tokens(documents(spark, tables_dir), f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    return counts.withColumn("over_limit", F.col("n_tokens") > 512)


def vector_codes_with_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A 16-byte code for every embedding, with its error and that of all vectors of its label."""
    coded, books = vector_codes.compress(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    return vector_codes.label_errors(coded).select(
        "vec_id",
        F.lower(F.hex("codes")).alias("code"),
        "error",
        "label_error",
        F.lit(vector_codes.fingerprint(books)).alias("codebooks_sha256"),
    )
