"""Encoding a labelled table into ``(id, label, features)``.

Modelling rows are the cleaned rows with a target and no NULL or NaN feature.
Every categorical value is indexed by descending frequency, ties by text in
code-point order; a column of k values becomes k - 1 indicator slots, the
rarest value being all zeros, so a constant column adds none. The target is
indexed the same way into ``label`` (the majority class is 0.0). Features are
the indicator blocks in schema order, then the continuous values unscaled.

The encoder is one ``pyspark.ml`` pipeline: a single multi-column
``StringIndexer`` (one pass over the data for all categorical columns and the
target), a ``OneHotEncoder`` and a ``VectorAssembler``. It works on private
column aliases, so names holding dots or clashing with ``label`` are safe.
Only the category lists, bounded by the columns' cardinality, reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlab.functions import as_double, category_text, column_types, is_missing, qcol
from churnlab.operators.running import running_totals
from churnlab.operators.schema import Roles


def checked_columns(roles: Roles) -> list[str]:
    """Columns a modelling row needs: the target, then the features in schema order."""
    return [roles.target_column, *roles.categorical, *roles.continuous]


def modelling_rows(df: DataFrame, roles: Roles) -> DataFrame:
    """Cleaned rows with a non-NULL target and no NULL or NaN feature."""
    types = column_types(df)
    bad = [is_missing(c, types[c]) for c in checked_columns(roles)]
    return df.filter(~reduce(lambda a, b: a | b, bad))


def invalid_rows(df: DataFrame, roles: Roles) -> DataFrame:
    """``(id, first_invalid_column, n_invalid)`` for rows the encoder cannot take."""
    types = column_types(df)
    names = checked_columns(roles)
    flags = [is_missing(c, types[c]) for c in names]
    first = F.coalesce(*[F.when(flag, F.lit(name)) for flag, name in zip(flags, names)])
    count = reduce(lambda a, b: a + b, [flag.cast("int") for flag in flags])
    return (
        df.select(qcol(roles.id_column), first.alias("first_invalid_column"), count.alias("n_invalid"))
        .filter(F.col("n_invalid") > 0)
    )


def frequency_index(df: DataFrame, columns: list[str]) -> DataFrame:
    """``(column_name, value, n, category_index, slot)`` for every value present.

    ``category_index`` is 0, 1, .. by count descending, ties by text; ``slot``
    is the index when below k - 1 for a column of k values, else NULL. Running
    totals number the values, so no task holds all values of a column.
    """
    types = column_types(df)
    structs = [F.struct(F.lit(c).alias("column_name"), category_text(c, types[c]).alias("value")) for c in columns]
    counts = (
        df.select(F.inline(F.array(*structs)))
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"))
        .select("*", F.struct(-F.col("n"), "value").alias("__order"), F.lit(1).alias("__one"))
    )
    indexed = running_totals(counts, ["column_name"], "__order", ["__one"]).withColumn("category_index", F.col("__one_before").cast("int"))
    sizes = indexed.groupBy("column_name").agg(F.count(F.lit(1)).alias("__k"))
    return indexed.join(F.broadcast(sizes), "column_name").select(
        "column_name",
        "value",
        "n",
        "category_index",
        F.when(F.col("category_index") < F.col("__k") - 1, F.col("category_index")).cast("int").alias("slot"),
    )


def label_index(rows: DataFrame, target: str) -> DataFrame:
    """``(<target>, n, label)``: target values indexed by count descending, ties by text."""
    order = Window.partitionBy(F.lit(0)).orderBy(F.desc("n"), F.asc(F.col(target).cast("string")))
    counts = rows.groupBy(qcol(target)).agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    return counts.select(qcol(target), "n", (F.row_number().over(order) - 1).cast("double").alias("label"))


@dataclass
class Encoder:
    """A fitted encoding: the pipeline plus what it learned, in schema order."""

    roles: Roles
    pipeline: PipelineModel
    labels: dict[str, list[str]]
    target_labels: list[str]

    @property
    def one_hot_columns(self) -> list[str]:
        return [c for c in self.roles.categorical if len(self.labels[c]) >= 2]

    def slot_names(self) -> list[tuple[int, str, str, str | None]]:
        """``(position, slot_name, source_column, value)`` of every feature slot."""
        slots = []
        for c in self.one_hot_columns:
            for value in self.labels[c][:-1]:
                slots.append((f"{c}_classVec_{value}", c, value))
        for c in self.roles.continuous:
            slots.append((c, c, None))
        return [(i, name, col, value) for i, (name, col, value) in enumerate(slots)]

    @property
    def width(self) -> int:
        return len(self.slot_names())

    def prepared(self, rows: DataFrame) -> DataFrame:
        return _prepare(rows, self.roles)

    def transform(self, rows: DataFrame, *keep: str) -> DataFrame:
        """Encode modelling rows into ``(id, label, features)`` with a vector column, and the columns to ``keep``."""
        encoded = self.pipeline.transform(_prepare(rows, self.roles, keep))
        return encoded.select(F.col("__id").alias(self.roles.id_column), "label", "features", *map(qcol, keep))

    def one_hot_blocks(self, rows: DataFrame) -> DataFrame:
        """``(id, <column>_vec...)``: each categorical block as an array of doubles."""
        encoded = self.pipeline.transform(self.prepared(rows))
        blocks = []
        for i, c in enumerate(self.roles.categorical):
            if len(self.labels[c]) >= 2:
                blocks.append(vector_to_array(F.col(f"__c{i}_vec")).alias(f"{c}_vec"))
            else:
                blocks.append(F.array().cast("array<double>").alias(f"{c}_vec"))
        return encoded.select(F.col("__id").alias(self.roles.id_column), *blocks)


def _prepare(rows: DataFrame, roles: Roles, keep: Sequence[str] = ()) -> DataFrame:
    target = column_types(rows)[roles.target_column]
    own = [qcol(roles.id_column).alias("__id"), category_text(roles.target_column, target).alias("__y")]
    return prepare_features(rows, roles, [*own, *map(qcol, keep)])


def prepare_features(rows: DataFrame, roles: Roles, keep: list) -> DataFrame:
    """``keep`` and the features under the names that a saved encoder reads.

    Rows prepared without the target get no ``label`` from the encoder, so
    unlabelled rows can be encoded as well.
    """
    types = column_types(rows)
    return rows.select(
        *keep,
        *[category_text(c, types[c]).alias(f"__c{i}") for i, c in enumerate(roles.categorical)],
        *[as_double(c, types[c]).alias(f"__x{j}") for j, c in enumerate(roles.continuous)],
    )


def fit_encoder(rows: DataFrame, roles: Roles) -> Encoder:
    """Fit the encoding on modelling rows (one pass for all category lists)."""
    prepared = _prepare(rows, roles)
    cats = [f"__c{i}" for i in range(len(roles.categorical))]
    indexer = StringIndexer(
        inputCols=cats + ["__y"],
        outputCols=[f"{c}_idx" for c in cats] + ["label"],
        stringOrderType="frequencyDesc",
        handleInvalid="error",
    ).fit(prepared)
    labels_array = [list(x) for x in indexer.labelsArray]
    labels = {c: labels_array[i] for i, c in enumerate(roles.categorical)}
    target_labels = labels_array[-1]
    hot = [f"__c{i}" for i, c in enumerate(roles.categorical) if len(labels[c]) >= 2]
    stages = [indexer]
    if hot:
        stages.append(
            OneHotEncoder(
                inputCols=[f"{c}_idx" for c in hot], outputCols=[f"{c}_vec" for c in hot], dropLast=True
            ).fit(indexer.transform(prepared))
        )
    inputs = [f"{c}_vec" for c in hot] + [f"__x{j}" for j in range(len(roles.continuous))]
    stages.append(VectorAssembler(inputCols=inputs, outputCol="features", handleInvalid="error"))
    return Encoder(roles, PipelineModel(stages), labels, target_labels)


def modelling_schema(schema: T.StructType, roles: Roles) -> T.StructType:
    """Schema of the modelling table that a table of ``schema`` is encoded into."""
    return T.StructType(
        [schema[roles.id_column], T.StructField("label", T.DoubleType()), T.StructField("features", VectorUDT())]
    )


def as_arrays(encoded: DataFrame, features: str = "features") -> DataFrame:
    """The same table with the feature vector as ``array<double>``."""
    return encoded.withColumn(features, vector_to_array(F.col(features)))


def slot_table(spark, encoder: Encoder) -> DataFrame:
    return spark.createDataFrame(
        encoder.slot_names(), "position int, slot_name string, source_column string, value string"
    )
