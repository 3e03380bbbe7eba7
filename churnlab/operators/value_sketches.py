"""What the values of text columns are like, for columns with any number of values.

Both reports take a fixed number of passes with sketches of bounded size, whatever the
number of columns and of their values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlab.functions import category_text, column_types, qcol
from churnlab.operators.schema import CATEGORICAL, Roles, assign_roles, role_of

CONSTANT, TEXT = "constant", "text"
#: A column whose distinct values exceed this share of its values can't serve as categories.
TEXT_SHARE = 0.5
#: 2^14 registers: a relative standard error of 0.8%.
SKETCH_SIZE = 14
#: Values that a frequency sketch follows. It errs by less than a thousandth of the rows.
FOLLOWED_VALUES = 8192


def detected_roles(df: DataFrame, id_column: str, target_column: str) -> DataFrame:
    """``(position, column_name, role, distinct_share)`` of each column, from its type and values.

    Categorical columns with one value at most are 'constant', and those of mostly different
    values 'text'. ``distinct_share`` is NULL for other roles and for columns without values.
    """
    roles = assign_roles(df.schema, id_column, target_column)
    types, found = column_types(df), {}
    if roles.categorical:
        text = {c: category_text(c, types[c]) for c in roles.categorical}
        # A character before each value lets the empty text count.
        sketch = lambda c: F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), text[c]), SKETCH_SIZE))
        sizes = df.agg(*[F.struct(F.count(v), F.coalesce(F.min(v) == F.max(v), F.lit(True)), sketch(c)) for c, v in text.items()]).first()
        for c, (n, constant, distinct) in zip(text, sizes):
            share = (1 if constant else min(n, max(2, distinct))) / n if n else None
            found[c] = (CONSTANT if constant else TEXT if share > TEXT_SHARE else CATEGORICAL, share)
    rows = [(i + 1, f.name, *found.get(f.name, (role_of(f, id_column, target_column), None))) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(rows, "position int, column_name string, role string, distinct_share double")


def text_columns(df: DataFrame, roles: Roles) -> tuple[str, ...]:
    """The columns that would give nearly every row a category of its own."""
    found = detected_roles(df, roles.id_column, roles.target_column)
    return tuple(r["column_name"] for r in found.where(F.col("role") == TEXT).collect())


def frequent_values(df: DataFrame, columns: list[str], percent: int = 1) -> DataFrame:
    """``(column_name, value, total, n)`` for the values of at least ``percent`` % of a column's values.

    A sketch over hashes of the values names the candidates in one pass; a second pass counts
    them exactly, so long texts are compared whole but never held. NULL is no value.
    """
    spark, schema = df.sparkSession, "column_name string, value string, total bigint, n bigint"
    if not columns:
        return spark.createDataFrame([], schema)
    hashed = lambda c: F.when(qcol(c).isNotNull(), F.xxhash64(qcol(c)))
    most = 2 * (100 // percent) + 1
    # The sketch takes a column by name.
    names = [f"h{i}" for i in range(len(columns))]
    narrow = df.select(*[hashed(c).alias(name) for name, c in zip(names, columns)])
    tops = narrow.agg(*[F.expr(f"struct(count({h}), approx_top_k({h}, {most}, {FOLLOWED_VALUES}))") for h in names]).first()
    candidates = [(i, item["item"], total) for i, (total, top) in enumerate(tops) for item in top or [] if item["item"] is not None]
    candidates = spark.createDataFrame(candidates, "column_no int, hash bigint, total bigint")

    values = F.array(*[F.struct(F.lit(i).alias("column_no"), F.lit(c).alias("column_name"), hashed(c).alias("hash"), qcol(c).alias("value")) for i, c in enumerate(columns)])
    counted = df.select(F.inline(values)).join(F.broadcast(candidates), ["column_no", "hash"]).groupBy("column_name", "value", "total").agg(F.count(F.lit(1)).alias("n"))
    return counted.where(100 * F.col("n") >= percent * F.col("total"))
