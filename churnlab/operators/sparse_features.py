"""Encoding with categorical columns of any number of values.

``features`` keeps each column's values on the driver, which suits columns that a model can
use in full. Here the dictionary of values stays a table, and the rows meet it in two ways.
The most frequent values go to every executor. The others are joined by a shuffle, and as
each holds a small share of the rows only, no task gets more than its part.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlab.functions import as_double, category_text, column_types, qcol
from churnlab.operators.features import frequency_index, label_index
from churnlab.operators.schema import Roles
from churnlab.workarea import RunArea, run_area

#: Values of each column that are sent to every executor. Any other value has at most one in
#: this many rows.
FREQUENT_VALUES = 1000


def _slots(categories: DataFrame, columns: tuple[str, ...]) -> tuple[DataFrame, int]:
    """``(column_no, value, category_index, position)`` of each value, and the number of positions.

    A column of k values takes k - 1 positions; the last value has none.
    """
    sizes = {r["column_name"]: r["count"] for r in categories.groupBy("column_name").count().collect()}
    starts = list(accumulate((max(0, sizes.get(c, 0) - 1) for c in columns), initial=0))
    of_columns = [(c, i, start) for i, (c, start) in enumerate(zip(columns, starts))]
    listed = categories.sparkSession.createDataFrame(of_columns, "column_name string, column_no int, start int")
    slots = categories.join(F.broadcast(listed), "column_name")
    return slots.select("column_no", "value", "category_index", (F.col("start") + F.col("slot")).alias("position")), starts[-1]


def _positions(cells: DataFrame, slots: DataFrame) -> DataFrame:
    """``(__row, positions)`` from the categorical values ``(__row, column_no, value)`` of each row."""
    key, is_frequent = ["column_no", "value"], F.col("category_index") < FREQUENT_VALUES
    met = cells.join(F.broadcast(slots.where(is_frequent)), key, "left")
    rare = met.where("category_index is null").select("__row", *key).join(slots.where(~is_frequent), key)
    found = met.select("__row", "position").unionByName(rare.select("__row", "position"))
    return found.where("position is not null").groupBy("__row").agg(F.sort_array(F.collect_list("position")).alias("positions"))


def encode_sparse(rows: DataFrame, roles: Roles, area: RunArea | None = None) -> DataFrame:
    """Encode modelling rows into ``(id, label, size, positions, entries)``.

    The vector is that of ``features``: indicator blocks of the categorical columns in the
    order of ``roles``, then the continuous values, unscaled. Only its entries other than 0
    are listed. The dictionary is kept as the table ``categories`` of the run folder.
    """
    area = area or run_area(rows.sparkSession, "sparse-features")
    types = column_types(rows)
    cats, conts, target = roles.categorical, roles.continuous, roles.target_column
    rows = area.write(rows.withColumn("__row", F.monotonically_increasing_id()), "rows")
    slots, width = rows.sparkSession.createDataFrame([], "column_no int, value string, category_index int, position int"), 0
    if cats:
        slots, width = _slots(area.write(frequency_index(rows, list(cats)), "categories"), cats)

    values = [F.struct(F.lit(i).alias("column_no"), category_text(c, types[c]).alias("value")) for i, c in enumerate(cats)]
    cells = rows.select("__row", F.inline(F.array(*values))) if cats else slots.select(F.lit(0).alias("__row"), "column_no", "value")
    numbers = [F.struct(F.lit(width + i).alias("position"), as_double(c, types[c]).alias("entry")) for i, c in enumerate(conts)]
    numbers = F.filter(F.array(*numbers), lambda x: x["entry"] != 0) if conts else F.array().cast("array<struct<position:int,entry:double>>")
    labels = label_index(rows, target).select(qcol(target).alias("__target"), "label")

    encoded = rows.join(F.broadcast(labels), qcol(target) == F.col("__target")).join(_positions(cells, slots), "__row", "left")
    encoded = encoded.select(qcol(roles.id_column), "label", F.coalesce("positions", F.array().cast("array<int>")).alias("ones"), numbers.alias("numbers"))
    return encoded.select(
        qcol(roles.id_column),
        "label",
        F.lit(width + len(conts)).alias("size"),
        F.concat("ones", F.col("numbers")["position"]).alias("positions"),
        F.concat(F.array_repeat(F.lit(1.0), F.size("ones")), F.col("numbers")["entry"]).alias("entries"),
    )
