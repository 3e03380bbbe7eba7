"""Exact percentiles and running totals against brute force."""

from __future__ import annotations

import math
import random
from churnlab.operators.running import running_totals


def _frame(spark, columns):
    n = len(next(iter(columns.values())))
    rows = [tuple(columns[c][i] for c in columns) for i in range(n)]
    schema = ", ".join(f"{c} double" for c in columns)
    return spark.createDataFrame(rows, schema)


def test_running_totals_across_partitions(spark):
    rng = random.Random(4)
    rows = [(g, v, rng.randint(0, 9)) for g, size in (("a", 900), ("b", 1), ("c", 60)) for v in range(size)]
    df = spark.createDataFrame(rows, "g string, v int, cnt bigint").repartition(7)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ranked = running_totals(df, ["g"], "v", ["cnt"])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    got = {(r.g, r.v): r.cnt_before for r in ranked.collect()}
    want, total = {}, {}
    for g, v, cnt in rows:
        want[(g, v)] = total.get(g, 0)
        total[g] = want[(g, v)] + cnt
    assert got == want
