"""The whole workflow from files, and the jobs that fit models, with small settings."""

from __future__ import annotations

import itertools
import math

import pytest

from churnlab.config import ModelSettings, TableSpec, WorkflowConfig
from churnlab.functions.metrics import sign_test
from churnlab.operators import profiling
from churnlab.plans import modelling, workflow

SMALL = ModelSettings(max_iter=3, max_depth=2, n_trees=5, lr_standardize=True, elastic_net_param=0.0, reg_param=0.001)


@pytest.mark.parametrize(
    "columns, missing",
    [("id, minutes, churn", {"categorical"}), ("id, tier, churn", {"numeric", "class_mean"})],
)
def test_profile_of_one_kind_of_feature(spark, columns, missing):
    # made-up subscribers
    rows = spark.createDataFrame([("a", "pro", 1.0, "no"), ("b", "pro", 2.0, None)], "id string, tier string, minutes double, churn string")
    config = WorkflowConfig(table=TableSpec("narrow", "id", "churn"))
    reports = workflow.explore(spark, None, config, rows=rows.select(*columns.split(", "))).stacked()
    found = {r.report for r in reports.select("report").distinct().collect()}
    assert found == {"numeric", "class_mean", "categorical", "class_rate"} - missing


def test_profile_of_an_empty_table(spark):
    rows = spark.createDataFrame([], "id string, tier string, minutes double, churn string")
    config = WorkflowConfig(table=TableSpec("empty", "id", "churn"))
    reports = workflow.explore(spark, None, config, rows=rows).stacked().collect()
    counts = {"total_obs", "unique_obs", "missing_obs"}
    assert {r.report for r in reports} == {"numeric"}
    assert all(r.number == (0.0 if r.statistic in counts else None) for r in reports)


def test_wide_report_keeps_missing_class_apart(spark):
    # made-up classes, one of them the text NULL
    rows = spark.createDataFrame([("NULL", 1.0), (None, 2.0), ("no", 3.0)], "churn string, minutes double")
    wide = profiling.class_means_wide(rows, "churn", ["minutes"]).first().asDict()
    assert wide == {"column_name": "minutes", "NULL": 1.0, "no": 3.0, "(null)": 2.0}


def test_sign_test_adds_up_all_splits():
    for n in range(60):
        for a in range(n + 1):
            uneven = [math.comb(n, k) for k in range(n + 1) if abs(n - 2 * k) >= abs(n - 2 * a)]
            assert sign_test(a, n - a) == pytest.approx(sum(uneven) / 2**n)
    assert sign_test(500_000_000, 500_100_000) == pytest.approx(0.00157, abs=1e-4)
    assert sign_test(0, 10**6) == 0.0
