"""Operators on small tables built by the tests, and the shape of their plans."""

from __future__ import annotations

import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from churnlab.operators import cleaning, profiling
from churnlab.operators.schema import assign_roles, column_roles
from churnlab.plans import profiles
from churnlab.sources.csv_files import load_csv_inferred

# made-up subscribers for the test: a repeated row, NULLs, and a wholly empty row
TINY = [
    ("a", "basic", 10.0, "no"), ("a", "basic", 10.0, "no"), ("b", "basic", 20.0, "no"),
    ("c", "plus", 30.0, "no"), ("d", "pro", 40.0, "yes"), ("e", None, None, "yes"),
    (None, "plus", 20.0, "no"), (None, None, None, None),
]


def tiny(spark):
    return spark.createDataFrame(TINY, "id string, tier string, minutes double, churn string")


def test_tiny_profile_by_hand(spark):
    raw = tiny(spark)
    audit = cleaning.duplicate_audit(raw).collect()[0]
    assert tuple(audit) == (8, 7, 6, 6)
    clean = cleaning.clean(raw)
    prof = profiling.numeric_profile(clean, ["minutes"]).collect()[0]
    assert (prof.total_obs, prof.unique_obs, prof.missing_obs) == (5, 5, 1)
    assert (prof.min, prof.average, prof.max) == (10.0, 24.0, 40.0)
    assert [prof.pct_1, prof.pct_5, prof.pct_10, prof.pct_25, prof.median, prof.pct_75, prof.pct_85,
            prof.pct_95, prof.pct_99] == [10.0, 10.0, 10.0, 20.0, 20.0, 30.0, 40.0, 40.0, 40.0]
    means = {r.churn: r.average for r in profiling.class_means(clean, "churn", ["minutes"]).collect()}
    assert means == {"no": 20.0, "yes": 40.0}
    cat = {(r.value, r.churn): r.n for r in profiling.categorical_profile(clean, ["tier"], "churn").collect()}
    assert cat == {("basic", "no"): 2, ("basic", "yes"): 0, ("plus", "no"): 2, ("plus", "yes"): 0,
                   ("pro", "no"): 0, ("pro", "yes"): 1, (None, "no"): 0, (None, "yes"): 1}
    rates = {r.churn: (r["count"], r.count_pct, r.class_order) for r in profiling.class_rates(clean, "churn", "id").collect()}
    assert rates == {"yes": (2, 0.4, 1), "no": (4, 0.8, 2)}


def test_wide_reports(spark):
    clean = cleaning.clean(tiny(spark))
    wide = profiling.class_means_wide(clean, "churn", ["minutes"]).collect()[0]
    assert wide.asDict() == {"column_name": "minutes", "no": 20.0, "yes": 40.0}
    cat = {(r.value): (r.no, r.yes) for r in profiling.categorical_profile_wide(clean, ["tier"], "churn").collect()}
    assert cat == {"basic": (2, 0), "plus": (2, 0), "pro": (0, 1), None: (0, 1)}


def test_null_and_text_null_stay_apart(spark):
    # made-up rows: a NULL beside the text 'null', and a NULL class
    df = spark.createDataFrame([("null", "x"), (None, "x"), (None, None)], "v string, y string")
    got = {(r.v, r.y): r.n for r in profiling.crosstab(df, "v", "y").collect()}
    assert got == {("null", "x"): 1, ("null", None): 0, (None, "x"): 1, (None, None): 1}


def test_distinct_counts_keep_large_integers_apart(spark):
    big = 2**62
    df = spark.createDataFrame([(big,), (big + 1,), (None,), (big,)], "k bigint")
    got = profiling.distinct_counts(df, ["k"]).collect()[0]
    assert got.unique_obs == 3


def test_csv_inference_types(spark):
    folder = tempfile.mkdtemp(prefix="csv-", dir="/tmp")
    # made-up file for the test covering each inferred type
    Path(folder, "t.csv").write_text(
        "a,b,c,d,e,f,g,h,i\n"
        "1,3000000000,1.5,True,2020-01-01,2020-01-01 10:00:00,True.,382-4657,\n"
        "2,1,NaN,False,2020-01-02,2020-01-01 11:00:00,False.,371-7191,\n"
    )
    df = load_csv_inferred(spark, folder)
    types = [f.dataType.simpleString() for f in df.schema.fields]
    assert types == ["int", "bigint", "double", "boolean", "date", "timestamp", "string", "string", "string"]
    roles = {r.column_name: r.role for r in column_roles(df, "h", "g").collect()}
    assert roles["d"] == "categorical" and roles["e"] == "unsupported" and roles["c"] == "continuous"


def test_roles_of_dotted_names(spark):
    df = spark.createDataFrame([(1, "x", 2.0)], "`a.b` int, `c d` string, y double")
    roles = assign_roles(df.schema, "c d", "y")
    assert roles.continuous == ("a.b",)
    out = profiling.numeric_stats(df, ["a.b"]).collect()[0]
    assert out.total_obs == 1


_GROUPS = iter(range(10**6))


def _jobs_for(spark, action) -> int:
    tracker = spark.sparkContext.statusTracker()
    group = f"shape-{next(_GROUPS)}"
    spark.sparkContext.setJobGroup(group, "plan shape")
    try:
        action()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return len(tracker.getJobIdsForGroup(group))


def test_job_count_does_not_grow_with_columns(spark, sf001):
    from churnlab.plans.common import cleaned_table

    df = cleaned_table(spark, sf001, "subscriber_churn")
    narrow = ["account_length", "day_mins", "monthly_fee"]
    wide = narrow + ["area_code", "vmail_messages", "day_calls", "day_charge", "eve_mins", "eve_calls",
                     "eve_charge", "night_mins", "night_calls"]
    few = _jobs_for(spark, lambda: profiling.numeric_profile(df, narrow).collect())
    many = _jobs_for(spark, lambda: profiling.numeric_profile(df, wide).collect())
    assert many == few


def test_no_python_udf_in_plans(spark, sf001):
    jobs = [profiles.numeric_profile, profiles.categorical_profile, profiles.class_means, profiles.class_rates]
    for job in jobs:
        plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in plan and "EvalPython" not in plan, job.__name__


def test_filters_and_columns_reach_the_scan(spark, sf001):
    df = profiles.load_subscriber_table(spark, sf001).filter(F.col("churn") == "True.").select("phone_number")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(churn), EqualTo(churn,True.)]" in plan
    assert "ReadSchema: struct<phone_number:string,churn:string>" in plan


def test_target_with_many_classes(spark):
    df = spark.range(3000).selectExpr("id % 2 as v", "id % 1500 as y", "cast(id % 2 as string) as c")
    assert profiling.crosstab(df, "v", "y").agg({"n": "sum"}).first()[0] == 3000
    assert profiling.crosstab(df, "v", "y").count() == 3000
    assert profiling.categorical_profile(df, ["c"], "y").count() == 3000


def test_reports_of_empty_and_one_sided_tables(spark):
    df = spark.createDataFrame([], "v string, x double, y int")
    assert profiling.crosstab(df, "v", "y").count() == 0
    assert profiling.categorical_profile(df, ["v"], "y").count() == 0
    assert profiling.categorical_profile(df, [], "y").columns == ["column_name", "value", "y", "n"]
    assert [tuple(r) for r in profiling.distinct_counts(df, ["x"]).collect()] == [("x", 0)]


def test_empty_text_is_a_distinct_value(spark):
    df = spark.createDataFrame([("a",), ("b",), ("",), (None,)], "v string")
    assert profiling.approx_distinct_counts(df).first()["approx_distinct"] == 3
