"""Loading, cleaning and profiling jobs against their reference SQL."""

from __future__ import annotations

import pytest
from helpers import assert_same

from churnlab.operators import value_sketches
from churnlab.plans import profiles
from churnlab.plans import profiles_sql as sql

CASES = [
    ("load_subscriber_table", profiles.load_subscriber_table, sql.LOAD_SUBSCRIBER_TABLE),
    ("duplicate_audit", profiles.duplicate_audit, sql.DUPLICATE_AUDIT),
    ("drop_duplicates", profiles.drop_duplicates, sql.DROP_DUPLICATES),
    ("drop_empty_rows", profiles.drop_empty_rows, sql.DROP_EMPTY_ROWS),
    ("clean_table", profiles.clean_table, sql.CLEAN_TABLE),
    ("non_null_count", profiles.non_null_count, sql.NON_NULL_COUNT),
    ("distinct_count", profiles.distinct_count, sql.DISTINCT_COUNT),
    ("missing_count", profiles.missing_count, sql.MISSING_COUNT),
    ("min_max", profiles.min_max, sql.MIN_MAX),
    ("column_means", profiles.column_means, sql.COLUMN_MEANS),
    ("exact_quantiles", profiles.exact_quantiles, sql.EXACT_QUANTILES),
    ("numeric_profile", profiles.numeric_profile, sql.NUMERIC_PROFILE),
    ("target_classes", profiles.target_classes, sql.TARGET_CLASSES),
    ("class_means", profiles.class_means, sql.CLASS_MEANS),
    ("target_crosstab", profiles.target_crosstab, sql.TARGET_CROSSTAB),
    ("categorical_profile", profiles.categorical_profile, sql.CATEGORICAL_PROFILE),
    ("class_counts", profiles.class_counts, sql.CLASS_COUNTS),
    ("feature_drift_by_month", profiles.feature_drift_by_month, sql.FEATURE_DRIFT_BY_MONTH),
    ("frequent_values", profiles.frequent_values, sql.FREQUENT_VALUES),
    ("class_rates", profiles.class_rates, sql.CLASS_RATES),
    ("offer_numeric_profile", profiles.offer_numeric_profile, sql.OFFER_NUMERIC_PROFILE),
    ("offer_categorical_profile", profiles.offer_categorical_profile, sql.OFFER_CATEGORICAL_PROFILE),
    ("offer_class_rates", profiles.offer_class_rates, sql.OFFER_CLASS_RATES),
    ("offer_class_means", profiles.offer_class_means, sql.OFFER_CLASS_MEANS),
    ("schema_report", profiles.schema_report, sql.SCHEMA_REPORT),
    ("column_roles", profiles.column_roles, sql.COLUMN_ROLES),
    ("offer_column_roles", profiles.offer_column_roles, sql.OFFER_COLUMN_ROLES),
]


@pytest.mark.parametrize("name,job,reference", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, name, job, reference):
    tables_dir = request.getfixturevalue(folder)
    assert_same(job(spark, tables_dir), tables_dir, reference)


def test_schema_report_lists_declared_types(spark, sf001):
    rows = profiles.schema_report(spark, sf001).orderBy("position").collect()
    assert [r.column_name for r in rows] == sql.SUBSCRIBER_COLUMNS
    types = {r.column_name: r.data_type for r in rows}
    assert types["monthly_fee"] == "decimal(8,2)"
    assert types["snapshot_ts"] == "timestamp"
    assert types["account_length"] == "int"


def test_column_roles(spark, sf001):
    roles = {r.column_name: r.role for r in profiles.column_roles(spark, sf001).collect()}
    assert roles["phone_number"] == "id" and roles["churn"] == "target"
    assert [c for c, r in roles.items() if r == "continuous"] == sql.SUBSCRIBER_CONTINUOUS
    assert sorted(c for c, r in roles.items() if r == "categorical") == sorted(sql.SUBSCRIBER_CATEGORICAL)
    assert sorted(c for c, r in roles.items() if r == "unsupported") == ["activation_date", "loaded_at", "snapshot_ts"]
    offer = {r.column_name: r.role for r in profiles.offer_column_roles(spark, sf001).collect()}
    assert offer["account_id"] == "id" and offer["responded"] == "target"
    assert offer["offered_at"] == "unsupported" and offer["is_business"] == "categorical"


def test_approx_numeric_profile_within_rank_error(spark, sf001):
    from helpers import duck_rows

    exact = {r.column_name: r for r in profiles.numeric_profile(spark, sf001).collect()}
    approx = profiles.approx_numeric_profile(spark, sf001).collect()
    assert len(approx) == len(exact)
    sorted_values = {
        c: [r[0] for r in duck_rows(sf001, f"with {sql.CLEAN_SUBSCRIBERS} select cast({c} as double) v from clean "
                                          f"where {c} is not null and not isnan(cast({c} as double)) order by v")]
        for c in sql.SUBSCRIBER_CONTINUOUS
    }
    names = ["pct_1", "pct_5", "pct_10", "pct_25", "median", "pct_75", "pct_85", "pct_95", "pct_99"]
    for row in approx:
        values = sorted_values[row.column_name]
        n = len(values)
        for p, name in zip((1, 5, 10, 25, 50, 75, 85, 95, 99), names):
            got = row[name]
            k = max(1, (p * n + 99) // 100)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, f"{row.column_name} {name} {got} is not a value"
            assert min(abs(r - k) for r in ranks) <= 0.01 * n
        assert row.unique_obs == exact[row.column_name].unique_obs


def test_approx_distinct_within_error(spark, sf001):
    from helpers import duck_rows

    approx = {r.column_name: r.approx_distinct for r in profiles.approx_distinct_count(spark, sf001).collect()}
    assert list(approx) == sql.SUBSCRIBER_COLUMNS
    for c in sql.SUBSCRIBER_COLUMNS:
        (exact,) = duck_rows(sf001, f"with {sql.CLEAN_SUBSCRIBERS} select count(distinct {c}) from clean")[0]
        if exact < 100:
            assert approx[c] == exact, c
        else:
            assert abs(approx[c] - exact) <= 0.1 * exact, c


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_eda_reports_match_reference_sql(spark, request, folder):
    from churnlab.plans import modelling

    tables_dir = request.getfixturevalue(folder)
    assert_same(modelling.churn_eda_reports(spark, tables_dir), tables_dir, sql.CHURN_EDA_REPORTS)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_detected_roles(spark, request, folder):
    from helpers import duck_rows

    tables_dir = request.getfixturevalue(folder)
    exact = {(t, c): (k, share) for t, c, k, share in duck_rows(tables_dir, sql.DISTINCT_SHARES)}
    found = profiles.detected_column_roles(spark, tables_dir).collect()
    assert len(found) == 39 and {(r.table_name, r.column_name) for r in found if r.role in ("constant", "text", "categorical")} == exact.keys()
    for r in found:
        k, share = exact.get((r.table_name, r.column_name), (None, None))
        assert r.distinct_share == (share and pytest.approx(share, rel=0.05))
        if k is not None and not 0.47 < share < 0.53:
            assert r.role == ("constant" if k <= 1 else "text" if share > 0.5 else "categorical")


def test_frequent_values_of_long_and_odd_text(spark):
    """Made-up texts: long ones that differ at the end, NULL, empty text, and many rare values."""
    long = "x" * 5000
    texts = [long + "a"] * 30 + [long + "b"] * 3 + [""] * 40 + [None] * 500 + [f"rare{i}" for i in range(1500)]
    df = spark.createDataFrame([(t, None) for t in texts], "t string, none string").repartition(4)
    assert {tuple(r) for r in value_sketches.frequent_values(df, ["t", "none"]).collect()} == {("t", long + "a", 1573, 30), ("t", "", 1573, 40)}
