"""Prediction-evaluation jobs against their reference SQL and hand-computed cases."""

from __future__ import annotations

import pytest
from helpers import assert_same, duck_rows

from churnlab.operators import evaluation as ev
from churnlab.plans import scores
from churnlab.plans import scores_sql as sql

CASES = [
    ("confusion_matrix", scores.confusion_matrix, sql.CONFUSION_MATRIX),
    ("prediction_accuracy", scores.prediction_accuracy, sql.PREDICTION_ACCURACY),
    ("class0_precision", scores.class0_precision, sql.CLASS0_PRECISION),
    ("class0_recall", scores.class0_recall, sql.CLASS0_RECALL),
    ("hard_prediction_auc", scores.hard_prediction_auc, sql.HARD_PREDICTION_AUC),
    ("churner_precision_recall", scores.churner_precision_recall, sql.CHURNER_PRECISION_RECALL),
    ("model_scorecard", scores.model_scorecard, sql.MODEL_SCORECARD),
    ("scored_model_comparison", scores.scored_model_comparison, sql.SCORED_MODEL_COMPARISON),
    ("probability_auc", scores.probability_auc, sql.PROBABILITY_AUC),
    ("probability_auc_interval", scores.probability_auc_interval, sql.PROBABILITY_AUC_INTERVAL),
    ("model_score_calibration", scores.model_score_calibration, sql.MODEL_SCORE_CALIBRATION),
    ("churner_lift_by_decile", scores.churner_lift_by_decile, sql.CHURNER_LIFT_BY_DECILE),
    ("model_drift_by_month", scores.model_drift_by_month, sql.MODEL_DRIFT_BY_MONTH),
    ("offer_outcomes_by_churn_risk", scores.offer_outcomes_by_churn_risk, sql.OFFER_OUTCOMES_BY_CHURN_RISK),
    ("retention_contact_list", scores.retention_contact_list, sql.RETENTION_CONTACT_LIST),
]


@pytest.mark.parametrize("name,job,reference", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, name, job, reference):
    tables_dir = request.getfixturevalue(folder)
    assert_same(job(spark, tables_dir), tables_dir, reference)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_auc_close_to_exact(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    exact = {(r[0], r[1]): r[2] for r in duck_rows(tables_dir, sql.PROBABILITY_AUC)}
    approx = {(r.config_id, r.model_name): r.score_auc for r in scores.approx_probability_auc(spark, tables_dir).collect()}
    assert approx.keys() == exact.keys()
    for key, value in exact.items():
        if value is None:
            assert approx[key] is None
        else:
            assert abs(approx[key] - value) <= 0.005


CONFUSION_CASES = [
    # n00, n01, n10, n11 -> accuracy, auc, precision, recall (class 0)
    ((7, 1, 3, 2), (69.23, 63.75, 70.0, 87.5)),
    ((8, 0, 2, 0), (80.0, 50.0, 80.0, 100.0)),
    ((0, 8, 0, 2), (20.0, 50.0, None, 0.0)),
    ((6, 1, 0, 0), (85.71, None, 100.0, 85.71)),
]


@pytest.mark.parametrize("cells,expected", CONFUSION_CASES)
def test_scorecard_hand_cases(spark, cells, expected):
    rows = []
    for (a, p), times in zip([(0.0, 0.0), (0.0, 1.0), (1.0, 0.0), (1.0, 1.0)], cells):
        rows += [(a, p)] * times
    df = spark.createDataFrame(rows + [(None, 1.0), (2.0, 0.0)], "label double, prediction double")
    counts = ev.confusion_table(df, [])
    card = ev.scorecards(counts, []).collect()[0]
    assert (card.accuracy, card.auc, card.precision, card.recall) == expected
    assert card.n_rows == sum(cells)
    long = {(r.label, r.prediction): r.n for r in ev.confusion_long(counts, []).collect()}
    assert list(long.values()) == list(cells)


def test_ranking_auc_brute_force(spark):
    import itertools
    import random

    rng = random.Random(7)
    # made-up scores for the test: few distinct values so ties are common
    rows = [(rng.choice([0.0, 1.0]), round(rng.random(), 1)) for _ in range(300)]
    pos = [s for y, s in rows if y == 1.0]
    neg = [s for y, s in rows if y == 0.0]
    wins = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a, b in itertools.product(pos, neg))
    df = spark.createDataFrame(rows, "label double, probability double")
    got = ev.ranking_auc(df, []).collect()[0].score_auc
    assert abs(got - wins / (len(pos) * len(neg))) < 1e-12


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_scores_upsert(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    assert_same(scores.scores_upsert(spark, tables_dir), tables_dir, sql.SCORES_UPSERT)


def test_upsert_prefix_then_rest_is_idempotent(spark, sf001):
    from pyspark.sql import functions as F

    from churnlab.sources.tables import read_named
    from churnlab.workarea import run_area

    table = run_area(spark, "upsert-test").table_path("scores")
    rows = read_named(spark, sf001, "model_scores")
    cut = rows.agg(F.percentile_approx("received_at", 0.5)).collect()[0][0]
    scores.merge_scores(spark, rows.filter(F.col("received_at") <= cut), table)
    scores.merge_scores(spark, rows.filter(F.col("received_at") > cut), table)
    final = scores.merge_scores(spark, rows, table)
    assert_same(final, sf001, sql.SCORES_UPSERT)


@pytest.mark.parametrize("share_of_churners", [0.02, 0.5, 0.98])
def test_approx_auc_of_crowded_scores(spark, share_of_churners):
    import random

    rng = random.Random(5)
    # made-up scores for the test: crowded in a narrow range, a third of them equal
    scored = [0.5005 if i % 3 == 0 else 0.5 + rng.random() * 1e-3 for i in range(6000)]
    rows = [("m", float(rng.random() < share_of_churners), s) for s in scored]
    df = spark.createDataFrame(rows, "model string, label double, probability double")
    exact = ev.ranking_auc(df, ["model"]).collect()[0].score_auc
    approx = ev.approx_ranking_auc(df, ["model"]).collect()[0].score_auc
    assert abs(approx - exact) <= 0.004


def test_upsert_job_reruns_into_the_same_table(spark, odd):
    from churnlab.workarea import run_area

    area = run_area(spark, "upsert-rerun-test")
    first = scores.scores_upsert(spark, odd, area).count()
    assert scores.scores_upsert(spark, odd, area).count() == first


def test_auc_interval_from_pairs(spark):
    """Made-up scores with ties, against the shares of every pair of rows."""
    import statistics

    rows = [(float(i % 3 == 0), (i * 7 % 11) / 10) for i in range(40)]
    one, zero = [s for label, s in rows if label], [s for label, s in rows if not label]
    wins = lambda a, b: (a > b) + 0.5 * (a == b)
    v1 = [sum(wins(a, b) for b in zero) / len(zero) for a in one]
    v0 = [sum(wins(a, b) for a in one) / len(one) for b in zero]
    error = (statistics.variance(v1) / len(one) + statistics.variance(v0) / len(zero)) ** 0.5
    df = spark.createDataFrame([("m", *r) for r in rows] + [("single", 1.0, 0.5), ("single", 0.0, 0.1)], "model string, label double, probability double")
    found = {r.model: r for r in ev.ranking_auc_interval(df, ["model"]).collect()}
    assert found["m"].score_auc == pytest.approx(statistics.mean(v1)) and found["m"].standard_error == pytest.approx(error)
    assert found["m"].auc_high == pytest.approx(min(1, statistics.mean(v1) + 1.96 * error))
    assert tuple(found["single"])[1:] == (1, 1, 1.0, None, None, None)
