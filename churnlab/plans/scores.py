"""Jobs that evaluate delivered predictions (the ``model_scores`` table).

A model is a ``(config_id, model_name)`` pair. Re-delivered rows share their
``score_id`` and count once; rows whose label or prediction is NULL or not
0.0/1.0 are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.operators import evaluation as ev
from churnlab.operators.asof import latest_before
from churnlab.operators.merge import append_new, latest_per_key
from churnlab.operators.running import running_totals
from churnlab.sources.tables import read_named
from churnlab.workarea import RunArea, run_area

SCORES = "model_scores"
OFFERS = "offer_responses"
SUBSCRIBERS = "subscriber_churn"
# Main line under which business accounts are reported.
PLACEHOLDER_LINE = "000-555-0100"
MODEL = ["config_id", "model_name"]


def valid_scores(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """Model, label, prediction and ``columns`` of each valid prediction, once."""
    scores = ev.valid_rows(read_named(spark, tables_dir, SCORES))
    return ev.unique_deliveries(scores, [*MODEL, "label", "prediction", *columns])


def _counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.confusion_table(valid_scores(spark, tables_dir), MODEL)


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four (label, prediction) counts per model, zero cells included."""
    return ev.confusion_long(_counts(spark, tables_dir), MODEL)


def prediction_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of correct predictions per model, in percent."""
    return ev.scorecards(_counts(spark, tables_dir), MODEL).select(*MODEL, "accuracy")


def class0_precision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision of class 0 (subscribers who stay) per model."""
    return ev.scorecards(_counts(spark, tables_dir), MODEL).select(*MODEL, "precision")


def class0_recall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recall of class 0 per model."""
    return ev.scorecards(_counts(spark, tables_dir), MODEL).select(*MODEL, "recall")


def hard_prediction_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC area of the 0/1 predictions per model (balanced accuracy)."""
    return ev.scorecards(_counts(spark, tables_dir), MODEL).select(*MODEL, "auc")


def churner_precision_recall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision and recall of class 1 (subscribers who churn) per model."""
    return ev.churner_metrics(_counts(spark, tables_dir), MODEL)


def model_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One scorecard per model: rows, accuracy, hard AUC, class-0 precision and recall."""
    return ev.scorecards(_counts(spark, tables_dir), MODEL)


def scored_model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scorecards in the workflow's fixed model order, with no ranking."""
    cards = ev.scorecards(_counts(spark, tables_dir), MODEL)
    return cards.select(
        *MODEL,
        ev.model_order(F.col("model_name")).alias("model_order"),
        "accuracy",
        "auc",
        "precision",
        "recall",
    ).orderBy("config_id", F.asc_nulls_last("model_order"), "model_name")


def _probability_auc(spark: SparkSession, tables_dir: str, area_under_curve) -> DataFrame:
    rows = run_area(spark, "probability-auc").write(valid_scores(spark, tables_dir, "probability"), "scores")
    return rows.select(*MODEL).distinct().join(area_under_curve(rows, MODEL), MODEL, "left")


def probability_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ranking ROC area of the predicted probabilities per model."""
    return _probability_auc(spark, tables_dir, ev.ranking_auc)


def probability_auc_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ranking ROC area per model with its 95% interval, to tell differences from chance."""
    found = _probability_auc(spark, tables_dir, ev.ranking_auc_interval)
    return found.fillna(0, ["n1", "n0"])


def approx_probability_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranking ROC area from probability buckets, for very many scored rows."""
    return _probability_auc(spark, tables_dir, ev.approx_ranking_auc)


def model_score_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted churn probability against the observed churn share, per model and
    tenth of the probability range: close together in a well calibrated model."""
    return ev.calibration(valid_scores(spark, tables_dir, "probability"), MODEL)


def churner_lift_by_decile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many churners a campaign reaches that starts with the highest predicted
    risk, per model and tenth of its subscribers."""
    return ev.lift_by_decile(valid_scores(spark, tables_dir, "probability"), MODEL)


def model_drift_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy, churn share and shift of the predicted probabilities of each model,
    month by month, to see when a model needs fitting again."""
    rows = valid_scores(spark, tables_dir, "probability", "scored_at")
    month = F.trunc("scored_at", "month").alias("month")
    written = run_area(spark, "model-drift").write(rows.select("*", month).drop("scored_at"), "scores")
    return ev.drift_by_month(written, MODEL)


def offer_outcomes_by_churn_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether likely churners take retention offers: outcomes per offer code and
    the latest churn prediction made for the line before the offer.

    The placeholder line stands for many accounts, so its offers have no known
    risk, and its predictions are not read.
    """
    offers = (
        read_named(spark, tables_dir, OFFERS)
        .select("account_id", "phone_number", "offer_code", "responded", F.col("offered_at").alias("at"))
        .dropDuplicates()
    )
    shared_line = F.col("phone_number") == PLACEHOLDER_LINE
    predictions = (
        read_named(spark, tables_dir, SCORES)
        .where(F.col("prediction").isin(0.0, 1.0) & ~shared_line)
        .select("phone_number", F.col("scored_at").alias("at"), "score_id", "prediction")
    )
    known = latest_before(offers.where(~shared_line), predictions, "phone_number", "at", "score_id", "prediction")
    everyone = known.unionByName(offers.where(shared_line).withColumn("prediction", F.lit(None).cast("double")))
    risk = F.when(F.col("prediction") == 1.0, "churn").when(F.col("prediction") == 0.0, "stay").otherwise("unknown")
    outcomes = everyone.groupBy(risk.alias("risk"), "offer_code").agg(
        F.count(F.lit(1)).alias("offers"),
        F.count("responded").alias("answered"),
        F.count_if(F.col("responded") == 1).alias("taken"),
    )
    return outcomes.withColumn("take_share", F.try_divide(F.col("taken").cast("double"), F.col("answered")))


def retention_contact_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the list of subscriber lines to call next, likeliest churners first.

    Each line has the rank of its latest prediction; equal probabilities share one. Lines that
    have churned and lines with an offer since that prediction are left out.
    """
    area = run_area(spark, "contact-list")
    predictions = read_named(spark, tables_dir, SCORES).where(F.col("probability").between(0.0, 1.0) & (F.col("phone_number") != PLACEHOLDER_LINE))
    latest = F.max(F.struct("scored_at", "score_id", "probability")).alias("latest")
    lines = predictions.groupBy("phone_number").agg(latest).select("phone_number", "latest.*")
    # One row for each line on both sides, so the placeholder and repeated rows weigh nothing in the joins.
    left = read_named(spark, tables_dir, SUBSCRIBERS).where("churn = 'True.'").select("phone_number").distinct()
    offered = read_named(spark, tables_dir, OFFERS).groupBy("phone_number").agg(F.max("offered_at").alias("offered_at"))
    waiting = lines.join(left, "phone_number", "left_anti").join(offered, "phone_number", "left")
    waiting = area.write(waiting.where("offered_at is null or offered_at < scored_at").drop("offered_at"), "lines")
    counts = waiting.groupBy("probability").agg(F.count(F.lit(1)).alias("n")).withColumn("safety", -F.col("probability"))
    ranks = running_totals(counts, [], "safety", ["n"]).select("probability", (F.col("n_before") + 1).alias("contact_rank"))
    listed = waiting.join(ranks, "probability").select("contact_rank", "phone_number", "score_id", "probability", "scored_at")
    return area.write(listed, "contacts")


def merge_scores(spark: SparkSession, delivered: DataFrame, table: str) -> DataFrame:
    """Add the predictions that ``table`` doesn't hold yet, and return the table.

    A ``score_id`` is always delivered with the same row, so known ids need no
    rewriting. They are looked up only in the months that the delivery covers.
    """
    month = F.date_format(F.coalesce("scored_at", F.lit(0).cast("timestamp")), "'m'yyyyMM")
    rows = latest_per_key(delivered, "score_id", "received_at").withColumn("scored_month", month)
    merged = append_new(spark, rows, table, ["scored_month", "score_id"], "scored_month", by_scope=True)
    return merged.select(delivered.columns)


def scores_upsert(spark: SparkSession, tables_dir: str, area: RunArea | None = None) -> DataFrame:
    """Merge the delivered predictions into the scores table of ``area``, keyed by ``score_id``.

    Running it again, or on a prefix first, gives the same table.
    """
    area = area or run_area(spark, "scores")
    scores = read_named(spark, tables_dir, SCORES)
    return merge_scores(spark, scores, area.table_path("scores"))
