"""Evaluation of binary predictions: confusion counts, scorecards and ROC areas.

Every metric comes from one grouped aggregate of four conditional counts per
model, so a table of predictions for many models is evaluated in one pass and
one small shuffle. Only labels and predictions of 0.0 or 1.0 count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlab.functions.metrics import (
    CELLS,
    class1_precision,
    class1_recall,
    confusion_counts,
    percent,
    scorecard_columns,
    valid_prediction,
)
from churnlab.operators.drift import ordered_shift
from churnlab.operators.running import running_totals

# Fixed order in which the workflow reports its four models.
MODEL_ORDER = {
    "Logistic Regression": 1,
    "Random Forest": 2,
    "Support Vector Machine": 3,
    "Gradient Boosting Machine": 4,
}


def unique_deliveries(scores: DataFrame, columns: list[str], key: str = "score_id") -> DataFrame:
    """``columns`` of each prediction once.

    Re-deliveries are exact copies, so equal rows are dropped; with no other
    column carried along, this is a hash aggregate.
    """
    return scores.select(key, *columns).dropDuplicates().drop(key)


def valid_rows(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    return df.filter(valid_prediction(F.col(label), F.col(prediction)))


def confusion_table(
    df: DataFrame, group_cols: list[str], label: str = "label", prediction: str = "prediction"
) -> DataFrame:
    """``(group..., n00, n01, n10, n11)``: one row per group with valid rows."""
    rows = valid_rows(df, label, prediction)
    return rows.groupBy(*group_cols).agg(*confusion_counts(F.col(label), F.col(prediction)))


def confusion_long(counts: DataFrame, group_cols: list[str]) -> DataFrame:
    """``(group..., label, prediction, n)``: always the four cells per group."""
    cells = F.array(
        *[
            F.struct(
                F.lit(a).alias("label"), F.lit(p).alias("prediction"), F.col(name).cast("bigint").alias("n")
            )
            for name, a, p in CELLS
        ]
    )
    return counts.select(*group_cols, F.inline(cells))


def scorecards(counts: DataFrame, group_cols: list[str]) -> DataFrame:
    """``(group..., n_rows, accuracy, auc, precision, recall)`` from confusion counts.

    Precision and recall are those of class 0; the AUC is that of the hard
    predictions, i.e. balanced accuracy. All in percent, two decimals.
    """
    total: Column = F.col("n00") + F.col("n01") + F.col("n10") + F.col("n11")
    return counts.select(*group_cols, total.cast("bigint").alias("n_rows"), *scorecard_columns())


def churner_metrics(counts: DataFrame, group_cols: list[str]) -> DataFrame:
    """Precision and recall of class 1, in percent."""
    return counts.select(
        *group_cols, class1_precision().alias("precision_1"), class1_recall().alias("recall_1")
    )


def model_order(name: Column) -> Column:
    """1-4 for the workflow's model names, NULL for any other name."""
    expr = F.lit(None).cast("int")
    for model, order in MODEL_ORDER.items():
        expr = F.when(name == model, F.lit(order)).otherwise(expr)
    return expr


def _ranked_rows(df: DataFrame, label: str, score: str) -> DataFrame:
    return df.filter(F.col(score).isNotNull() & ~F.isnan(score) & F.col(label).isin(0.0, 1.0))


def _class_counts(label: str) -> list[Column]:
    return [F.count_if(F.col(label) == 1.0).alias("pos"), F.count_if(F.col(label) == 0.0).alias("neg")]


def _share_of_pairs_won(counts: DataFrame, group_cols: list[str]) -> DataFrame:
    """``(group..., score_auc)`` from ``pos``, ``neg`` and ``neg_before`` per score or bucket."""
    won = F.col("pos").cast("double") * (F.col("neg_before") + F.lit(0.5) * F.col("neg"))
    pairs = F.sum("pos").cast("double") * F.sum("neg").cast("double")
    return counts.groupBy(*group_cols).agg(F.try_divide(F.sum(won), pairs).alias("score_auc"))


def ranking_auc(
    df: DataFrame, group_cols: list[str], label: str = "label", score: str = "probability"
) -> DataFrame:
    """``(group..., score_auc)``: the share of (positive, negative) pairs whose
    positive row scores higher, ties counting one half.

    Each distinct score is counted once per group, and running totals tell how
    many negatives lie below it. Groups lacking a class get NULL; groups
    without a scored row are absent.
    """
    counts = _ranked_rows(df, label, score).groupBy(*group_cols, score).agg(*_class_counts(label))
    return _share_of_pairs_won(running_totals(counts, group_cols, score, ["neg"]), group_cols)


def ranking_auc_interval(
    df: DataFrame, group_cols: list[str], label: str = "label", score: str = "probability"
) -> DataFrame:
    """``(group..., n1, n0, score_auc, standard_error, auc_low, auc_high)``: the ranking area and its 95% interval.

    Every positive row wins against a share of the negative rows, and every negative row
    loses to a share of the positive ones. The spread of these two shares gives the standard
    error. Rows of equal score share theirs, so one row per distinct score is enough.
    """
    counts = _ranked_rows(df, label, score).groupBy(*group_cols, score).agg(*_class_counts(label))
    ranked = running_totals(counts, group_cols, score, ["pos", "neg"])
    totals = ranked.groupBy(*group_cols).agg(F.sum("pos").alias("n1"), F.sum("neg").alias("n0"))
    totals = totals.join(_share_of_pairs_won(ranked, group_cols), group_cols)
    half = F.lit(0.5)
    won = F.try_divide(F.col("neg_before") + half * F.col("neg"), F.col("n0"))
    lost = F.try_divide(F.col("n1") - F.col("pos_before") - half * F.col("pos"), F.col("n1"))
    squares = lambda n, share: F.sum(F.col(n) * F.pow(share - F.col("score_auc"), 2))
    # Both shares have the area as their mean.
    spread = ranked.join(F.broadcast(totals), group_cols).groupBy(*group_cols, "n1", "n0", "score_auc").agg(squares("pos", won).alias("s1"), squares("neg", lost).alias("s0"))
    variance = F.col("s1") / ((F.col("n1") - 1) * F.col("n1")) + F.col("s0") / ((F.col("n0") - 1) * F.col("n0"))
    error = F.when((F.col("n1") > 1) & (F.col("n0") > 1), F.sqrt(variance))
    spread = spread.withColumn("standard_error", error)
    reach = 1.96 * F.col("standard_error")
    bounded = lambda x: F.when(x.isNotNull(), F.least(F.lit(1.0), F.greatest(F.lit(0.0), x)))
    return spread.select(
        *group_cols, "n1", "n0", "score_auc", "standard_error", bounded(F.col("score_auc") - reach).alias("auc_low"), bounded(F.col("score_auc") + reach).alias("auc_high")
    )


# 12 * 12 edges put at most 1/144 of a group's negatives, plus the error of the
# percentiles, between two edges.
EDGE_BLOCK = 12
EDGE_ACCURACY = 10_000


def approx_ranking_auc(
    df: DataFrame, group_cols: list[str], label: str = "label", score: str = "probability"
) -> DataFrame:
    """``ranking_auc`` with an error of at most 0.004, from 289 buckets per group.

    The bucket edges are percentiles of the group's negatives. Rows equal to an
    edge have a bucket of their own, so a score that many rows share stays
    exact; rows between two edges count as ties, which errs by at most half the
    share of negatives there. Only bucket counts are shuffled.
    """
    rows = _ranked_rows(df, label, score)
    n = EDGE_BLOCK * EDGE_BLOCK
    negatives = F.when(F.col(label) == 0.0, F.col(score))
    edges = rows.groupBy(*group_cols).agg(
        F.percentile_approx(negatives, [(i + 0.5) / n for i in range(n)], EDGE_ACCURACY).alias("edges")
    )
    edges = edges.withColumn("blocks", F.expr(f"filter(edges, (e, i) -> i % {EDGE_BLOCK} = 0)"))
    # Edges below the score: whole blocks first, then those inside the last block begun.
    begun = F.size(F.filter("blocks", lambda e: e < F.col(score)))
    start = F.greatest(begun - 1, F.lit(0)) * EDGE_BLOCK
    below = start + F.size(F.filter(F.slice("edges", start + 1, EDGE_BLOCK), lambda e: e < F.col(score)))
    placed = rows.join(edges, group_cols).withColumn("below", below)
    on_edge = F.coalesce(F.get("edges", F.col("below")) == F.col(score), F.lit(False)).cast("int")
    counts = placed.groupBy(*group_cols, (2 * F.col("below") + on_edge).alias("bucket")).agg(*_class_counts(label))
    lower = Window.partitionBy(*group_cols).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("neg_before", F.coalesce(F.sum("neg").over(lower), F.lit(0)))
    return _share_of_pairs_won(counts, group_cols)


def calibration(df: DataFrame, group_cols: list[str], label: str = "label", score: str = "probability") -> DataFrame:
    """``(group..., bucket, n, mean_probability, churn_share)`` for ten equal-width buckets.

    Bucket b holds ``b/10 <= score < (b+1)/10``, the last one also 1.0; scores
    that are NULL, NaN or outside [0, 1] are left out.
    """
    rows = _ranked_rows(df, label, score).where(F.col(score).between(0.0, 1.0))
    bucket = sum((F.col(score) >= F.lit(b / 10)).cast("int") for b in range(1, 10))
    return rows.groupBy(*group_cols, bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(score).alias("mean_probability"), F.avg(label).alias("churn_share")
    )


def lift_by_decile(df: DataFrame, group_cols: list[str], label: str = "label", score: str = "probability") -> DataFrame:
    """``(group..., decile, n, churners, captured, lift)``, decile 1 scoring highest.

    A row's decile follows from the share of rows that score strictly higher,
    so equal scores share one. ``captured`` is the share of churners in this
    and all higher-scoring deciles; ``lift`` compares the decile's churn share
    with the group's. Both are NULL without a churner.
    """
    counts = (
        _ranked_rows(df, label, score)
        .groupBy(*group_cols, score)
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(label) == 1.0).alias("churners"))
    )
    ranked = running_totals(counts, group_cols, score, ["n"])
    sizes = ranked.groupBy(*group_cols).agg(F.sum("n").alias("__rows"), F.sum("churners").alias("__churners"))
    decile = F.expr("1 + cast(10 * (__rows - n_before - n) div __rows as int)")
    deciles = (
        ranked.join(sizes, group_cols)
        .groupBy(*group_cols, "__rows", "__churners", decile.alias("decile"))
        .agg(F.sum("n").alias("n"), F.sum("churners").alias("churners"))
    )
    riskier = Window.partitionBy(*group_cols).orderBy("decile").rowsBetween(Window.unboundedPreceding, 0)
    churn_share = F.col("churners") / F.col("n")
    return deciles.select(
        *group_cols,
        "decile",
        "n",
        "churners",
        F.try_divide(F.sum("churners").over(riskier), F.col("__churners")).alias("captured"),
        F.try_divide(churn_share * F.col("__rows"), F.col("__churners")).alias("lift"),
    )


def drift_by_month(df: DataFrame, group_cols: list[str], score: str = "probability") -> DataFrame:
    """Accuracy, class shares and ``probability_shift`` per group and ``month``.

    The shift is the largest difference between the month's cumulative
    distribution of scores and that of the group's first month (the
    Kolmogorov-Smirnov distance), NULL when either month has no score.
    """
    by_month = [*group_cols, "month"]
    correct = F.count_if(F.col("label") == F.col("prediction"))
    months = df.groupBy(*by_month).agg(
        F.count(F.lit(1)).alias("n"),
        percent(correct, F.count(F.lit(1))).alias("accuracy"),
        F.avg("label").alias("churn_share"),
        F.avg("prediction").alias("predicted_share"),
    )
    first = df.groupBy(*group_cols).agg(F.min("month").alias("first"))
    counts = _ranked_rows(df, "label", score).groupBy(*by_month, score).agg(F.count(F.lit(1)).alias("n"))
    shifts = ordered_shift(counts.join(first, group_cols), group_cols, score)
    return months.join(shifts.withColumnRenamed("shift", "probability_shift"), by_month, "left")
