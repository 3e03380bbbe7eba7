"""Metric expressions over confusion counts ``n00, n01, n10, n11``.

``nAP`` is the number of rows with actual label A and predicted class P.
Ratios are in percent, rounded half up to two decimals; an undefined ratio
(zero denominator) is NULL rather than an error.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

CELLS = (("n00", 0.0, 0.0), ("n01", 0.0, 1.0), ("n10", 1.0, 0.0), ("n11", 1.0, 1.0))


def percent(numerator: Column, denominator: Column) -> Column:
    """``round(100 * numerator / denominator, 2)``, NULL when the denominator is 0."""
    return F.round(
        F.try_divide(F.lit(100.0) * numerator.cast("double"), denominator.cast("double")), 2
    )


def confusion_counts(label: Column, prediction: Column) -> list[Column]:
    """Aggregates counting the four cells; rows outside {0, 1} x {0, 1} count nowhere."""
    return [
        F.count_if((label == a) & (prediction == p)).alias(name) for name, a, p in CELLS
    ]


def valid_prediction(label: Column, prediction: Column) -> Column:
    """True for rows whose label and prediction are both 0.0 or 1.0."""
    return label.isin(0.0, 1.0) & prediction.isin(0.0, 1.0)


def accuracy() -> Column:
    return percent(F.col("n00") + F.col("n11"), F.col("n00") + F.col("n01") + F.col("n10") + F.col("n11"))


def class0_precision() -> Column:
    return percent(F.col("n00"), F.col("n00") + F.col("n10"))


def class0_recall() -> Column:
    return percent(F.col("n00"), F.col("n00") + F.col("n01"))


def class1_precision() -> Column:
    return percent(F.col("n11"), F.col("n11") + F.col("n01"))


def class1_recall() -> Column:
    return percent(F.col("n11"), F.col("n11") + F.col("n10"))


def hard_auc() -> Column:
    """ROC area of 0/1 predictions: the mean of the two class recalls (balanced accuracy)."""
    tnr = F.try_divide(F.col("n00").cast("double"), (F.col("n00") + F.col("n01")).cast("double"))
    tpr = F.try_divide(F.col("n11").cast("double"), (F.col("n10") + F.col("n11")).cast("double"))
    return F.round(F.lit(100.0) * (tnr + tpr) / F.lit(2.0), 2)


def scorecard_columns() -> list[Column]:
    """accuracy, auc, precision, recall as the workflow's scorecards report them."""
    return [
        accuracy().alias("accuracy"),
        hard_auc().alias("auc"),
        class0_precision().alias("precision"),
        class0_recall().alias("recall"),
    ]


def sign_test(a: int, b: int) -> float:
    """Chance of a split of ``a + b`` at least as uneven as this one, if each falls either way alike.

    The terms of the binomial tail are added from the largest down until they no longer
    count, which takes a number of steps near the square root of ``a + b``.
    """
    n, k = a + b, min(a, b)
    if a == b:
        return 1.0
    term = math.exp(math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) - n * math.log(2))
    tail = 0.0
    while k >= 0 and term > tail * 1e-12:
        tail += term
        term *= k / (n - k + 1)
        k -= 1
    return min(1.0, 2 * tail)
