"""Jobs of the encoding, splitting and training stages over named tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.config import DEFAULT_CONFIG, TABLE_SPECS, WorkflowConfig
from churnlab.operators import features, sampling
from churnlab.operators import models as ml
from churnlab.operators.schema import Roles, encoded_schema
from churnlab.operators.sparse_features import encode_sparse
from churnlab.plans import workflow
from churnlab.plans.common import clean_rows, spec_and_roles
from churnlab.sources.tables import read_named
from churnlab.workarea import run_area

SUBSCRIBERS = "subscriber_churn"
OFFERS = "offer_responses"


def _config(table: str = SUBSCRIBERS) -> WorkflowConfig:
    return WorkflowConfig(table=TABLE_SPECS[table])


def _encoded(spark: SparkSession, tables_dir: str, table: str = SUBSCRIBERS) -> workflow.Encoded:
    return workflow.encode(spark, tables_dir, _config(table))


def _modelling_rows(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, Roles]:
    """The subscriber rows that the encoder takes, as a plan, and their roles."""
    clean, roles = _clean_subscribers(spark, tables_dir)
    return features.modelling_rows(clean, roles), roles


def _clean_subscribers(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, Roles]:
    spec = TABLE_SPECS[SUBSCRIBERS]
    clean = clean_rows(spark, tables_dir, SUBSCRIBERS)
    return clean, spec_and_roles(clean, spec).without(spec.exclude_features)


# --- encoding ---------------------------------------------------------------------------


def churn_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Modelling table of the subscriber snapshots: id, numeric label, features."""
    return features.as_arrays(_encoded(spark, tables_dir).modelling)


def offer_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Modelling table of the offer responses: account id, numeric label, features."""
    return features.as_arrays(_encoded(spark, tables_dir, OFFERS).modelling)


def offer_all_string_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The offer modelling table with every text column as a feature, as sparse vectors."""
    spec = TABLE_SPECS[OFFERS]
    clean = clean_rows(spark, tables_dir, OFFERS)
    roles = spec_and_roles(clean, spec)
    return encode_sparse(features.modelling_rows(clean, roles), roles)


def invalid_modelling_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the cleaned subscriber rows that the encoder cannot take to a quarantine table,
    with the first offending column."""
    return run_area(spark, "invalid-rows").write(features.invalid_rows(*_clean_subscribers(spark, tables_dir)), "quarantine")


def category_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index and one-hot slot of each categorical value, by descending frequency."""
    rows, roles = _modelling_rows(spark, tables_dir)
    return features.frequency_index(rows, list(roles.categorical))


def label_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric label of each churn value; the majority class is 0.0."""
    rows, roles = _modelling_rows(spark, tables_dir)
    return features.label_index(rows, roles.target_column)


def one_hot_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indicator arrays of every categorical feature for each modelling row."""
    rows, roles = _modelling_rows(spark, tables_dir)
    written = run_area(spark, "one-hot").write(rows, "rows")
    return features.fit_encoder(written, roles).one_hot_blocks(written)


def feature_slot_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name, source column and value of every position of the feature vector."""
    return features.slot_table(spark, features.fit_encoder(*_modelling_rows(spark, tables_dir)))


def encoded_schema_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns and types of the modelling table; reads no row values."""
    rows, roles = _modelling_rows(spark, tables_dir)
    return encoded_schema(spark, features.modelling_schema(rows.schema, roles))


# --- splitting ---------------------------------------------------------------------------


def churn_train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reproducible 80/20 split of the subscriber modelling table by a seeded id hash."""
    return features.as_arrays(workflow.split(_encoded(spark, tables_dir)).samples)


def offer_train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reproducible 80/20 split of the offer modelling table by a seeded id hash."""
    return features.as_arrays(workflow.split(_encoded(spark, tables_dir, OFFERS)).samples)


def random_train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded random 80/20 split of the subscriber modelling table."""
    return features.as_arrays(workflow.split(_encoded(spark, tables_dir), method="random").samples)


def split_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sizes and label counts of the train and test samples."""
    return sampling.split_summary(workflow.split(_encoded(spark, tables_dir)).samples)


# --- training -----------------------------------------------------------------------------


def _scorecard(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    samples = workflow.split(_encoded(spark, tables_dir))
    return workflow.compare_models(samples, (name,)).fitted[0].scorecard


def logistic_regression_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logistic regression fitted on the train sample, scored on the test sample."""
    return _scorecard(spark, tables_dir, ml.LOGISTIC_REGRESSION)


def random_forest_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Random forest fitted on the train sample, scored on the test sample."""
    return _scorecard(spark, tables_dir, ml.RANDOM_FOREST)


def linear_svm_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linear SVM fitted on the train sample, scored on the test sample."""
    return _scorecard(spark, tables_dir, ml.LINEAR_SVM)


def gradient_boosting_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gradient-boosted trees fitted on the train sample, scored on the test sample."""
    return _scorecard(spark, tables_dir, ml.GRADIENT_BOOSTING)


def churn_test_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every test row scored by each of the four fitted models."""
    samples = workflow.split(_encoded(spark, tables_dir))
    return workflow.compare_models(samples).predictions()


def churn_model_weights(
    spark: SparkSession, tables_dir: str, config: WorkflowConfig = DEFAULT_CONFIG
) -> DataFrame:
    """How much each encoded feature weighs in each of the four churn models."""
    samples = workflow.prepare(spark, tables_dir, config)
    return workflow.model_weights(workflow.compare_models(samples))


def model_pair_comparison(
    spark: SparkSession, tables_dir: str, config: WorkflowConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Which of the four churn models are really better: each pair on the rows where one is wrong."""
    return workflow.compare_pairs(workflow.compare_models(workflow.prepare(spark, tables_dir, config)))


def churn_cross_validation(
    spark: SparkSession, tables_dir: str, config: WorkflowConfig = DEFAULT_CONFIG
) -> DataFrame:
    """The four-model comparison on five folds, to show how far it depends on one split."""
    return workflow.cross_validate(workflow.encode(spark, tables_dir, config))


def churn_out_of_time_comparison(
    spark: SparkSession, tables_dir: str, config: WorkflowConfig = DEFAULT_CONFIG
) -> DataFrame:
    """The four-model comparison on later snapshots than those fitted, as in real use."""
    return workflow.compare_over_time(workflow.encode(spark, tables_dir, config), "snapshot_ts")


def churn_penalty_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which run setting's logistic regression predicts churn best, by folds of the train sample."""
    settings = read_named(spark, tables_dir, workflow.RUN_CONFIGS).where(F.col("table_name") == SUBSCRIBERS)
    candidates = {row["config_id"]: WorkflowConfig.from_row(row).models for row in settings.collect()}
    return workflow.search_penalty(workflow.prepare(spark, tables_dir, DEFAULT_CONFIG), candidates)


def churn_model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole workflow on the subscriber table, with the first run setting."""
    cfg = workflow.default_config(spark, tables_dir)
    return workflow.run_workflow(spark, tables_dir, cfg).comparison.table


def offer_model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole workflow on the offer-response table, with the first run setting that
    names it (the defaults otherwise)."""
    cfg = workflow.config_for_table(spark, tables_dir, OFFERS)
    return workflow.run_workflow(spark, tables_dir, cfg).comparison.table


def churn_eda_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiling stage: the four reports of the cleaned subscriber table, stacked."""
    return workflow.explore(spark, tables_dir, _config(), run_area(spark, "explore")).stacked()


def config_model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four-model comparison once per row of the run-settings table."""
    table, _ = workflow.run_all_configs(spark, tables_dir)
    return table
