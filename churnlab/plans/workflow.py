"""The comparison workflow: load, clean, profile, encode, split, fit four
classifiers and compare their test metrics.

Each stage writes its result under the run folder (cleaned table, reports,
modelling table, samples, predictions, comparison), so later stages scan
written tables and a lost executor never forces a replay from the source.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import reduce
from itertools import combinations
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.config import DEFAULT_CONFIG, TABLE_SPECS, ModelSettings, TableSpec, WorkflowConfig
from churnlab.functions import qcol
from churnlab.functions.metrics import sign_test
from churnlab.operators import cleaning, features, profiling, sampling
from churnlab.operators import models as ml
from churnlab.operators.evaluation import ranking_auc
from churnlab.operators.quantiles import PERCENTILE_COLUMNS
from churnlab.operators.schema import Roles, assign_roles, schema_report
from churnlab.operators.value_sketches import text_columns
from churnlab.sources.csv_files import import_csv
from churnlab.sources.tables import load_table, read_named, table_path
from churnlab.workarea import RunArea, path_exists, run_area

RUN_CONFIGS = "run_configs"
# Fits run at a time: the many short jobs of four fits fill each other's gaps.
# Each fit caches its own copy of the train sample, which spills to disk when
# the executors lack memory; pass 1 to run the fits one after another.
MODEL_PARALLELISM = 4
CONFIG_PARALLELISM = 2
# Cross-validation has many fits waiting, so more of them fill the executors.
FOLD_PARALLELISM = 8
# Expected cost order of the fits, longest first.
FIT_ORDER = (ml.GRADIENT_BOOSTING, ml.RANDOM_FOREST, ml.LINEAR_SVM, ml.LOGISTIC_REGRESSION)


@dataclass
class Encoded:
    """The cleaned table and its encoding into the modelling table."""

    config: WorkflowConfig
    area: RunArea
    clean: DataFrame
    table_roles: Roles
    roles: Roles
    encoder: features.Encoder
    modelling: DataFrame
    quarantine: DataFrame

    def left_out(self) -> int:
        """Cleaned rows left out of the modelling table for a NULL or NaN."""
        return self.quarantine.count()


@dataclass
class Samples:
    encoded: Encoded
    samples: DataFrame

    @property
    def train(self) -> DataFrame:
        return self.samples.filter(F.col("split") == sampling.TRAIN).drop("split")

    @property
    def test(self) -> DataFrame:
        return self.samples.filter(F.col("split") == sampling.TEST).drop("split")


def default_config(spark: SparkSession, tables_dir: str) -> WorkflowConfig:
    """Config 1 of the run-settings table when the folder has one, else the defaults."""
    if not path_exists(spark, table_path(tables_dir, RUN_CONFIGS)):
        return DEFAULT_CONFIG
    rows = spark.read.parquet(table_path(tables_dir, RUN_CONFIGS)).filter(F.col("config_id") == 1).collect()
    return WorkflowConfig.from_row(rows[0]) if rows else DEFAULT_CONFIG


def config_for_table(spark: SparkSession, tables_dir: str, table: str) -> WorkflowConfig:
    """The first run setting naming ``table``, or the defaults on that table."""
    rows = []
    if path_exists(spark, table_path(tables_dir, RUN_CONFIGS)):
        named = spark.read.parquet(table_path(tables_dir, RUN_CONFIGS)).filter(F.col("table_name") == table)
        rows = named.orderBy("config_id").limit(1).collect()
    if rows:
        return WorkflowConfig.from_row(rows[0])
    return WorkflowConfig(config_name=f"{table}_default", table=TABLE_SPECS[table])


def source_rows(spark: SparkSession, tables_dir: str | None, config: WorkflowConfig, area: RunArea) -> DataFrame:
    """The rows of the config's source, or of its table in ``tables_dir``.

    CSV records that don't fit the header are written to ``malformed_records``.
    """
    source = config.source
    if source is None:
        return read_named(spark, tables_dir, config.table.table_name)
    if source.format != "csv":
        return load_table(spark, source.path, source.format, **dict(source.options))
    imported = import_csv(spark, source.path, area, **dict(source.options))
    area.write(imported.malformed, "malformed_records")
    return imported.rows


def clean_stage(spark: SparkSession, tables_dir: str | None, config: WorkflowConfig, area: RunArea) -> DataFrame:
    return area.write(cleaning.clean(source_rows(spark, tables_dir, config, area)), "clean")


def encode(
    spark: SparkSession,
    tables_dir: str,
    config: WorkflowConfig,
    area: RunArea | None = None,
    clean: DataFrame | None = None,
) -> Encoded:
    """Clean (unless given), fit the encoder on the modelling rows and write the
    modelling table ``(id, label, features)`` and the quarantine of left-out rows.

    The fitted pipeline is saved beside them (``encoder``), so rows that arrive
    later can be encoded exactly as the training rows were; the name of every
    feature slot (``feature_slots``) and the count of rows left out for a NULL
    or NaN (``left_out``) are recorded too.
    """
    area = area or run_area(spark, f"encode-{config.table.table_name}")
    if clean is None:
        clean = clean_stage(spark, tables_dir, config, area)
    spec = config.table
    table_roles = assign_roles(clean.schema, spec.id_column, spec.target_column)
    roles = table_roles.without(text_columns(clean, table_roles) if spec.exclude_features is None else spec.exclude_features)
    rows = features.modelling_rows(clean, roles)
    encoder = features.fit_encoder(rows, roles)
    encoder.pipeline.write().overwrite().save(area.table_path("encoder"))
    modelling = area.write(encoder.transform(rows), "modelling")
    quarantine = area.write(features.invalid_rows(clean, roles), "quarantine")
    area.write(features.slot_table(spark, encoder), "feature_slots")
    area.write(quarantine.agg(F.count(F.lit(1)).alias("rows_left_out")), "left_out")
    return Encoded(config, area, clean, table_roles, roles, encoder, modelling, quarantine)


def split(encoded: Encoded, method: str = "hash") -> Samples:
    """Write the train and test samples, partitioned by split."""
    cfg = encoded.config
    if method == "hash":
        tagged = sampling.hash_split(encoded.modelling, cfg.table.id_column, cfg.train_fraction, cfg.seed)
    elif method == "random":
        tagged = sampling.random_split(encoded.modelling, cfg.train_fraction, cfg.seed)
    else:
        raise ValueError(f"unknown split method {method!r}")
    name = "samples" if method == "hash" else "samples_random"
    return Samples(encoded, encoded.area.write(tagged, name, partition_by=["split"]))


def prepare(spark: SparkSession, tables_dir: str, config: WorkflowConfig, area: RunArea | None = None) -> Samples:
    return split(encode(spark, tables_dir, config, area))


# --- profiling stage ---------------------------------------------------------------

NUMERIC_STATISTICS = [
    "total_obs",
    "unique_obs",
    "missing_obs",
    "min",
    *[PERCENTILE_COLUMNS[p] for p in (1, 5, 10, 25, 50)],
    "average",
    *[PERCENTILE_COLUMNS[p] for p in (75, 85, 95, 99)],
    "max",
]


@dataclass
class Exploration:
    clean: DataFrame
    roles: Roles
    schema: DataFrame
    audit: DataFrame
    numeric: DataFrame
    class_means: DataFrame
    categorical: DataFrame
    class_rates: DataFrame

    def stacked(self) -> DataFrame:
        """The four reports in one long table ``(report, column_name, value,
        <target>, statistic, number)``; the class is shown as text."""
        t = self.roles.target_column
        null_text = F.lit(None).cast("string")
        numeric = self.numeric.select(
            F.inline(
                F.array(
                    *[
                        F.struct(
                            F.lit("numeric").alias("report"),
                            F.col("column_name"),
                            null_text.alias("value"),
                            null_text.alias(t),
                            F.lit(s).alias("statistic"),
                            F.col(s).cast("double").alias("number"),
                        )
                        for s in NUMERIC_STATISTICS
                    ]
                )
            )
        )
        means = self.class_means.select(
            F.lit("class_mean").alias("report"),
            "column_name",
            null_text.alias("value"),
            F.col(t).cast("string").alias(t),
            F.lit("average").alias("statistic"),
            F.col("average").alias("number"),
        )
        categorical = self.categorical.select(
            F.lit("categorical").alias("report"),
            "column_name",
            "value",
            F.col(t).cast("string").alias(t),
            F.lit("count").alias("statistic"),
            F.col("n").cast("double").alias("number"),
        )
        rates = self.class_rates.select(
            F.inline(
                F.array(
                    *[
                        F.struct(
                            F.lit("class_rate").alias("report"),
                            null_text.alias("column_name"),
                            null_text.alias("value"),
                            F.col(t).cast("string").alias(t),
                            F.lit(s).alias("statistic"),
                            F.col(s).cast("double").alias("number"),
                        )
                        for s in ("count", "count_pct")
                    ]
                )
            )
        )
        return numeric.unionByName(means).unionByName(categorical).unionByName(rates)


def explore(
    spark: SparkSession,
    tables_dir: str | None,
    config: WorkflowConfig,
    area: RunArea | None = None,
    parallelism: int = 4,
    rows: DataFrame | None = None,
) -> Exploration:
    """Profiling stage: schema report and duplicate audit of the raw table, the
    cleaned table, and reports 1-4, each written to the run folder.

    Profiles ``rows`` when given, else the config's source or table. The
    distinct rows are written once, with their number of copies; the audit and
    the cleaned table both come from them.

    The reports only read the written cleaned table and are independent, so
    ``parallelism`` of them are computed at a time.
    """
    area = area or run_area(spark, f"explore-{config.table.table_name}")
    spec = config.table
    raw = source_rows(spark, tables_dir, config, area) if rows is None else rows
    schema = area.write(schema_report(raw), "schema_report")
    groups = area.write(cleaning.row_groups(raw), "distinct_rows")
    clean = cleaning.clean_groups(groups)
    roles = assign_roles(clean.schema, spec.id_column, spec.target_column)
    target, cont, cats = spec.target_column, list(roles.continuous), list(roles.categorical)
    reports = {
        "duplicate_audit": lambda: cleaning.audit_groups(groups),
        "report_numeric": lambda: profiling.numeric_profile(clean, cont),
        "report_class_means": lambda: profiling.class_means(clean, target, cont),
        "report_categorical": lambda: profiling.categorical_profile(clean, cats, target),
        "report_class_rates": lambda: profiling.class_rates(clean, target, spec.id_column),
    }

    def write(name: str) -> DataFrame:
        return area.write(reports[name](), name)

    if parallelism > 1:
        with ThreadPool(processes=parallelism) as pool:
            written = dict(zip(reports, pool.map(inheritable_thread_target(spark)(write), list(reports))))
    else:
        written = {name: write(name) for name in reports}
    return Exploration(
        clean,
        roles,
        schema,
        written["duplicate_audit"],
        written["report_numeric"],
        written["report_class_means"],
        written["report_categorical"],
        written["report_class_rates"],
    )


# --- training and comparison -----------------------------------------------------------


@dataclass
class Comparison:
    samples: Samples
    fitted: list[ml.FittedModel]
    table: DataFrame

    def predictions(self) -> DataFrame:
        """Test predictions of every model: ``(model_name, id, label, prediction)``."""
        parts = [f.predictions.select(F.lit(f.name).alias("model_name"), "*") for f in self.fitted]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def compare_models(
    samples: Samples, names: tuple[str, ...] = ml.MODEL_NAMES, parallelism: int = MODEL_PARALLELISM
) -> Comparison:
    """Fit each model on the train sample and score it on the test sample; the
    comparison stacks the scorecards in the fixed model order, with no winner.

    With ``parallelism`` above 1 the models are fitted from that many threads,
    longest first, so their Spark jobs share the executors (as MLlib's model
    selection does); each model's time then covers its own fit under that
    sharing.
    """
    cfg = samples.encoded.config
    area = samples.encoded.area
    train, test = samples.train, samples.test

    def fit(name: str) -> ml.FittedModel:
        return ml.fit_and_score(name, cfg.models, train, test, cfg.table.id_column, area)

    if parallelism > 1 and len(names) > 1:
        longest_first = sorted(names, key=lambda n: FIT_ORDER.index(n) if n in FIT_ORDER else len(FIT_ORDER))
        with ThreadPool(processes=min(parallelism, len(names))) as pool:
            done = dict(zip(longest_first, pool.map(inheritable_thread_target(train.sparkSession)(fit), longest_first, 1)))
        fitted = [done[n] for n in names]
    else:
        fitted = [fit(n) for n in names]
    cards = None
    for f in fitted:
        card = f.scorecard.select(F.lit(ml.MODEL_NAMES.index(f.name) + 1).alias("model_order"), "*")
        cards = card if cards is None else cards.unionByName(card)
    table = area.write(cards, "comparison")
    return Comparison(samples, fitted, table)


@dataclass
class WorkflowRun:
    exploration: Exploration
    samples: Samples
    comparison: Comparison


def run_workflow(
    spark: SparkSession,
    tables_dir: str | None = None,
    config: WorkflowConfig | None = None,
    area: RunArea | None = None,
    parallelism: int = MODEL_PARALLELISM,
    rows: DataFrame | None = None,
) -> WorkflowRun:
    """Whole workflow from one configuration; every stage is written under ``area``.

    The labelled rows are ``rows`` when given, else those of the config's
    source, else the config's table in ``tables_dir``.
    """
    config = config or default_config(spark, tables_dir)
    area = area or run_area(spark, f"workflow-{config.config_id}")
    exploration = explore(spark, tables_dir, config, area, rows=rows)
    encoded = encode(spark, tables_dir, config, area, clean=exploration.clean)
    samples = split(encoded)
    area.write(sampling.split_summary(samples.samples), "split_summary")
    comparison = compare_models(samples, parallelism=parallelism)
    return WorkflowRun(exploration, samples, comparison)


COMPARISON_COLUMNS = (
    "config_id int, config_name string, model_order int, model_name string, "
    "accuracy double, auc double, precision double, recall double, time_min double"
)


def _status(cfg: WorkflowConfig, error: Exception | None = None) -> tuple:
    if error is None:
        return (cfg.config_id, cfg.config_name, "ok", None)
    return (cfg.config_id, cfg.config_name, "failed", f"{type(error).__name__}: {error}")


def _run_config(encoded: Encoded | Exception, cfg: WorkflowConfig, area: RunArea, parallelism: int):
    """One config's comparison rows and status; a failure becomes NULL metrics."""
    spark = area.spark
    sub = RunArea(spark, "config", area.table_path(f"config_{cfg.config_id}"))
    try:
        if isinstance(encoded, Exception):
            raise encoded
        comparison = compare_models(split(replace(encoded, config=cfg, area=sub)), parallelism=parallelism)
        rows = comparison.table.select(
            F.lit(cfg.config_id).alias("config_id"), F.lit(cfg.config_name).alias("config_name"), "*"
        )
        return rows, _status(cfg)
    except Exception as exc:  # one bad config must not stop the others
        failed = spark.createDataFrame(
            [(cfg.config_id, cfg.config_name, i + 1, n, None, None, None, None, None)
             for i, n in enumerate(ml.MODEL_NAMES)],
            COMPARISON_COLUMNS,
        )
        return failed, _status(cfg, exc)


def run_all_configs(
    spark: SparkSession,
    tables_dir: str,
    area: RunArea | None = None,
    parallelism: int = CONFIG_PARALLELISM,
    model_parallelism: int = MODEL_PARALLELISM,
) -> tuple[DataFrame, DataFrame]:
    """Run the comparison once per row of the run-settings table.

    Returns the stacked comparisons and a status table ``(config_id,
    config_name, status, error)``. A failing config is reported there, its
    four rows carry NULL metrics, and the other configs still run. Configs on
    the same table, id and target share its cleaned and encoded rows.
    ``parallelism`` configs run at a time, each fitting ``model_parallelism``
    models at a time.
    """
    area = area or run_area(spark, "all-configs")
    configs = [
        WorkflowConfig.from_row(r)
        for r in spark.read.parquet(table_path(tables_dir, RUN_CONFIGS)).orderBy("config_id").collect()
    ]
    encoded: dict[TableSpec, Encoded | Exception] = {}
    for cfg in configs:
        if cfg.table not in encoded:
            sub = RunArea(spark, "encoded", area.table_path(f"encoded_{len(encoded) + 1}"))
            try:
                encoded[cfg.table] = encode(spark, tables_dir, cfg, sub)
            except Exception as exc:  # reported with each config that needs the table
                encoded[cfg.table] = exc

    def run(cfg: WorkflowConfig):
        return _run_config(encoded[cfg.table], cfg, area, model_parallelism)

    with ThreadPool(processes=parallelism) as pool:
        results = pool.map(inheritable_thread_target(spark)(run), configs)
    combined = results[0][0]
    for rows, _ in results[1:]:
        combined = combined.unionByName(rows)
    table = area.write(combined, "comparison")
    status_df = area.write(
        spark.createDataFrame([s for _, s in results], "config_id int, config_name string, status string, error string"),
        "status",
    )
    return table, status_df


# --- cross-validation and explanation ---------------------------------------------------


def cross_validate(encoded: Encoded, folds: int = 5, parallelism: int = FOLD_PARALLELISM) -> DataFrame:
    """Scorecards of the four models on each fold, fitted on the other folds.

    Rows sharing an id share a fold, so no line is both fitted and scored. All fits wait in
    one queue, longest first, and ``parallelism`` of them run at a time. Returns ``(fold,
    model_order, model_name, n_train, n_test, accuracy, auc, precision, recall)`` for every
    fold that has rows.
    """
    cfg, area = encoded.config, encoded.area
    tagged = sampling.hash_folds(encoded.modelling, cfg.table.id_column, folds, cfg.seed)
    rows = area.write(tagged, "folds", partition_by=["fold"])
    sizes = {r["fold"]: r["count"] for r in rows.groupBy("fold").count().collect()}

    def fit(task: tuple[str, int]) -> DataFrame:
        name, fold = task
        sub = RunArea(area.spark, "fold", area.table_path(f"fold_{fold}"))
        held_out = F.col("fold") == fold
        fitted = ml.fit_and_score(name, cfg.models, rows.where(~held_out).drop("fold"), rows.where(held_out).drop("fold"), cfg.table.id_column, sub, save_model=False)
        return fitted.scorecard.select(
            F.lit(fold).alias("fold"),
            F.lit(ml.MODEL_NAMES.index(name) + 1).alias("model_order"),
            "model_name",
            F.lit(sum(sizes.values()) - sizes[fold]).cast("bigint").alias("n_train"),
            F.lit(sizes[fold]).cast("bigint").alias("n_test"),
            "accuracy",
            "auc",
            "precision",
            "recall",
        )

    tasks = [(name, fold) for name in FIT_ORDER for fold in sorted(sizes)]
    with ThreadPool(processes=parallelism) as pool:
        cards = pool.map(inheritable_thread_target(area.spark)(fit), tasks, 1)
    return area.write(reduce(DataFrame.unionByName, cards), "cross_validation")


def compare_over_time(encoded: Encoded, time_column: str, train_percent: int = 80) -> DataFrame:
    """Scorecards of the four models fitted on the earlier rows and scored on the later ones.

    Rows without a time are left out. Returns ``(model_order, model_name, train_until, n_train,
    n_test, accuracy, auc, precision, recall)``; label counts of both samples are written too.
    """
    area = encoded.area
    rows = features.modelling_rows(encoded.clean, encoded.roles).where(qcol(time_column).isNotNull())
    timed = area.write(encoded.encoder.transform(rows, time_column), "modelling_by_time")
    tagged = area.write(sampling.time_split(timed, time_column, train_percent), "samples_by_time", partition_by=["split"])
    area.write(sampling.split_summary(tagged), "split_summary_by_time")
    in_sample = lambda split: F.count_if(F.col("split") == split)
    sizes = tagged.agg(
        F.first("train_until").alias("train_until"), in_sample(sampling.TRAIN).alias("n_train"), in_sample(sampling.TEST).alias("n_test")
    )
    cards = compare_models(Samples(encoded, tagged.drop("train_until", time_column))).table
    columns = ["model_order", "model_name", "train_until", "n_train", "n_test", "accuracy", "auc", "precision", "recall"]
    return area.write(cards.crossJoin(F.broadcast(sizes)).select(*columns), "comparison_over_time")


def search_penalty(samples: Samples, candidates: dict[int, ModelSettings], folds: int = 5, parallelism: int = FOLD_PARALLELISM) -> DataFrame:
    """Choose the logistic regression settings that predict the train sample best.

    Each candidate predicts every fold of the train sample by a fit on the other folds.
    ``log_loss`` is the mean over all of these rows. The candidate with the lowest one, and on
    ties the lowest number, is fitted again on the whole train sample and kept as
    ``chosen_model``; only it is scored on the test sample. Returns ``(config_id, log_loss,
    chosen, test_auc)``.
    """
    cfg, area = samples.encoded.config, samples.encoded.area
    rows = area.write(sampling.hash_folds(samples.train, cfg.table.id_column, folds, cfg.seed), "search_folds", partition_by=["fold"])
    present = sorted(r["fold"] for r in rows.select("fold").distinct().collect())

    def loss(task: tuple[int, int]) -> tuple[int, float, int]:
        config_id, fold = task
        model = ml.logistic_regression(candidates[config_id]).fit(rows.where(F.col("fold") != fold))
        of_label = F.get(vector_to_array("probability"), F.col("label").cast("int"))
        losses = -F.log(F.greatest(of_label, F.lit(1e-15)))
        return config_id, *model.transform(rows.where(F.col("fold") == fold)).agg(F.sum(losses), F.count(F.lit(1))).first()

    with ThreadPool(processes=parallelism) as pool:
        found = pool.map(inheritable_thread_target(area.spark)(loss), [(c, fold) for c in sorted(candidates) for fold in present], 1)
    mean = {c: sum(s for i, s, _ in found if i == c) / sum(n for i, _, n in found if i == c) for c in sorted(candidates)}
    result = []
    if mean:
        chosen = min(mean, key=lambda c: (mean[c], c))
        model = ml.logistic_regression(candidates[chosen]).fit(samples.train)
        model.write().overwrite().save(area.table_path("chosen_model"))
        scored = model.transform(samples.test).select("label", F.get(vector_to_array("probability"), F.lit(1)).alias("probability"))
        area_under_curve = ranking_auc(scored, []).first()
        test_auc = area_under_curve["score_auc"] if area_under_curve else None
        result = [(c, mean[c], c == chosen, test_auc if c == chosen else None) for c in mean]
    return area.spark.createDataFrame(result, "config_id int, log_loss double, chosen boolean, test_auc double")


def compare_pairs(comparison: Comparison) -> DataFrame:
    """Each pair of models on the test rows where only one of them is right.

    Returns ``(model_a, model_b, n_test, both_right, only_a_right, only_b_right, both_wrong,
    p_value)``. All models score a row together, so rows that share an id stay apart.
    """
    scored, fitted = comparison.samples.test, comparison.fitted
    for i, one in enumerate(fitted):
        model = one.model.copy()
        for column in ("prediction", "rawPrediction", "probability"):
            if model.hasParam(f"{column}Col"):
                model.set(model.getParam(f"{column}Col"), f"{column}_{i}")
        scored = model.transform(scored)
    right = [F.col(f"prediction_{i}") == F.col("label") for i in range(len(fitted))]
    pairs = list(combinations(range(len(fitted)), 2))
    cells = lambda a, b: (right[a] & right[b], right[a] & ~right[b], ~right[a] & right[b], ~right[a] & ~right[b])
    counts = scored.agg(*[F.struct(*map(F.count_if, cells(a, b))) for a, b in pairs]).first()
    rows = [(fitted[a].name, fitted[b].name, sum(n), *n, sign_test(n[1], n[2])) for (a, b), n in zip(pairs, counts)]
    schema = "model_a string, model_b string, n_test long, both_right long, only_a_right long, only_b_right long, both_wrong long, p_value double"
    return comparison.table.sparkSession.createDataFrame(rows, schema)


def model_weights(comparison: Comparison) -> DataFrame:
    """``(model_name, position, slot_name, weight)`` for every feature slot of every model:
    coefficients of the linear models, impurity importances of the tree models."""
    slots = comparison.samples.encoded.encoder.slot_names()
    rows = []
    for fitted in comparison.fitted:
        linear = fitted.name in (ml.LOGISTIC_REGRESSION, ml.LINEAR_SVM)
        weights = (fitted.model.coefficients if linear else fitted.model.featureImportances).toArray()
        rows += [(fitted.name, position, name, float(weights[position])) for position, name, _, _ in slots]
    schema = "model_name string, position int, slot_name string, weight double"
    return comparison.table.sparkSession.createDataFrame(rows, schema)
