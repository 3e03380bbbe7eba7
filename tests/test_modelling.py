"""Encoding and splitting jobs against their reference SQL; model behaviour."""

from __future__ import annotations

import math

import pytest
from helpers import assert_same, duck_rows

from churnlab.config import ModelSettings, TableSpec, WorkflowConfig
from churnlab.operators import features, sampling, sparse_features
from churnlab.operators.schema import assign_roles
from churnlab.plans import modelling, workflow
from churnlab.plans import modelling_sql as sql

CASES = [
    ("churn_feature_table", modelling.churn_feature_table, sql.CHURN_FEATURE_TABLE),
    ("churn_train_test_split", modelling.churn_train_test_split, sql.CHURN_TRAIN_TEST_SPLIT),
    ("offer_feature_table", modelling.offer_feature_table, sql.OFFER_FEATURE_TABLE),
    ("offer_train_test_split", modelling.offer_train_test_split, sql.OFFER_TRAIN_TEST_SPLIT),
    ("split_summary", modelling.split_summary, sql.SPLIT_SUMMARY),
    ("category_index", modelling.category_index, sql.CATEGORY_INDEX),
    ("label_index", modelling.label_index, sql.LABEL_INDEX),
    ("feature_slot_names", modelling.feature_slot_names, sql.FEATURE_SLOT_NAMES),
    ("one_hot_blocks", modelling.one_hot_blocks, sql.ONE_HOT_BLOCKS),
    ("offer_all_string_features", modelling.offer_all_string_features, sql.OFFER_ALL_STRING_FEATURES),
    ("invalid_modelling_rows", modelling.invalid_modelling_rows, sql.INVALID_MODELLING_ROWS),
]


@pytest.mark.parametrize("name,job,reference", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, name, job, reference):
    tables_dir = request.getfixturevalue(folder)
    assert_same(job(spark, tables_dir), tables_dir, reference)


def test_encoded_schema_report(spark, sf0001):
    rows = [tuple(r) for r in modelling.encoded_schema_report(spark, sf0001).orderBy("position").collect()]
    assert rows == [(1, "phone_number", "string"), (2, "label", "double"), (3, "features", "vector")]


def test_slot_names_match_vector_width(spark, sf001):
    slots = modelling.feature_slot_names(spark, sf001).collect()
    widths = {len(r.features) for r in modelling.churn_feature_table(spark, sf001).select("features").collect()}
    assert widths == {len(slots)}


def test_random_split_share_and_repeatability(spark, sf001):
    df = modelling.random_train_test_split(spark, sf001)
    rows = df.groupBy("split").count().collect()
    counts = {r.split: r["count"] for r in rows}
    n = sum(counts.values())
    assert abs(counts["test"] / n - 0.2) <= 4 * math.sqrt(0.16 / n)
    enc = workflow.encode(spark, sf001, WorkflowConfig())
    first = sampling.random_split(enc.modelling, 0.8, 1234).select("phone_number", "split").collect()
    second = sampling.random_split(enc.modelling, 0.8, 1234).select("phone_number", "split").collect()
    assert first == second


def _tiny(spark):
    # made-up subscribers for the test; one row lacks its tier and minutes
    rows = [
        ("a", "basic", 10.0, "no"), ("a", "basic", 10.0, "no"), ("b", "basic", 20.0, "no"),
        ("c", "plus", 30.0, "no"), ("d", "pro", 40.0, "yes"), ("e", None, None, "yes"),
        (None, "plus", 20.0, "no"), (None, None, None, None),
    ]
    return spark.createDataFrame(rows, "id string, tier string, minutes double, churn string")


def test_tiny_encoding_by_hand(spark):
    from churnlab.operators.cleaning import clean

    df = clean(_tiny(spark))
    roles = assign_roles(df.schema, "id", "churn")
    rows = features.modelling_rows(df, roles)
    enc = features.fit_encoder(rows, roles)
    got = {r.id: list(r.features) for r in features.as_arrays(enc.transform(rows)).collect()}
    assert got["a"] == [1.0, 0.0, 10.0] and got["c"] == [0.0, 1.0, 30.0] and got["d"] == [0.0, 0.0, 40.0]
    bad = {r.id: (r.first_invalid_column, r.n_invalid) for r in features.invalid_rows(df, roles).collect()}
    assert bad == {"e": ("tier", 2)}


def test_constant_and_dotted_columns(spark):
    # made-up rows: a constant category, a dotted name and a column called label
    rows = [(i, "USD", "x" if i % 3 else "y", float(i), "1" if i % 2 else "0", 7.0) for i in range(12)]
    df = spark.createDataFrame(rows, "`k` int, cur string, `a.b` string, v double, y string, label double")
    roles = assign_roles(df.schema, "k", "y")
    enc = features.fit_encoder(features.modelling_rows(df, roles), roles)
    names = [s[1] for s in enc.slot_names()]
    assert names == ["a.b_classVec_x", "v", "label"]
    out = features.as_arrays(enc.transform(df)).orderBy("k").collect()
    assert [list(r.features) for r in out][:2] == [[0.0, 0.0, 7.0], [1.0, 1.0, 7.0]]
    assert [r.label for r in out][:2] == [0.0, 1.0]


SMALL = ModelSettings(max_iter=10, max_depth=3, max_bins=5, n_trees=20, lr_standardize=True,
                      elastic_net_param=0.0, reg_param=0.001, seed=1234)


@pytest.fixture(scope="module")
def small_samples(spark, sf001):
    cfg = WorkflowConfig(models=SMALL)
    return workflow.prepare(spark, sf001, cfg)


def test_hash_split_matches_md5_rule(spark, sf001):
    got = {(r.phone_number, r.split) for r in modelling.churn_train_test_split(spark, sf001).select("phone_number", "split").collect()}
    want = {(r[0], r[3]) for r in duck_rows(sf001, sql.CHURN_TRAIN_TEST_SPLIT)}
    assert got == want
    by_id = {}
    for phone, split in got:
        by_id.setdefault(phone, set()).add(split)
    assert all(len(s) == 1 for s in by_id.values())


def test_failing_config_is_reported_and_others_run(spark, sf0001):
    import tempfile

    folder = tempfile.mkdtemp(prefix="configs-", dir="/tmp")
    spark.read.parquet(f"{sf0001}/subscriber_churn.parquet").write.parquet(f"{folder}/subscriber_churn.parquet")
    # made-up run settings: a small valid profile and one naming a table that does not exist
    columns = ("config_id int, config_name string, table_name string, id_column string, target_column string, "
               "train_fraction double, seed int, max_iter int, max_depth int, max_bins int, n_trees int, "
               "fit_intercept boolean, lr_standardize boolean, svm_standardize boolean, "
               "elastic_net_param double, reg_param double")
    rows = [
        (1, "small", "subscriber_churn", "phone_number", "churn", 0.8, 1234, 5, 3, 5, 5, True, True, True, 0.0, 0.01),
        (2, "missing", "no_such_table", "phone_number", "churn", 0.8, 1234, 5, 3, 5, 5, True, True, True, 0.0, 0.01),
    ]
    spark.createDataFrame(rows, columns).write.parquet(f"{folder}/run_configs.parquet")
    table, status = workflow.run_all_configs(spark, folder)
    states = {r.config_id: r.status for r in status.collect()}
    assert states == {1: "ok", 2: "failed"}
    out = table.orderBy("config_id", "model_order").collect()
    assert [(r.config_id, r.model_order) for r in out] == [(c, m) for c in (1, 2) for m in (1, 2, 3, 4)]
    assert all(r.accuracy is not None for r in out if r.config_id == 1)
    assert all(r.accuracy is None for r in out if r.config_id == 2)


def test_models_beat_majority_on_planted_label(spark, sf001):
    from pyspark.sql import functions as F

    from churnlab.config import TableSpec
    from churnlab.plans.common import clean_rows
    from churnlab.workarea import run_area

    area = run_area(spark, "planted")
    # a label planted for the test: heavy daytime use or many service calls means churn
    planted = clean_rows(spark, sf001, "subscriber_churn").withColumn(
        "planted",
        F.when((F.col("day_mins") > 240) | (F.col("custserv_calls") >= 4), F.lit("yes")).otherwise(F.lit("no")),
    ).drop("churn")
    clean = area.write(planted, "clean")
    cfg = WorkflowConfig(table=TableSpec("planted", "phone_number", "planted", ("notes",)), models=SMALL)
    samples = workflow.split(workflow.encode(spark, sf001, cfg, area, clean=clean))
    test = samples.test
    n = test.count()
    majority = max(r["count"] for r in test.groupBy("label").count().collect()) / n * 100
    cards = workflow.compare_models(samples).table.collect()
    for card in cards:
        assert card.accuracy > majority, (card.model_name, card.accuracy, majority)


def test_saved_encoder_encodes_new_rows_the_same(spark, sf0001):
    from pyspark.ml import PipelineModel
    from pyspark.ml.functions import vector_to_array
    from pyspark.sql import functions as F

    enc = workflow.encode(spark, sf0001, WorkflowConfig())
    loaded = PipelineModel.load(enc.area.table_path("encoder"))
    rows = features.modelling_rows(enc.clean, enc.roles)
    again = loaded.transform(enc.encoder.prepared(rows)).select(
        F.col("__id").alias("phone_number"), "label", vector_to_array("features").alias("features")
    )
    first = features.as_arrays(enc.modelling)
    key = ["phone_number", "label", "features"]
    assert sorted(map(tuple, again.select(key).collect()), key=repr) == sorted(map(tuple, first.select(key).collect()), key=repr)


def test_rare_values_are_encoded_too(spark, monkeypatch):
    """Values beyond the frequent ones give the same vectors; made-up rows with ties and zeros."""
    monkeypatch.setattr(sparse_features, "FREQUENT_VALUES", 2)
    rows = [(i, f"v{i % 7 * (i % 3)}", "only", i % 4, (0.0, -0.0, 1.5)[i % 3], "yn"[i % 5 == 0]) for i in range(60)]
    df = spark.createDataFrame(rows, "id long, kind string, same string, calls int, minutes double, churn string").repartition(3)
    roles = assign_roles(df.schema, "id", "churn")
    dense = {r.id: (r.label, r.features) for r in features.as_arrays(features.fit_encoder(df, roles).transform(df)).collect()}
    found = sparse_features.encode_sparse(df, roles).collect()
    assert len(found) == 60
    for r in found:
        vector = [0.0] * r.size
        for position, entry in zip(r.positions, r.entries, strict=True):
            vector[position] = entry
        assert (r.label, vector) == dense[r.id] and r.positions == sorted(r.positions) and 0.0 not in r.entries


def test_free_text_is_left_out_unless_listed(spark, sf0001):
    found = workflow.encode(spark, sf0001, WorkflowConfig(table=TableSpec("subscriber_churn", "phone_number", "churn")))
    assert found.roles.categorical == ("state", "intl_plan", "vmail_plan", "is_prepaid")


def test_time_split_keeps_equal_times_together(spark):
    rows = spark.sql("select id, timestamp_seconds(if(id < 7, id, 7)) as at from range(10)")
    tagged = sampling.time_split(rows, "at").collect()
    assert {r.split for r in tagged} == {"train"}
    assert sampling.time_split(rows.where("id < 0"), "at").count() == 0


def test_penalty_search_chooses_by_held_out_rows(spark, small_samples):
    """The three candidates: one that keeps features, one that the penalty leaves without any, and a copy of the first."""
    from dataclasses import replace
    from math import log

    empty = replace(SMALL, reg_param=50.0, elastic_net_param=1.0)
    found = {r.config_id: r for r in workflow.search_penalty(small_samples, {3: SMALL, 5: empty, 9: SMALL}).collect()}
    assert found[3].log_loss == pytest.approx(found[9].log_loss)
    assert [i for i in found if found[i].chosen] == [min((3, 5, 9), key=lambda i: (found[i].log_loss, i))]
    assert found[5].test_auc is None and 0.5 < next(r.test_auc for r in found.values() if r.chosen) <= 1
    # Without features a model predicts the share of each label among the rows it was fitted on.
    train = sampling.hash_folds(small_samples.train, "phone_number").groupBy("fold", "label").count().collect()
    total = sum(r["count"] for r in train)
    loss = 0.0
    for r in train:
        others = [o for o in train if o.fold != r.fold]
        loss -= r["count"] * log(sum(o["count"] for o in others if o.label == r.label) / sum(o["count"] for o in others))
    assert found[5].log_loss == pytest.approx(loss / total, rel=1e-3)
    assert workflow.search_penalty(small_samples, {}).count() == 0
