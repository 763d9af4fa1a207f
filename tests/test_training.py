"""Tests for dataset splits, model training, tuning and promotion."""

import json
import random
from collections import Counter
from datetime import timedelta
from functools import partial

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from tests.builders import (
    make_archive_df,
    make_archive_row,
    at,
    make_df,
    make_label_row,
)
from tests.helpers import assert_matches_sql, collect_sorted_rows
from txrisk import schemas
from txrisk.jobs import promotion, training
from txrisk.models.boosting import BoostingConfig, bin_examples, fit
from txrisk.models.store import Release
from txrisk.models.trees import Tree, TreeEnsemble
from txrisk.operators.contract import Contract
from txrisk.operators.evaluation import roc_auc
from txrisk.operators.labels import filter_complete_examples
from txrisk.operators.messages import decode
from txrisk.operators.rules import FALLBACK_VERSION, rule_probability
from txrisk.operators.splits import with_folds, with_split
from txrisk.plans import streams, streams_sql
from txrisk.plans import training as plans
from txrisk.plans.scratch import create_scratch_store, create_scratch_table
from txrisk.session import run_concurrently
from txrisk.sources.datasets import load

FAST_SETTINGS = BoostingConfig(trees=3, max_depth=3)
DAY = 86_400


def make_labeled_examples(spark, genuine, frauds):
    """Build labeled examples in which fraudulent transactions tend to have larger amounts."""
    rng = random.Random(1)
    rows = [
        {
            "example_id": example_id,
            "amount": round(rng.uniform(1, 100) + 80 * label, 2),
            "tx_count_10m": rng.randint(1, 5),
            "tx_sum_10m": rng.uniform(1, 400),
            "impossible_travel": 0,
            "label": label,
        }
        for example_id, label in enumerate([0] * genuine + [1] * frauds)
    ]
    return make_df(spark, rows, schemas.EXAMPLE)


@pytest.fixture(scope="module")
def served_models(spark):
    return create_scratch_store(spark)


@pytest.fixture(scope="module")
def trained(spark, data_dir, served_models):
    """Run the full-size training queries concurrently and return their results keyed by query."""
    queries = (
        plans.train_fraud_model,
        plans.retrain_from_archive,
        plans.retrain_and_promote,
    )
    jobs = {query: partial(query, spark, data_dir) for query in queries}
    jobs[streams.train_and_serve] = partial(
        streams.train_and_serve, spark, data_dir, store=served_models
    )
    return dict(zip(jobs, run_concurrently(spark, *jobs.values()), strict=True))


def compute_model_and_rules_auc(scored_df):
    return (
        roc_auc(scored_df).first().auc,
        roc_auc(scored_df.withColumn("fraud_probability", rule_probability()))
        .first()
        .auc,
    )


@pytest.mark.parametrize(("genuine", "frauds"), [(1002, 48), (3, 2), (1, 0), (0, 0)])
def test_split_holds_out_20_percent_of_each_label(spark, genuine, frauds):
    sizes = Counter(
        collect_sorted_rows(
            with_split(make_labeled_examples(spark, genuine, frauds)), "label", "split"
        )
    )
    assert (sizes[0, "test"], sizes[1, "test"]) == (
        round(genuine / 5),
        round(frauds / 5),
    )
    assert sizes.total() == genuine + frauds


def test_split_depends_on_seed_but_not_partitioning(spark):
    examples_df = make_labeled_examples(spark, 1000, 0)

    def get_holdout_ids(df, **options):
        return [
            row[0]
            for row in collect_sorted_rows(
                with_split(df, **options).where("split = 'test'"), "example_id"
            )
        ]

    assert get_holdout_ids(examples_df) == get_holdout_ids(
        examples_df.repartition(7).sortWithinPartitions("amount")
    )
    assert get_holdout_ids(examples_df) != get_holdout_ids(examples_df, seed=1)
    assert (
        70 < sum(example_id < 500 for example_id in get_holdout_ids(examples_df)) < 130
    )


def test_split_ratio_is_exact_with_many_examples_near_boundary(spark):
    examples_df = spark.range(400_003).select(
        col("id").cast("string").alias("name"), lit(1).alias("label")
    )
    assert with_split(examples_df, "name").where("split = 'test'").count() == 80_001


@pytest.mark.parametrize(("genuine", "frauds"), [(100, 11), (2, 1)])
def test_folds_differ_by_at_most_one_example_per_label(spark, genuine, frauds):
    sizes = Counter(
        collect_sorted_rows(
            with_folds(make_labeled_examples(spark, genuine, frauds), 3),
            "label",
            "fold",
        )
    )
    for label, size in enumerate((genuine, frauds)):
        assert sorted(sizes[label, fold] for fold in range(3)) == [
            (size + offset) // 3 for offset in range(3)
        ]


def test_exported_trees_match_mllib_predictions(spark):
    binned = bin_examples(make_labeled_examples(spark, 900, 100))
    cells_df = binned.cells.withColumn("weight", col("count") * (1 + 14 * col("label")))
    classifier = GBTClassifier(
        maxIter=3, maxDepth=3, maxBins=256, weightCol="weight", seed=42
    )
    mllib_df = (
        classifier.setMinWeightFractionPerNode(FAST_SETTINGS.min_leaf_share)
        .fit(cells_df)
        .transform(cells_df)
    )
    predictions = mllib_df.select(
        vector_to_array("features"), vector_to_array("probability")[1]
    ).collect()
    lower_edges = [
        [
            edges[int(bin_index)]
            for edges, bin_index in zip(binned.edges, bins, strict=True)
        ]
        for bins, _ in predictions
    ]
    assert TreeEnsemble(fit(binned, FAST_SETTINGS)).predict(
        np.array(lower_edges)
    ) == pytest.approx([p for _, p in predictions])


def test_training_saves_new_version_with_report(spark):
    store = create_scratch_store(spark)
    examples_df = make_labeled_examples(spark, 400, 100)
    first, second = (
        training.train(examples_df, store, FAST_SETTINGS) for _ in range(2)
    )
    assert store.versions() == [first.version, second.version]
    assert collect_sorted_rows(first.scored) == collect_sorted_rows(second.scored)
    assert first.report["splits"][0] == {
        "split": "train",
        "row_count": 400,
        "fraud_rows": 80,
        "fraud_pct": 20.0,
    }
    assert first.report["roc_auc"][0]["auc"] > 0.9
    assert (
        json.loads((store.reports / f"{first.version}.json").read_text())
        == first.report
    )
    with pytest.raises(ValueError, match="already saved"):
        store.save([Tree([], [], [0.0])], first.version)


@pytest.mark.parametrize("genuine", [0, 10])
def test_training_without_fraud_flags_nothing(spark, genuine):
    scored_df = training.train(
        make_labeled_examples(spark, genuine, 0),
        create_scratch_store(spark),
        FAST_SETTINGS,
    ).scored
    assert scored_df.where("fraud_probability BETWEEN 0 AND 0.5").count() == genuine


def test_holdout_transactions_do_not_leak_into_retraining(spark):
    def retrain_and_collect_trees(holdout_amount):
        rows = [
            make_archive_row(n, n, amount=float(n) if n < 50 else holdout_amount)
            for n in range(80)
        ]
        labels_df = make_df(
            spark,
            [make_label_row(n, f"t{n}", int(n % 50 > 40)) for n in range(80)],
            schemas.LABEL_EVENT,
        )
        store = create_scratch_store(spark)
        training.retrain(
            make_archive_df(spark, rows), labels_df, store, at(50), FAST_SETTINGS, "v"
        )
        return collect_sorted_rows(store.trees.read())

    assert retrain_and_collect_trees(3.5) == retrain_and_collect_trees(45.5)


def test_trained_model_outperforms_rules_on_holdout_set(spark, data_dir, trained):
    examples_df = filter_complete_examples(load(spark, data_dir, "training_examples"))
    scored_df = trained[plans.train_fraud_model].join(
        examples_df.drop("label"), "example_id"
    )
    assert collect_sorted_rows(
        scored_df, "example_id", "label", "split"
    ) == collect_sorted_rows(plans.stratified_split(spark, data_dir))
    assert scored_df.where(
        "prediction != CAST(fraud_probability > 0.5 AS INT)"
    ).isEmpty()
    auc, rules_auc = compute_model_and_rules_auc(scored_df.where("split = 'test'"))
    assert auc > rules_auc


def test_retrained_model_outperforms_rules_on_latest_week(spark, data_dir, trained):
    latest_week_df = plans.retraining_set(spark, data_dir).where(
        "event_ts >= TIMESTAMP '2025-03-03 00:00:00Z'"
    )
    scored_df = trained[plans.retrain_from_archive]
    assert collect_sorted_rows(
        scored_df, "transaction_id", "label"
    ) == collect_sorted_rows(latest_week_df, "transaction_id", "label")
    auc, rules_auc = compute_model_and_rules_auc(
        scored_df.join(latest_week_df.drop("label"), "transaction_id")
    )
    assert auc > rules_auc


def test_model_trained_on_messages_outperforms_rules_when_served(
    spark, data_dir, trained
):
    served_df = trained[streams.train_and_serve]
    columns = ["seq", *schemas.CARD_FEATURES.names]
    sql = f"SELECT {', '.join(columns)} FROM ({streams_sql.MESSAGES_WITH_FEATURES}) WHERE ingest_ts >= '2025-03-12'"
    assert_matches_sql(served_df.select(columns), sql, data_dir)
    label = (col("attributes.fraud_type") != "none").cast("int").alias("label")
    ground_truth_df = (
        decode(load(spark, data_dir, "messages"), Contract.bundled())
        .select("seq", "amount", label)
        .dropna()
    )
    auc, rules_auc = compute_model_and_rules_auc(served_df.join(ground_truth_df, "seq"))
    assert auc > rules_auc


def test_served_probabilities_match_saved_model_batch_scores(
    spark, data_dir, trained, served_models
):
    amounts_df = decode(load(spark, data_dir, "messages"), Contract.bundled()).select(
        "seq", "amount"
    )
    served_pdf = trained[streams.train_and_serve].join(amounts_df, "seq").toPandas()
    [version] = served_models.versions()
    batch_scores = served_models.load(version).predict(
        served_pdf[schemas.MODEL_INPUT.names].to_numpy(float)
    )
    assert served_pdf["fraud_probability"].to_numpy() == pytest.approx(batch_scores)


def test_tuning_selects_single_config_with_best_auc(spark, data_dir):
    results = plans.tune_classifier(spark, data_dir).collect()
    assert [(row.max_depth, row.fraud_weight) for row in results] == [
        (3, 1),
        (3, 15),
        (5, 1),
        (5, 15),
    ]
    (best,) = (row for row in results if row.is_best)
    examples_df = filter_complete_examples(load(spark, data_dir, "training_examples"))
    rules_auc = (
        roc_auc(examples_df.withColumn("fraud_probability", rule_probability()))
        .first()
        .auc
    )
    assert best.mean_auc == max(row.mean_auc for row in results) > rules_auc


def test_rollback_chain_excludes_rolled_back_versions():
    releases = [Release(at(0), version, "") for version in ("a", "b", "c", "b", "d")]
    assert promotion.get_rollback_chain(releases) == [FALLBACK_VERSION, "a", "b", "d"]


def test_better_model_is_promoted_then_rolled_back_on_concept_drift(spark):
    rows, label_rows = [], []
    # Fraud has small amounts for the first two days, which the rules miss, and large amounts on the third.
    for day, size, fraud_amount, genuine_amount in [
        (0, 120, 1.0, 50.0),
        (1, 120, 1.0, 50.0),
        (2, 60, 2000.0, 1.0),
    ]:
        for seq in range(1000 * day, 1000 * day + size):
            is_fraud = seq % 4 == 0
            rows.append(
                make_archive_row(
                    seq, day * DAY, amount=fraud_amount if is_fraud else genuine_amount
                )
            )
            label_rows.append(
                make_label_row(seq, f"t{seq}", int(is_fraud), day * DAY + 60)
            )
    archive_df = make_archive_df(spark, rows)
    labels_df = make_df(spark, label_rows, schemas.LABEL_EVENT)
    store = create_scratch_store(spark)
    decisions = create_scratch_table(spark, promotion.DECISION_LOG_LAYOUT)
    policy = promotion.PromotionPolicy(timedelta(days=1), boosting=FAST_SETTINGS)

    for day in (2, 2, 2.0001, 3, 4):
        promotion.PromotionCycle(
            archive_df, labels_df, store, at(day * DAY), policy
        ).run(decisions)

    trained_version = store.versions()[0]
    assert [
        row[1:]
        for row in collect_sorted_rows(
            decisions.read(), "decided_at", "action", "serving_version"
        )
    ] == [
        ("promoted", trained_version),
        ("kept", trained_version),
        ("rolled_back", FALLBACK_VERSION),
        ("postponed", FALLBACK_VERSION),
    ]
    assert [release.model_version for release in store.releases()] == [
        trained_version,
        FALLBACK_VERSION,
    ]


def test_serving_model_becomes_champion_of_next_replayed_cycle(trained):
    first, second = trained[plans.retrain_and_promote].collect()
    assert (first.champion, first.predecessor) == ("gbt-4", "gbt-3")
    assert second.champion == first.serving_version
    for cycle in (first, second):
        auc_by_version = {
            cycle[role]: cycle[f"{role}_auc"]
            for role in ("champion", "challenger", "predecessor")
        }
        assert (
            auc_by_version[cycle.serving_version]
            >= max(auc_by_version.values()) - promotion.PromotionPolicy.margin
        )


def test_large_binned_dataset_spans_multiple_partitions(spark):
    features = [
        (xxhash64("id", lit(name)) % 50).alias(name)
        for name in schemas.MODEL_INPUT.names
    ]
    binned = bin_examples(
        spark.range(35_000).select(*features, (col("id") % 2).alias("label"))
    )
    assert binned.cells.rdd.getNumPartitions() == 4
    assert binned.cells.agg(F.sum("count")).first()[0] == 35_000
