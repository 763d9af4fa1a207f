"""Verify that hot keys are spread across tasks without changing results, and that query plans stay efficient."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, when

from tests.helpers import assert_matches_sql, get_query_plan, collect_sorted_rows
from txrisk.operators import skew
from txrisk.operators.features import with_trailing_spend
from txrisk.operators.running import RunningMax, RunningSum, with_running_aggregates
from txrisk.plans import (
    archive,
    archive_sql,
    evaluation,
    evaluation_sql,
    ingest,
    monitoring,
    monitoring_sql,
    scoring,
)


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame where a third of the rows have key 0 and share the same ``tick``."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000 + 1)
    return spark.range(6000, numPartitions=4).select(
        "id", key.alias("key"), (key * col("id") % 7).alias("tick")
    )


@pytest.fixture
def slices_of_a_hundred(spark, tiny_slices):
    spark.conf.set(skew.SLICE_ROWS_CONF_KEY, "100")


@pytest.mark.usefixtures("slices_of_a_hundred")
def test_hot_key_is_split_into_balanced_contiguous_slices(lopsided):
    sliced_df = skew.slice_hot_keys(lopsided, ["key"], ["tick", "id"]).rows
    assert collect_sorted_rows(
        sliced_df.where("key != 0").select(skew.SLICE_COLUMN).distinct()
    ) == [(skew.UNSLICED,)]
    slice_ids = [
        slice_id
        for _, slice_id in collect_sorted_rows(
            sliced_df.where("key = 0"), "id", skew.SLICE_COLUMN
        )
    ]
    assert slice_ids == sorted(slice_ids)
    assert max(map(slice_ids.count, set(slice_ids))) < 250


@pytest.mark.usefixtures("slices_of_a_hundred")
def test_slice_size_grows_when_max_cuts_is_reached(lopsided, monkeypatch):
    monkeypatch.setattr(skew, "MAX_CUTS", 6)
    sliced_df = skew.slice_hot_keys(lopsided, ["key"], ["id"]).rows
    slice_sizes = [
        size
        for _, size in collect_sorted_rows(
            sliced_df.where("key = 0").groupBy(skew.SLICE_COLUMN).count()
        )
    ]
    assert len(slice_sizes) <= 7
    assert max(slice_sizes) < 800


@pytest.mark.usefixtures("slices_of_a_hundred")
@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_match_window_functions(lopsided, keys):
    value = when(col("id") % 5 != 0, col("id") * 7919 % 101)
    window = Window.partitionBy(*keys).orderBy("tick", "id")
    expected_df = lopsided.select(
        "*",
        coalesce(
            F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
        ),
        F.max(value).over(
            window.orderBy(desc("tick"), desc("id")).rowsBetween(
                Window.unboundedPreceding, -1
            )
        ),
    )
    aggregates = {
        "before": RunningSum(value),
        "after": RunningMax(value, backward=True),
    }
    actual_df = with_running_aggregates(lopsided, keys, ["tick", "id"], **aggregates)
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


@pytest.mark.usefixtures("slices_of_a_hundred")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, lopsided, how):
    lookup_df = spark.range(0, 500, 2).select(
        col("id").alias("key"), (col("id") * 10).alias("found")
    )
    joined_df = skew.salted_join(lopsided, lookup_df, ["key"], how)
    assert "_salt" in get_query_plan(joined_df)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        lopsided.join(lookup_df, "key", how), *joined_df.columns
    )


@pytest.mark.usefixtures("tiny_slices")
@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (evaluation.roc_auc, evaluation_sql.ROC_AUC),
        (monitoring.latency_report, monitoring_sql.DAILY_LATENCY),
        (monitoring.backlog_mean, monitoring_sql.MEAN_BACKLOG),
        (archive.linked_card_rings, archive_sql.CARD_RINGS),
    ],
    ids=["roc_auc", "latency_report", "backlog_mean", "linked_card_rings"],
)
def test_results_do_not_depend_on_slicing(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize("size", [500_000, 1_500_000])
def test_partition_count_scales_with_transaction_count(spark, size):
    columns = (
        "id AS seq",
        "string(id % 5000) AS card_id",
        "timestamp_seconds(id) AS event_ts",
        "1D AS amount",
    )
    spend_df = with_trailing_spend(
        spark.range(size).selectExpr(*columns), {"1m": 60, "1h": 3600, "24h": 86_400}
    )
    assert size / spend_df.rdd.getNumPartitions() < 80_000


def test_batch_scoring_uses_single_shuffle_and_no_python_udfs(spark, data_dir):
    plan = get_query_plan(scoring.score_transactions(spark, data_dir))
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 1
    assert not re.search("Python|Arrow|Pandas", plan)
    assert "merchant_id" not in re.search("ReadSchema: .*", plan)[0]
    assert "IsNotNull(card_id)" in re.search("PushedFilters: .*", plan)[0]


@pytest.mark.usefixtures("tiny_slices")
def test_hot_cards_add_only_broadcast_joins_to_batch_scoring(spark, small_data_dir):
    plan = get_query_plan(scoring.score_transactions(spark, small_data_dir))
    join_strategies = set(re.findall(r"^\(\d+\) (\w*Join)", plan, re.MULTILINE))
    assert join_strategies == {"BroadcastHashJoin"}


def test_payload_is_parsed_once_and_codegen_stays_under_jit_limit(spark, data_dir):
    parsed_df = ingest.parse_messages(spark, data_dir)
    assert get_query_plan(parsed_df).count("parseJson") == 1
    assert (
        max(
            map(
                int,
                re.findall(
                    r"maxMethodCodeSize:(\d+)", get_query_plan(parsed_df, "codegen")
                ),
            )
        )
        < 8000
    )
