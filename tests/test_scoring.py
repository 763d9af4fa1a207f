"""Tests for scoring with rules, tree models, custom predictors and hosted models."""

import io
import json
import math
import random
import urllib.error
import urllib.request

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.builders import at, make_df, transaction, transactions
from tests.helpers import get_query_plan, collect_sorted_rows
from txrisk import schemas
from txrisk.models import endpoint, scorers, trees
from txrisk.models.endpoint import (
    RetryPolicy,
    EndpointClient,
    HttpTransport,
    predict_with_endpoint,
)
from txrisk.models.scorers import (
    make_version_scorer,
    predict_with_custom_model,
    predict_with_bisection,
    make_release_scorer,
    make_batch_predictor,
)
from txrisk.models.trees import ModelTooLargeError, Tree, TreeEnsemble
from txrisk.operators.rules import FALLBACK_VERSION, Rule
from txrisk.operators.scoring import Prediction, with_logged_scores, with_scores
from txrisk.plans.scratch import create_scratch_store

NO_BACKOFF_POLICY = RetryPolicy(first_wait_s=0)


def make_examples_df(spark, features):
    rows = [
        dict(zip(schemas.EXAMPLE.names, (example_id, *row), strict=False))
        for example_id, row in enumerate(features)
    ]
    return make_df(spark, rows, schemas.EXAMPLE)


def collect_scores(scored_df, key="example_id"):
    return [
        row[1:] for row in collect_sorted_rows(scored_df, key, *schemas.SCORE.names)
    ]


def test_score_is_maximum_of_matching_rules(spark):
    cases = {
        (25.0, 1, 25.0, 0): 0.01,
        (1000.0, 1, 1000.0, 0): 0.01,
        (1000.01, 1, 1000.01, 0): 0.85,
        (300.0, 3, 400.0, 0): 0.01,
        (300.01, 3, 400.0, 0): 0.82,
        (50.0, 6, 500.0, 0): 0.01,
        (1500.0, 6, 1600.0, 0): 0.92,
        (1500.0, 6, 1600.0, 1): 0.95,
        (math.nan, 9, math.inf, 2): 0.01,
        (None, None, None, 1): 0.95,
        (None, None, None, None): 0.01,
    }
    expected = [(score, score >= 0.8, FALLBACK_VERSION) for score in cases.values()]
    assert collect_scores(with_scores(make_examples_df(spark, cases))) == expected


def test_threshold_and_rules_can_be_overridden(spark):
    rules = [Rule("small_change", 0.3, lambda row: row["amount"] < 1)]
    scored_df = with_scores(
        make_examples_df(spark, [(0.5, 1, 0.5, 0), (5000.0, 1, 5000.0, 1)]),
        threshold=0.3,
        rules=rules,
    )
    assert [row[:2] for row in collect_scores(scored_df)] == [
        (0.3, True),
        (0.01, False),
    ]


def test_invalid_probability_falls_back_to_rules(spark):
    predictions = [0.8, 0.0, 1.01, -0.1, math.nan, None]
    examples_df = make_examples_df(
        spark, [(prediction, 1, 1.0, 1) for prediction in predictions]
    )
    scored_df = with_scores(examples_df, Prediction(col("amount"), lit("m")))
    assert (
        collect_scores(scored_df)
        == [(0.8, True, "m"), (0.0, False, "m")] + [(0.95, True, FALLBACK_VERSION)] * 4
    )


def test_logged_scores_use_latest_call_and_fall_back_if_invalid(spark):
    # The malformed responses are synthetic.
    expected_by_response = {
        '{"predictions": [0.85]}': 0.85,
        '{"predictions": [[0.3, 0.7]], "note": 1}': 0.7,
        '{"predictions": [[0.9]]}': 0.9,
        '{"predictions": [1, 0.2]}': 1.0,
        '{"predictions": [[0.4, null]]}': None,
        '{"predictions": [[[0.4]]]}': None,
        '{"predictions": ["0.4"]}': None,
        '{"predictions": [true]}': None,
        '{"predictions": [NaN]}': None,
        '{"predictions": []}': None,
        '{"predictions": 0.4}': None,
        '{"predictions": [0.4]} and more': None,
        None: None,
    }
    valid_call = {
        "called_ts": at(0),
        "model_version": "hosted",
        "http_status": 200,
        "response": '{"predictions": [0.5]}',
    }
    calls = [
        {**valid_call, "seq": seq, "call_id": 2, "response": response}
        for seq, response in enumerate(expected_by_response)
    ]
    calls += [
        {**valid_call, "seq": seq, "call_id": 1}
        for seq in range(len(expected_by_response) + 1)
    ]
    calls.append(
        {
            **valid_call,
            "seq": len(expected_by_response),
            "call_id": 0,
            "called_ts": at(1),
            "http_status": 503,
        }
    )
    examples_df = make_examples_df(
        spark, [(1.0, 1, 1.0, 0)] * (len(expected_by_response) + 2)
    ).withColumnRenamed("example_id", "seq")
    scores = collect_scores(
        with_logged_scores(examples_df, make_df(spark, calls, schemas.ENDPOINT_CALL)),
        "seq",
    )
    expected = [*expected_by_response.values(), None, None]
    assert scores == [
        (p, p >= 0.8, "hosted") if p else (0.01, False, FALLBACK_VERSION)
        for p in expected
    ]


def test_predictor_failure_affects_only_failing_row(spark):
    def predictor(amount, count, spend, travel):
        return {1: 0.9, 2: "high", 3: True, 4: 7, 5: np.float32(0.5), None: 0.25}[count]

    examples_df = make_examples_df(
        spark, [(1.0, count, 1.0, 0) for count in (1, 2, 3, 4, 5, 6, None)]
    ).coalesce(1)
    probabilities = [
        row[0]
        for row in collect_scores(
            with_scores(
                examples_df,
                predict_with_custom_model(make_batch_predictor(predictor), "mine"),
            )
        )
    ]
    assert probabilities == [0.9, 0.01, 0.01, 0.01, 0.5, 0.01, 0.25]


def test_vectorized_predictor_is_batched_and_only_failing_row_falls_back(spark):
    call_count = spark.sparkContext.accumulator(0)

    def predict_proba(matrix):
        call_count.add(1)
        if (matrix[:, 1] == 77).any():
            raise ValueError("no such count")
        return np.tile([0.75, 0.25], (len(matrix), 1))

    examples_df = make_examples_df(
        spark, [(1.0, count, 1.0, 0) for count in range(2_000)]
    ).coalesce(1)
    probabilities = [
        row[0]
        for row in collect_scores(
            with_scores(examples_df, predict_with_custom_model(predict_proba, "mine"))
        )
    ]
    assert probabilities == [0.01 if count == 77 else 0.25 for count in range(2_000)]
    assert call_count.value <= 25


@pytest.mark.parametrize("answer", [0.5, None, ["0.5"], [True], [[0.2, 0.3, 0.5]], []])
def test_prediction_with_invalid_shape_or_type_returns_nan(answer):
    assert np.isnan(
        predict_with_bisection(lambda matrix: answer, np.ones((3, 4)))
    ).all()


def traverse_tree(tree, features):
    node = 0
    while node < len(tree.thresholds):
        node = 2 * node + (
            1 if features[tree.split_features[node]] < tree.thresholds[node] else 2
        )
    return tree.leaf_values[node - len(tree.thresholds)]


def test_ensemble_matches_per_tree_traversal():
    rng = random.Random(0)
    forest = [
        Tree(
            rng.choices(range(4), k=n),
            rng.choices([1.0, 2.0, 3.0], k=n),
            [rng.gauss() for _ in range(n + 1)],
        )
        for n in (0, 1, 3, 5, 31)
    ]
    features = [rng.choices([0.0, 1.0, 2.0, 3.0], k=4) for _ in range(200)]
    expected = [
        1 / (1 + math.exp(-sum(traverse_tree(tree, row) for tree in forest)))
        for row in features
    ]
    assert TreeEnsemble(forest).predict(np.array(features)) == pytest.approx(expected)


@pytest.mark.parametrize(
    "broken_on_the_right",
    [
        Tree([0], [5.0], [0.0]),
        Tree([0], [5.0], [0.0, None]),
        Tree([0, 0], [5.0, 5.0, 5.0], [0.0] * 4),
        Tree([0, 0, 4], [5.0, 5.0, 5.0], [0.0] * 4),
        Tree([0, 0, -1], [5.0, 5.0, 5.0], [0.0] * 4),
        Tree([0, 0, 0], [5.0, 5.0, math.nan], [0.0] * 4),
    ],
)
def test_invalid_node_returns_nan_only_for_rows_that_reach_it(broken_on_the_right):
    features = np.array([[1, 0, 0, 0], [9, 0, 0, 0], [1, 0, math.inf, 0]])
    np.testing.assert_equal(
        TreeEnsemble([broken_on_the_right]).predict(features), [0.5, math.nan, math.nan]
    )


def test_missing_model_falls_back_to_rules_and_oversized_model_fails_fast(
    spark, monkeypatch
):
    stump = Tree([0], [5.0], [-1.0, 1.0])._asdict()
    rows = [
        {"tree_id": 0, "model_version": version, **stump}
        for version in ("v1", "My-Placeholder")
    ]
    trees_df = make_df(spark, rows, schemas.TREE)
    assert make_version_scorer(lambda: trees_df, "v1")(trees_df) is not None
    assert make_version_scorer(lambda: trees_df, "v2")(trees_df) is None
    assert make_version_scorer(lambda: trees_df, "My-Placeholder")(trees_df) is None
    assert (
        make_version_scorer(lambda: spark.read.parquet("no/such/folder"), "v1")(
            trees_df
        )
        is None
    )
    monkeypatch.setattr(trees, "MAX_NODES", 3)
    with pytest.raises(ModelTooLargeError):
        make_version_scorer(lambda: trees_df, "v1")


def test_release_scorer_distributes_only_required_models(spark, monkeypatch):
    store = create_scratch_store(spark)
    for i, version in enumerate(("old", "current", "next")):
        store.release(store.save([Tree([], [], [0.0])], version), at(100 * i))
    monkeypatch.setattr(
        scorers, "routed_prediction", lambda models, version: set(models)
    )
    assert make_release_scorer(store)(
        transactions(spark, map(transaction, (-1, 100, 199)))
    ) == {"current"}


class ScriptedEndpoint:
    """Fake endpoint that returns scripted statuses or raises scripted errors, then echoes each instance's first value."""

    def __init__(self, *script):
        self.script, self.requests = list(script), []

    def __call__(self, body):
        instances = json.loads(body)["instances"]
        self.requests.append(instances)
        status = (
            self.script.pop(0) if self.script else 400 if [None] in instances else 200
        )
        if isinstance(status, Exception):
            raise status
        return (
            status,
            json.dumps({"predictions": [row[0] for row in instances]}).encode(),
        )


def test_client_batches_requests_and_deduplicates_instances():
    server = ScriptedEndpoint()
    predictions = EndpointClient(server, RetryPolicy(batch_size=2)).predict(
        [(1,), (2,), (1,), (3,)]
    )
    assert predictions == ["1", "2", "1", "3"]
    assert server.requests == [[[1], [2]], [[3]]]


def test_throttling_and_outages_are_retried_with_backoff(monkeypatch):
    delays = []
    monkeypatch.setattr(endpoint.time, "sleep", delays.append)
    assert EndpointClient(
        ScriptedEndpoint(429, 503, TimeoutError(), 429), RetryPolicy()
    ).predict([(1,)]) == ["1"]
    assert len(delays) == 4
    assert all(
        later > earlier for earlier, later in zip(delays, delays[1:], strict=False)
    )


def test_prolonged_throttling_loses_no_predictions(monkeypatch):
    delays, healthy_server = [], ScriptedEndpoint()
    monkeypatch.setattr(endpoint.time, "sleep", delays.append)
    client = EndpointClient(
        lambda body: (429, b"") if sum(delays) < 30 else healthy_server(body),
        RetryPolicy(),
    )
    assert None not in client.predict([(i,) for i in range(10_000)])


def test_client_respects_retry_after(monkeypatch):
    delays = []
    responses = iter([(429, b"", 7.0), (200, b'{"predictions": [1]}')])
    monkeypatch.setattr(endpoint.time, "sleep", delays.append)
    assert EndpointClient(lambda body: next(responses), RetryPolicy()).predict(
        [(1,)]
    ) == ["1"]
    assert delays == [7.0]


@pytest.mark.parametrize("refusal", [400, 500])
def test_adjacent_rejected_rows_do_not_affect_other_predictions(refusal):
    def rejecting_server(body):
        values = [row[0] for row in json.loads(body)["instances"]]
        return refusal if {10, 11, 12} & set(values) else 200, json.dumps(
            {"predictions": values}
        )

    predictions = EndpointClient(rejecting_server, NO_BACKOFF_POLICY).predict(
        [(i,) for i in range(10_000)]
    )
    assert [i for i, prediction in enumerate(predictions) if prediction is None] == [
        10,
        11,
        12,
    ]


def test_circuit_breaker_opens_after_repeated_failures():
    server = ScriptedEndpoint(*[503] * 100)
    policy = RetryPolicy(batch_size=1, attempts=2, first_wait_s=0, max_failures=3)
    assert (
        EndpointClient(server, policy).predict([(i,) for i in range(50)]) == [None] * 50
    )
    assert len(server.requests) == 6


def test_rejected_instance_does_not_fail_whole_batch():
    assert EndpointClient(ScriptedEndpoint(), NO_BACKOFF_POLICY).predict(
        [(1,), (None,), (3,), (4,)]
    ) == ["1", None, "3", "4"]


@pytest.mark.parametrize(
    "body",
    [
        b"<html>",
        b"[]",
        b"{}",
        b'{"predictions": [0.5]}',
        b'{"predictions": "ab"}',
        b"\xff",
    ],
)
def test_malformed_response_returns_no_predictions(body):
    assert EndpointClient(lambda _: (200, body), NO_BACKOFF_POLICY).predict(
        [(1,), (2,)]
    ) == [None, None]


def test_endpoint_predictions_are_parsed_per_row_from_single_call(spark):
    call_count = spark.sparkContext.accumulator(0)

    def server(body):
        call_count.add(1)
        predictions_by_count = {
            1: 0.85,
            2: [0.3, 0.7],
            3: [0.9],
            4: [],
            5: math.nan,
            6: "0.5",
        }
        return (
            200,
            json.dumps(
                {
                    "predictions": [
                        predictions_by_count[row[1]]
                        for row in json.loads(body)["instances"]
                    ]
                }
            ).encode(),
        )

    examples_df = make_examples_df(
        spark, [(1.0, count, 1.0, 0) for count in range(1, 7)]
    ).coalesce(1)
    scores = collect_scores(
        with_scores(
            examples_df, predict_with_endpoint(server, "hosted", NO_BACKOFF_POLICY)
        )
    )
    expected_hosted_scores = [
        (0.85, True, "hosted"),
        (0.7, False, "hosted"),
        (0.9, True, "hosted"),
    ]
    assert scores == expected_hosted_scores + [(0.01, False, FALLBACK_VERSION)] * 3
    assert call_count.value == 1


def test_http_transport_posts_json_and_returns_error_responses(monkeypatch):
    sent_requests = []

    def fake_urlopen(request, timeout):
        sent_requests.append(
            (
                request.get_method(),
                request.data,
                request.get_header("Authorization"),
                timeout,
            )
        )
        raise urllib.error.HTTPError(
            request.full_url,
            429,
            "slow down",
            {"Retry-After": "3"},
            io.BytesIO(b"later"),
        )

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    # The URL and token are dummy values.
    transport = HttpTransport(
        "https://model.invalid/predict",
        {"Authorization": "Bearer made-up"},
        timeout_s=1,
    )
    assert transport(b"{}") == (429, b"later", 3.0)
    assert sent_requests == [("POST", b"{}", "Bearer made-up", 1)]
    assert "made-up" not in repr(transport)


def test_large_call_log_is_not_broadcast(spark):
    row_count = 3_000_000
    feature_exprs = [f"double(id) AS {name}" for name in schemas.MODEL_INPUT.names]
    # The responses are synthetic.
    calls_df = spark.range(row_count).selectExpr(
        "id AS call_id",
        "id AS seq",
        "timestamp_seconds(id) AS called_ts",
        "'hosted' AS model_version",
        "200 AS http_status",
        "to_json(named_struct('predictions', array(1 / (id + 1)))) AS response",
    )
    scored_df = with_logged_scores(
        spark.range(row_count).selectExpr("id AS seq", *feature_exprs), calls_df
    )
    assert "Broadcast" not in get_query_plan(scored_df)


@pytest.mark.parametrize("depth", [0, 1, trees.SHALLOW_DEPTH, trees.SHALLOW_DEPTH + 1])
def test_predictions_are_independent_of_batch_size(depth):
    rng = np.random.default_rng(depth)
    split_count = 2**depth - 1
    split_features = rng.integers(0, 4, split_count).tolist()
    thresholds = rng.integers(2, 8, split_count).tolist()
    if depth > 1:
        thresholds[5] = None
    model = TreeEnsemble(
        [Tree(split_features, thresholds, rng.normal(size=split_count + 1).tolist())]
        * 2
    )
    matrix = rng.integers(0, 10, (2 * trees.LARGE_BATCH_ROWS, 4)).astype(float)
    matrix[7, 2] = math.nan
    batched_predictions = np.concatenate(
        [model.predict(batch) for batch in np.array_split(matrix, 8)]
    )
    np.testing.assert_array_equal(model.predict(matrix), batched_predictions)
