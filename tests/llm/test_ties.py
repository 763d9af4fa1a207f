"""Tests that ties between rows with the same id and text but different metadata resolve independently of input order."""

import pytest

from txrisk.llm import mixing
from txrisk.llm.corpus import deduplicate_by_id
from txrisk.schemas import DOUBLE, LONG, STRING, build_schema
from txrisk.session import create_literal_df

DOCUMENT_SCHEMA = build_schema(doc_id=LONG, text=STRING, source=STRING, lang=STRING)


@pytest.fixture
def both_orders(spark):
    rows = [
        {"doc_id": 1, "text": "one two three four", "source": "web", "lang": lang}
        for lang in ("de", "fr", "en")
    ]
    dfs = (
        create_literal_df(spark, ordered_rows, DOCUMENT_SCHEMA).coalesce(1)
        for ordered_rows in (rows, rows[::-1])
    )
    # Include a map column, which Spark can neither sort nor hash.
    return [docs_df.selectExpr("*", "map('lang', lang) AS tags") for docs_df in dfs]


def test_deduplication_is_independent_of_input_order(both_orders):
    assert [
        [row.lang for row in deduplicate_by_id(docs_df).collect()]
        for docs_df in both_orders
    ] == [["fr"], ["fr"]]


def test_mix_sampling_and_truncation_are_independent_of_input_order(spark, both_orders):
    weights_df = create_literal_df(
        spark,
        [{"source": "web", "weight": 1.0}],
        build_schema(source=STRING, weight=DOUBLE),
    )
    mixes = [
        {
            row.lang: row.text
            for row in mixing.mix(docs_df, weights_df, share=0.5).collect()
        }
        for docs_df in both_orders
    ]
    assert sorted(mixes[0].values()) == ["one two", "one two three four"]
    assert mixes[0] == mixes[1]
