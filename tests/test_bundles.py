"""Tests that bundled rows round-trip unchanged through the grouped card state operator."""

import math
from dataclasses import replace
from decimal import Decimal

from pyspark.sql.types import ArrayType, DecimalType

from tests.builders import make_feed, append_to_feed, transaction
from txrisk.plans.scratch import create_scratch_table
from txrisk.schemas import (
    BINARY,
    BOOLEAN,
    DOUBLE,
    LONG,
    STRING,
    TRANSACTION,
    build_schema,
)
from txrisk.sources.tables import Layout
from txrisk.streaming.card_state import start_feature_job


def run_bundled_stream(spark, options, rows, schema=TRANSACTION):
    """Run the feature job with two card groups. Return the finished query and its input and output DataFrames."""
    feed = make_feed(spark, schema)
    table = create_scratch_table(spark, Layout(schema))
    append_to_feed(feed, rows)
    grouped_options = replace(options, card_groups=2)
    query = start_feature_job(
        feed.stream(),
        table,
        lambda batch_df, staging: staging.add(table, batch_df),
        grouped_options,
    )
    query.awaitTermination()
    return query, feed.read(), table.read()


def test_transactions_round_trip_without_json_serialization(spark, options, capsys):
    query, input_df, output_df = run_bundled_stream(
        spark, options, [transaction(seq, card_id=str(seq % 7)) for seq in range(50)]
    )
    query.explain()
    plan = capsys.readouterr().out
    assert "FlatMapGroupsInPandasWithState" in plan
    assert "json" not in plan.lower()
    assert sorted(output_df.collect()) == sorted(input_df.collect())


def test_primitive_and_nested_columns_round_trip_unchanged(spark, options):
    column_types = {
        "big": LONG,
        "ratio": DOUBLE,
        "flag": BOOLEAN,
        "note": STRING,
        "raw": BINARY,
        "fee": DecimalType(20, 2),
    }
    column_types |= {"tags": ArrayType(STRING), "origin": build_schema(name=STRING)}
    values = [
        (
            2**63 - 1,
            math.nan,
            True,
            "寿\0",
            b"\xff",
            Decimal("123456789012345678.91"),
            ["a", None],
            {"name": "a"},
        ),
        (-(2**63), -0.0, False, "", b"", Decimal(0), [], {"name": None}),
        (None,) * len(column_types),
    ]
    rows = [
        transaction(seq, **dict(zip(column_types, values[seq % 3], strict=True)))
        for seq in range(6)
    ]
    rows[3]["card_id"], rows[4]["event_ts"], rows[5]["amount"] = None, None, math.inf
    _, input_df, output_df = run_bundled_stream(
        spark, options, rows, build_schema(TRANSACTION, **column_types)
    )
    assert repr(output_df.orderBy("seq").collect()) == repr(
        input_df.orderBy("seq").collect()
    )
