"""Tests for message validation and decoding. The malformed payloads are synthetic."""

import json
import math
import random

import pytest
from pyspark.sql.functions import col, lit, octet_length

from tests.brute_force import reference_route
from tests.builders import (
    ABSENT,
    CARD,
    at,
    make_event_json,
    messages,
    micros,
    transaction,
    transactions,
)
from tests.helpers import assert_matches_sql, collect_sorted_rows
from txrisk.operators import messages as ops
from txrisk.operators.contract import Contract
from txrisk.plans import ingest, ingest_sql
from txrisk.sources import kafka
from txrisk.sources.datasets import load_transactions


def make_event_with_amount(raw_amount):
    return make_event_json(amount=123456).replace("123456", raw_amount)


PAYLOADS_BY_ROUTE = {
    "valid": [
        make_event_json(),
        make_event_json(device_id=ABSENT),
        make_event_json(device_id=""),
        make_event_json(amount=0.01),
        make_event_json(amount=42),
        make_event_with_amount("4.2E1"),
        make_event_with_amount("1" + "0" * 60),
        make_event_json(card_id=CARD.upper()),
        make_event_json(location={"latitude": 90, "longitude": -180}),
        f" \t\r\n{make_event_json()}\n",
        '{"amount": "first", ' + make_event_json()[1:],
        make_event_json().replace('"amount"', '"\\u0061mount"'),
        make_event_json(merchant_id="\U0001f6d2\n" * 50_000),
        make_event_json(timestamp="2024-02-29 23:59:59"),
        make_event_json(timestamp="2026-06-14T06:00:00.1234567890123+23:59"),
    ],
    "bad_utf8": [
        b"\xff\xfe",
        make_event_json().encode("utf-16"),
        b'"\xed\xa0\x80"',
        b'"\xc0\xaf"',
        b'"\xe2\x82',
    ],
    "bad_json": [
        "",
        " ",
        "{unquoted",
        make_event_json()[:-1],
        make_event_json().replace('"', "'"),
        "\ufeff" + make_event_json(),
        make_event_json() + " x",
        make_event_json() + make_event_json(),
        make_event_json() + "]",
        make_event_json() + ', "x"]',
        make_event_json() + ",1",
        make_event_json()[:-1] + ",}",
        '"open',
        "[" * 50_000,
        make_event_with_amount("NaN"),
        make_event_with_amount("Infinity"),
        make_event_with_amount("012"),
        make_event_json().replace("bakery", "bak\tery"),
    ],
    "schema": [
        "null",
        "[]",
        "7",
        f"[{make_event_json()}]",
        json.dumps(make_event_json()),
        make_event_json(amount=ABSENT),
        make_event_json(amount=0),
        make_event_json(amount="42.5"),
        make_event_json(amount=True),
        make_event_with_amount("1e999"),
        make_event_json(merchant_id=7),
        make_event_json(device_id=None),
        make_event_json(card_id="card-1"),
        make_event_json(card_id=CARD + "\n"),
        make_event_json(merchant_category="Dining"),
        make_event_json(location={"latitude": 90.0001, "longitude": 0}),
        make_event_json(location={"latitude": 0}),
        make_event_json(location={"latitude": 0, "longitude": 0, "altitude": 3}),
        make_event_json(tip=1),
        make_event_json(
            **{"\ud800": 1, "\ud801": 2, "\\ud800\udc00": 3, "\\ud800\udc01": 4}
        ),
        make_event_with_amount('{"a":' * 990 + "1" + "}" * 990),
        make_event_json()[:-1] + ', "amount": -1}',
        make_event_json(amount=0, timestamp="soon"),
    ],
    "bad_timestamp": [
        make_event_json(timestamp=text)
        for text in (
            "soon",
            "",
            "2026-06-14",
            "06:00:00",
            "2026-02-30T06:00:00Z",
            "2026-06-14T24:00:00Z",
            "2026-06-14T06:00:60Z",
            "2026-06-14T06:00:00.Z",
            "2026-06-14T06:00:00+0100",
            "2026-06-14T06:00:00+24:00",
            "2026-06-14t06:00:00z",
            "2026-06-14T06:00:00Z\n",
            "0000-06-14T06:00:00Z",
        )
    ],
}


def decode_payloads(spark, payloads, contract=None):
    return ops.decode(messages(spark, payloads), contract or Contract.bundled())


@pytest.mark.parametrize("route", PAYLOADS_BY_ROUTE)
def test_payloads_are_assigned_expected_route(spark, route):
    routed_rows = collect_sorted_rows(
        decode_payloads(spark, PAYLOADS_BY_ROUTE[route]), "payload", "route"
    )
    assert len(routed_rows) == len(PAYLOADS_BY_ROUTE[route])
    assert [row for row in routed_rows if row[1] != route] == []


def test_fuzzed_payload_routes_match_reference_implementation(spark):
    rng = random.Random(0)
    fuzz_tokens = [
        character.encode()
        for character in '{}[]",:\\/-+.eE0199 \t\n\x00\x0c\x7fTZ\u0663\u00a0'
    ]
    fuzz_tokens += [b"\xc3", b"null", b"\\u0041", b"//", b""]
    payloads = []
    for _ in range(20_000):
        payload = bytearray(
            make_event_json(timestamp="2026-12-30T19:50:50.5+01:30").encode()
        )
        for _ in range(rng.randint(1, 2)):
            start = rng.randrange(len(payload) + 1)
            payload[start : start + rng.choice([0, 1, 1, 2])] = rng.choice(fuzz_tokens)
        payloads.append(bytes(payload))
    routed_rows = collect_sorted_rows(
        decode_payloads(spark, payloads), "payload", "route"
    )
    assert [row for row in routed_rows if row[1] != reference_route(row[0])] == []
    assert {route for _, route in routed_rows} == set(PAYLOADS_BY_ROUTE)


def test_dead_letters_preserve_raw_payloads_and_exclude_valid_transactions(spark):
    invalid_payloads = [
        payload
        for route, payloads in PAYLOADS_BY_ROUTE.items()
        if route != "valid"
        for payload in payloads
    ]
    decoded_df = decode_payloads(spark, invalid_payloads + PAYLOADS_BY_ROUTE["valid"])
    dead_letter_rows = collect_sorted_rows(
        ops.dead_letters(decoded_df), "seq", "payload"
    )
    assert dead_letter_rows == collect_sorted_rows(
        messages(spark, invalid_payloads), "seq", "payload"
    )
    assert ops.get_valid_transactions(decoded_df).count() == len(
        PAYLOADS_BY_ROUTE["valid"]
    )


def test_violations_are_complete_and_sorted(spark):
    cases = {
        "[1]": ["root:type"],
        make_event_json(location=None): ["location:type"],
        make_event_json(amount=ABSENT, Amount=3): ["amount:required", "root:unknown"],
        make_event_json(card_id=5, merchant_category=5): [
            "card_id:type",
            "merchant_category:type",
        ],
        make_event_json(card_id="x", amount=-1): ["amount:range", "card_id:pattern"],
        make_event_json(merchant_category="x"): ["merchant_category:enum"],
        make_event_json(location={"latitude": 91, "x": 0}): [
            "location.latitude:range",
            "location.longitude:required",
            "location:unknown",
        ],
    }
    assert collect_sorted_rows(
        decode_payloads(spark, cases), "seq", "violations"
    ) == list(enumerate(cases.values()))


def test_timestamps_are_parsed_to_utc(spark):
    cases = {
        "2026-06-14T06:00:00Z": 0,
        "2026-06-14 06:00:00": 0,
        "2026-06-14T11:30:00+05:30": 0,
        "2026-06-13T22:00:00.25-08:00": 0.25,
        "2026-06-14T05:30:00-00:30": 0,
        "2026-06-14T06:00:00.123456999Z": 0.123456,
    }
    parsed_rows = collect_sorted_rows(
        decode_payloads(spark, [make_event_json(timestamp=text) for text in cases]),
        "seq",
        "event_ts",
    )
    assert parsed_rows == list(enumerate(map(micros, cases.values())))


def test_strings_are_unescaped_and_otherwise_unchanged(spark):
    merchant_id = ' Caf\u00e9 e\u0301 "\\ \n\x00 \U0001f6d2 '
    payloads = [
        make_event_json(merchant_id=merchant_id, device_id=""),
        make_event_json(merchant_id="null", device_id=ABSENT),
    ]
    actual = collect_sorted_rows(
        decode_payloads(spark, payloads), "seq", "merchant_id", "device_id"
    )
    assert actual == [(0, merchant_id, ""), (1, "null", None)]


def test_unpaired_surrogate_decodes_to_replacement_character(spark):
    payload = make_event_json(merchant_id="\ud800 \U0001f6d2 \\ud800 \udc00\ud800")
    assert collect_sorted_rows(decode_payloads(spark, [payload]), "merchant_id") == [
        ("\ufffd \U0001f6d2 \\ud800 \ufffd\ufffd",)
    ]


def test_encode_decode_round_trip_preserves_rows(spark):
    rows = [
        transaction(
            1,
            0.000001,
            amount=0.1 + 0.2,
            merchant_id='"\\\u2028\U0001f6d2',
            device_id=None,
        ),
        transaction(
            2, 59.999999, amount=1e300, place=(-90.0, 180.0), transaction_id=""
        ),
    ]
    source_df = transactions(spark, rows)
    decoded_df = ops.get_valid_transactions(
        ops.decode(ops.encode(source_df, "test"), Contract.bundled())
    )
    assert collect_sorted_rows(decoded_df) == collect_sorted_rows(source_df)


def test_encode_decode_round_trip_rejects_contract_violations(spark):
    invalid_cases = [{"amount": math.nan}, {"amount": math.inf}, {"place": (None, 1.0)}]
    invalid_cases += [{"event_ts": None}, {"card_id": f" {CARD}"}]
    source_df = transactions(
        spark,
        [transaction(seq, **overrides) for seq, overrides in enumerate(invalid_cases)],
    )
    assert ops.get_valid_transactions(
        ops.decode(ops.encode(source_df, "test"), Contract.bundled())
    ).isEmpty()


def test_published_messages_decode_to_publishable_rows(spark, data_dir):
    published_df = ingest.publish_transactions(spark, data_dir)
    assert collect_sorted_rows(
        published_df.select("fraud_type", "producer").distinct()
    ) == [("none", "batch-publisher")]
    sent_df = published_df.select(
        "seq", col("transaction_id").alias("listed_id"), col("payload").cast("binary")
    )
    decoded_df = ops.decode(sent_df, Contract.bundled()).filter(
        "listed_id = transaction_id"
    )
    sql = f"SELECT * EXCLUDE (ingest_ts) FROM ({ingest_sql.PUBLISHABLE_TRANSACTIONS})"
    assert_matches_sql(decoded_df.select("seq", *ops.PAYLOAD_PATHS), sql, data_dir)
    assert decoded_df.count() == published_df.count()


def test_detects_route_changes_between_contracts(spark):
    payloads = [
        make_event_json(transaction_id=CARD),
        make_event_json(),
        make_event_json(transaction_id=CARD, merchant_category="pharmacy"),
    ]
    changes_df = ops.find_route_changes(
        messages(spark, payloads),
        Contract.bundled(),
        Contract.bundled("transaction_proposed"),
    )
    assert collect_sorted_rows(changes_df) == [
        (1, "valid", "schema"),
        (2, "schema", "valid"),
    ]


def test_additional_json_schema_keywords_are_enforced(spark):
    rules = {
        "tries": {"type": "integer", "exclusiveMinimum": 0, "exclusiveMaximum": 4},
        "odd.key": {
            "type": "string",
            "minLength": 2,
            "maxLength": 3,
            "pattern": "[$]$",
        },
    }
    payloads = [
        make_event_json(tries=2.0, **{"odd.key": "5$"}),
        make_event_json(tries=2.5),
        make_event_json(tries=4),
        make_event_json(**{"odd.key": "$abc"}),
    ]
    violations = collect_sorted_rows(
        decode_payloads(spark, payloads, Contract({"properties": rules})),
        "seq",
        "violations",
    )
    assert violations == [
        (0, None),
        (1, ["tries:type"]),
        (2, ["tries:range"]),
        (3, ["odd.key:length", "odd.key:pattern"]),
    ]


def test_incomplete_transactions_are_rejected_under_permissive_contract(spark):
    routes = collect_sorted_rows(
        decode_payloads(
            spark, [make_event_json(), make_event_json(card_id=ABSENT)], Contract({})
        ),
        "seq",
        "route",
    )
    assert routes == [(0, "valid"), (1, "incomplete")]


@pytest.mark.parametrize(
    "rules",
    [{"oneOf": []}, {"enum": [1]}, {"additionalProperties": {"type": "string"}}, True],
)
def test_contract_rejects_unsupported_rules(rules):
    with pytest.raises(ValueError, match="amount"):
        Contract({"properties": {"amount": rules}})


def test_missing_contract_file_raises_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Contract.load(spark, tmp_path / "nothing.json")


def test_messages_round_trip_through_kafka_records(spark):
    sent_df = decode_payloads(spark, [make_event_json(), b"\xff"])
    kafka_metadata = {
        "partition": lit(3),
        "offset": octet_length("value").cast("long"),
        "timestamp": lit(at(0)),
    }
    records_df = kafka.to_records(sent_df).withColumns(kafka_metadata)
    assert collect_sorted_rows(records_df, "key") == [(None,), (CARD,)]
    received_df = kafka.from_records(records_df)
    assert collect_sorted_rows(
        received_df, "payload", "attributes"
    ) == collect_sorted_rows(sent_df, "payload", "attributes")
    assert collect_sorted_rows(received_df, "seq") == [
        (2**16 + 3,),
        (len(make_event_json()) * 2**16 + 3,),
    ]


def test_json_exceeding_parser_limits_is_routed_as_bad_json(spark):
    payloads = [
        make_event_with_amount("1." + "0" * 1_200),
        make_event_json(**{"k" * 60_000: 1}),
        "[" * 1_000 + "]" * 1_000,
    ]
    decoded_df = ops.decode(messages(spark, payloads), Contract.bundled())
    assert collect_sorted_rows(decoded_df, "route", "payload") == sorted(
        ("bad_json", payload.encode()) for payload in payloads
    )


def test_kafka_records_are_keyed_by_seq_with_reason_header(spark):
    notifications_df = spark.createDataFrame(
        [(1, b"", "bad_json"), (2, b"{}", None)],
        "seq long, payload binary, reason string",
    )
    expected = [
        ("1", b"", [{"key": "reason", "value": b"bad_json"}]),
        ("2", b"{}", None),
    ]
    assert (
        collect_sorted_rows(kafka.to_records_keyed_by_seq(notifications_df)) == expected
    )


def test_publisher_validation_matches_decoder_validation(spark, data_dir):
    encoded_df = ops.with_message(load_transactions(spark, data_dir), "test")
    accepted_df = encoded_df.filter(ops.satisfies_contract(Contract.bundled()))
    decoded_df = ops.decode(encoded_df.select("seq", "payload"), Contract.bundled())
    assert (
        collect_sorted_rows(accepted_df, "seq")
        == collect_sorted_rows(decoded_df.filter(ops.is_valid()), "seq")
        != collect_sorted_rows(encoded_df, "seq")
    )
