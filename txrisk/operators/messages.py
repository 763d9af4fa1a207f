"""Convert between raw queue messages and typed transactions, in batch or streaming. Malformed payloads never raise."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    split,
    struct,
    substring,
    timestamp_micros,
    to_json,
    try_parse_json,
    try_validate_utf8,
    unix_micros,
    when,
)

from txrisk.functions.clock import MINUTE, timestamp_literal
from txrisk.functions.numeric import all_of
from txrisk.functions.reuse import evaluate_once, with_pushdown_barrier
from txrisk.functions.strict_json import get_json_field, with_json
from txrisk.operators.contract import SEPARATOR, Contract
from txrisk.schemas import DOUBLE, MESSAGE, TRANSACTION

VALID = "valid"

# Maps each transaction column to its JSON path in the payload.
PAYLOAD_PATHS = {
    "transaction_id": ("transaction_id",),
    "event_ts": ("timestamp",),
    "card_id": ("card_id",),
    "amount": ("amount",),
    "merchant_id": ("merchant_id",),
    "merchant_category": ("merchant_category",),
    "location_latitude": ("location", "latitude"),
    "location_longitude": ("location", "longitude"),
    "device_id": ("device_id",),
}

# ISO 8601 with a full date and time. The first group captures everything except the UTC offset.
ISO_TIMESTAMP_PATTERN = r"^((?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?)(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?\z"
JSON_WRITE_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
    "timeZone": "UTC",
    "ignoreNullFields": "true",
}


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, truncated to microseconds; null if invalid. A missing offset means UTC."""
    local_ts = concat(
        regexp_extract(text, ISO_TIMESTAMP_PATTERN, 1), lit("Z")
    ).try_cast("timestamp")
    sign = substring(text, -6, 1)
    minutes = substring(text, -5, 2).try_cast("long") * 60 + substring(
        text, -2, 2
    ).try_cast("long")
    offset = when(sign == "+", minutes).when(sign == "-", -minutes).otherwise(0)
    return timestamp_micros(unix_micros(local_ts) - offset * MINUTE)


def decode(messages: DataFrame, contract: Contract) -> DataFrame:
    """Add each message's ``route``, its ``violations`` and, if it is valid, its transaction fields.

    The route is the first match among ``bad_utf8``, ``bad_json``, ``schema``, ``bad_timestamp`` and ``valid``.
    An additional route, ``incomplete``, occurs only if the contract makes required transaction fields optional.
    """
    routed = with_pushdown_barrier(
        _parse_and_validate(messages, _codes=contract), "route", _route("_codes")
    )
    violations = when(col("route") == "schema", split("_codes", SEPARATOR)).alias(
        "violations"
    )
    fields = [when(is_valid(), col(name)).alias(name) for name in PAYLOAD_PATHS]
    return routed.select(*messages.columns, "route", violations, *fields)


def is_valid() -> Column:
    """Return whether a decoded message contains a valid transaction."""
    return col("route") == VALID


def clear_valid_payloads(decoded: DataFrame) -> DataFrame:
    """Null out valid messages' payload and attributes before a shuffle or write, as only dead letters need them."""
    return decoded.withColumns(
        {name: when(~is_valid(), col(name)) for name in ("payload", "attributes")}
    )


def get_valid_transactions(decoded: DataFrame) -> DataFrame:
    """Return the transactions from valid messages."""
    return decoded.filter(is_valid()).select(*TRANSACTION.names)


def dead_letters(decoded: DataFrame) -> DataFrame:
    """Return rejected messages unmodified, with the rejection reason and any contract violations."""
    return decoded.filter(~is_valid()).select(
        *MESSAGE.names, col("route").alias("reason"), "violations"
    )


def encode(
    transactions: DataFrame, producer: str, fraud_type: str = "none"
) -> DataFrame:
    """Serialize transactions as messages without validating them; use :func:`decode` to validate."""
    return with_message(transactions, producer, fraud_type).select(*MESSAGE.names)


def with_message(
    transactions: DataFrame, producer: str, fraud_type: str = "none"
) -> DataFrame:
    """Add the ``payload`` and ``attributes`` of each transaction's message."""
    location = struct(
        col("location_latitude").alias("latitude"),
        col("location_longitude").alias("longitude"),
    )
    payload_struct = struct(
        "transaction_id",
        col("event_ts").alias("timestamp"),
        "card_id",
        "amount",
        "merchant_id",
        "merchant_category",
        location.alias("location"),
        "device_id",
    )
    attributes = struct(
        lit(fraud_type).alias("fraud_type"), lit(producer).alias("producer")
    )
    payload = to_json(payload_struct, JSON_WRITE_OPTIONS).cast("binary")
    return transactions.withColumns({"payload": payload, "attributes": attributes})


def satisfies_contract(contract: Contract) -> Column:
    """Return whether :func:`decode` would accept the output of :func:`with_message` as valid.

    The payload is known to be a single JSON object and the typed fields are already available, so this only checks
    the required fields, the contract rules and that the year has four digits.
    """
    violations = evaluate_once(
        try_parse_json(col("payload").cast("string")), contract.violations
    )
    has_valid_year = col("event_ts").between(
        timestamp_literal(datetime.min), timestamp_literal(datetime.max)
    )
    return coalesce(
        _has_required_fields() & has_valid_year & (violations == ""), lit(False)
    )


def find_route_changes(
    messages: DataFrame, current: Contract, proposed: Contract
) -> DataFrame:
    """Find messages that the two contracts route differently. Each payload is parsed only once."""
    validated = _parse_and_validate(messages, _old_codes=current, _new_codes=proposed)
    routes = struct(
        _route("_old_codes").alias("old_route"), _route("_new_codes").alias("new_route")
    )
    return (
        with_pushdown_barrier(validated, "routes", routes)
        .select("seq", "routes.*")
        .filter("old_route != new_route")
    )


def _parse_and_validate(messages: DataFrame, **contracts: Contract) -> DataFrame:
    """Parse each payload, extract the available fields, and add a violations column for each contract."""
    document = col("_document")
    with_text = messages.withColumn(
        "_text", try_validate_utf8(col("payload").cast("string"))
    )
    parsed_columns = {
        "_is_utf8": col("_text").isNotNull(),
        "_is_json": document.isNotNull(),
        **{name: contract.violations(document) for name, contract in contracts.items()},
        **{
            name: get_json_field(
                document,
                *path,
                kind="double" if TRANSACTION[name].dataType == DOUBLE else "string",
            )
            for name, path in PAYLOAD_PATHS.items()
        },
    }
    # evaluate_once also keeps this projection out of whole-stage codegen, which would generate a single method too
    # large for the JVM to JIT-compile and run at half the speed.
    parsed_columns["event_ts"] = evaluate_once(
        parsed_columns["event_ts"], parse_timestamp
    )
    return with_json(with_text, "_document", col("_text")).withColumns(parsed_columns)


def _has_required_fields() -> Column:
    return all_of(
        col(name).isNotNull() for name in PAYLOAD_PATHS if name != "device_id"
    )


def _route(violations_col: str) -> Column:
    return (
        when(~col("_is_utf8"), "bad_utf8")
        .when(~col("_is_json"), "bad_json")
        .when(col(violations_col) != "", "schema")
        .when(col("event_ts").isNull(), "bad_timestamp")
        .when(~_has_required_fields(), "incomplete")
        .otherwise(VALID)
    )
