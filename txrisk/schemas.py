"""Explicit input and output schemas. Schema inference is never used."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``columns``."""
    base_fields = [field for schema in base_schemas for field in schema.fields]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


CARD_FEATURES = build_schema(
    tx_count_10m=LONG, tx_sum_10m=DOUBLE, impossible_travel=LONG
)

# Model input features, in the column order used by both training and scoring.
MODEL_INPUT = build_schema(build_schema(amount=DOUBLE), CARD_FEATURES)

SCORE = build_schema(fraud_probability=DOUBLE, is_fraud=BOOLEAN, model_version=STRING)

# ``seq`` is the delivery's sequence number in arrival order, and ``ingest_ts`` is its arrival time.
DELIVERY = build_schema(seq=LONG, ingest_ts=TIMESTAMP)

MESSAGE = build_schema(
    DELIVERY,
    payload=BINARY,
    attributes=build_schema(fraud_type=STRING, producer=STRING),
)

DEAD_LETTER = build_schema(MESSAGE, reason=STRING, violations=ArrayType(STRING))

TRANSACTION_FIELDS = build_schema(
    transaction_id=STRING,
    event_ts=TIMESTAMP,
    card_id=STRING,
    amount=DOUBLE,
    merchant_id=STRING,
    merchant_category=STRING,
    location_latitude=DOUBLE,
    location_longitude=DOUBLE,
    device_id=STRING,
)

# Flattened transaction schema used by all operators.
TRANSACTION = build_schema(DELIVERY, TRANSACTION_FIELDS)

# Nested schema of the typed transactions that producers publish.
NESTED_TRANSACTION = build_schema(
    DELIVERY,
    transaction_id=STRING,
    event_ts=TIMESTAMP,
    card_id=STRING,
    amount=DOUBLE,
    merchant_id=STRING,
    merchant_category=STRING,
    location=build_schema(latitude=DOUBLE, longitude=DOUBLE),
    device_id=STRING,
)

ARCHIVE_ROW = build_schema(
    TRANSACTION_FIELDS, SCORE, CARD_FEATURES, processed_timestamp=TIMESTAMP
)

ALERT = build_schema(
    transaction_id=STRING,
    event_ts=TIMESTAMP,
    card_id=STRING,
    amount=DOUBLE,
    merchant_id=STRING,
    fraud_probability=DOUBLE,
    processed_timestamp=TIMESTAMP,
)

FEATURE_ROW = build_schema(
    build_schema(seq=LONG, transaction_id=STRING, event_ts=TIMESTAMP, card_id=STRING),
    MODEL_INPUT,
)

# One transaction retained in card state. ``is_last`` marks the latest arrival, which gives the card's last location.
CARD_HISTORY = build_schema(
    card_id=STRING,
    event_ts=TIMESTAMP,
    amount=DOUBLE,
    location_latitude=DOUBLE,
    location_longitude=DOUBLE,
    is_last=BOOLEAN,
)

# The full state of one card. Timestamps are Unix epoch microseconds.
CARD_STATE = build_schema(
    card_id=STRING,
    times=ArrayType(LONG),
    amounts=ArrayType(DOUBLE),
    last_lat=DOUBLE,
    last_lon=DOUBLE,
    last_time=LONG,
)

LABEL_EVENT = build_schema(
    label_id=LONG, transaction_id=STRING, label=INT, origin=STRING, labeled_ts=TIMESTAMP
)

EXAMPLE = build_schema(build_schema(example_id=LONG), MODEL_INPUT, label=INT)

LABELLED_TRANSACTION = build_schema(
    build_schema(transaction_id=STRING, event_ts=TIMESTAMP), MODEL_INPUT, label=INT
)

# One complete binary tree: internal nodes in level order, then leaf values (log-odds) from left to right.
TREE = build_schema(
    tree_id=LONG,
    model_version=STRING,
    split_features=ArrayType(INT),
    thresholds=ArrayType(DOUBLE),
    leaf_values=ArrayType(DOUBLE),
)

ACKNOWLEDGEMENT = build_schema(seq=LONG, ack_ts=TIMESTAMP, worker=STRING)

ENDPOINT_CALL = build_schema(
    call_id=LONG,
    seq=LONG,
    called_ts=TIMESTAMP,
    model_version=STRING,
    http_status=INT,
    latency_ms=DOUBLE,
    response=STRING,
)

METRIC_SAMPLE = build_schema(
    sample_id=LONG,
    environment=STRING,
    metric_type=STRING,
    resource_name=STRING,
    series=STRING,
    sample_ts=TIMESTAMP,
    reading=DOUBLE,
)

LOG_ENTRY = build_schema(
    log_id=LONG,
    log_ts=TIMESTAMP,
    environment=STRING,
    resource_type=STRING,
    job_name=STRING,
    severity=STRING,
    text_payload=STRING,
)
