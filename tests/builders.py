"""Test data builders. All cards, devices, merchants and payloads are synthetic."""

import json
import random
from datetime import UTC, datetime, timedelta

from txrisk import schemas
from txrisk.session import create_literal_df, create_scratch_dir
from txrisk.sources.feed import Feed
from txrisk.sources.writes import append

START = datetime(2026, 6, 14, 6, tzinfo=UTC)
CARD = "aaaaaaaa-1111-2222-3333-bbbbbbbbbbbb"
OTHER_CARD = "cccccccc-4444-5555-6666-dddddddddddd"
LISBON = (38.7223, -9.1393)
TOKYO = (35.6762, 139.6503)
ABSENT = object()


def at(seconds):
    return START + timedelta(seconds=seconds)


def micros(seconds):
    return int(START.timestamp()) * 1_000_000 + round(seconds * 1_000_000)


def make_df(spark, rows, schema):
    """Build a DataFrame from dicts, ignoring keys outside the schema and filling missing columns with null."""
    return create_literal_df(spark, list(rows), schema)


def transaction(seq, seconds=0, amount=10.0, place=LISBON, card_id=CARD, **others):
    """Build a flat transaction with event time ``at(seconds)`` and ingestion time ``at(seq)``."""
    return {
        "seq": seq,
        "ingest_ts": at(seq),
        "transaction_id": f"t{seq}",
        "event_ts": at(seconds),
        "card_id": card_id,
        "amount": amount,
        "merchant_id": "m-bakery",
        "merchant_category": "dining",
        "location_latitude": place[0],
        "location_longitude": place[1],
        "device_id": "till-1",
        **others,
    }


def transactions(spark, rows):
    return make_df(spark, rows, schemas.TRANSACTION)


def make_archive_row(seq, seconds=0, **others):
    """Build an archive row scored as non-fraudulent by the heuristic rules."""
    row = transaction(seq, seconds)
    features = {"tx_count_10m": 1, "tx_sum_10m": 10.0, "impossible_travel": 0}
    score = {
        "fraud_probability": 0.01,
        "is_fraud": False,
        "model_version": "local-heuristic-fallback",
    }
    return {
        **row,
        **features,
        **score,
        "processed_timestamp": at(seconds + 1),
        **others,
    }


def make_archive_df(spark, rows):
    return make_df(spark, rows, schemas.ARCHIVE_ROW)


def make_label_row(label_id, transaction_id, label, seconds=0, origin="review"):
    return {
        "label_id": label_id,
        "transaction_id": transaction_id,
        "label": label,
        "origin": origin,
        "labeled_ts": at(seconds),
    }


def make_lag_sample(job, seconds, reading):
    return {
        "metric_type": "system_lag",
        "resource_name": job,
        "sample_ts": at(seconds),
        "reading": reading,
    }


def sample(sample_id, metric, seconds, reading, **others):
    tags = {
        "environment": "prod",
        "resource_name": "queue",
        "series": "zone-1",
        **others,
    }
    return {
        "sample_id": sample_id,
        "metric_type": metric,
        "sample_ts": at(seconds),
        "reading": reading,
        **tags,
    }


def make_log_entry(log_id, seconds, text, job_name="job"):
    tags = {"environment": "prod", "resource_type": "stream_step", "job_name": job_name}
    return {"log_id": log_id, "log_ts": at(seconds), "text_payload": text, **tags}


def make_feed(spark, schema=schemas.TRANSACTION, order=("seq",)):
    return Feed.at(spark, create_scratch_dir(spark, "feed"), schema, order)


def append_to_feed(feed, rows):
    append(feed, make_df(feed.spark, rows, feed.layout.schema))


def make_event_json(**overrides):
    """Serialize a valid event to JSON after applying field overrides. Set a field to ``ABSENT`` to omit it."""
    fields = {
        "transaction_id": "t-1",
        "timestamp": "2026-06-14T06:00:00Z",
        "card_id": CARD,
        "amount": 12.5,
        "merchant_id": "m-bakery",
        "merchant_category": "dining",
        "location": {"latitude": LISBON[0], "longitude": LISBON[1]},
        "device_id": "till-1",
        **overrides,
    }
    return json.dumps(
        {key: value for key, value in fields.items() if value is not ABSENT}
    )


def make_message(seq, payload, fraud_type="none"):
    data = payload.encode() if isinstance(payload, str) else payload
    attributes = {"fraud_type": fraud_type, "producer": "pos"}
    return {"seq": seq, "ingest_ts": at(seq), "payload": data, "attributes": attributes}


def message_for(row):
    """Build a message from a flat transaction."""
    location = {
        "latitude": row["location_latitude"],
        "longitude": row["location_longitude"],
    }
    fields = {name: row[name] for name in ("transaction_id", "card_id", "amount")}
    return make_message(
        row["seq"],
        make_event_json(
            timestamp=row["event_ts"].isoformat(), location=location, **fields
        ),
    )


def messages(spark, payloads):
    return make_df(
        spark,
        [make_message(seq, payload) for seq, payload in enumerate(payloads)],
        schemas.MESSAGE,
    )


def generate_skewed_transactions(size, seed):
    """Generate transactions covering feature edge cases: a hot key, timestamp ties, gaps, late and future events."""
    rng = random.Random(seed)
    cards = (
        [CARD] * 6
        + [OTHER_CARD] * 2
        + [f"{digit * 8}-0000-0000-0000-{digit * 12}" for digit in "123"]
    )
    rows, now = [], 0.0
    for seq in range(size):
        now += rng.choice([0, 0, 0.5, 0.5, 1, 5, 20, 30]) + (
            600 if rng.random() < 0.01 else 0
        )
        event_time_offset = (
            rng.choice([-1, -30, -600, -601, -5000, 700]) if rng.random() < 0.08 else 0
        )
        place = rng.choice([LISBON] * 8 + [(LISBON[0] + 0.004, LISBON[1]), TOKYO])
        amount = rng.choice([rng.randint(1, 9000) / 100] * 8 + [350.0, 1200.0, 0.0213])
        rows.append(
            transaction(
                seq,
                now + event_time_offset,
                amount,
                place,
                rng.choice(cards),
                ingest_ts=at(now),
            )
        )
    return rows
