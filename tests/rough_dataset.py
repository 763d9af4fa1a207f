"""A small synthetic dataset of schema-valid edge cases: nulls, NaN, ties, duplicates and a hot key."""

import math
import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tests.builders import ABSENT, CARD, LISBON, OTHER_CARD, TOKYO, make_event_json
from txrisk.sources.datasets import TABLE_SCHEMAS

# Live and archive timestamps both start twenty minutes before midnight, so they span a date boundary.
LIVE_START = datetime(2025, 3, 10, 23, 40, tzinfo=UTC)
HISTORY_START = datetime(2025, 2, 28, 23, 40, tzinfo=UTC)
BEFORE_1970 = datetime(1969, 12, 31, 23, 59, tzinfo=UTC)
NOT_FINITE = (math.nan, math.inf, -math.inf)
SIZE = 300


class EdgeCaseRowFactory(random.Random):
    """Random row generator. Each method named after a table builds one row of that table from a row number."""

    def mostly(self, default, *edge_cases):
        return self.choice(edge_cases) if self.random() < 0.12 else default

    def moment(self, start):
        return start + timedelta(
            seconds=10 * self.randrange(240),
            microseconds=self.mostly(0, 1, -1, 500_000),
        )

    def card(self):
        return self.mostly(
            self.choice([CARD, CARD, OTHER_CARD]),
            CARD.upper(),
            "",
            " ",
            "é",
            "\U0001f4b3",
            "￮",
        )

    def name(self):
        return self.choice(
            ["pending", f"t{self.randrange(120)}", f"T{self.randrange(120)}"]
        )

    def amount(self):
        return self.mostly(
            self.randrange(1, 40_000) / 100, 0.0, -7.0, 300.0, 1000.0, 1e9, *NOT_FINITE
        )

    def place(self):
        return self.mostly(
            LISBON, TOKYO, TOKYO, (90.0, 180.0), (-500.0, 0.0), (math.nan, 0.0)
        )

    def features(self):
        return {
            "tx_count_10m": self.mostly(self.randint(1, 9), None, 0, -1),
            "tx_sum_10m": self.mostly(self.amount() * 2, None, 500.0),
            "impossible_travel": self.mostly(0, 1, 1, None, 2),
        }

    def transactions(self, number):
        location = dict(zip(("latitude", "longitude"), self.place(), strict=True))
        return {
            "seq": number - 5,
            "ingest_ts": self.moment(LIVE_START),
            "transaction_id": self.mostly(self.name(), None, ""),
            "event_ts": self.mostly(
                self.moment(LIVE_START), None, self.moment(HISTORY_START), BEFORE_1970
            ),
            "card_id": self.mostly(self.card(), None),
            "amount": self.mostly(self.amount(), None),
            "merchant_id": self.mostly("m-1", None, ""),
            "merchant_category": self.mostly("retail", None, "Retail"),
            "location": self.mostly(location, None, {"latitude": 1.0}),
            "device_id": self.mostly("till", None),
        }

    def messages(self, number):
        payload = make_event_json(
            transaction_id=self.mostly(self.name(), CARD),
            timestamp=self.mostly(
                self.moment(LIVE_START).isoformat(),
                "soon",
                "9999-12-30T00:00:00Z",
                "1600-01-01 00:00:00",
            ),
            card_id=self.card(),
            amount=self.amount(),
            location=dict(zip(("latitude", "longitude"), self.place(), strict=True)),
            device_id=self.mostly("till", None, ABSENT),
        )
        attributes = {
            "fraud_type": self.mostly("none", None, "rapid_burst", ""),
            "producer": self.mostly("pos", None),
        }
        return {
            "seq": number,
            "ingest_ts": self.moment(LIVE_START),
            "payload": self.mostly(
                payload.encode(), b"", b"\xff", b"[]", payload.encode()[:-9]
            ),
            "attributes": self.mostly(attributes, None),
        }

    def message_acks(self, _):
        return {
            "seq": self.choice([7, self.randrange(-9, SIZE), self.randrange(SIZE)]),
            "ack_ts": self.moment(LIVE_START),
        }

    def endpoint_calls(self, number):
        return {
            "call_id": number,
            "seq": self.choice([7, self.randrange(SIZE), self.randrange(SIZE)]),
            "called_ts": self.moment(LIVE_START),
            "model_version": self.mostly("hosted", ""),
            "http_status": self.mostly(200, None, 429, 500),
            "latency_ms": self.mostly(self.uniform(1, 60), None, *NOT_FINITE),
            "response": self.mostly(
                f'{{"predictions": [{self.uniform(-0.1, 1.1)}]}}', None, "", "[0.9]"
            ),
        }

    def tx_archive(self, _):
        latitude, longitude = self.place()
        return {
            "transaction_id": self.name(),
            "event_ts": self.mostly(
                self.moment(HISTORY_START), self.moment(LIVE_START), HISTORY_START
            ),
            "card_id": self.card(),
            "amount": self.amount(),
            "merchant_id": self.choice(["m-1", "m-2"]),
            "merchant_category": self.mostly("retail", ""),
            "location_latitude": latitude,
            "location_longitude": longitude,
            "device_id": self.mostly(f"till-{self.randrange(60)}", None, "", CARD),
            "fraud_probability": self.mostly(
                self.randrange(101) / 100, None, 0.0, 1.0, 1.5, *NOT_FINITE
            ),
            "is_fraud": self.choice([True, False, None]),
            "model_version": self.choice(
                ["gbt-1", "local-heuristic-fallback", "unknown", None]
            ),
            **self.features(),
            "processed_timestamp": self.mostly(
                self.moment(HISTORY_START), HISTORY_START
            ),
        }

    def fraud_labels(self, number):
        label_fields = {
            "label": self.mostly(self.randrange(2), None, 2),
            "origin": self.choice(["review", None]),
        }
        return {
            "label_id": number,
            "transaction_id": self.name(),
            "labeled_ts": self.moment(LIVE_START),
            **label_fields,
        }

    def training_examples(self, number):
        label = self.mostly(self.randrange(2), None, -1)
        return {
            "example_id": number,
            "amount": self.mostly(self.amount(), None),
            **self.features(),
            "label": label,
        }

    def model_trees(self, number):
        n_splits = self.choice([0, 1, 3, 4, 7])
        return {
            "tree_id": number,
            "model_version": self.mostly("other", "gbt-3", "gbt-4"),
            "split_features": self.choices(range(4), k=n_splits),
            "thresholds": self.choices([1.0, 3.0, 300.0], k=n_splits),
            "leaf_values": [self.gauss(0, 0.7) for _ in range(n_splits + 1)],
        }

    def metric_samples(self, number):
        metric, threshold = self.choice(
            [("system_lag", 60), ("undelivered_messages", 10_000)]
        )
        return {
            "sample_id": number,
            "environment": self.mostly("prod", "Prod"),
            "metric_type": self.mostly(metric, "publish_count", "cpu_utilization"),
            "resource_name": self.mostly("scorer", ""),
            "series": self.choice("ab"),
            "sample_ts": self.moment(LIVE_START),
            "reading": self.mostly(
                threshold * self.choice([0.5, 1.0, 2.0, 3.0]), None, *NOT_FINITE
            ),
        }

    def worker_logs(self, number):
        failure_messages = ["x\nSCHEMA validation FAILED", "json decoding failed"]
        near_miss_messages = ["JSON  decoding failed", "ſchema validation failed"]
        return {
            "log_id": number,
            "log_ts": self.moment(LIVE_START),
            "environment": "prod",
            "resource_type": self.mostly("stream_step", "launcher"),
            "job_name": self.choice(["scorer", "", None]),
            "text_payload": self.choice([*failure_messages, *near_miss_messages, None]),
        }


def write_dataset(output_dir, size=SIZE, seed=0):
    """Write each table as Parquet with ``size`` rows, plus exact duplicates where the table allows them."""
    factory = EdgeCaseRowFactory(seed)
    for table_name, schema in TABLE_SCHEMAS.items():
        rows = [getattr(factory, table_name)(number) for number in range(size)]
        if table_name not in (
            "transactions",
            "messages",
            "training_examples",
            "model_trees",
        ):
            rows += rows[:30] + rows[:1] * 20
        factory.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(schema)),
            f"{output_dir}/{table_name}.parquet",
        )
    return str(output_dir)
