"""Scoring with a remote model endpoint.

The protocol is JSON: a request of ``{"instances": [[amount, count, sum, travel], ...]}`` returns
``{"predictions": [...]}`` with one entry per instance. On any failure, the affected rows get no prediction and fall
back to rule-based scoring.
"""

from __future__ import annotations

import json
import logging
import random
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from email.utils import parsedate_to_datetime
from http import HTTPStatus
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql.functions import arrow_udf, lit, try_parse_json

from txrisk.functions.reuse import evaluate_once
from txrisk.operators.scoring import Prediction, reply_probability
from txrisk.schemas import MODEL_INPUT

log = logging.getLogger(__name__)


class EndpointResponse(NamedTuple):
    """The result of an endpoint call. ``status`` is ``None`` if no response was received."""

    status: int | None
    body: bytes = b""
    retry_after_s: float = 0.0


# Sends a request body and returns the fields of an ``EndpointResponse``, the last of which is optional. May raise.
Transport = Callable[[bytes], tuple]

# The endpoint rejected something in the payload, so smaller requests may succeed.
PAYLOAD_REJECTED_STATUSES = (
    HTTPStatus.BAD_REQUEST,
    HTTPStatus.REQUEST_ENTITY_TOO_LARGE,
    HTTPStatus.UNPROCESSABLE_ENTITY,
)


@dataclass(frozen=True)
class HttpTransport:
    """A transport that POSTs to a URL with any required authorisation headers."""

    url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout_s: float = 2.0

    def __call__(self, body: bytes) -> EndpointResponse:
        request = urllib.request.Request(
            self.url, body, {"Content-Type": "application/json", **self.headers}
        )
        try:
            with urllib.request.urlopen(request, timeout=self.timeout_s) as response:
                return EndpointResponse(response.status, response.read())
        except urllib.error.HTTPError as error:
            return EndpointResponse(
                error.code,
                error.read(),
                _parse_retry_after(error.headers.get("Retry-After", "")),
            )


@dataclass(frozen=True)
class RetryPolicy:
    """Batching, retry and circuit breaker settings.

    Throttled requests are retried indefinitely. Other retryable failures are limited to ``attempts`` tries. After
    ``max_failures`` consecutive failed requests the circuit opens, and the task stops calling for ``rest_s`` seconds.
    """

    batch_size: int = 500
    attempts: int = 5
    first_wait_s: float = 0.05
    max_wait_s: float = 2.0
    max_failures: int = 3
    rest_s: float = 30.0


class EndpointClient:
    """A per-task endpoint client with batching, retries and a circuit breaker."""

    def __init__(self, transport: Transport, policy: RetryPolicy):
        self._transport = transport
        self._policy = policy
        self._failures = 0
        self._resting_until = 0.0
        self._answered: tuple | None = None

    def predict(self, instances: Sequence[tuple]) -> list[str | None]:
        """Return each instance's prediction as JSON text, or ``None``. Instances are deduplicated before sending."""
        distinct = list(dict.fromkeys(instances))
        batch_size = self._policy.batch_size
        predictions = {}
        for start in range(0, len(distinct), batch_size):
            predictions.update(self._ask(distinct[start : start + batch_size]))
        return [predictions.get(instance) for instance in instances]

    def _ask(self, instances: list[tuple]) -> dict[tuple, str]:
        if time.monotonic() < self._resting_until:
            return {}
        status, body, _ = self._post(instances)
        # An endpoint that only rejects some rows is still healthy, so rejections do not trip the circuit breaker.
        rejected = status in PAYLOAD_REJECTED_STATUSES or (
            status == HTTPStatus.INTERNAL_SERVER_ERROR and self._is_up(instances)
        )
        self._failures = (
            0 if status == HTTPStatus.OK or rejected else self._failures + 1
        )
        if self._failures >= self._policy.max_failures:
            log.warning(
                "the endpoint seems to be down, so the rules will score for %s s",
                self._policy.rest_s,
            )
            self._resting_until = time.monotonic() + self._policy.rest_s
        if rejected and len(instances) > 1:
            middle = len(instances) // 2
            return self._ask(instances[:middle]) | self._ask(instances[middle:])
        return _match_predictions(instances, body) if status == HTTPStatus.OK else {}

    def _is_up(self, instances: list[tuple]) -> bool:
        """Distinguish a poison row from an outage by probing with a known-good row, or else the first and last rows."""
        probes = (
            [self._answered]
            if self._answered
            else dict.fromkeys((instances[0], instances[-1]))
        )
        return any(self._send([probe]).status == HTTPStatus.OK for probe in probes)

    def _post(self, instances: list[tuple]) -> EndpointResponse:
        """Send a request, retrying 429, 5xx and transport errors with exponential backoff. Respects ``Retry-After``."""
        attempts_left = self._policy.attempts
        backoff_s = self._policy.first_wait_s
        while True:
            response = self._send(instances)
            if response.status != HTTPStatus.TOO_MANY_REQUESTS:
                attempts_left -= 1
                if attempts_left <= 0 or (
                    response.status
                    and response.status < HTTPStatus.INTERNAL_SERVER_ERROR
                ):
                    return response
            time.sleep(
                max(response.retry_after_s, backoff_s * random.uniform(0.75, 1.0))
            )
            backoff_s = min(2 * backoff_s, self._policy.max_wait_s)

    def _send(self, instances: list[tuple]) -> EndpointResponse:
        try:
            response = EndpointResponse(
                *self._transport(json.dumps({"instances": instances}).encode())
            )
        except Exception:
            return EndpointResponse(None)
        if response.status == HTTPStatus.OK:
            self._answered = instances[0]
        return response


def predict_with_endpoint(
    transport: Transport, version: str, policy: RetryPolicy | None = None
) -> Prediction:
    """Score rows by calling an endpoint from the executors."""
    policy = policy or RetryPolicy()

    @arrow_udf("string")
    def call_endpoint(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        client = EndpointClient(transport, policy)
        for features in batches:
            instances = list(
                zip(*(column.to_pylist() for column in features), strict=True)
            )
            yield pa.array(client.predict(instances), pa.string())

    response = try_parse_json(call_endpoint.asNondeterministic()(*MODEL_INPUT.names))
    return Prediction(evaluate_once(response, reply_probability), lit(version))


def _parse_retry_after(retry_after: str) -> float:
    """Parse a ``Retry-After`` header (seconds or an HTTP date) into a delay in seconds, or 0 if it is invalid."""
    if retry_after.isdecimal():
        return float(retry_after)
    try:
        return max(parsedate_to_datetime(retry_after).timestamp() - time.time(), 0.0)
    except ValueError:
        return 0.0


def _match_predictions(instances: list[tuple], body: bytes) -> dict[tuple, str]:
    try:
        predictions = json.loads(body)["predictions"]
    except (ValueError, KeyError, TypeError, RecursionError):
        return {}
    if not isinstance(predictions, list) or len(predictions) != len(instances):
        return {}
    return dict(zip(instances, map(json.dumps, predictions), strict=True))
