"""Select a job's scorer from a single config value."""

from __future__ import annotations

from urllib.parse import urlsplit

from pyspark.sql import SparkSession

from txrisk.models.endpoint import HttpTransport, predict_with_endpoint
from txrisk.models.scorers import (
    Scorer,
    is_placeholder,
    make_version_scorer,
    make_release_scorer,
    rules_only,
)
from txrisk.models.store import ModelStore

RELEASED = "released"

# Spark redacts settings with "token" in their name from its logs.
TOKEN_CONF_KEY = "spark.txrisk.endpoint.token"


def choose_scorer(
    spark: SparkSession,
    model: str,
    model_dir: str | None,
    arrival_time: str = "ingest_ts",
) -> Scorer:
    """Return the scorer for ``model``: a placeholder, an endpoint URL, ``released``, or a version in ``model_dir``."""
    if is_placeholder(model):
        return rules_only
    url = urlsplit(model)
    if url.scheme in ("http", "https"):
        token = spark.conf.get(TOKEN_CONF_KEY, None)
        transport = HttpTransport(
            model, {"Authorization": f"Bearer {token}"} if token else {}
        )
        return lambda rows: predict_with_endpoint(
            transport, f"{url.hostname}{url.path}"
        )
    if model_dir is None:
        raise ValueError(f"a model folder is needed to serve {model}")
    if model == RELEASED:
        return make_release_scorer(ModelStore.open(spark, model_dir), arrival_time)
    return make_version_scorer(
        lambda: ModelStore.open(spark, model_dir).trees.read(), model
    )
