"""CLI commands for running predefined queries and ad hoc SQL."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from txrisk.plans import (
    archive,
    evaluation,
    features,
    ingest,
    monitoring,
    scoring,
    streams,
    training,
)
from txrisk.sources.layouts import open_alerts, open_archive
from txrisk.sources.views import register_views

MAX_DISPLAY_ROWS = 100


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of :mod:`txrisk.plans` that take ``spark`` and ``data_dir``, keyed by name."""
    return {
        name: query_fn
        for module in (
            ingest,
            features,
            scoring,
            archive,
            training,
            evaluation,
            monitoring,
            streams,
        )
        for name, query_fn in inspect.getmembers(module, inspect.isfunction)
        if query_fn.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(query_fn).parameters)[:2] == ["spark", "data_dir"]
    }


def query(
    spark: SparkSession,
    *,
    name: str | None = None,
    data: str = ".",
    target: str | None = None,
) -> None:
    """Run a predefined query, and write the result to a new directory or show its first rows."""
    queries = discover_queries()
    if name is None:
        for query_name, query_fn in queries.items():
            print(f"{query_name:30} {inspect.getdoc(query_fn).splitlines()[0]}")
    elif name not in queries:
        raise ValueError(f"there is no query named {name}")
    else:
        _write_or_show(queries[name](spark, data), target)


def sql(
    spark: SparkSession,
    *,
    archive: str,
    statement: str,
    alerts: str | None = None,
    target: str | None = None,
) -> None:
    """Run SQL on the archive and alerts tables, and write the result to a new directory or show its first rows."""
    register_views(open_archive(spark, archive), open_alerts(spark, archive, alerts))
    _write_or_show(spark.sql(statement), target)


def _write_or_show(df: DataFrame, target: str | None) -> None:
    if target:
        df.write.parquet(target)
    else:
        df.show(MAX_DISPLAY_ROWS, truncate=False)
