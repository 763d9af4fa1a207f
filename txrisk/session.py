"""Spark session configuration and shared scratch storage for intermediate results."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from txrisk.sources.storage import Location

Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# These settings improve performance or log readability. They do not affect results.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.python.unix.domain.socket.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Defaults for streaming queries and related jobs, applied only where the session does not set a value.
JOB_DEFAULTS = {
    # The JVM does not JIT-compile larger methods, and whole-stage codegen for card features exceeds this limit.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Micro-batches are cached too briefly to justify the compression overhead.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # The final write blocks the next micro-batch, so avoid coalescing it into a few large tasks.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

_step_scratch_locations: ContextVar[list[Location]] = ContextVar("short_lived")
_materialized: WeakKeyDictionary[DataFrame, Location] = WeakKeyDictionary()


def build_session(
    app_name: str = "txrisk", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings, overridden by ``settings``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SESSION_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


@contextmanager
def job_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply any ``JOB_DEFAULTS`` that the session has not already set."""
    unset_keys = [key for key in JOB_DEFAULTS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, JOB_DEFAULTS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def checkpoint_root(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir is None and not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    checkpoint_dir = checkpoint_dir or tempfile.mkdtemp(prefix="txrisk-")
    if sc.getCheckpointDir() is None:
        # MLlib only truncates lineage if the checkpoint directory is also set on the SparkContext.
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create a scratch directory under the checkpoint root. By default it is kept until the application exits."""
    scratch_dir = Location.of(spark, checkpoint_root(spark)).add_temporary_folder(
        f"txrisk-{purpose}"
    )
    _step_scratch_locations.get([]).append(scratch_dir)
    return str(scratch_dir)


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """Delete scratch directories created in this block on exit, so they do not accumulate in long-running jobs."""
    scratch_dirs: list[Location] = []
    token = _step_scratch_locations.set(scratch_dirs)
    try:
        yield
    finally:
        _step_scratch_locations.reset(token)
        for scratch_dir in scratch_dirs:
            scratch_dir.discard()


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to a scratch table, which truncates lineage and survives executor loss."""
    return materialize_step(rows.sparkSession, lambda: rows)


def materialize_step(spark: SparkSession, step: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``step`` and delete any intermediate scratch tables it created."""
    scratch_dir = create_scratch_dir(spark, "rows")
    with short_lived_scratch():
        df = step()
        df.write.mode("append").parquet(scratch_dir)
    materialized_df = spark.read.schema(df.schema).parquet(scratch_dir)
    _materialized[materialized_df] = Location.of(spark, scratch_dir)
    return materialized_df


def release(rows: DataFrame) -> None:
    """Delete the scratch table of a materialized DataFrame that will not be read again. No-op for other DataFrames."""
    if rows in _materialized:
        _materialized.pop(rows).discard()


def create_literal_df(
    spark: SparkSession, rows: list[dict], schema: StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation via Arrow. Unlike a Python list, this needs no Python worker."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across several actions, and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, *jobs: Callable[[], Result], max_workers: int = 8
) -> list[Result]:
    """Run independent jobs concurrently and return their results. All jobs finish before any error is raised."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    return [future.result() for future in futures]
