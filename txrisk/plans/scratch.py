"""Scratch tables for queries whose jobs write output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txrisk.models.store import ModelStore
from txrisk.session import create_scratch_dir
from txrisk.sources.layouts import ARCHIVE_NAME, ScoringOutputs
from txrisk.sources.tables import Layout, Table
from txrisk.sources.writes import append


def create_scratch_table(
    spark: SparkSession, layout: Layout, df: DataFrame | None = None
) -> Table:
    """Create a scratch table, populated from ``df`` if provided."""
    table = Table.create(spark, create_scratch_dir(spark, "table"), layout)
    if df is not None:
        append(table, df)
    return table


def create_scratch_outputs(spark: SparkSession) -> ScoringOutputs:
    """Create empty archive, alerts and dead-letter tables."""
    output_dir = create_scratch_dir(spark, "outputs")
    return ScoringOutputs.create(
        spark, f"{output_dir}/{ARCHIVE_NAME}", f"{output_dir}/dead_letters"
    )


def create_scratch_store(spark: SparkSession) -> ModelStore:
    """Create an empty model store."""
    return ModelStore.create(spark, create_scratch_dir(spark, "models"))
