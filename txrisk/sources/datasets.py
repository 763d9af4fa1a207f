"""Read inputs from individual paths or from a dataset directory containing one ``NAME.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from txrisk import schemas
from txrisk.sources.feed import read_feed
from txrisk.sources.storage import Location
from txrisk.sources.tables import TableError, read_column_types

TABLE_SCHEMAS = {
    "transactions": schemas.NESTED_TRANSACTION,
    "messages": schemas.MESSAGE,
    "message_acks": schemas.ACKNOWLEDGEMENT,
    "endpoint_calls": schemas.ENDPOINT_CALL,
    "tx_archive": schemas.ARCHIVE_ROW,
    "fraud_labels": schemas.LABEL_EVENT,
    "training_examples": schemas.EXAMPLE,
    "model_trees": schemas.TREE,
    "metric_samples": schemas.METRIC_SAMPLE,
    "worker_logs": schemas.LOG_ENTRY,
}


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one table of the dataset with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def load_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed transactions and flatten them to the schema that operators expect."""
    return _flatten_transactions(load(spark, data_dir, "transactions"))


def read_input(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the columns of ``schema`` from Parquet. Missing columns raise ``TableError`` instead of reading as null."""
    column_types = read_column_types(spark, Location.of(spark, path))
    missing_columns = [name for name in schema.names if name not in column_types]
    if missing_columns:
        raise TableError(f"{path} lacks the columns {', '.join(missing_columns)}")
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def read_transactions(spark: SparkSession, path: str) -> DataFrame:
    """Read a table of transactions whose location is either nested or flat."""
    return _flatten_transactions(
        read_input(spark, path, _detect_transaction_schema(spark, path))
    )


def stream_transactions(spark: SparkSession, path: str) -> DataFrame:
    """Stream a feed of transactions whose location is either nested or flat."""
    return _flatten_transactions(
        read_feed(spark, path, _detect_transaction_schema(spark, path))
    )


def _detect_transaction_schema(spark: SparkSession, path: str) -> StructType:
    is_nested = "location" in read_column_types(spark, Location.of(spark, path))
    return schemas.NESTED_TRANSACTION if is_nested else schemas.TRANSACTION


def _flatten_transactions(df: DataFrame) -> DataFrame:
    if "location" in df.columns:
        location_fields = ("latitude", "longitude")
        df = df.withColumns(
            {f"location_{field}": col("location")[field] for field in location_fields}
        )
    return df.select(*schemas.TRANSACTION.names)
