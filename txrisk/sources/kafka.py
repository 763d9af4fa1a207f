"""Kafka source and sink for messages. Requires Spark's ``spark-sql-kafka`` package on the classpath."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    shiftleft,
    struct,
    try_element_at,
    try_validate_utf8,
    when,
)

from txrisk.schemas import MESSAGE

SCHEME = "kafka://"
ATTRIBUTES = MESSAGE["attributes"].dataType.names
PARTITION_BITS = 16
RECORDS_PER_BATCH = 5_000_000


def is_topic(address: str) -> bool:
    """Return whether an address has the form ``kafka://SERVERS/TOPIC``."""
    return address.startswith(SCHEME)


def read_topic(
    spark: SparkSession, address: str, records_per_batch: int = RECORDS_PER_BATCH
) -> DataFrame:
    """Stream a topic as messages, starting from the earliest offsets."""
    servers, topic = address.removeprefix(SCHEME).split("/")
    reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
    reader = reader.options(
        startingOffsets="earliest",
        includeHeaders=True,
        maxOffsetsPerTrigger=records_per_batch,
    )
    return from_records(reader.load(subscribe=topic))


def write_topic(records: DataFrame, address: str) -> None:
    """Write records with ``key``, ``value`` and ``headers`` columns to a topic, with at-least-once delivery."""
    servers, topic = address.removeprefix(SCHEME).split("/")
    records.write.format("kafka").option("kafka.bootstrap.servers", servers).save(
        topic=topic
    )


def from_records(records: DataFrame) -> DataFrame:
    """Map Kafka records to messages. ``seq`` is unique, and orders each card's messages if they are keyed by card."""

    def extract_header(name: str) -> Column:
        last_header = try_element_at(
            F.filter("headers", lambda header: header["key"] == name), lit(-1)
        )
        return try_validate_utf8(last_header["value"].cast("string")).alias(name)

    return records.select(
        (shiftleft("offset", PARTITION_BITS) + col("partition")).alias("seq"),
        col("timestamp").alias("ingest_ts"),
        coalesce("value", lit(b"")).alias("payload"),
        struct(*map(extract_header, ATTRIBUTES)).alias("attributes"),
    )


def to_records(decoded_df: DataFrame) -> DataFrame:
    """Map decoded messages to Kafka sink records, keyed by card and with the attributes as headers."""
    headers = (
        struct(
            lit(name).alias("key"),
            col("attributes")[name].cast("binary").alias("value"),
        )
        for name in ATTRIBUTES
    )
    return decoded_df.select(
        col("card_id").alias("key"),
        col("payload").alias("value"),
        array(*headers).alias("headers"),
    )


def to_records_keyed_by_seq(df: DataFrame) -> DataFrame:
    """Map alerts or dead letters to Kafka records keyed by ``seq``, so that consumers can deduplicate redeliveries."""
    reason_header = struct(
        lit("reason").alias("key"), col("reason").cast("binary").alias("value")
    )
    headers = when(col("reason").isNotNull(), array(reason_header)).alias("headers")
    return df.select(
        col("seq").cast("string").alias("key"), col("payload").alias("value"), headers
    )
