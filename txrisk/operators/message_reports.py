"""Reports on decoded messages: rejections by producer and by minute, and detection rates by fraud type."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, octet_length

from txrisk.functions.clock import minute_start, utc_date
from txrisk.functions.numeric import safe_divide
from txrisk.operators.arrival import with_arrival_features
from txrisk.operators.features import FEATURE_INPUT_COLUMNS
from txrisk.operators.messages import is_valid
from txrisk.operators.scoring import with_scores
from txrisk.session import materialize


def sender_attribute(name: str) -> Column:
    """Return a message attribute set by the producer, defaulting to ``unknown``."""
    return coalesce(col("attributes")[name], lit("unknown")).alias(name)


def count_rejections_by_producer(decoded: DataFrame) -> DataFrame:
    """Compute the count, size and share of rejected messages by ingest date, producer and reason."""
    by_route = decoded.groupBy(
        utc_date("ingest_ts").alias("ingest_date"),
        sender_attribute("producer"),
        "route",
    ).agg(
        count("*").alias("rejected"),
        F.sum(octet_length("payload")).alias("rejected_bytes"),
        F.min("seq").alias("first_seq"),
    )
    return (
        by_route.withColumn(
            "sent",
            F.sum("rejected").over(Window.partitionBy("ingest_date", "producer")),
        )
        .filter(~is_valid())
        .withColumnRenamed("route", "reason")
        .withColumn("rejected_share", col("rejected") / col("sent"))
    )


def count_rejections_by_minute(decoded: DataFrame) -> DataFrame:
    """Count rejected messages by ingest minute and reason."""
    by_reason = decoded.filter(~is_valid()).groupBy(
        minute_start("ingest_ts"), col("route").alias("reason")
    )
    return by_reason.agg(count("*").alias("failures"))


def compute_detection_rates(decoded: DataFrame) -> DataFrame:
    """Compute the rule-based detection rate for each producer-tagged fraud type, using arrival-order features."""
    messages = materialize(
        decoded.select(sender_attribute("fraud_type"), "route", *FEATURE_INPUT_COLUMNS)
    )
    predictions = with_scores(
        with_arrival_features(messages.filter(is_valid()))
    ).select("fraud_type", "is_fraud")
    outcomes = predictions.unionByName(
        messages.filter(~is_valid()).select("fraud_type"), allowMissingColumns=True
    )
    scored_count = count("is_fraud")
    flagged_count = count_if("is_fraud")
    return outcomes.groupBy("fraud_type").agg(
        count("*").alias("sent"),
        scored_count.alias("scored"),
        flagged_count.alias("flagged"),
        safe_divide(flagged_count, scored_count).alias("flagged_share"),
    )
