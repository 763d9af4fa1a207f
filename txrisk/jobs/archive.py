"""Jobs that populate and maintain the archive and alerts tables."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct

from txrisk.functions.numeric import is_probability
from txrisk.operators.deliveries import deduplicate_keep_last
from txrisk.operators.features import has_model_input, filter_usable, with_card_features
from txrisk.operators.rules import FALLBACK_VERSION
from txrisk.operators.scoring import FRAUD_THRESHOLD, Prediction, with_scores
from txrisk.schemas import ARCHIVE_ROW
from txrisk.session import materialize, release, run_concurrently, short_lived_scratch
from txrisk.sources.layouts import build_alert_rows, with_processed_timestamp
from txrisk.sources.tables import Table
from txrisk.sources.writes import Staging, append, recover_pending_writes, write_once


def score_table(
    transactions: DataFrame, prediction: Prediction | None = None
) -> DataFrame:
    """Score usable transactions using features computed in event order."""
    return with_scores(with_card_features(filter_usable(transactions)), prediction)


@short_lived_scratch()
def append_scored(
    scored: DataFrame, archive: Table, set_aside: Table, write_id: str | None = None
) -> list[str]:
    """Append scored transactions, quarantining those missing a required value. Return the new archive files."""

    def stage(staging: Staging) -> list[str]:
        complete_df, incomplete_df = _split_by_completeness(
            materialize(with_processed_timestamp(scored)), archive
        )
        archive_write, _ = run_concurrently(
            archive.spark,
            lambda: staging.add(archive, complete_df),
            lambda: staging.add(set_aside, incomplete_df),
        )
        return archive_write.files

    return write_once(archive, stage, write_id) or []


def upsert_scored(scored: DataFrame, archive: Table, set_aside: Table) -> DataFrame:
    """Upsert scored transactions. The latest delivery of each ID replaces its archived rows across all partitions.

    Returns each merged ``transaction_id`` with its ``outcome``, either ``updated`` or ``inserted``.
    """
    source_df = materialize(with_processed_timestamp(scored))
    complete_df, incomplete_df = _split_by_completeness(source_df, archive)
    latest_df = materialize(deduplicate_keep_last(complete_df))
    source_ids = latest_df.select("transaction_id")
    recover_pending_writes(archive)
    existing_ids = (
        archive.read()
        .select("transaction_id", lit("updated").alias("outcome"))
        .distinct()
    )
    outcomes_df = materialize(
        source_ids.join(existing_ids, "transaction_id", "left").fillna(
            {"outcome": "inserted"}
        )
    )
    updated_ids = outcomes_df.filter("outcome = 'updated'").select("transaction_id")

    def stage(staging: Staging) -> None:
        run_concurrently(
            archive.spark,
            lambda: staging.upsert(archive, latest_df, updated_ids),
            lambda: staging.upsert(
                set_aside, incomplete_df, incomplete_df.select("seq")
            ),
        )

    write_once(archive, stage)
    release(source_df)
    release(latest_df)
    return outcomes_df


def append_alerts(
    scored: DataFrame, alerts: Table, write_id: str | None = None
) -> None:
    """Append one alert for each flagged row."""
    append(alerts, with_processed_timestamp(build_alert_rows(scored)), write_id)


def needs_rescoring() -> Column:
    """Match archived rows that have the model's input features but are unscored or scored by the fallback rules."""
    return (
        (col("model_version") == FALLBACK_VERSION) | isnull("fraud_probability")
    ) & has_model_input()


@short_lived_scratch()
def rescore(
    archive: Table,
    alerts: Table,
    prediction: Prediction,
    threshold: float = FRAUD_THRESHOLD,
) -> list[str]:
    """Rescore eligible rows with a model and append alerts for newly flagged rows, in a single write.

    Only files containing eligible rows are rewritten. Returns the new files that contain only the rescored rows.
    """
    is_eligible = coalesce(needs_rescoring(), lit(False))
    probability = col("_answer")
    has_valid_score = coalesce(is_probability(probability), lit(False))
    updates = {
        "fraud_probability": probability,
        "is_fraud": probability >= threshold,
        "model_version": prediction.version,
    }

    def stage(staging: Staging) -> list[str]:
        affected_files = archive.files_where(is_eligible)
        existing_df = archive.read(affected_files)
        predictions_df = materialize(
            existing_df.filter(is_eligible).withColumn(
                "_answer", prediction.probability
            )
        )
        valid_df = predictions_df.filter(has_valid_score)
        unchanged_df = existing_df.filter(~is_eligible).unionByName(
            predictions_df.filter(~has_valid_score).drop("_answer")
        )
        previously_unflagged_df = valid_df.filter("is_fraud IS NOT TRUE").withColumns(
            updates
        )
        rescored_write, *_ = run_concurrently(
            archive.spark,
            lambda: staging.add(archive, valid_df.withColumns(updates)),
            lambda: staging.add(archive, unchanged_df, replacing=affected_files),
            lambda: staging.add(
                alerts,
                with_processed_timestamp(build_alert_rows(previously_unflagged_df)),
            ),
        )
        return rescored_write.files

    return write_once(archive, stage)


def deduplicate_archive(df: DataFrame) -> DataFrame:
    """Keep the earliest processed row per transaction ID and event time, breaking ties on the remaining columns."""
    key_cols = ["transaction_id", "event_ts"]
    sort_cols = dict.fromkeys(["processed_timestamp", *ARCHIVE_ROW.names, *df.columns])
    earliest_row = F.min(struct(*(name for name in sort_cols if name not in key_cols)))
    return (
        df.groupBy(*key_cols)
        .agg(earliest_row.alias("row"))
        .select(*key_cols, "row.*")
        .select(*df.columns)
    )


def compact(archive: Table, days: Iterable[date] | None = None) -> None:
    """Compact and deduplicate the given daily partitions (all by default). Concurrent appends are safe."""

    def stage(staging: Staging) -> None:
        files = archive.files(days)
        staging.add(archive, deduplicate_archive(archive.read(files)), replacing=files)

    write_once(archive, stage)


def _split_by_completeness(
    df: DataFrame, archive: Table
) -> tuple[DataFrame, DataFrame]:
    return df.filter(archive.layout.is_complete()), df.filter(
        ~archive.layout.is_complete()
    )
