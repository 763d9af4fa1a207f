"""A directory-based model registry holding every saved version and a release log of when each takes effect."""

from __future__ import annotations

import json
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_micros

from txrisk.functions.clock import from_micros, to_utc
from txrisk.models.trees import Tree, TreeEnsemble
from txrisk.schemas import STRING, TIMESTAMP, TREE, build_schema
from txrisk.session import create_literal_df
from txrisk.sources.storage import Location
from txrisk.sources.tables import Layout, Table
from txrisk.sources.writes import append, recover_pending_writes

MIN_EFFECTIVE_FROM = datetime.min.replace(tzinfo=UTC)

TREES_LAYOUT = Layout(TREE)
RELEASES_LAYOUT = Layout(
    build_schema(
        effective_from=TIMESTAMP,
        model_version=STRING,
        reason=STRING,
        recorded_at=TIMESTAMP,
    )
)


class Release(NamedTuple):
    """A release log entry: ``model_version`` scores rows arriving from ``effective_from`` until the next release."""

    effective_from: datetime
    model_version: str
    reason: str


@dataclass(frozen=True)
class ModelStore:
    """Storage for models, releases and reports. Both tables are append-only, so rollback is always possible."""

    trees: Table
    release_log: Table
    reports: Location

    @classmethod
    def create(cls, spark: SparkSession, model_dir: str) -> ModelStore:
        """Open a model directory, creating it if it does not exist."""
        Table.create(spark, f"{model_dir}/trees", TREES_LAYOUT)
        Table.create(spark, f"{model_dir}/releases", RELEASES_LAYOUT)
        return cls.open(spark, model_dir)

    @classmethod
    def open(cls, spark: SparkSession, model_dir: str) -> ModelStore:
        """Open a model directory, failing if it does not exist."""
        return cls(
            Table.open(spark, f"{model_dir}/trees", TREES_LAYOUT),
            Table.open(spark, f"{model_dir}/releases", RELEASES_LAYOUT),
            Location.of(spark, f"{model_dir}/reports"),
        )

    def versions(self) -> list[str]:
        """List all saved model versions."""
        return _list_versions(self.trees.read())

    def load(self, version: str) -> TreeEnsemble:
        """Load one model version. An unknown version returns an empty model that always predicts NaN."""
        return TreeEnsemble.load(self.trees.read(), version)

    def save(self, trees: list[Tree], version: str | None = None) -> str:
        """Save a model under a new version name, timestamp-based by default, and return that name."""
        version = version or make_version_name(datetime.now(UTC))
        rows = [
            {"tree_id": index, "model_version": version, **tree._asdict()}
            for index, tree in enumerate(trees)
        ]
        self.add(create_literal_df(self.trees.spark, rows, TREE))
        return version

    def add(self, trees: DataFrame) -> None:
        """Import a table of trees, raising ``ValueError`` if any of its versions already exists."""
        recover_pending_writes(self.trees)
        conflicting_versions = _list_versions(
            trees.join(self.trees.read(), "model_version", "left_semi")
        )
        if conflicting_versions:
            raise ValueError(f"already saved: {', '.join(conflicting_versions)}")
        append(self.trees, trees)

    def add_report(self, version: str, report: dict) -> None:
        """Write a model's evaluation report to ``reports/VERSION.json``."""
        self.reports.add_text(
            f"{quote(version, safe='')}.json", json.dumps(report, indent=2)
        )

    def release(
        self,
        version: str,
        effective_from: datetime = MIN_EFFECTIVE_FROM,
        reason: str = "released",
    ) -> None:
        """Release a version for serving. Running streams pick it up in their next micro-batch."""
        append(
            self.release_log,
            self.release_entry(Release(to_utc(effective_from), version, reason)),
        )

    def release_entry(self, release: Release) -> DataFrame:
        """Build a single-row DataFrame for the release log."""
        entry = {**release._asdict(), "recorded_at": datetime.now(UTC)}
        return create_literal_df(
            self.release_log.spark, [entry], RELEASES_LAYOUT.schema
        )

    def releases(self) -> list[Release]:
        """Return all releases in ascending order of ``effective_from``, breaking ties by ``recorded_at``."""
        columns = (
            unix_micros("effective_from"),
            unix_micros("recorded_at"),
            "model_version",
            "reason",
        )
        entries = sorted(self.release_log.read().select(*columns).collect())
        return [
            Release(from_micros(start), version, reason)
            for start, _, version, reason in entries
        ]


def make_version_name(timestamp: datetime) -> str:
    """Build a version name that sorts chronologically."""
    return f"gbt-{to_utc(timestamp):%Y%m%d-%H%M%S-%f}"


def _list_versions(trees: DataFrame) -> list[str]:
    return sorted(row[0] for row in trees.select("model_version").distinct().collect())
