"""Champion/challenger model promotion: retrain as labels arrive, promote better models and roll back worse ones."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, count_if, posexplode

from txrisk.functions.clock import to_utc, timestamp_literal
from txrisk.models.boosting import BoostingConfig, bin_examples, fit
from txrisk.models.scorers import predict_with_ensemble
from txrisk.models.store import ModelStore, Release, make_version_name
from txrisk.operators.evaluation import roc_auc
from txrisk.operators.labels import has_valid_label, build_training_examples
from txrisk.operators.rules import FALLBACK_VERSION, rule_probability
from txrisk.schemas import DOUBLE, LONG, STRING, TIMESTAMP, build_schema
from txrisk.session import create_literal_df, materialize
from txrisk.sources.tables import Layout, Table
from txrisk.sources.writes import Staging, recover_pending_writes, write_once

log = logging.getLogger(__name__)

PROMOTED = "promoted"
ROLLED_BACK = "rolled_back"
KEPT = "kept"
POSTPONED = "postponed"

DECISION_LOG_LAYOUT = Layout(
    build_schema(
        decided_at=TIMESTAMP,
        action=STRING,
        serving_version=STRING,
        test_frauds=LONG,
        test_genuine=LONG,
        champion=STRING,
        champion_auc=DOUBLE,
        challenger=STRING,
        challenger_auc=DOUBLE,
        predecessor=STRING,
        predecessor_auc=DOUBLE,
    )
)


class PromotionDecision(NamedTuple):
    """One row of the decision log. ``serving_version`` is the version served after the decision."""

    decided_at: datetime
    action: str
    serving_version: str
    test_frauds: int
    test_genuine: int
    champion: str
    champion_auc: float | None = None
    challenger: str | None = None
    challenger_auc: float | None = None
    predecessor: str | None = None
    predecessor_auc: float | None = None


@dataclass(frozen=True)
class PromotionPolicy:
    """Criteria for comparing models on labels from the last ``test_period``, with at least ``min_per_class`` per class.

    The serving model is replaced only by a model whose ROC AUC is higher by more than ``margin``.
    """

    test_period: timedelta = timedelta(days=7)
    min_per_class: int = 10
    margin: float = 0.002
    boosting: BoostingConfig = BoostingConfig()


@dataclass(frozen=True, eq=False)
class PromotionCycle:
    """Select the model to serve from ``as_of``, using only the labels available at that time.

    A challenger is trained on labels received before the test period. The challenger, the champion and the champion's
    predecessor are then evaluated on transactions first labelled during that period.
    """

    archive: DataFrame
    verdicts: DataFrame
    store: ModelStore
    as_of: datetime
    policy: PromotionPolicy = PromotionPolicy()

    @property
    def challenger(self) -> str:
        """The version name of the model trained in this cycle."""
        return make_version_name(self.as_of)

    def run(self, decision_log: Table) -> None:
        """Make the promotion decision and commit it with any resulting release. Rerunning a cycle is a no-op."""
        recover_pending_writes(self.store.trees)

        def stage_writes(staging: Staging) -> None:
            decision = self._decide()
            log.info("%s", decision)
            staging.add(
                decision_log,
                create_literal_df(
                    decision_log.spark, [decision._asdict()], DECISION_LOG_LAYOUT.schema
                ),
            )
            if decision.action in (PROMOTED, ROLLED_BACK):
                release = Release(
                    decision.decided_at, decision.serving_version, decision.action
                )
                staging.add(self.store.release_log, self.store.release_entry(release))

        write_once(self.store.release_log, stage_writes, f"cycle-{self.challenger}")

    def prepare(self) -> bool:
        """Train the challenger if needed, or return False if the test set is too small. Independent of past decisions."""
        if min(self._test_sizes) < max(self.policy.min_per_class, 1):
            return False
        if self.challenger not in self.store.versions():
            train_df = materialize(
                build_training_examples(
                    self.archive, self._known(self.as_of - self.policy.test_period)
                )
            )
            self.store.save(
                fit(bin_examples(train_df), self.policy.boosting), self.challenger
            )
        return True

    def _decide(self) -> PromotionDecision:
        decided_at = to_utc(self.as_of)
        *predecessors, champion = get_rollback_chain(
            [r for r in self.store.releases() if r.effective_from <= decided_at]
        )
        if not self.prepare():
            return PromotionDecision(
                decided_at, POSTPONED, champion, *self._test_sizes, champion
            )

        candidates = [self.challenger, *predecessors[-1:]]
        auc = self._served_auc([champion, *candidates])
        best_version = max(candidates, key=auc.get)
        if auc[best_version] <= auc[champion] + self.policy.margin:
            action, best_version = KEPT, champion
        else:
            action = PROMOTED if best_version == self.challenger else ROLLED_BACK
        comparison_fields = (
            value
            for version in (champion, *candidates)
            for value in (version, auc[version])
        )
        return PromotionDecision(
            decided_at, action, best_version, *self._test_sizes, *comparison_fields
        )

    def _known(self, cutoff: datetime) -> DataFrame:
        return self.verdicts.filter(
            has_valid_label() & (col("labeled_ts") < timestamp_literal(cutoff))
        )

    @cached_property
    def _test_rows(self) -> DataFrame:
        train_ids_df = (
            self._known(self.as_of - self.policy.test_period)
            .select("transaction_id")
            .distinct()
        )
        labelled_df = build_training_examples(self.archive, self._known(self.as_of))
        return materialize(
            labelled_df.join(train_ids_df, "transaction_id", "left_anti")
        )

    @cached_property
    def _test_sizes(self) -> tuple[int, int]:
        return self._test_rows.agg(
            count_if(col("label") == 1), count_if(col("label") == 0)
        ).first()

    def _served_auc(self, versions: list[str]) -> dict[str, float]:
        """Compute each version's ROC AUC, falling back to the rules for null predictions as serving does."""
        probabilities = (
            coalesce(
                predict_with_ensemble(self.store.load(version), version).probability,
                rule_probability(),
            )
            for version in versions
        )
        scored_df = self._test_rows.select(
            "label", array(*probabilities).alias("answers")
        )
        scored_df = scored_df.select(
            "label", posexplode("answers").alias("entrant", "fraud_probability")
        )
        return {
            versions[row.entrant]: row.auc
            for row in roc_auc(scored_df, ["entrant"]).collect()
        }


def get_rollback_chain(releases: list[Release]) -> list[str]:
    """Return the rollback targets, starting with the rule-based fallback, followed by the serving version."""
    chain = [FALLBACK_VERSION]
    for release in releases:
        if release.model_version in chain:
            del chain[chain.index(release.model_version) :]
        chain.append(release.model_version)
    return chain
