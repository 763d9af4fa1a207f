"""Detect and redact personally identifiable information (PII) using weak supervision.

Regex, gazetteer and context labelers vote on every candidate span. Spark counts the vote patterns over the whole
corpus, and expectation-maximisation estimates each labeler's reliability from their agreement. The resulting soft
labels train a classifier that also uses a span's word shape and context words, and makes the final prediction.

Emails, IP addresses, card numbers and international phone numbers that pass validation are the base kinds. They
are always reported and serve as known positives for the estimates. All other kinds are scored by the classifier.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    get,
    inline_outer,
    length,
    lit,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from txrisk.llm.pii_labelers import (
    PII_KINDS,
    LABELERS,
    PII_PREFILTER_PATTERN,
    CandidateSpan,
    find_candidates,
)
from txrisk.llm.text import Columns, TextBatch, with_text_columns
from txrisk.llm.weak_labels import LabelModel, SparseLogistic
from txrisk.schemas import DOUBLE, INT, LONG, STRING, build_schema
from txrisk.session import materialize

BASE_KINDS = tuple(kind.name for kind in PII_KINDS if kind.base)
MAX_EXAMPLES = 50_000
MIN_PROBABILITY = 0.6
NUM_HASH_FEATURES = 2**18

SPAN_SCHEMA = build_schema(kind=STRING, start=LONG, end=LONG, probability=DOUBLE)
EXAMPLE_SCHEMA = build_schema(kind=INT, votes=ArrayType(INT), features=ArrayType(INT))


@dataclass(frozen=True)
class PiiDetector:
    """The fitted models. The classifier has ``NUM_HASH_FEATURES`` weights and is serialized in the task closure."""

    labels: LabelModel
    classifier: SparseLogistic
    min_probability: float = MIN_PROBABILITY

    @property
    def reliabilities(self) -> dict[str, float]:
        return dict(zip(LABELERS, self.labels.reliabilities.tolist(), strict=True))

    def spans(self, text: str) -> list[tuple[str, int, int, float]]:
        """Return the PII spans detected in ``text``, sorted by kind and then by start offset."""
        detected = []
        for candidate in sorted(find_candidates(text)):
            kind = PII_KINDS[candidate.kind]
            probability = (
                1.0
                if kind.base
                else float(
                    self.classifier.probability(np.array(_hash_features(candidate)))
                )
            )
            if probability >= self.min_probability:
                detected.append(
                    (kind.name, candidate.start, candidate.end, probability)
                )
        return detected


def fit_detector(docs: DataFrame, max_examples: int = MAX_EXAMPLES) -> PiiDetector:
    """Fit the label model on all candidates and the classifier on at most ``max_examples`` distinct ones.

    The sample is stratified by kind so that rare kinds are represented. One row per kind and vote pattern is also
    collected to the driver, which is a few thousand rows at most.
    """
    extracted = with_text_columns(
        docs.select("text"),
        _extract_examples,
        build_schema(examples=ArrayType(EXAMPLE_SCHEMA)),
    )
    candidates = extracted.select(inline_outer("examples")).filter(
        col("kind").isNotNull()
    )
    examples = materialize(candidates.groupBy(*EXAMPLE_SCHEMA.names).count())
    patterns = examples.groupBy("kind", "votes").agg(
        F.sum("count").alias("count"), count("*").alias("distinct")
    )
    patterns = sorted(patterns.collect())
    is_base = np.array([kind.base for kind in PII_KINDS])
    label_model = LabelModel.fit(*_as_arrays(patterns), is_base)

    distinct_counts = [
        sum(row.distinct for row in patterns if row.kind == kind)
        for kind in range(len(PII_KINDS))
    ]
    sample_rank = (
        pmod(xxhash64("features"), lit(2**30))
        / 2**30
        * get(lit(distinct_counts), "kind")
    )
    sample = (
        examples.filter(sample_rank < max_examples)
        .orderBy(sample_rank, "features")
        .limit(max_examples)
        .collect()
    )
    kinds, votes, counts = _as_arrays(sample)
    features = np.array([row.features for row in sample] or np.empty((0, 1)), np.int64)
    soft_labels = np.where(is_base[kinds], 1.0, label_model.probability(kinds, votes))
    return PiiDetector(
        label_model,
        SparseLogistic.fit(
            features, soft_labels, 1 + np.log(counts), NUM_HASH_FEATURES
        ),
    )


def with_spans(docs: DataFrame, detector: PiiDetector | None = None) -> DataFrame:
    """Add a ``pii`` column of spans, as end-exclusive code point offsets into the full text. Null text has no spans.

    Without a ``detector``, one is fitted on ``docs``, which are then read twice. Spans of different kinds may overlap.
    """
    detector = detector or fit_detector(docs)

    def detect_batch(texts: TextBatch) -> Columns:
        return {"pii": [detector.spans(text) for text in _prefilter_texts(texts)]}

    return with_text_columns(
        docs, detect_batch, build_schema(pii=ArrayType(SPAN_SCHEMA))
    )


def redact(docs: DataFrame, detector: PiiDetector | None = None) -> DataFrame:
    """Replace each span with a placeholder such as ``[EMAIL]``. Overlapping spans merge under the first one's kind.

    ``n_chars`` is updated if that column exists. Rows without PII are unchanged.
    """
    detector = detector or fit_detector(docs)

    def redact_batch(texts: TextBatch) -> Columns:
        return {
            "redacted": [
                _redact_text(text, detector.spans(text))
                for text in _prefilter_texts(texts)
            ]
        }

    redacted = with_text_columns(
        docs.select(struct("*").alias("row")),
        redact_batch,
        build_schema(redacted=STRING),
        "row.text",
    )
    row = col("row").withField("text", coalesce("redacted", "row.text"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", coalesce(length("redacted"), "row.n_chars"))
    return redacted.select(row.alias("row")).select("row.*")


def _prefilter_texts(texts: TextBatch) -> Iterator[str]:
    """Decode each text, substituting an empty string when the prefilter regex rules out any PII."""
    column = texts.to_arrow()
    filtered = pc.if_else(
        pc.match_substring_regex(column, PII_PREFILTER_PATTERN.pattern), column, b""
    )
    return (text.decode(errors="replace") for text in filtered.to_numpy(False))


def _hash_features(candidate: CandidateSpan) -> list[int]:
    """Return hashed feature indices for the kind, each vote and trait within the kind, and each vote across kinds."""
    kind, _, _, votes, traits = candidate
    names = [f"{kind}/{idx}/{value}" for idx, value in enumerate(("", *votes, *traits))]
    names += [
        f"{name}/{vote}" if vote else f"{kind}/{name}"
        for name, vote in zip(LABELERS, votes, strict=True)
    ]
    return [zlib.crc32(name.encode()) % NUM_HASH_FEATURES for name in names]


def _extract_examples(texts: TextBatch) -> Columns:
    by_text = map(find_candidates, _prefilter_texts(texts))
    return {
        "examples": [
            [(span.kind, span.votes, _hash_features(span)) for span in spans]
            for spans in by_text
        ]
    }


def _as_arrays(rows: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    kinds, votes, counts = (
        np.array([row[name] for row in rows], np.int64)
        for name in ("kind", "votes", "count")
    )
    return kinds, votes.reshape(len(rows), len(LABELERS)), counts


def _redact_text(text: str, spans: list[tuple[str, int, int, float]]) -> str | None:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]]) if spans else None
