"""Rule-based quality filtering at the document and host level.

If most of a host's documents fail, its remaining documents are rejected too. Failure rates are noisy for small hosts,
so every rate is shrunk towards a beta prior estimated from all hosts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    count,
    count_if,
    least,
    lit,
    lower,
    regexp_replace,
    size,
    struct,
    try_parse_url,
    var_samp,
    when,
)

from txrisk.llm.arrays import run_start_mask, segment_sums
from txrisk.llm.text import (
    HASH_BASE,
    NOT_SPACE,
    Columns,
    TextBatch,
    HashedWords,
    with_text_columns,
)
from txrisk.operators.skew import salted_join
from txrisk.schemas import LONG, build_schema
from txrisk.session import materialize

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
METRICS_SCHEMA = build_schema(
    n_words=LONG,
    word_chars=LONG,
    n_symbols=LONG,
    n_lines=LONG,
    n_dup_lines=LONG,
    n_repeat_words=LONG,
)
# Lower and upper bounds on the estimated prior's effective sample size, in documents.
PRIOR_STRENGTHS = (2.0, 1_000.0)


@dataclass(frozen=True)
class QualityThresholds:
    """Document and host quality thresholds. A value equal to its threshold passes."""

    min_words: int = 20
    repeat_word_percent: int = 30
    symbols_per_100_words: int = 25
    dup_line_percent: int = 50
    host_failure_rate: float = 0.5


@dataclass(frozen=True)
class BetaPrior:
    """Beta prior on a host's failure rate, as pseudo-counts of failures and passes."""

    failures: float
    passes: float

    @classmethod
    def estimate(cls, host_counts: DataFrame) -> BetaPrior:
        """Fit the prior to ``n_failed / n_docs`` by the method of moments, correcting for sampling variance.

        Hosts are weighted equally so that a very large host does not dominate the prior.
        """
        rate = col("n_failed") / col("n_docs")
        mean, variance, sampling_factor = host_counts.agg(
            avg(rate), var_samp(rate), avg(1 / col("n_docs"))
        ).first()
        min_strength, max_strength = PRIOR_STRENGTHS
        if variance is None or sampling_factor == 1 or mean in (0, 1):
            mean, strength = mean or 0.0, min_strength
        else:
            correlation = (variance / (mean * (1 - mean)) - sampling_factor) / (
                1 - sampling_factor
            )
            strength = max(
                min_strength, 1 / max(correlation, 1 / (max_strength + 1)) - 1
            )
        return cls(mean * strength, (1 - mean) * strength)

    def shrunk_rate(self) -> Column:
        """Return the posterior mean of a host's failure rate."""
        return (col("n_failed") + self.failures) / (
            col("n_docs") + self.failures + self.passes
        )


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host of a URL without ``www.``, or null if it has no host."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.|\.$", "")


def with_rule_checks(
    docs: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Add quality metrics computed on the full text, and list the violated rules in ``failed_rules``.

    ``word_chars`` counts code points in words and ``n_symbols`` counts characters in ``SYMBOLS``. ``n_lines`` counts
    non-blank lines, and ``n_dup_lines`` those that duplicate an earlier line. ``n_repeat_words`` counts the words
    covered by any 8-gram that occurs more than once in the text. ``base_failed`` flags texts that are too short
    (including null) or too repetitive.
    """
    n_words = col("n_words")
    rules = {
        "too_short": n_words < thresholds.min_words,
        "repeated_words": 100 * col("n_repeat_words")
        > thresholds.repeat_word_percent * n_words,
        "symbols": 100 * col("n_symbols") > thresholds.symbols_per_100_words * n_words,
        "repeated_lines": 100 * col("n_dup_lines")
        > thresholds.dup_line_percent * col("n_lines"),
    }
    return with_text_columns(docs, _compute_text_metrics, METRICS_SCHEMA).withColumns(
        {
            "base_failed": rules["too_short"] | rules["repeated_words"],
            "failed_rules": array_compact(
                array(*(when(failed, name) for name, failed in rules.items()))
            ),
        }
    )


def evaluate_hosts(
    checked_docs: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Aggregate ``failed_rules`` into one row per ``host``, with its smoothed failure rate and a rejection flag.

    A host is rejected if both its raw and smoothed rates exceed the threshold, so the prior alone cannot reject it.
    """
    count_exprs = count("*").alias("n_docs"), count_if(size("failed_rules") > 0).alias(
        "n_failed"
    )
    host_counts = materialize(
        checked_docs.filter(col("host").isNotNull()).groupBy("host").agg(*count_exprs)
    )
    smoothed_rate = BetaPrior.estimate(host_counts).shrunk_rate()
    is_rejected = (
        least(smoothed_rate, col("n_failed") / col("n_docs"))
        > thresholds.host_failure_rate
    )
    return host_counts.withColumns(
        {"host_failure_rate": smoothed_rate, "host_rejected": is_rejected}
    )


def evaluate_documents(
    docs: DataFrame,
    host: Column | str = "source",
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return ``doc_id``, ``host``, the :func:`with_rule_checks` columns, the host results and ``kept`` for each row.

    A document is kept if it passes every rule and its host is not rejected. Documents with a null host are evaluated
    on the rules alone. Duplicate rows are preserved, and each counts towards its host's failure rate.
    """
    return _with_quality_verdicts(docs, col("doc_id"), host, thresholds)


def filter_by_quality(
    docs: DataFrame,
    host: Column | str = "source",
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the input rows that :func:`evaluate_documents` marks as ``kept``, unchanged."""
    return (
        _with_quality_verdicts(docs, struct("*").alias("row"), host, thresholds)
        .filter("kept")
        .select("row.*")
    )


def _with_quality_verdicts(
    docs: DataFrame,
    passthrough_col: Column,
    host: Column | str,
    thresholds: QualityThresholds,
) -> DataFrame:
    host = col(host) if isinstance(host, str) else host
    checked_docs = materialize(
        with_rule_checks(
            docs.select(passthrough_col, host.alias("host"), "text"), thresholds
        ).drop("text")
    )
    host_results = evaluate_hosts(checked_docs, thresholds).drop("n_docs", "n_failed")
    evaluated_docs = salted_join(checked_docs, host_results, ["host"], "left").fillna(
        {"host_rejected": False}
    )
    return evaluated_docs.withColumn(
        "kept", (size("failed_rules") == 0) & ~col("host_rejected")
    )


def _compute_text_metrics(texts: TextBatch) -> Columns:
    words = HashedWords.of(texts)
    is_char_start = (texts.data & 0xC0) != 0x80
    is_symbol = np.isin(np.arange(256), list(SYMBOLS))
    n_lines, n_dup_lines = _count_lines(texts)
    return {
        "n_words": words.counts,
        "word_chars": segment_sums(is_char_start & ~texts.is_space(), texts.offsets),
        "n_symbols": segment_sums(is_symbol[texts.data], texts.offsets),
        "n_lines": n_lines,
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": _count_repeated_words(words),
    }


def _count_lines(texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    lines_per_text = pc.split_pattern(texts.to_arrow(), b"\n")
    lines = lines_per_text.flatten().dictionary_encode()
    line_ids = lines.indices.to_numpy()
    has_word = pc.match_substring_regex(lines.dictionary, NOT_SPACE).to_numpy(False)[
        line_ids
    ]
    keys = np.sort(
        (pc.list_parent_indices(lines_per_text).to_numpy() << 32 | line_ids)[has_word]
    )
    text_indices = keys >> 32
    return np.bincount(text_indices, minlength=len(texts)), np.bincount(
        text_indices[~run_start_mask(keys)], minlength=len(texts)
    )


def _count_repeated_words(words: HashedWords) -> np.ndarray:
    text_indices, starts, hashes = words.windows(REPEAT_WINDOW)
    keys = hashes + text_indices.astype(np.uint64) * HASH_BASE
    order = np.argsort(keys)
    is_first = run_start_mask(keys[order])
    repeat_starts = starts[order[~(is_first & np.roll(is_first, -1))]]
    is_repeated = np.zeros(len(words.hashes), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[repeat_starts + offset] = True
    return segment_sums(is_repeated, words.offsets)
