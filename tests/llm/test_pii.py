"""Test PII detection: base types against reference rules, and learned types on held-out sentences.

All names, addresses, numbers and credentials in this file are synthetic test data.
"""

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from txrisk.llm import queries
from txrisk.llm.corpus import load
from txrisk.llm.pii import fit_detector, redact, with_spans
from txrisk.llm.pii_labelers import PII_KINDS, find_candidates
from txrisk.llm.weak_labels import LabelModel

FRAGMENTS = [
    *"a@.+-( )\n0é🙂",
    "1.2.3.",
    "256",
    "0255",
    "4111 1111 1111 1111",
    "4111-1111",
    "+49 3",
    "123",
    "b.cd",
]


def extract_digits(text):
    return [int(character) for character in text if character in "0123456789"]


def passes_luhn(digits):
    return (
        sum(
            d if i % 2 == 0 else 2 * d - 9 * (d > 4)
            for i, d in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


BASE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda text: 16 <= len(extract_digits(text)) <= 19
        and passes_luhn(extract_digits(text)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
}


def reference_base_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in BASE_PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def generate_labeled_sentences(seed, count):
    """Yield ``(kind, sentence)`` pairs, where ``kind`` is the PII type, or None if the sentence has no PII."""
    rng = random.Random(seed)
    for _ in range(count):
        a = rng.randint(200, 665)
        b = rng.randint(10, 99)
        c = rng.randint(1000, 9999)
        surname = generate_text(rng.random(), 1, 10**6).title() + "son"
        yield rng.choice(
            [
                ("local_phone", f"please call ({a}) 555-{c} today"),
                ("national_id", f"their SSN is {a}-{b}-{c}"),
                ("secret", f'api_key = "{rng.randbytes(12).hex()}"'),
                (
                    "person",
                    f"Dear {rng.choice(['Maria', 'Dr.', 'James'])} {surname}, thanks",
                ),
                ("address", f"who lives at {a} {surname} Street in town"),
                ("iban", "transfer to DE89 3704 0044 0532 0130 00 by noon"),
                (None, f"see order {a} 555 {c} for details"),
                (None, f"part number {a} {b} {c}"),
                (None, f"under the {surname} Public License"),
                (None, "password = changeme"),
            ]
        )


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_base_spans_match_reference_rules(text):
    actual = [
        (PII_KINDS[span.kind].name, span.start, span.end)
        for span in sorted(find_candidates(text))
        if PII_KINDS[span.kind].base
    ]
    assert actual == reference_base_spans(text)


def test_label_model_recovers_reliabilities_without_ground_truth():
    rng = np.random.default_rng(0)
    true_labels = np.where(rng.random(50_000) < 0.3, 1, -1)
    reliabilities = np.array([0.95, 0.85, 0.75, 0.6])
    votes = true_labels[:, None] * np.where(
        rng.random((len(true_labels), 4)) < reliabilities, 1, -1
    )
    patterns, counts = np.unique(
        votes * (rng.random(votes.shape) < 0.7), axis=0, return_counts=True
    )
    model = LabelModel.fit(
        np.zeros(len(patterns), int), patterns, counts, np.array([False])
    )
    assert [*model.reliabilities, *model.shares] == pytest.approx(
        [*reliabilities, 0.3], abs=0.02
    )


def test_detects_learned_pii_in_held_out_sentences_without_false_positives(spark):
    detector = fit_detector(
        make_documents_df(
            spark, [text for _, text in generate_labeled_sentences(0, 600)]
        ),
        max_examples=200,
    )
    for kind, text in generate_labeled_sentences(1, 200):
        assert {span[0] for span in detector.spans(text)} == {kind} - {None}, text


def test_redaction_replaces_only_pii(spark):
    raw_text = "🙂 write to a.b@mail.example.com or +1 (555) 555-0100,\nfrom 10.0.0.1 with 4111-1111-1111-1111@x.org."
    redacted_text = "🙂 write to [EMAIL] or [PHONE],\nfrom [IP] with [EMAIL]."
    clean_texts = [
        *EDGE_CASE_TEXTS,
        "version 1.2.3.456 and 4111 1111 1111 1112",
        "1" * 300_000 + "@",
        "a" * 300_000 + "@",
    ]
    ids = [1, 1, None, *range(2, len(clean_texts) + 1)]
    docs, expected = (
        with_conflicting_columns(
            make_documents_df(spark, [text, text, *clean_texts], ids=ids)
        )
        for text in (raw_text, redacted_text)
    )
    assert collect_sorted_rows(redact(docs)) == collect_sorted_rows(expected)
    assert with_spans(docs.limit(0)).isEmpty()


def test_personal_data_query_reports_base_spans_and_adds_only_secrets(spark, data_dir):
    texts = dict(collect_sorted_rows(load(spark, data_dir), "doc_id", "text"))
    extra_kinds = set()
    for doc_id, *counts, digest, spans in queries.personal_data(
        spark, data_dir
    ).collect():
        expected = reference_base_spans(texts.pop(doc_id))
        serialized = ",".join(":".join(map(str, span)) for span in expected)
        assert counts == [
            sum(span[0] == kind for span in expected) for kind in BASE_PII_RULES
        ]
        assert digest == hashlib.sha256(
            serialized.encode()
        ).hexdigest() and spans.startswith(serialized)
        extra_kinds |= set(re.findall("[a-z_]+", spans.removeprefix(serialized)))
    assert not texts and extra_kinds == {"secret"}
