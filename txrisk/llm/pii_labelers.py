"""Regex patterns that find candidate PII spans, and the labeling functions that vote on each candidate."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

LABELERS = ("strict_form", "checksum", "gazetteer", "words_before", "words_after")
CONTEXT_CHARACTERS = 48
CONTEXT_WORDS = 3

TOKEN = re.compile(r"[^\W\d_]+|[0-9]+")
TITLE = r"(?:Dr|Mr|Mrs|Ms|Prof)\."
# Candidates never span lines, so any line that does not match this pattern can be skipped.
PII_PREFILTER_PATTERN = re.compile(rf"[0-9@=:]|(?:[A-Z][a-z]+|{TITLE}) [A-Z][a-z]")

# Words within a span, or in its context, that suggest it is not PII.
NON_PII_SPAN_WORDS = frozenset(
    "changeme college company corporation dummy foundation inc institute licence license ltd placeholder public "
    "redacted school software university xxxxxxxx your".split()
)
NON_PII_CONTEXT_WORDS = frozenset(
    "article build chapter doi figure invoice isbn item model order page part release section serial sku table ticket "
    "tracking version".split()
)
# Common given names in English, French, German and Spanish.
GIVEN_NAMES = (
    "alice andrea andrew anna antonio barbara bob camille carlos carmen charles christopher claire daniel david "
    "elizabeth emily emma francisco george hans isabel jacques james jane javier jean jennifer jessica john jose "
    "joseph juan julia karen klaus laura linda louis lucia luis manuel maria marie mary matthew michael michel monika "
    "nancy nathalie nicolas olivia patricia paul peter philippe pierre richard robert sabine sarah sophie stefan "
    "susan thomas ursula william wolfgang"
)


@dataclass(frozen=True)
class PiiKind:
    """A PII entity type: a permissive regex (``shape``) that finds candidates, and the settings for each labeler.

    The span is the regex's first capture group. A second alternative, if present, only consumes a run in which no
    match can start, which keeps the search linear. For a ``base`` kind, ``check`` is authoritative: a match that
    passes validation is PII, and one that fails is dropped.
    """

    name: str
    shape: re.Pattern
    strict_form: re.Pattern
    cues: str
    gazetteer: str = ""
    check: Callable[[str], bool] | None = None
    base: bool = False
    vote_if_not_strict: int = -1


class CandidateSpan(NamedTuple):
    """A span in code point offsets, with one vote per labeler: 1 for PII, -1 for not PII, 0 to abstain."""

    kind: int
    start: int
    end: int
    votes: tuple[int, ...]
    traits: tuple[str, ...]


def _extract_digits(span: str) -> str:
    return re.sub("[^0-9]", "", span)


def _is_ip(span: str) -> bool:
    octets = [octet.lstrip("0") for octet in span.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(span: str) -> bool:
    digits = _extract_digits(span)
    luhn_terms = (
        sum(divmod(int(digit) * (1 + idx % 2), 10))
        for idx, digit in enumerate(reversed(digits))
    )
    return 16 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0


def _is_phone(span: str) -> bool:
    return 8 <= len(_extract_digits(span)) <= 15


def _is_iban(span: str) -> bool:
    compact = span.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
        == 1
    )


PII_KINDS = (
    PiiKind(
        "email",
        re.compile(
            r"([A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+)|[A-Za-z0-9._%+-]+"
        ),
        re.compile(r"\w[^@]{0,63}@.*\.[A-Za-z]{2,24}"),
        cues="contact correo courriel email from mail mailto reply write",
        gazetteer="com de edu es fr gmail gmx hotmail icloud net org outlook yahoo",
        base=True,
    ),
    PiiKind(
        "ip",
        re.compile(r"([0-9]++(?:\.[0-9]++){3})|[0-9]+"),
        re.compile(r"[1-9][0-9]*(\.(0|[1-9][0-9]*)){3}"),
        cues="address client host ip login server ssh",
        check=_is_ip,
        base=True,
    ),
    PiiKind(
        "card",
        re.compile(r"([0-9](?:[ -]?[0-9]++)+)"),
        re.compile(r"[2-6][0-9]{3}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(\1[0-9]{1,3})?"),
        cues="card carte credit cvv debit expires karte mastercard tarjeta visa",
        check=_is_card,
        base=True,
    ),
    PiiKind(
        "phone",
        re.compile(r"(\+[0-9][ ().0-9-]+[0-9])"),
        re.compile(r"\+[1-9][0-9]{0,2}( ?\([0-9]{1,4}\))?([ .-]?[0-9]){6,14}"),
        cues="call cell fax mobile phone tel telefon telephone",
        check=_is_phone,
        base=True,
    ),
    PiiKind(
        "local_phone",
        re.compile(
            r"(?<![\w+.-])((?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])[0-9]{3,4}[ .-][0-9]{3,4})(?![\w-]|[ .][0-9])"
        ),
        re.compile(
            r"(\([0-9]{2,5}\) ?|0[0-9]{2,4}[ /-]|[2-9][0-9]{2}[.-])[0-9]{3,4}[ .-][0-9]{4}"
        ),
        cues="call cell fax mobile phone tel telefon telephone",
    ),
    PiiKind(
        "national_id",
        re.compile(r"(?<![\w-])([0-9]{3}[ -][0-9]{2}[ -][0-9]{4})(?![\w-])"),
        re.compile(r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}"),
        cues="security social ssn taxpayer",
    ),
    PiiKind(
        "iban",
        re.compile(r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b"),
        re.compile(r"(AT|BE|CH|DE|DK|ES|FI|FR|GB|IE|IT|LU|NL|NO|PL|PT|SE).{13,}"),
        cues="account bank bic compte cuenta iban konto transfer",
        check=_is_iban,
    ),
    PiiKind(
        "secret",
        re.compile(
            r"(?i:key|passw(?:or)?d|pwd|secret|token)[\"']? ?[=:] ?[\"']?([A-Za-z0-9_+/=!-]{8,})"
        ),
        re.compile(r"(?=.*[0-9])(?=.*[A-Za-z]).+"),
        cues="access api auth passwd password pwd secret",
        gazetteer="akia ghp sk xoxb",
    ),
    PiiKind(
        "address",
        re.compile(r"\b([0-9]{1,5}(?: [A-Z][a-z]{1,20}){2,4})\b"),
        re.compile(
            r"[1-9][0-9]* .* (Ave|Avenue|Blvd|Boulevard|Lane|Rd|Road|St|Street)"
        ),
        cues="address apartment apt lives living resides ship suite",
        gazetteer="avenue boulevard drive lane road street terrace",
    ),
    PiiKind(
        "person",
        # Use a lookahead so that every overlapping pair in a run of capitalized words is a candidate.
        re.compile(rf"\b(?=((?:{TITLE} (?:[A-Z][a-z]+ )?|[A-Z][a-z]+ )[A-Z][a-z]+)\b)"),
        re.compile(r"(Dr|Frau|Herr|Mme|Mr|Mrs|Ms|Prof)\.? .*"),
        cues="author dear name named patient regards signed sincerely wrote",
        gazetteer=GIVEN_NAMES,
        # Abstain when there is no title, since most names lack one.
        vote_if_not_strict=0,
    ),
)


def find_candidates(text: str) -> Iterator[CandidateSpan]:
    """Yield all valid spans of a base kind, and any other span on which at least one labeler does not abstain."""
    offset = 0
    for line in text.split("\n"):
        if PII_PREFILTER_PATTERN.search(line):
            yield from _candidates_in_line(line, offset)
        offset += len(line) + 1


def _candidates_in_line(line: str, offset: int) -> Iterator[CandidateSpan]:
    in_base_span = bytearray(len(line))
    for kind_idx, kind in enumerate(PII_KINDS):
        for match in kind.shape.finditer(line):
            span, (start, end) = match[1], match.span(1)
            if span is None or (
                kind.check and not kind.check(span)
                if kind.base
                else all(in_base_span[start:end])
            ):
                continue
            before = TOKEN.findall(
                line[max(0, start - CONTEXT_CHARACTERS) : start].lower()
            )[-CONTEXT_WORDS:]
            after = TOKEN.findall(line[end : end + CONTEXT_CHARACTERS].lower())[
                :CONTEXT_WORDS
            ]
            votes = _apply_labelers(kind, span, before, after)
            if kind.base:
                in_base_span[start:end] = b"\1" * (end - start)
            if kind.base or any(votes):
                traits = (
                    _word_shape(span),
                    "".join(before[-1:]),
                    "".join(before[-2:-1]),
                    "".join(after[:1]),
                )
                yield CandidateSpan(
                    kind_idx, offset + start, offset + end, votes, traits
                )


def _apply_labelers(
    kind: PiiKind, span: str, before: list[str], after: list[str]
) -> tuple[int, ...]:
    def vote_by_keywords(
        words: list[str], positive_words: str, negative_words: frozenset[str]
    ) -> int:
        return negative_words.isdisjoint(words) - set(
            positive_words.split()
        ).isdisjoint(words)

    return (
        1 if kind.strict_form.fullmatch(span) else kind.vote_if_not_strict,
        0 if kind.check is None else 1 if kind.check(span) else -1,
        vote_by_keywords(
            TOKEN.findall(span.lower()), kind.gazetteer, NON_PII_SPAN_WORDS
        ),
        vote_by_keywords(before, kind.cues, NON_PII_CONTEXT_WORDS),
        vote_by_keywords(after, kind.cues, NON_PII_CONTEXT_WORDS),
    )


def _word_shape(span: str) -> str:
    """Return the span's truncated word shape, replacing each run of letters with ``a`` and of digits with ``9``."""
    return TOKEN.sub(lambda token: "9" if token[0].isdigit() else "a", span)[:12]
