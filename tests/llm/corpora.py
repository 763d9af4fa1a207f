"""Small test corpora. All texts are synthetic."""

import random
import re

from pyspark.sql.functions import lit

from txrisk.schemas import LONG, STRING, build_schema
from txrisk.session import create_literal_df

DOCUMENT_SCHEMA = build_schema(
    doc_id=LONG, text=STRING, lang=STRING, source=STRING, n_chars=LONG
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "two Words",
    "\n\nleading and trailing\n \n",
    "no break spaces\x1fare\x85letters",
    "Ünï 漢字 🙂 é ΟΔΟΣ İ",
    "nul\x00inside a word",
    "x" * 700,
    "same " * 300,
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row rest best count size key range taken target epoch source_size weight word bits host kept n_words id shard "
    "score pii redacted n_tokens decoded component_id digest label _salt _key"
).split()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, length, vocabulary=2_000):
    """Generate ``length`` random words with occasional line breaks."""
    rng = random.Random(seed)
    words = (
        "".join("bakelitsom"[int(digit)] for digit in str(rng.randrange(vocabulary)))
        for _ in range(length)
    )
    return "".join(
        word + ("\n" if rng.random() < 0.08 else " ") for word in words
    ).strip()


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = generate_text(rng.random(), 1, 10**6)
    return " ".join(words)


def make_documents_df(spark, texts, sources=None, ids=None):
    rows = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": "en",
            "source": source,
            "n_chars": None if text is None else len(text),
        }
        for doc_id, text, source in zip(
            ids or range(len(texts)),
            texts,
            sources or ["web"] * len(texts),
            strict=True,
        )
    ]
    return create_literal_df(spark, rows, DOCUMENT_SCHEMA)


def with_conflicting_columns(docs):
    return docs.withColumns({name: lit("mine") for name in CONFLICTING_COLUMN_NAMES})


def reference_components(ids, edges):
    """Map each node id to its degree and the minimum id in its connected component."""
    component_ids = {node: node for node in ids}
    degrees = dict.fromkeys(ids, 0)
    for src, dst in edges:
        degrees[src] += 1
        degrees[dst] += 1
    while any(component_ids[src] != component_ids[dst] for src, dst in edges):
        for src, dst in edges:
            component_ids[src] = component_ids[dst] = min(
                component_ids[src], component_ids[dst]
            )
    return {node: (degrees[node], component_ids[node]) for node in ids}
