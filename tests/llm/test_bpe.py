"""Test BPE encoding and decoding against the Hugging Face ``tokenizers`` library."""

import hashlib
import json
import os
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.helpers import get_query_plan, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from txrisk.llm import queries
from txrisk.llm.bpe import TOKENIZER_DIR_ENV_VAR, Vocabulary, decode, encode
from txrisk.llm.corpus import load
from txrisk.llm.text import TextBatch

FRAGMENTS = [
    *" \n\t\r\x1c\x85  　́aAßİΣ9٣'.!漢🙂",
    "'s",
    "'LL",
    "the",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]
LONG_WORDS = ["ab" * 32, "ab" * 33, generate_text(0, 30_000).replace(" ", "")]
TEXTS = [*EDGE_CASE_TEXTS, "It's 12:30<|endoftext|>, they'LL  say\n\n", *LONG_WORDS]


def load_reference_tokenizer(name):
    return Tokenizer.from_file(os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], name))


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request):
    return Vocabulary.load(request.param), load_reference_tokenizer(request.param)


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4), max_size=25).map(
            "".join
        ),
        min_size=1,
    )
)
def test_encode_and_decode_match_reference_tokenizer(both, texts):
    vocabulary, tokenizer = both
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    [packed] = vocabulary.encode(TextBatch.of(pa.array(texts, pa.string())))
    assert packed.to_arrow().to_pylist() == [
        struct.pack(f"<{len(ids)}I", *ids) for ids in expected
    ]
    assert vocabulary.decode(packed) == [
        tokenizer.decode(ids, skip_special_tokens=False) for ids in expected
    ]


def test_encodes_edge_cases_and_long_words_without_shuffle(spark, both):
    vocabulary, tokenizer = both
    texts = [*TEXTS, "a" * 100_000]
    docs = with_conflicting_columns(
        make_documents_df(spark, texts * 2, ids=[*range(len(texts))] * 2)
    )
    encoded = encode(docs, vocabulary)
    ids = [tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts]
    expected = [
        (i, len(ids[i]), ids[i], "mine") for i in range(len(texts)) for _ in range(2)
    ]
    assert (
        collect_sorted_rows(encoded, "doc_id", "n_tokens", "token_ids", "row")
        == expected
    )
    assert "Exchange" not in get_query_plan(encoded)
    assert encode(docs.limit(0), vocabulary).isEmpty()


def test_byte_level_vocabulary_round_trips_text(spark):
    vocabulary = Vocabulary.load("byte_bpe_50k.json")
    decoded = decode(
        encode(make_documents_df(spark, TEXTS), vocabulary, ("packed_ids",)), vocabulary
    )
    assert collect_sorted_rows(decoded, "doc_id", "decoded") == [
        (i, text or "") for i, text in enumerate(TEXTS)
    ]


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(spark, both):
    vocabulary, tokenizer = both
    ids = [64, 2**31, 127, 65]
    packed = spark.createDataFrame(
        [(struct.pack("<4I", *ids),), (None,)], "packed_ids binary"
    )
    assert collect_sorted_rows(decode(packed, vocabulary), "decoded") == [
        ("",),
        (tokenizer.decode(ids),),
    ]


def test_load_rejects_unsupported_tokenizer_options(tmp_path):
    config = json.loads(
        Path(os.environ[TOKENIZER_DIR_ENV_VAR], "byte_bpe_50k.json").read_text()
    )
    config["model"]["dropout"] = 0.1
    (tmp_path / "random.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="dropout"):
        Vocabulary.load("random.json", str(tmp_path))


def test_token_digests_query_matches_reference_tokenizer(spark, data_dir):
    tokenizer = load_reference_tokenizer(queries.TOKENIZER_FILE)
    expected = []
    for doc_id, text in collect_sorted_rows(load(spark, data_dir), "doc_id", "text"):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        contents = (
            struct.pack(f"<{len(ids)}I", *ids),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(content).hexdigest() for content in contents),
            )
        )
    assert collect_sorted_rows(queries.token_digests(spark, data_dir)) == expected
