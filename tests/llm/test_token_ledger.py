"""Tests that the token ledger sums signed deltas and applies each batch exactly once."""

import pytest

from tests.helpers import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from txrisk.llm.bpe import Vocabulary
from txrisk.llm.token_ledger import (
    WORD_TOKENIZER_VERSION,
    TokenLedger,
    count_tokens,
    deltas_for_deletes,
    deltas_for_inserts,
    deltas_for_updates,
)


@pytest.fixture
def ledger(spark, tmp_path):
    return TokenLedger.at(spark, str(tmp_path / "ledger"))


def test_totals_reflect_out_of_order_inserts_updates_and_deletes(spark, ledger):
    initial_df = count_tokens(
        make_documents_df(
            spark, ["a b c", "d e", "f", None], ["web", "web", "news", None]
        )
    )
    updated_df = count_tokens(make_documents_df(spark, ["a b c d e f g"], ["books"]))
    ledger.commit("3", deltas_for_deletes(initial_df.filter("source = 'news'")))
    ledger.commit("1", deltas_for_inserts(initial_df))
    ledger.commit("2", deltas_for_updates(initial_df.filter("doc_id = 0"), updated_df))
    expected = [
        (None, "en", WORD_TOKENIZER_VERSION, 1, 0),
        ("books", "en", WORD_TOKENIZER_VERSION, 1, 7),
        ("web", "en", WORD_TOKENIZER_VERSION, 1, 2),
    ]
    assert collect_sorted_rows(ledger.totals()) == expected


def test_commit_is_idempotent_across_interruption_and_compaction(
    spark, ledger, stop_after_moves
):
    batch_df = deltas_for_inserts(count_tokens(make_documents_df(spark, ["a b c"])))
    ledger.commit("1", batch_df)
    stop_after_moves(0)
    with pytest.raises(InterruptedError):
        ledger.commit("2", batch_df)
    reopened = TokenLedger.at(spark, str(ledger.table.folder))
    reopened.commit("2", batch_df)
    reopened.compact()
    reopened.commit("1", batch_df)
    assert (
        collect_sorted_rows(reopened.totals())
        == collect_sorted_rows(reopened.table.read())
        == [("web", "en", WORD_TOKENIZER_VERSION, 2, 6)]
    )


def test_totals_are_grouped_by_tokenizer_version(spark, ledger):
    docs_df = make_documents_df(spark, ["Hello, world!"])
    vocabulary = Vocabulary.load("word_bpe_49k.json")
    ledger.commit(
        "1",
        deltas_for_inserts(
            count_tokens(docs_df).union(count_tokens(docs_df, vocabulary))
        ),
    )
    assert collect_sorted_rows(ledger.totals(), "tokenizer", "n_tokens") == [
        (vocabulary.version, 4),
        (WORD_TOKENIZER_VERSION, 2),
    ]


def test_all_edge_case_rows_are_counted_and_empty_batch_is_noop(spark, ledger):
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 200_000)] * 2
    counts_df = count_tokens(
        with_conflicting_columns(
            make_documents_df(spark, texts, ids=[None, 1] * (len(texts) // 2))
        )
    )
    ledger.commit("empty", deltas_for_inserts(counts_df.limit(0)))
    assert ledger.totals().isEmpty()
    ledger.commit("odd", deltas_for_inserts(counts_df))
    assert collect_sorted_rows(ledger.totals(), "n_docs", "n_tokens") == [
        (len(texts), sum(len(split_words(text)) for text in texts))
    ]
