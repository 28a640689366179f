"""Tests for token totals under inserts, deletes, updates and replayed batches."""

from functools import partial

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import prose, table, with_clashing_columns
from tillcast.llm import token_counts
from tillcast.llm.tasks import size_in
from tillcast.llm.texts import Words
from tillcast.llm.token_counts import (
    TokenLedger,
    count_tokens,
    delete_deltas,
    insert_deltas,
    update_deltas,
)
from tillcast.sources.outputs import find_version, publish

TOKENIZERS = {"words": partial(size_in, Words), "characters": F.char_length}


@pytest.fixture
def counts(spark):
    def make_counts(*rows):
        docs_df = table(
            spark, "doc_id long, source string, lang string, text string", rows
        )
        return count_tokens(with_clashing_columns(docs_df), TOKENIZERS)

    return make_counts


def get_word_totals(ledger):
    rows = ledger.totals().filter("tokenizer = 'words'").collect()
    return {(row.source, row.lang): (row.n_docs, row.n_tokens) for row in rows}


def test_deltas_sum_to_totals_of_remaining_documents(spark, output, counts):
    ledger = TokenLedger(spark, output)
    draft = (2, "web", None, "a b")
    spam = (3, "ads", "en", "x")
    edge_cases = [(4, None, None, None), (5, None, None, ""), (5, None, None, "")]
    ledger.commit(
        insert_deltas(
            counts((1, "web", "en", prose(1, 70_000)), draft, spam, *edge_cases)
        ),
        0,
    )
    ledger.commit(update_deltas(counts(draft), counts((2, "web", "en", "a b c"))), 1)
    ledger.commit(delete_deltas(counts(spam)), 2)
    assert get_word_totals(ledger) == {("web", "en"): (2, 70_003), (None, None): (3, 0)}
    grand_totals = {row.tokenizer: row.n_tokens for row in ledger.rollup().collect()}
    assert grand_totals == {"words": 70_003, "characters": len(prose(1, 70_000)) + 5}


def test_commits_are_idempotent_in_any_order(spark, output, counts):
    counts_df = counts((1, "web", "en", "a b"))
    batches = {
        0: insert_deltas(counts_df),
        1: insert_deltas(counts_df),
        2: delete_deltas(counts_df),
    }
    applied = [
        TokenLedger(spark, output).commit(batches[n], n) for n in (2, 2, 0, 1, 0)
    ]
    assert applied == [True, False, True, True, False]
    assert get_word_totals(TokenLedger(spark, output)) == {("web", "en"): (1, 2)}
    assert find_version(spark, output).notes["batches"] == [[0, 2]]


def test_conflicting_commit_fails_and_can_be_retried(
    spark, output, counts, monkeypatch
):
    ledger = TokenLedger(spark, output)
    deltas_df = insert_deltas(counts((1, "web", "en", "a b")))

    def publish_after_concurrent_commit(*args, **kwargs):
        monkeypatch.undo()
        ledger.commit(deltas_df, 1)
        publish(*args, **kwargs)

    monkeypatch.setattr(token_counts, "publish", publish_after_concurrent_commit)
    with pytest.raises(FileExistsError):
        ledger.commit(deltas_df, 0)
    assert get_word_totals(ledger) == {("web", "en"): (1, 2)}
    ledger.commit(deltas_df, 0)
    assert get_word_totals(ledger) == {("web", "en"): (2, 4)}


def test_totals_are_empty_initially_and_after_empty_batch(spark, output, counts):
    ledger = TokenLedger(spark, output)
    assert get_word_totals(ledger) == {}
    assert ledger.commit(insert_deltas(counts()), 0) and get_word_totals(ledger) == {}
