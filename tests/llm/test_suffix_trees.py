"""Tests for removing repeated word sequences with suffix trees."""

from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.brute_force import (
    mask_to_spans,
    repeated_word_masks,
    drop_masked,
    split_words,
)
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    repetitive_corpus,
    table,
    two_letter_corpus,
    with_clashing_columns,
)
from tillcast.llm import passages, tasks
from tillcast.llm.suffix_trees import (
    find_full_depth_nodes,
    maximal_repeats,
    remove_repeats,
)


def assert_matches_brute_force(result_df, corpus, window):
    rows = collect_by_doc_id(result_df)
    assert rows.keys() == corpus.keys()
    for doc_id, mask in repeated_word_masks(corpus, window).items():
        row = rows[doc_id]
        assert [tuple(span) for span in row.removed] == mask_to_spans(mask), doc_id
        assert (row.n_words, row.n_removed) == (len(mask), sum(mask))
        assert split_words(row.kept_text) == drop_masked(
            split_words(corpus[doc_id]), mask
        )
        assert any(mask) or row.kept_text == corpus[doc_id]


@given(st.lists(st.tuples(*[st.integers(0, 2)] * 4), min_size=1, max_size=60))
def test_full_depth_nodes_group_equal_suffixes(suffixes):
    groups = defaultdict(list)
    for index, suffix in enumerate(suffixes):
        groups[suffix].append(index)
    leaves, starts = find_full_depth_nodes(np.array(suffixes, np.int32))
    nodes = [sorted(node) for node in np.split(leaves, starts)[1:]]
    assert sorted(nodes) == sorted(group for group in groups.values() if len(group) > 1)


def test_matches_brute_force_on_duplicates_and_edge_cases(spark):
    corpus = repetitive_corpus()
    result_df = remove_repeats(with_clashing_columns(documents(spark, corpus)))
    assert_matches_brute_force(result_df, corpus, 20)
    assert result_df.first()["start"] == "extra"


@pytest.mark.parametrize("sieve", [True, False])
def test_handles_long_prefixes_skewed_windows_and_multiple_waves(
    spark, monkeypatch, sieve
):
    monkeypatch.setattr(passages, "BYTES_PER_WAVE", 15_000)
    monkeypatch.setattr(passages, "RECORDS_PER_BUCKET", 100)
    corpus = two_letter_corpus(" ")
    result_df = remove_repeats(
        documents(spark, corpus), 12, suffixes_per_group=300, sieve=sieve
    )
    assert_matches_brute_force(result_df, corpus, 12)


def test_common_passage_does_not_emit_one_row_per_window(spark, monkeypatch):
    row_counts, map_batches = [], tasks.map_batches

    def map_and_count(*args):
        mapped_df = map_batches(*args)
        row_counts.append(mapped_df.count())
        return mapped_df

    monkeypatch.setattr(tasks, "map_batches", map_and_count)
    common_passage = " ".join(f"w{i}" for i in range(60))
    corpus = {
        doc_id: f"a{doc_id} {common_passage} z{doc_id}" for doc_id in range(300, 0, -1)
    }
    repeats_df = maximal_repeats(
        documents(spark, corpus), 2, suffixes_per_group=1000, sieve=False
    )
    assert sorted(map(tuple, repeats_df.collect())) == [
        (n, 1, 61, 1, 1) for n in range(2, 301)
    ]
    assert max(row_counts) < len(corpus) * 59 / 2


def test_maximal_repeats_include_source_location(spark):
    corpus = {1: "x a b c d e y", 2: "a b c d e z p q r p q r", 3: "x a b c d e y"}
    repeats_df = maximal_repeats(documents(spark, corpus), window=3)
    assert sorted(map(tuple, repeats_df.collect())) == [
        (2, 0, 5, 1, 1),
        (2, 9, 12, 2, 6),
        (3, 0, 7, 1, 0),
    ]


def test_preserves_whitespace_and_ignores_duplicate_rows_and_null_ids(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (None, "a b c"),
        (2, "x\ta b c\n\ny"),
        (3, "a b c\nz "),
    ]
    result_df = remove_repeats(table(spark, "doc_id long, text string", rows), window=3)
    kept_texts = [row.kept_text for row in result_df.orderBy("doc_id").collect()]
    assert kept_texts == ["a b c"] * 3 + ["x\n\ny", "z "]


def test_empty_corpus(spark):
    assert remove_repeats(documents(spark, {})).collect() == []
