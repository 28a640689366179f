"""Tests for difference cover suffix sorting and byte-level substring deduplication."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.brute_force import mask_to_spans, repeated_byte_masks, drop_masked
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    repetitive_corpus,
    table,
    two_letter_corpus,
    with_clashing_columns,
)
from tillcast.llm import difference_cover, suffix_array
from tillcast.llm.range_sort import RangeSorter, Splitters, Strings
from tillcast.llm.suffix_array import remove_repeated_bytes
from tillcast.llm.tasks import make_records
from tillcast.workspace import Scratch


def assert_matches_brute_force(result_df, corpus, window):
    rows = collect_by_doc_id(result_df)
    assert rows.keys() == corpus.keys()
    for doc_id, mask in repeated_byte_masks(corpus, window).items():
        row = rows[doc_id]
        assert [tuple(span) for span in row.removed] == mask_to_spans(mask), doc_id
        assert (row.n_bytes, row.n_removed) == (len(mask), sum(mask))
        assert row.kept_bytes == bytes(
            drop_masked((corpus[doc_id] or "").encode(), mask)
        )


@given(
    st.lists(st.integers(1, 3), min_size=1, max_size=40), st.sampled_from([1, 2**35])
)
def test_merge_with_sample_ranks_produces_suffix_array(text, scale):
    sampled = [*range(1, len(text) + 1, 3), *range(2, len(text) + 1, 3)]
    sorted_sample = sorted(sampled, key=lambda pos: text[pos:])
    strings = Strings(None, len(text), 2**50, depth=len(text))
    ranks = np.array(
        [scale * (sorted_sample.index(pos) + 1) for pos in sampled], np.uint64
    )
    symbols = scale * np.array([*text, 0, 0], np.uint64)
    positions = np.arange(len(text))
    keys = difference_cover.merge_keys(
        {"ranks": ranks.tobytes()}, symbols, positions, 2**50
    )
    dtype = np.dtype([("place", "u4"), *difference_cover.merge_fields(strings, 2**50)])
    order = difference_cover.merged_order(make_records(dtype, place=positions, **keys))
    assert list(order) == sorted(positions, key=lambda pos: text[pos:])


def test_suffixes_matching_splitter_prefix_get_dedicated_range():
    splitters = Splitters(np.array([[1, 1, 2], [2, 1, 1]], np.uint32), capacity=9)
    symbols = np.array([1, 1, 1, 2, 1, 1, 3, 0, 0, 0], np.uint32)
    _, ranges = splitters.select(symbols, np.ones(7, bool), range(5))
    assert list(ranges) == [0, 1, 2, 3, 2, 2, 4]
    positions, _ = splitters.select(symbols, np.ones(7, bool), range(1, 3))
    assert list(positions) == [1, 2, 4, 5]


def test_ranks_are_consistent_across_blocks_ranges_and_levels(spark):
    rng, depth = np.random.default_rng(1), 20
    texts = [
        bytes(rng.choice([1, 2], size, p=[0.85, 0.15]).tolist())
        for size in (1, 899, 900, 901)
    ]
    strings = Strings(
        lambda block: np.frombuffer(block["text"], np.uint8), 2701, 255, depth
    )
    blocks_df = table(spark, "block long, text binary", enumerate(texts))
    with Scratch(spark) as scratch:
        sorter = RangeSorter(scratch, len(texts), range_size=150, wave_bytes=30_000)
        ranks = difference_cover.suffix_ranks(sorter, blocks_df, strings)
        rows = sorter.attach(blocks_df, ranks.answers, "ranks", ranks.largest).collect()
    ranked = sorted(
        (rank, row.text[pos : pos + depth])
        for row in rows
        for pos, rank in enumerate(
            np.frombuffer(row.ranks, np.min_scalar_type(ranks.largest))
        )
    )
    assert len(ranked) == strings.size and len(dict(ranked)) == len(set(ranked))
    assert [prefix for _, prefix in ranked] == sorted(prefix for _, prefix in ranked)


def test_matches_brute_force_on_duplicates_and_edge_cases(spark):
    corpus = repetitive_corpus()
    result_df = remove_repeated_bytes(with_clashing_columns(documents(spark, corpus)))
    assert_matches_brute_force(result_df, corpus, 50)
    assert result_df.first()["spans"] == "extra"


@pytest.mark.parametrize("sieve", [True, False])
def test_matches_brute_force_with_many_blocks_ranges_and_waves(
    spark, monkeypatch, sieve
):
    monkeypatch.setattr(suffix_array, "LEAST_WAVE_BYTES", 60_000)
    monkeypatch.setattr(suffix_array, "FREQUENT_ANCHOR", 12)
    corpus = two_letter_corpus("")
    result_df = remove_repeated_bytes(
        documents(spark, corpus), 16, suffixes_per_task=200, sieve=sieve
    )
    assert_matches_brute_force(result_df, corpus, 16)


def test_ignores_matches_spanning_documents_duplicate_rows_and_null_ids(spark):
    rows = [
        (1, "abcd"),
        (1, "abcd"),
        (None, "abcd"),
        (2, "efgh"),
        (3, "cdef"),
        (4, "-abcd-"),
    ]
    result_df = remove_repeated_bytes(
        table(spark, "doc_id long, text string", rows), 4, sieve=False
    )
    kept_bytes = [row.kept_bytes for row in result_df.orderBy("doc_id").collect()]
    assert kept_bytes == [b"abcd"] * 3 + [b"efgh", b"cdef", b"--"]


def test_empty_corpus(spark):
    assert remove_repeated_bytes(documents(spark, {})).collect() == []
