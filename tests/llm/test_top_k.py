"""Tests for exact top-k search against a brute-force reference."""

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.brute_force import reference_top_k
from tests.llm.corpora import table, with_clashing_columns
from tillcast.llm.top_k import quantize, threshold_search, top_inner_products

VECTORS_SCHEMA = "vec_id long, vector array<long>"


@given(
    st.lists(st.tuples(*[st.integers(-2, 2)] * 2), min_size=1, max_size=40),
    st.integers(1, 5),
    st.sampled_from([1, 2**29 + 1]),
)
def test_early_termination_preserves_matches_and_ties(rows, k, scale):
    vectors = scale * np.array(rows)
    ids = np.arange(len(rows))
    hits, _ = threshold_search(vectors[:2], vectors, k, barred=(ids[:2], ids))
    vectors_by_id = dict(enumerate(vectors.tolist()))
    expected = reference_top_k(dict(enumerate(vectors[:2].tolist())), vectors_by_id, k)
    actual = zip(hits.queries, hits.vectors, hits.scores)
    assert list(actual) == [
        (query, vector, score) for query, _, vector, score in expected
    ]


def test_low_dimensional_search_scores_small_fraction_of_vectors():
    vectors = np.random.default_rng(1).integers(-1000, 1000, (20_000, 2))
    hits, num_scored = threshold_search(np.array([[3, -2]]), vectors, k=5)
    assert list(hits.scores) == sorted(vectors @ [3, -2], reverse=True)[:5]
    assert num_scored < len(vectors) / 5


def test_sharded_search_with_query_blocks_matches_brute_force(spark):
    vectors = dict(
        enumerate(
            np.random.default_rng(2).integers(-3, 4, (300, 6)).tolist(), start=-40
        )
    )
    vectors |= {400: [0] * 6, 420: [], 440: [5, -5], 441: [1] * 9}
    ignored_rows = [(460, None), (480, [1, None]), (None, [9] * 6), (0, vectors[0])]
    df = with_clashing_columns(
        table(spark, VECTORS_SCHEMA, [*vectors.items(), *ignored_rows])
    )
    result_df = top_inner_products(
        df.filter("vec_id % 20 = 0"), df, 7, shard_size=80, queries_per_task=8
    )
    queries = {vec_id: vector for vec_id, vector in vectors.items() if vec_id % 20 == 0}
    assert sorted(map(tuple, result_df.collect())) == reference_top_k(
        queries, vectors, 7
    )


def test_handles_fewer_rows_than_k_self_matches_and_score_overflow(spark):
    df = table(spark, VECTORS_SCHEMA, [(1, [2**62]), (2, [-1])])
    result_df = top_inner_products(df.filter("vec_id = 1"), df, 5, exclude_own=False)
    assert sorted(map(tuple, result_df.collect())) == [
        (1, 1, 1, 2**63 - 1),
        (1, 2, 2, -(2**62)),
    ]


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    invalid_vectors = [None, [1.0, None], [float("nan")], [float("-inf")]]
    df = table(
        spark,
        "x array<float>",
        [(x,) for x in ([0.51, -0.001, 3e38], [], *invalid_vectors)],
    )
    actual = [vector for (vector,) in df.select(quantize(F.col("x"), 64)).collect()]
    assert actual == [[32, -1, 2**63 - 1], [], *[None] * 4]


def test_empty_queries_or_vectors(spark):
    non_empty_df = table(spark, VECTORS_SCHEMA, [(1, [1])])
    empty_df = table(spark, VECTORS_SCHEMA, [])
    assert top_inner_products(non_empty_df, empty_df, 3).collect() == []
    assert top_inner_products(empty_df, non_empty_df, 3).collect() == []
