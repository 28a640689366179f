"""Tests for SimHash fingerprints, near-duplicate pairs and connected components."""

import random
from itertools import combinations, pairwise

import pytest

from tests.llm.brute_force import reference_components, reference_simhash
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    prose,
    repetitive_corpus,
    table,
    with_clashing_columns,
)
from tillcast.llm.components import connected_components
from tillcast.llm.simhash import (
    find_near_duplicate_pairs,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tillcast.workspace import Scratch


def test_near_duplicate_groups_match_brute_force(spark):
    corpus = repetitive_corpus() | {20: "ÄB Cd", 21: "Äb cD", 22: "äb cd", 23: "one"}
    corpus |= {1000 + n: f"{prose(50, 400)} {prose(n, n % 4)}" for n in range(40)}
    hashes = {doc_id: reference_simhash(text) for doc_id, text in corpus.items()}
    rows = collect_by_doc_id(
        near_duplicate_groups(with_clashing_columns(documents(spark, corpus)))
    )
    assert {doc_id: row.fingerprint % 2**64 for doc_id, row in rows.items()} == hashes
    assert {
        doc_id: row.component_id for doc_id, row in rows.items()
    } == reference_components(hashes, 2)
    assert [rows[doc_id].component_id for doc_id in (-3, 21, 22)] == [-5, 20, 22]
    assert (
        len({row.fingerprint for row in rows.values() if row.component_id == 1000}) > 5
    )


@pytest.mark.parametrize(("max_distance", "bucket_size"), [(0, 4), (2, 4), (3, 40)])
def test_splitting_oversized_buckets_preserves_all_pairs(
    spark, max_distance, bucket_size
):
    rng = random.Random(max_distance)
    bits = [-(2**63), *(1 << bit for bit in rng.sample(range(63), 11))]
    hashes = list({sum(rng.sample(bits, rng.randint(0, 5))) for _ in range(150)})
    expected = {
        (i, j)
        for i, j in combinations(range(len(hashes)), 2)
        if ((hashes[i] ^ hashes[j]) % 2**64).bit_count() <= max_distance
    }
    nodes = table(spark, "node long, fingerprint long", enumerate(hashes))
    with Scratch(spark) as scratch:
        pairs = (
            find_near_duplicate_pairs(nodes, max_distance, scratch, bucket_size)
            .distinct()
            .collect()
        )
    assert set(map(tuple, pairs)) == expected


def test_connected_components_of_chain_and_star_graphs(spark):
    chain = random.Random(1).sample(range(1, 25), 24)
    edges = [*pairwise(chain), *((500, node) for node in range(100, 400)), (900, 900)]
    with Scratch(spark) as scratch:
        roots = dict(
            connected_components(
                table(spark, "a long, b long", edges), scratch
            ).collect()
        )
    assert roots == dict.fromkeys(range(2, 25), 1) | dict.fromkeys(
        [*range(101, 400), 500], 100
    )


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [
        (2, "a b c"),
        (2, "a b c"),
        (3, "A  b c"),
        (None, "x"),
        (5, None),
        (4, ""),
        (6, "d e"),
    ]
    docs = with_clashing_columns(table(spark, "doc_id long, text string", rows))
    deduped = drop_near_duplicates(docs)
    assert sorted(row.doc_id for row in deduped.collect()) == [2, 4, 6]
    assert deduped.columns == docs.columns


def test_duplicate_id_resolution_is_independent_of_row_order(spark):
    rows = [(1, "a b c"), (1, "A B C"), (1, "a  b  c")]
    df, reversed_df = (
        table(spark, "doc_id long, text string", data) for data in (rows, rows[::-1])
    )
    assert (
        drop_near_duplicates(df).collect()
        == drop_near_duplicates(reversed_df).collect()
    )


def test_empty_input_has_no_groups(spark):
    assert near_duplicate_groups(documents(spark, {})).collect() == []
