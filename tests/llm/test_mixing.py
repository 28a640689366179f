"""Tests for source mixing: targets, shard sampling, permutations and blocks."""

from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import collect_by_doc_id, table, with_clashing_columns
from tillcast.llm import mixing
from tillcast.llm.mixing import Recipe, permute_indexes, plan_mix, shard_counts

DOCS_SCHEMA = "doc_id long, source string, text string"
RECIPE = Recipe(weights=(5, 2, 1), volume=1.5, block_size=16, blocks_per_shard=25)


def test_small_source_shortfall_is_redistributed_by_weight():
    sizes = {None: 100, "a": 600, "Z": 10, "é": 290}
    assert RECIPE.targets(sizes) == pytest.approx(
        {"Z": 20, "a": 2560 / 3, "é": 1280 / 3, None: 200}
    )
    assert Recipe({"a": 1}, volume=9).targets({"a": 5, "b": 5}) == {"a": 10, "b": 0}


@given(st.integers(1, 300), st.integers(0, 2**64 - 1))
def test_every_key_produces_a_permutation(count, key):
    permuted = permute_indexes(
        np.arange(count), np.full(count, count), np.full(count, key, np.uint64)
    )
    assert sorted(permuted) == list(range(count))
    assert count < 30 or list(permuted) != list(range(count))


@given(
    st.lists(st.integers(0, 60), min_size=1, max_size=5).filter(sum), st.integers(5, 40)
)
def test_shards_are_full_and_meet_quotas(quotas, shard_size):
    cumulative = np.zeros(len(quotas), int)
    for shard in range(-(-sum(quotas) // shard_size)):
        offsets, counts = shard_counts(np.array(quotas), shard, shard_size, seed=1)
        assert list(offsets) == list(cumulative) and counts.sum() == min(
            shard_size, sum(quotas) - shard * shard_size
        )
        cumulative += counts
    assert list(cumulative) == quotas


@pytest.fixture(scope="module")
def rows():
    # Each word encodes its document id and position.
    sizes = [n * 7 % 45 for n in range(120)] + [4000]
    sources = ["hot", "hot", "a", None, "hot", "b"]
    texts = [
        " \n".join(f"{n}:{pos}" for pos in range(size)) for n, size in enumerate(sizes)
    ]
    return [(n, sources[n % 6], text) for n, text in enumerate(texts)] + [
        (-1, "silent", None)
    ]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return with_clashing_columns(
        table(spark, DOCS_SCHEMA, [*rows, rows[5], (None, "a", "no id")])
    )


@pytest.fixture(scope="module")
def mix(docs):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(mixing, "DOCUMENTS_PER_RUN", 9)
        return plan_mix(docs, RECIPE)


def test_each_source_meets_its_target(mix, rows):
    usage = collect_by_doc_id(mix.usage())
    assert {doc_id: row.size for doc_id, row in usage.items()} == {
        doc_id: len((text or "").split()) for doc_id, _, text in rows
    }
    assert all(0 <= row.taken <= 2 * row.size for row in usage.values())
    for source, size, target in {
        (r.source, r.source_size, r.target) for r in usage.values()
    }:
        group = [row for row in usage.values() if row.source == source]
        assert (sum(r.size for r in group), sum(r.taken for r in group)) == (
            size,
            round(target),
        )


def test_blocks_and_documents_contain_exactly_the_sampled_words(mix, docs, rows):
    blocks = mix.blocks(docs).collect()
    mixed_docs = mix.as_documents(docs).collect()
    word_counts = Counter(word for block in blocks for word in block.tokens)
    assert word_counts == Counter(
        word for doc in mixed_docs for word in doc.text.split()
    )
    assert max(word_counts.values()) == 2
    sampled = Counter(int(word.split(":")[0]) for word in word_counts.elements())
    assert sampled == Counter(
        {n: row.taken for n, row in collect_by_doc_id(mix.usage()).items()}
    )

    assert sorted((b.shard, b.slot) for b in blocks) == [
        divmod(n, 25) for n in range(len(blocks))
    ]
    assert max(Counter(b.source for b in blocks if len(b.tokens) != 16).values()) <= 2
    assert [doc.text for doc in mixed_docs if doc.doc_id == 2] == [rows[2][2]] * 2
    assert list(mixed_docs[0].asDict()) == docs.columns


def test_mix_depends_on_seed_but_not_on_partitioning(docs):
    def collect_pieces(df, recipe):
        return set(plan_mix(df, recipe).pieces.collect())

    baseline = collect_pieces(docs, RECIPE)
    assert baseline == collect_pieces(docs.repartition(5, "text"), RECIPE)
    assert baseline != collect_pieces(docs, replace(RECIPE, seed=1))


@pytest.mark.parametrize("silent", [[], [(1, None, "")]])
def test_mix_is_empty_when_input_has_no_words(spark, silent):
    docs = table(spark, DOCS_SCHEMA, silent)
    mix = plan_mix(docs, RECIPE)
    assert [row.taken for row in mix.usage().collect()] == [0] * len(silent)
    assert mix.as_documents(docs).collect() == []


def test_plan_and_output_resolve_duplicate_ids_to_same_row(spark):
    rows = [
        (1, "web", "a"),
        (1, "books", "b c d"),
        (1, "news", "e f"),
        (1, None, "e f"),
    ]
    mix = plan_mix(table(spark, DOCS_SCHEMA, rows), Recipe(weights=(1,)))
    reversed_df = table(spark, DOCS_SCHEMA, reversed(rows))
    (planned,), (actual,) = (
        mix.usage().collect(),
        mix.as_documents(reversed_df).collect(),
    )
    assert (actual.source, len(actual.text.split())) == (planned.source, planned.taken)
    assert [block.tokens for block in mix.blocks(reversed_df).collect()] == [
        actual.text.split()
    ]


@pytest.mark.parametrize(
    "change",
    [{"weights": ()}, {"weights": {"a": -1}}, {"volume": np.nan}, {"block_size": 0}],
)
def test_rejects_invalid_recipe(change):
    with pytest.raises(ValueError, match="A mix needs"):
        replace(RECIPE, **change)
