"""Tests for compact, lossless serialization of rows and blocks."""

import pickle

import numpy as np
import pyarrow as pa
import pytest
from pyspark import SparkContext

from tillcast import batches
from tillcast.models import boosting, histograms
from tillcast.models.blocks import BLOCK_SCHEMA, Binning, Block

ROW_COUNT = 20_000


@pytest.fixture
def block():
    rng = np.random.default_rng(1)
    return Block(
        number=np.array(3),
        scatter=np.array(0.5),
        days=rng.integers(0, 300, ROW_COUNT, np.uint16),
        stores=np.arange(400, dtype=np.uint16).repeat(ROW_COUNT // 400),
        weights=(1 + (rng.random(ROW_COUNT) < 0.01)).astype(np.uint8),
        residuals=rng.integers(-(10**6), 10**6, ROW_COUNT, np.int32),
        day_bins=rng.integers(0, 8, (1, 300), np.uint8),
        store_bins=rng.integers(0, 8, (2, 400), np.uint8),
    )


def test_block_round_trips_compactly_as_pickle_and_row(block):
    pickled = pickle.dumps(block)
    row = list(block.as_row().values())
    assert len(pickled) < 6.5 * ROW_COUNT and sum(map(len, row)) < 5.5 * ROW_COUNT
    for restored in (pickle.loads(pickled), Block.of_row(row)):
        for name, expected in vars(block).items():
            np.testing.assert_array_equal(
                getattr(restored, name), expected, strict=True
            )


def test_blocks_are_partitioned_evenly_across_cores(spark, block, output, monkeypatch):
    spark.createDataFrame([block.as_row()] * 6, BLOCK_SCHEMA).coalesce(1).write.parquet(
        output
    )
    blocks_df = spark.read.parquet(output)
    monkeypatch.setattr(SparkContext, "defaultParallelism", 3)
    assert boosting._load_blocks(blocks_df).glom().map(len).collect() == [2, 2, 2]


@pytest.mark.parametrize("nodes", [1, 2, 8])
def test_histograms_sum_weights_and_residuals_per_node(block, nodes):
    binning = Binning([np.arange(7)] * 3, of_day=[0], of_store=[1, 2], steady=1)
    allowed_bins = np.ones((nodes, *binning.shape), bool)
    allowed_bins[:, 0] = np.eye(8, dtype=bool)[:nodes]
    masks = histograms.build_node_masks(list(allowed_bins))
    sample = histograms.sample_block(block, 1.0, (1,))

    bins = np.vstack([block.day_bins[:, block.days], block.store_bins[:, block.stores]])
    expected = np.zeros((8, 2, *binning.shape), np.int64)
    for feature, feature_bins in enumerate(bins):
        np.add.at(expected, (bins[0], 0, feature, feature_bins), block.weights)
        np.add.at(
            expected,
            (bins[0], 1, feature, feature_bins),
            block.weights * block.residuals,
        )
    assert (
        histograms._build_histograms([sample], binning, masks, nodes)
        == expected[:nodes]
    ).all()


def test_chunks_of_sequential_ids_compress_to_under_one_byte_per_row():
    table = pa.table(
        {"id": np.arange(ROW_COUNT), "label": ["a", None, "", "b"] * (ROW_COUNT // 4)}
    )
    chunks = batches.compress_chunks(table, np.array([1, 9_998, 10_001]))
    assert chunks.nbytes < ROW_COUNT
    assert batches.decompress_chunks(chunks).equals(table)


@pytest.mark.parametrize("size", [0, 1, 8, 13])
def test_byte_compression_round_trips_any_length(size):
    payload = bytes(range(size))
    assert (
        batches.decompress_bytes(batches.compress_bytes(payload)).to_pybytes()
        == payload
    )


@pytest.mark.parametrize(
    "ids",
    [
        [7, 9, 10],
        [2**62, 2**62 + 1, 2**62 + 3],
        [-(2**63), 0, 2**63 - 1],
        [-1, 0, None],
    ],
)
def test_ranks_preserve_id_order(ids):
    column = pa.chunked_array([[ids[2], ids[0]], [ids[1], ids[0]]], pa.int64())
    assert batches.ranks(column).tolist() == [2, 0, 1, 0]
    assert batches.ranks(column, np.array([0, 1, 0, 0])).tolist() == [3, 1, 2, 0]
