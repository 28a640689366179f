"""Assign packed examples to tree nodes and build per-node histograms.

Examples are pre-aggregated by node and day profile, and by node and store. Only these much smaller
aggregates are added to each feature's bins. Day aggregates are added once per group of blocks that
share the same day profiles.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
from pyspark import RDD

from tillcast.batches import representative_indices, ranks, run_length_encode
from tillcast.models.blocks import Binning, Block

# A block and a bitmap of the examples sampled for the current tree.
Sample = tuple[Block, np.ndarray]

# If the per-task histograms exceed this total size, reduce them on the executors before collecting.
MOST_COLLECTED_BYTES = 2**25

# Examples processed per slice, sized so that the arrays fit in the CPU cache.
SLICE_ROWS = 2**16

_NODES_PER_MASK = 64

# Minimum examples per (node, store-month) for all store features to share one aggregate.
_ROWS_PER_SHARED_CELL = 16


def build_node_masks(allows: list[np.ndarray]) -> list[np.ndarray]:
    """Build a (feature, bin) bitmask table per 64 nodes, marking the nodes that allow each bin.

    The nodes must be disjoint, so that the masks of an example's bins share at most one bit.
    """
    masks = []
    for offset in range(0, len(allows), _NODES_PER_MASK):
        chunk = allows[offset : offset + _NODES_PER_MASK]
        dtype = np.min_scalar_type(2 ** len(chunk) - 1)
        masks.append(
            sum(allowed.astype(dtype) << bit for bit, allowed in enumerate(chunk))
        )
    return masks


def sample_block(block: Block, row_share: float, seed: tuple[int, ...]) -> Sample:
    """Sample each example with probability `row_share`, deterministically for a given `seed`."""
    row_count = len(block.days)
    random_bits = np.random.PCG64([*seed, int(block.number), 1]).random_raw(
        row_count // 2 + 1
    )
    return block, np.packbits(
        random_bits.view(np.uint32)[:row_count] <= int(row_share * (2**32 - 1))
    )


def sum_by_bin(
    samples: RDD[Sample], binning: Binning, allows: list[np.ndarray]
) -> np.ndarray:
    """Sum the weights and weighted residuals of sampled examples by node, feature and bin."""
    masks = build_node_masks(allows)
    shape = (len(allows), 2, *binning.shape)
    used_bins = np.flatnonzero(
        [np.arange(shape[-1]) <= len(edges) for edges in binning.edges]
    )

    def sum_partition(partition: Iterator[Sample]) -> Iterator[tuple[int, np.ndarray]]:
        histograms = _build_histograms(partition, binning, masks, shape[0])
        return enumerate(histograms.reshape(*shape[:2], -1).take(used_bins, axis=2))

    totals = np.zeros((*shape[:2], len(used_bins)), np.int64)
    partial_sums = samples.mapPartitions(sum_partition)
    num_partitions = samples.getNumPartitions()
    if num_partitions * totals.nbytes > MOST_COLLECTED_BYTES:
        partial_sums = partial_sums.reduceByKey(
            np.add, min(num_partitions, len(allows))
        )
    for node, sums in partial_sums.collect():
        totals[node] += sums
    result = np.zeros(shape, np.int64)
    result.reshape(*shape[:2], -1)[:, :, used_bins] = totals
    return result


def compute_residuals(
    block: Block, binning: Binning, masks: list[np.ndarray], leaf_values: np.ndarray
) -> np.ndarray:
    """Return each residual minus its leaf value, given the leaf masks from `build_node_masks`."""
    day_groups, day_bits = _group_by_reachable_nodes(
        masks, binning.of_day, block.day_bins
    )
    store_groups, store_bits = _group_by_reachable_nodes(
        masks, binning.of_store, block.store_bins
    )
    num_day_groups = day_bits.shape[1]
    residuals = block.residuals.copy()

    def get_leaf_values(stores: np.ndarray, days: np.ndarray) -> np.ndarray:
        result = np.int32(0)
        for offset, store_mask, day_mask in zip(
            _mask_offsets(masks), store_bits, day_bits
        ):
            # With no bit set, `bits - 1` wraps to all ones, so its popcount selects the padded 0.
            padded_values = np.append(
                leaf_values[offset : offset + _NODES_PER_MASK], np.int32(0)
            )
            bits = store_mask.take(stores) & day_mask.take(days)
            result = result + padded_values.take(
                np.bitwise_count(bits - 1), mode="clip"
            )
        return result

    lookup_table = None
    if store_bits.shape[1] * num_day_groups <= len(residuals):
        lookup_table = get_leaf_values(
            np.arange(store_bits.shape[1])[:, None], np.arange(num_day_groups)
        )
    for row_slice in _iter_row_slices(block):
        stores = store_groups.take(block.stores[row_slice], mode="clip")
        days = day_groups.take(block.days[row_slice], mode="clip")
        if lookup_table is None:
            residuals[row_slice] -= get_leaf_values(stores, days)
        else:
            residuals[row_slice] -= lookup_table.take(
                stores * num_day_groups + days, mode="clip"
            )
    return residuals


def _build_histograms(
    samples: Iterable[Sample],
    binning: Binning,
    masks: list[np.ndarray],
    node_count: int,
) -> np.ndarray:
    histograms = np.zeros((node_count, 2, *binning.shape), np.int64)
    histogram_views = [
        histograms[offset : offset + _NODES_PER_MASK] for offset in _mask_offsets(masks)
    ]
    for _, group in groupby(samples, lambda sample: sample[0].day_bins.tobytes()):
        accumulators = []
        for block, sample_bitmap in group:
            accumulators = accumulators or [
                _HistogramAccumulator(binning, block.day_bins, *p)
                for p in zip(masks, histogram_views)
            ]
            is_sampled = np.unpackbits(sample_bitmap, count=len(block.days)).view(bool)
            for accumulator in accumulators:
                accumulator.add(block, is_sampled)
        for accumulator in accumulators:
            accumulator.close()
    return histograms


class _HistogramAccumulator:
    """Accumulates blocks with identical `day_bins` into the `sums` of the nodes in `mask`.

    Weight and weighted residual are packed into a complex number so both are added in one step.
    """

    def __init__(
        self, binning: Binning, day_bins: np.ndarray, mask: np.ndarray, sums: np.ndarray
    ):
        self.binning = binning
        self.day_bins = day_bins
        self.mask = mask
        self.sums = sums
        self.day_bits = _find_reachable_nodes(mask, binning.of_day, day_bins)
        self.by_day = np.zeros(len(sums) * day_bins.shape[1], complex)

    def add(self, block: Block, is_sampled: np.ndarray) -> None:
        features = self.binning.of_store
        node_count = len(self.sums)
        store_months, run_lengths = run_length_encode(block.stores)
        store_bits = (
            _find_reachable_nodes(self.mask, features, block.store_bins)
            .take(store_months)
            .repeat(run_lengths)
        )
        is_shared = node_count * block.store_bins.shape[
            1
        ] * _ROWS_PER_SHARED_CELL <= len(block.days)
        feature_groups = []
        split_index = 0 if is_shared else self.binning.steady
        for feature_slice in (slice(split_index), slice(split_index, None)):
            if features[feature_slice]:
                keys, bins = _compact_bins(block.store_bins[feature_slice])
                feature_groups.append(
                    (
                        keys,
                        features[feature_slice],
                        bins,
                        np.zeros(node_count * bins.shape[1], complex),
                    )
                )
        for row_slice in _iter_row_slices(block):
            days, stores = (
                block.days[row_slice].astype(np.intp),
                block.stores[row_slice],
            )
            bits = self.day_bits.take(days, mode="clip")
            bits &= store_bits[row_slice]
            row_indices = np.flatnonzero((bits != 0) & is_sampled[row_slice])
            days, stores, bits, weights, residuals = (
                values.take(row_indices, mode="clip")
                for values in (
                    days,
                    stores,
                    bits,
                    block.weights[row_slice],
                    block.residuals[row_slice],
                )
            )
            stores = stores.astype(np.intp)
            nodes = np.bitwise_count(bits - 1).astype(np.intp) if node_count > 1 else 0
            stats = np.empty(len(row_indices), complex)
            stats.real = weights
            np.multiply(stats.real, residuals, out=stats.imag)
            np.add.at(self.by_day, days + nodes * self.day_bins.shape[1], stats)
            for keys, _, bins, partial_sums in feature_groups:
                np.add.at(
                    partial_sums,
                    keys.take(stores, mode="clip") + nodes * bins.shape[1],
                    stats,
                )
        for _, *feature_group in feature_groups:
            self._add_to_bins(*feature_group)

    def close(self) -> None:
        self._add_to_bins(self.binning.of_day, self.day_bins, self.by_day)

    def _add_to_bins(
        self, features: list[int], bins: np.ndarray, partial_sums: np.ndarray
    ) -> None:
        """Add `partial_sums`, one per node and column of `bins`, to the feature histograms."""
        node_count = len(self.sums)
        bin_count = self.sums.shape[-1]
        nonzero_indices = np.flatnonzero(partial_sums.real != 0)
        stats = partial_sums.take(nonzero_indices)
        node_offsets = nonzero_indices // bins.shape[1]
        columns = nonzero_indices - node_offsets * bins.shape[1]
        node_offsets *= bin_count
        for feature, feature_bins in zip(features, bins):
            histogram = np.zeros(node_count * bin_count, complex)
            np.add.at(
                histogram, node_offsets + feature_bins.take(columns, mode="clip"), stats
            )
            components = (
                histogram.view(float).astype(np.int64).reshape(node_count, bin_count, 2)
            )
            self.sums[:, :, feature] += components.transpose(0, 2, 1)


def _find_reachable_nodes(
    mask: np.ndarray, features: list[int], bins: np.ndarray
) -> np.ndarray:
    """Return a bitmask of the reachable nodes for each column of `bins`."""
    all_node_bits = np.bitwise_or.reduce(mask[0])
    bits = np.full(bins.shape[1], all_node_bits)
    is_split_feature = (mask != all_node_bits).any(axis=1)
    for feature, feature_bins in zip(features, bins):
        if is_split_feature[feature]:
            bits &= mask[feature].take(feature_bins, mode="clip")
    return bits


def _group_by_reachable_nodes(
    masks: list[np.ndarray], features: list[int], bins: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Group columns of `bins` by reachable nodes; return group IDs and each group's bitmasks."""
    bits = np.array([_find_reachable_nodes(mask, features, bins) for mask in masks])
    group_ids = ranks(*bits)
    return group_ids, bits.take(representative_indices(group_ids), axis=1)


def _compact_bins(bins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce duplicate columns in `bins`; return each column's new index and the new table."""
    if len(bins) == 1:
        return bins[0].astype(np.intp), np.arange(int(bins.max()) + 1)[None]
    is_run_start = np.append(True, (bins[:, 1:] != bins[:, :-1]).any(axis=0))
    return np.cumsum(is_run_start) - 1, bins.compress(is_run_start, axis=1)


def _mask_offsets(masks: list[np.ndarray]) -> range:
    return range(0, len(masks) * _NODES_PER_MASK, _NODES_PER_MASK)


def _iter_row_slices(block: Block) -> Iterator[slice]:
    return (
        slice(start, start + SLICE_ROWS)
        for start in range(0, len(block.days), SLICE_ROWS)
    )
