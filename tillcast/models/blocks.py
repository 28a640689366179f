"""Pack the training examples of a large history into blocks, at about ten bytes per example.

Every feature depends on either the day type (date, promotion, holidays) or the store-month. A block
holds the examples of a few hundred stores, and stores the binned features once per day type and
once per store-month. Each example then consists of two indices, a weight and a residual.

Targets are integer multiples of `TARGET_UNIT`, so their sums do not depend on partitioning.
"""

import io
import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, fields, replace
from datetime import date
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.batches import (
    Batches,
    chunks,
    compress_bytes,
    compress_chunks,
    decompress_bytes,
    decompress_chunks,
    representative_indices,
    ranks,
    run_length_encode,
    sort_keys,
)
from tillcast.operators.features import DAY_FEATURES, MONTHLY_FEATURES
from tillcast.workers import narrow_rows, configure_workers
from tillcast.workspace import Scratch

TARGET_UNIT = 1e-7
BLOCK_ROWS = 2**19

# Reports partitioned into blocks per batch. Each part has a fixed overhead, however small it is.
_SHUFFLE_BATCH_ROWS = 3 * 2**18

# Number of blocks held in memory at once to build a shared day-type lookup table.
_BLOCKS_PER_CALENDAR = 8

# As in Spark ML, only the bin edges come from a sample. Every example is binned and used.
_BIN_EDGE_SAMPLE_SIZE = 2**15

_DAY_TYPE_COLUMNS = ("sale_date", "promo", "state_holiday", "school_holiday")
_INPUT_COLUMNS = ("store_id", *_DAY_TYPE_COLUMNS)
_ARRAY_COLUMNS = ("scatter", "days", "stores", "weights", "targets")


@dataclass(frozen=True)
class Block:
    """A block of binned training examples.

    Example `i` has the bins `day_bins[:, days[i]]` and `store_bins[:, stores[i]]`, and aggregates
    `weights[i]` reports with identical inputs. `scatter` is the sum of squared deviations of the
    reports from their example means, which is the block's irreducible error.
    """

    number: np.ndarray
    scatter: np.ndarray
    days: np.ndarray
    stores: np.ndarray
    weights: np.ndarray
    residuals: np.ndarray
    day_bins: np.ndarray
    store_bins: np.ndarray

    @classmethod
    def of_row(cls, row: Sequence[bytes]) -> "Block":
        """Deserialize a block from a `BLOCK_SCHEMA` row."""
        return cls(
            *(np.load(pa.BufferReader(decompress_bytes(value))) for value in row)
        )

    def as_row(self) -> dict[str, bytes]:
        """Serialize this block to a `BLOCK_SCHEMA` row."""
        return {
            name: _serialize_array(values)[0].as_py()
            for name, values in vars(self).items()
        }

    def __getstate__(self) -> dict[str, object]:
        """Run-length encode repetitive arrays, as blocks are sent to workers at each tree level."""
        state = dict(vars(self))
        for name in ("stores", "weights"):
            values, lengths = run_length_encode(state[name])
            lengths = _downcast(lengths)
            if values.nbytes + lengths.nbytes < state[name].nbytes / 2:
                state[name] = values, lengths
        return state

    def __setstate__(self, state: dict[str, object]) -> None:
        for name, values in state.items():
            vars(self)[name] = (
                np.repeat(*values) if isinstance(values, tuple) else values
            )


BLOCK_SCHEMA = ", ".join(f"{field.name} binary" for field in fields(Block))
BLOCK_WRITE_OPTIONS = {"parquet.enable.dictionary": "false"}


@dataclass(frozen=True)
class Binning:
    """Bin edges per feature. A value falls in bin `k` or lower if it is at most edge `k`.

    `of_day` and `of_store` hold the feature index of each row of `day_bins` and `store_bins`. The
    first `steady` features in `of_store` are constant across all months of a store.
    """

    edges: list[np.ndarray]
    of_day: list[int]
    of_store: list[int]
    steady: int

    @property
    def shape(self) -> tuple[int, int]:
        """The number of features and the maximum number of bins per feature."""
        return len(self.edges), max(map(len, self.edges)) + 1

    def bins(self, vectors: pa.ChunkedArray, features: list[int]) -> np.ndarray:
        """Convert feature vectors to bin indices, with one row for each of `features`."""
        values = _lists_to_matrix(vectors, len(features))
        bins = np.empty(values.shape, np.min_scalar_type(self.shape[1] - 1))
        for row, feature in enumerate(features):
            bins[row] = np.searchsorted(self.edges[feature], values[row])
        return bins


@contextmanager
def gathered_examples(days: DataFrame, row_count: int) -> Iterator[DataFrame]:
    """Yield a scratch table of all store-days and their `target`, with one row per block.

    The table has no features yet, so it can be reused for models with any features and settings.
    """
    configure_workers(days.sparkSession)
    num_blocks = math.ceil(row_count / BLOCK_ROWS)
    block_id = (
        F.pmod(F.xxhash64("store_id"), F.lit(num_blocks)).cast("int").alias("block")
    )
    parts = days.select(block_id, *_INPUT_COLUMNS, "target").mapInArrow(
        _partition_into_blocks, "block int, part binary"
    )
    inputs_type = f"array<{days.select(*_INPUT_COLUMNS).schema.simpleString()}>"

    def assemble_group(group: pa.Table) -> pa.Table:
        return _assemble_block(group, math.ceil(_BIN_EDGE_SAMPLE_SIZE / num_blocks))

    schema = f"block int, kinds int, profiles {inputs_type}, reports array<bigint>, drawn {inputs_type}, "
    schema += ", ".join(f"{name} binary" for name in _ARRAY_COLUMNS)
    by_block = parts.repartition(num_blocks, "block").groupBy("block")
    with Scratch(days.sparkSession) as scratch:
        with narrow_rows(days.sparkSession):
            gathered = scratch.store(by_block.applyInArrow(assemble_group, schema))
        yield gathered


@contextmanager
def examples_until(gathered: DataFrame, cutoff: date) -> Iterator[DataFrame]:
    """Yield the `gathered_examples` dated on or before `cutoff`, without a shuffle."""

    def truncate_blocks(batches: Batches) -> Batches:
        for batch in batches:
            for block in batch.to_struct_array():
                yield from _truncate_block(block, cutoff)

    with Scratch(gathered.sparkSession) as scratch:
        yield scratch.store(gathered.mapInArrow(truncate_blocks, gathered.schema))


def count_reports_by_profile(gathered: DataFrame, of_day: bool) -> DataFrame:
    """Return a representative store-day and `reports` count for each profile in each block.

    The profiles are day types if `of_day` is true, and store-months otherwise.
    """
    zipped = F.arrays_zip("profiles", "reports")
    num_day_types = F.col("kinds")
    selected = (
        F.slice(zipped, 1, num_day_types)
        if of_day
        else F.slice(zipped, num_day_types + 1, F.size("reports"))
    )
    return (
        gathered.select(F.inline(selected))
        .select("profiles.*", "reports")
        .filter("reports > 0")
    )


def pack_examples(
    gathered: DataFrame,
    describe: Callable[[DataFrame], DataFrame],
    features: Sequence[str],
    max_bins: int,
    scratch: Scratch,
) -> tuple[DataFrame, Binning]:
    """Bin the `gathered_examples` and write them as a table of blocks to the caller's `scratch`.

    `describe` adds the `features` to store-days, along with `start`, the baseline for residuals.
    """

    def feature_array(indices: Sequence[int]) -> Column:
        return F.array(*(F.col(features[i]).cast("double") for i in indices)).cast(
            "array<double>"
        )

    all_indices = range(len(features))
    sample = (
        describe(gathered.select(F.inline("drawn")))
        .select(feature_array(all_indices))
        .toArrow()
    )
    monthly_indices = [i for i in all_indices if features[i] in MONTHLY_FEATURES]
    static_indices = [
        i for i in all_indices if features[i] not in (*DAY_FEATURES, *MONTHLY_FEATURES)
    ]
    binning = Binning(
        [
            _compute_bin_edges(values, max_bins)
            for values in _lists_to_matrix(sample[0], len(features))
        ],
        [i for i in all_indices if features[i] in DAY_FEATURES],
        static_indices + monthly_indices,
        len(static_indices),
    )

    def attach_bins(examples: pa.Table, profile_features: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            [_build_binned_block(examples, profile_features, binning).as_row()]
        )

    exploded = F.posexplode("profiles").alias("position", "inputs")
    profiles = gathered.select(F.col("block").alias("owner"), "kinds", exploded).select(
        "owner",
        "position",
        (F.col("position") < F.col("kinds")).alias("is_day"),
        "inputs.*",
    )
    vector = F.when(F.col("is_day"), feature_array(binning.of_day)).otherwise(
        feature_array(binning.of_store)
    )
    profile_features = describe(profiles).select(
        "owner", "position", "is_day", "start", vector.alias("own")
    )
    cogrouped = (
        gathered.select("block", *_ARRAY_COLUMNS)
        .groupBy("block")
        .cogroup(profile_features.groupBy("owner"))
    )
    with narrow_rows(gathered.sparkSession):
        blocks = scratch.store(
            cogrouped.applyInArrow(attach_bins, BLOCK_SCHEMA), **BLOCK_WRITE_OPTIONS
        )
    return blocks, binning


def with_shared_days(blocks: Iterator[Block]) -> Iterator[Block]:
    """Reindex day types so that each group of consecutive blocks shares one `day_bins` array."""
    while group := list(islice(blocks, _BLOCKS_PER_CALENDAR)):
        bins = np.hstack([block.day_bins for block in group])
        day_codes = ranks(np.zeros(bins.shape[1], np.int64), *bins)
        shared_bins = bins.take(representative_indices(day_codes), axis=1)
        end_offsets = np.cumsum([block.day_bins.shape[1] for block in group])
        for block_day_codes in np.split(_downcast(day_codes), end_offsets[:-1]):
            block = group.pop(0)
            yield replace(
                block, days=block_day_codes.take(block.days), day_bins=shared_bins
            )


def _partition_into_blocks(batches: Batches) -> Batches:
    """Pre-aggregate a partition's reports and split them into compressed parts keyed by block."""
    for reports in chunks(batches, _SHUFFLE_BATCH_ROWS):
        stats = {
            "weight": np.ones(len(reports), np.int64),
            "total": np.rint(reports["target"].to_numpy() / TARGET_UNIT).astype(
                np.int64
            ),
            "scatter": np.zeros(len(reports)),
        }
        # This sort order gives most columns long runs of one value, which compress quickly.
        keys = sort_keys(
            reports["block"], _encode_day_types(reports), reports["store_id"]
        )
        first_rows, *aggregates = _aggregate_by_key(keys, *stats.values())
        inputs = {name: reports[name].take(first_rows) for name in _INPUT_COLUMNS}
        examples = pa.table(inputs | dict(zip(stats, aggregates)))
        block_ids, sizes = np.unique(
            reports["block"].to_numpy().take(first_rows), return_counts=True
        )
        yield pa.record_batch(
            {"block": block_ids, "part": compress_chunks(examples, sizes)}
        )


def _encode_day_types(rows: pa.Table) -> np.ndarray:
    return ranks(*(rows[name] for name in _DAY_TYPE_COLUMNS))


def _aggregate_by_key(keys: np.ndarray, *stats: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return a representative row index and the weight, total and scatter per key, in key order."""
    order = np.argsort(keys)
    starts = np.flatnonzero(np.diff(keys.take(order), prepend=-1) != 0)
    first_rows = order.take(starts)
    sizes = np.diff(starts, append=len(keys))
    weight, total, scatter = (values.take(first_rows) for values in stats)

    # Most keys have a single row, so only aggregate the duplicates.
    duplicated = np.flatnonzero(sizes > 1)
    sizes = sizes[duplicated]
    offsets = np.cumsum(sizes) - sizes
    rows = order[
        np.arange(sizes.sum()) + np.repeat(starts[duplicated] - offsets, sizes)
    ]
    weights, totals, scatters = (values[rows] for values in stats)
    weight[duplicated], total[duplicated] = (
        np.add.reduceat(v, offsets) for v in (weights, totals)
    )
    deviations = totals / weights - np.repeat(
        total[duplicated] / weight[duplicated], sizes
    )
    scatter[duplicated] = np.add.reduceat(scatters + weights * deviations**2, offsets)
    return first_rows, weight, total, scatter


def _assemble_block(parts: pa.Table, sample_size: int) -> pa.Table:
    rows = decompress_chunks(parts["part"])
    day_codes = _encode_day_types(rows)
    store_codes = ranks(rows["store_id"])
    stats = (rows[name].to_numpy() for name in ("weight", "total", "scatter"))
    first_rows, weights, totals, scatter = _aggregate_by_key(
        store_codes * len(rows) + day_codes, *stats
    )
    day_codes = day_codes.take(first_rows)
    store_codes = store_codes.take(first_rows)
    inputs = rows.select(_INPUT_COLUMNS)
    day_types = inputs.take(first_rows[representative_indices(day_codes)])
    month_codes = ranks(pc.floor_temporal(day_types["sale_date"], unit="month"))
    store_month_codes = ranks(store_codes, month_codes.take(day_codes))
    targets = np.rint(totals / weights).astype(np.int32)
    return _build_block_row(
        parts["block"][0].as_py(),
        pa.concat_tables(
            [
                day_types,
                inputs.take(first_rows[representative_indices(store_month_codes)]),
            ]
        ),
        np.bincount(day_codes, scatter),
        (
            _downcast(day_codes),
            _downcast(store_month_codes),
            _downcast(weights),
            targets,
        ),
        sample_size,
    )


def _truncate_block(block: pa.StructScalar, cutoff: date) -> list[pa.RecordBatch]:
    profiles = pa.Table.from_struct_array(block["profiles"].values)
    scatter, *arrays = (_deserialize_array(block[name]) for name in _ARRAY_COLUMNS)
    day_mask = pc.less_equal(profiles["sale_date"][: len(scatter)], cutoff).fill_null(
        False
    )
    day_mask = day_mask.to_numpy()
    example_mask = day_mask.take(arrays[0])
    if not example_mask.any():
        return []
    arrays, sample_size = [values[example_mask] for values in arrays], len(
        block["drawn"]
    )
    row = _build_block_row(
        block["block"].as_py(), profiles, scatter * day_mask, arrays, sample_size
    )
    return row.to_batches()


def _build_block_row(
    number: int,
    profiles: pa.Table,
    scatter: np.ndarray,
    arrays: Sequence[np.ndarray],
    sample_size: int,
) -> pa.Table:
    """Build the `gathered_examples` row for one block, with one `scatter` value per day type.

    `profiles` holds one representative store-day per day type, followed by one per store-month.
    """
    day_codes, store_month_codes, weights, _ = arrays
    dimensions = (day_codes, len(scatter)), (
        store_month_codes,
        len(profiles) - len(scatter),
    )
    report_counts = np.concatenate(
        [np.bincount(codes, weights, size) for codes, size in dimensions]
    )
    sample_rows = np.random.default_rng(number).choice(
        len(day_codes), min(sample_size, len(day_codes)), False
    )
    store_ids = profiles["store_id"][len(scatter) :].take(
        store_month_codes[sample_rows]
    )
    sample = (
        profiles.select(_DAY_TYPE_COLUMNS)
        .take(day_codes[sample_rows])
        .add_column(0, "store_id", store_ids)
    )

    def to_list_array(inputs: pa.Table) -> pa.Array:
        return pa.ListArray.from_arrays(
            [0, len(inputs)], inputs.to_struct_array().combine_chunks()
        )

    return pa.table(
        {
            "block": pa.array([number], pa.int32()),
            "kinds": pa.array([len(scatter)], pa.int32()),
            "profiles": to_list_array(profiles),
            "reports": pa.ListArray.from_arrays(
                [0, len(report_counts)], report_counts.astype(np.int64)
            ),
            "drawn": to_list_array(sample),
            **dict(zip(_ARRAY_COLUMNS, map(_serialize_array, (scatter, *arrays)))),
        }
    )


def _build_binned_block(
    examples: pa.Table, profile_features: pa.Table, binning: Binning
) -> Block:
    scatter, day_codes, store_month_codes, weights, targets = (
        _deserialize_array(col[0]) for col in examples.columns[1:]
    )
    is_day = profile_features["is_day"]
    day_types = profile_features.filter(is_day)
    store_months = profile_features.filter(pc.invert(is_day))
    day_types = day_types.take(representative_indices(ranks(day_types["position"])))
    day_bins = binning.bins(day_types["own"], binning.of_day)
    day_bin_codes = ranks(np.zeros(len(day_types), np.int64), *day_bins)
    positions = ranks(store_months["position"])
    store_bins = binning.bins(store_months["own"], binning.of_store)
    store_bin_codes = ranks(np.zeros_like(positions), *store_bins)

    # As in a join, a store with multiple attribute rows has its examples repeated once per row.
    order = np.lexsort([store_bin_codes, positions])
    counts = np.bincount(positions)
    repeats = counts[store_month_codes]
    rows = np.repeat(np.arange(len(store_month_codes)), repeats)
    month_rows = order[
        np.arange(len(rows))
        + (np.cumsum(counts)[store_month_codes] - np.cumsum(repeats))[rows]
    ]
    baselines = np.rint(store_months["start"].to_numpy() / TARGET_UNIT).astype(np.int32)
    return Block(
        number=np.array(examples["block"][0].as_py()),
        scatter=np.array(scatter.sum()),
        days=_downcast(day_bin_codes)[day_codes[rows]],
        stores=_downcast(store_bin_codes)[month_rows],
        weights=weights[rows],
        residuals=targets[rows] - baselines[month_rows],
        day_bins=day_bins.take(representative_indices(day_bin_codes), axis=1),
        store_bins=store_bins.take(representative_indices(store_bin_codes), axis=1),
    )


def _compute_bin_edges(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Return midpoints between adjacent distinct values as bin edges.

    With more than `max_bins` distinct values, pick those that give roughly equal-frequency bins.
    """
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = distinct[:-1] / 2 + distinct[1:] / 2
    if len(distinct) <= max_bins:
        return midpoints
    quantile_indices = np.searchsorted(
        np.cumsum(counts), np.arange(1, max_bins) * len(values) / max_bins
    )
    return np.unique(midpoints.take(quantile_indices, mode="clip"))


def _lists_to_matrix(lists: pa.ChunkedArray, length: int) -> np.ndarray:
    return pc.list_flatten(lists).fill_null(0).to_numpy().reshape(len(lists), length).T


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max()))


def _serialize_array(values: np.ndarray) -> pa.Array:
    np.save(buffer := io.BytesIO(), values)
    return pa.array([compress_bytes(buffer.getvalue())], pa.binary())


def _deserialize_array(value: pa.Scalar) -> np.ndarray:
    return np.load(pa.BufferReader(decompress_bytes(value.as_buffer())))
