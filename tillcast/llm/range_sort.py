"""Distributed sample sort of the suffixes of symbol blocks, with one range per task.

Splitters are chosen from a sample of suffixes. Suffixes between two splitters are shuffled to one
task, which computes a value for each and returns it to the source block. Suffixes whose prefix
equals a splitter are ties that need no ordering, so they are never grouped together. Every frequent
prefix becomes a splitter, which keeps ranges small however often a passage repeats.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from typing import Any

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from tillcast.llm import tasks
from tillcast.llm.tasks import PACKED_SCHEMA, Batches
from tillcast.llm.texts import Texts
from tillcast.workspace import Scratch

# Limits the size of the sample collected to the driver and of the broadcast splitters.
MAX_RANGES = 2**16
SAMPLES_PER_RANGE = 32

Block = dict[str, Any]
Records = np.ndarray | dict[str, np.ndarray]


@dataclass(frozen=True)
class Strings:
    """Strings over the alphabet 1 to `largest`, one per row of a table keyed by `block`.

    `read` extracts a row's string. `size` is the total symbol count, and suffixes are compared
    on their first `depth` symbols.
    """

    read: Callable[[Block], np.ndarray]
    size: int
    largest: int
    depth: int

    @property
    def dtype(self) -> np.dtype:
        """The smallest dtype that can hold any symbol."""
        return np.min_scalar_type(self.largest)

    def padded(self, block: Block) -> tuple[np.ndarray, int]:
        """Return a block's zero-padded string and original length. Zero sorts before any symbol."""
        symbols = self.read(block)
        return np.append(symbols, np.zeros(self.depth + 3, symbols.dtype)), len(symbols)


@dataclass(frozen=True)
class Splitters:
    """Sorted, distinct boundary prefixes, with fewer than `capacity` suffixes between neighbours.

    Range `2 * i` holds the suffixes just below prefix `i`, and range `2 * i + 1` holds those that
    start with it.
    """

    prefixes: np.ndarray
    capacity: int

    @classmethod
    def none(cls, strings: Strings) -> "Splitters":
        """Return empty splitters, which put all suffixes in a single range."""
        return cls(np.empty((0, strings.depth), strings.dtype), 2 * strings.size + 2)

    @classmethod
    def sample(
        cls, blocks: DataFrame, strings: Strings, range_size: int
    ) -> "Splitters":
        """Sample splitters so that each range has about `range_size` suffixes."""
        range_size = max(range_size, strings.size // MAX_RANGES, SAMPLES_PER_RANGE)
        if strings.size <= range_size:
            return cls.none(strings)

        def sample_suffixes(batches: Batches) -> Batches:
            for block in iter_blocks(batches):
                symbols, length = strings.padded(block)
                rng = np.random.default_rng([block["block"], strings.depth])
                count = rng.binomial(length, SAMPLES_PER_RANGE / range_size)
                positions = rng.choice(length, count, replace=False)
                prefixes = sliding_window_view(symbols, strings.depth)[positions]
                yield pa.record_batch({"prefixes": [prefixes.tobytes()]})

        samples = tasks.map_batches(
            blocks, sample_suffixes, "prefixes binary"
        ).toArrow()["prefixes"]
        prefixes = Texts.of(samples).data.view(strings.dtype).reshape(-1, strings.depth)
        indexes = np.argsort(_to_sortable_bytes(prefixes))[
            SAMPLES_PER_RANGE::SAMPLES_PER_RANGE
        ]
        # The probability that a range reaches four times the mean size is below 1e-22.
        return cls(np.unique(prefixes[indexes], axis=0), 4 * range_size)

    def shortened(self, depth: int) -> "Splitters":
        """Return splitters truncated for sorting on only the first `depth` symbols."""
        return Splitters(np.unique(self.prefixes[:, :depth], axis=0), self.capacity)

    @property
    def largest_rank(self) -> int:
        """An upper bound on the values returned by `rank`."""
        return (len(self.prefixes) + 1) * self.capacity

    def rank(
        self, range_ids: np.ndarray | int, local_ranks: np.ndarray | int
    ) -> np.ndarray:
        """Return positive global ranks, ordered by range and then by rank within the range."""
        if np.max(local_ranks, initial=0) + 1 >= self.capacity:
            raise OverflowError("A range holds more suffixes than its sample allows")
        return (range_ids + 1) // 2 * self.capacity + (1 - range_ids % 2) * (
            local_ranks + 1
        )

    def select(self, symbols: np.ndarray, mask: np.ndarray, ranges: range) -> tuple:
        """Return the positions and range IDs of suffixes selected by `mask` within `ranges`."""
        first_symbols = symbols[: len(mask)]
        if ranges.start > 0:
            mask = mask & (first_symbols >= self.prefixes[(ranges.start - 1) // 2, 0])
        if ranges.stop <= 2 * len(self.prefixes):
            mask = mask & (first_symbols <= self.prefixes[(ranges.stop - 1) // 2, 0])
        positions = np.flatnonzero(mask)
        range_ids = self._locate(symbols, positions)
        in_range = (range_ids >= ranges.start) & (range_ids < ranges.stop)
        return positions[in_range], range_ids[in_range]

    def _locate(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        if not len(self.prefixes):
            return np.zeros(len(positions), np.int64)
        # The first eight bytes resolve nearly all comparisons; compare full prefixes only on ties.
        depth = self.prefixes.shape[1]
        flat_prefixes = np.append(self.prefixes, np.zeros(8, symbols.dtype))
        boundaries = _leading_bytes(
            flat_prefixes, np.arange(len(self.prefixes)) * depth, depth
        )
        short_keys = _leading_bytes(
            np.append(symbols, np.zeros(8, symbols.dtype)), positions, depth
        )
        insertion_points = np.searchsorted(boundaries, short_keys)
        range_ids = 2 * insertion_points
        tied = np.flatnonzero(
            boundaries.take(insertion_points, mode="clip") == short_keys
        )
        boundaries = _to_sortable_bytes(self.prefixes)
        keys = _to_sortable_bytes(sliding_window_view(symbols, depth)[positions[tied]])
        range_ids[tied] = np.searchsorted(boundaries, keys) + np.searchsorted(
            boundaries, keys, "right"
        )
        return range_ids


@dataclass(frozen=True)
class SortStep:
    """Record schema and callbacks for one distributed sort.

    `wanted` takes a block and its length and returns a mask of the suffixes to sort. `describe`
    returns the `fields` of the suffixes at given positions of the padded string. `answer` computes
    a value up to `largest` for each record in a range, and `answer_tied` does the same for suffixes
    that match a splitter.
    """

    splitters: Splitters
    fields: list[tuple[str, np.dtype]]
    largest: int
    wanted: Callable[[Block, int], np.ndarray]
    describe: Callable[[Block, np.ndarray, np.ndarray], dict[str, np.ndarray]]
    answer: Callable[[int, Records], np.ndarray]
    answer_tied: Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class RangeSorter:
    """Distributed sorter that processes ranges in waves, each shuffling up to ~`wave_bytes`."""

    scratch: Scratch
    block_count: int
    range_size: int
    wave_bytes: int

    def splitters(self, blocks: DataFrame, strings: Strings) -> Splitters:
        """Sample splitters so that each range fits in one task."""
        return Splitters.sample(blocks, strings, self.range_size)

    def run(
        self, blocks: DataFrame, strings: Strings, step: SortStep
    ) -> list[DataFrame]:
        """Run the sort and return one materialized result table per wave, for use by `attach`."""
        position_fields = [
            ("block", np.min_scalar_type(self.block_count)),
            ("place", "u4"),
        ]
        record_dtype = np.dtype([*step.fields, *position_fields])
        result_dtype = np.dtype(
            [("place", "u4"), ("value", np.min_scalar_type(step.largest))]
        )
        num_ranges = 2 * len(step.splitters.prefixes) + 1
        num_waves = (
            strings.size
            * (record_dtype.itemsize + result_dtype.itemsize)
            // self.wave_bytes
            + 1
        )
        bounds = np.unique(
            np.linspace(0, num_ranges, num_waves + 1).astype(int)
        ).tolist()
        return [
            self.scratch.store(
                _run_wave(
                    blocks, strings, step, range(*wave), record_dtype, result_dtype
                )
            )
            for wave in zip(bounds, bounds[1:])
        ]

    def attach(
        self,
        blocks: DataFrame,
        results: list[DataFrame],
        name: str,
        max_value: int,
        alone: bool = False,
    ) -> DataFrame:
        """Store `blocks` with the results as a binary column, indexed by suffix position.

        If `alone` is true, keep only `block` and the new column.
        """
        blocks = blocks.select("block") if alone else blocks
        dtype = np.min_scalar_type(max_value)

        def attach_results(block: pa.Table, parts: pa.Table) -> pa.Table:
            values = np.zeros(max(parts["length"].to_pylist(), default=0), dtype)
            for part in parts.to_pylist():
                positions = np.flatnonzero(
                    np.unpackbits(np.frombuffer(part["mask"], np.uint8)) > 0
                )
                values[positions] = np.frombuffer(part["values"], dtype)
            return block.append_column(name, [[values.tobytes()]])

        grouped_results = reduce(DataFrame.union, results).groupBy("block")
        schema = f"{blocks.schema.toDDL()}, {name} binary"
        attached = self.scratch.store(
            blocks.groupBy("block")
            .cogroup(grouped_results)
            .applyInArrow(attach_results, schema)
        )
        self.scratch.release(*results)
        return attached

    def release(self, blocks: DataFrame) -> None:
        """Release a table stored by `attach`."""
        self.scratch.release(blocks)


class TaskSorter:
    """In-memory counterpart of `RangeSorter` that sorts one block as a single range in a task."""

    block_count = 1

    def splitters(self, block: Block, strings: Strings) -> Splitters:
        """Return empty splitters."""
        return Splitters.none(strings)

    def run(self, block: Block, strings: Strings, step: SortStep) -> np.ndarray:
        """Return the results indexed by position, up to the last selected suffix."""
        symbols, length = strings.padded(block)
        positions = np.flatnonzero(step.wanted(block, length))
        results = np.zeros(positions[-1] + 1, np.min_scalar_type(step.largest))
        records = step.describe(block, symbols, positions) | {
            "place": positions.astype(np.uint32)
        }
        results[positions] = step.answer(0, records)
        return results

    def attach(
        self,
        block: Block,
        results: np.ndarray,
        name: str,
        max_value: int,
        alone: bool = False,
    ) -> Block:
        """Return the block with the results added, or only the results if `alone` is true."""
        return ({} if alone else block) | {name: results.tobytes()}

    def release(self, block: Block) -> None:
        """Do nothing, as this sorter stores no tables."""


def iter_blocks(batches: Batches) -> Iterator[Block]:
    """Iterate over a table of blocks one row at a time."""
    return (
        batch.slice(row, 1).to_pylist()[0]
        for batch in batches
        for row in range(len(batch))
    )


def _run_wave(
    blocks: DataFrame,
    strings: Strings,
    step: SortStep,
    ranges: range,
    record_dtype: np.dtype,
    result_dtype: np.dtype,
) -> DataFrame:
    """Sort the suffixes in `ranges`, returning nonzero results as a mask and values per block."""

    def emit_suffixes(batches: Batches) -> Batches:
        for block in iter_blocks(batches):
            symbols, length = strings.padded(block)
            positions, range_ids = step.splitters.select(
                symbols, step.wanted(block, length), ranges
            )
            is_tied = range_ids & 1 == 1
            # Resolve splitter ties map-side and route them through a per-block passthrough bucket.
            tied_results = tasks.make_records(
                result_dtype,
                place=positions[is_tied],
                value=step.answer_tied(range_ids[is_tied]),
            )
            yield tasks.pack(
                np.full(len(tied_results), -1 - block["block"]), tied_results
            )
            positions = positions[~is_tied]
            range_ids = range_ids[~is_tied]
            fields = step.describe(block, symbols, positions)
            records = tasks.make_records(
                record_dtype, place=positions, block=block["block"], **fields
            )
            yield tasks.pack(range_ids, records)

    def sort_range(rows: pa.Table) -> pa.Table:
        bucket = rows["bucket"][0].as_py()
        if bucket < 0:
            return rows.set_column(0, "bucket", [[-1 - bucket] * len(rows)])
        records = tasks.unpack(rows, record_dtype)
        values = step.answer(bucket, records)
        nonzero = np.flatnonzero(values)
        results = tasks.make_records(
            result_dtype, place=records["place"][nonzero], value=values[nonzero]
        )
        return pa.table(tasks.pack(records["block"][nonzero], results))

    def encode_block_results(rows: pa.Table) -> pa.Table:
        results = tasks.unpack(rows, result_dtype)
        values = np.zeros(int(results["place"].max()) + 1, result_dtype["value"])
        values[results["place"]] = results["value"]
        return pa.table(
            {
                "block": rows["bucket"][:1],
                "length": [len(values)],
                "mask": [np.packbits(values > 0).tobytes()],
                "values": [values.compress(values > 0).tobytes()],
            }
        )

    results = tasks.map_buckets(
        tasks.map_batches(blocks, emit_suffixes, PACKED_SCHEMA),
        sort_range,
        PACKED_SCHEMA,
    )
    schema = "block long, length long, mask binary, values binary"
    return tasks.map_buckets(results, encode_block_results, schema)


def _leading_bytes(
    symbols: np.ndarray, positions: np.ndarray, depth: int
) -> np.ndarray:
    """Pack up to eight bytes of the `depth` symbols at each position into an integer sort key."""
    big_endian = symbols.astype(symbols.dtype.newbyteorder(">"))
    keys = np.ndarray(len(symbols) - 7, ">u8", big_endian, strides=symbols.itemsize)
    return keys[positions].astype(np.uint64) >> max(
        64 - 8 * symbols.itemsize * depth, 0
    )


def _to_sortable_bytes(prefixes: np.ndarray) -> np.ndarray:
    """Encode each row of a symbol matrix as an order-preserving byte string."""
    big_endian = np.ascontiguousarray(prefixes, prefixes.dtype.newbyteorder(">"))
    return big_endian.view(f"S{prefixes.shape[1] * prefixes.itemsize}").ravel()
