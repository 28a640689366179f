"""Flat numpy representations of a batch of texts within a task: bytes, words and their hashes."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are processed in slices that fit the CPU cache. An oversized text gets its own slice.
SLICE_BYTES = 2**18
SLICE_ROWS = 1024

_HASH_BASE = 0x9E3779B97F4A7C15
_INVERSE_HASH_BASE = pow(_HASH_BASE, -1, 2**64)
_SPACE = 0x20
# Number of hash base powers a worker caches across tasks. Longer texts recompute theirs.
_CACHED_POWER_COUNT = 2 * SLICE_BYTES


@dataclass(frozen=True)
class Texts:
    """Texts as UTF-8 bytes: text `i` is `data[bounds[i]:bounds[i + 1]]`. Nulls become empty."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Build `Texts` from a string or binary column."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if not len(column):
            return cls(np.empty(0, np.uint8), np.zeros(1, np.int64))
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def symbols(self) -> np.ndarray:
        """Return one integer symbol per byte; equal bytes have equal symbols."""
        return self.data

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Return the bytes in each `[start, end)` range."""
        data = self.data.tobytes()
        return [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())]

    def keep(self, mask: np.ndarray) -> pa.Array:
        """Filter each text to the bytes selected by `mask` and return a binary column."""
        return binary_column(self.data[mask], counts_to_offsets(mask)[self.bounds])


@dataclass(frozen=True)
class Words:
    """A batch of texts split into words on ASCII whitespace.

    Word `j` is `texts.data[starts[j]:ends[j]]`, and text `i` has words `bounds[i]:bounds[i + 1]`.
    """

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Words":
        """Split a string or binary column into words."""
        texts = Texts.of(column)
        in_word = _is_word_byte(texts.data)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[texts.bounds] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(texts, starts, ends, np.searchsorted(starts, texts.bounds))

    def __len__(self) -> int:
        return len(self.texts)

    def symbols(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        sums, inverses = _prefix_sums(self.texts.data)
        lengths = (self.ends - self.starts).view(np.uint64)
        return mix64(
            (sums[self.ends] - sums[self.starts]) * inverses[self.starts] + lengths
        )

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Return the words in each `[start, end)` range, joined by single spaces."""
        offsets = counts_to_offsets(self.ends - self.starts + 1)
        in_word = np.ones(offsets[-1], bool)
        in_word[offsets[1:] - 1] = False
        normalized = np.full(offsets[-1], _SPACE, np.uint8)
        normalized[in_word] = self.texts.data[_is_word_byte(self.texts.data)]
        return Texts(normalized, offsets).excerpts(
            offsets[starts], offsets[ends] - (ends > starts)
        )

    def shingles(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index and start and end word indices of each `length`-word shingle.

        A text with fewer words yields one shingle, and a text with no words yields none.
        """
        word_counts = np.diff(self.bounds)
        text_indices, positions = explode_counts(
            np.maximum(word_counts - length + 1, word_counts > 0)
        )
        starts = self.bounds[text_indices] + positions
        return (
            text_indices,
            starts,
            starts + np.minimum(word_counts, length)[text_indices],
        )


def iter_slices(column: pa.Array) -> Iterator[slice]:
    """Yield row slices of a text or token list column that are small enough to process at once."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )
    bounds = counts_to_offsets(length_fn(column).fill_null(0).to_numpy())
    start = 0
    while start < len(column):
        size_limit_stop = (
            int(np.searchsorted(bounds, bounds[start] + SLICE_BYTES, "right")) - 1
        )
        stop = min(max(size_limit_stop, start + 1), start + SLICE_ROWS)
        yield slice(start, stop)
        start = stop


def sliding_windows(bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and relative offset of each `length`-symbol window within a text."""
    return explode_counts(np.maximum(np.diff(bounds) - length + 1, 0))


def explode_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each item's group index and position within its group."""
    groups = np.repeat(np.arange(len(counts)), counts)
    return groups, np.arange(len(groups)) - np.repeat(
        counts_to_offsets(counts)[:-1], counts
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def ranges_to_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Convert sorted, non-overlapping ranges to a boolean mask of length `size`."""
    bounds = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(bounds) - 1) % 2 == 1, np.diff(bounds))


def binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column by splitting the bytes of `data` at `offsets`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64)),
        pa.py_buffer(data.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def rolling_hashes(symbols: np.ndarray, length: int) -> np.ndarray:
    """Return a 64-bit polynomial hash of each window of `length` symbols."""
    sums, inverses = _prefix_sums(symbols)
    hashes = sums[length:] - sums[:-length]
    hashes *= inverses[: len(hashes)]
    return hashes


def range_hashes(
    symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Hash each `[start, end)` range of symbols with the same hash as `rolling_hashes`."""
    sums, inverses = _prefix_sums(symbols)
    return (sums[ends] - sums[starts]) * inverses[starts]


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit integers with the bijective SplitMix64 finalizer."""
    values = values.view(np.uint64)
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def _is_word_byte(data: np.ndarray) -> np.ndarray:
    return (data != _SPACE) & ((data < 0x09) | (data > 0x0D))


def _prefix_sums(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    powers, inverses = (
        _get_cached_powers()
        if len(symbols) < _CACHED_POWER_COUNT
        else _compute_powers(len(symbols) + 1)
    )
    sums = np.zeros(len(symbols) + 1, np.uint64)
    np.multiply(symbols, powers[: len(symbols)], out=sums[1:])
    return np.cumsum(sums, out=sums), inverses


@cache
def _get_cached_powers() -> tuple[np.ndarray, np.ndarray]:
    return _compute_powers(_CACHED_POWER_COUNT)


def _compute_powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    powers = np.cumprod(np.full(count, _HASH_BASE, np.uint64)) * _HASH_BASE
    return powers, np.cumprod(np.full(count, _INVERSE_HASH_BASE, np.uint64))
