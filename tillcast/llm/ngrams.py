"""Vectorize batches of texts into sparse matrices of hashed character n-grams."""

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

from tillcast.llm.texts import counts_to_offsets

# Column for n-grams that would cross into the next text. Models give it zero weight.
IGNORED_COLUMN = 0

_CHARACTERS_AT_ONCE = 2**15
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_SPACE = 0x20


@dataclass(frozen=True)
class SparseRows:
    """CSR-style matrix: `columns[offsets[i]:offsets[i + 1]]` lists the n-grams of text `i`."""

    offsets: np.ndarray
    columns: np.ndarray

    def per_entry(self, values: np.ndarray) -> np.ndarray:
        """Repeat each text's value once per n-gram in that text."""
        return np.repeat(values, np.diff(self.offsets))

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply by `weights.T`, returning an array of shape (texts, weight rows)."""
        nonempty = np.flatnonzero(np.diff(self.offsets))
        sums = np.zeros((len(self.offsets) - 1, len(weights)))
        for i, row in enumerate(weights):
            sums[nonempty, i] = np.add.reduceat(
                row.take(self.columns), self.offsets[nonempty]
            )
        return sums


@dataclass(frozen=True)
class NGrams:
    """Vectorizer that hashes n-grams of `shortest` to `longest` characters to `2 ** bits` columns.

    Text is lowercased, and everything except letters, marks and digits is replaced with a space.
    Each text is padded with spaces so that n-grams capture word boundaries.
    """

    shortest: int
    longest: int
    bits: int

    @property
    def width(self) -> int:
        """The number of columns."""
        return 2**self.bits

    def of(self, texts: pa.Array) -> Iterator[SparseRows]:
        """Yield bounded-size matrices that sum to the full n-gram counts. Nulls count as empty."""
        padded = [f" {text or ''}{' ' * self.longest}" for text in texts.to_pylist()]
        bounds = counts_to_offsets(np.array([len(text) for text in padded]))
        encoded = "".join([*padded, " " * self.longest]).encode("utf-32-le")
        code_points = np.frombuffer(encoded, np.uint32)
        padding = (bounds[1:, None] - np.arange(self.longest, 0, -1)).ravel()
        for start in range(0, bounds[-1], _CHARACTERS_AT_ONCE):
            count = min(_CHARACTERS_AT_ONCE, bounds[-1] - start)
            normalized = _build_normalization_table().take(
                code_points[start : start + count + self.longest]
            )
            normalized = normalized.astype(np.uint64)
            offsets = (bounds - start).clip(0, count)
            ignored = padding[(padding >= start) & (padding < start + count)] - start
            hashes = np.zeros(count, np.uint64)
            for length in range(1, self.longest + 1):
                hashes += normalized[length - 1 :][:count]
                hashes *= _HASH_MULTIPLIER
                if length >= self.shortest:
                    columns = (hashes >> 64 - self.bits).view(np.int64)
                    columns[ignored] = IGNORED_COLUMN
                    yield SparseRows(offsets, columns)

    def tallies(
        self, texts: pa.Array, wanted: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Count n-grams as (text, column, count) arrays, optionally only for `wanted` columns."""
        row_offsets = np.arange(len(texts)) << self.bits
        index_dtype = np.min_scalar_type((len(texts) << self.bits) - 1)
        cells = []
        for rows in self.of(texts):
            indexes = rows.per_entry(row_offsets) + rows.columns
            cells.append(
                (indexes if wanted is None else indexes[wanted[rows.columns]]).astype(
                    index_dtype
                )
            )
        cells, counts = np.unique(np.concatenate(cells), return_counts=True)
        return *np.divmod(cells.astype(np.int64), self.width), counts


@cache
def _build_normalization_table() -> np.ndarray:
    """Map code points to normalized ones, changing only the Basic Multilingual Plane."""
    table = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    table[: 2**16] = [
        (
            ord(character.lower()[0])
            if unicodedata.category(character)[0] in "LMN"
            else _SPACE
        )
        for character in map(chr, range(2**16))
    ]
    return table
