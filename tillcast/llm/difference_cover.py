"""Suffix sorting with DC3, difference cover modulo 3 (Kärkkäinen, Sanders and Burkhardt, 2006).

The sample consists of the suffixes at positions 1 and 2 modulo 3. Their triples are sorted and
given lexicographic names, the reduced string of names is sorted recursively, and the remaining
suffixes are merged in. Any two suffixes reach sampled positions within two symbols, so comparing
them takes at most two symbols and one rank.

With a `RangeSorter`, each sort and merge is distributed, as in the parallel version by Kulla and
Sanders (2007), and names and ranks are global across blocks. With a `TaskSorter`, the same steps
run on a single block. Suffixes only need to be ordered by their first `depth` symbols, so the
recursion stops once one triple covers that depth, regardless of repeat length.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from tillcast.llm.range_sort import (
    Block,
    RangeSorter,
    Records,
    SortStep,
    Splitters,
    Strings,
    TaskSorter,
)

Sorter = RangeSorter | TaskSorter
Blocks = DataFrame | Block

_TRIPLE = ("first", "second", "third")


@dataclass(frozen=True)
class Ranks:
    """Suffix ranks returned by a sorter's `run`, with `largest` as their upper bound."""

    answers: list[DataFrame] | np.ndarray
    largest: int


def with_sample_ranks(
    sorter: Sorter, blocks: Blocks, strings: Strings, splitters: Splitters
) -> tuple[Blocks, int]:
    """Return the blocks with their sampled suffix `ranks` attached, and the maximum rank."""
    size = 2 * strings.size // 3 + sorter.block_count
    depth = -(-strings.depth // 3)
    radix = strings.largest + 1
    if radix**3 <= 2**32:
        # For a small alphabet, radix-encoding the triples gives lexicographic names without a sort.
        def read_names(block: Block) -> np.ndarray:
            symbols, length = strings.padded(block)
            first, second, third = (symbols[shift:][: length + 1] for shift in range(3))
            return _build_reduced_string(
                (first.astype(np.uint32) * radix + second) * radix + third
            )

        ranks = suffix_ranks(
            sorter, blocks, Strings(read_names, size, 2**32 - 1, depth)
        )
    else:
        names = _name_triples(sorter, blocks, strings, splitters, sampled=True)
        named_blocks = sorter.attach(
            blocks, names.answers, "names", names.largest, alone=True
        )
        dtype = np.min_scalar_type(names.largest)

        def read_names(block: Block) -> np.ndarray:
            return _build_reduced_string(np.frombuffer(block["names"], dtype))

        ranks = suffix_ranks(
            sorter, named_blocks, Strings(read_names, size, names.largest, depth)
        )
        sorter.release(named_blocks)
    return sorter.attach(blocks, ranks.answers, "ranks", ranks.largest), ranks.largest


def suffix_ranks(sorter: Sorter, blocks: Blocks, strings: Strings) -> Ranks:
    """Rank all suffixes by their first `depth` symbols; the order of ties is unspecified."""
    splitters = sorter.splitters(blocks, strings)
    if strings.depth <= 3:
        return _name_triples(sorter, blocks, strings, splitters, sampled=False)
    ranked_blocks, max_rank = with_sample_ranks(sorter, blocks, strings, splitters)

    def rank_range(range_id: int, records: Records) -> np.ndarray:
        order = merged_order(records)
        local_ranks = np.empty_like(order)
        local_ranks[order] = np.arange(len(order))
        return splitters.rank(range_id, local_ranks)

    step = SortStep(
        splitters,
        merge_fields(strings, max_rank),
        splitters.largest_rank,
        wanted=lambda block, length: np.ones(length, bool),
        describe=lambda block, symbols, positions: merge_keys(
            block, symbols, positions, max_rank
        ),
        answer=rank_range,
        answer_tied=lambda range_ids: splitters.rank(range_ids, 0),
    )
    ranks = sorter.run(ranked_blocks, strings, step)
    sorter.release(ranked_blocks)
    return Ranks(ranks, step.largest)


def merge_fields(strings: Strings, max_rank: int) -> list[tuple[str, np.dtype]]:
    """Return the field names and dtypes of `merge_keys`."""
    symbol_dtype = strings.dtype
    rank_dtype = np.min_scalar_type(max_rank)
    return [
        ("first", symbol_dtype),
        ("second", symbol_dtype),
        ("near_rank", rank_dtype),
        ("far_rank", rank_dtype),
    ]


def merge_keys(
    block: Block, symbols: np.ndarray, positions: np.ndarray, max_rank: int
) -> dict[str, np.ndarray]:
    """Return each suffix's first two symbols and the two sample ranks within its first triple."""
    stored_ranks = np.frombuffer(block["ranks"], np.min_scalar_type(max_rank))
    mod1_count = (len(stored_ranks) + 1) // 2
    ranks = np.zeros(len(stored_ranks) + 2, stored_ranks.dtype)
    ranks[0 : len(stored_ranks) : 2], ranks[1 : len(stored_ranks) : 2] = (
        stored_ranks[:mod1_count],
        stored_ranks[mod1_count:],
    )
    sample_indices = 2 * positions // 3
    return {
        "first": symbols[positions],
        "second": symbols[1:][positions],
        "near_rank": ranks[sample_indices],
        "far_rank": ranks[1:][sample_indices],
    }


def merged_order(records: Records) -> np.ndarray:
    """Return the suffix array of one range, as indices into records of `merge_keys` and `place`."""
    residues = records["place"] % 3
    near_ranks = records["near_rank"].copy()
    far_ranks = records["far_rank"].copy()
    mod0, mod1, mod2 = (np.flatnonzero(residues == residue) for residue in range(3))
    sample = np.concatenate([mod1, mod2])
    sample = sample[np.argsort(near_ranks[sample])]

    # Residues 0 and 1 both reach a sampled position at offset 1; residues 0 and 2 at offset 2.
    offset1_keys = _composite_sort_key(
        records["first"], np.where(residues == 0, near_ranks, far_ranks)
    )
    offset2_keys = _composite_sort_key(records["first"], records["second"], far_ranks)
    mod0 = mod0[np.argsort(offset1_keys[mod0])]
    insertion_points = np.searchsorted(np.sort(offset1_keys[mod1]), offset1_keys[mod0])
    insertion_points += np.searchsorted(np.sort(offset2_keys[mod2]), offset2_keys[mod0])

    order = np.full(len(residues), -1)
    order[np.maximum.accumulate(insertion_points) + np.arange(len(mod0))] = mod0
    order[order < 0] = sample
    return order


def _name_triples(
    sorter: Sorter,
    blocks: Blocks,
    strings: Strings,
    splitters: Splitters,
    sampled: bool,
) -> Ranks:
    """Assign lexicographic names to the sampled triples, or to all; equal triples share a name."""
    key_fields = _TRIPLE[: strings.depth] if not sampled else _TRIPLE
    splitters = splitters.shortened(len(key_fields))

    def build_position_mask(block: Block, length: int) -> np.ndarray:
        # Sample the end of the string too, so suffixes of the reduced string cannot compare past it.
        return (
            np.arange(length + 1, dtype=np.uint32) % 3 > 0
            if sampled
            else np.ones(length, bool)
        )

    def rank_triples(range_id: int, records: Records) -> np.ndarray:
        return splitters.rank(
            range_id,
            _dense_rank(_composite_sort_key(*(records[field] for field in key_fields))),
        )

    step = SortStep(
        splitters,
        [(field, strings.dtype) for field in key_fields],
        splitters.largest_rank,
        wanted=build_position_mask,
        describe=lambda block, symbols, positions: {
            field: symbols[shift:][positions] for shift, field in enumerate(key_fields)
        },
        answer=rank_triples,
        answer_tied=lambda range_ids: splitters.rank(range_ids, 0),
    )
    return Ranks(sorter.run(blocks, strings, step), step.largest)


def _build_reduced_string(names: np.ndarray) -> np.ndarray:
    """Build the recursion's input: the names at positions 1, 4, 7... followed by 2, 5, 8..."""
    return np.concatenate([names[1::3], names[2::3]])


def _composite_sort_key(*columns: np.ndarray) -> np.ndarray:
    """Pack the columns into one 64-bit key that preserves their lexicographic order."""
    key = columns[0].astype(np.uint64) - columns[0].min()
    for column in columns[1:]:
        bits = int(column.max()).bit_length()
        if int(key.max()).bit_length() + bits > 64:
            key = _dense_rank(key).view(np.uint64)
        key = key << bits | column
    return key


def _dense_rank(keys: np.ndarray) -> np.ndarray:
    return np.unique(keys, return_inverse=True)[1]
