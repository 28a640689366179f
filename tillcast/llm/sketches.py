"""Document fingerprints as bottom-k sketches (Broder, 1997; Beyer et al., 2007).

A sketch holds the `size` smallest distinct hashes of a text's word shingles, as an ascending array
of longs. The smallest hashes of a union are among the smallest of its inputs, so merging sketches
is lossless. Estimates are exact for texts with fewer than `size` shingles; otherwise the error is
about `1 / sqrt(size)`. Use the same `size` for all operations.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.tasks import map_texts, run_starts
from tillcast.llm.texts import (
    SLICE_ROWS,
    Words,
    counts_to_offsets,
    range_hashes,
    mix64,
    explode_counts,
)
from tillcast.operators.ranking import top_n_per_group

SKETCH_SIZE = 128
SHINGLE_WORDS = 5

# The remaining high bits of a long hold the row index, so one sort handles every text in a slice.
HASH_BITS = 63 - (SLICE_ROWS - 1).bit_length()


def sketch(
    text: Column | str, size: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute the bottom-k sketch of a text.

    A text shorter than `shingle_words` forms a single shingle. The sketch is empty if the text is
    null or has no words.
    """

    def compute_sketches(texts: pa.Array) -> pa.Array:
        words = Words.of(texts)
        rows, starts, ends = words.shingles(shingle_words)
        hashes = mix64(range_hashes(words.symbols(), starts, ends)) >> 64 - HASH_BITS
        keys = np.sort(rows << HASH_BITS | hashes.view(np.int64))
        keys = keys[run_starts(keys)]
        distinct_counts = np.bincount(keys >> HASH_BITS, minlength=len(words))
        rows, ranks = explode_counts(np.minimum(distinct_counts, size))
        bottom_k = keys[counts_to_offsets(distinct_counts)[rows] + ranks] % 2**HASH_BITS
        offsets = counts_to_offsets(np.minimum(distinct_counts, size)).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, bottom_k)

    return map_texts(compute_sketches, "array<long>", text)


def merge(left: Column, right: Column, size: int = SKETCH_SIZE) -> Column:
    """Merge two sketches into the sketch of the union of their shingles."""
    return F.slice(F.sort_array(F.array_union(left, right)), 1, size)


def merge_sketches_by_key(
    sketches: DataFrame, keys: Sequence[str], size: int = SKETCH_SIZE
) -> DataFrame:
    """Merge the `sketch` column by `keys`, for example across a document's chunks or a source.

    Chunks that overlap by the shingle length minus one word give exactly the full text's sketch.
    Each task emits at most `size` hashes per group. Null sketches are treated as empty.
    """
    hashes = sketches.select(
        F.struct(*keys).alias("group"), F.explode_outer("sketch").alias("hash")
    )
    order = [F.asc_nulls_last("hash")]
    bottom_k = top_n_per_group(hashes.distinct(), ["group"], order, size, "place")
    merged = bottom_k.groupBy("group").agg(
        F.sort_array(F.collect_list("hash")).alias("sketch")
    )
    return merged.select("group.*", "sketch")


def resemblance(left: Column, right: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity of two shingle sets, returning 1 if both are empty."""
    union = merge(left, right, size)
    intersection = F.array_intersect(union, F.array_intersect(left, right))
    return F.coalesce(F.try_divide(F.size(intersection), F.size(union)), F.lit(1.0))


def containment(query: Column, reference: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimate the fraction of `query` shingles found in `reference`, or 1 if `query` is empty.

    Only hashes in the range covered by the `reference` sketch are compared. The result is null if
    the reference text is so much larger that no `query` hash falls in that range.
    """
    num_shared = F.size(F.array_intersect(query, reference))
    kth_hash = F.try_element_at(reference, F.lit(size))
    num_missing = (
        F.array_position(F.sort_array(F.array_union(query, reference)), kth_hash) - size
    )
    num_compared = F.coalesce(num_shared + num_missing, F.size(query))
    return F.when(F.size(query) == 0, 1.0).otherwise(
        F.try_divide(num_shared, num_compared)
    )


def estimate_distinct_shingles(hashes: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimate the number of distinct shingles with the k-minimum-values (KMV) estimator."""
    covered_fraction = (F.try_element_at(hashes, F.lit(size)) + 1) / float(2**HASH_BITS)
    return F.coalesce((size - 1) / covered_fraction, F.size(hashes).cast("double"))


def to_fingerprint(hashes: Column) -> Column:
    """Serialize a sketch to JSON. Equal sketches produce equal strings."""
    return F.to_json(hashes)


def from_fingerprint(fingerprint: Column) -> Column:
    """Deserialize a sketch written by `to_fingerprint`."""
    return F.from_json(fingerprint, "array<long>")
