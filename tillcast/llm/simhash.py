"""Near-duplicate detection with SimHash (Charikar, 2002; Manku, Jain and Das Sarma, 2007).

Each fingerprint is split into `d + 3` blocks of bits. Two fingerprints within Hamming distance `d`
match on at least three blocks, so joining on every combination of three finds all such pairs.
Oversized buckets are split recursively on their remaining bits in the same way. Buckets are never
truncated, and are only self-joined once they are small.
"""

import json
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.components import connected_components
from tillcast.llm.corpus import deduplicate_by_doc_id
from tillcast.llm.tasks import map_texts
from tillcast.llm.texts import Words
from tillcast.operators.joins import join_lookup
from tillcast.sizing import repartition_if_small
from tillcast.workspace import Scratch

SEED = 42
BUCKET_SIZE = 256

_MATCHING_BLOCKS = 3
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash fingerprint of a text as a long.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Shingles are word
    n-grams, ASCII-lowercased and joined by spaces. A text shorter than `shingle_words` forms a
    single shingle. The fingerprint is zero if the text is null or has no words.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        words = Words.of(pc.ascii_lower(texts))
        rows, starts, ends = words.shingles(shingle_words)
        digest = xxhash.xxh64_intdigest
        hashes = np.array(
            [digest(shingle, SEED) for shingle in words.excerpts(starts, ends)], "<u8"
        )
        bit_counts = [
            np.bincount(rows * 256 + byte, minlength=len(words) * 256).reshape(-1, 256)
            @ _BYTE_TO_BITS
            for byte in hashes.view(np.uint8).reshape(-1, 8).T
        ]
        bits = (
            2 * np.hstack(bit_counts) > np.bincount(rows, minlength=len(words))[:, None]
        )
        return pa.array(
            np.packbits(bits, axis=1, bitorder="little").view("<i8").ravel()
        )

    return map_texts(compute_fingerprints, "long", text)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Cluster near duplicates and return each row's `doc_id`, `fingerprint` and `component_id`.

    Documents are connected if their fingerprints are within Hamming distance `max_distance`, and
    `component_id` is the smallest id in the connected component. Null and empty texts form one
    group. Duplicate rows get identical results, and null ids are ignored when labeling components.
    """
    with Scratch(docs.sparkSession) as scratch:
        texts = repartition_if_small(docs.select("doc_id", "text"))
        fingerprints = scratch.store(
            texts.select("doc_id", simhash("text", shingle_words).alias("fingerprint"))
        )
        nodes = scratch.store(
            fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
        )
        edges = find_near_duplicate_pairs(
            nodes.dropna(), max_distance, scratch, bucket_size
        )
        components = nodes.join(
            connected_components(edges, scratch), "node", "left"
        ).select("fingerprint", F.coalesce("root", "node").alias("component_id"))
        groups = join_lookup(
            fingerprints,
            components,
            ["fingerprint"],
            spread_by="doc_id",
            copy_all=False,
        )
        return scratch.keep(scratch.store(groups))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, preserving all columns.

    Rows that share an id are deduplicated with the text hash as the tiebreaker. Rows with a null
    id are dropped.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    canonical_ids = groups.filter(F.col("doc_id") == F.col("component_id")).select(
        "doc_id"
    )
    canonical_docs = docs.join(canonical_ids, "doc_id", "left_semi")
    return deduplicate_by_doc_id(canonical_docs, F.xxhash64("text")).select("row.*")


def find_near_duplicate_pairs(
    nodes: DataFrame,
    max_distance: int,
    scratch: Scratch,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return the (`node`, `other`) pairs within Hamming distance `max_distance`.

    `nodes` must have one row per distinct `fingerprint`. The result may contain duplicate pairs
    and depends on tables stored in `scratch`.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("The distance lies between 0 and 63 bits")
    bucket_keys, mask = ["mask", "key"], F.col("mask")
    candidates, pending_masks, pairs = nodes.withColumn("mask", F.lit(0)), [0], []
    while pending_masks:
        refinements_json = json.dumps(
            {parent: _refine_mask(parent, max_distance) for parent in pending_masks}
        )
        refined_masks = F.from_json(
            F.lit(refinements_json), "map<string, array<long>>"
        )[mask.cast("string")]
        candidates = candidates.select(
            "node", "fingerprint", F.explode(refined_masks).alias("mask")
        )
        candidates = candidates.withColumn("key", F.col("fingerprint").bitwiseAND(mask))
        sizes = candidates.groupBy(bucket_keys).count().filter(F.col("count") > 1)
        needs_split = (F.col("count") > bucket_size) & (
            F.bit_count(mask) < 64 - max_distance
        )
        buckets = scratch.store(
            sizes.select(*bucket_keys, needs_split.alias("crowded"))
        )
        candidates = scratch.store(
            join_lookup(
                candidates,
                buckets,
                bucket_keys,
                spread_by="node",
                how="inner",
                copy_all=False,
            )
        )
        pairs.append(
            _verify_candidate_pairs(candidates.filter(~F.col("crowded")), max_distance)
        )
        candidates = candidates.filter("crowded")
        pending_masks = [
            row.mask
            for row in buckets.filter("crowded").select("mask").distinct().collect()
        ]
    return reduce(DataFrame.union, pairs)


def _verify_candidate_pairs(candidates: DataFrame, max_distance: int) -> DataFrame:
    others = candidates.select(
        "mask",
        "key",
        F.col("node").alias("other"),
        F.col("fingerprint").alias("other_print"),
    )
    distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other_print")))
    is_match = (F.col("node") < F.col("other")) & (distance <= max_distance)
    return (
        candidates.join(others, ["mask", "key"])
        .filter(is_match)
        .select("node", "other")
    )


def _refine_mask(mask: int, max_distance: int) -> list[int]:
    """Extend `mask` so that near duplicates matching on it match on at least one returned mask."""
    free_bits = [
        1 << bit if bit < 63 else -(2**63) for bit in range(64) if not mask >> bit & 1
    ]
    num_blocks = min(max_distance + _MATCHING_BLOCKS, len(free_bits))
    blocks = [sum(free_bits[offset::num_blocks]) for offset in range(num_blocks)]
    return [
        mask + sum(selected)
        for selected in combinations(blocks, num_blocks - max_distance)
    ]
