"""Select the candidate passages a suffix index needs to find all long duplicate substrings.

Most suffixes share only a few symbols with any other, and indexing them would needlessly shuffle
many times the corpus size. Two lossless filters remove them:

- Exact duplicate documents are indexed once, under their smallest ID.
- Each window's anchor is its n-gram with the smallest hash (Schleimer, Wilkerson and Aiken,
  "Winnowing", 2003). Identical windows have identical anchors, so a window with a unique anchor
  cannot be a duplicate. Adjacent windows share anchors, so there are few to count.

The index determines whether each remaining window is a duplicate and where it first occurs.

Anchors also determine which passages must be co-located. Windows with the same anchor get the same
partition key (`home`), which identifies a short region of one text containing that anchor. A near
duplicate is therefore routed to its original's partitions in long spans, and each partition is
small and can be indexed independently. Frequent anchors would skew any partition, so they go to
`COMMON_PARTITION`, whose size is unbounded.
"""

from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm import tasks
from tillcast.llm.spans import (
    SPAN_DTYPE,
    pack_by_owner,
    flatten_spans,
    spans_per_owner,
    merge_spans,
)
from tillcast.llm.tasks import PACKED_SCHEMA, Batches, Unit
from tillcast.llm.texts import Texts, Words, rolling_hashes, mix64, explode_counts
from tillcast.operators.joins import join_lookup
from tillcast.sizing import repartition_if_small
from tillcast.workspace import Scratch

RECORDS_PER_BUCKET = 2**19
COMMON_PARTITION = 0
SYMBOLS_PER_PARTITION = 2048

# Split a large shuffle into at most this many waves, so only one wave is on disk at a time.
MAX_WAVES = 4
BYTES_PER_WAVE = 2**30

_PARTITIONED_SPAN_DTYPE = np.dtype([*SPAN_DTYPE.descr, ("home", "i4")])
# A span of windows in one text that share an anchor. An empty span marks the tag as frequent.
_ANCHOR_DTYPE = np.dtype(
    [("tag", "u4"), ("owner", "i8"), ("start", "i4"), ("end", "i4")]
)
_POSITION_MASK = np.uint64(2**32 - 1)


@dataclass(frozen=True)
class Candidates:
    """Candidate passages and exact duplicates, stored in the caller's `Scratch` context.

    `passages` has `doc_id`, `start`, `size`, `home` and `passage`. `copies` has the `doc_id` and
    `size` of each text at least one window long that duplicates an earlier document, `source_id`.
    """

    passages: DataFrame
    copies: DataFrame


def find_candidates(
    docs: DataFrame,
    unit: Unit,
    window: int,
    scratch: Scratch,
    *,
    sieve: bool,
    frequent: int = 2
) -> Candidates:
    """Filter `docs` to the passages that may contain duplicate windows.

    An anchor qualifies if it is selected in two texts, or at `frequent` or more positions.
    If `sieve` is false, every distinct text goes to the common partition in full, which is cheaper
    when nearly all of the corpus is duplicated.
    """
    texts = repartition_if_small(
        docs.select(F.col("doc_id").cast("long"), "text").dropna()
    )
    digests = scratch.store(
        texts.select(
            "doc_id",
            tasks.size_in(unit, "text").cast("int").alias("size"),
            F.unhex(F.sha2("text", 256)).alias("digest"),
            F.xxhash64("text").alias("text_key"),
        ).filter(F.col("size") >= window)
    )
    distinct = scratch.store(
        digests.groupBy("digest", "text_key", "size").agg(
            F.min("doc_id").alias("source_id"), F.count("*").alias("rows")
        )
    )
    duplicated = distinct.filter(F.col("rows") > 1).select("digest", "source_id")
    copies = scratch.store(
        join_lookup(
            digests,
            duplicated,
            ["digest"],
            spread_by="doc_id",
            how="inner",
            copy_all=False,
        )
        .filter(F.col("doc_id") > F.col("source_id"))
        .select("doc_id", "size", "source_id")
        .distinct()
    )
    if sieve:
        num_symbols = digests.agg(F.sum("size")).first()[0] or 0
        spans = _spans_with_shared_anchors(
            texts, unit, window, num_symbols, frequent, scratch
        )
        spans = spans.join(distinct, "text_key")
    else:
        bounds = F.lit(0).alias("start"), F.col("size").alias("end")
        full_span = F.struct(*bounds, F.lit(COMMON_PARTITION).alias("home"))
        spans = distinct.withColumn("spans", F.array(full_span))
    candidate_docs = texts.join(
        spans.select(F.col("source_id").alias("doc_id"), "spans"), "doc_id"
    )
    passages = scratch.store(_extract_passages(candidate_docs, unit, window))
    scratch.release(digests, distinct)
    return Candidates(passages, copies)


def count_shuffle_waves(shuffled_bytes: int) -> int:
    """Return the number of waves to use for a shuffle of the given size."""
    return min(shuffled_bytes // BYTES_PER_WAVE + 1, MAX_WAVES)


def _spans_with_shared_anchors(
    texts: DataFrame,
    unit: Unit,
    window: int,
    num_symbols: int,
    frequent: int,
    scratch: Scratch,
) -> DataFrame:
    """Return, per `text_key`, the `spans` of windows whose anchor is also selected elsewhere."""
    ngram_size = max(1, window * 4 // 7)
    expected_anchors = 2 * num_symbols // (window - ngram_size + 2)
    num_buckets = expected_anchors // RECORDS_PER_BUCKET + 1
    num_waves = count_shuffle_waves(expected_anchors * _ANCHOR_DTYPE.itemsize)
    wide_dtype = np.dtype([("tag", "u8"), *_ANCHOR_DTYPE.descr[1:]])

    def emit_anchors(wave: int, batches: Batches) -> Batches:
        chunks = (
            _extract_anchors(
                unit.of(batch["text"]),
                batch["text_key"].to_numpy(),
                window,
                ngram_size,
                wide_dtype,
            )
            for batch in tasks.slice_batches(batches, "text")
        )
        wave_chunks = (
            chunk.compress((chunk["tag"] >> 32) % num_buckets % num_waves == wave)
            for chunk in chunks
        )
        for anchors in tasks.rebatch_records(wave_chunks, RECORDS_PER_BUCKET):
            common_spans, remaining = _split_frequent_anchors(anchors, frequent)
            # The high 32 bits of the hash select the bucket; only the low 32 bits are shuffled.
            yield tasks.pack(
                (remaining["tag"] >> 32) % num_buckets, remaining.astype(_ANCHOR_DTYPE)
            )
            passthrough_buckets = mix64(common_spans["owner"].copy()) % num_buckets
            yield tasks.pack(-1 - passthrough_buckets.astype(np.int64), common_spans)

    def find_shared_spans(bucket: tuple[pa.Scalar, ...], batches: Batches) -> Batches:
        if bucket[0].as_py() < 0:
            yield from (
                pack_by_owner(tasks.unpack(batch, _PARTITIONED_SPAN_DTYPE), num_buckets)
                for batch in batches
            )
            return
        remaining = np.empty(0, _ANCHOR_DTYPE)
        chunks = (tasks.unpack(batch, _ANCHOR_DTYPE) for batch in batches)
        for anchors in tasks.rebatch_records(chunks, 2 * RECORDS_PER_BUCKET):
            common_spans, remaining = _split_frequent_anchors(
                tasks.joined([remaining, anchors], _ANCHOR_DTYPE), frequent
            )
            yield pack_by_owner(common_spans, num_buckets)
        yield pack_by_owner(_partition_shared_spans(remaining), num_buckets)

    # A task's output depends on which texts are batched together, so sort for repeatable retries.
    keyed = texts.select(F.xxhash64("text").alias("text_key"), "text")
    keyed = keyed.sortWithinPartitions("text_key")
    anchor_dfs = (
        tasks.map_batches(keyed, partial(emit_anchors, wave), PACKED_SCHEMA)
        for wave in range(num_waves)
    )
    span_dfs = [
        scratch.store(tasks.map_buckets(anchors, find_shared_spans, PACKED_SCHEMA))
        for anchors in anchor_dfs
    ]
    spans = scratch.store(
        spans_per_owner(
            reduce(DataFrame.union, span_dfs), "text_key", _PARTITIONED_SPAN_DTYPE
        )
    )
    scratch.release(*span_dfs)
    return spans


def _extract_anchors(
    texts: Texts | Words,
    owners: np.ndarray,
    window: int,
    ngram_size: int,
    dtype: np.dtype,
) -> np.ndarray:
    """Return one record per run of windows anchored at the same n-gram occurrence."""
    hashes = rolling_hashes(texts.symbols(), ngram_size)
    minimizers = hashes & ~_POSITION_MASK
    minimizers |= np.arange(len(hashes), dtype=np.uint64)
    width = ngram_size
    while width < window:
        step = min(width - ngram_size + 1, window - width)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width += step

    bounds = texts.bounds
    stops = np.maximum(bounds[1:] - window + 1, bounds[:-1])
    is_edge = np.zeros(bounds[-1] + 1, bool)
    is_edge[1 : len(minimizers)] = minimizers[1:] != minimizers[:-1]
    is_edge[bounds] = is_edge[stops] = True
    edges = np.flatnonzero(is_edge)
    rows = np.searchsorted(bounds, edges[:-1], "right") - 1
    in_bounds = edges[:-1] < stops[rows]
    starts = edges[:-1][in_bounds]
    ends = edges[1:][in_bounds]
    rows = rows[in_bounds]
    return tasks.make_records(
        dtype,
        tag=mix64(hashes[minimizers[starts] & _POSITION_MASK]),
        owner=owners[rows],
        start=starts - bounds[rows],
        end=ends - bounds[rows] + window - 1,
    )


def _split_frequent_anchors(
    anchors: np.ndarray, frequent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the spans of anchors known to be frequent, and the remaining records sorted by tag.

    Each frequent tag is forwarded as a single empty marker record, regardless of its count.
    """
    anchors = anchors.take(np.argsort(anchors["tag"].copy()))
    counts = np.diff(tasks.run_starts(anchors["tag"]), append=len(anchors))
    positions = np.flatnonzero(np.repeat(counts > 1, counts))
    repeated = anchors.take(positions)

    # Deduplicate the identical records produced by copies of the same text.
    order = np.lexsort([repeated[name] for name in ("start", "owner", "tag")])
    order = order[
        tasks.run_starts(*(repeated[name][order] for name in anchors.dtype.names))
    ]
    repeated = repeated.take(order)
    tag_starts = tasks.run_starts(repeated["tag"])
    counts = np.diff(tag_starts, append=len(repeated))
    is_frequent = (counts >= frequent) | np.logical_or.reduceat(
        repeated["end"] == 0, tag_starts
    )
    is_common = np.repeat(is_frequent, counts)

    keep_mask = np.ones(len(anchors), bool)
    markers = positions[order[tag_starts[is_frequent]]]
    keep_mask[positions] = False
    keep_mask[positions[order[~is_common]]] = keep_mask[markers] = True
    anchors["end"][markers] = 0
    common_anchors = repeated.compress(is_common & (repeated["end"] > 0))
    return _anchors_to_spans(common_anchors, COMMON_PARTITION), anchors.compress(
        keep_mask
    )


def _partition_shared_spans(anchors: np.ndarray) -> np.ndarray:
    """Return partitioned spans for anchors shared across texts. Input must be sorted by tag."""
    tag_starts = tasks.run_starts(anchors["tag"])
    counts = np.diff(tag_starts, append=len(anchors))
    owners = anchors["owner"].copy()
    min_owners = np.minimum.reduceat(owners, tag_starts)
    is_shared = min_owners != np.maximum.reduceat(owners, tag_starts)
    starts = np.where(owners == np.repeat(min_owners, counts), anchors["start"], 0)
    regions = (
        min_owners + np.maximum.reduceat(starts, tag_starts) // SYMBOLS_PER_PARTITION
    )
    partition_ids = (mix64(regions[is_shared]) >> 34) + COMMON_PARTITION + 1
    shared_anchors = anchors.compress(np.repeat(is_shared, counts))
    return _anchors_to_spans(
        shared_anchors, np.repeat(partition_ids, counts[is_shared])
    )


def _anchors_to_spans(
    anchors: np.ndarray, partition_ids: np.ndarray | int
) -> np.ndarray:
    fields = {name: anchors[name] for name in SPAN_DTYPE.names}
    return merge_spans(
        tasks.make_records(_PARTITIONED_SPAN_DTYPE, **fields, home=partition_ids)
    )


def _extract_passages(
    docs: DataFrame, unit: Unit, window: int, max_windows: int = 2**15
) -> DataFrame:
    """Extract each span's text, splitting long spans into overlapping passages."""

    def slice_passages(batches: Batches) -> Batches:
        for batch in tasks.slice_batches(batches, "text"):
            texts = unit.of(batch["text"])
            rows, starts, ends = flatten_spans(batch["spans"], texts.bounds)
            span_ids, chunk_ids = explode_counts(
                np.maximum((ends - starts - window) // max_windows + 1, 0)
            )
            rows = rows[span_ids]
            starts = starts[span_ids] + chunk_ids * max_windows
            ends = np.minimum(ends[span_ids], starts + max_windows + window - 1)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "start": (starts - texts.bounds[rows]).astype(np.int32),
                    "size": (ends - starts).astype(np.int32),
                    "home": batch["spans"].flatten().field("home").take(span_ids),
                    "passage": pa.array(texts.excerpts(starts, ends), pa.binary()),
                }
            )

    schema = "doc_id long, start int, size int, home int, passage binary"
    return tasks.map_batches(docs, slice_passages, schema)
