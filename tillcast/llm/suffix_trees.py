"""Word-level substring deduplication using a suffix tree built one subtree at a time.

The tree is partitioned by variable-length prefixes (Phoophakdee and Zaki, TRELLIS, 2007; Mansour
et al., ERa, 2011): a hot prefix, one with too many suffixes, is extended word by word until its
subtree is small. Subtrees are assigned to groups that fit in a task's memory and built top-down.
An internal node at depth `window` is a repeated window, and its leaves are the occurrences.
Consecutive repeated windows are merged into maximal repeats, so subtrees are expanded no further
and suffixes are truncated to `window` words before the shuffle. Words are compared exactly, with
hashes used only for partitioning. Windows too frequent for one task are matched by SHA-256 instead.
"""

from collections.abc import Iterator
from functools import reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm import tasks
from tillcast.llm.passages import (
    RECORDS_PER_BUCKET,
    find_candidates,
    count_shuffle_waves,
)
from tillcast.llm.spans import (
    SPAN_DTYPE,
    SPANS_TYPE,
    pack_by_owner,
    flatten_spans,
    spans_column,
    merge_spans,
)
from tillcast.llm.tasks import PACKED_SCHEMA, Batches
from tillcast.llm.texts import Words, ranges_to_mask, mix64, sliding_windows
from tillcast.workspace import Scratch

# Maximum number of hot prefixes per prefix length, which bounds the size of their broadcast.
MAX_HOT_PREFIXES = 2**18

_SAMPLES_PER_HOT_PREFIX = 24
_PREFIXES_PER_GROUP = 8
_SUFFIXES_PER_SPLIT = 4096
# Group id for suffixes whose full window is too frequent for one task.
_SKEWED_GROUP = -1

_REPEAT_DTYPE = np.dtype(
    [("owner", "i8"), ("source", "i8"), ("shift", "i4"), *SPAN_DTYPE.descr[1:]]
)
_REPEATS_SCHEMA = "doc_id long, start int, end int, source_id long, source_start int"


def remove_repeats(
    docs: DataFrame,
    window: int = 20,
    *,
    suffixes_per_group: int = 100_000,
    sieve: bool = True,
    single_spaced: bool = False,
) -> DataFrame:
    """Remove every sequence of `window` words that has an earlier occurrence.

    An earlier occurrence has a smaller `doc_id` or starts earlier in the same `text`, based on the
    original input. Adds or replaces `n_words`, `n_removed`, `removed` (merged word ranges,
    zero-based and end-exclusive) and `kept_text`. The remaining words keep their original
    whitespace, or are joined by single spaces if `single_spaced` is set.

    A null text has no words and stays null. Nothing is removed from texts shorter than the window
    or rows with a null id. Rows that share an id are one document and are not matched against each
    other.
    """
    repeats = maximal_repeats(
        docs, window, suffixes_per_group=suffixes_per_group, sieve=sieve
    )
    spans = repeats.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end")).alias("removed")
    )

    def remove_spans(texts: pa.Array, removed: pa.Array) -> pa.Array:
        return _remove_word_spans(texts, removed, single_spaced)

    result = F.col("removed")
    schema = f"n_words long, n_removed long, kept_text string, removed {SPANS_TYPE}"
    return (
        docs.drop("removed")
        .join(spans, "doc_id", "left")
        .withColumn("removed", tasks.map_texts(remove_spans, schema, "text", "removed"))
        .withColumns(
            {
                name: result[name]
                for name in ("n_words", "n_removed", "kept_text", "removed")
            }
        )
    )


def maximal_repeats(
    docs: DataFrame,
    window: int = 20,
    *,
    suffixes_per_group: int = 100_000,
    sieve: bool = True,
) -> DataFrame:
    """Find each maximal span of at least `window` words that repeats earlier text, and its source.

    Words `[start, end)` of `doc_id` match those starting at `source_start` in `source_id`, which
    is the first occurrence of each of their windows. An exact duplicate of a full text is reported
    as one repeat of the first document with that text. See `find_candidates` for `sieve`.
    """
    if window < 1:
        raise ValueError("A window holds at least one word")
    spark = docs.sparkSession
    with Scratch(spark) as scratch:
        candidates = find_candidates(docs, Words, window, scratch, sieve=sieve)
        totals = F.sum(F.col("size") - window + 1), F.sum(F.octet_length("passage"))
        num_suffixes, num_bytes = (
            total or 0 for total in candidates.passages.agg(*totals).first()
        )
        num_groups = num_suffixes // suffixes_per_group + 1
        threshold = max(
            suffixes_per_group // _PREFIXES_PER_GROUP,
            num_suffixes // MAX_HOT_PREFIXES,
            1,
        )
        hot_prefixes = _find_hot_prefixes(candidates.passages, window, threshold)
        hot_prefixes_bc = spark.sparkContext.broadcast(hot_prefixes)

        num_waves = count_shuffle_waves(num_bytes * window)
        num_buckets = num_suffixes // RECORDS_PER_BUCKET + 1
        repeat_dfs = []
        for wave in range(num_waves):
            suffixes = _build_suffixes(
                candidates.passages,
                window,
                hot_prefixes_bc,
                num_groups,
                range(wave, num_groups, num_waves),
            )
            repeat_dfs.append(
                scratch.store(_link_duplicate_leaves(suffixes, window, num_buckets))
            )
        if len(hot_prefixes[-1]):
            skewed_repeats = _link_skewed_duplicate_leaves(
                candidates.passages, window, hot_prefixes_bc, num_buckets
            )
            repeat_dfs.append(scratch.store(skewed_repeats))

        repeats = tasks.map_buckets(
            reduce(DataFrame.union, repeat_dfs), _merge_repeats, _REPEATS_SCHEMA
        )
        exact_duplicates = candidates.copies.select(
            "doc_id", F.lit(0), "size", "source_id", F.lit(0)
        )
        return scratch.keep(scratch.store(repeats.union(exact_duplicates)))


def find_full_depth_nodes(suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the tree over the rows of a symbol matrix and return its full-depth nodes.

    Returns the row indices of their leaves, grouped by node, and each node's start offset. If a
    node's suffixes share the next symbol, its edge is extended; otherwise they are sorted into
    children. A child with a single suffix is a leaf and is pruned.
    """
    leaves = np.arange(len(suffixes))
    nodes = np.zeros(len(suffixes), np.int64)
    for column in np.ascontiguousarray(suffixes.T):
        edges = nodes << 32 | column[leaves]
        is_branch = (nodes[1:] == nodes[:-1]) & (edges[1:] != edges[:-1])
        branch_indices = np.flatnonzero(
            np.isin(nodes, nodes[1:][is_branch], kind="table")
        )
        order = branch_indices[np.argsort(edges[branch_indices])]
        leaves[branch_indices], edges[branch_indices] = leaves[order], edges[order]
        sizes = np.diff(tasks.run_starts(edges), append=len(edges))
        leaves = leaves[np.repeat(sizes > 1, sizes)]
        nodes = np.repeat(np.flatnonzero(sizes > 1), sizes[sizes > 1])
    return leaves, tasks.run_starts(nodes)


def _find_hot_prefixes(
    passages: DataFrame, window: int, threshold: int
) -> list[np.ndarray]:
    """Return hashes of the prefixes shared by roughly `threshold` or more suffixes, by length.

    Counts are estimated from a sample. Sampling error affects partitioning but not correctness.
    """
    min_samples = min(threshold, _SAMPLES_PER_HOT_PREFIX)

    def sample_prefixes(batches: Batches) -> Batches:
        for batch in tasks.slice_batches(batches, "passage"):
            words = Words.of(batch["passage"])
            doc_ids, starts, positions = _locate_suffixes(batch, words, window)
            positions = positions[
                mix64(doc_ids * 1_000_003 + starts) % threshold < min_samples
            ]
            symbols = words.symbols()
            prefixes = np.zeros((window + 1, len(positions)), np.uint64)
            for depth in range(window):
                prefixes[depth + 1] = mix64(
                    prefixes[depth] + symbols[positions + depth]
                )
            depths = np.repeat(np.arange(window), len(positions))
            yield pa.record_batch(
                {"depth": depths, "prefix": prefixes[1:].ravel().view(np.int64)}
            )

    sample = tasks.map_batches(passages, sample_prefixes, "depth long, prefix long")
    hot_prefixes = (
        sample.groupBy("depth", "prefix")
        .count()
        .filter(F.col("count") >= min_samples)
        .toArrow()
    )
    depths = hot_prefixes["depth"].to_numpy()
    prefixes = hot_prefixes["prefix"].to_numpy().view(np.uint64)
    return [np.sort(prefixes[depths == depth]) for depth in range(window)]


def _locate_suffixes(
    batch: pa.RecordBatch, words: Words, window: int
) -> tuple[np.ndarray, ...]:
    """Return each suffix's document id, start offset in that document and position in `words`."""
    rows, offsets = sliding_windows(words.bounds, window)
    doc_ids = batch["doc_id"].to_numpy()[rows]
    starts = batch["start"].to_numpy()[rows]
    return doc_ids, starts + offsets, words.bounds[rows] + offsets


def _assign_groups(
    symbols: np.ndarray,
    positions: np.ndarray,
    hot_prefixes: list[np.ndarray],
    num_groups: int,
) -> np.ndarray:
    """Assign each suffix to a group by hashing its shortest prefix that is not hot."""
    group_ids = np.full(len(positions), _SKEWED_GROUP)
    pending = np.arange(len(positions))
    prefixes = np.zeros(len(positions), np.uint64)
    for depth, hot_hashes in enumerate(hot_prefixes):
        prefixes = mix64(prefixes + symbols[positions[pending] + depth])
        is_hot = (
            np.append(hot_hashes, np.uint64(0))[np.searchsorted(hot_hashes, prefixes)]
            == prefixes
        )
        is_hot &= len(hot_hashes) > 0
        group_ids[pending[~is_hot]] = prefixes[~is_hot] % num_groups
        pending = pending[is_hot]
        prefixes = prefixes[is_hot]
    return group_ids


def _build_suffixes(
    passages: DataFrame,
    window: int,
    hot_prefixes_bc: Broadcast,
    num_groups: int,
    wave_groups: range,
) -> DataFrame:
    """Return the suffixes assigned to `wave_groups`, truncated to `window` words."""

    def emit_suffixes(batches: Batches) -> Batches:
        return _iter_truncated_suffixes(
            batches, window, hot_prefixes_bc.value, num_groups, wave_groups
        )

    schema = "bucket long, doc_id long, start long, words binary"
    return tasks.map_batches(passages, emit_suffixes, schema)


def _iter_truncated_suffixes(
    passages: Batches,
    window: int,
    hot_prefixes: list[np.ndarray],
    num_groups: int,
    wave_groups: range,
) -> Batches:
    in_wave = np.zeros(num_groups + 1, bool)
    in_wave[wave_groups] = True
    for batch in tasks.slice_batches(passages, "passage"):
        words = Words.of(batch["passage"])
        doc_ids, starts, positions = _locate_suffixes(batch, words, window)
        group_ids = _assign_groups(words.symbols(), positions, hot_prefixes, num_groups)
        selected = np.flatnonzero(in_wave[group_ids])
        byte_ranges = (
            words.starts[positions[selected]],
            words.ends[positions[selected] + window - 1],
        )
        yield pa.record_batch(
            {
                "bucket": group_ids[selected],
                "doc_id": doc_ids[selected],
                "start": starts[selected],
                "words": pa.array(words.texts.excerpts(*byte_ranges), pa.binary()),
            }
        )


def _link_duplicate_leaves(
    suffixes: DataFrame, window: int, num_buckets: int
) -> DataFrame:
    """Build each group's subtrees and link every repeated window to its first occurrence."""

    def build_subtrees(group: pa.Table) -> pa.Table:
        leaves, node_starts = find_full_depth_nodes(
            _dictionary_encode_words(group).reshape(len(group), -1)
        )
        first_indices = tasks.expand_runs(node_starts, node_starts, len(leaves))
        doc_ids = group["doc_id"].to_numpy()[leaves]
        starts = group["start"].to_numpy()[leaves]
        order = np.lexsort([starts, doc_ids, first_indices])
        doc_ids, starts = doc_ids[order], starts[order]
        repeats = _build_repeat_records(
            doc_ids, starts, doc_ids[first_indices], starts[first_indices], window
        )
        return pa.table(pack_by_owner(repeats, num_buckets))

    return tasks.map_buckets(suffixes, build_subtrees, PACKED_SCHEMA)


def _dictionary_encode_words(group: pa.Table) -> np.ndarray:
    """Dictionary-encode the words of every suffix so that equal words share an integer code."""
    batches = group.to_batches(_SUFFIXES_PER_SPLIT)
    words = pa.chunked_array(
        pc.split_pattern(batch["words"], b" ").flatten() for batch in batches
    )
    return np.concatenate(
        [chunk.indices.to_numpy() for chunk in words.dictionary_encode().chunks]
    )


def _link_skewed_duplicate_leaves(
    passages: DataFrame, window: int, hot_prefixes_bc: Broadcast, num_buckets: int
) -> DataFrame:
    """Link windows that are too frequent for one task to their first occurrence.

    Their leaves are never shuffled or materialized as DataFrame rows. The first pass emits each
    node's earliest leaf per batch of passages. The second links all leaves to the globally
    earliest one, merging consecutive windows into one record per repeated span.
    """

    def iter_hashed_leaves(batches: Batches) -> Iterator[tuple]:
        for leaves in _iter_truncated_suffixes(
            batches, window, hot_prefixes_bc.value, 1, range(_SKEWED_GROUP, 0)
        ):
            if len(leaves):
                nodes = leaves["words"].dictionary_encode()
                batch_digests = [
                    sha256(words).digest() for words in nodes.dictionary.to_pylist()
                ]
                columns = nodes.indices, leaves["doc_id"], leaves["start"]
                yield batch_digests, *(column.to_numpy() for column in columns)

    def emit_first_leaves(batches: Batches) -> Batches:
        for batch_digests, nodes, doc_ids, starts in iter_hashed_leaves(batches):
            order = np.lexsort([starts, doc_ids, nodes])
            first_indices = order[tasks.run_starts(nodes[order])]
            yield pa.record_batch(
                {
                    "node": batch_digests,
                    "doc_id": doc_ids[first_indices],
                    "start": starts[first_indices],
                }
            )

    # Words can be arbitrarily long, so nodes are keyed by digest. This limits the broadcast to
    # 48 bytes per hot window, and there are at most `MAX_HOT_PREFIXES` of those.
    batch_minima = tasks.map_batches(
        passages, emit_first_leaves, "node binary, doc_id long, start long"
    )
    first_leaves = batch_minima.groupBy("node").agg(
        F.min(F.struct("doc_id", "start")).alias("first")
    )
    digests, *source_columns = (
        first_leaves.select("node", "first.*").toArrow().sort_by("node").columns
    )
    first_leaves_bc = passages.sparkSession.sparkContext.broadcast(
        [
            np.array(digests.to_pylist(), "S32"),
            *(column.to_numpy() for column in source_columns),
        ]
    )

    def link_leaves(batches: Batches) -> Batches:
        sorted_digests, source_ids, source_starts = first_leaves_bc.value
        for batch_digests, nodes, doc_ids, starts in iter_hashed_leaves(batches):
            rows = np.searchsorted(
                sorted_digests, np.array(batch_digests, sorted_digests.dtype)
            )[nodes]
            repeats = _build_repeat_records(
                doc_ids, starts, source_ids[rows], source_starts[rows], window
            )
            yield pack_by_owner(repeats, num_buckets)

    return tasks.map_batches(passages, link_leaves, PACKED_SCHEMA)


def _build_repeat_records(
    doc_ids: np.ndarray,
    starts: np.ndarray,
    source_ids: np.ndarray,
    source_starts: np.ndarray,
    depth: int,
) -> np.ndarray:
    """Build and merge one-window repeat records for all leaves except the first of each node."""
    shifts = source_starts - starts
    repeats = tasks.make_records(
        _REPEAT_DTYPE,
        owner=doc_ids,
        source=source_ids,
        shift=shifts,
        start=starts,
        end=starts + depth,
    )
    return merge_spans(repeats.compress((doc_ids != source_ids) | (shifts != 0)))


def _merge_repeats(batches: Batches) -> Batches:
    repeats = np.empty(0, _REPEAT_DTYPE)
    unpacked = (tasks.unpack(batch, _REPEAT_DTYPE) for batch in batches)
    for records in tasks.rebatch_records(unpacked, RECORDS_PER_BUCKET):
        repeats = merge_spans(tasks.joined([repeats, records], _REPEAT_DTYPE))
    yield pa.record_batch(
        {
            "doc_id": repeats["owner"].copy(),
            "start": repeats["start"].copy(),
            "end": repeats["end"].copy(),
            "source_id": repeats["source"].copy(),
            "source_start": repeats["start"] + repeats["shift"],
        }
    )


def _remove_word_spans(
    texts: pa.Array, repeats: pa.Array, single_spaced: bool
) -> pa.Array:
    words = Words.of(texts)
    rows, starts, ends = flatten_spans(repeats, words.bounds)
    spans = merge_spans(
        tasks.make_records(SPAN_DTYPE, owner=rows, start=starts, end=ends)[
            starts < ends
        ]
    )
    rows = spans["owner"]
    starts = spans["start"]
    ends = spans["end"]
    doc_starts = words.bounds[rows]
    doc_ends = words.bounds[rows + 1]

    # Also remove the whitespace before each span, or after it if the span starts the text.
    byte_starts = np.where(
        starts > doc_starts, words.ends[starts - 1], words.starts[starts]
    )
    next_word_starts = words.starts.take(ends, mode="clip")
    byte_ends = np.where(
        (starts == doc_starts) & (ends < doc_ends),
        next_word_starts,
        words.ends[ends - 1],
    )
    kept_texts = words.texts.keep(
        ~ranges_to_mask(len(words.texts.data), byte_starts, byte_ends)
    )
    if single_spaced:
        kept_words = Words.of(kept_texts)
        kept_texts = pa.array(
            kept_words.excerpts(kept_words.bounds[:-1], kept_words.bounds[1:]),
            pa.binary(),
        )
    fields = {
        "n_words": np.diff(words.bounds),
        "n_removed": np.bincount(rows, ends - starts, len(words)).astype(np.int64),
        "kept_text": pc.if_else(texts.is_valid(), kept_texts.view(pa.string()), None),
        "removed": spans_column(
            np.searchsorted(rows, np.arange(len(words) + 1)),
            start=starts - doc_starts,
            end=ends - doc_starts,
        ),
    }
    return pa.record_batch(fields).to_struct_array()
