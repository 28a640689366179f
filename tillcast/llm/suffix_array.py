"""Byte-level substring deduplication across documents, using a distributed suffix array.

Suffixes that share their first `window` bytes are adjacent in the suffix array. Each task merges
one range of the array, compares adjacent prefixes by 64-bit fingerprint and, in each run of equal
prefixes, marks the suffixes outside the earliest document. Each range is consumed by the task that
builds it, so the array is never persisted.

Equal substrings share a `home` partition (see `passages`), so partitions are indexed independently.
The common partition is unbounded in size and uses distributed sorts. The other partitions are
small and are grouped into shards, which are sorted in parallel with no further shuffle.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm import difference_cover, tasks
from tillcast.llm.difference_cover import Blocks, Sorter
from tillcast.llm.passages import COMMON_PARTITION, find_candidates
from tillcast.llm.range_sort import (
    Block,
    RangeSorter,
    Records,
    SortStep,
    Strings,
    TaskSorter,
    iter_blocks,
)
from tillcast.llm.spans import SPAN_DTYPE, pack_by_owner, flatten_spans, spans_per_owner
from tillcast.llm.tasks import PACKED_SCHEMA, Batches
from tillcast.llm.texts import Texts, ranges_to_mask, counts_to_offsets, range_hashes
from tillcast.workspace import Scratch

# Anchors selected this often go to the common partition, which bounds the size of all the others.
FREQUENT_ANCHOR = 256

# Each sort wave shuffles this multiple of the indexed bytes, or LEAST_WAVE_BYTES if that is larger.
WAVE_FACTOR = 8
LEAST_WAVE_BYTES = 2**28

# Even, because suffixes that tie with a splitter are marked with its range index, which is odd.
_REPEATED_MARK = 2
# Suffixes produce few spans, so the output of this many tasks fits in one bucket.
_TASKS_PER_BUCKET = 4
_MIN_RANGE_SIZE = 2**15


def remove_repeated_bytes(
    docs: DataFrame,
    window: int = 50,
    *,
    suffixes_per_task: int = 2**19,
    sieve: bool = True,
) -> DataFrame:
    """Remove every substring of `window` UTF-8 bytes that also occurs under a smaller `doc_id`.

    Matches are found in the original input and never cross document boundaries. Adds or replaces
    `n_bytes`, `n_removed`, `removed` (merged byte ranges, zero-based and end-exclusive) and
    `kept_bytes`, which is binary because a removal may split a multibyte character.

    A null `text` is treated as empty. Texts shorter than the window and rows with a null id are
    left unchanged. Rows that share an id are one document and are not matched against each other.
    """
    spans = repeated_spans(
        docs, window, suffixes_per_task=suffixes_per_task, sieve=sieve
    )
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return (
        docs.drop("removed")
        .join(spans.withColumnRenamed("spans", "removed"), "doc_id", "left")
        .withColumn("removed", F.coalesce("removed", F.array()))
        .withColumn(
            "kept_bytes", tasks.map_texts(_cut_bytes, "binary", "text", "removed")
        )
        .withColumns(
            {"n_bytes": n_bytes, "n_removed": n_bytes - F.octet_length("kept_bytes")}
        )
    )


def repeated_spans(
    docs: DataFrame,
    window: int = 50,
    *,
    suffixes_per_task: int = 2**19,
    sieve: bool = True,
) -> DataFrame:
    """Return the byte `spans` to remove for each `doc_id` that has any.

    See `find_candidates` for `sieve`.
    """
    if window < 3:
        raise ValueError("A window holds at least three bytes")
    with Scratch(docs.sparkSession) as scratch:
        candidates = find_candidates(
            docs, Texts, window, scratch, sieve=sieve, frequent=FREQUENT_ANCHOR
        )
        is_common = F.col("home") == COMMON_PARTITION
        sizes = dict(candidates.passages.groupBy(is_common).sum("size").collect())
        num_buckets = sum(sizes.values()) // suffixes_per_task // _TASKS_PER_BUCKET + 1

        num_shards = sizes.get(False, 0) // suffixes_per_task + 1
        packed_spans = _index_shards(
            candidates.passages.filter(~is_common), num_shards, window, num_buckets
        )
        if size := sizes.get(True):
            sorter = _create_sorter(docs.sparkSession, scratch, size, suffixes_per_task)
            common_spans = _index_distributed(
                sorter, candidates.passages.filter(is_common), size, window, num_buckets
            )
            packed_spans = packed_spans.union(common_spans)

        full_span = F.array(
            F.struct(F.lit(0).alias("start"), F.col("size").alias("end"))
        )
        spans = spans_per_owner(packed_spans, "doc_id").union(
            candidates.copies.select("doc_id", full_span)
        )
        return scratch.keep(
            scratch.store(spans.groupBy("doc_id").agg(F.min("spans").alias("spans")))
        )


def _create_sorter(
    spark: SparkSession, scratch: Scratch, size: int, per_task: int
) -> RangeSorter:
    """Create a sorter with ranges small enough to fit in a task and use every shuffle partition."""
    partition_size = size // int(spark.conf.get("spark.sql.shuffle.partitions"))
    range_size = min(max(partition_size, _MIN_RANGE_SIZE), per_task)
    wave_bytes = max(WAVE_FACTOR * size, LEAST_WAVE_BYTES)
    return RangeSorter(scratch, size // per_task + 1, range_size, wave_bytes)


def _index_shards(
    passages: DataFrame, num_shards: int, window: int, num_buckets: int
) -> DataFrame:
    """Return the repeated spans in the small partitions, packed by document."""

    def index_shard(rows: pa.Table) -> pa.Table:
        block = _passages_to_block(rows)
        marked, max_mark = _mark_repeats(
            TaskSorter(), block, len(block["text"]), window
        )
        _, doc_ids, starts = _read_marks(marked, max_mark)
        return pa.table(_windows_to_ranges(doc_ids, starts, window, num_buckets))

    sharded = passages.withColumn("bucket", F.col("home") % num_shards)
    return tasks.map_buckets(sharded, index_shard, PACKED_SCHEMA)


def _index_distributed(
    sorter: RangeSorter, passages: DataFrame, size: int, window: int, num_buckets: int
) -> DataFrame:
    """Return the repeated spans in passages of any total `size`, packed by document."""

    def build_block(rows: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            [{"block": rows["bucket"][0].as_py(), **_passages_to_block(rows)}]
        )

    block_id = F.pmod(F.xxhash64("doc_id", "start"), F.lit(sorter.block_count))
    schema = "block long, text binary, doc_ids array<long>, starts array<int>, sizes array<int>"
    blocks = tasks.map_buckets(
        passages.withColumn("bucket", block_id), build_block, schema
    )
    marked, max_mark = _mark_repeats(sorter, sorter.scratch.store(blocks), size, window)
    min_doc_ids = _min_doc_ids_at_splitters(marked, max_mark)

    def emit_spans(batches: Batches) -> Batches:
        for block in iter_blocks(batches):
            marks, doc_ids, starts = _read_marks(block, max_mark)
            is_repeat = (marks == _REPEATED_MARK) | (doc_ids > min_doc_ids[marks])
            yield _windows_to_ranges(
                doc_ids[is_repeat], starts[is_repeat], window, num_buckets
            )

    return tasks.map_batches(marked.drop("text"), emit_spans, PACKED_SCHEMA)


def _passages_to_block(passages: pa.Table) -> Block:
    """Concatenate passages into one block, recording each one's document id, start and size."""
    passages = passages.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    metadata = {
        f"{name}s": passages[name].to_numpy() for name in ("doc_id", "start", "size")
    }
    return {"text": Texts.of(passages["passage"]).data.tobytes(), **metadata}


def _read_symbols(block: Block) -> np.ndarray:
    # Byte 255 never occurs in UTF-8, so shift by one to reserve zero as the end-of-string sentinel.
    return np.minimum(np.frombuffer(block["text"], np.uint8), 254) + 1


def _resolve_doc_offsets(
    block: Block, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Map ascending block positions to document ids and offsets within those documents."""
    bounds = counts_to_offsets(np.array(block["sizes"]))
    counts = np.diff(np.searchsorted(positions, bounds))
    shifts = np.array(block["starts"]) - bounds[:-1]
    return np.repeat(block["doc_ids"], counts), positions + np.repeat(shifts, counts)


def _mark_repeats(
    sorter: Sorter, blocks: Blocks, size: int, window: int
) -> tuple[Blocks, int]:
    """Return the blocks with `marks` on suffixes whose window repeats, and the maximum mark."""
    strings = Strings(_read_symbols, size, 255, window)
    splitters = sorter.splitters(blocks, strings)
    ranked, max_rank = difference_cover.with_sample_ranks(
        sorter, blocks, strings, splitters
    )

    def has_full_window(block: Block, length: int) -> np.ndarray:
        bounds = counts_to_offsets(np.array(block["sizes"]))
        return ranges_to_mask(length, bounds[:-1], bounds[1:] - window + 1)

    def build_sort_fields(
        block: Block, symbols: np.ndarray, positions: np.ndarray
    ) -> dict[str, np.ndarray]:
        return difference_cover.merge_keys(block, symbols, positions, max_rank) | {
            "prefix": range_hashes(symbols, positions, positions + window),
            "doc_id": _resolve_doc_offsets(block, positions)[0],
        }

    step = SortStep(
        splitters,
        [
            ("prefix", "u8"),
            *difference_cover.merge_fields(strings, max_rank),
            ("doc_id", "i8"),
        ],
        2 * len(splitters.prefixes) + _REPEATED_MARK,
        wanted=has_full_window,
        describe=build_sort_fields,
        answer=lambda range_id, records: _compare_neighbours(records),
        answer_tied=lambda range_ids: range_ids,
    )
    marks = sorter.run(ranked, strings, step)
    sorter.release(ranked)
    return sorter.attach(blocks, marks, "marks", step.largest), step.largest


def _compare_neighbours(records: Records) -> np.ndarray:
    """Merge one suffix array range and mark suffixes whose prefix occurs under a smaller id."""
    order = difference_cover.merged_order(records)
    runs = tasks.run_starts(records["prefix"][order])
    doc_ids = records["doc_id"][order]
    min_doc_ids = tasks.expand_runs(
        np.minimum.reduceat(doc_ids, runs), runs, len(order)
    )
    marks = np.zeros(len(order), np.uint8)
    marks[order[doc_ids > min_doc_ids]] = _REPEATED_MARK
    return marks


def _read_marks(
    block: Block, max_mark: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's nonzero marks with the document id and offset of each marked suffix."""
    marks = np.frombuffer(block["marks"], np.min_scalar_type(max_mark))
    positions = np.flatnonzero(marks)
    return marks[positions].astype(np.int64), *_resolve_doc_offsets(block, positions)


def _min_doc_ids_at_splitters(marked: DataFrame, max_mark: int) -> np.ndarray:
    """Return the minimum document id among the suffixes tied with each splitter, indexed by mark.

    These suffixes are never shuffled to a common task, so they need a separate aggregation.
    """

    def aggregate_per_block(batches: Batches) -> Batches:
        for block in iter_blocks(batches):
            marks, doc_ids, _ = _read_marks(block, max_mark)
            tied = pa.table({"mark": marks, "doc_id": doc_ids}).filter(
                marks != _REPEATED_MARK
            )
            block_mins = tied.group_by("mark", use_threads=False).aggregate(
                [("doc_id", "min")]
            )
            yield from block_mins.to_batches()

    partial_mins = tasks.map_batches(
        marked.drop("text"), aggregate_per_block, "mark long, doc_id_min long"
    )
    min_doc_ids = np.zeros(max_mark + 1, np.int64)
    for mark, doc_id in partial_mins.groupBy("mark").min("doc_id_min").collect():
        min_doc_ids[mark] = doc_id
    return min_doc_ids


def _windows_to_ranges(
    doc_ids: np.ndarray, starts: np.ndarray, window: int, num_buckets: int
) -> pa.RecordBatch:
    """Merge each run of consecutive windows into one span and pack the spans by document."""
    runs = tasks.run_starts(doc_ids, starts - np.arange(len(starts)))
    ends = np.maximum.reduceat(starts, runs) + window
    spans = tasks.make_records(
        SPAN_DTYPE, owner=doc_ids[runs], start=starts[runs], end=ends
    )
    return pack_by_owner(spans, num_buckets)


def _cut_bytes(column: pa.Array, spans: pa.Array) -> pa.Array:
    texts = Texts.of(column)
    _, starts, ends = flatten_spans(spans, texts.bounds)
    return texts.keep(~ranges_to_mask(len(texts.data), starts, ends))
