"""Helpers for running numpy code in Spark tasks and shuffling arrays as packed records.

Suffix operators shuffle several records per word or byte of a corpus. Spark's per-row overhead
would far exceed the numpy processing time, so all records from one batch to one bucket are packed
into a single binary value.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillcast.llm.texts import Texts, Words, binary_column, iter_slices
from tillcast.workers import configure_workers

Batches = Iterator[pa.RecordBatch]
Unit = type[Texts] | type[Words]

PACKED_SCHEMA = "bucket long, records binary"

_CELLS_PER_BUCKET = 2**15


def map_texts(
    compute: Callable[..., pa.Array], result_type: str, *columns: Column | str
) -> Column:
    """Apply `compute` to slices of `columns` as an Arrow UDF. The first column must hold texts."""
    configure_workers(SparkSession.active())

    def apply(*arrays: pa.Array) -> pa.Array:
        results = (
            compute(*(array[rows] for array in arrays))
            for rows in iter_slices(arrays[0])
        )
        return pa.concat_arrays(list(results))

    apply.__name__ = compute.__name__
    # Nondeterministic stops Spark inlining the UDF into filters and processing each text twice.
    return F.arrow_udf(apply, result_type).asNondeterministic()(*columns)


def size_in(unit: Unit, text: Column | str) -> Column:
    """Return the length of `text` in bytes or words, or 0 if it is null."""

    def count_units(texts: pa.Array) -> pa.Array:
        return pa.array(np.diff(unit.of(texts).bounds))

    return map_texts(count_units, "long", text)


def map_batches(
    rows: DataFrame, compute: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply `compute` to the Arrow batches of each partition."""
    configure_workers(rows.sparkSession)
    return rows.mapInArrow(compute, schema)


def map_buckets(rows: DataFrame, compute: Callable, schema: str) -> DataFrame:
    """Shuffle by `bucket` and apply `compute` to each bucket's Arrow table or batches."""
    configure_workers(rows.sparkSession)
    return rows.groupBy("bucket").applyInArrow(compute, schema)


def compute_histogram(
    rows: DataFrame,
    get_cells: Callable[[pa.RecordBatch], Iterable[np.ndarray]],
    size: int,
) -> np.ndarray:
    """Count the cell indices that `get_cells` yields over all slices of `rows`.

    `rows` must have a `text` column. Each task pre-aggregates its partition, and at most `size`
    counts, one per cell, are collected to the driver.
    """
    record_dtype = np.dtype([("cell", "u4"), ("count", "i8")])

    def pack_counts(counts: np.ndarray, first_cell: int) -> pa.RecordBatch:
        nonzero = np.flatnonzero(counts)
        cells = nonzero + first_cell
        return pack(
            cells // _CELLS_PER_BUCKET,
            make_records(record_dtype, cell=cells, count=counts[nonzero]),
        )

    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros(size, np.int64)
        for batch in slice_batches(batches, "text"):
            for cells in get_cells(batch):
                np.add.at(counts, cells, 1)
        yield pack_counts(counts, 0)

    def merge_counts(batches: Batches) -> Batches:
        counts = np.zeros(_CELLS_PER_BUCKET, np.int64)
        for batch in batches:
            records = unpack(batch, record_dtype)
            np.add.at(
                counts, records["cell"] % _CELLS_PER_BUCKET, records["count"].copy()
            )
        yield pack_counts(counts, batch["bucket"][0].as_py() * _CELLS_PER_BUCKET)

    totals_df = map_buckets(
        map_batches(rows, count_partition, PACKED_SCHEMA), merge_counts, PACKED_SCHEMA
    )
    records = unpack(totals_df.toArrow(), record_dtype)
    counts = np.zeros(size, np.int64)
    counts[records["cell"]] = records["count"]
    return counts


def slice_batches(batches: Batches, text: str) -> Batches:
    """Split batches into slices whose `text` column is small enough to process at once."""
    return (batch[rows] for batch in batches for rows in iter_slices(batch[text]))


def make_records(dtype: np.dtype, **fields: np.ndarray | int) -> np.ndarray:
    """Build a structured array. The first field must be an array; omitted fields are zero."""
    records = np.zeros(len(next(iter(fields.values()))), dtype)
    for name, values in fields.items():
        records[name] = values
    return records


def joined(chunks: Iterable[np.ndarray], dtype: np.dtype) -> np.ndarray:
    """Concatenate structured arrays as raw bytes, avoiding numpy's slow per-field copy."""
    return np.frombuffer(b"".join(chunk.view(np.uint8) for chunk in chunks), dtype)


def rebatch_records(chunks: Iterable[np.ndarray], count: int) -> Iterator[np.ndarray]:
    """Combine `chunks` into arrays of at least `count` records. The last may be smaller."""
    buffer, size = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        size += len(chunk)
        if size >= count:
            yield joined(buffer, chunk.dtype)
            buffer, size = [], 0
    if size:
        yield joined(buffer, buffer[0].dtype)


def pack(buckets: np.ndarray, records: np.ndarray) -> pa.RecordBatch:
    """Pack records into one `PACKED_SCHEMA` row per bucket, preserving order within each bucket."""
    min_bucket = int(buckets.min(initial=0))
    sort_keys = (buckets - min_bucket).astype(
        np.min_scalar_type(int(buckets.max(initial=0)) - min_bucket)
    )
    order = np.argsort(sort_keys, kind="stable")
    starts = run_starts(sort_keys[order])
    payload = binary_column(
        records.take(order), np.append(starts, len(order)) * records.itemsize
    )
    return pa.record_batch(
        {"bucket": buckets[order[starts]].astype(np.int64), "records": payload}
    )


def unpack(rows: pa.Table | pa.RecordBatch, dtype: np.dtype) -> np.ndarray:
    """Unpack `PACKED_SCHEMA` rows into a single array of records."""
    return Texts.of(rows["records"]).data.view(dtype)


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_start)


def expand_runs(values: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Run-length decode `values`, one per run, into an array of length `size`."""
    return np.repeat(values, np.diff(starts, append=size))
