"""Helpers for processing Arrow record batches and serializing them for a shuffle."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

_WORD_BYTES = 8


def chunks(batches: Batches, target_rows: int) -> Iterator[pa.Table]:
    """Combine record batches into tables of approximately `target_rows` rows."""
    buffered, row_count = [], 0
    for batch in batches:
        buffered.append(batch)
        row_count += len(batch)
        if row_count >= target_rows:
            yield pa.Table.from_batches(buffered).combine_chunks()
            buffered, row_count = [], 0
    if row_count:
        yield pa.Table.from_batches(buffered).combine_chunks()


def compress_bytes(data: bytes | pa.Buffer) -> bytes:
    """Byte-shuffle `data`, compress it with zstd and prepend the uncompressed length.

    Numbers in an array mostly differ in their low bytes, so grouping bytes by their position
    within each word turns the high bytes into long runs that compress well.
    """
    size = len(data)
    raw_bytes = np.frombuffer(data, np.uint8)
    if size % _WORD_BYTES:
        raw_bytes = np.pad(raw_bytes, (0, -size % _WORD_BYTES))
    byte_planes = raw_bytes.reshape(-1, _WORD_BYTES).T.copy()
    return size.to_bytes(_WORD_BYTES, "little") + pa.compress(
        byte_planes, "zstd", asbytes=True
    )


def decompress_bytes(payload: bytes | pa.Buffer) -> pa.Buffer:
    """Restore the original bytes from the output of `compress_bytes`."""
    size = int.from_bytes(bytes(payload[:_WORD_BYTES]), "little")
    byte_planes = pa.decompress(
        payload[_WORD_BYTES:], size + -size % _WORD_BYTES, "zstd"
    )
    raw_bytes = np.stack(
        np.frombuffer(byte_planes, np.uint8).reshape(_WORD_BYTES, -1), axis=1
    )
    return pa.py_buffer(raw_bytes)[:size]


def compress_chunks(table: pa.Table, chunk_sizes: np.ndarray) -> pa.Array:
    """Compress each consecutive chunk of `table` into one binary value to reduce shuffle size."""
    options = pa.ipc.IpcWriteOptions(use_threads=False)
    payloads = []
    for offset, size in zip(np.cumsum(chunk_sizes) - chunk_sizes, chunk_sizes):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
            writer.write(table.slice(offset, size))
        payloads.append(compress_bytes(sink.getvalue()))
    return pa.array(payloads, pa.binary())


def decompress_chunks(payloads: pa.ChunkedArray) -> pa.Table:
    """Decompress values produced by `compress_chunks` into a single table."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    readers = (
        pa.ipc.open_stream(decompress_bytes(payload.as_buffer()), options=options)
        for payload in payloads
    )
    return pa.concat_tables(reader.read_all() for reader in readers).combine_chunks()


def ranks(*columns: pa.ChunkedArray | np.ndarray) -> np.ndarray:
    """Return each row's zero-based dense rank, ordered by `columns` with nulls last."""
    return _dense_rank_column(sort_keys(*columns) if len(columns) > 1 else columns[0])[
        0
    ]


def sort_keys(*columns: pa.ChunkedArray | np.ndarray) -> np.ndarray:
    """Return integer keys that sort like `ranks` but are cheaper because they may have gaps."""
    keys, key_range = _dense_rank_column(columns[0])
    for dense_ranks, cardinality in map(_dense_rank_column, columns[1:]):
        if key_range * cardinality >= 2**63:
            keys, key_range = _dense_rank_column(keys)
        keys *= cardinality
        keys += dense_ranks
        key_range *= cardinality
    return keys


def representative_indices(dense_ranks: np.ndarray) -> np.ndarray:
    """Return one row index for each dense rank produced by `ranks`."""
    indices = np.empty(dense_ranks.max() + 1, np.int64)
    indices[dense_ranks] = np.arange(len(dense_ranks))
    return indices


def run_length_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the value and length of each run of equal `values`. Decode with `np.repeat`."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    run_starts = np.flatnonzero(is_run_start)
    return values.take(run_starts), np.diff(run_starts, append=len(values))


def _dense_rank_column(column: pa.ChunkedArray | np.ndarray) -> tuple[np.ndarray, int]:
    if not isinstance(column, np.ndarray) and not column.null_count:
        column = column.cast(pa.int32()) if pa.types.is_date32(column.type) else column
        column = column.to_numpy() if pa.types.is_integer(column.type) else column
    if isinstance(column, np.ndarray):
        # For non-negative integers in a narrow range, a presence mask is cheaper than hashing.
        if (
            len(column)
            and 0 <= (min_value := column.min())
            and column.max() - min_value < 4 * len(column)
        ):
            offsets = (column - min_value if min_value else column).astype(
                np.intp, copy=False
            )
            is_present = np.zeros(offsets.max() + 1, bool)
            is_present[offsets] = True
            rank_lookup = np.cumsum(is_present) - 1
            return rank_lookup.take(offsets, mode="clip"), int(rank_lookup[-1]) + 1
        column = pa.chunked_array([column])
    encoded = column.combine_chunks().dictionary_encode("encode")
    rank_lookup = np.argsort(pc.sort_indices(encoded.dictionary).to_numpy())
    return rank_lookup.take(encoded.indices.to_numpy()), len(rank_lookup)
