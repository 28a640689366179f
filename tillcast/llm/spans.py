"""Helpers for merging and removing word or byte spans within documents."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillcast.llm.tasks import map_buckets, expand_runs, pack, run_starts, unpack
from tillcast.llm.texts import mix64

SPAN_DTYPE = np.dtype([("owner", "i8"), ("start", "i4"), ("end", "i4")])
SPANS_TYPE = "array<struct<start:int,end:int>>"


def merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent spans that match on all other fields. The result is sorted."""
    keys = [name for name in spans.dtype.names if name not in ("start", "end")]
    spans = spans.take(np.lexsort([spans[name] for name in ("start", *reversed(keys))]))
    group_starts = run_starts(*(spans[name] for name in keys))
    # Offset each group past the previous one so a single running maximum covers all groups.
    offsets = expand_runs(np.arange(len(group_starts)) << 32, group_starts, len(spans))
    max_ends = np.maximum.accumulate(offsets + spans["end"])
    first_indices = np.flatnonzero(
        offsets + spans["start"] > np.append(-1, max_ends)[:-1]
    )
    result = spans.take(first_indices)
    result["end"] = np.maximum.reduceat(spans["end"], first_indices)
    return result


def pack_by_owner(spans: np.ndarray, num_buckets: int) -> pa.RecordBatch:
    """Hash-partition spans by owner and pack them into `num_buckets` buckets."""
    return pack(mix64(spans["owner"].copy()) % num_buckets, spans)


def spans_per_owner(
    packed: DataFrame, owner_col: str, dtype: np.dtype = SPAN_DTYPE
) -> DataFrame:
    """Aggregate the output of `pack_by_owner` into sorted, merged `spans` for each owner."""

    def merge_bucket(rows: pa.Table) -> pa.Table:
        spans = merge_spans(unpack(rows, dtype))
        owner_starts = run_starts(spans["owner"])
        fields = {name: spans[name] for name in dtype.names[1:]}
        column = spans_column(np.append(owner_starts, len(spans)), **fields)
        return pa.table({owner_col: spans["owner"][owner_starts], "spans": column})

    fields_ddl = ",".join(f"{name}:int" for name in dtype.names[1:])
    return map_buckets(
        packed, merge_bucket, f"{owner_col} long, spans array<struct<{fields_ddl}>>"
    )


def spans_column(offsets: np.ndarray, **fields: np.ndarray) -> pa.Array:
    """Build an Arrow list array whose row `i` holds the spans `offsets[i]:offsets[i + 1]`."""
    field_arrays = [pa.array(values, pa.int32()) for values in fields.values()]
    spans = pa.StructArray.from_arrays(field_arrays, list(fields))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), spans)


def flatten_spans(
    spans: pa.Array, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each span's row index and batch-relative start and end, clipped to its text's end."""
    rows = np.repeat(
        np.arange(len(spans)), spans.value_lengths().fill_null(0).to_numpy()
    )
    flat_spans = spans.flatten()
    starts, ends = (
        flat_spans.field(name).to_numpy() + bounds[rows] for name in ("start", "end")
    )
    return (
        rows,
        np.minimum(starts, bounds[rows + 1]),
        np.minimum(ends, bounds[rows + 1]),
    )
