"""Deduplication of a full sales history to one row per store and day.

Most store-days have a single row, so an aggregation would sort and shuffle nearly every row
individually. Instead, rows are shuffled as compressed columnar chunks and only duplicates are sorted.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.batches import Batches, chunks, compress_chunks, decompress_chunks, ranks
from tillcast.operators.cleaning import STORE_DAY_KEYS
from tillcast.workers import configure_workers

# Approximate number of rows a task holds in memory at once.
GROUP_ROWS = 2**18


def deduplicate_store_days(
    rows: DataFrame, order: Sequence[str], mark: str | None = None
) -> DataFrame:
    """Keep the row that `latest_per_key` would select for each store-day.

    `mark` names a non-null boolean column, set to true if it is true in any row of the store-day.
    Each task handles one or a few months. Rows are also deduplicated before the shuffle, so a
    store with many restatements does not cause skew.
    """
    configure_workers(rows.sparkSession)
    sort_cols = [
        *order,
        *(name for name in rows.columns if name not in (*STORE_DAY_KEYS, *order, mark)),
    ]
    month = F.trunc("sale_date", "month")
    monthly_counts = (
        rows.groupBy("sale_date")
        .count()
        .groupBy(month)
        .agg(F.sum("count").alias("rows"))
    )
    max_and_total = monthly_counts.agg(F.max("rows"), F.sum("rows")).first()
    buckets_per_month, num_partitions = (
        math.ceil((count or 1) / GROUP_ROWS) for count in max_and_total
    )
    month_id = F.coalesce(F.unix_date(month), F.lit(0)).cast("bigint")
    group_id = month_id * buckets_per_month + F.pmod(
        F.xxhash64("store_id"), F.lit(buckets_per_month)
    )

    def deduplicate_and_compress(batches: Batches) -> Batches:
        for chunk in chunks(batches, GROUP_ROWS):
            chunk, latest_indices = _resolve_duplicates(chunk, sort_cols, mark)
            groups = chunk["group"].to_numpy()[latest_indices]
            unique_groups, counts = np.unique(groups, return_counts=True)
            latest = chunk.drop_columns("group").take(
                latest_indices[np.argsort(groups, kind="stable")]
            )
            yield pa.record_batch(
                {"group": unique_groups, "part": compress_chunks(latest, counts)}
            )

    def merge_and_deduplicate(parts: pa.Table) -> pa.Table:
        table, latest_indices = _resolve_duplicates(
            decompress_chunks(parts["part"]), sort_cols, mark
        )
        return table.take(latest_indices)

    compressed = rows.withColumn("group", group_id).mapInArrow(
        deduplicate_and_compress, "group bigint, part binary"
    )
    return (
        compressed.repartition(num_partitions, "group")
        .groupBy("group")
        .applyInArrow(merge_and_deduplicate, rows.schema)
    )


def _resolve_duplicates(
    rows: pa.Table, sort_cols: list[str], mark: str | None
) -> tuple[pa.Table, np.ndarray]:
    """Return `rows` with `mark` ORed per store-day, and the index of each store-day's latest row."""
    keys = ranks(*(rows[name] for name in STORE_DAY_KEYS))
    is_latest = np.bincount(keys).take(keys) == 1
    duplicate_indices = np.flatnonzero(~is_latest)
    duplicates = (
        rows.select(sort_cols)
        .take(duplicate_indices)
        .add_column(0, "key", pa.array(keys[duplicate_indices]))
    )
    # Arrow sorts nulls last, so they rank lowest in this descending sort, matching Spark.
    sort_order = pc.sort_indices(
        duplicates, [(name, "descending") for name in duplicates.column_names]
    )
    duplicate_indices = duplicate_indices[sort_order.to_numpy()]
    is_latest[duplicate_indices[np.diff(keys[duplicate_indices], prepend=-1) != 0]] = (
        True
    )
    if mark:
        is_flagged = np.bincount(keys, rows[mark].to_numpy()).take(keys) > 0
        field_index = rows.schema.get_field_index(mark)
        rows = rows.set_column(
            field_index, rows.field(field_index), pa.array(is_flagged)
        )
    return rows, np.flatnonzero(is_latest)
