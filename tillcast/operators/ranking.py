"""Running totals, top-N and latest-row selection that scale to large groups."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.operators.joins import join_lookup
from tillcast.workspace import materialize, materialize_small

# Maximum number of rows to sort in a single task.
ROWS_PER_SORT = 2_000_000


def with_running_total(
    rows: DataFrame, keys: Sequence[str], order: str, weight: Column, row_count: int
) -> DataFrame:
    """Add `running_total`, the inclusive cumulative sum of `weight` within each `keys` group.

    A window sorts each group in one task, so a plain window is only used when `row_count`, the
    size of `rows`, is small. Larger inputs are range-partitioned evenly. Each partition is then
    summed independently and offset by the totals of the preceding partitions.
    """
    if row_count <= ROWS_PER_SORT:
        return rows.withColumn("running_total", _running_sum(weight, keys, order))

    partitioned = rows.repartitionByRange(
        math.ceil(row_count / ROWS_PER_SORT), *keys, order
    )
    # Range boundaries are sampled, so materialize to keep them consistent across both reads.
    partitioned = materialize(
        partitioned.withColumn("range_no", F.spark_partition_id())
    )
    range_keys = [*keys, "range_no"]
    total = F.col("range_total")
    offsets = materialize_small(
        partitioned.groupBy(range_keys)
        .agg(F.sum(weight).alias("range_total"))
        .select(
            *range_keys,
            (_running_sum(total, keys, "range_no") - total).alias("range_offset"),
        )
    )
    local_totals = partitioned.withColumn(
        "running_total", _running_sum(weight, range_keys, order)
    )
    return join_lookup(
        local_totals, offsets, range_keys, spread_by=order, null_safe=True
    ).select(
        *rows.columns,
        (F.col("running_total") + F.col("range_offset")).alias("running_total"),
    )


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    count: int,
    place: str,
) -> DataFrame:
    """Return the first `count` rows of each group, with a 1-based row number in column `place`.

    For counts up to 1000, Spark also applies the limit before the shuffle, so each task shuffles
    at most `count` rows for a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(place, row_number).filter(F.col(place) <= count)


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the latest row per key by `order`, plus aggregates over all rows for that key.

    Uses an aggregation rather than a window, so each task shuffles only one row per key.
    """
    value_cols = [
        name for name in rows.columns if name not in (*keys, *order, *aggregates)
    ]
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    latest = rows.groupBy(*keys).agg(
        F.max(F.struct(*order, *value_cols)).alias("latest"), *agg_exprs
    )
    output_cols = dict.fromkeys([*rows.columns, *aggregates])
    return latest.select(*keys, "latest.*", *aggregates).select(*output_cols)


def _running_sum(weight: Column, keys: Sequence[str], order: str) -> Column:
    window = (
        Window.partitionBy(*keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(weight).over(window)
