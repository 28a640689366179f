"""Size-based heuristics for broadcast joins and repartitioning."""

from pyspark.sql import DataFrame

from tillcast.workspace import materialize

# Spark creates at most one scan task per this many bytes of input files.
_BYTES_PER_SCAN_TASK = 4 * 2**20

# Broadcast a lookup up to this size if that avoids shuffling a table at least
# `_MIN_SAVINGS_FACTOR` times as large.
_SMALL_LOOKUP_BYTES = 8 * 2**20
_MIN_SAVINGS_FACTOR = 4


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimiser's size estimate for `df`, which is very large if the size is unknown."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the table is within `spark.sql.autoBroadcastJoinThreshold`."""
    return estimated_bytes(df) <= _get_broadcast_threshold(df)


def should_broadcast(lookup: DataFrame, df: DataFrame) -> bool:
    """Return whether `lookup` is small enough to broadcast, in absolute terms and relative to `df`.

    Always False if `df` is streaming or automatic broadcast joins are disabled.
    """
    if df.isStreaming or _get_broadcast_threshold(lookup) <= 0:
        return False
    size = estimated_bytes(lookup)
    return (
        size <= _SMALL_LOOKUP_BYTES
        and size * _MIN_SAVINGS_FACTOR <= estimated_bytes(df)
    )


def with_known_size(aggregated: DataFrame) -> DataFrame:
    """Ensure that an aggregate has a usable size estimate before it is joined as a lookup.

    Spark estimates an aggregate to be about as large as its input. If that exceeds the broadcast
    threshold, the aggregate is materialized so that its actual size is known.
    """
    return aggregated if fits_broadcast(aggregated) else materialize(aggregated)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition `df` evenly if it is so small that its scan would leave most cores idle.

    Useful before expensive per-row work such as parsing. Larger inputs are returned unchanged.
    """
    if df.isStreaming:
        return df
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    scan_tasks = estimated_bytes(df) / _BYTES_PER_SCAN_TASK
    return df.repartition(parallelism) if scan_tasks < parallelism / 3 else df


def _get_broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
