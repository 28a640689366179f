"""Skew-resistant joins between a large table and a lookup table.

A lookup is broadcast to avoid a shuffle if it fits the session's broadcast threshold, or if it is
a few megabytes and the other table is much larger. Otherwise the join is salted: lookup rows are
replicated and each input row is hashed to one replica, spreading a key across many tasks. Unlike
a random salt, the hash is deterministic across task retries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.sizing import estimated_bytes, fits_broadcast, should_broadcast

# Up to this size, replicating the whole lookup is cheaper than detecting hot keys.
# A stream cannot be sampled and any key may become hot, so its lookup is always fully replicated.
COPY_ALL_BYTES = 16 * 2**20
UNIFORM_SALT_BUCKETS = 32

# For larger lookups, only the most frequent keys with at least this many rows are salted.
# Any other key has at most 0.1% of the rows and is left to adaptive query execution.
HOT_KEY_ROWS = 100_000
MAX_HOT_KEYS = 1000
HOT_KEY_SALT_BUCKETS = 1024
_SAMPLE_FRACTION = 0.01


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    *,
    spread_by: str,
    how: str = "left",
    null_safe: bool = False,
    same_keys: DataFrame | None = None,
    copy_all: bool = True,
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Join `lookup` onto `rows` with a left or inner equi-join, using `on` as the join keys.

    `spread_by` is the column hashed for the salt, and should vary within a key. With `null_safe`,
    null keys match each other. If `rows` is expensive to compute, `same_keys` can supply a cheaper
    table for hot key detection. With `copy_all=False`, only hot keys are replicated, which suits
    a lookup with about as many rows as `rows`. If Spark cannot estimate the size of `lookup`,
    `sized_like` can supply a table known to be at least as large.
    """
    sizing_df = lookup if sized_like is None else sized_like
    key_aliases = {key: f"lookup_{key}" for key in on}
    join_conditions = [
        (
            F.col(left_key).eqNullSafe(F.col(right_key))
            if null_safe
            else F.col(left_key) == F.col(right_key)
        )
        for left_key, right_key in key_aliases.items()
    ]
    if fits_broadcast(sizing_df) or should_broadcast(sizing_df, rows):
        lookup = F.broadcast(lookup)
    else:
        num_buckets = _num_salt_buckets(
            rows if same_keys is None else same_keys, sizing_df, on, copy_all
        )
        lookup = lookup.withColumn(
            "lookup_salt", F.explode(F.sequence(F.lit(0), num_buckets - 1))
        )
        join_conditions.append(
            F.pmod(F.hash(spread_by), num_buckets) == F.col("lookup_salt")
        )
    joined_df = rows.join(lookup.withColumnsRenamed(key_aliases), join_conditions, how)
    return joined_df.drop("lookup_salt", *key_aliases.values())


def with_stores(
    rows: DataFrame, stores: DataFrame, spread_by: str = "row_id"
) -> DataFrame:
    """Left join store attributes onto `rows`. They are null for stores without a profile."""
    return join_lookup(rows, stores, ["store_id"], spread_by=spread_by)


def _num_salt_buckets(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], copy_all: bool
) -> Column:
    """Return a key's salt bucket count, as an expression that agrees on both sides of the join."""
    if rows.isStreaming or (copy_all and estimated_bytes(lookup) <= COPY_ALL_BYTES):
        return F.lit(UNIFORM_SALT_BUCKETS)
    # Cast first, since equal keys only hash equally if their types match. Sampling affects
    # partitioning only, never the join result.
    key_hash = F.xxhash64(
        *(F.col(name).try_cast(rows.schema[name].dataType) for name in on)
    )
    counts_df = (
        rows.select(key_hash.alias("key"))
        .sample(_SAMPLE_FRACTION, seed=0)
        .groupBy("key")
        .count()
    )
    frequent_df = counts_df.filter(F.col("count") >= HOT_KEY_ROWS * _SAMPLE_FRACTION)
    hot_key_hashes = sorted(
        row.key for row in frequent_df.orderBy(F.desc("count")).take(MAX_HOT_KEYS)
    )
    return F.when(key_hash.isin(hot_key_hashes), HOT_KEY_SALT_BUCKETS).otherwise(1)
