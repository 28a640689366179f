"""Bootstrap confidence intervals for group means, computed in a single scan.

Resampling individual rows a thousand times would multiply the data by a thousand. Instead, each
group's rows are hashed into a fixed number of buckets, and the buckets are resampled with
Poisson weights, which preserves the variance of the mean (Chamandy et al., 2012, "Estimating
Uncertainty for Massive Data Streams").
"""

import math
import random
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.operators.selection import SEED

NUM_RESAMPLES = 1000
CONFIDENCE = 0.95

_NUM_BUCKETS = 1024

# Number of equally likely slots used to discretize the Poisson distribution. Must be prime.
_NUM_WEIGHT_SLOTS = 1009


def bootstrap_mean_intervals(
    df: DataFrame,
    group_col: str,
    value_col: str,
    *,
    key: str = "row_id",
    confidence: float = CONFIDENCE,
    seed: int = SEED,
) -> DataFrame:
    """Return `row_count`, `mean_value` and the percentile interval (`ci_low`, `ci_high`) per group.

    Rows with a null group or value are excluded. All randomness comes from hashing the unique
    `key`, so the bounds are deterministic for a given input.
    """
    bucket = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(_NUM_BUCKETS)).alias("bundle")
    buckets_df = (
        df.filter(F.isnotnull(group_col) & F.isnotnull(value_col))
        .groupBy(group_col, bucket)
        .agg(
            F.count("*").alias("size"),
            F.sum(F.col(value_col).cast("double")).alias("total"),
        )
        .withColumns(
            {
                "start": _random_slot(group_col, seed + 1, 0),
                "stride": _random_slot(group_col, seed + 2, 1),
            }
        )
    )

    # Each bucket iterates over the slots with its own start and stride. This makes weights
    # independent across buckets, while each bucket gets every weight at its expected frequency.
    slot = (F.col("start") + F.col("stride") * F.col("resample")) % _NUM_WEIGHT_SLOTS
    weights = F.expr(f"array{tuple(_poisson_weights())}")
    weight = F.col("weight")
    resampled_mean = F.try_divide(
        F.sum(weight * F.col("total")), F.sum(weight * F.col("size"))
    )
    resamples_df = (
        buckets_df.withColumn(
            "resample", F.explode(F.sequence(F.lit(1), F.lit(NUM_RESAMPLES)))
        )
        .withColumn("weight", F.get(weights, slot.cast("int")))
        .groupBy(group_col, "resample")
        .agg(
            F.sum("size").alias("row_count"),
            (F.sum("total") / F.sum("size")).alias("mean_value"),
            resampled_mean.alias("resampled_mean"),
        )
    )

    tail_prob = (1 - confidence) / 2
    mean = F.max("mean_value")
    return resamples_df.groupBy(group_col).agg(
        F.max("row_count").alias("row_count"),
        mean.alias("mean_value"),
        F.least(F.percentile("resampled_mean", tail_prob), mean).alias("ci_low"),
        F.greatest(F.percentile("resampled_mean", 1 - tail_prob), mean).alias(
            "ci_high"
        ),
    )


def _random_slot(group_col: str, seed: int, min_slot: int) -> Column:
    """Return a pseudorandom slot index per bucket, from `min_slot` to the last slot inclusive."""
    return (
        F.pmod(
            F.xxhash64(F.lit(seed), group_col, "bundle"),
            F.lit(_NUM_WEIGHT_SLOTS - min_slot),
        )
        + min_slot
    )


def _poisson_weights() -> list[int]:
    """Return one quantile of the Poisson(1) distribution per slot.

    The quantiles are shuffled so that buckets with related strides do not get correlated weights.
    """
    cdf = list(
        accumulate(math.exp(-1) / math.factorial(weight) for weight in range(10))
    )
    weights = [
        sum(prob < (slot + 0.5) / _NUM_WEIGHT_SLOTS for prob in cdf)
        for slot in range(_NUM_WEIGHT_SLOTS)
    ]
    random.Random(SEED).shuffle(weights)
    return weights
