"""Exact quartiles, histograms, density curves and box plot statistics for a few very large groups.

Spark's exact `percentile` holds all distinct values of a group in one task. This module instead
aggregates the input once into a frequency table and derives every statistic from it using
distributed sums, so no single task has to hold an entire group.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.numbers import is_outlier, weighted_mean
from tillcast.operators.joins import join_lookup
from tillcast.operators.ranking import with_running_total
from tillcast.sizing import with_known_size
from tillcast.workspace import materialize, materialize_small, create_small_dataframe

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
DENSITY_POINTS = 200

# Values are binned into one kernel per 1/64 bandwidth, and kernels are truncated nine bandwidths
# from their centre. The combined approximation error is well under 1% of the peak density.
_KERNELS_PER_BANDWIDTH = 64
_KERNEL_RADIUS = 9

# One extreme outlier can create millions of empty bins, so generate them in blocks of this size.
_BINS_PER_BLOCK = 10_000


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `columns` into `column_name` and `value` rows, keeping `id_cols`."""
    return df.unpivot(list(id_cols), list(columns), "column_name", "value")


@dataclass(frozen=True)
class Distribution:
    """Frequency distribution of `value`, grouped by `keys`."""

    frequencies: DataFrame
    keys: tuple[str, ...]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        value_col: str = "value",
        weight: str | None = None,
    ) -> "Distribution":
        """Count values in a single scan. `weight` optionally names a frequency weight column."""
        frequency = F.sum(weight) if weight else F.count("*")
        counts_df = df.groupBy(*keys, F.col(value_col).alias("value")).agg(
            frequency.alias("frequency")
        )
        return cls(materialize(counts_df), tuple(keys))

    @classmethod
    def of_columns(cls, df: DataFrame, columns: Sequence[str]) -> "Distribution":
        """Build a distribution with one group per `column_name`, even if `df` is empty."""
        values_df = unpivot_columns(df, columns).withColumn("weight", F.lit(1))
        placeholders = [{"column_name": name, "weight": 0} for name in columns]
        placeholders_df = create_small_dataframe(
            df.sparkSession, placeholders, "column_name string, weight int"
        )
        combined_df = values_df.unionByName(placeholders_df, allowMissingColumns=True)
        return cls.of(combined_df, ["column_name"], weight="weight")

    @cached_property
    def summary(self) -> DataFrame:
        """Counts, mean, sample standard deviation, min, max and exact quartiles per group.

        Quartiles are interpolated linearly at the zero-based rank (n - 1) * p.
        """
        non_null_count = F.when(F.isnotnull("value"), F.col("frequency")).otherwise(0)
        num_rows = self.frequencies.count()
        cumulative_df = with_running_total(
            self.frequencies, self.keys, "value", non_null_count, num_rows
        )
        quartiles = [_quantile(prob).alias(name) for name, prob in QUARTILES.items()]
        return self._moments(cumulative_df, *quartiles)

    def box_stats(self) -> DataFrame:
        """Return quartiles, whiskers (extremes within the fences) and outlier count per group."""
        value = F.col("value")
        frequency = F.col("frequency")
        outlier_flag = is_outlier(value, F.col("q1"), F.col("q3"))
        return (
            self._values_with(self.summary)
            .groupBy(*self.keys, F.col("value_count").alias("row_count"), *QUARTILES)
            .agg(
                F.min(F.when(~outlier_flag, value)).alias("whisker_low"),
                F.max(F.when(~outlier_flag, value)).alias("whisker_high"),
                F.sum(F.when(outlier_flag, frequency).otherwise(0)).alias(
                    "outlier_count"
                ),
            )
        )

    def histogram(self) -> DataFrame:
        """Return equal-width bins from each group's min to its max, including empty bins.

        The bin count is the larger of the Freedman-Diaconis and Sturges estimates. Bins include
        their lower edge, and the last bin also includes its upper edge.
        """
        count = F.col("value_count")
        min_value = F.col("min_value")
        num_bins = F.col("bins")
        span = F.col("max_value") - min_value
        iqr = F.col("q3") - F.col("q1")
        estimated_bins = F.greatest(
            F.try_divide(span * F.pow(count, 1 / 3), 2 * iqr), F.log2(count) + 1
        )
        bin_spec_df = self.summary.withColumn(
            "bins", F.when(span > 0, F.ceil(estimated_bins)).otherwise(1)
        )
        bin_spec_df = materialize_small(
            bin_spec_df.filter(count > 0).select(
                *self.keys, min_value, "max_value", num_bins
            )
        )

        raw_bin_no = F.floor(
            F.try_divide((F.col("value") - min_value) * num_bins, span)
        )
        bin_no = F.least(raw_bin_no, num_bins - 1).alias("bin_no")
        binned_df = self._values_with(bin_spec_df).select(
            *bin_spec_df.columns, bin_no, "frequency"
        )
        first_bin = F.col("first_bin")
        last_bin = F.least(F.col("first_bin") + _BINS_PER_BLOCK, num_bins) - 1
        block_starts = F.explode(
            F.sequence(F.lit(0), num_bins - 1, F.lit(_BINS_PER_BLOCK))
        )
        num_partitions = int(
            bin_spec_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        empty_bins_df = (
            bin_spec_df.withColumn("first_bin", block_starts)
            .repartition(num_partitions, *self.keys, first_bin)
            .select(
                *bin_spec_df.columns,
                F.explode(F.sequence(first_bin, last_bin)),
                F.lit(0),
            )
        )
        bin_low = min_value + F.col("bin_no") * span / num_bins
        return (
            binned_df.union(empty_bins_df)
            .withColumns({"bin_low": bin_low, "bin_high": bin_low + span / num_bins})
            .groupBy(
                *self.keys,
                F.col("bin_no").cast("int").alias("bin_no"),
                "bin_low",
                "bin_high",
            )
            .agg(F.sum("frequency").alias("row_count"))
        )

    def density(self, num_points: int = DENSITY_POINTS) -> DataFrame:
        """Return a Gaussian kernel density estimate per group with at least two distinct values.

        The bandwidth follows Scott's rule, and grid points are evenly spaced from min to max.
        Nearby values are merged into one kernel, which only contributes to points in its radius.
        """
        count = F.col("value_count")
        min_value = F.col("min_value")
        max_value = F.col("max_value")
        bandwidth = F.col("bandwidth")
        step = F.col("step")
        centre = F.col("centre")
        grid_spec_df = (
            self._moments(self.frequencies)
            .filter(max_value > min_value)
            .select(
                *self.keys,
                count,
                min_value,
                ((max_value - min_value) / (num_points - 1)).alias("step"),
                (F.col("std_value") * F.pow(count, -0.2)).alias("bandwidth"),
            )
        )
        offset = F.col("value") - min_value
        kernel_no = F.floor(offset / bandwidth * _KERNELS_PER_BANDWIDTH).alias(
            "kernel_no"
        )
        kernels_df = (
            self._values_with(grid_spec_df)
            .groupBy(*grid_spec_df.columns, kernel_no)
            .agg(
                weighted_mean(offset, F.col("frequency")).alias("centre"),
                F.sum("frequency").alias("mass"),
            )
        )

        # The first kernel spans the whole grid, so points far from any value are still emitted.
        radius = F.when(F.col("kernel_no") == 0, step * num_points).otherwise(
            bandwidth * _KERNEL_RADIUS
        )
        first_point = F.greatest(F.floor((centre - radius) / step), F.lit(0)).cast(
            "int"
        )
        last_point = F.least(
            F.ceil((centre + radius) / step), F.lit(num_points - 1)
        ).cast("int")
        point_offset = F.col("point_no") * step
        z = (point_offset - centre) / bandwidth
        kernel_density = F.exp(-z * z / 2) / (
            count * bandwidth * math.sqrt(2 * math.pi)
        )
        return (
            kernels_df.withColumn(
                "point_no", F.explode(F.sequence(first_point, last_point))
            )
            .groupBy(*self.keys, "point_no", (min_value + point_offset).alias("x"))
            .agg(F.sum(F.col("mass") * kernel_density).alias("density"))
        )

    def _moments(self, frequencies: DataFrame, *extra_aggs: Column) -> DataFrame:
        """Compute counts, mean, standard deviation, min and max, using two-pass variance."""
        value = F.col("value").cast("double")
        frequency = F.col("frequency")
        non_null_count = F.when(value.isNotNull(), frequency).otherwise(0)
        totals_df = self.frequencies.groupBy(*self.keys).agg(
            F.sum(non_null_count).alias("value_count"),
            F.sum(frequency - non_null_count).alias("null_count"),
            weighted_mean(value, non_null_count).alias("mean_value"),
        )
        totals_df = with_known_size(totals_df)
        deviation = value - F.col("mean_value")
        variance = F.try_divide(
            F.sum(frequency * deviation * deviation), F.col("value_count") - 1
        )
        return (
            join_lookup(
                frequencies, totals_df, self.keys, spread_by="value", null_safe=True
            )
            .groupBy(*totals_df.columns)
            .agg(
                F.sqrt(variance).alias("std_value"),
                F.min(value).alias("min_value"),
                *extra_aggs,
                F.max(value).alias("max_value"),
            )
        )

    def _values_with(self, stats_df: DataFrame) -> DataFrame:
        values_df = self.frequencies.filter(F.isnotnull("value"))
        stats_df = with_known_size(stats_df)
        return join_lookup(
            values_df,
            stats_df,
            self.keys,
            spread_by="value",
            how="inner",
            null_safe=True,
        )


def _quantile(prob: float) -> Column:
    def get_value_at_rank(rank: Column) -> Column:
        return F.min(
            F.when(F.col("running_total") > rank, F.col("value").cast("double"))
        )

    rank = (F.col("value_count") - 1) * prob
    lower = get_value_at_rank(F.floor(rank))
    upper = get_value_at_rank(F.ceil(rank))
    return lower + (upper - lower) * (rank - F.floor(rank))
