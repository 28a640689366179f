"""Detect feature drift by comparing per-window feature means against a baseline.

A single aggregation reduces reports to one row per window, and works on both batch and streaming
DataFrames. All comparisons use these aggregates, so each series has at most one row per calendar
window, regardless of report volume.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.errors import InvalidInputError
from tillcast.functions.dates import window_start
from tillcast.functions.numbers import EPSILON, relative_change
from tillcast.functions.retail import is_trading
from tillcast.operators.selection import filter_date_range, get_date_range

WINDOW_DAYS = 7
DRIFT_THRESHOLD = 0.2
MONITORED_FEATURES = ("day_of_week", "promo")

# A live window accepts late reports for this many days after the end of its last day.
GRACE_DAYS = 1

# The warm-up period ends and monitoring begins on this date.
MONITORING_START = date(2014, 1, 1)


@dataclass(frozen=True)
class ReplayConfig:
    """Date range, window length and drift threshold for a historical replay.

    Tumbling windows begin at `start`, which defaults to the earliest date in the history. The
    final window is the last one starting before `end`, and is not truncated.
    """

    start: date | None = None
    end: date | None = None
    window_days: int = WINDOW_DAYS
    threshold: float = DRIFT_THRESHOLD

    def __post_init__(self) -> None:
        if self.window_days < 1 or self.threshold < 0:
            raise ValueError(
                "A replay needs windows of at least a day and a threshold from 0 up"
            )

    def windowed(self, history: DataFrame) -> DataFrame:
        """Filter reports to the replay range and add `window_start`."""
        origin = self.start or get_date_range(history).first
        stop = None
        if origin and self.end:
            num_windows = math.ceil((self.end - origin).days / self.window_days)
            stop = origin + timedelta(num_windows * self.window_days)
        return with_window(
            filter_date_range(history, self.start, stop), origin, self.window_days
        )


FULL_HISTORY_REPLAY = ReplayConfig()


def with_window(
    reports: DataFrame,
    origin: date | None = MONITORING_START,
    window_days: int = WINDOW_DAYS,
) -> DataFrame:
    """Add `window_start` for tumbling windows of `window_days` days, aligned to `origin`."""
    return reports.withColumn(
        "window_start", window_start(F.col("sale_date"), origin, window_days)
    )


def window_close_date() -> Column:
    """Return the first date on which the weekly window at `window_start` rejects reports."""
    return F.date_add("window_start", WINDOW_DAYS + GRACE_DAYS)


def is_on_time() -> Column:
    """Return whether a report arrived before its window closed."""
    return F.col("received_at").cast("date") < window_close_date()


def feature_statistics(
    features: Sequence[str] = MONITORED_FEATURES, among: Column | None = None
) -> list[Column]:
    """Build the `row_count`, `trading_rows`, `<feature>_mean` and `<feature>_std` aggregates.

    Means and sample standard deviations cover trading rows, optionally filtered by `among`. To
    match the model, `day_of_week` is derived from the date (Monday = 0); its prefix is `weekday`.
    """
    row_filter = is_trading() if among is None else is_trading() & among
    aggregates = [
        F.count("*").alias("row_count"),
        F.count_if(row_filter).alias("trading_rows"),
    ]
    for name in features:
        value = F.when(
            row_filter, F.weekday("sale_date") if name == "day_of_week" else F.col(name)
        )
        aggregates.append(F.avg(value).alias(_statistic_column_name(name, "mean")))
        aggregates.append(F.stddev(value).alias(_statistic_column_name(name, "std")))
    return aggregates


def window_statistics(
    windowed_df: DataFrame,
    features: Sequence[str] = MONITORED_FEATURES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute `feature_statistics` per `by` group and window. Empty windows produce no row."""
    return windowed_df.groupBy(*by, "window_start").agg(*feature_statistics(features))


def unpivot_feature_statistics(
    stats_df: DataFrame, features: Sequence[str] = MONITORED_FEATURES
) -> DataFrame:
    """Unpivot each statistics row into one row per `feature`, with `window_mean` and `window_std`."""
    feature_structs = [
        F.struct(
            F.lit(name).alias("feature"),
            F.col(_statistic_column_name(name, "mean")).alias("window_mean"),
            F.col(_statistic_column_name(name, "std")).alias("window_std"),
        )
        for name in features
    ]
    stat_cols = [
        _statistic_column_name(name, statistic)
        for name in features
        for statistic in ("mean", "std")
    ]
    return stats_df.select("*", F.inline(F.array(*feature_structs))).drop(*stat_cols)


def statistics_to_baseline(
    stats_df: DataFrame, features: Sequence[str] = MONITORED_FEATURES
) -> DataFrame:
    """Convert one `feature_statistics` row to a baseline of `feature`, `base_mean` and `base_std`."""
    return unpivot_feature_statistics(stats_df, features).select(
        "feature",
        F.col("window_mean").alias("base_mean"),
        F.col("window_std").alias("base_std"),
    )


def compute_baseline(
    reports: DataFrame, features: Sequence[str] = MONITORED_FEATURES
) -> DataFrame:
    """Compute a baseline from all trading days in `reports`."""
    return statistics_to_baseline(reports.agg(*feature_statistics(features)), features)


def has_drifted(mean: Column, base_mean: Column, threshold: float) -> Column:
    """Return whether the relative change exceeds `threshold`; false for nulls or a zero baseline."""
    return F.coalesce(
        relative_change(mean, base_mean) - threshold > EPSILON, F.lit(False)
    )


def compare_to_baseline(
    means_df: DataFrame, baseline: DataFrame, threshold: float
) -> DataFrame:
    """Join `unpivot_feature_statistics` rows to a baseline and add `rel_change` and `drifted`."""
    return _with_drift_flag(means_df.join(baseline, "feature", "left"), threshold)


def select_baseline_features(baseline: DataFrame, features: Sequence[str]) -> DataFrame:
    """Filter a baseline to `features`, raising `InvalidInputError` if any are missing."""
    selected_df = baseline.filter(F.col("feature").isin(*features))
    _require_features(
        features,
        [name for (name,) in selected_df.select("feature").distinct().collect()],
        "baseline",
    )
    return selected_df


def check_batch_drift(
    batch: DataFrame,
    baseline: DataFrame,
    features: Sequence[str],
    threshold: float = DRIFT_THRESHOLD,
) -> DataFrame:
    """Compare the means of numeric `features` over all rows of `batch` against a baseline.

    Returns one row per feature, even for an empty batch. `batch_drifted` is true if any drifted.
    """
    _require_features(features, batch.columns, "batch")
    feature_structs = [
        F.struct(
            F.lit(name).alias("feature"),
            F.count("*").alias("row_count"),
            F.avg(name).alias("window_mean"),
            F.stddev(name).alias("batch_std"),
        )
        for name in dict.fromkeys(features)
    ]
    means_df = batch.agg(F.array(*feature_structs).alias("measures")).select(
        F.inline("measures")
    )
    return compare_to_baseline(
        means_df, select_baseline_features(baseline, features), threshold
    ).select(
        *("feature", "row_count", "base_mean"),
        F.col("window_mean").alias("batch_mean"),
        *("batch_std", "rel_change", "drifted"),
        F.bool_or("drifted")
        .over(Window.partitionBy("row_count"))
        .alias("batch_drifted"),
    )


def check_feature_drift(
    history: DataFrame,
    replay: ReplayConfig,
    by: Sequence[str] = (),
    features: Sequence[str] = MONITORED_FEATURES,
) -> DataFrame:
    """Compare each window's feature means against the first window of its `by` group.

    The first window is the baseline even if it has no trading days; no drift is flagged then.
    """
    stats_df = window_statistics(replay.windowed(history), features, by)
    if by:
        # Repartition by series once so the comparison and later aggregations share one shuffle.
        stats_df = stats_df.repartition(*by)
    series_window = Window.partitionBy(*by, "feature").orderBy("window_start")
    means_df = unpivot_feature_statistics(stats_df, features)
    comparison_df = means_df.withColumn(
        "base_mean", F.first("window_mean").over(series_window)
    )
    return _with_drift_flag(comparison_df, replay.threshold)


def with_window_drift_flag(checks_df: DataFrame) -> DataFrame:
    """Add `window_drifted` to per-feature checks: true if any feature in the window drifted."""
    any_drifted = F.bool_or("drifted").over(Window.partitionBy("window_start"))
    return checks_df.withColumn("window_drifted", any_drifted)


def summarize_drift_by_window(
    checks_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Pivot per-feature checks to one row per window, with the means and whether any `drifted`."""
    mean_aggs = [
        F.max(F.when(F.col("feature") == name, F.col("window_mean"))).alias(
            _statistic_column_name(name, "mean")
        )
        for name in MONITORED_FEATURES
    ]
    return checks_df.groupBy(*by, "window_start").agg(
        *mean_aggs, F.bool_or("drifted").alias("drifted")
    )


def check_windows(
    history: DataFrame, replay: ReplayConfig, by: Sequence[str] = ()
) -> DataFrame:
    """Run `check_feature_drift` and summarize the result as one row per window."""
    return summarize_drift_by_window(check_feature_drift(history, replay, by), by)


def check_with_rebaseline(
    history: DataFrame, replay: ReplayConfig, by: Sequence[str] = ()
) -> DataFrame:
    """Compare each window against the last drifted window before it, or the first window if none.

    Returns the means with `base_start`, `drifted` and the cumulative `drift_count`. Each result
    depends on the previous ones, so the windows of a series are folded in date order.
    """
    mean_cols = [_statistic_column_name(name, "mean") for name in MONITORED_FEATURES]
    sorted_windows = F.sort_array(F.collect_list(F.struct("window_start", *mean_cols)))

    def evaluate_window(
        window: Column, baseline: Column, prev_drift_count: Column
    ) -> Column:
        drifted = reduce(
            or_,
            (has_drifted(window[c], baseline[c], replay.threshold) for c in mean_cols),
        )
        return F.struct(
            window.alias("checked"),
            baseline.alias("base"),
            drifted.alias("drifted"),
            (prev_drift_count + drifted.cast("int")).alias("drift_count"),
        )

    def append_result(acc: Column, window: Column) -> Column:
        prev = F.element_at(acc, -1)
        baseline = F.when(prev["drifted"], prev["checked"]).otherwise(prev["base"])
        return F.concat(
            acc, F.array(evaluate_window(window, baseline, prev["drift_count"]))
        )

    first = F.get("windows", 0)
    rest = F.slice("windows", 2, F.size("windows"))
    results = F.aggregate(
        rest, F.array(evaluate_window(first, first, F.lit(0))), append_result
    )
    return (
        window_statistics(replay.windowed(history), by=by)
        .groupBy(*by)
        .agg(sorted_windows.alias("windows"))
        .filter(F.size("windows") > 0)
        .select(*by, F.inline(results))
        .select(
            *by,
            "checked.*",
            F.col("base.window_start").alias("base_start"),
            "drifted",
            "drift_count",
        )
    )


def _require_features(
    features: Sequence[str], available: Sequence[str], source_name: str
) -> None:
    if missing := [name for name in features if name not in available]:
        raise InvalidInputError(
            f"The {source_name} has no feature {', '.join(missing)}"
        )


def _with_drift_flag(means_df: DataFrame, threshold: float) -> DataFrame:
    mean = F.col("window_mean")
    base_mean = F.col("base_mean")
    return means_df.withColumns(
        {
            "rel_change": relative_change(mean, base_mean),
            "drifted": has_drifted(mean, base_mean, threshold),
        }
    )


def _statistic_column_name(feature: str, statistic: str) -> str:
    return f"{'weekday' if feature == 'day_of_week' else feature}_{statistic}"
