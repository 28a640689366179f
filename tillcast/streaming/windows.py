"""Streaming jobs that maintain weekly statistics and drift alerts.

No watermark is set, because it would make results depend on read order. None is needed: the state
is one row per week (and store type), and the small result is overwritten after each micro-batch.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillcast.operators import drift
from tillcast.operators.encoding import MISSING_LABEL
from tillcast.operators.joins import with_stores
from tillcast.operators.selection import filter_date_range
from tillcast.sources.inputs import DAILY_SALES, STORE_PROFILES
from tillcast.sources.outputs import Table, stream_table
from tillcast.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    build_append_writer,
    run_streams,
)
from tillcast.workspace import make_scratch_path


def stream_window_stats(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain weekly statistics per store type in the `statistics` table under `output`."""
    output = output or make_scratch_path(spark, "stream-statistics")
    reports = DAILY_SALES.stream(spark, data_dir, pace.files_per_batch)
    enriched_reports = with_stores(
        reports, STORE_PROFILES.read(spark, data_dir).select("store_id", "store_type")
    )
    statistics = drift.window_statistics(
        drift.with_window(enriched_reports.fillna(MISSING_LABEL, "store_type")),
        [*drift.MONITORED_FEATURES, "sales_amount"],
        by=["store_type"],
    ).select(
        "window_start",
        "store_type",
        "row_count",
        "trading_rows",
        "weekday_mean",
        "promo_mean",
        F.col("sales_amount_mean").alias("sales_mean"),
        F.col("sales_amount_std").alias("sales_std"),
    )
    table = stream_table(spark, f"{output}/statistics")
    run_streams(
        {"statistics": _build_overwrite_writer(table, statistics)}, output, pace
    )
    return table.read()


def stream_on_time_windows(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Aggregate weekly windows with a one-day grace period, and store late reports separately.

    Lateness is based on each report's `received_at`. The `windows` table under `output` holds
    on-time and late counts and the on-time means; late reports are appended to `late_reports`.
    """
    output = output or make_scratch_path(spark, "stream-on-time")
    reports = drift.with_window(
        DAILY_SALES.stream(spark, data_dir, pace.files_per_batch)
    )
    is_on_time = drift.is_on_time()
    window_stats = (
        reports.groupBy("window_start")
        .agg(
            F.count_if(is_on_time).alias("on_time_rows"),
            F.count_if(~is_on_time).alias("late_rows"),
            *drift.feature_statistics(among=is_on_time),
        )
        .select(
            "window_start", "on_time_rows", "late_rows", "weekday_mean", "promo_mean"
        )
    )
    table = stream_table(spark, f"{output}/windows")
    writers = {
        "windows": _build_overwrite_writer(table, window_stats),
        "late_reports": build_append_writer(
            reports.filter(~is_on_time), f"{output}/late_reports"
        ),
    }
    run_streams(writers, output, pace)
    return table.read()


def stream_drift_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = drift.MONITORING_START,
    threshold: float = drift.DRIFT_THRESHOLD,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a table of the weeks from `start` onward whose feature drift requires retraining.

    The first run saves the feature means for days before `start` to the `baseline` table under
    `output`, and later runs reuse it. The `alerts` table always reflects all reports received so
    far, so an alert is retracted if late reports invalidate it.
    """
    output = output or make_scratch_path(spark, "stream-alerts")
    baseline = Table(spark, f"{output}/baseline")
    alerts = stream_table(spark, f"{output}/alerts")
    if not baseline.exists():
        baseline_reports = filter_date_range(
            DAILY_SALES.read(spark, data_dir), end=start
        )
        baseline.replace(drift.compute_baseline(baseline_reports))

    reports = DAILY_SALES.stream(spark, data_dir, pace.files_per_batch)
    feature_stats = drift.unpivot_feature_statistics(
        drift.window_statistics(drift.ReplayConfig(start).windowed(reports))
    )
    drifted_features = (
        drift.compare_to_baseline(feature_stats, baseline.read(), threshold)
        .filter("drifted")
        .select(
            "window_start",
            "feature",
            "trading_rows",
            "base_mean",
            "window_mean",
            "rel_change",
        )
    )
    run_streams(
        {"alerts": _build_overwrite_writer(alerts, drifted_features)}, output, pace
    )
    return alerts.read()


def _build_overwrite_writer(table: Table, aggregates: DataFrame) -> DataStreamWriter:
    def overwrite_table(batch_df: DataFrame, _batch_id: int) -> None:
        table.replace(batch_df)

    return aggregates.writeStream.outputMode("complete").foreachBatch(overwrite_table)
