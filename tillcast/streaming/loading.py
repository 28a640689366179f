"""Streaming jobs that incrementally update the sales tables and the feature table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.operators.cleaning import STORE_DAY_KEYS, get_latest_reports
from tillcast.operators.features import RETRAIN_FEATURES, build_training_table
from tillcast.operators.joins import with_stores
from tillcast.sources.inputs import DAILY_SALES, SALES_FILE_LINES, STORE_PROFILES
from tillcast.sources.outputs import stream_table
from tillcast.sources.sales_files import good_and_rejected, parse_sales_lines
from tillcast.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    build_append_writer,
    run_streams,
)
from tillcast.workspace import make_scratch_path


def stream_ingest_sales_files(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest sales CSV files as they arrive.

    Valid lines are joined with store attributes and appended to the `sales` table under `output`;
    invalid lines go to `quarantine`. Returns the load status of every line that was not skipped.
    """
    output = output or make_scratch_path(spark, "stream-ingest")
    sales, quarantine = (
        stream_table(spark, f"{output}/{name}") for name in ("sales", "quarantine")
    )
    stores = STORE_PROFILES.read(spark, data_dir)

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        with good_and_rejected(parse_sales_lines(batch_df)) as (valid_df, rejected_df):
            sales.append(with_stores(valid_df, stores, "line_no"), batch_id)
            quarantine.append(rejected_df, batch_id)

    raw_lines = SALES_FILE_LINES.stream(spark, data_dir, pace.files_per_batch)
    run_streams(
        {"load": raw_lines.writeStream.foreachBatch(ingest_batch)}, output, pace
    )

    output_columns = [*STORE_DAY_KEYS, "sales_amount", "is_open", "promo", "store_type"]
    loaded_df = sales.read().select(
        "file_id", "line_no", F.lit(True).alias("loaded"), *output_columns
    )
    quarantined_df = quarantine.read().select(
        "file_id",
        "line_no",
        F.lit(False).alias("loaded"),
        F.col("line_text").alias("bad_text"),
    )
    return loaded_df.unionByName(quarantined_df, allowMissingColumns=True)


def stream_latest_store_days(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the latest report and the report count for each store and day.

    Reports can arrive arbitrarily late, so streaming state could never be evicted. Instead, the
    `store_days` table under `output` is the only state: each micro-batch is upserted into the
    affected date partitions.
    """
    output = output or make_scratch_path(spark, "stream-latest")
    table = stream_table(spark, f"{output}/store_days")

    def deduplicate_reports(df: DataFrame) -> DataFrame:
        return get_latest_reports(df, report_count=F.sum("report_count"))

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(
            batch_df, F.col("sale_date").cast("string"), deduplicate_reports, batch_id
        )

    reports = DAILY_SALES.stream(spark, data_dir, pace.files_per_batch).select(
        *STORE_DAY_KEYS,
        "row_id",
        "sales_amount",
        "customers",
        "is_open",
        "promo",
        "received_at",
        F.lit(1).alias("report_count"),
    )
    run_streams({"merge": reports.writeStream.foreachBatch(upsert_batch)}, output, pace)
    return table.read()


def stream_training_features(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Append retraining features for each incoming trading day to `features` under `output`."""
    output = output or make_scratch_path(spark, "stream-features")
    reports = DAILY_SALES.stream(spark, data_dir, pace.files_per_batch)
    features = build_training_table(
        reports, STORE_PROFILES.read(spark, data_dir), RETRAIN_FEATURES
    )
    run_streams(
        {"features": build_append_writer(features, f"{output}/features")}, output, pace
    )
    return spark.read.schema(features.schema).parquet(f"{output}/features")
