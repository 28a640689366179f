"""Ingestion jobs that load delivered sales files and store attributes into tables."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.dates import month_label
from tillcast.operators.cleaning import ARRIVAL_ORDER, STORE_DAY_KEYS
from tillcast.operators.joins import with_stores
from tillcast.operators.store_days import deduplicate_store_days
from tillcast.sources.inputs import (
    DAILY_SALES,
    SALES_FILE_LINES,
    STORE_PROFILES,
    get_input_table,
)
from tillcast.sources.outputs import Table, publish_tables
from tillcast.sources.raw_files import read_delivered_files, read_export
from tillcast.sources.sales_files import (
    PARSE_STATUSES,
    good_and_rejected,
    parse_sales_lines,
    get_parser,
)
from tillcast.workers import narrow_rows, configure_workers
from tillcast.workspace import freed_shuffles, make_scratch_path

logger = logging.getLogger(__name__)

_MERGED_COLUMNS = (
    *STORE_DAY_KEYS,
    "sales_amount",
    "customers",
    "is_open",
    "promo",
    "state_holiday",
    "school_holiday",
    "received_at",
)


def import_export(
    spark: SparkSession,
    data_dir: str,
    table: str,
    source: str,
    *,
    multi_line: bool = False,
) -> DataFrame:
    """Create the input table named `table` in `data_dir` from the CSV export at `source`.

    Fails without modifying the table if it already exists. `multi_line` allows line breaks
    within quoted values.
    """
    target = get_input_table(table)
    read_export(spark, source, target, multi_line).write.parquet(target.path(data_dir))
    return target.read(spark, data_dir)


def import_deliveries(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    """Append the sales files at `source` to `sales_file_lines`, skipping already ingested lines."""
    lines = read_delivered_files(spark, source)
    if SALES_FILE_LINES.exists(spark, data_dir):
        existing_lines = SALES_FILE_LINES.read(spark, data_dir)
        lines = lines.join(existing_lines, ["file_id", "line_no"], "left_anti")
    lines.write.mode("append").parquet(SALES_FILE_LINES.path(data_dir))
    return SALES_FILE_LINES.read(spark, data_dir)


def ingest_sales_files(
    spark: SparkSession,
    data_dir: str,
    *,
    data_set: str = "store_sales",
    stores_dir: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Load valid lines from the delivered CSV files and enrich them with store attributes.

    Overwrites the tables `sales` (returned) and `quarantine` (rejected lines) under `output`.
    Store profiles are read from `stores_dir`, which defaults to `data_dir`. If they are missing,
    the job logs a warning and loads only the sales columns.
    """
    parse = get_parser(data_set)
    stores_dir = stores_dir or data_dir
    with good_and_rejected(parse(SALES_FILE_LINES.read(spark, data_dir))) as (
        valid,
        rejected,
    ):
        sales = valid.drop("received_at")
        if STORE_PROFILES.exists(spark, stores_dir):
            sales = with_stores(
                sales, STORE_PROFILES.read(spark, stores_dir), "line_no"
            )
        else:
            logger.warning(
                "No store profiles in %s; loading the sales columns alone", stores_dir
            )
        tables = {"sales": sales, "quarantine": rejected}
        return publish_tables(
            spark, output or make_scratch_path(spark, "ingest"), tables
        )["sales"]


def sales_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's lines by parse status and report the date range of its valid lines."""
    parse_status = F.col("verdict")
    valid_date = F.when(parse_status == "good", F.col("sale_date"))
    return (
        parse_sales_lines(SALES_FILE_LINES.read(spark, data_dir))
        .groupBy("file_id", "file_name")
        .agg(
            F.count("*").alias("line_count"),
            *(
                F.count_if(parse_status == status).alias(status)
                for status in PARSE_STATUSES
            ),
            F.min(valid_date).alias("first_date"),
            F.max(valid_date).alias("last_date"),
        )
    )


def merge_sales_files(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Upsert backfilled and restated sales into a table with one row per store and day.

    The first run initializes the table `store_days` under `output` from the sales history. An
    incoming line then adds a missing store-day ('inserted') or replaces a row received earlier
    ('updated'); other rows are 'kept'. Only month partitions with incoming data are rewritten,
    and the merge is idempotent. Rejected lines are written to the table `quarantine`.
    """
    output = output or make_scratch_path(spark, "merge")
    target = Table(spark, f"{output}/store_days")
    month = month_label(F.col("sale_date"))
    parsed = parse_sales_lines(SALES_FILE_LINES.read(spark, data_dir))
    configure_workers(spark)
    with good_and_rejected(parsed) as (valid, rejected), narrow_rows(
        spark
    ), freed_shuffles(spark):
        if not target.exists():
            target.merge(
                DAILY_SALES.read(spark, data_dir),
                month,
                _build_merge_base,
                gathered=True,
            )
        Table(spark, f"{output}/quarantine").replace(rejected)
        target.merge(valid, month, _merge_deliveries, gathered=True)
    return target.read()


def sales_with_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join sales records to store attributes; `has_profile` is false for unmatched rows."""
    stores = STORE_PROFILES.read(spark, data_dir).withColumn("has_profile", F.lit(True))
    history = DAILY_SALES.read(spark, data_dir).drop("received_at")
    return with_stores(history, stores).fillna(False, "has_profile")


def enriched_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich all sales records, including closed days and duplicates, with store attributes."""
    history = DAILY_SALES.read(spark, data_dir).drop("received_at")
    return with_stores(history, STORE_PROFILES.read(spark, data_dir))


def _build_merge_base(history: DataFrame) -> DataFrame:
    latest = deduplicate_store_days(
        history.select("row_id", *_MERGED_COLUMNS), ARRIVAL_ORDER
    )
    return latest.select(*_MERGED_COLUMNS, F.lit("kept").alias("outcome"))


def _merge_deliveries(rows: DataFrame) -> DataFrame:
    """Keep the last received row per store-day, preferring existing over incoming rows on ties."""
    is_existing = F.isnotnull("outcome")
    latest = deduplicate_store_days(
        rows.drop("day_of_week").withColumns(
            {"is_stored": is_existing, "was_present": is_existing}
        ),
        ["received_at", "is_stored", "file_id", "line_no"],
        mark="was_present",
    )
    change_type = F.when(F.col("was_present"), "updated").otherwise("inserted")
    return latest.select(
        *_MERGED_COLUMNS, F.coalesce("outcome", change_type).alias("outcome")
    )
