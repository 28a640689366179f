"""Pre-training data quality checks: date gaps, duplicates, rule violations and a summary report."""

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.numbers import weighted_mean
from tillcast.functions.retail import (
    is_closed_with_sales,
    is_confirmed_trading,
    is_trading,
)
from tillcast.operators.cleaning import ARRIVAL_ORDER, STORE_DAY_KEYS
from tillcast.operators.continuity import (
    aggregate_store_months,
    with_empty_periods,
    with_gaps,
)
from tillcast.operators.distribution import Distribution, unpivot_columns
from tillcast.operators.joins import join_lookup
from tillcast.sources.inputs import DAILY_SALES, STORE_PROFILES
from tillcast.sources.outputs import Table
from tillcast.workspace import Scratch, materialize, make_scratch_path

logger = logging.getLogger(__name__)

EARLY_TREND_MONTHS = 5

# Non-key columns of a daily sales record; all are nullable.
_VALUE_COLUMNS = (
    "day_of_week",
    "sales_amount",
    "customers",
    "is_open",
    "promo",
    "state_holiday",
    "school_holiday",
)
_SALES_STATISTICS = {
    "count": "value_count",
    "mean": "mean_value",
    "std": "std_value",
    "min": "min_value",
    "q1": "q1",
    "median": "median",
    "q3": "q3",
    "max": "max_value",
}


def validate_sales_history(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Validate the input schemas and write a data quality report for the sales history.

    The `report` table under `output` has one `result` per check and subject: 'size', 'nulls' per
    column, 'missing_dates' per store, rows per 'store_type', 'sales' statistics, and the
    'monthly_mean' of the first five months. Raises if an input is missing, is unreadable or does
    not match its schema.
    """
    for table in (DAILY_SALES, STORE_PROFILES):
        table.check(spark, data_dir)
    history = DAILY_SALES.read(spark, data_dir)
    stores = STORE_PROFILES.read(spark, data_dir)
    return publish_validation(
        history, stores, output or make_scratch_path(spark, "validation")
    )


def publish_validation(history: DataFrame, stores: DataFrame, output: str) -> DataFrame:
    """Run the checks on `history`, overwrite the `report` table under `output` and return it."""
    # All checks except the sales distribution are derived from one store-month aggregate.
    null_counts = [F.count_if(F.isnull(name)).alias(name) for name in _VALUE_COLUMNS]
    sales_aggs = [
        F.count("sales_amount").alias("amounts"),
        F.avg("sales_amount").alias("mean_sales"),
    ]
    report = Table(history.sparkSession, f"{output}/report")
    with Scratch(history.sparkSession) as scratch:
        months = scratch.store(
            aggregate_store_months(history, *sales_aggs, *null_counts)
        )
        findings = [
            *_store_findings(months, stores),
            _sales_findings(history),
            _early_trend(months),
        ]
        result = report.replace(reduce(DataFrame.union, findings))
    logger.info("Validation succeeded; the report is at %s", report.location)
    return result


def missing_store_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates missing between each store's first and last sales record."""
    months = with_gaps(aggregate_store_months(DAILY_SALES.read(spark, data_dir)))
    return (
        months.select("store_id", F.inline("gaps"))
        .withColumn("offset", F.explode(F.sequence(F.lit(0), F.col("length") - 1)))
        .select("store_id", F.date_add("start", "offset").alias("missing_date"))
    )


def store_continuity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return date coverage, gaps and a profile flag for each store with a profile or history."""
    gap_lengths = F.col("gaps.length")
    store_stats = (
        with_gaps(aggregate_store_months(DAILY_SALES.read(spark, data_dir)))
        .groupBy("store_id")
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.sum("row_count").alias("row_count"),
            _days_present().cast("int").alias("days_present"),
            _days_missing().cast("int").alias("days_missing"),
            F.sum(F.size(gap_lengths)).cast("int").alias("gap_count"),
            F.max(F.array_max(gap_lengths)).alias("longest_gap"),
        )
    )
    store_ids = STORE_PROFILES.read(spark, data_dir).select("store_id")
    profiles = store_ids.withColumn("has_profile", F.lit(True))
    return profiles.join(store_stats, "store_id", "full").fillna(False).fillna(0)


def repeated_store_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicated store-days with the number of distinct versions of each.

    Duplicates are found by counting keys first, so values are only compared for those rows.
    """
    history = DAILY_SALES.read(spark, data_dir)
    key_counts = history.groupBy(*STORE_DAY_KEYS).agg(
        F.count("*").alias("report_count")
    )
    duplicate_keys = materialize(key_counts.filter(F.col("report_count") > 1))
    versions = (
        join_lookup(
            history, duplicate_keys, STORE_DAY_KEYS, spread_by="row_id", how="inner"
        )
        .groupBy(*duplicate_keys.columns, *_VALUE_COLUMNS)
        .agg(F.max(F.struct(*ARRIVAL_ORDER)).alias("arrival"))
    )
    return versions.groupBy(duplicate_keys.columns).agg(
        F.count("*").alias("version_count"),
        F.min("sales_amount").alias("min_sales"),
        F.max("sales_amount").alias("max_sales"),
        F.max("arrival")["row_id"].alias("latest_row_id"),
    )


def closed_days_with_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records with sales on a closed day, along with each store's violation count."""
    violations = materialize(
        DAILY_SALES.read(spark, data_dir)
        .filter(is_closed_with_sales())
        .select("row_id", *STORE_DAY_KEYS, "sales_amount", "customers", "state_holiday")
    )
    violation_counts = violations.groupBy("store_id").agg(
        F.count("*").alias("store_exceptions")
    )
    return join_lookup(violations, violation_counts, ["store_id"], spread_by="row_id")


def training_filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly rows passing the lenient and strict training filters, and drops by reason."""
    total_rows = F.count("*")
    rows_with_sales = F.count_if(F.col("sales_amount") > 0)
    lenient_rows = F.count_if(is_trading())
    strict_rows = F.count_if(is_confirmed_trading())
    return (
        DAILY_SALES.read(spark, data_dir)
        .groupBy(F.trunc("sale_date", "month").alias("month_start"))
        .agg(
            total_rows.alias("row_count"),
            (total_rows - rows_with_sales).alias("no_sales"),
            (rows_with_sales - lenient_rows).alias("closed_with_sales"),
            (lenient_rows - strict_rows).alias("doubtful_open"),
            strict_rows.alias("strict_rows"),
            lenient_rows.alias("lenient_rows"),
        )
    )


def _days_present() -> Column:
    return F.sum(F.bit_count("day_bits"))


def _days_missing() -> Column:
    return F.datediff(F.max("last_date"), F.min("first_date")) + 1 - _days_present()


def _to_findings(
    rows: DataFrame, check_name: str, subject: Column, result_col: str
) -> DataFrame:
    return rows.select(
        F.lit(check_name).alias("check_name"),
        subject.cast("string").alias("subject"),
        F.col(result_col).cast("double").alias("result"),
    )


def _store_findings(months: DataFrame, stores: DataFrame) -> list[DataFrame]:
    """Build the results of the 'size', 'nulls', 'missing_dates' and 'store_type' checks."""
    row_count = F.sum("row_count")
    null_counts = [F.sum(name).alias(name) for name in _VALUE_COLUMNS]
    store_stats = months.groupBy("store_id").agg(
        row_count.alias("row_count"),
        _days_missing().alias("days_missing"),
        *null_counts,
    )
    enriched = store_stats.join(stores, "store_id", "left")

    totals = enriched.agg(
        F.coalesce(row_count, F.lit(0)).alias("rows"),
        F.count("*").alias("stores"),
        *null_counts,
        *(
            F.sum(F.when(F.isnull(name), F.col("row_count"))).alias(name)
            for name in stores.columns
        ),
    )
    is_size_check = F.col("column_name").isin("rows", "stores")
    count_findings = (
        unpivot_columns(totals, totals.columns)
        .filter(is_size_check | (F.col("value") > 0))
        .select(
            F.when(is_size_check, "size").otherwise("nulls").alias("check_name"),
            F.col("column_name").alias("subject"),
            F.col("value").cast("double").alias("result"),
        )
    )
    stores_with_gaps = store_stats.filter(F.col("days_missing") > 0)
    type_counts = (
        enriched.dropna(subset="store_type")
        .groupBy("store_type")
        .agg(row_count.alias("rows"))
    )
    return [
        count_findings,
        _to_findings(
            stores_with_gaps, "missing_dates", F.col("store_id"), "days_missing"
        ),
        _to_findings(type_counts, "store_type", F.col("store_type"), "rows"),
    ]


def _sales_findings(history: DataFrame) -> DataFrame:
    summary = Distribution.of_columns(history, ["sales_amount"]).summary
    stats = summary.select(
        *(F.col(column).alias(name) for name, column in _SALES_STATISTICS.items())
    )
    return _to_findings(
        unpivot_columns(stats, stats.columns), "sales", F.col("column_name"), "value"
    )


def _early_trend(months: DataFrame) -> DataFrame:
    monthly_stats = months.groupBy("month_start").agg(
        F.sum("row_count").alias("row_count"),
        weighted_mean(F.col("mean_sales"), F.col("amounts")).alias("mean_sales"),
    )
    trend = with_empty_periods(monthly_stats, [], "month_start", "1 month")
    first_months = trend.orderBy("month_start").limit(EARLY_TREND_MONTHS)
    return _to_findings(
        first_months, "monthly_mean", F.last_day("month_start"), "mean_sales"
    )
