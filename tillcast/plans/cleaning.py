"""Jobs for handling missing values and outliers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.numbers import iqr_fences
from tillcast.operators.cleaning import (
    STORE_DAY_KEYS,
    clean_history,
    fill_with_constant,
    fill_with_mean,
    outlier_flags,
)
from tillcast.operators.distribution import unpivot_columns
from tillcast.operators.joins import join_lookup
from tillcast.plans.ingestion import enriched_history
from tillcast.sources.inputs import COUNTRY_SALES, DAILY_SALES
from tillcast.sources.outputs import Table
from tillcast.workspace import materialize_small, make_scratch_path

# `percentile_approx` accuracy for monthly quartiles; relative rank error is at most 1 / accuracy.
_SCREENING_ACCURACY = 2000

_NUMERIC_COLUMNS = (
    "day_of_week",
    "sales_amount",
    "customers",
    "is_open",
    "promo",
    "school_holiday",
    "competition_distance",
    "competition_since_month",
    "competition_since_year",
)
_OUTLIER_FLAGS = {
    "sales_amount": "sales_outlier",
    "customers": "customers_outlier",
    "competition_distance": "distance_outlier",
}


def complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales records with no missing values, including in their store attributes."""
    return enriched_history(spark, data_dir).dropna()


def fill_missing_with_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history with store attributes, imputing missing numeric values with column means."""
    return fill_with_mean(enriched_history(spark, data_dir), _NUMERIC_COLUMNS).select(
        "row_id",
        *STORE_DAY_KEYS,
        *_NUMERIC_COLUMNS,
        "state_holiday",
        "store_type",
        "assortment",
    )


def fill_missing_with_constant(
    spark: SparkSession, data_dir: str, *, constant: int = 0
) -> DataFrame:
    """Fill missing values in the international sales with `constant` and count them per row."""
    return fill_with_constant(COUNTRY_SALES.read(spark, data_dir), constant)


def iqr_outlier_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag IQR outliers in each record's sales amount, customer count and competitor distance."""
    history = enriched_history(spark, data_dir).select("row_id", *_OUTLIER_FLAGS)
    flags = outlier_flags(history, list(_OUTLIER_FLAGS))
    return history.withColumns(
        {flag: flags[name] for name, flag in _OUTLIER_FLAGS.items()}
    )


def approx_outlier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sales amounts and customer counts outside the approximate IQR fences per month.

    One scan approximates the quartiles and a second computes exact counts against the fences.
    """
    keys = ["month_start", "column_name"]
    value = F.col("value")
    history = DAILY_SALES.read(spark, data_dir)
    monthly = history.withColumn("month_start", F.trunc("sale_date", "month"))
    unpivoted = unpivot_columns(
        monthly, ["sales_amount", "customers"], ["month_start"]
    ).dropna()

    quartiles = F.percentile_approx(
        value.cast("double"), [0.25, 0.75], _SCREENING_ACCURACY
    )
    low, high = iqr_fences(quartiles[0], quartiles[1])
    fences = materialize_small(
        unpivoted.groupBy(keys).agg(
            F.count("*").alias("value_count"),
            quartiles[0].alias("q1"),
            quartiles[1].alias("q3"),
            low.alias("fence_low"),
            high.alias("fence_high"),
        )
    )
    return (
        join_lookup(unpivoted, fences, keys, spread_by="value", how="inner")
        .groupBy(fences.columns)
        .agg(
            F.count_if(value < F.col("fence_low")).alias("below_count"),
            F.count_if(value > F.col("fence_high")).alias("above_count"),
        )
    )


def cleaned_sales_history(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Keep the latest record per trading store-day, drop per-store outliers and impute `customers`.

    Overwrites the `cleaned` table under `output`.
    """
    output_cols = [*STORE_DAY_KEYS, "row_id", "sales_amount", "promo", "customers"]
    history = DAILY_SALES.read(spark, data_dir).select(
        *output_cols, "is_open", "received_at"
    )
    table = Table(spark, f"{output or make_scratch_path(spark, 'cleaning')}/cleaned")
    return table.replace(clean_history(history).select(output_cols))
