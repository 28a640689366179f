"""Impute missing values, flag outliers and deduplicate reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType

from tillcast.functions.numbers import is_outlier, nan_as_null
from tillcast.functions.retail import is_trading
from tillcast.operators.distribution import Distribution
from tillcast.operators.ranking import latest_per_key

STORE_DAY_KEYS = ("store_id", "sale_date")
ARRIVAL_ORDER = ("received_at", "row_id")


def get_latest_reports(history: DataFrame, **aggregates: Column) -> DataFrame:
    """Return the latest report per store and day by `received_at`, breaking ties by `row_id`."""
    return latest_per_key(history, STORE_DAY_KEYS, ARRIVAL_ORDER, **aggregates)


def fill_with_mean(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Replace null and NaN with the column mean in `columns` (default: all numeric columns).

    Imputed columns are cast to double. A column with no valid values stays null.
    """
    if columns is None:
        columns = [
            field.name for field in df.schema if isinstance(field.dataType, NumericType)
        ]
    if not columns:
        return df
    values = {name: _null_if_nan(df, name).cast("double") for name in columns}
    means = df.agg(
        *(F.avg(value).alias(name) for name, value in values.items())
    ).first()
    return df.withColumns(
        {name: F.coalesce(value, F.lit(means[name])) for name, value in values.items()}
    )


def fill_with_constant(df: DataFrame, fill_value: float | str) -> DataFrame:
    """Replace null and NaN with `fill_value`, counting replacements per row in `filled_cells`.

    Column types are preserved: string columns get the value as a string, and numeric columns are
    filled only if it can be cast to their type. Other columns are unchanged.
    """
    filled_cols, filled_count = {}, F.lit(0)
    for field in df.schema:
        if isinstance(field.dataType, (NumericType, StringType)):
            value = _null_if_nan(df, field.name)
            replacement = F.lit(str(fill_value)).try_cast(field.dataType)
            filled_cols[field.name] = F.coalesce(value, replacement)
            filled_count += (value.isNull() & replacement.isNotNull()).cast("int")
    return df.withColumns({**filled_cols, "filled_cells": filled_count})


def outlier_flags(df: DataFrame, columns: Sequence[str]) -> dict[str, Column]:
    """Return an outlier flag per column, using IQR fences from its exact quartiles in `df`."""
    values_df = df.select(*(_null_if_nan(df, name).alias(name) for name in columns))
    summary_df = Distribution.of_columns(values_df, columns).summary
    flags = dict.fromkeys(columns, F.lit(False))
    for name, q1, q3 in summary_df.select("column_name", "q1", "q3").dropna().collect():
        flags[name] = is_outlier(_null_if_nan(df, name), q1, q3)
    return flags


def clean_history(history: DataFrame) -> DataFrame:
    """Deduplicate reports, keep trading days, drop per-store sales outliers and impute customers.

    Deduplication runs first, so the window functions process at most one row per store and
    calendar day, regardless of how many reports the store sent.
    """
    store_window = Window.partitionBy("store_id")
    quartiles = F.col("quartiles")
    return (
        get_latest_reports(history)
        .filter(is_trading())
        .withColumn(
            "quartiles", F.percentile("sales_amount", [0.25, 0.75]).over(store_window)
        )
        .filter(~is_outlier(F.col("sales_amount"), quartiles[0], quartiles[1]))
        .withColumn(
            "customers", F.coalesce("customers", F.avg("customers").over(store_window))
        )
        .drop("quartiles")
    )


def _null_if_nan(df: DataFrame, name: str) -> Column:
    is_float = isinstance(df.schema[name].dataType, (DoubleType, FloatType))
    return nan_as_null(F.col(name)) if is_float else F.col(name)
