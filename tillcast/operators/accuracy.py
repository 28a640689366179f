"""Evaluate a forecast column against the actual `sales_amount` for the same trading days."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.metrics import error_metrics
from tillcast.functions.retail import forecast_band
from tillcast.operators.distribution import Distribution


def daily_accuracy(df: DataFrame, forecast_col: str) -> DataFrame:
    """Return mean actual and forecast sales, the forecast band and error metrics per date."""
    row_count, *metrics = error_metrics(F.col("sales_amount"), F.col(forecast_col))
    return df.groupBy("sale_date").agg(
        row_count,
        F.avg("sales_amount").alias("actual_mean"),
        F.avg(forecast_col).alias(f"{forecast_col}_mean"),
        *forecast_band(F.avg(forecast_col)),
        *metrics,
    )


def residual_distribution(df: DataFrame, forecast_col: str) -> Distribution:
    """Return the distribution of actual minus forecast sales, keyed by `variable` = 'residual'."""
    residuals_df = df.select(
        F.lit("residual").alias("variable"),
        (F.col("sales_amount") - F.col(forecast_col)).alias("value"),
    )
    return Distribution.of(residuals_df, ["variable"])
