"""Aggregate expressions for forecast error metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillcast.functions.numbers import weighted_mean


def mae(actual: Column, forecast: Column) -> Column:
    """Mean absolute error."""
    return F.avg(F.abs(actual - forecast))


def mse(actual: Column, forecast: Column) -> Column:
    """Mean squared error."""
    error = actual.cast("double") - forecast
    return F.avg(error * error)


def rmse(actual: Column, forecast: Column) -> Column:
    """Root mean squared error."""
    return F.sqrt(mse(actual, forecast))


def rmspe(actual: Column, forecast: Column) -> Column:
    """Root mean squared percentage error, in percent, over the rows with positive `actual`."""
    relative_error = F.when(actual > 0, (actual - forecast) / actual)
    return 100 * F.sqrt(F.avg(relative_error * relative_error))


def error_metrics(actual: Column, forecast: Column) -> list[Column]:
    """Return the `row_count`, `mae`, `mse` and `rmspe` aggregates."""
    return [
        F.count("*").alias("row_count"),
        mae(actual, forecast).alias("mae"),
        mse(actual, forecast).alias("mse"),
        rmspe(actual, forecast).alias("rmspe"),
    ]


def accuracy_figures(
    actual: Column, forecast: Column, baseline: Column
) -> list[Column]:
    """Return actual and predicted means, error metrics and the RMSPE of a constant `baseline`."""
    return [
        F.avg(actual).alias("actual_mean"),
        F.avg(F.when(actual.isNotNull(), forecast)).alias("predicted_mean"),
        *error_metrics(actual, forecast)[1:],
        rmspe(actual, baseline).alias("constant_rmspe"),
    ]


def pooled_error_metrics() -> list[Column]:
    """Combine per-group `error_metrics` of trading rows, weighted by row count."""
    row_count = F.col("row_count")
    return [
        F.sum(row_count).alias("row_count"),
        weighted_mean(F.col("mae"), row_count).alias("mae"),
        weighted_mean(F.col("mse"), row_count).alias("mse"),
        F.sqrt(weighted_mean(F.col("rmspe") * F.col("rmspe"), row_count)).alias(
            "rmspe"
        ),
    ]
