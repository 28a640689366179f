"""Score future store-days, service requests and planning scenarios with a forecaster."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.retail import holiday_code, is_closed, non_negative
from tillcast.models.forecaster import Forecaster


def forecast_days(
    model: Forecaster, days: DataFrame, stores: DataFrame, *, stored: bool = False
) -> DataFrame:
    """Add `is_closed` and a non-negative `predicted`. Closed days skip scoring and get 0."""
    days = days.withColumn("is_closed", is_closed())
    scored_df = model.predict(
        days.filter(~F.col("is_closed")), stores, "scoring_id", stored=stored
    )
    closed_df = days.filter("is_closed").withColumn("predicted", F.lit(0.0))
    return scored_df.withColumn(
        "predicted", non_negative(F.col("predicted"))
    ).unionByName(closed_df)


def build_forecast_responses(
    model: Forecaster, requests: DataFrame, stores: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Build one response per parsed request: a forecast with status 'success', or an error status.

    The request's `passthrough_cols` are appended to the response.
    """
    is_valid = F.col("status") == "ok"
    # Score rejected requests with placeholder values so that request bodies are parsed only once.
    days = requests.withColumns(
        {
            "store_id": F.coalesce("store_id", F.lit(0)),
            "sale_date": F.coalesce("forecast_date", F.date_from_unix_date(F.lit(0))),
        }
    )
    return model.predict(days, stores, "request_id").select(
        "request_id",
        "received_at",
        F.when(is_valid, "success").otherwise(F.col("status")).alias("status"),
        F.when(is_valid, F.col("store_id")).alias("store_id"),
        "forecast_date",
        F.when(is_valid, F.col("predicted")).alias("predicted"),
        *passthrough_cols,
    )


def reject_requests(
    requests: DataFrame, reason: str, *passthrough_cols: str
) -> DataFrame:
    """Build responses with a null forecast, setting the status of valid requests to `reason`."""
    status = (
        F.when(F.col("status") == "ok", reason)
        .otherwise(F.col("status"))
        .alias("status")
    )
    predicted = F.lit(None).cast("double").alias("predicted")
    return requests.select(
        "request_id",
        "received_at",
        status,
        "store_id",
        "forecast_date",
        predicted,
        *passthrough_cols,
    )


def scenarios_to_store_days(scenarios: DataFrame, sale_date: Column) -> DataFrame:
    """Convert scenarios from the planning form to store-day rows on `sale_date`."""
    return scenarios.withColumns(
        {
            "sale_date": sale_date,
            "promo": F.col("promo_active").cast("int"),
            "state_holiday": holiday_code(F.col("holiday_label")),
            "school_holiday": F.col("schools_closed").cast("int"),
        }
    )


def forecast_scenarios(
    model: Forecaster,
    scenarios: DataFrame,
    stores: DataFrame,
    sale_date: Column,
    correction_factor: float,
    *,
    stored: bool = False,
) -> DataFrame:
    """Score scenarios from the planning form on the given date.

    Adds `sale_date`, `state_holiday`, the raw model output `predicted`, and `forecast`, which is
    `predicted` multiplied by `correction_factor`.
    """
    scored_df = model.predict(
        scenarios_to_store_days(scenarios, sale_date),
        stores,
        "scenario_id",
        stored=stored,
    )
    return scored_df.withColumn("forecast", F.col("predicted") * correction_factor)
