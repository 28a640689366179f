"""Forecasting jobs. Jobs that need the saved model fail fast if `model_dir` has none."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.dates import date_literal, weekday_name
from tillcast.functions.retail import CORRECTION_FACTOR, NO_HOLIDAY, forecast_band
from tillcast.models.forecaster import Forecaster
from tillcast.models.scoring import (
    build_forecast_responses,
    forecast_days,
    forecast_scenarios,
)
from tillcast.sources.inputs import (
    FORECAST_REQUESTS,
    SCORING_DAYS,
    STORE_PROFILES,
    WHAT_IF_SCENARIOS,
)
from tillcast.sources.outputs import Table, write_submission
from tillcast.sources.requests import (
    REQUEST_FIELDS,
    parse_distinct_requests,
    parse_requests,
)
from tillcast.workspace import make_scratch_path, create_small_dataframe

logger = logging.getLogger(__name__)

STRIP_RADIUS_DAYS = 3
PROMO_GRID_START = date(2015, 9, 14)


def generate_submission(
    spark: SparkSession, data_dir: str, model_dir: str, *, output: str | None = None
) -> DataFrame:
    """Forecast every future store-day, predicting 0 for closed days.

    Overwrites the table `forecasts` (returned) and the CSV `submission` under `output`.
    """
    scoring_days = SCORING_DAYS.read(spark, data_dir)
    stores = STORE_PROFILES.read(spark, data_dir)
    scored = forecast_days(
        Forecaster.load(spark, model_dir), scoring_days, stores, stored=True
    )
    output = output or make_scratch_path(spark, "submission")
    forecasts = Table(spark, f"{output}/forecasts").replace(
        scored.select("scoring_id", "store_id", "sale_date", "is_closed", "predicted")
    )
    csv_dir = write_submission(forecasts, f"{output}/submission")
    total, closed = forecasts.agg(F.count("*"), F.count_if("is_closed")).first()
    logger.info(
        "Wrote %d rows (%d open, %d closed) to %s",
        total,
        total - closed,
        closed,
        csv_dir,
    )
    return forecasts


def validate_requests(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Validate each logged request, returning its status and, if 'ok', its fields with defaults.

    Overwrites the tables `requests` and `quarantine` (rejected request bodies) under `output`.
    """
    output = output or make_scratch_path(spark, "requests")
    parsed = parse_distinct_requests(FORECAST_REQUESTS.read(spark, data_dir))
    requests = Table(spark, f"{output}/requests").replace(parsed)
    rejected = requests.filter(F.col("status") != "ok").drop(*REQUEST_FIELDS)
    Table(spark, f"{output}/quarantine").replace(rejected)
    return requests.select("request_id", "status", *REQUEST_FIELDS)


def score_requests(
    spark: SparkSession, data_dir: str, model_dir: str, *, output: str | None = None
) -> DataFrame:
    """Deduplicate the logged requests and return a forecast or rejection reason for each.

    Overwrites the table `responses` under `output`.
    """
    model = Forecaster.load(spark, model_dir)
    requests = parse_distinct_requests(FORECAST_REQUESTS.read(spark, data_dir))
    responses = build_forecast_responses(
        model, requests, STORE_PROFILES.read(spark, data_dir)
    )
    table = Table(spark, f"{output or make_scratch_path(spark, 'responses')}/responses")
    return table.replace(responses).drop("received_at")


def score_one_request(
    spark: SparkSession, data_dir: str, model_dir: str, body: str
) -> DataFrame:
    """Answer one request by hand, such as '{"Store": 1, "Date": "2015-09-17", "Promo": 1}'."""
    model = Forecaster.load(spark, model_dir)
    request = create_small_dataframe(
        spark, [{"request_id": 1, "body": body}], FORECAST_REQUESTS.schema
    )
    response = build_forecast_responses(
        model, parse_requests(request), STORE_PROFILES.read(spark, data_dir)
    )
    return response.drop("request_id", "received_at")


def what_if_forecasts(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    *,
    correction: float = CORRECTION_FACTOR,
) -> DataFrame:
    """Return the raw forecast, corrected forecast and forecast band for each what-if scenario."""
    scored = forecast_scenarios(
        Forecaster.load(spark, model_dir),
        WHAT_IF_SCENARIOS.read(spark, data_dir),
        STORE_PROFILES.read(spark, data_dir),
        F.col("forecast_date"),
        correction,
    )
    return scored.select(
        "scenario_id",
        "store_id",
        "forecast_date",
        weekday_name(F.col("forecast_date")).alias("weekday_name"),
        "state_holiday",
        F.col("predicted").alias("raw_forecast"),
        "forecast",
        *forecast_band(F.col("forecast")),
    )


def forecast_strip(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    *,
    correction: float = CORRECTION_FACTOR,
) -> DataFrame:
    """Forecast each scenario on its forecast date and the three days before and after."""
    offsets = F.sequence(F.lit(-STRIP_RADIUS_DAYS), F.lit(STRIP_RADIUS_DAYS))
    scored = forecast_scenarios(
        Forecaster.load(spark, model_dir),
        WHAT_IF_SCENARIOS.read(spark, data_dir).withColumn(
            "day_offset", F.explode(offsets)
        ),
        STORE_PROFILES.read(spark, data_dir),
        F.date_add("forecast_date", "day_offset"),
        correction,
    )
    return scored.select(
        "scenario_id",
        "day_offset",
        "store_id",
        F.col("sale_date").alias("strip_date"),
        weekday_name(F.col("sale_date")).alias("weekday_name"),
        "forecast",
        *forecast_band(F.col("forecast")),
    )


def forecast_breakdown(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    *,
    correction: float = CORRECTION_FACTOR,
) -> DataFrame:
    """Decompose each scenario's forecast into a baseline plus the effect of each setting.

    The baseline is scored with all settings off. The state holiday, school holiday and promotion
    are then applied cumulatively, rescoring at each stage. The components sum to `forecast`.
    """
    model = Forecaster.load(spark, model_dir)
    stage = F.col("stage")
    scenario_stages = (
        WHAT_IF_SCENARIOS.read(spark, data_dir)
        .repartition("scenario_id")
        .withColumn("stage", F.explode(F.lit([0, 1, 2, 3])))
        .withColumns(
            {
                "holiday_label": F.when(stage >= 1, F.col("holiday_label")),
                "schools_closed": (stage >= 2) & F.col("schools_closed"),
                "promo_active": (stage >= 3) & F.col("promo_active"),
            }
        )
    )
    stores = STORE_PROFILES.read(spark, data_dir)
    forecast_date = F.col("forecast_date")
    scored = forecast_scenarios(
        model, scenario_stages, stores, forecast_date, correction, stored=True
    )
    baseline, with_holiday, with_school, with_promo = (
        F.max(F.when(stage == n, F.col("forecast"))) for n in range(4)
    )
    return scored.groupBy("scenario_id", "store_id", "forecast_date").agg(
        baseline.alias("ordinary_day"),
        (with_holiday - baseline).alias("holiday_effect"),
        (with_school - with_holiday).alias("school_effect"),
        (with_promo - with_school).alias("promo_effect"),
        with_promo.alias("forecast"),
    )


def promo_scenario_grid(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    *,
    start: date = PROMO_GRID_START,
    days: int = 7,
    correction: float = CORRECTION_FACTOR,
) -> DataFrame:
    """Forecast every store with a profile, with and without a promotion, assuming no holidays."""
    model = Forecaster.load(spark, model_dir)
    stores = STORE_PROFILES.read(spark, data_dir)
    start_date = date_literal(start)
    date_range = F.sequence(start_date, F.date_add(start_date, days - 1))
    grid = (
        # Repartition by store before exploding to avoid a shuffle in the groupBy below.
        stores.select("store_id")
        .repartition("store_id")
        .withColumn("sale_date", F.explode(date_range))
        .withColumn("promo", F.explode(F.lit([0, 1])))
        .withColumns({"state_holiday": F.lit(NO_HOLIDAY), "school_holiday": F.lit(0)})
    )
    forecast = F.col("predicted") * correction
    promo_off, promo_on = (
        F.max(F.when(F.col("promo") == flag, forecast)) for flag in (0, 1)
    )
    return (
        model.predict(grid, stores, "sale_date", stored=True)
        .groupBy("store_id", F.col("sale_date").alias("forecast_date"))
        .agg(
            promo_off.alias("forecast_off"),
            promo_on.alias("forecast_on"),
            (promo_on - promo_off).alias("uplift"),
        )
    )
