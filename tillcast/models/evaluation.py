"""Evaluate forecasts against the actual sales reported later."""

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.dates import month_label
from tillcast.functions.metrics import accuracy_figures
from tillcast.functions.retail import is_trading
from tillcast.models.forecaster import DAY_COLUMNS, Forecaster
from tillcast.operators.cleaning import ARRIVAL_ORDER, STORE_DAY_KEYS
from tillcast.operators.continuity import aggregate_store_months
from tillcast.operators.joins import join_lookup
from tillcast.operators.selection import filter_date_range
from tillcast.operators.store_days import deduplicate_store_days
from tillcast.sizing import with_known_size
from tillcast.workers import narrow_rows
from tillcast.workspace import freed_shuffles, materialize


def evaluate_period(
    model: Forecaster,
    labelled: DataFrame,
    stores: DataFrame,
    training_data: DataFrame,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Compute error metrics for the trading days of `labelled` in the range [`start`, `end`).

    Returns one row per `scope` (chain, month or store) and `group_value`. `unseen_rows` counts the
    rows whose store-day is not a trading day in `training_data`. The model is not refitted.
    """
    days = filter_date_range(labelled, start, end).filter(is_trading())
    days = materialize(
        days.select(*DAY_COLUMNS, "sales_amount", F.xxhash64("*").alias("row_id"))
    )
    training_days = _filter_to_matching_dates(training_data.filter(is_trading()), days)
    join_keys = ("store_id", "month_start")
    training_months = with_known_size(
        aggregate_store_months(training_days).select(*join_keys, "day_bits")
    )
    days = days.withColumn("month_start", F.trunc("sale_date", "month"))
    seen = F.when(F.getbit("day_bits", F.dayofmonth("sale_date") - 1) == 1, True)
    joined = join_lookup(
        days, training_months, join_keys, spread_by="row_id", copy_all=False
    )
    scored = model.predict(joined.withColumn("seen", seen), stores, stored=True)
    scopes = {
        "chain": F.lit("all"),
        "month": month_label(F.col("sale_date")),
        "store": F.col("store_id").cast("string"),
    }
    baseline = F.lit(math.expm1(model.preparation.target_mean))
    return (
        scored.withColumns(scopes)
        .unpivot(
            ["sales_amount", "predicted", "seen"], list(scopes), "scope", "group_value"
        )
        .groupBy("scope", "group_value")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.isnull("seen")).alias("unseen_rows"),
            *accuracy_figures(F.col("sales_amount"), F.col("predicted"), baseline),
        )
    )


def with_reported_sales(responses: DataFrame, history: DataFrame) -> DataFrame:
    """Add `actual` sales from the latest report for each response's store and `forecast_date`.

    `actual` is null unless that report is for a trading day and its promotion matches the request.
    """
    requested_days = responses.select(
        "store_id", F.col("forecast_date").alias("sale_date")
    )
    reports = history.select(
        *STORE_DAY_KEYS, *ARRIVAL_ORDER, "sales_amount", "is_open", "promo"
    )
    # Union each response as a placeholder row. It never replaces a real report during
    # deduplication, but flags the retained report as requested.
    combined = (
        _filter_to_matching_dates(reports, requested_days)
        .withColumn("is_asked", F.lit(False))
        .unionByName(
            requested_days.withColumn("is_asked", F.lit(True)), allowMissingColumns=True
        )
    )
    latest = deduplicate_store_days(combined, ARRIVAL_ORDER, mark="is_asked")
    actuals = latest.filter(F.col("is_asked") & is_trading()).select(
        "store_id",
        F.col("sale_date").alias("forecast_date"),
        F.coalesce("promo", F.lit(0)).alias("promo"),
        F.col("sales_amount").alias("actual"),
    )
    with narrow_rows(history.sparkSession), freed_shuffles(history.sparkSession):
        actuals = materialize(actuals)
    join_keys = ["store_id", "forecast_date", "promo"]
    return join_lookup(
        responses, actuals, join_keys, spread_by="request_id", copy_all=False
    )


def _filter_to_matching_dates(reports: DataFrame, days: DataFrame) -> DataFrame:
    """Filter `reports` to the dates in `days`. Distinct dates are few enough to broadcast."""
    return reports.join(
        F.broadcast(days.select("sale_date").distinct()), "sale_date", "left_semi"
    )
