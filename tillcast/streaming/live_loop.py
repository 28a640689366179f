"""Streaming pipeline that checks closed weeks for drift, retrains, and serves the latest model.

Event time comes from `received_at`, independent of processing time and file read order. The
pipeline stores weekly aggregates and re-evaluates all closed weeks after every micro-batch, so the
same reports always produce the same checks and models. Each request is scored by the latest model
as of its arrival time, so reports that arrived later never leak into its forecast.
"""

from dataclasses import replace
from datetime import date
from functools import lru_cache, partial, reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.functions.dates import date_literal, window_start
from tillcast.functions.metrics import accuracy_figures
from tillcast.functions.retail import from_target, is_trading
from tillcast.models.evaluation import with_reported_sales
from tillcast.models.forecaster import PRODUCTION_SETTINGS, Forecaster, ModelSettings
from tillcast.models.retraining import FitRequest, fit_and_publish_models
from tillcast.models.scoring import build_forecast_responses, reject_requests
from tillcast.operators import drift
from tillcast.sources.inputs import (
    DAILY_SALES,
    FORECAST_REQUESTS,
    STORE_PROFILES,
    get_input_table,
)
from tillcast.sources.outputs import Table, stream_table
from tillcast.streaming.runner import AVAILABLE_NOW, Pace, run_streams
from tillcast.streaming.serving import arrival_day, get_unanswered_requests
from tillcast.workspace import cached, make_scratch_path, create_small_dataframe

_SUM_COLUMNS = (
    "on_time_rows",
    "weekday_sum",
    "promo_rows",
    "promo_sum",
    "arrived_rows",
)
_DRIFT_CHECKS_SCHEMA = (
    "window_start date, closed_on date, weekday_mean double, promo_mean double, drifted boolean, "
    "train_rows bigint, model_version int, fit_error double"
)


def stream_retrain_on_drift(
    spark: SparkSession,
    data_dir: str,
    *,
    request_table: str = FORECAST_REQUESTS.name,
    start: date = drift.MONITORING_START,
    settings: ModelSettings = PRODUCTION_SETTINGS,
    threshold: float = drift.DRIFT_THRESHOLD,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Monitor reports for drift and score each request with the latest model as of its arrival.

    Weekly windows are aligned to `start`. The weeks before it (or the first week, if there are
    none) form the baseline, and the initial model is trained when the last of them closes. Every
    later week with drift triggers retraining on all reports received before it closed. Requests
    that predate the initial model get the status 'no_model'. Responses are never updated.

    Writes `models` and the tables `reports`, `weeks`, `checks` (one row per closed week) and
    `responses` under `output`. Returns the responses, each with its model's version, training week
    and mean training target.
    """
    output = output or make_scratch_path(spark, "live-loop")
    loop = _LiveLoop(
        STORE_PROFILES.read(spark, data_dir), start, settings, threshold, output
    )
    reports = DAILY_SALES.stream(spark, data_dir, pace.files_per_batch)
    requests = get_input_table(request_table).stream(
        spark, data_dir, pace.files_per_batch
    )
    monitor_writers = {"monitor": reports.writeStream.foreachBatch(loop.monitor)}
    response_writers = {"respond": requests.writeStream.foreachBatch(loop.respond)}

    # Process the report backlog first so pending requests are not scored with a stale model.
    run_streams(monitor_writers, output, replace(pace, interval=None))
    run_streams(
        monitor_writers | response_writers if pace.interval else response_writers,
        output,
        pace,
    )
    return loop.responses.read()


def evaluate_served_forecasts(
    spark: SparkSession, data_dir: str, loop_output: str
) -> DataFrame:
    """Evaluate served forecasts against actual sales, grouped by model and forecast week.

    Uses the responses as stored in `loop_output`, limited to forecasts for days after the request.
    Error metrics cover `matched_rows`: trading days whose actual promotion matches the request.
    """
    forecast_date = F.col("forecast_date")
    actual = F.col("actual")
    responses = Table(spark, f"{loop_output}/responses").read()
    future_forecasts = responses.filter(
        (F.col("status") == "success")
        & (forecast_date > F.col("received_at").cast("date"))
    )
    day_offset = F.pmod(
        F.datediff(forecast_date, "model_from"), F.lit(drift.WINDOW_DAYS)
    )
    return (
        with_reported_sales(future_forecasts, DAILY_SALES.read(spark, data_dir))
        .groupBy(
            "model_from", F.date_sub(forecast_date, day_offset).alias("window_start")
        )
        .agg(
            F.count("*").alias("responses"),
            F.count(actual).alias("matched_rows"),
            *accuracy_figures(
                actual, F.col("predicted"), from_target(F.col("model_mean"))
            ),
        )
    )


class _LiveLoop:
    """The two `foreachBatch` handlers. All state is stored in tables, so both are safe to retry."""

    def __init__(
        self,
        stores: DataFrame,
        start: date,
        settings: ModelSettings,
        threshold: float,
        output: str,
    ):
        self.spark = stores.sparkSession
        self.stores = stores
        self.start = start
        self.settings = settings
        self.threshold = threshold
        self.reports = stream_table(self.spark, f"{output}/reports", dense=True)
        self.weeks = stream_table(self.spark, f"{output}/weeks")
        self.checks = stream_table(self.spark, f"{output}/checks")
        self.responses = stream_table(self.spark, f"{output}/responses")
        self.model_dir = f"{output}/models"
        self.load_model = lru_cache(maxsize=2)(
            partial(Forecaster.load, self.spark, self.model_dir)
        )

    def monitor(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append new reports, check closed weeks for drift, and train missing or stale models."""
        self.reports.append(batch_df, batch_id)
        self.weeks.merge(
            _compute_weekly_contributions(batch_df, self.start),
            F.lit("all"),
            _aggregate_by_week,
            batch_id,
        )
        checks = [row.asDict() for row in sorted(self._verdicts().collect())]

        # Reports are append-only, so an unchanged row count means unchanged training data.
        existing_fits = {
            (row.window_start, row.train_rows): row for row in self._fitted_weeks()
        }
        fit_requests: list[FitRequest | None] = []
        for check in checks:
            if existing_fit := existing_fits.get(
                (check["window_start"], check["train_rows"])
            ):
                check.update(
                    model_version=existing_fit.model_version,
                    fit_error=existing_fit.fit_error,
                )
            fit_requests.append(
                self._order_at_close(check)
                if check["train_rows"] and not existing_fit
                else None
            )
        for check, fit in zip(
            checks,
            fit_and_publish_models(
                fit_requests, self.stores, self.settings, self.model_dir
            ),
        ):
            if fit:
                check.update(model_version=fit.version, fit_error=fit.summary.fit_error)
        self.checks.replace(
            create_small_dataframe(self.spark, checks, _DRIFT_CHECKS_SCHEMA)
        )

    def respond(self, batch_df: DataFrame, batch_id: int) -> None:
        """Score new requests and append their responses."""
        fits_by_version = {fit.model_version: fit for fit in self._fitted_weeks()}
        version_candidates = [
            F.when(_arrival_date() >= date_literal(fit.closed_on), version)
            for version, fit in reversed(fits_by_version.items())
        ]
        active_version = F.coalesce(*version_candidates, F.lit(None).cast("int"))
        requests = get_unanswered_requests(batch_df, self.responses).withColumn(
            "model_version", active_version
        )
        with cached(requests):
            required_versions = (
                requests.select("model_version").dropna().distinct().collect()
            )
            scored_dfs = [
                self._answers(requests, fits_by_version[version])
                for (version,) in required_versions
            ]
            rejected_df = reject_requests(
                requests.filter(F.isnull("model_version")), "no_model", "promo"
            )
            responses = reduce(
                DataFrame.union,
                scored_dfs,
                _add_model_metadata(rejected_df, None, None, None),
            )
            self.responses.append(responses, batch_id, arrival_day())

    def _verdicts(self) -> DataFrame:
        """Check closed weeks with on-time reports for drift; set `train_rows` if a fit is due."""
        # These window functions process only one row per calendar week.
        all_weeks_window = Window.partitionBy(F.isnull("window_start"))
        week = F.col("window_start")
        arrived_rows = F.sum("arrived_rows")
        weeks = self.weeks.read().withColumns(
            {
                "closed_on": drift.window_close_date(),
                "today": F.max("last_arrival").over(all_weeks_window),
                "rows_so_far": arrived_rows.over(all_weeks_window.orderBy(week)),
            }
        )
        closed_weeks = weeks.filter(
            (F.col("closed_on") <= F.col("today")) & (F.col("on_time_rows") > 0)
        )
        week_before_start = F.date_sub(date_literal(self.start), drift.WINDOW_DAYS)
        first_model_week = F.min(F.when(week >= week_before_start, week)).over(
            all_weeks_window
        )
        closed_weeks = closed_weeks.withColumn("first_model", first_model_week)
        is_monitored = F.coalesce(week > F.col("first_model"), F.lit(False))

        def compute_mean_and_drift(
            sum_col: str, count_col: str
        ) -> tuple[Column, Column]:
            baseline_totals = (
                F.sum(F.when(~is_monitored, F.col(name))).over(all_weeks_window)
                for name in (sum_col, count_col)
            )
            mean = F.try_divide(sum_col, count_col)
            return mean, is_monitored & drift.has_drifted(
                mean, F.try_divide(*baseline_totals), self.threshold
            )

        weekday_mean, weekday_drifted = compute_mean_and_drift(
            "weekday_sum", "on_time_rows"
        )
        promo_mean, promo_drifted = compute_mean_and_drift("promo_sum", "promo_rows")
        needs_training = F.col("drifted") | (week == F.col("first_model"))
        return closed_weeks.withColumn(
            "drifted", weekday_drifted | promo_drifted
        ).select(
            *("window_start", "closed_on", "drifted"),
            weekday_mean.alias("weekday_mean"),
            promo_mean.alias("promo_mean"),
            F.when(needs_training, F.col("rows_so_far")).alias("train_rows"),
        )

    def _order_at_close(self, check: dict) -> FitRequest:
        training_df = self.reports.read().filter(
            _arrival_date() < date_literal(check["closed_on"])
        )
        return FitRequest(f"the week from {check['window_start']}", training_df)

    def _fitted_weeks(self) -> list[Row]:
        """Return the drift checks that produced a model, sorted by date."""
        if not self.checks.exists():
            return []
        return sorted(self.checks.read().dropna(subset="model_version").collect())

    def _answers(self, requests: DataFrame, fit: Row) -> DataFrame:
        model = self.load_model(fit.model_version)
        model_requests = requests.filter(F.col("model_version") == fit.model_version)
        responses = build_forecast_responses(
            model, model_requests, self.stores, "promo"
        )
        return _add_model_metadata(
            responses,
            fit.model_version,
            fit.window_start,
            model.preparation.target_mean,
        )


def _add_model_metadata(
    responses: DataFrame, version: int | None, week: date | None, mean: float | None
) -> DataFrame:
    return responses.withColumns(
        {
            "model_version": F.lit(version).cast("int"),
            "model_from": date_literal(week),
            "model_mean": F.lit(mean).cast("double"),
        }
    )


def _arrival_date() -> Column:
    return F.col("received_at").cast("date")


def _compute_weekly_contributions(reports: DataFrame, start: date) -> DataFrame:
    """Compute partial aggregates for each report's sales week and the next week to close."""
    is_eligible = is_trading() & drift.is_on_time()
    sales_week_metrics = {
        "on_time_rows": F.lit(1),
        "weekday_sum": F.weekday("sale_date"),
        "promo_rows": F.isnotnull("promo").cast("int"),
        "promo_sum": F.col("promo"),
    }
    # Micro-batch scans get no column pruning, so aggregate for both weeks in a single pass.
    aggregates = (
        drift.with_window(reports, start)
        .groupBy("window_start", _arrival_date().alias("last_arrival"))
        .agg(
            *(
                F.sum(F.when(is_eligible, expr)).alias(name)
                for name, expr in sales_week_metrics.items()
            ),
            F.sum(is_trading().cast("int")).alias("arrived_rows"),
        )
    )
    grace_cutoff = F.date_sub("last_arrival", drift.GRACE_DAYS)
    is_sales_week = F.col("is_own_week")
    next_closing_week = window_start(grace_cutoff, start, drift.WINDOW_DAYS)
    exploded_df = aggregates.withColumn("is_own_week", F.explode(F.lit([True, False])))
    return exploded_df.filter(~is_sales_week | F.isnotnull("on_time_rows")).select(
        F.when(is_sales_week, F.col("window_start"))
        .otherwise(next_closing_week)
        .alias("window_start"),
        *(
            F.when(is_sales_week, F.col(name)).alias(name)
            for name in sales_week_metrics
        ),
        *(
            F.when(~is_sales_week, F.col(name)).alias(name)
            for name in ("arrived_rows", "last_arrival")
        ),
    )


def _aggregate_by_week(shares: DataFrame) -> DataFrame:
    sum_exprs = (F.sum(name).alias(name) for name in _SUM_COLUMNS)
    return shares.groupBy("window_start").agg(
        *sum_exprs, F.max("last_arrival").alias("last_arrival")
    )
