"""End-to-end refresh pipeline for new sales files: merge, validate, retrain and forecast."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.retail import is_trading, to_target
from tillcast.models.forecaster import PRODUCTION_SETTINGS, Forecaster, ModelSettings
from tillcast.operators.joins import join_lookup
from tillcast.plans.forecasting import generate_submission
from tillcast.plans.ingestion import merge_sales_files
from tillcast.plans.quality import publish_validation
from tillcast.sizing import with_known_size
from tillcast.sources.inputs import STORE_PROFILES
from tillcast.sources.run_log import log_runs
from tillcast.workspace import make_scratch_path


def refresh_forecasts(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    *,
    settings: ModelSettings = PRODUCTION_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Merge new sales files into the history, validate it, retrain and write a new submission.

    Saves the new model and its run record to `model_dir`. Writes `store_days`, `quarantine`, the
    validation `report`, `forecasts` and `submission` under `output`. Returns the forecast for each
    future store-day, with the store's number of training days and how many came from the files.
    """
    output = output or make_scratch_path(spark, "refresh")
    stores = STORE_PROFILES.read(spark, data_dir)
    history = merge_sales_files(spark, data_dir, output=output)
    # The merge drops the source `day_of_week` column, so derive it from the date.
    publish_validation(
        history.withColumn("day_of_week", F.weekday("sale_date") + 1), stores, output
    )

    trading_days = history.filter(is_trading())
    model = Forecaster.fit(trading_days, stores, settings)
    model.save(spark, model_dir)
    log_runs(spark, f"{model_dir}/run_log", [model.run_record("refresh_run")])
    forecasts = generate_submission(spark, data_dir, model_dir, output=output)

    training_stats = trading_days.groupBy("store_id").agg(
        F.count("*").alias("train_days"),
        F.count_if(F.col("outcome") != "kept").alias("delivered_days"),
        F.avg(to_target(F.col("sales_amount"))).alias("mean_target"),
    )
    return (
        join_lookup(
            forecasts,
            with_known_size(training_stats),
            ["store_id"],
            spread_by="scoring_id",
        )
        .fillna(0, ["train_days", "delivered_days"])
        .select(
            "scoring_id",
            "store_id",
            "sale_date",
            *training_stats.columns[1:],
            "predicted",
        )
    )
