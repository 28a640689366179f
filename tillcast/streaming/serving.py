"""Streaming inference for forecast requests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.models.forecaster import Forecaster
from tillcast.models.scoring import build_forecast_responses
from tillcast.sources.inputs import FORECAST_REQUESTS, STORE_PROFILES
from tillcast.sources.outputs import Table, stream_table
from tillcast.sources.requests import parse_distinct_requests
from tillcast.streaming.runner import AVAILABLE_NOW, Pace, run_streams
from tillcast.workspace import make_scratch_path


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    *,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Append one response per request to the `responses` table under `output`.

    The model is loaded at startup, and the stream does not start without one. Duplicate requests
    are ignored, no matter how late they are logged.
    """
    model = Forecaster.load(spark, model_dir)
    stores = STORE_PROFILES.read(spark, data_dir)
    output = output or make_scratch_path(spark, "stream-responses")
    responses = stream_table(spark, f"{output}/responses")

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        requests = get_unanswered_requests(batch_df, responses)
        responses.append(
            build_forecast_responses(model, requests, stores), batch_id, arrival_day()
        )

    request_stream = FORECAST_REQUESTS.stream(spark, data_dir, pace.files_per_batch)
    run_streams(
        {"respond": request_stream.writeStream.foreachBatch(score_batch)}, output, pace
    )
    return responses.read().drop("received_at")


def get_unanswered_requests(batch_df: DataFrame, responses: Table) -> DataFrame:
    """Return the parsed, deduplicated requests in a micro-batch that have no response yet.

    Tracking every ID in streaming state would make it unbounded. A duplicate has the same
    `received_at` as the original, so only responses within the batch's time range are read.
    """
    requests = parse_distinct_requests(batch_df)
    if not responses.exists():
        return requests
    received_at = F.col("received_at")
    bounds_df = batch_df.groupBy(arrival_day()).agg(
        *(agg_fn(received_at).cast("string") for agg_fn in (F.min, F.max))
    )
    daily_bounds = sorted(bounds_df.collect())
    if not daily_bounds:
        return requests
    min_ts, max_ts = (
        F.lit(ts).cast("timestamp_ntz")
        for ts in (daily_bounds[0][1], daily_bounds[-1][2])
    )
    existing_responses = responses.read({day for day, _, _ in daily_bounds}).filter(
        received_at.between(min_ts, max_ts)
    )
    return requests.join(existing_responses, "request_id", "left_anti")


def arrival_day() -> Column:
    """Return the arrival date as a string, the partition key for a request and its response."""
    return F.col("received_at").cast("date").cast("string")
