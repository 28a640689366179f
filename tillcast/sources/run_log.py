"""The run log: an append-only folder of JSON Lines files with one record per training run.

Appending adds new files and never reads or rewrites the old ones, so earlier records are safe
and a corrupt file cannot fail a run.
"""

from collections.abc import Iterable, Mapping
from datetime import datetime, timezone
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.json_values import (
    json_integer,
    json_number,
    json_object_array,
    json_string,
)
from tillcast.sources import files
from tillcast.workspace import create_small_dataframe

# log_id and run_no are set on records ingested from log files; params and metrics on new runs.
RUN_LOG_SCHEMA = (
    "log_id bigint, run_no int, logged_at string, run_name string, feature_count bigint, "
    "data_size bigint, model_type string, status string, mae double, rmspe double, "
    "params map<string, string>, metrics map<string, double>"
)

# Schema of a single log record. Each log file is one JSON array of these records.
_LOG_RECORD_SCHEMA = (
    "timestamp variant, name variant, "
    "params struct<feature_count variant, data_size variant, model_type variant>, "
    "metrics struct<status variant, MAE variant, RMSPE variant>"
)


def read_run_log(spark: SparkSession, location: str) -> DataFrame:
    """Read the run log, skipping corrupt records. Return an empty DataFrame if there is no log."""
    reader = spark.read.schema(RUN_LOG_SCHEMA).option("ignoreCorruptFiles", True)
    return reader.json(
        [location] if files.exists(spark, location) else [], mode="DROPMALFORMED"
    )


def log_runs(
    spark: SparkSession, location: str, records: Iterable[Mapping[str, Any]]
) -> None:
    """Append records matching `RUN_LOG_SCHEMA`, with `logged_at` defaulting to the current time."""
    now = datetime.now(timezone.utc).isoformat()
    timestamped = [{"logged_at": now, **record} for record in records]
    create_small_dataframe(spark, timestamped, RUN_LOG_SCHEMA).write.mode(
        "append"
    ).json(location)


def append_new_runs(runs: DataFrame, location: str) -> None:
    """Append the records from `parse_log_files` that are not already in the run log."""
    spark = runs.sparkSession
    if files.exists(spark, location):
        runs = runs.join(
            read_run_log(spark, location), ["log_id", "run_no"], "left_anti"
        )
    runs.write.mode("append").json(location)


def parse_log_files(logs: DataFrame) -> DataFrame:
    """Explode each log file into one row per record, with a 1-based `run_no`.

    A file that is not a JSON array of objects produces no rows. Fields that are missing or have
    the wrong type are null.
    """
    records = json_object_array(F.col("log_text"), _LOG_RECORD_SCHEMA)
    record = F.col("record")
    params = record["params"]
    metrics = record["metrics"]
    return logs.select(
        "log_id", F.posexplode(records).alias("position", "record")
    ).select(
        "log_id",
        (F.col("position") + 1).alias("run_no"),
        json_string(record["timestamp"]).alias("logged_at"),
        json_string(record["name"]).alias("run_name"),
        json_integer(params["feature_count"]).alias("feature_count"),
        json_integer(params["data_size"]).alias("data_size"),
        json_string(params["model_type"]).alias("model_type"),
        json_string(metrics["status"]).alias("status"),
        json_number(metrics["MAE"]).alias("mae"),
        json_number(metrics["RMSPE"]).alias("rmspe"),
    )
