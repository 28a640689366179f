"""Jobs that ingest and rank the runs logged by earlier experiments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.operators.ranking import top_n_per_group
from tillcast.sources.inputs import EXPERIMENT_LOGS
from tillcast.sources.raw_files import read_log_files
from tillcast.sources.run_log import append_new_runs, parse_log_files, read_run_log
from tillcast.workspace import materialize, make_scratch_path


def collect_run_logs(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str | None = None,
    run_log: str | None = None
) -> DataFrame:
    """Append the records from all log files to the run log and return all ingested records.

    Reads the files in the `source` directory if given, otherwise the `experiment_logs` table.
    Unreadable files are treated as empty. The job is idempotent: reruns add no duplicates.
    """
    run_log = run_log or make_scratch_path(spark, "run-log")
    logs = (
        read_log_files(spark, source)
        if source
        else EXPERIMENT_LOGS.read(spark, data_dir)
    )
    runs = parse_log_files(logs)
    append_new_runs(runs, run_log)
    return (
        read_run_log(spark, run_log).filter(F.isnotnull("log_id")).select(runs.columns)
    )


def best_logged_runs(
    spark: SparkSession, data_dir: str, *, places: int = 3
) -> DataFrame:
    """Return the lowest-RMSPE runs per experiment name, with the number of evaluated runs."""
    runs = parse_log_files(EXPERIMENT_LOGS.read(spark, data_dir))
    evaluated = materialize(
        runs.select("run_name", "log_id", "run_no", "rmspe").dropna()
    )
    top_runs = top_n_per_group(
        evaluated, ["run_name"], ["rmspe", "log_id", "run_no"], places, "place"
    )
    run_counts = evaluated.groupBy("run_name").agg(F.count("*").alias("rated_runs"))
    return top_runs.join(run_counts, "run_name").select(
        "run_name", "place", "log_id", "run_no", "rmspe", "rated_runs"
    )
