"""Helpers for starting streaming queries and awaiting their termination."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

_POLL_INTERVAL_SECONDS = 1


@dataclass(frozen=True)
class Pace:
    """Trigger and micro-batch size settings for a streaming query.

    Without an `interval`, the query processes all available data and stops, which suits scheduled
    jobs. With one, such as '1 minute', it polls for new files until it is stopped.
    """

    interval: str | None = None
    files_per_batch: int | None = None


AVAILABLE_NOW = Pace()


def build_append_writer(df: DataFrame, path: str) -> DataStreamWriter:
    """Return a writer for Spark's built-in Parquet sink, which appends each row exactly once."""
    return df.writeStream.format("parquet").option("path", path)


def run_streams(
    writers: Mapping[str, DataStreamWriter], output: str, pace: Pace
) -> None:
    """Run the named queries concurrently until all terminate; if one fails, stop the rest.

    Checkpoints are stored under `output`, so reusing it resumes where the last run stopped.
    """
    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    active_queries: list[StreamingQuery] = []
    try:
        for name, writer in writers.items():
            checkpointed_writer = writer.option(
                "checkpointLocation", f"{output}/checkpoints/{name}"
            )
            active_queries.append(checkpointed_writer.trigger(**trigger).start())
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_POLL_INTERVAL_SECONDS)
            ]
    finally:
        for query in active_queries:
            query.stop()
