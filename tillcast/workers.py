"""Configuration of the executors' Python workers for vectorized tasks."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tillcast.workspace import distribute_library

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2**22

# Workers are reused across tasks and by default retain their peak memory in both Arrow's pool and
# NumPy's heap. These settings make both share one heap that releases freed memory to the OS.
WORKER_ENVIRONMENT = {
    "ARROW_DEFAULT_MEMORY_POOL": "system",
    "NUMPY_MADVISE_HUGEPAGE": "0",
    "MALLOC_MMAP_THRESHOLD_": str(2**23),
    "MALLOC_TRIM_THRESHOLD_": str(2**25),
}


def configure_workers(spark: SparkSession) -> None:
    """Distribute the library to executors and limit worker memory unless already configured.

    A worker holds several copies of a batch and its results outside Spark-managed memory.
    """
    distribute_library(spark)
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    for name, value in WORKER_ENVIRONMENT.items():
        spark.sparkContext.environment.setdefault(name, value)


@contextmanager
def narrow_rows(spark: SparkSession) -> Iterator[None]:
    """Temporarily disable the Arrow batch byte limit so only the row limit applies.

    With a byte limit, Spark measures the batch after every row, which costs more than writing it.
    """
    previous_limit = spark.conf.get(BATCH_BYTES_SETTING)
    spark.conf.set(BATCH_BYTES_SETTING, 2**31 - 1)
    try:
        yield
    finally:
        spark.conf.set(BATCH_BYTES_SETTING, previous_limit)
