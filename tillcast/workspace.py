"""Helpers for materializing intermediate results to shared storage to survive executor loss."""

import io
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillcast.errors import TillcastError
from tillcast.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Use small row groups and check their size after every row, because one value can be megabytes.
_PARQUET_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 16 * 2**20,
    "parquet.page.size.row.check.min": 1,
}

_SMALL_TABLE_MAX_ROWS = 10_000
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_shared_folder_lock = threading.Lock()
_distribution_lock = threading.Lock()
_distributed_app_ids: set[str] = set()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, which also becomes Spark's checkpoint folder.

    Only a session on one machine may leave the setting out, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _shared_folder_lock:
        checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if sc.getCheckpointDir() is None:
            if not checkpoint_dir and not sc.master.startswith("local"):
                raise TillcastError(
                    f"Set {CHECKPOINT_SETTING} to a folder all executors can reach"
                )
            sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="tillcast-"))
        return checkpoint_dir or sc.getCheckpointDir()


def get_application_folder(spark: SparkSession) -> str:
    """Return this Spark application's directory in shared storage."""
    return f"{get_shared_folder(spark)}/tillcast-{spark.sparkContext.applicationId}"


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in shared storage."""
    return f"{get_application_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def distribute_library(spark: SparkSession) -> None:
    """Make this library importable in the executors' Python workers, once per application."""
    package_dir = Path(__file__).parent
    with _distribution_lock:
        if (
            spark.sparkContext.applicationId in _distributed_app_ids
            or not package_dir.is_dir()
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        path = f"{make_scratch_path(spark, 'library')}.zip"
        files.write_bytes(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(files.qualify_path(spark, path))
        _distributed_app_ids.add(spark.sparkContext.applicationId)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize `rows` to a scratch table, truncating lineage and providing size statistics.

    The table is deleted when the application exits.
    """
    spark = rows.sparkSession
    path = make_scratch_path(spark, "step")
    rows.write.parquet(path)
    files.remove_on_exit(spark, path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_small(rows: DataFrame) -> DataFrame:
    """Materialize a small DataFrame in driver memory, or use `materialize` if it is too large."""
    arrow_table = rows.limit(_SMALL_TABLE_MAX_ROWS + 1).toArrow()
    if len(arrow_table) > _SMALL_TABLE_MAX_ROWS:
        return materialize(rows)
    return rows.sparkSession.createDataFrame(arrow_table, rows.schema).coalesce(1)


class Scratch:
    """Context manager that tracks a multi-step job's intermediate tables and deletes them on exit.

    Any result that is read after the `with` block must be passed to `keep`.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folders: dict[DataFrame, str] = {}

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_: object) -> None:
        self.release(*self._folders)

    def store(self, rows: DataFrame, **options: str) -> DataFrame:
        """Materialize `rows` to a tracked scratch table and clean up shuffle files immediately.

        Any `options` are passed to the Parquet writer.
        """
        path = make_scratch_path(self._spark, "step")
        with freed_shuffles(self._spark):
            rows.write.options(**_PARQUET_ROW_GROUP_OPTIONS, **options).parquet(path)
        materialized_df = self._spark.read.schema(rows.schema).parquet(path)
        self._folders[materialized_df] = path
        return materialized_df

    def keep(self, table: DataFrame) -> DataFrame:
        """Retain a table returned by `store` until the application exits."""
        files.remove_on_exit(self._spark, self._folders.pop(table))
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete tables returned by `store` without waiting for the context to exit."""
        for table in tables:
            files.remove_folder(self._spark, self._folders.pop(table))


@contextmanager
def freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable cleanup of each query's shuffle files as soon as the query completes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of a `with` block; lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def create_small_dataframe(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few records, such as one per model; missing keys become null.

    Using Arrow produces a local relation of known size and starts no Python workers. The result
    has a single partition, so the records are written to one file in their original order.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(list(records), to_arrow_schema(spark_schema))
    return spark.createDataFrame(arrow_table, spark_schema).coalesce(1)
