"""Publish versioned outputs atomically, without modifying data from earlier runs.

Spark's overwrite mode deletes the old data before the new data is complete, so a job that fails
midway leaves no table at all. Instead, every write goes to a new staging folder, and a small
numbered manifest, written last, commits it as the current version:

    report/20150815T060000-3fa2c1d0/part-....parquet
    report/v00000001.json

An incomplete write has no manifest and is never read. Each location supports only one writer at
a time.
"""

import uuid
from collections import Counter
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field
from datetime import datetime, timezone
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillcast.errors import MissingInputError
from tillcast.session import map_concurrently
from tillcast.sources import files

_PARTITION_COLUMN = "part"

# Tiered compaction threshold: once a partition has this many folders in the same tier (holding
# the same number of appends), they are compacted into one. This keeps both the folder count and
# write amplification low after any number of batches.
FOLDERS_PER_TIER = 5

# Number of versions for which streaming tables retain superseded folders for in-flight readers.
STREAM_RETAINED_VERSIONS = 20

# Parquet v2 uses delta encoding for ids and timestamps.
_HIGH_COMPRESSION_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}


@dataclass(frozen=True)
class Version:
    """A published version of a location, with its data folder and metadata (`notes`)."""

    number: int
    folder: str
    notes: dict[str, Any]


def new_staging_folder(location: str) -> str:
    """Return a unique staging path under `location`. Readers ignore it until it is published."""
    return (
        f"{location}/{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    )


def publish(
    spark: SparkSession, draft: str, after: int | None = None, **notes: Any
) -> Version:
    """Commit the fully written staging folder `draft` as the latest version of its location.

    For optimistic concurrency control, pass the base version number as `after`. The commit then
    fails if another version has been published since.
    """
    location, _, name = draft.rpartition("/")
    number = (
        _find_latest_version_number(spark, location) if after is None else after
    ) + 1
    files.write_json(
        spark, _version_file(location, number), {"name": name, "notes": notes}
    )
    return Version(number, draft, notes)


def find_version(
    spark: SparkSession, location: str, number: int | None = None
) -> Version | None:
    """Return the given published version (the latest by default), or None if it does not exist."""
    number = number or _find_latest_version_number(spark, location)
    if not files.exists(spark, _version_file(location, number)):
        return None
    manifest = files.read_json(spark, _version_file(location, number))
    return Version(number, f"{location}/{manifest['name']}", manifest["notes"])


@dataclass(frozen=True)
class Table:
    """A versioned Parquet table with atomic replace, append and merge.

    Streaming writers pass a `batch_id` to make writes idempotent: a micro-batch that is replayed
    after a restart is skipped. A `partition` is a low-cardinality expression with plain string
    values, such as the day.

    With `keeps_versions`, a folder written by this instance is deleted that many versions after
    it was superseded. Nothing else is ever deleted. `dense` enables higher compression.
    """

    spark: SparkSession
    location: str
    keeps_versions: int | None = None
    dense: bool = False
    # Maps each folder written by this instance to the last version that referenced it.
    _written: dict[str, int] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def exists(self) -> bool:
        """Return whether the table has a published version."""
        return bool(self._notes())

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current version, optionally pruned to the given partitions."""
        metadata = self._notes()
        if not metadata:
            raise MissingInputError(f"No table has been written at {self.location}")
        entries = metadata["folders"].items()
        return self._scan(
            metadata,
            [f for f, part in entries if partitions is None or part in partitions],
        )

    def read_alongside(self, rows: DataFrame, partition: Column) -> DataFrame:
        """Read only the partitions whose values appear in `rows`."""
        return self.read(
            {name for (name,) in rows.select(partition).distinct().collect()}
        )

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with `rows` and read back the result."""
        self._write(rows, kept={})
        return self.read()

    def append(
        self,
        rows: DataFrame,
        batch_id: int | None = None,
        partition: Column | None = None,
    ) -> None:
        """Append `rows` to the table, then compact any full tiers."""
        metadata = self._notes()
        if not _is_batch_committed(metadata, batch_id):
            self._compact(self._write(rows, metadata, partition, batch_id), partition)

    def merge(
        self,
        updates: DataFrame,
        partition: Column,
        deduplicate: Callable[[DataFrame], DataFrame],
        batch_id: int | None = None,
        *,
        gathered: bool = False,
    ) -> None:
        """Upsert `updates`, rewriting only the affected partitions.

        `deduplicate` receives the union of those partitions' existing rows and the updates, and
        returns one row per key. All rows for a key must be in the same partition. Set `gathered` to
        skip the shuffle if its output is already clustered by partition in reasonably sized tasks.
        """
        metadata = self._notes()
        if _is_batch_committed(metadata, batch_id):
            return
        if metadata:
            existing = self.read_alongside(updates, partition)
            updates = existing.unionByName(updates, allowMissingColumns=True)
        self._write(
            deduplicate(updates),
            metadata,
            partition,
            batch_id,
            supersede=True,
            gathered=gathered,
        )

    def _notes(self) -> dict[str, Any]:
        version = find_version(self.spark, self.location)
        return version.notes if version else {}

    def _scan(self, notes: Mapping[str, Any], folders: Collection[str]) -> DataFrame:
        paths = [files.escape_glob(f"{self.location}/{folder}") for folder in folders]
        return self.spark.read.schema(StructType.fromJson(notes["schema"])).parquet(
            *paths
        )

    def _compact(self, notes: dict[str, Any], partition: Column | None) -> None:
        while True:
            groups = {
                f: (notes["tiers"].get(f, 0), part)
                for f, part in notes["folders"].items()
            }
            full_groups = {
                g for g, n in Counter(groups.values()).items() if n >= FOLDERS_PER_TIER
            }
            if not full_groups:
                return
            tier = min(tier for tier, _ in full_groups)
            to_compact = {
                folder
                for folder, g in groups.items()
                if g in full_groups and g[0] == tier
            }
            remaining = {
                f: part for f, part in notes["folders"].items() if f not in to_compact
            }
            base_metadata = notes | {"folders": remaining}
            notes = self._write(
                self._scan(notes, to_compact), base_metadata, partition, tier=tier + 1
            )

    def _write(
        self,
        rows: DataFrame,
        kept: Mapping[str, Any],
        partition: Column | None = None,
        batch_id: int | None = None,
        supersede: bool = False,
        tier: int = 0,
        gathered: bool = False,
    ) -> dict[str, Any]:
        """Publish a version and return its metadata, with each live folder's partition and tier."""
        staging_dir = new_staging_folder(self.location)
        name = staging_dir.rpartition("/")[2]
        options = _HIGH_COMPRESSION_OPTIONS if self.dense else {}
        if partition is None:
            (rows.hint("rebalance") if tier else rows).write.options(**options).parquet(
                staging_dir
            )
            new_folders = {name: None}
        else:
            # Rebalancing coalesces a small partition into one file and splits a large one.
            output_df = rows.withColumn(_PARTITION_COLUMN, partition)
            output_df = (
                output_df
                if gathered
                else output_df.hint("rebalance", _PARTITION_COLUMN)
            )
            output_df.write.options(**options).partitionBy(_PARTITION_COLUMN).parquet(
                staging_dir
            )
            entries = (
                entry
                for entry in files.list_names(self.spark, staging_dir)
                if "=" in entry
            )
            new_folders = {
                f"{name}/{entry}": entry.partition("=")[2] for entry in entries
            }
        folders = kept.get("folders", {})
        if supersede:
            folders = {
                f: part
                for f, part in folders.items()
                if part not in new_folders.values()
            }
        folders = folders | new_folders
        tiers = kept.get("tiers", {}) | dict.fromkeys(new_folders, tier)
        version = publish(
            self.spark,
            staging_dir,
            schema=rows.schema.jsonValue(),
            folders=folders,
            tiers={folder: tiers[folder] for folder in folders if tiers.get(folder)},
            batch_id=kept.get("batch_id", -1) if batch_id is None else batch_id,
        )
        if self.keeps_versions is not None:
            self._written.update(dict.fromkeys(new_folders, version.number))
            self._remove_outdated(version)
        return version.notes

    def _remove_outdated(self, version: Version) -> None:
        for folder, last_referenced in list(self._written.items()):
            if folder in version.notes["folders"]:
                self._written[folder] = version.number
            elif version.number - last_referenced > self.keeps_versions:
                files.remove_folder(self.spark, f"{self.location}/{folder}")
                del self._written[folder]


def stream_table(spark: SparkSession, location: str, *, dense: bool = False) -> Table:
    """Return a table with retention enabled, since a stream writes a version per micro-batch."""
    return Table(spark, location, STREAM_RETAINED_VERSIONS, dense)


def publish_tables(
    spark: SparkSession, folder: str, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Overwrite several tables under `folder` concurrently and read back the results."""

    def replace_table(name: str) -> DataFrame:
        return Table(spark, f"{folder}/{name}").replace(tables[name])

    return dict(zip(tables, map_concurrently(spark, replace_table, tables)))


def write_submission(forecasts: DataFrame, location: str) -> str:
    """Publish `scoring_id` and `predicted` as CSV with the header Id,Sales; return its folder.

    The sort uses range partitioning, so a large submission spans several files named in Id order.
    """
    submission = forecasts.select(
        F.col("scoring_id").alias("Id"), F.col("predicted").alias("Sales")
    )
    staging_dir = new_staging_folder(location)
    submission.orderBy("Id").write.csv(staging_dir, header=True)
    return publish(forecasts.sparkSession, staging_dir).folder


def read_submission(spark: SparkSession, location: str) -> DataFrame:
    """Read the latest submission that `write_submission` published at `location`."""
    version = find_version(spark, location)
    if version is None:
        raise MissingInputError(f"No submission has been written at {location}")
    return spark.read.csv(version.folder, schema="Id bigint, Sales double", header=True)


def _is_batch_committed(notes: Mapping[str, Any], batch_id: int | None) -> bool:
    return batch_id is not None and batch_id <= notes.get("batch_id", -1)


def _find_latest_version_number(spark: SparkSession, location: str) -> int:
    """Return the latest version number, or 0 if nothing has been published.

    Version numbers are contiguous, so exponential search finds it without a directory listing.
    """
    low, high = 0, 1
    while files.exists(spark, _version_file(location, high)):
        low, high = high, 2 * high
    while high - low > 1:
        mid = (low + high) // 2
        if files.exists(spark, _version_file(location, mid)):
            low = mid
        else:
            high = mid
    return low


def _version_file(location: str, number: int) -> str:
    return f"{location}/v{number:08d}.json"
