"""Row selection: date filters, newest or oldest n rows, random splits and random samples.

`orderBy(...).limit(n)` sends n rows from every task to a single task, which does not scale to
large n. To select an exact number of rows, we instead count rows per bucket (a day or a hash
range) to locate the bucket containing the n-th row, then rank only that bucket to find the
boundary key. The selection is then a plain filter that needs no shuffle.
"""

import math
from collections.abc import Iterable, Sequence
from datetime import date, timedelta
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.dates import date_literal
from tillcast.operators.ranking import with_running_total

SEED = 42
TEST_FRACTION = 0.2
RECENT_DAYS = 30

_BUCKET_BITS = 10
_SPARE_ROWS = 20_000


class DateRange(NamedTuple):
    """The earliest and latest `sale_date`; both are None for an empty DataFrame."""

    first: date | None
    last: date | None

    def before_last(self, days: int) -> date | None:
        """Return the date `days` days before the latest date."""
        return self.last and self.last - timedelta(days)


class _BoundaryBucket(NamedTuple):
    """The last bucket of a selection, with its selected (`taken`) and total (`held`) row counts."""

    bucket: date | int
    taken: int
    held: int


def get_date_range(rows: DataFrame) -> DateRange:
    """Return the date range of `rows`. Using its bounds as literals enables predicate pushdown."""
    return DateRange(*rows.agg(F.min("sale_date"), F.max("sale_date")).first())


def filter_date_range(
    rows: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Filter to dates from `start` (inclusive) to `end` (exclusive); None means unbounded."""
    if start:
        rows = rows.filter(F.col("sale_date") >= date_literal(start))
    if end:
        rows = rows.filter(F.col("sale_date") < date_literal(end))
    return rows


def split_by_date(rows: DataFrame, cutoff: date | None) -> tuple[DataFrame, DataFrame]:
    """Split into rows dated on or before `cutoff` and rows dated after it."""
    is_after_cutoff = F.col("sale_date") > date_literal(cutoff)
    return rows.filter(~is_after_cutoff), rows.filter(is_after_cutoff)


def count_rows_per_day(rows: DataFrame, end: date) -> dict[date, int]:
    """Count the rows for each day before `end`."""
    bucketed = filter_date_range(rows, end=end).select(
        F.col("sale_date").alias("bucket")
    )
    return dict(_count_rows_per_bucket(bucketed))


def take_rows_before(
    rows: DataFrame, cutoff: date, size: int, *, oldest: bool = False
) -> DataFrame:
    """Return the `size` newest (or oldest) rows before `cutoff`, by `sale_date` and `row_id`."""
    return rows.filter(
        build_cutoff_filters(rows, [cutoff], size, oldest=oldest)[cutoff]
    )


def build_cutoff_filters(
    rows: DataFrame,
    cutoffs: Sequence[date],
    size: int,
    *,
    oldest: bool = False,
    day_sizes: dict[date, int] | None = None,
) -> dict[date, Column]:
    """Build the `take_rows_before` filter for each cutoff.

    Takes two scans in total, or one if the result of `count_rows_per_day` is passed as `day_sizes`.
    """
    if not cutoffs:
        return {}
    day, row_id = F.col("sale_date"), F.col("row_id")
    bucketed = filter_date_range(rows, end=max(cutoffs)).select(
        day.alias("bucket"), row_id.alias("key")
    )
    if day_sizes is None:
        day_sizes = count_rows_per_day(rows, max(cutoffs))
    day_counts = sorted(day_sizes.items(), reverse=not oldest)
    boundaries = {
        cutoff: _find_boundary_bucket((d for d in day_counts if d[0] < cutoff), size)
        for cutoff in cutoffs
    }
    boundary_ids = _find_boundary_keys(
        bucketed, filter(None, boundaries.values()), descending=not oldest
    )

    def build_filter(cutoff: date, boundary: _BoundaryBucket | None) -> Column:
        if boundary is None:
            return F.lit(False)
        boundary_day = date_literal(boundary.bucket)
        boundary_id = boundary_ids[boundary]
        if oldest:
            return (day <= boundary_day) & (
                (day < boundary_day) | (row_id <= boundary_id)
            )
        in_range = (day >= boundary_day) & (day < date_literal(cutoff))
        return in_range & ((day > boundary_day) | (row_id >= boundary_id))

    return {
        cutoff: build_filter(cutoff, boundary)
        for cutoff, boundary in boundaries.items()
    }


def with_random_split(
    rows: DataFrame,
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
    key: str = "row_id",
) -> DataFrame:
    """Add `is_test`, true for exactly ceil(test_fraction * n) randomly selected rows.

    The test rows are those with the smallest seeded hashes of the unique integer `key`, so the
    split is independent of partitioning and row order.
    """
    if not 0 <= test_fraction <= 1:
        raise ValueError(
            f"The test share must lie between 0 and 1, not {test_fraction}"
        )
    sort_key = _random_sort_key(key, seed)
    bucket = F.shiftright(sort_key, 64 - _BUCKET_BITS)
    bucketed = rows.select(bucket.alias("bucket"), sort_key.alias("key"))
    bucket_counts = sorted(_count_rows_per_bucket(bucketed))
    test_count = math.ceil(
        Fraction(str(test_fraction)) * sum(count for _, count in bucket_counts)
    )
    boundary = _find_boundary_bucket(bucket_counts, test_count)
    is_test = (
        sort_key <= _find_boundary_keys(bucketed, [boundary])[boundary]
        if boundary
        else F.lit(False)
    )
    return rows.withColumn("is_test", is_test)


def split_inputs_and_targets(
    split: DataFrame, target: str, key: str = "row_id"
) -> dict[str, DataFrame]:
    """Split `with_random_split` output into train/test inputs and targets, joinable on `key`."""
    datasets = {}
    for subset, condition in (("train", ~F.col("is_test")), ("test", F.col("is_test"))):
        datasets[f"{subset}_inputs"] = split.filter(condition).drop(target, "is_test")
        datasets[f"{subset}_target"] = split.filter(condition).select(key, target)
    return datasets


def random_sample(
    rows: DataFrame, size: int, seed: int = SEED, key: str = "row_id"
) -> DataFrame:
    """Draw a small sample without replacement, independent of partitioning and row order."""
    return take_first_rows(
        rows.withColumn("ticket", _random_sort_key(key, seed)), "ticket", size
    ).drop("ticket")


def take_first_rows(rows: DataFrame, order: str, size: int) -> DataFrame:
    """Return the first `size` rows by the unique integer column `order`.

    Intended for a few thousand rows. Bucket counts narrow the key range containing the last row,
    so the final sort gets few rows beyond `size`, regardless of how many tasks scan the table.
    """
    key, remaining = F.col(order), size
    low, high, row_count = rows.agg(F.min(key), F.max(key), F.count(key)).first()
    while 0 < remaining < row_count - _SPARE_ROWS and low < high:
        shift = max((high - low).bit_length() - _BUCKET_BITS, 0)
        bucketed = rows.filter(key.between(low, high)).select(
            F.shiftright(key, shift).alias("bucket")
        )
        bucket, remaining, row_count = _find_boundary_bucket(
            sorted(_count_rows_per_bucket(bucketed)), remaining
        )
        low = bucket << shift
        high = (bucket + 1 << shift) - 1
    return rows.filter(key <= F.lit(high)).orderBy(order).limit(size)


def _random_sort_key(key: str, seed: int) -> Column:
    """Hash `key` into a random sort key. xxHash64 is one-to-one on a 64-bit value, so no ties occur."""
    return F.xxhash64(F.lit(seed), F.col(key).cast("bigint"))


def _count_rows_per_bucket(bucketed: DataFrame) -> list[tuple[date | int, int]]:
    """Collect row counts per bucket: one entry per day or hash range, regardless of input size."""
    return [tuple(row) for row in bucketed.groupBy("bucket").count().collect()]


def _find_boundary_bucket(
    bucket_counts: Iterable[tuple[date | int, int]], wanted: int
) -> _BoundaryBucket | None:
    boundary = None
    for bucket, row_count in bucket_counts:
        if wanted <= 0:
            break
        boundary = _BoundaryBucket(bucket, min(wanted, row_count), row_count)
        wanted -= row_count
    return boundary


def _find_boundary_keys(
    bucketed: DataFrame, boundaries: Iterable[_BoundaryBucket], descending: bool = False
) -> dict[_BoundaryBucket, int]:
    """Return the key of the last selected row in each boundary bucket."""
    ranks = {
        boundary: boundary.held - boundary.taken + 1 if descending else boundary.taken
        for boundary in boundaries
    }
    if not ranks:
        return {}
    bucket_counts = {boundary.bucket: boundary.held for boundary in ranks}
    candidates = bucketed.filter(F.col("bucket").isin(*bucket_counts))
    ranked = with_running_total(
        candidates, ["bucket"], "key", F.lit(1), sum(bucket_counts.values())
    )
    matches = ranked.filter(F.col("running_total").isin(*ranks.values())).collect()
    keys = {(row.bucket, row.running_total): row.key for row in matches}
    return {boundary: keys[boundary.bucket, rank] for boundary, rank in ranks.items()}
