"""Incrementally maintained token totals by source, language and tokenizer version.

A delta is a row of signed counts: positive for an insert, negative for a delete, and one of each
for an update. Totals are additive, so a batch reads only its own rows and the small totals table,
the corpus is never recounted, and batches may arrive in any order.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.sources import files
from tillcast.sources.outputs import Version, new_staging_folder, find_version, publish
from tillcast.workspace import create_small_dataframe

KEYS = ("source", "lang", "tokenizer")

_TOTALS_SCHEMA = (
    "source string, lang string, tokenizer string, n_docs long, n_tokens long"
)


def count_tokens(
    docs_df: DataFrame, tokenizers: Mapping[str, Callable[[str], Column]]
) -> DataFrame:
    """Return `doc_id`, `source`, `lang` and `n_tokens` per input row and `tokenizer` version.

    `tokenizers` maps each version to its counting function. A null text has 0 tokens.
    """
    count_structs = (
        F.struct(
            F.lit(version).alias("tokenizer"),
            F.coalesce(count_fn("text"), F.lit(0)).cast("long").alias("n_tokens"),
        )
        for version, count_fn in tokenizers.items()
    )
    counts_df = docs_df.select(
        "doc_id", "source", "lang", F.array(*count_structs).alias("counts")
    )
    return counts_df.select("doc_id", "source", "lang", F.inline("counts"))


def insert_deltas(counts_df: DataFrame) -> DataFrame:
    """Return deltas that add `count_tokens` rows to the totals."""
    return _signed_deltas(counts_df, 1)


def delete_deltas(counts_df: DataFrame) -> DataFrame:
    """Return deltas that retract rows, given as they were originally inserted."""
    return _signed_deltas(counts_df, -1)


def update_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return deltas that replace the `before` counts with `after`, whose keys may differ."""
    return delete_deltas(before).union(insert_deltas(after))


@dataclass(frozen=True)
class TokenLedger:
    """Token totals stored at `location`, along with the ids of the applied batches.

    Both are published atomically, so an interrupted commit has no effect and can be retried.
    If two commits run concurrently, one fails and can also be retried.
    """

    spark: SparkSession
    location: str

    def commit(self, deltas_df: DataFrame, batch_id: int) -> bool:
        """Apply a batch unless `batch_id` was already applied. Safe to use with `foreachBatch`.

        Null is a valid key, null counts are treated as 0, and rows are not deduplicated. Groups
        whose totals reach zero are dropped. A delete that arrives before its insert can leave a
        group temporarily negative.
        """
        version = find_version(self.spark, self.location)
        applied_ranges = version.notes["batches"] if version else []
        if any(first <= batch_id <= last for first, last in applied_ranges):
            return False
        totals_df = self._totals_of(version).unionByName(
            deltas_df.select(*KEYS, "n_docs", "n_tokens")
        )
        totals_df = totals_df.groupBy(*KEYS).agg(*_sum_aggregates())
        staging_path = new_staging_folder(self.location)
        totals_df.filter(
            (F.col("n_docs") != 0) | (F.col("n_tokens") != 0)
        ).write.parquet(staging_path)
        base_version = version.number if version else 0
        publish(
            self.spark,
            staging_path,
            after=base_version,
            batches=_add_batch_id(applied_ranges, batch_id),
        )
        return True

    def totals(self) -> DataFrame:
        """Return `n_docs` and `n_tokens` by source, language and tokenizer.

        The result is empty before the first commit.
        """
        return self._totals_of(find_version(self.spark, self.location))

    def rollup(self, *keys: str) -> DataFrame:
        """Aggregate the totals per tokenizer, optionally also by `source` or `lang`."""
        return self.totals().groupBy(*keys, "tokenizer").agg(*_sum_aggregates())

    def _totals_of(self, version: Version | None) -> DataFrame:
        if version is None:
            return create_small_dataframe(self.spark, [], _TOTALS_SCHEMA)
        return self.spark.read.schema(_TOTALS_SCHEMA).parquet(
            files.escape_glob(version.folder)
        )


def _signed_deltas(counts_df: DataFrame, sign: int) -> DataFrame:
    token_delta = sign * F.coalesce("n_tokens", F.lit(0)).cast("long")
    return counts_df.select(
        *KEYS, F.lit(sign).cast("long").alias("n_docs"), token_delta.alias("n_tokens")
    )


def _sum_aggregates() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("n_docs", "n_tokens")]


def _add_batch_id(applied_ranges: list[list[int]], batch_id: int) -> list[list[int]]:
    """Return the inclusive id ranges with `batch_id` added and adjacent ranges merged."""
    ranges: list[list[int]] = []
    for first, last in sorted([*applied_ranges, [batch_id, batch_id]]):
        if ranges and ranges[-1][1] + 1 == first:
            ranges[-1][1] = last
        else:
            ranges.append([first, last])
    return ranges
