"""Exact top-k search by inner product with the threshold algorithm (Fagin, Lotem and Naor, 2001).

Vectors are hash-partitioned into task-sized shards, each with one sorted list per dimension. A
query scans every list from its highest-scoring end and scores the vectors it encounters. The values
at the current depth give an upper bound on the score of any unseen vector, so the scan stops once
that bound falls below the query's kth score. The per-shard results are then merged.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.tasks import configure_workers
from tillcast.llm.texts import explode_counts
from tillcast.operators.ranking import top_n_per_group

_LONG = np.iinfo(np.int64)
# Score vectors in batches to limit the size of the score matrix.
_SCORING_BATCH_SIZE = 2048


@dataclass(frozen=True)
class Hits:
    """Matches as row indices, sorted by query, descending score, then vector."""

    queries: np.ndarray
    vectors: np.ndarray
    scores: np.ndarray

    def best(self, other: "Hits", k: int) -> "Hits":
        """Merge with `other` and return the top `k` hits per query."""
        queries = np.append(self.queries, other.queries)
        vectors = np.append(self.vectors, other.vectors)
        scores = np.append(self.scores, other.scores)
        order = np.lexsort([vectors, ~scores, queries])
        order = order[explode_counts(np.bincount(queries))[1] < k]
        return Hits(queries[order], vectors[order], scores[order])


def quantize(vector: Column, scale: float) -> Column:
    """Quantize each component x to floor(scale * x), clamped to the range of a long.

    A vector with a null or non-finite component becomes null.
    """
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    )
    return F.when(
        is_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def top_inner_products(
    queries_df: DataFrame,
    vectors_df: DataFrame,
    k: int,
    *,
    exclude_own: bool = True,
    shard_size: int = 16_384,
    queries_per_task: int = 1024,
) -> DataFrame:
    """Return up to `k` top-scoring vectors per query as `query_id`, `rank`, `vec_id`, `score`.

    Both inputs need a `vec_id` and an integer array `vector`. Ties go to the smaller id, and
    `exclude_own` excludes a query's own id from its matches. Rows with a null id, vector or
    component are dropped, and duplicate rows count once. Shorter vectors are zero-padded. Scores
    are clamped to the range of a long.
    """
    if k < 1:
        raise ValueError("Ask for at least one match")
    configure_workers(vectors_df.sparkSession)
    queries_df = _filter_valid_vectors(queries_df)
    vectors_df = _filter_valid_vectors(vectors_df)
    num_shards = vectors_df.count() // shard_size + 1
    num_blocks = queries_df.count() // queries_per_task + 1

    def search_shard(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        queries = _to_padded_matrix(queries)
        vectors = _to_padded_matrix(vectors)
        width = min(queries.shape[1], vectors.shape[1])
        exclusion_ids = (queries[:, 0], vectors[:, 0]) if exclude_own else None
        hits, _ = threshold_search(
            queries[:, 1:width], vectors[:, 1:width], k, exclusion_ids
        )
        ids = {"query_id": queries[hits.queries, 0], "vec_id": vectors[hits.vectors, 0]}
        return pa.table({**ids, "score": hits.scores})

    query_groups = _partition_and_replicate(
        queries_df, "block", num_blocks, "shard", num_shards
    ).groupBy("block", "shard")
    vector_groups = _partition_and_replicate(
        vectors_df, "shard", num_shards, "block", num_blocks
    ).groupBy("block", "shard")
    hits_df = query_groups.cogroup(vector_groups).applyInArrow(
        search_shard, "query_id long, vec_id long, score long"
    )
    top_k_df = top_n_per_group(
        hits_df, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return top_k_df.select("query_id", "rank", "vec_id", "score")


def threshold_search(
    queries: np.ndarray,
    vectors: np.ndarray,
    k: int,
    barred: tuple[np.ndarray, np.ndarray] | None = None,
) -> tuple[Hits, int]:
    """Return the top `k` rows of `vectors` for each query, and the number of scores computed.

    `barred` holds the query ids and vector ids; pairs with equal ids are excluded. All queries scan
    the sorted lists together, doubling the depth each round, so scoring is a matrix product.
    """
    exact_dtype = _choose_exact_dtype(queries, vectors)
    sorted_lists = np.argsort(-vectors.astype(exact_dtype), axis=0, kind="stable")
    queries = queries.astype(exact_dtype)
    vectors = vectors.astype(exact_dtype)
    positive_part = np.maximum(queries, 0)
    negative_part = np.minimum(queries, 0)
    dimensions = np.arange(vectors.shape[1])

    hits = Hits(*np.empty((3, 0), np.int64))
    kth_score = np.full(len(queries), _LONG.min)
    active = np.arange(len(queries))
    unseen = np.ones(len(vectors), bool)
    depth = num_scored = 0
    while len(active) and unseen.any():
        # Sorted access: scan from the top for positive components, from the bottom for negative.
        prev_depth = depth
        depth = min(2 * depth + 1, len(vectors))
        visited = np.zeros(len(vectors), bool)
        visited[sorted_lists[prev_depth:depth, (queries[active] > 0).any(axis=0)]] = (
            True
        )
        visited[
            sorted_lists[::-1][prev_depth:depth, (queries[active] < 0).any(axis=0)]
        ] = True
        # An all-zero query scans no list, so visit its tied matches in row order.
        visited[prev_depth:depth] = True
        new_rows = np.flatnonzero(visited & unseen)
        unseen[new_rows] = False

        for start in range(0, len(new_rows), _SCORING_BATCH_SIZE):
            rows = new_rows[start : start + _SCORING_BATCH_SIZE]
            scores = _as_long(queries[active] @ vectors[rows].T)
            is_candidate = scores >= kth_score[active, None]
            if barred:
                is_candidate &= barred[0][active, None] != barred[1][rows]
            query_idx, vector_idx = np.nonzero(is_candidate)
            hits = hits.best(
                Hits(
                    active[query_idx], rows[vector_idx], scores[query_idx, vector_idx]
                ),
                k,
            )
            is_kth = explode_counts(np.bincount(hits.queries))[1] == k - 1
            kth_score[hits.queries[is_kth]] = hits.scores[is_kth]
            num_scored += scores.size

        highest = vectors[sorted_lists[depth - 1], dimensions]
        lowest = vectors[sorted_lists[-depth], dimensions]
        upper_bound = _as_long(
            positive_part[active] @ highest + negative_part[active] @ lowest
        )
        # An unseen vector that ties the kth score could still win with a smaller id.
        active = active[upper_bound >= kth_score[active]]
    return hits, num_scored


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
    return df.filter(F.col("vec_id").isNotNull() & F.forall("vector", F.isnotnull))


def _partition_and_replicate(
    df: DataFrame,
    partition_col: str,
    num_partitions: int,
    replica_col: str,
    num_replicas: int,
) -> DataFrame:
    """Assign each row a hash partition and replicate it for every partition of the other side."""
    return df.select(
        F.pmod(F.hash("vec_id"), F.lit(num_partitions)).alias(partition_col),
        F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1))).alias(replica_col),
        F.array_prepend("vector", F.col("vec_id")).alias("row"),
    )


def _to_padded_matrix(table: pa.Table) -> np.ndarray:
    """Return distinct rows sorted by id, each holding the id and the zero-padded components."""
    column = table["row"].combine_chunks()
    lengths = column.value_lengths().to_numpy()
    matrix = np.zeros((len(table), lengths.max(initial=1)), np.int64)
    matrix[explode_counts(lengths)] = column.flatten().to_numpy()
    return np.unique(matrix, axis=0)


def _choose_exact_dtype(queries: np.ndarray, vectors: np.ndarray) -> type:
    """Return float64 if it is exact for every score, else object (slow, unbounded Python ints)."""
    max_abs = [
        np.abs(matrix.astype(np.float64)).max(initial=1)
        for matrix in (queries, vectors)
    ]
    return np.float64 if max_abs[0] * max_abs[1] * vectors.shape[1] < 2**53 else object


def _as_long(scores: np.ndarray) -> np.ndarray:
    if scores.dtype == object:
        scores = scores.clip(_LONG.min, _LONG.max)
    return scores.astype(np.int64)
