"""Mix sources to target weights in fixed-size token blocks, where a token is a word.

Each source's documents are concatenated and split into blocks. The output is a sequence of shards
with a fixed number of slots. A multinomial draw allocates each shard's slots to the sources, a
pseudorandom permutation maps a source's nth slot to a block, and blocks are joined on their index.
The plan is deterministic for a given seed, and text is not shuffled until the final step.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.errors import InvalidInputError
from tillcast.llm import tasks
from tillcast.llm.corpus import deduplicate_by_doc_id, words
from tillcast.llm.tasks import Batches
from tillcast.llm.texts import Words, mix64, explode_counts
from tillcast.operators.ranking import with_running_total
from tillcast.sizing import repartition_if_small
from tillcast.workspace import Scratch, create_small_dataframe

# One row per source is collected to the driver to allocate the budget, then broadcast.
MAX_SOURCES = 100_000
# Split each source into runs of about this many documents, so no task sorts an entire source.
DOCUMENTS_PER_RUN = 1000


@dataclass(frozen=True)
class Recipe:
    """Configuration for a data mix.

    `weights` is either a mapping from source name to weight (unlisted sources get 0) or a sequence
    cycled over the sources sorted by name, nulls last. The mix has `volume` times the corpus word
    count, but uses each word at most `max_epochs` times.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_epochs: int = 2
    block_size: int = 1024
    blocks_per_shard: int = 4096
    seed: int = 42

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or not all(
            0 <= value < math.inf for value in (*weights, self.volume)
        ):
            raise ValueError(
                "A mix needs weights and a volume that are finite and not negative"
            )
        if min(self.max_epochs, self.block_size, self.blocks_per_shard) < 1:
            raise ValueError(
                "A mix needs at least one epoch, word in a block and block in a shard"
            )

    def targets(self, sizes: Mapping[str | None, int]) -> dict[str | None, Fraction]:
        """Return each source's target word count, redistributing any shortfall to the others."""
        names = sorted(sizes, key=lambda name: (name is None, name))
        if isinstance(self.weights, Mapping):
            weights = {name: Fraction(self.weights.get(name, 0)) for name in names}
        else:
            weights = dict(zip(names, map(Fraction, cycle(self.weights))))
        targets = dict.fromkeys(names, Fraction(0))
        active_names = [name for name in names if weights[name] > 0]
        budget = Fraction(self.volume) * sum(sizes.values())
        weight_sum = sum(weights[name] for name in active_names)
        for name in sorted(active_names, key=lambda name: sizes[name] / weights[name]):
            targets[name] = min(
                budget * weights[name] / weight_sum, self.max_epochs * sizes[name]
            )
            budget = budget - targets[name]
            weight_sum = weight_sum - weights[name]
        return targets


@dataclass(frozen=True)
class Mix:
    """A mix plan that maps documents to output blocks.

    `documents` has each `doc_id` with its `source`, `size`, `source_size` and the source's
    `target`. Each row of `pieces` maps `length` words of a `doc_id`, beginning at word `start`, to
    offset `place` in the block at (`shard`, `slot`), for one `epoch` of its `source`.
    """

    documents: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return `documents` with `taken`, the number of words sampled, including repeats."""
        word_counts = self.pieces.groupBy("doc_id").agg(F.sum("length").alias("taken"))
        return self.documents.join(word_counts, "doc_id", "left").fillna({"taken": 0})

    def blocks(self, docs: DataFrame) -> DataFrame:
        """Build the training blocks, with columns `shard`, `slot`, `source` and `tokens`."""
        piece = F.struct("shard", "slot", "source", "place", "start", "length")
        pieces_by_doc = self.pieces.groupBy("doc_id").agg(
            F.collect_list(piece).alias("pieces")
        )
        pieces_with_tokens = F.transform(
            "pieces",
            lambda p: p.withField("tokens", F.slice("words", p.start + 1, p.length)),
        )
        texts = deduplicate_by_doc_id(docs.select("doc_id", "text"), F.xxhash64("text"))
        # Use a generator (explode) so each text is tokenized once rather than once per piece.
        tokenized = texts.join(pieces_by_doc, "doc_id").select(
            "pieces", F.explode(F.array(words("row.text"))).alias("words")
        )
        sorted_pieces = F.sort_array(F.collect_list(F.struct("place", "tokens")))
        return (
            tokenized.select(F.inline(pieces_with_tokens))
            .groupBy("shard", "slot", "source")
            .agg(F.flatten(sorted_pieces["tokens"]).alias("tokens"))
        )

    def as_documents(self, docs: DataFrame) -> DataFrame:
        """Return each row of `docs` once per epoch that samples words from it.

        For a partially sampled document, `text` is the sampled words joined by spaces.
        """
        sampled = self.pieces.groupBy("doc_id", "epoch").agg(
            F.sort_array(F.collect_list(F.struct("start", "length"))).alias("pieces"),
            (F.sum("length") == F.max("size")).alias("whole"),
        )
        joined = deduplicate_by_doc_id(docs, F.xxhash64("text"), "source").join(
            sampled, "doc_id"
        )
        tokens = F.explode(F.array(F.when(~F.col("whole"), words("row.text"))))
        token_slices = F.transform(
            "pieces", lambda p: F.slice("words", p.start + 1, p.length)
        )
        partial_text = F.array_join(F.flatten(token_slices), " ")
        text = F.when(F.col("whole"), F.col("row.text")).otherwise(partial_text)
        updated_row = F.col("row").withField("text", text).alias("row")
        return joined.withColumn("words", tokens).select(updated_row).select("row.*")


def plan_mix(docs: DataFrame, recipe: Recipe) -> Mix:
    """Plan a mix of documents with `doc_id`, `source` and `text` columns.

    Each source meets its target to the nearest word, so the last block of an epoch may be partial;
    all others are full. A null source is treated as its own source, null or empty text has size 0,
    and rows with a null ID are dropped. Duplicate IDs are resolved deterministically by text and
    source, so the plan always matches the texts later joined to it.
    """
    spark = docs.sparkSession
    with Scratch(spark) as scratch:
        texts = repartition_if_small(
            docs.select("doc_id", "source", "text").dropna(subset=["doc_id"])
        )
        metadata_cols = tasks.size_in(Words, "text").alias("size"), F.xxhash64(
            "text"
        ).alias("text_key")
        deduped = deduplicate_by_doc_id(
            texts.select("doc_id", "source", *metadata_cols), "text_key", "source"
        )
        doc_sizes = scratch.store(deduped.select("doc_id", "row.source", "row.size"))
        totals = (
            doc_sizes.groupBy("source")
            .agg(F.sum("size"), F.count("*"))
            .take(MAX_SOURCES + 1)
        )
        if len(totals) > MAX_SOURCES:
            raise InvalidInputError(f"A mix takes no more than {MAX_SOURCES} sources")
        sizes = {name: size for name, size, _ in totals}
        run_counts = {name: count // DOCUMENTS_PER_RUN + 1 for name, _, count in totals}
        targets = recipe.targets(sizes)
        records = (
            {
                "name": name,
                "source_no": source_no,
                "source_size": sizes[name],
                "target": float(target),
                "runs": run_counts[name],
            }
            for source_no, (name, target) in enumerate(targets.items())
        )
        schema = (
            "name string, source_no long, source_size long, target double, runs long"
        )
        sources = F.broadcast(create_small_dataframe(spark, records, schema))
        enriched = doc_sizes.join(sources, F.col("source").eqNullSafe(F.col("name")))
        with_offsets = _with_offsets(enriched, sum(run_counts.values()), recipe.seed)
        doc_offsets = scratch.keep(scratch.store(with_offsets))

    quotas = [(sizes[name], round(target)) for name, target in targets.items()]
    slots = _assign_slots(spark, *np.array(quotas, np.int64).reshape(-1, 2).T, recipe)
    documents = doc_offsets.select("doc_id", "source", "size", "source_size", "target")
    return Mix(
        documents, _map_documents_to_slots(doc_offsets, slots, recipe.block_size)
    )


def shard_counts(
    quotas: np.ndarray, shard: int, shard_size: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each source's slot count in all preceding shards and in the given shard.

    Bisects the shard range with one seeded draw per level, so any task can compute any shard's
    counts in a few draws, and the counts across all shards sum exactly to `quotas`.
    """
    offsets = np.zeros_like(quotas)
    start = 0
    end = -(-int(quotas.sum()) // shard_size)
    while end - start > 1:
        middle = (start + end) // 2
        rng = np.random.default_rng([seed, start, end])
        left = np.zeros_like(quotas)
        # Resample any slots that exceed a source's quota.
        while unassigned := (middle - start) * shard_size - left.sum():
            capacity = quotas - left
            left += np.minimum(
                rng.multinomial(unassigned, capacity / capacity.sum()), capacity
            )
        if shard < middle:
            quotas, end = left, middle
        else:
            quotas = quotas - left
            offsets = offsets + left
            start = middle
    return offsets, quotas


def permute_indexes(
    indexes: np.ndarray, counts: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Map each index through a keyed pseudorandom permutation of `range(count)`.

    Uses a Feistel network on a power-of-four domain, cycle-walking until the result is in range.
    """
    half_bits = ((np.frexp(counts)[1] + 1) // 2).astype(np.uint64)
    result = indexes.astype(np.uint64)
    pending = np.arange(len(indexes))
    while len(pending):
        bits = half_bits[pending]
        mask = (np.uint64(1) << bits) - 1
        left = result[pending] >> bits
        right = result[pending] & mask
        for round_no in range(4):
            left, right = right, left ^ (
                mix64(mix64(keys[pending] + round_no) ^ right) & mask
            )
        result[pending] = left << bits | right
        pending = pending[result[pending] >= counts[pending]]
    return result.astype(np.int64)


def _with_offsets(docs: DataFrame, run_count: int, seed: int) -> DataFrame:
    """Add each document's word `offset` within its source, ordering documents pseudorandomly."""
    doc_hash = F.xxhash64("doc_id", F.lit(seed))
    docs = docs.withColumn("run", F.pmod(doc_hash, "runs"))
    run_keys = ["source_no", "run"]
    run_sizes = docs.groupBy(run_keys).agg(F.sum("size").alias("run_size"))
    run_ends = with_running_total(
        run_sizes, ["source_no"], "run", F.col("run_size"), run_count
    )
    run_window = Window.partitionBy(run_keys).orderBy(doc_hash, "doc_id")
    offset = F.col("running_total") - F.sum("size").over(run_window)
    return docs.join(run_ends, run_keys).select(
        "doc_id",
        "source",
        "source_no",
        "size",
        "source_size",
        "target",
        offset.alias("offset"),
    )


def _assign_slots(
    spark: SparkSession, sizes: np.ndarray, takes: np.ndarray, recipe: Recipe
) -> DataFrame:
    """Assign a source, epoch, block and word count (`holds`) to each slot of each shard."""
    block_size, seed = recipe.block_size, recipe.seed
    blocks_per_epoch = -(-sizes // block_size)
    full_epochs, remainder = np.divmod(takes, np.maximum(sizes, 1))
    quotas = full_epochs * blocks_per_epoch - (-remainder // block_size)

    def generate_slots(batches: Batches) -> Batches:
        for shard in (
            shard_id for batch in batches for shard_id in batch["id"].to_pylist()
        ):
            offsets, counts = shard_counts(quotas, shard, recipe.blocks_per_shard, seed)
            source, local_index = explode_counts(counts)
            epoch, index = np.divmod(
                offsets[source] + local_index, blocks_per_epoch[source]
            )
            # Permute only full blocks, so a slot's word offset can be derived from its index.
            full_blocks = sizes[source] // block_size
            block, is_full = index.copy(), index < full_blocks
            keys = mix64(mix64(source + seed * 2**32).view(np.int64) + epoch)
            block[is_full] = permute_indexes(
                index[is_full], full_blocks[is_full], keys[is_full]
            )
            epoch_size = np.minimum(
                takes[source] - epoch * sizes[source], sizes[source]
            )
            yield pa.record_batch(
                {
                    "shard": np.full(len(source), shard),
                    "slot": np.random.default_rng([seed, shard]).permutation(
                        len(source)
                    ),
                    "source_no": source,
                    "epoch": epoch,
                    "block": block,
                    "holds": np.minimum(epoch_size - index * block_size, block_size),
                }
            )

    shards = spark.range(math.ceil(quotas.sum() / recipe.blocks_per_shard))
    schema = "shard long, slot long, source_no long, epoch long, block long, holds long"
    return tasks.map_batches(shards, generate_slots, schema)


def _map_documents_to_slots(
    doc_offsets: DataFrame, slots: DataFrame, block_size: int
) -> DataFrame:
    first, last = (
        F.expr(f"({expr}) div {block_size}") for expr in ("offset", "offset + size - 1")
    )
    doc_blocks = doc_offsets.filter(F.col("size") > 0).withColumn(
        "block", F.explode(F.sequence(first, last))
    )
    block_start = F.col("block") * block_size
    start = F.greatest("offset", block_start)
    end = F.least(F.col("offset") + F.col("size"), block_start + F.col("holds"))
    return (
        doc_blocks.join(slots, ["source_no", "block"])
        .filter(end > start)
        .select(
            *("shard", "slot", "source", "epoch", "doc_id", "size"),
            (start - block_start).alias("place"),
            (start - F.col("offset")).alias("start"),
            (end - start).alias("length"),
        )
    )
