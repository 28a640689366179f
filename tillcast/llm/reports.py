"""Compact reports that run each operator over a full corpus with production settings.

Texts are reported as SHA-256 digests, which is enough to compare two runs or two engines.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm import simhash, suffix_array, suffix_trees, top_k
from tillcast.llm.bpe import Tokenizer
from tillcast.llm.corpus import DOCUMENTS, EMBEDDINGS, LABELS, in_fold
from tillcast.llm.language import LanguageModel
from tillcast.llm.mixing import Recipe, plan_mix
from tillcast.llm.toxicity import ToxicityModel
from tillcast.sizing import repartition_if_small

PRODUCTION_MIX = Recipe(weights=(5, 2, 1), volume=1.5, max_epochs=2)


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed from each document by deduplicating 20-word sequences."""
    docs = DOCUMENTS.read(spark, data_dir)
    deduplicated = suffix_trees.remove_repeats(docs, window=20, single_spaced=True)
    digest = F.sha2(F.coalesce("kept_text", F.lit("")), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes removed from each document as 50-byte matches with earlier documents."""
    return suffix_array.remove_repeated_bytes(
        DOCUMENTS.read(spark, data_dir), window=50
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash and the smallest id in its cluster (Hamming distance <= 2)."""
    groups = simhash.near_duplicate_groups(
        DOCUMENTS.read(spark, data_dir), 3, max_distance=2
    )
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top 20 inner-product matches for every 20th embedding, quantized to 1/64."""
    vector = top_k.quantize(F.col("embedding"), 64).alias("vector")
    vectors = EMBEDDINGS.read(spark, data_dir).select("vec_id", vector)
    return top_k.top_inner_products(
        vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the corpus from training."""
    docs = DOCUMENTS.read(spark, data_dir).withColumn(
        "held_out", in_fold(F.col("doc_id"), 1, 3)
    )
    model = LanguageModel.fit(docs.filter(~F.col("held_out")))
    return model.predict(repartition_if_small(docs)).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a quarter of the corpus from training."""
    docs = DOCUMENTS.read(spark, data_dir)
    held_out = in_fold(F.col("doc_id"), 2, 4)
    model = ToxicityModel.fit(docs, LABELS.read(spark, data_dir).filter(~held_out))
    scored = model.predict(repartition_if_small(docs), threshold=0.3)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def mix_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words the production mix samples from each document."""
    usage = plan_mix(DOCUMENTS.read(spark, data_dir), PRODUCTION_MIX).usage()
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Report each document's token count and digests of its token ids and decoded text."""
    tokenizer = Tokenizer.load(spark, tokenizer_path)
    docs = repartition_if_small(DOCUMENTS.read(spark, data_dir))
    return docs.select(
        "doc_id", tokenizer.round_trip("text", packed=True).alias("trip")
    ).select(
        "doc_id",
        (F.octet_length("trip.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("trip.ids", 256).alias("ids_sha256"),
        F.sha2("trip.decoded", 256).alias("decoded_sha256"),
    )
