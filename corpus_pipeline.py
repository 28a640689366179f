"""Convert raw documents to token ids: filter by language, deduplicate, mix and encode.

Each stage consumes the output of the previous stage, and all but the last return the
`documents` schema. Run it with `spark-submit corpus_pipeline.py DATA_DIR OUTPUT`.
"""

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm import simhash, suffix_trees
from tillcast.llm.bpe import Tokenizer
from tillcast.llm.corpus import DOCUMENTS
from tillcast.llm.language import LanguageModel
from tillcast.llm.mixing import plan_mix
from tillcast.llm.reports import PRODUCTION_MIX
from tillcast.session import session_builder
from tillcast.workspace import Scratch


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop texts with no letters or a low-confidence language, and fill in a missing `lang`.

    The model is fitted on the documents' own labels, so the result is empty if none has a `lang`.
    """
    identified = LanguageModel.fit(docs).keep_identified(docs, min_score=0.8)
    return _select_document_columns(
        identified.withColumn("lang", F.coalesce("lang", "lang_pred"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Cluster documents by SimHash (Hamming distance <= 2) and keep the smallest id per cluster."""
    return simhash.drop_near_duplicates(
        _select_document_columns(docs), shingle_words=3, max_distance=2
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove previously seen 20-word sequences, and drop documents that become empty."""
    deduped = suffix_trees.remove_repeats(docs, window=20)
    remaining = deduped.filter(
        (F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_words"))
    )
    return _select_document_columns(
        remaining.withColumns(
            {"text": F.col("kept_text"), "n_chars": _char_count("kept_text")}
        )
    )


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample sources to their target weights. A document sampled twice yields two rows."""
    mixed = plan_mix(docs, PRODUCTION_MIX).as_documents(_select_document_columns(docs))
    return mixed.withColumn("n_chars", _char_count("text"))


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode text as `token_ids` and flag whether it round-trips, treating null text as empty."""
    return docs.withColumn("trip", Tokenizer.load(spark).round_trip("text")).select(
        *("doc_id", "lang", "source"),
        F.col("trip.ids").alias("token_ids"),
        F.size("trip.ids").cast("long").alias("n_tokens"),
        (F.col("trip.decoded") == F.coalesce("text", F.lit(""))).alias(
            "decodes_to_text"
        ),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in `data_dir`, materializing each result as Parquet."""
    source = docs = DOCUMENTS.read(spark, data_dir)
    with Scratch(spark) as scratch:
        for _, stage in STAGES:
            previous, docs = docs, scratch.store(stage(spark, docs, data_dir))
            if previous is not source:
                scratch.release(previous)
        return scratch.keep(docs)


def _select_document_columns(df: DataFrame) -> DataFrame:
    return df.select("doc_id", "text", "lang", "source", "n_chars")


def _char_count(col_name: str) -> Column:
    return F.char_length(col_name).cast("long")


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the encoded documents")
    arguments = parser.parse_args()
    session = session_builder("corpus pipeline").getOrCreate()
    run(session, arguments.data_dir).write.parquet(arguments.output)
