"""Corpus table definitions and column expressions shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.sources.inputs import InputTable

DOCUMENTS = InputTable(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
LABELS = InputTable("labels", "doc_id bigint, quality int, toxic int")
EMBEDDINGS = InputTable("embeddings", "vec_id bigint, embedding array<float>")

# Words are delimited by ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def words(text: Column | str) -> Column:
    """Split text into an array of words. Null returns an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def deduplicate_by_doc_id(docs: DataFrame, *order: Column | str) -> DataFrame:
    """Return the first row by `order` for each `doc_id`, in the struct column `row`.

    Unlike `dropDuplicates`, this is deterministic across storage layouts and recomputation.
    """
    rows = docs.select(
        "doc_id", F.struct("*").alias("row"), F.struct(*order).alias("order")
    )
    return rows.groupBy("doc_id").agg(F.min_by("row", "order").alias("row"))


def in_fold(doc_id: Column, fold: int, fold_count: int) -> Column:
    """Check whether a document is in `fold`, using the CRC-32 of its id modulo `fold_count`."""
    return F.crc32(doc_id.cast("string")) % fold_count == fold
