"""A toxicity classifier: logistic regression on naive Bayes features (Wang and Manning, 2012).

Each feature is the log-scaled density of a character n-gram in a text, weighted by that n-gram's
toxic-to-clean log-count ratio. Using density rather than presence stops long clean texts from
scoring high through chance matches. Only n-grams positively associated with toxicity are selected,
so adding harmless words does not count as evidence that a text is clean.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillcast.llm import tasks
from tillcast.llm.ngrams import IGNORED_COLUMN, NGrams
from tillcast.llm.tasks import Batches
from tillcast.workspace import Scratch

NGRAMS = NGrams(shortest=4, longest=6, bits=22)
MAX_TRAINING_ROWS = 200_000

# Scale the feature count with the number of toxic examples to avoid overfitting.
_FEATURES_PER_TOXIC_TEXT = 24
_FEATURE_LIMITS = (128, 4096)
# Abusive terms recur within a text, so count repeats, but cap them so no single text dominates.
_MAX_COUNTS_PER_TEXT = 4
# Density is occurrences per `_DENSITY_SPAN` characters; `_DAMPING` smooths it for very short texts.
_DENSITY_SPAN, _DAMPING = 2000, 500


@dataclass(frozen=True)
class Features:
    """The selected n-gram columns in ascending order, with their log-count ratios."""

    ngrams: NGrams
    columns: np.ndarray
    ratios: np.ndarray

    @classmethod
    def choose(
        cls, train_df: DataFrame, ngrams: NGrams, num_features: int
    ) -> "Features":
        """Select the `num_features` n-grams most significantly overrepresented in toxic texts."""

        def get_cells(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
            rows, columns, counts = ngrams.tallies(batch["text"])
            cells = batch["toxic"].to_numpy()[rows] * ngrams.width + columns
            yield np.repeat(cells, np.minimum(counts, _MAX_COUNTS_PER_TEXT))

        totals = tasks.compute_histogram(train_df, get_cells, 2 * ngrams.width).reshape(
            2, -1
        )
        totals[:, IGNORED_COLUMN] = 0
        columns = np.flatnonzero(totals[1])
        class_shares = (totals.sum(axis=1, keepdims=True) + 1) / (totals.sum() + 2)
        totals = totals[:, columns]
        log_clean, log_toxic = np.log(totals / class_shares + 2)
        ratios = log_toxic - log_clean
        expected = class_shares * totals.sum(axis=0)
        log_likelihood_ratios = (totals * np.log(np.maximum(totals, 1) / expected)).sum(
            axis=0
        )
        ranked = np.argsort(-log_likelihood_ratios, kind="stable")
        selected = np.sort(ranked[ratios[ranked] > 0][:num_features])
        return cls(ngrams, columns[selected], ratios[selected])

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Extract sparse features as (rows, feature indices, values), sorted by row and index."""
        is_selected = np.zeros(self.ngrams.width, bool)
        is_selected[self.columns] = True
        rows, columns, counts = self.ngrams.tallies(texts, is_selected)
        indices = np.searchsorted(self.columns, columns)
        lengths = pc.utf8_length(texts).fill_null(0).to_numpy()
        densities = counts * _DENSITY_SPAN / (lengths[rows] + _DAMPING)
        return rows, indices, np.log1p(densities) * self.ratios[indices]


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted feature weights and an intercept, the log odds of a text with no features."""

    features: Features
    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls,
        docs_df: DataFrame,
        labels_df: DataFrame,
        most_rows: int = MAX_TRAINING_ROWS,
        ngrams: NGrams = NGRAMS,
    ) -> "ToxicityModel":
        """Train on the `text` of documents whose `doc_id` has a `toxic` label of 0 or 1.

        Labels are deterministically sampled down to at most `most_rows`. Null texts are dropped.
        Identical texts are deduplicated and count as toxic if any copy is. Unless both classes
        are present, the model predicts a constant score close to the fraction of toxic texts.
        """
        with Scratch(docs_df.sparkSession) as scratch:
            texts = docs_df.select("doc_id", "text").dropna()
            labelled_df = texts.join(_sample_labels(labels_df, most_rows), "doc_id")
            train_df = scratch.store(
                labelled_df.groupBy("text").agg(F.max("toxic").alias("toxic"))
            )
            texts, num_toxic = train_df.agg(
                F.count("*"), F.count_if(F.col("toxic") == 1)
            ).first()
            num_features = int(
                np.clip(_FEATURES_PER_TOXIC_TEXT * num_toxic, *_FEATURE_LIMITS)
            )
            features = Features.choose(
                train_df, ngrams, num_features if num_toxic < texts else 0
            )
            if not len(features.columns):
                return cls(
                    features,
                    np.empty(0),
                    np.log((num_toxic + 0.1) / (texts - num_toxic + 0.9)),
                )
            estimator = LogisticRegression(
                labelCol="toxic",
                regParam=1 / texts,
                standardization=False,
                maxIter=40,
                tol=1e-5,
            )
            model = estimator.fit(scratch.store(_vectorize(train_df, features)))
        return cls(features, model.coefficients.toArray(), model.intercept)

    def predict(self, docs_df: DataFrame, threshold: float = 0.3) -> DataFrame:
        """Add or replace `score` (0 to 1) and `predicted` (1 if `score >= threshold`, else 0).

        Only `text` is read. Null and empty texts score the same as any text with no toxic n-grams.
        """

        def score_texts(texts: pa.Array) -> pa.Array:
            rows, indices, values = self.features.of(texts)
            logits = self.intercept + np.bincount(
                rows, values * self.weights[indices], len(texts)
            )
            return pa.array(np.exp(-np.logaddexp(0, -logits)))

        scored_df = docs_df.withColumn(
            "score", tasks.map_texts(score_texts, "double", "text")
        )
        return scored_df.withColumn(
            "predicted", (F.col("score") >= threshold).cast("int")
        )


def _sample_labels(labels_df: DataFrame, most_rows: int) -> DataFrame:
    """Sample at most `most_rows` labels, keeping the result small enough to broadcast."""
    valid_df = labels_df.select("doc_id", F.col("toxic").cast("int")).filter(
        F.col("toxic").isin(0, 1)
    )
    sample_key = F.pmod(F.xxhash64("doc_id"), F.lit(2**53)) / 2**53
    # Pre-filter to about twice the sample size to avoid sorting every label.
    candidates_df = valid_df.filter(
        sample_key < (2 * most_rows + 100) / max(valid_df.count(), 1)
    )
    return F.broadcast(
        candidates_df.orderBy(sample_key, "doc_id", "toxic").limit(most_rows)
    )


def _vectorize(train_df: DataFrame, features: Features) -> DataFrame:
    def build_vectors(batches: Batches) -> Batches:
        for batch in tasks.slice_batches(batches, "text"):
            rows, indices, values = features.of(batch["text"])
            offsets = np.searchsorted(rows, np.arange(len(batch) + 1)).astype(np.int32)
            sparse_fields = {
                "type": np.zeros(len(batch), np.int8),
                "size": np.full(len(batch), len(features.columns), np.int32),
                "indices": pa.ListArray.from_arrays(offsets, indices.astype(np.int32)),
                "values": pa.ListArray.from_arrays(offsets, values),
            }
            vectors = pa.record_batch(sparse_fields).to_struct_array()
            yield pa.record_batch({"toxic": batch["toxic"], "features": vectors})

    schema = StructType().add("toxic", "integer").add("features", VectorUDT())
    return tasks.map_batches(train_df, build_vectors, schema)
