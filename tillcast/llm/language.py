"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.errors import InvalidInputError
from tillcast.llm import tasks
from tillcast.llm.ngrams import IGNORED_COLUMN, NGrams
from tillcast.sizing import repartition_if_small

UNDETERMINED = "und"
NGRAMS = NGrams(shortest=1, longest=4, bits=17)
# Caps the size of the broadcast model, which takes 1 MB per language.
MOST_LANGUAGES = 256


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model with a log prior and n-gram feature log likelihoods for each language."""

    ngrams: NGrams
    languages: list[str]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, ngrams: NGrams = NGRAMS, smoothing: float = 0.01
    ) -> "LanguageModel":
        """Fit on the n-gram counts of rows with a `text` and `lang`, without deduplicating.

        Each language's distribution is interpolated with the corpus-wide one, which gets weight
        `smoothing`, so low-resource languages gain no advantage from unseen n-grams.
        """
        labelled_docs = docs.select("lang", "text").dropna()
        doc_counts = dict(
            labelled_docs.groupBy("lang").count().take(MOST_LANGUAGES + 1)
        )
        if len(doc_counts) > MOST_LANGUAGES:
            raise InvalidInputError(
                f"The labels name more than {MOST_LANGUAGES} languages"
            )
        languages = sorted(doc_counts)
        counts = _count_ngrams(repartition_if_small(labelled_docs), languages, ngrams)
        corpus_counts = counts.sum(axis=0) + 1
        frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        log_likelihoods = np.log(
            (1 - smoothing) * frequencies
            + smoothing * corpus_counts / corpus_counts.sum()
        )
        log_likelihoods[:, IGNORED_COLUMN] = 0
        priors = np.array(
            [doc_counts[lang] / sum(doc_counts.values()) for lang in languages]
        )
        return cls(ngrams, languages, np.log(priors), log_likelihoods)

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add or replace `lang_pred`, the most likely language, and `score`, its probability.

        Only `text` is read, and ties are broken by language name. The result is 'und' with score 0
        if the text is null or has no letters, or if the model has no languages.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        def classify_batch(texts: pa.Array) -> pa.Array:
            return broadcast_model.value.classify(texts)

        valid_text = F.when(F.col("text").rlike(r"\p{L}"), F.col("text"))
        prediction = tasks.map_texts(
            classify_batch, "lang_pred string, score double", valid_text
        )
        return docs.withColumn("lang_pred", prediction).withColumns(
            {name: F.col("lang_pred")[name] for name in ("lang_pred", "score")}
        )

    def keep_identified(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Predict languages and keep the rows identified with a score of at least `min_score`."""
        is_identified = (F.col("lang_pred") != UNDETERMINED) & (
            F.col("score") >= min_score
        )
        return self.predict(docs).filter(is_identified)

    def classify(self, texts: pa.Array) -> pa.StructArray:
        """Classify a batch of texts on an executor. Null texts are undetermined."""
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            is_valid = texts.is_valid().to_numpy(zero_copy_only=False)
            text_log_likelihoods = sum(
                features.times(self.log_likelihoods)
                for features in self.ngrams.of(texts)
            )
            log_joint = text_log_likelihoods[is_valid] + self.log_priors
            labels[is_valid] = np.array(self.languages, object)[
                log_joint.argmax(axis=1)
            ]
            scores[is_valid] = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
        fields = {"lang_pred": pa.array(labels, pa.string()), "score": scores}
        return pa.record_batch(fields).to_struct_array()


def _count_ngrams(
    labelled_docs: DataFrame, languages: list[str], ngrams: NGrams
) -> np.ndarray:
    """Return an n-gram count matrix with one row per language and one column per hashed feature."""

    def iter_flat_indices(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        language_ids = (
            pc.index_in(batch["lang"], pa.array(languages)).to_numpy().astype(np.int64)
        )
        for features in ngrams.of(batch["text"]):
            yield features.per_entry(language_ids * ngrams.width) + features.columns

    counts = tasks.compute_histogram(
        labelled_docs, iter_flat_indices, len(languages) * ngrams.width
    )
    counts = counts.reshape(len(languages), ngrams.width)
    counts[:, IGNORED_COLUMN] = 0
    return counts
