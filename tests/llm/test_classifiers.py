"""Tests for character n-grams, and for the language and toxicity classifiers on unseen text."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    SYLLABLES,
    collect_by_doc_id,
    documents,
    prose,
    table,
    with_clashing_columns,
)
from tillcast.errors import InvalidInputError
from tillcast.llm import language, ngrams
from tillcast.llm.language import LanguageModel
from tillcast.llm.ngrams import IGNORED_COLUMN, NGrams
from tillcast.llm.toxicity import ToxicityModel

LABELLED_SCHEMA = "lang string, text string"
LABELS_SCHEMA = "doc_id long, toxic int"
# Made-up placeholders for insults.
INSULTS = ["grumblewick", "snarfpuddle", "blighterfax"]


def count_ngrams(texts):
    rows, columns, counts = NGrams(1, 3, 20).tallies(pa.array(texts, pa.string()))
    row_masks = [
        (rows == row) & (columns != IGNORED_COLUMN) for row in range(len(texts))
    ]
    return [dict(zip(columns[mask], counts[mask])) for mask in row_masks]


def test_ngram_counts_are_independent_of_batching_and_chunking(monkeypatch):
    texts = [prose(1, 30), None, "Ab, C🙂", "ab! c🙂"]
    unbatched = [count_ngrams([text])[0] for text in texts]
    assert unbatched[2] == unbatched[3] and sum(unbatched[2].values()) == 3 * 7
    monkeypatch.setattr(ngrams, "_CHARACTERS_AT_ONCE", 7)
    assert count_ngrams(texts) == unbatched


@pytest.fixture(scope="module")
def languages(spark):
    doc_counts = {"north": 2, "south": 40, "east": 2}
    rows = [
        (lang, prose(n, 40, lang))
        for lang, count in doc_counts.items()
        for n in range(count)
    ]
    edge_rows = [(None, prose(1, 500, "east")), ("south", None), ("south", ""), rows[0]]
    return LanguageModel.fit(
        with_clashing_columns(table(spark, LABELLED_SCHEMA, rows + edge_rows))
    )


def test_predicts_language_of_unseen_text_despite_class_imbalance(spark, languages):
    rows = [
        (lang, prose(100 + n, 3, lang).upper()) for lang in SYLLABLES for n in range(30)
    ]
    predictions = languages.predict(
        with_clashing_columns(table(spark, LABELLED_SCHEMA, rows))
    ).collect()
    assert all(
        row.lang_pred == row.lang and 0.9 < row.score <= 1 for row in predictions
    )


def test_prediction_uses_full_text_and_is_undetermined_without_letters(
    spark, languages
):
    corpus = {
        1: f"{prose(1, 20_000)} {prose(2, 90_000, 'north')}",
        2: None,
        3: "",
        4: "12 + 3 🙂",
    }
    docs = documents(spark, corpus)
    predictions = [
        (row.lang_pred, row.score) for row in languages.predict(docs).collect()
    ]
    assert predictions == [("north", 1), ("und", 0), ("und", 0), ("und", 0)]
    assert list(collect_by_doc_id(languages.keep_identified(docs))) == [1]


def test_language_ties_break_alphabetically(spark):
    model = LanguageModel.fit(
        table(spark, LABELLED_SCHEMA, [("b", "same"), ("a", "same")])
    )
    docs = documents(spark, {1: "same"})
    assert tuple(model.predict(docs).first())[2:] == ("a", 0.5)
    assert model.keep_identified(docs, min_score=0.6).collect() == []


def test_handles_empty_input_and_rejects_too_many_languages(
    spark, languages, monkeypatch
):
    model = LanguageModel.fit(table(spark, LABELLED_SCHEMA, []))
    assert model.predict(documents(spark, {1: "text"})).first().lang_pred == "und"
    assert languages.predict(documents(spark, {})).collect() == []
    monkeypatch.setattr(language, "MOST_LANGUAGES", 1)
    with pytest.raises(InvalidInputError, match="languages"):
        LanguageModel.fit(table(spark, LABELLED_SCHEMA, [("a", "x"), ("b", "y")]))


def abusive(seed, count):
    rng = random.Random(seed)
    words = prose(seed, count).split()
    for pos in rng.sample(range(count), max(2, count // 40)):
        words[pos] = rng.choice(INSULTS)
    return " ".join(words)


def test_toxicity_model_separates_toxic_and_clean_texts(spark):
    corpus = {n: (prose if n % 5 else abusive)(n, 30 + n % 90) for n in range(400)}
    edge_cases = {
        1001: None,
        1002: "",
        1003: prose(3, 60_000),
        1005: abusive(5, 60_000),
    }
    docs = documents(
        spark, corpus | edge_cases | {1010: f"{prose(6, 9)} {INSULTS[0].upper()}!!"}
    )
    labels = [(n, int(n % 5 == 0)) for n in range(300)] + [
        (0, 1),
        (301, None),
        (1001, 1),
        (None, 1),
    ]
    model = ToxicityModel.fit(
        with_clashing_columns(docs), table(spark, LABELS_SCHEMA, labels), most_rows=250
    )
    rows = collect_by_doc_id(
        model.predict(with_clashing_columns(docs.filter("doc_id >= 300")))
    )
    assert {n for n, row in rows.items() if row.predicted} == {
        n for n in rows if n % 5 == 0
    }
    assert all(0 <= row.score <= 1 for row in rows.values())
    assert rows[1001].score == rows[1002].score
    assert np.all(model.features.ratios > 0)
    assert model.predict(documents(spark, {})).collect() == []


@pytest.mark.parametrize(
    ("labels", "predicted"), [([], 0), ([(1, 0)], 0), ([(1, 1)], 1)]
)
def test_empty_or_single_class_labels_give_constant_score(spark, labels, predicted):
    docs = documents(spark, {1: "some text", 2: None})
    rows = (
        ToxicityModel.fit(docs, table(spark, LABELS_SCHEMA, labels))
        .predict(docs)
        .collect()
    )
    assert rows[0].score == rows[1].score and rows[0].predicted == predicted
