"""End-to-end tests for the reports and the corpus pipeline."""

import hashlib
import math
import os
import struct
import zlib

import pytest
import tokenizers

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.brute_force import drop_masked, split_words
from tests.llm.corpora import collect_by_doc_id, prose, table, with_clashing_columns
from tests.support import (
    append_parquet_file,
    assert_matches_sql,
    assert_same_rows,
    read_records,
)
from tillcast.llm import report_sql, reports
from tillcast.llm.bpe import DEFAULT_TOKENIZER
from tillcast.llm.corpus import DOCUMENTS, EMBEDDINGS, LABELS
from tillcast.workspace import materialize

needs_tokenizer = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="no TOKENIZER_DIR"
)


def sha256(data):
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def corpus(sample):
    return {doc["doc_id"]: doc["text"] for doc in read_records(sample, DOCUMENTS)}


def test_repeated_words_match_brute_force(spark, sample, corpus):
    expected = {
        (
            n,
            len(mask),
            sum(mask),
            sha256(" ".join(drop_masked(split_words(corpus[n]), mask)).encode()),
        )
        for n, mask in brute_force.repeated_word_masks(corpus, 20).items()
    }
    assert set(map(tuple, reports.repeated_words(spark, sample).collect())) == expected


def test_repeated_bytes_match_brute_force(spark, sample, corpus):
    rows = collect_by_doc_id(reports.repeated_bytes(spark, sample))
    for n, mask in brute_force.repeated_byte_masks(corpus, 50).items():
        deduped = bytes(drop_masked(corpus[n].encode(), mask))
        spans = brute_force.mask_to_spans(mask)
        assert tuple(rows[n]) == (n, len(mask), sum(mask), len(spans), sha256(deduped))


def test_near_duplicates_match_brute_force(spark, sample, corpus):
    hashes = {n: brute_force.reference_simhash(text) for n, text in corpus.items()}
    expected = {
        (n, f"{hashes[n]:016x}", root)
        for n, root in brute_force.reference_components(hashes, 2).items()
    }
    assert set(map(tuple, reports.near_duplicates(spark, sample).collect())) == expected


def test_nearest_embeddings_match_brute_force(spark, sample):
    rows = read_records(sample, EMBEDDINGS)
    vectors = {
        row["vec_id"]: [math.floor(64 * x) for x in row["embedding"]] for row in rows
    }
    queries = {n: vector for n, vector in vectors.items() if n % 20 == 0}
    actual = sorted(map(tuple, reports.nearest_embeddings(spark, sample).collect()))
    assert actual == brute_force.reference_top_k(queries, vectors, 20)


@pytest.mark.parametrize(
    ("report", "statement"),
    [
        (reports.repeated_words, report_sql.REPEATED_WORDS_SQL),
        (reports.repeated_bytes, report_sql.REPEATED_BYTES_SQL),
        (reports.nearest_embeddings, report_sql.NEAREST_EMBEDDINGS_SQL),
    ],
    ids=["words", "bytes", "embeddings"],
)
def test_reports_match_reference_sql_on_edge_cases(spark, data_dir, report, statement):
    passage = prose(1, 30, "east")
    texts = [
        None,
        "",
        " \t",
        passage,
        passage,
        f"{prose(2, 9)}\n{passage} 🙂",
        "ha " * 45,
        "ha",
    ]
    append_parquet_file(
        data_dir,
        DOCUMENTS,
        [{"doc_id": n - 3, "text": text} for n, text in enumerate(texts)],
    )
    vectors = [
        [1, -0.3],
        None,
        [None, 1],
        [math.nan, 1],
        [0, 0],
        [math.inf, 1],
        [2],
        [2, 0],
        [],
    ]
    rows = [
        {"vec_id": 10 * n - 20, "embedding": vector} for n, vector in enumerate(vectors)
    ]
    append_parquet_file(data_dir, EMBEDDINGS, rows)
    assert_matches_sql(report(spark, data_dir), statement, data_dir)


def test_language_accuracy_on_held_out_documents(spark, sample):
    rows = collect_by_doc_id(reports.predicted_languages(spark, sample))
    assert all(
        row.held_out == (zlib.crc32(str(n).encode()) % 3 == 1)
        for n, row in rows.items()
    )
    unseen = [
        doc for doc in read_records(sample, DOCUMENTS) if rows[doc["doc_id"]].held_out
    ]
    assert sum(
        rows[doc["doc_id"]].lang_pred == doc["lang"] for doc in unseen
    ) > 0.97 * len(unseen)


def test_held_out_labels_do_not_leak_into_toxicity_model(spark, sample, data_dir):
    rows = collect_by_doc_id(reports.toxicity_scores(spark, sample))
    labels = read_records(sample, LABELS)
    append_parquet_file(data_dir, DOCUMENTS, read_records(sample, DOCUMENTS))
    append_parquet_file(
        data_dir,
        LABELS,
        [x | {"toxic": 1} if rows[x["doc_id"]].held_out else x for x in labels],
    )
    for n, row in collect_by_doc_id(reports.toxicity_scores(spark, data_dir)).items():
        assert row.score == pytest.approx(rows[n].score, abs=0.01)
        assert row.held_out == (zlib.crc32(str(n).encode()) % 4 == 2)
        assert row.predicted == (row.score >= 0.3)


def test_production_mix_upsamples_word_count_by_50_percent(spark, sample, corpus):
    sampled_word_count = sum(
        row.taken for row in reports.mix_usage(spark, sample).collect()
    )
    assert sampled_word_count == pytest.approx(
        1.5 * sum(len(split_words(text)) for text in corpus.values()), abs=10
    )


@needs_tokenizer
def test_token_round_trip(spark, sample, corpus):
    reference = tokenizers.Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_TOKENIZER}"
    )
    rows = collect_by_doc_id(reports.token_round_trip(spark, sample))
    for n, text in corpus.items():
        ids = reference.encode(text, add_special_tokens=False).ids
        packed = struct.pack(f"<{len(ids)}I", *ids)
        assert tuple(rows[n]) == (n, len(ids), sha256(packed), sha256(text.encode()))


@needs_tokenizer
def test_tokenizer_loads_from_uri(spark, data_dir):
    append_parquet_file(data_dir, DOCUMENTS, [{"doc_id": 1, "text": prose(1, 20)}])
    uri = f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_TOKENIZER}"
    expected = reports.token_round_trip(spark, data_dir)
    assert_same_rows(reports.token_round_trip(spark, data_dir, uri), expected)


@needs_tokenizer
def test_each_pipeline_stage_produces_expected_output(spark):
    article = prose(1, 900)
    passage = prose(2, 60, "north")
    ending = prose(3, 50, "north")
    rows = [
        (1, article, "south", "web", None),
        (1, article, "south", "web", None),
        (2, article.replace(" ", "\n"), "south", "web", None),
        (3, f"{prose(4, 200, 'north')} {passage}", "north", None, None),
        (4, f"{passage} {ending}", None, "books", None),
        (5, passage, "north", "books", None),
        (6, "1234 5678", "south", "web", None),
        (7, None, None, None, None),
        (8, "", "north", "web", 0),
    ]
    docs = table(spark, DOCUMENTS.schema, rows)
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == table(spark, DOCUMENTS.schema, []).dtypes
        docs = materialize(stage(spark, with_clashing_columns(docs), ""))
        outputs[name] = sorted(docs.collect(), key=lambda row: row.doc_id)
    ids = {
        name: [row.doc_id for row in stage_rows] for name, stage_rows in outputs.items()
    }
    assert ids["language_id"] == [1, 1, 2, 3, 4, 5]
    assert ids["simhash_near_dedup"] == [1, 3, 4, 5]
    assert [row.text for row in outputs["substring_dedup"]] == [
        article,
        rows[3][1],
        ending,
    ]
    assert ids["source_mixing"] == ids["bpe_encoding"] == [1, 1, 3, 3, 4, 4]
    assert all(row.decodes_to_text and row.n_tokens for row in outputs["bpe_encoding"])


@needs_tokenizer
def test_pipeline_handles_empty_input(spark, data_dir):
    append_parquet_file(data_dir, DOCUMENTS, [])
    assert corpus_pipeline.run(spark, data_dir).collect() == []
