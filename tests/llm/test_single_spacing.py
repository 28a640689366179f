"""Tests for removing repeated passages and normalizing whitespace in a single pass."""

from hashlib import sha256

from tests.support import append_parquet_file, create_df, physical_plan, values
from tillcast.llm import reports, suffix_trees
from tillcast.llm.corpus import DOCUMENTS


def test_single_spaced_option_normalizes_whitespace(spark):
    texts = [" a\tb  c\n", "x  a b\n\ny ", "a b", " ", None]
    docs = create_df(spark, "doc_id bigint, text string", enumerate(texts))
    deduped = suffix_trees.remove_repeats(docs, window=2, single_spaced=True)
    assert values(deduped.orderBy("doc_id"), "kept_text") == [
        "a b c",
        "x y",
        "",
        "",
        None,
    ]


def test_repeated_words_report_uses_one_python_worker_per_task(spark, data_dir):
    append_parquet_file(
        data_dir,
        DOCUMENTS,
        [{"doc_id": 1, "text": "a  b"}, {"doc_id": 2, "text": None}],
    )
    report = reports.repeated_words(spark, data_dir)
    assert physical_plan(report).count("ArrowEvalPython") == 1
    digests = [sha256(text).hexdigest() for text in (b"a b", b"")]
    assert values(report.orderBy("doc_id"), "kept_sha256") == digests
