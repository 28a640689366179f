"""Tests that the comma-split fast path for simple sales lines matches the strict regex parser."""

import random

from tests.support import assert_same_rows, create_df, values
from tillcast.sources import sales_files

VALID_FIELDS = ("12", "3", "2015-08-12", "5687", "702", "1", "1", '"0"', '"0"')

# Synthetic test values, some intentionally malformed.
EDGE_CASE_FIELDS = (
    "",
    '""',
    '"7"',
    "007",
    "-1",
    "9" * 12,
    "9" * 20,
    "a",
    '"a,b"',
    '"',
    " 1",
    "2015-02-30",
)


def test_fast_path_matches_strict_parser(spark, monkeypatch):
    rng, texts = random.Random(1), [None, "", None]
    for _ in range(2000):
        texts.append(
            ",".join(
                rng.choice(EDGE_CASE_FIELDS) if rng.random() < 0.15 else f
                for f in VALID_FIELDS
            )
        )
    lines = create_df(spark, "line_no int, line_text string", enumerate(texts))
    parsed = sales_files.parse_sales_lines(lines)
    monkeypatch.setattr(sales_files, "_PLAIN_LINE", "(?!)")
    assert_same_rows(parsed, sales_files.parse_sales_lines(lines))
    assert set(values(parsed, "verdict")) == set(sales_files.PARSE_STATUSES)
