"""Tests that the fast path for simple requests skips the JSON parser and matches its output."""

import random

from pyspark.sql import functions as F

from tests.support import assert_same_rows, create_df, values
from tillcast.sources import requests

FIELD_NAMES = ("Store", "Date", "Promo", "StateHoliday", "SchoolHoliday", "store")

# Synthetic test values, some intentionally malformed.
NUMBER_LITERALS = ("0", "1", "-7", "-0", "01", "1.0", "9" * 18, "9" * 19, "null")
STRING_LITERALS = ('""', '"a"', '"1"', '"a,b"', '"2015-09-17"', '"2015-02-30"')


def test_fast_path_does_not_depend_on_json_parser(spark, monkeypatch):
    original_json_object = requests.json_object
    monkeypatch.setattr(
        requests,
        "json_object",
        lambda _, field_types: original_json_object(F.lit(""), field_types),
    )
    bodies = create_df(
        spark, "body string", ['{"Store": 1, "Date": "2015-09-17", "Promo": 1}']
    )
    assert values(requests.parse_requests(bodies), "status") == ["ok"]


def test_fast_path_never_evaluates_from_json(spark, monkeypatch):
    original_evaluated_once = requests.evaluated_once

    def guard_json_parsing(expr):
        assertion = F.assert_true(
            F.col("body").startswith(" "), "A plain body came this way"
        )
        uses_from_json = "from_json" in str(expr)
        return original_evaluated_once(
            F.when(assertion.isNull(), expr) if uses_from_json else expr
        )

    monkeypatch.setattr(requests, "evaluated_once", guard_json_parsing)
    body = '{"Store": 2, "StateHoliday": "Store", "Date": "2015-09-17", "Store":1}'
    parsed = requests.parse_requests(
        create_df(spark, "body string", [body, f" {body}"])
    )
    rows = parsed.select("status", "store_id", "state_holiday", "promo").collect()
    assert list(map(tuple, rows)) == [("ok", 1, "Store", 0)] * 2


def test_fast_path_matches_json_parser(spark, monkeypatch):
    rng, texts = random.Random(1), [None, "", "{}"]
    for _ in range(4000):
        fields = [("Store", "3"), ("Date", '"2015-09-18"')][rng.random() < 0.1 :]
        fields += [
            (name, rng.choice(NUMBER_LITERALS + STRING_LITERALS))
            for name in rng.choices(FIELD_NAMES, k=4)
        ]
        fields = fields[: rng.randint(1, 6)]
        rng.shuffle(fields)
        fields_text = rng.choice([", ", ", ", ",", ""]).join(
            f'"{n}": {value}' for n, value in fields
        )
        texts.append(
            "{" + fields_text + rng.choice(["}"] * 9 + [",}", "}}", "}\n", ""])
        )
    bodies = create_df(spark, "number int, body string", enumerate(texts))
    parsed = requests.parse_requests(bodies)
    monkeypatch.setattr(
        requests, "_plain_members", lambda _: F.lit(None).cast("array<string>")
    )
    assert_same_rows(parsed, requests.parse_requests(bodies))
    assert set(values(parsed, "status")) == {"ok", "invalid", "bad_date"}
