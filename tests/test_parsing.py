"""Compare the CSV and JSON parsers with Python reference parsers. All inputs are synthetic."""

import json
import random
import re
from datetime import date

from pyspark.sql import functions as F

from tests.awkward_data import RAW_CSV_LINES
from tests.support import create_df, values
from tillcast.functions.text import strict_date, strict_integer
from tillcast.sources.requests import REQUEST_FIELDS, parse_requests
from tillcast.sources.run_log import parse_log_files
from tillcast.sources.sales_files import SALES_FIELDS, parse_sales_lines

REQUEST_BODIES = [
    '{"Store": 12, "Date": "2015-09-01", "Promo": 1, "StateHoliday": "a", "SchoolHoliday": "0"}',
    '\n {"Date":\n "2016-02-29", "Store": "-007"}\t',
    '{"Store": 1, "Date": "2015-09-01", "client": {"Store": null, "tags": [1, 2.5e3, true]}}',
    '{"Store": null, "Store": 5, "Date": "x", "Date": "2015-09-01", "a": {"b": 1, "b": 2}}',
    '{"\\u0053tore": -0, "Date": "2015-09-0\\u0031", "StateHoliday": "\\"\\u00e4\\""}',
    '{"Store": 5, "Store": null, "Date": "2015-09-01"}',
    '{"Store": 999999999999999999, "Date": "2015-09-01"}',
    '{"Store": 1000000000000000000, "Date": "2015-09-01"}',
    '{"Store": "0000000000000000001", "Date": "2015-09-01"}',
    '{"Store": 1.0, "Date": "2015-09-01"}',
    '{"Store": 1e2, "Date": "2015-09-01"}',
    '{"Store": true, "Date": "2015-09-01"}',
    '{"Store": 1, "Date": 20150901}',
    '{"Store": 1, "Date": "2015-09-01", "StateHoliday": 0}',
    '{"Store": 1, "Date": "2015-09-01", "StateHoliday": ""}',
    '{"Store": 1, "Date": "2015-09-01", "x": NaN}',
    '{"Store": 1, "Date": "2015-09-01",}',
    '{"Store": 1, "Date": "2015-09-01", "StateHoliday": "a\n}',
    '{"Store": 1, "Date": "2015-09-01", "Promo": {"a": 1, "a": 2}}',
    '{"Store": 1, "Date": "2015-09-01", "Store": {"a": 1, "a": 2}}',
    '{"Store": [{"a": 1, "a": 2}], "Date": "2015-09-01", "Store": 1}',
    '{"Store": 1, "Date": "2015-09-01", "StateHoliday": "{}", "x": {"a": 1, "a": 2}}',
    '{"Store": 1, "Date": "2015-09-01", "x": ' + "7" * 1500 + "}",
    '{"Store": 1, "Date": "2015-09-01"} and more',
    '{"Store": 1, "Date": "2015-09-01"}]',
    '{"Store": 1, "Date": "2015-09-01"}, {"Store": 2, "Date": "2015-09-01"}',
    '{"Store": 1, "Date": "2015-09-01"}, {"end_of_text": 0}]',
    '{"Store": 1, "Date": "2015-09-01", "end_of_text": "here"}',
    '[{"Store": 1, "Date": "2015-09-01"}]',
    '\ufeff{"Store": 1, "Date": "2015-09-01"}',
    "{'Store': 1, 'Date': '2015-09-01'}",
    '{"store": 1, "date": "2015-09-01"}',
    '{"note": "' + "long " * 100_000 + '", "Store": 1, "Date": "2015-09-01"}',
    "{}",
    "null",
    "",
    None,
]
LOGS = [
    '[{"timestamp": "t", "name": "a", "params": {"feature_count": 26, "data_size": 10, '
    '"model_type": "m"}, "metrics": {"status": "ok", "MAE": 1.5, "RMSPE": 12}}, {"name": 4}]',
    ' [{"params": 5, "metrics": [{"MAE": 1}], "name": "b"}, {"params": "", "name": "c"}]\n',
    '[{"params": {"data_size": 9223372036854775808}, "metrics": {"MAE": 1e400, "mae": 2}}]',
    '[{"metrics": {"MAE": 0.1234567890123456789012, "RMSPE": 123456789012345678901234567890}}]',
    '[{"name": "a"}, null]',
    '[{"name": "a"}, []]',
    '[{"name": "a"}] []',
    '[{"name": "a"}]]',
    '{"name": "a"}',
    "[]",
    "[",
    "",
    None,
]


def with_mutations(texts, alphabet, count):
    """Return `texts` plus `count` copies of the short ones, with up to two character edits each."""
    rng = random.Random(1)
    short_texts = [text for text in texts if text and len(text) < 500]
    variants = list(texts)
    for _ in range(count):
        text = rng.choice(short_texts[:5] * 4 + short_texts)
        for _ in range(rng.randint(1, 2)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", *alphabet])
                + text[pos + rng.randint(0, 1) :]
            )
        variants.append(text)
    return variants


def reference_parse_date(text):
    try:
        return (
            date.fromisoformat(text)
            if re.fullmatch(r"\d{4}-\d\d-\d\d", text, re.A)
            else None
        )
    except ValueError:
        return None


def reference_split_csv(line):
    """Split a CSV line character by character; return None if its quoting is malformed."""
    fields, state = [""], "start"
    for character in line:
        if state == "quoted":
            state = "after quote" if character == '"' else state
            fields[-1] += "" if character == '"' else character
        elif character == ",":
            fields.append("")
            state = "start"
        elif character == '"' and state != "bare":
            fields[-1] += '"' if state == "after quote" else ""
            state = "quoted"
        elif character == '"' or state == "after quote":
            return None
        else:
            fields[-1] += character
            state = "bare"
    return None if state == "quoted" else fields


def reference_parse_line(line):
    if not line:
        return "skipped", None
    raw_fields = reference_split_csv(line)
    if raw_fields is None or len(raw_fields) != 9:
        return "bad_shape", None
    parsed_fields = []
    for text, data_type in zip(raw_fields, SALES_FIELDS.values()):
        if data_type in ("string", "date"):
            parsed_fields.append(
                reference_parse_date(text) if data_type == "date" else text or None
            )
        else:
            limit = 2**63 if data_type == "bigint" else 2**31
            is_valid = re.fullmatch(r"-?[0-9]+", text) and -limit <= int(text) < limit
            parsed_fields.append(int(text) if is_valid else None)
    if parsed_fields[0] is None or parsed_fields[2] is None:
        return "bad_key", None
    if any(text and value is None for text, value in zip(raw_fields, parsed_fields)):
        return "bad_value", None
    return "good", parsed_fields


def reference_parse_json(text):
    try:
        return json.loads(text or "", parse_constant=int)
    except ValueError:
        return None


def reference_parse_request(body):
    def parse_integer(value):
        is_valid = type(value) in (int, str) and re.fullmatch(
            r"-?[0-9]{1,18}", str(value)
        )
        return int(value) if is_valid else None

    payload = reference_parse_json(body)
    if not isinstance(payload, dict):
        return "invalid", [None] * 6
    payload = {"Promo": 0, "StateHoliday": "0", "SchoolHoliday": 0, **payload}
    store_id, promo, school_holiday = (
        parse_integer(payload.get(key)) for key in ("Store", "Promo", "SchoolHoliday")
    )
    day = payload.get("Date")
    state_holiday = payload["StateHoliday"]
    if (
        None in (store_id, promo, school_holiday)
        or not isinstance(day, str)
        or not isinstance(state_holiday, str)
    ):
        return "invalid", [None] * 6
    if reference_parse_date(day) is None:
        return "bad_date", [None] * 6
    return "ok", [
        store_id,
        reference_parse_date(day),
        promo,
        state_holiday,
        school_holiday,
        1,
    ]


def reference_parse_runs(log_id, text):
    def get_field(parent, name, *allowed_types):
        value = parent.get(name) if isinstance(parent, dict) else None
        overflows = (
            allowed_types == (int,)
            and type(value) is int
            and not -(2**63) <= value < 2**63
        )
        return (
            allowed_types[0](value)
            if type(value) in allowed_types and not overflows
            else None
        )

    records = reference_parse_json(text)
    if not isinstance(records, list) or not all(
        isinstance(record, dict) for record in records
    ):
        return []
    return [
        (
            log_id,
            run_no,
            get_field(record, "timestamp", str),
            get_field(record, "name", str),
            get_field(record.get("params"), "feature_count", int),
            get_field(record.get("params"), "data_size", int),
            get_field(record.get("params"), "model_type", str),
            get_field(record.get("metrics"), "status", str),
            get_field(record.get("metrics"), "MAE", float, int),
            get_field(record.get("metrics"), "RMSPE", float, int),
        )
        for run_no, record in enumerate(records, start=1)
    ]


def test_strict_date_accepts_only_valid_iso_dates(spark):
    texts = [
        "2016-02-29",
        "2015-02-29",
        "2015-1-1",
        "2015",
        "2015-01-01 ",
        "2015-01-01T00",
        None,
    ]
    parsed = values(create_df(spark, "text string", texts), strict_date(F.col("text")))
    assert parsed == [date(2016, 2, 29)] + [None] * 6


def test_strict_integer_accepts_only_well_formed_values_in_range(spark):
    texts = ["-2147483648", "007", "2147483648", "+1", " 1", "1.0", "1\n", "-", ""]
    parsed = values(
        create_df(spark, "text string", texts), strict_integer(F.col("text"), "int")
    )
    assert parsed == [-(2**31), 7] + [None] * 7


def test_parse_sales_lines_matches_python_reference(spark):
    lines = with_mutations(RAW_CSV_LINES, '",,-07 a\n', 3000)
    numbered_lines = [(1, line_no, line) for line_no, line in enumerate(lines, start=2)]
    df = create_df(
        spark, "file_id bigint, line_no int, line_text string", numbered_lines
    )
    for row in parse_sales_lines(df).collect():
        fields = [row[name] for name in SALES_FIELDS] if row.verdict == "good" else None
        assert (row.verdict, fields) == reference_parse_line(
            row.line_text
        ), row.line_text


def test_first_line_is_skipped_even_if_not_a_header(spark):
    lines = create_df(
        spark,
        "file_id bigint, line_no int, line_text string",
        [(1, 1, RAW_CSV_LINES[0])],
    )
    assert values(parse_sales_lines(lines), "verdict") == ["skipped"]


def test_parse_requests_matches_python_reference(spark):
    bodies = with_mutations(REQUEST_BODIES, '{}[]",:\\-.e05 \n', 4000)
    parsed = parse_requests(
        create_df(spark, "request_id bigint, body string", enumerate(bodies))
    )
    for row in parsed.collect():
        assert (
            row.status,
            [row[f] for f in REQUEST_FIELDS],
        ) == reference_parse_request(row.body), row.body


def test_parse_log_files_matches_python_reference(spark):
    logs = list(enumerate(with_mutations(LOGS, '{}[]",:\\-.e05 \n', 3000)))
    parsed = parse_log_files(create_df(spark, "log_id bigint, log_text string", logs))
    expected = [
        run for log_id, text in logs for run in reference_parse_runs(log_id, text)
    ]
    assert [
        tuple(row) for row in parsed.orderBy("log_id", "run_no").collect()
    ] == expected
