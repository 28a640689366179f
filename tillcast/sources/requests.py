"""Parse the JSON bodies of forecast requests."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.json_values import (
    has_invalid_field,
    json_integer,
    json_object,
    json_string,
)
from tillcast.functions.retail import NO_HOLIDAY
from tillcast.functions.text import evaluated_once, strict_date
from tillcast.sizing import repartition_if_small

# The JSON fields of a request body. Store and Date are required.
_JSON_FIELDS = ("Store", "Date", "Promo", "StateHoliday", "SchoolHoliday")
_JSON_STRING_FIELDS = ("Date", "StateHoliday")

# Integers are limited to 18 digits.
_INTEGER_FIELDS = ("store_id", "promo", "school_holiday")
_INTEGER_PATTERN = r"\A-?[0-9]{1,18}\z"
_MAX_INTEGER = 10**18 - 1

# Fast path: most bodies are "plain", with only known fields holding simple integers and strings.
# Substring extraction is far faster than the JSON parser, which is the fallback for other bodies.
_NUMBER = r"(?:0|-?[1-9][0-9]{0,17}+)"
_WORD = r'"[0-9A-Za-z-]{0,32}+"'
_PLAIN_FIELD_PATTERN = "|".join(
    f'{name}": ?+{_WORD if name in _JSON_STRING_FIELDS else _NUMBER}'
    for name in _JSON_FIELDS
)
# Braces are hex-escaped because unbalanced ones break Spark's formatting of generated code.
_PLAIN_BODY_PATTERN = (
    rf'\A\x7B(?:"(?:{_PLAIN_FIELD_PATTERN})(?:, ?+(?=")|(?=\x7D))){{1,5}}+\x7D\z'
)

REQUEST_FIELDS = (
    "store_id",
    "forecast_date",
    "promo",
    "state_holiday",
    "school_holiday",
    "is_open",
)


def parse_requests(requests: DataFrame) -> DataFrame:
    """Parse each request body, adding a `status` and the `REQUEST_FIELDS` (null unless 'ok').

    The status is 'invalid' unless the body is a single JSON object with correctly typed fields,
    and 'bad_date' if Date is a string but not a valid YYYY-MM-DD date. Omitted optional fields
    use their defaults (no promotion, no holiday); an explicit null is invalid. The store is
    always assumed to be open.
    """
    # The JSON parser prevents whole-stage codegen, so plain bodies are parsed in a separate branch.
    df = repartition_if_small(requests)
    plain_fields = _plain_members(F.col("body"))
    plain_df = df.withColumn("plain", evaluated_once(plain_fields)).filter(
        F.isnotnull("plain")
    )
    is_valid = F.col("status") == "ok"
    fields = [F.when(is_valid, F.col(name)).alias(name) for name in REQUEST_FIELDS]
    columns = [*requests.columns, "status", *fields]
    fallback_df = _parse_json(df.filter(plain_fields.isNull()))
    return _parse_plain(plain_df).select(columns).union(fallback_df.select(columns))


def parse_distinct_requests(requests: DataFrame) -> DataFrame:
    """Parse and deduplicate requests, keeping `body` only for rejected ones.

    Duplicate requests are identical in all columns. Parsing runs first to reduce shuffle size:
    each valid request is shuffled as a few numbers instead of its raw body.
    """
    rejected_body = F.when(F.col("status") != "ok", F.col("body"))
    return parse_requests(requests).withColumn("body", rejected_body).distinct()


def _plain_members(body: Column) -> Column:
    """Extract the `_JSON_FIELDS` as an array of strings, with null for omitted fields.

    Return null if the body does not match `_PLAIN_BODY_PATTERN`.
    """

    def extract_field(name: str) -> Column:
        key = f'"{name}":'
        after_key = F.substring_index(body, key, -1)
        string_text = F.substring_index(F.substring_index(after_key, '"', 2), '"', -1)
        int_text = F.ltrim(
            F.substring_index(F.substring_index(after_key, ",", 1), "}", 1)
        )
        return F.when(
            after_key != body, string_text if name in _JSON_STRING_FIELDS else int_text
        )

    return F.when(
        body.rlike(_PLAIN_BODY_PATTERN), F.array(*map(extract_field, _JSON_FIELDS))
    )


def _parse_plain(requests: DataFrame) -> DataFrame:
    """Add request fields and status from the `plain` column produced by `_plain_members`."""

    def get_string(name: str, default: str | None) -> Column:
        return F.coalesce(F.get("plain", _JSON_FIELDS.index(name)), F.lit(default))

    def get_integer(name: str, default: int | None) -> Column:
        return F.coalesce(get_string(name, None).cast("bigint"), F.lit(default))

    return _with_fields(requests, get_integer, get_string, F.lit(False))


def _parse_json(requests: DataFrame) -> DataFrame:
    """Add request fields and status using the full JSON parser, which handles any body."""
    body = F.col("body")
    json_fields = F.col("members")
    parsed = json_object(body, ", ".join(f"{name} variant" for name in _JSON_FIELDS))
    return _with_fields(
        requests.withColumn("members", evaluated_once(parsed)),
        lambda name, default: _parse_integer(json_fields[name], default),
        lambda name, default: _parse_string(json_fields[name], default),
        has_invalid_field(body, json_fields, _JSON_FIELDS),
    )


def _with_fields(
    requests: DataFrame,
    integer: Callable[[str, int | None], Column],
    string: Callable[[str, str | None], Column],
    has_parse_error: Column,
) -> DataFrame:
    """Add the `REQUEST_FIELDS` and `status`.

    `integer` and `string` are accessors that take a JSON field name and its default value.
    """
    values = {
        "store_id": integer("Store", None),
        "date_text": string("Date", None),
        "promo": integer("Promo", 0),
        "state_holiday": string("StateHoliday", NO_HOLIDAY),
        "school_holiday": integer("SchoolHoliday", 0),
    }
    out_of_range = [
        ~F.col(name).between(-_MAX_INTEGER, _MAX_INTEGER) for name in _INTEGER_FIELDS
    ]
    status = (
        F.when(F.greatest(*map(F.isnull, values), *out_of_range), "invalid")
        .when(has_parse_error, "invalid")
        .when(F.isnull("forecast_date"), "bad_date")
        .otherwise("ok")
    )
    return (
        requests.withColumns(values)
        .withColumns(
            {"forecast_date": strict_date(F.col("date_text")), "is_open": F.lit(1)}
        )
        .withColumn("status", evaluated_once(status))
    )


def _parse_integer(field: Column, default: int | None = None) -> Column:
    """Parse an integer encoded as a JSON number or string."""
    text = json_string(field)
    value = F.coalesce(
        json_integer(field),
        F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint")),
    )
    return F.when(field.isNull(), default).otherwise(value)


def _parse_string(field: Column, default: str | None) -> Column:
    return F.when(field.isNull(), default).otherwise(json_string(field))
