"""Strict JSON parsing that distinguishes strings, numbers, explicit nulls and missing fields.

Fields are parsed as variants to preserve their JSON type. The `json_*` accessors return null on
a type mismatch instead of coercing the value.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNumLen": str(2**31 - 1),
}
_JSON_WHITESPACE = " \t\r\n"
_END_SENTINEL = "end_of_text"
_CORRUPT_RECORD_COLUMN = "unread_text"


def json_object(text: Column, members: str) -> Column:
    """Parse exactly one JSON object with the DDL schema `members`; return null for other input."""
    return _parse_objects(text, members, count=1)[0]


def json_object_array(text: Column, members: str) -> Column:
    """Parse exactly one non-empty array of objects with DDL schema `members`; otherwise null."""
    trimmed = F.btrim(text, F.lit(_JSON_WHITESPACE))
    body = trimmed.substr(F.lit(2), F.length(trimmed) - 2)
    return F.when(
        trimmed.startswith("[") & trimmed.endswith("]"), _parse_objects(body, members)
    )


def has_invalid_field(
    text: Column, parsed: Column, field_names: Sequence[str]
) -> Column:
    """Check whether any named field of the JSON object `text` is nested or a malformed string.

    The parser skips fields it cannot convert to a variant, so in `parsed` they appear missing or
    take the value of an earlier duplicate key. Input that may be affected is parsed a second time.
    """

    def has_parse_error(raw: Column) -> Column:
        nested_checks = (
            raw[name].rlike(r"^[\[{]")
            & ~raw[name].eqNullSafe(json_string(parsed[name]))
            for name in field_names
        )
        return F.coalesce(
            reduce(or_, nested_checks, raw[_CORRUPT_RECORD_COLUMN].isNotNull()),
            F.lit(False),
        )

    schema = ", ".join(
        f"{name} string" for name in (*field_names, _CORRUPT_RECORD_COLUMN)
    )
    raw_fields = F.from_json(
        text,
        schema,
        _STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN},
    )
    needs_reparse = text.like("%{%{%") | text.rlike(r"[\\\x00-\x1F]")
    return needs_reparse & F.exists(F.array(raw_fields), has_parse_error)


def json_string(variant: Column) -> Column:
    """Extract the decoded value of a JSON string."""
    return F.when(F.schema_of_variant(variant) == "STRING", variant.cast("string"))


def json_integer(variant: Column) -> Column:
    """Extract a JSON number that has no fraction or exponent and fits in 64 bits."""
    return F.when(F.schema_of_variant(variant) == "BIGINT", variant.try_cast("bigint"))


def json_number(variant: Column) -> Column:
    """Extract any JSON number as a double."""
    type_name = F.substring_index(F.schema_of_variant(variant), "(", 1)
    return F.when(
        type_name.isin("BIGINT", "DECIMAL", "DOUBLE"), variant.try_cast("double")
    )


def _parse_objects(text: Column, members: str, count: int | None = None) -> Column:
    """Parse comma-separated JSON objects; return null if `text` contains anything else.

    Spark's parser ignores trailing content after the first complete value. An appended sentinel
    object verifies that the whole input was consumed. It holds a hash of the input, so the input
    cannot forge it.
    """
    checksum = F.xxhash64(text)
    with_sentinel = F.concat(
        F.lit("["),
        text,
        F.lit(f',{{"{_END_SENTINEL}":'),
        checksum.cast("string"),
        F.lit("}]"),
    )

    def strip_sentinel(objects: Column) -> Column:
        size = F.size(objects) - 1
        is_valid = (F.get(objects, size)[_END_SENTINEL] == checksum) & ~F.exists(
            objects, F.isnull
        )
        if count is not None:
            is_valid &= size == count
        return F.when(is_valid, F.slice(objects, 1, size))

    parsed = F.from_json(
        with_sentinel,
        f"array<struct<{members}, {_END_SENTINEL} bigint>>",
        _STRICT_JSON_OPTIONS,
    )
    # Bind the result to a lambda variable so repeated uses in `strip_sentinel` do not reparse it.
    return F.transform(F.array(parsed), strip_sentinel)[0]
