"""Parse and validate the lines of delivered CSV sales files."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.errors import UnknownDataSetError
from tillcast.functions.text import (
    csv_fields,
    csv_value,
    evaluated_once,
    strict_date,
    strict_integer,
)
from tillcast.sizing import repartition_if_small
from tillcast.workspace import cached

# CSV field names and data types, in file order.
SALES_FIELDS = {
    "store_id": "bigint",
    "day_of_week": "int",
    "sale_date": "date",
    "sales_amount": "bigint",
    "customers": "int",
    "is_open": "int",
    "promo": "int",
    "state_holiday": "string",
    "school_holiday": "int",
}
REQUIRED_FIELDS = ("store_id", "sale_date")

# Fast path: most lines contain only simple values. A single regex match confirms that a line can
# be split on commas and cast directly.
_PLAIN_NUMBER_PATTERN = r'(?:"[0-9]*+"|[0-9]*+)'
_PLAIN_FIELD_PATTERNS = {
    "date": "[1-9][0-9]{3}-[0-9]{2}-[0-9]{2}",
    "string": r'(?:"\w*+"|\w*+)',
}
_PLAIN_LINE = ",".join(
    _PLAIN_FIELD_PATTERNS.get(dtype, _PLAIN_NUMBER_PATTERN)
    for dtype in SALES_FIELDS.values()
)

REJECTION_REASONS = ("bad_shape", "bad_key", "bad_value")
PARSE_STATUSES = ("skipped", *REJECTION_REASONS, "good")


def parse_sales_lines(lines: DataFrame) -> DataFrame:
    """Add the typed sales fields and a `verdict` column with the first matching parse status.

    - skipped: the header (line 1), or a null or empty line
    - bad_shape: not exactly nine fields, or malformed quoting
    - bad_key: missing or invalid store or date
    - bad_value: another numeric field is neither empty nor a valid integer of its type
    - good

    Spark's CSV reader is too permissive for this: it accepts malformed quoting and dates.
    """
    line = F.col("line_text")
    is_plain = F.col("is_plain")
    fields = F.when(is_plain, F.split(line, ",")).otherwise(
        csv_fields(line, len(SALES_FIELDS))
    )
    tokenized = (
        repartition_if_small(lines)
        .withColumn("is_plain", evaluated_once(line.rlike(rf"\A{_PLAIN_LINE}\z")))
        .withColumn("fields", evaluated_once(fields))
    )
    raw_cols = {
        f"{name}_text": csv_value(F.col("fields")[i])
        for i, name in enumerate(SALES_FIELDS)
    }
    typed_cols = {
        n: _cast_field(F.col(f"{n}_text"), dtype, is_plain)
        for n, dtype in SALES_FIELDS.items()
    }

    missing_key = reduce(or_, map(F.isnull, REQUIRED_FIELDS))
    cast_failed = reduce(
        or_, (F.isnull(name) & F.isnotnull(f"{name}_text") for name in typed_cols)
    )
    status = (
        F.when((F.col("line_no") == 1) | line.isNull() | (line == ""), "skipped")
        .when(F.isnull("fields"), "bad_shape")
        .when(missing_key, "bad_key")
        .when(cast_failed, "bad_value")
        .otherwise("good")
    )
    parsed = tokenized
    # The `inline` generators split up the generated code, which is too large for the JVM to
    # compile as a single method.
    for columns in (raw_cols, typed_cols):
        struct_col = F.struct(*(value.alias(name) for name, value in columns.items()))
        parsed = parsed.select("*", F.inline(F.array(struct_col)))
    return parsed.select(
        *lines.columns, *typed_cols, evaluated_once(status).alias("verdict")
    )


@contextmanager
def good_and_rejected(parsed: DataFrame) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the valid lines to load and the rejected lines to quarantine.

    Within the context, both share one cached parse. Both include the file id, line number and
    `received_at`. Valid lines have the sales fields; rejected ones have the raw text and `verdict`.
    """
    is_valid = F.col("verdict") == "good"
    is_rejected = F.col("verdict").isin(*REJECTION_REASONS)
    with cached(
        parsed.withColumn("line_text", F.when(is_rejected, F.col("line_text")))
    ) as lines:
        yield (
            lines.filter(is_valid).select(
                "file_id", "line_no", *SALES_FIELDS, "received_at"
            ),
            lines.filter(is_rejected).drop(*SALES_FIELDS),
        )


_PARSERS = {"store_sales": parse_sales_lines}


def get_parser(data_set: str) -> Callable[[DataFrame], DataFrame]:
    """Return the line parser whose registered name appears in `data_set` (case-insensitive)."""
    for name, parser in _PARSERS.items():
        if name in data_set.casefold():
            return parser
    raise UnknownDataSetError(
        f"Unknown data set {data_set!r}; known: {', '.join(_PARSERS)}"
    )


def _cast_field(text: Column, kind: str, is_plain: Column) -> Column:
    if kind == "string":
        return text
    validated = strict_date(text) if kind == "date" else strict_integer(text, kind)
    return F.when(is_plain, text.try_cast(kind)).otherwise(validated)
