"""Strict parsing of dates, integers and CSV lines. Invalid input returns null and never raises."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_INTEGER = r"\A-?[0-9]+\z"

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_CSV_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def strict_date(text: Column) -> Column:
    """Parse `text` strictly as YYYY-MM-DD; a plain cast would also accept '2015-1'."""
    return F.when(text.rlike(_ISO_DATE), text.try_cast("date"))


def strict_integer(text: Column, data_type: DataType | str) -> Column:
    """Parse ASCII digits with an optional minus sign as `data_type`; null on overflow."""
    return F.when(text.rlike(_INTEGER), text.try_cast(data_type))


def csv_fields(line: Column, field_count: int) -> Column:
    """Split a CSV line into fields, keeping quotes; null on bad quoting or a wrong field count."""
    is_well_formed = line.rlike(
        rf"\A{_CSV_FIELD}(?:,{_CSV_FIELD}){{{field_count - 1}}}\z"
    )
    fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(f"({_CSV_FIELD}),"))
    return F.when(is_well_formed, fields)


def csv_value(field: Column) -> Column:
    """Unquote a field from `csv_fields`. Empty fields, quoted or not, become null."""
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def evaluated_once(value: Column) -> Column:
    """Wrap an expensive, reused expression in a single-row generator so it is evaluated once.

    Predicate pushdown through a projection inlines the projected expression at every reference,
    which would parse the same text repeatedly. Spark does not push down filters on a generator's
    output.
    """
    return F.explode(F.array(value))
