"""Helpers that build small tables and compare results."""

import os
import re
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime, time, timedelta
from pathlib import Path
from typing import Any

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession

from tillcast.models.forecaster import ModelSettings
from tillcast.plain_sql import plain_sql_statements
from tillcast.sources.inputs import InputTable

SMALL_MODEL = ModelSettings(trees=2, max_depth=7)

# Disable subsampling for tiny datasets, where each tree needs every row.
UNSAMPLED_MODEL = ModelSettings(trees=2, max_depth=4, row_share=1.0, column_share=1.0)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<float>": pa.list_(pa.float32()),
}


def get_sample_data_dir(scale: str) -> str:
    """The folder of the sample tables at a scale such as 'sf0.001'."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables")
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def create_df(spark: SparkSession, schema: str, rows: Iterable[Any]) -> DataFrame:
    """Create a multi-partition DataFrame from tuples, or from scalars for a single column."""
    column_names = [column.split()[0] for column in schema.split(", ")]
    tuples = (row if len(column_names) > 1 else (row,) for row in rows)
    records = [dict(zip(column_names, row)) for row in tuples]
    return spark.createDataFrame(_arrow_table(schema, records), schema)


def values(df: DataFrame, column: Column | str) -> list[Any]:
    """Collect the values of one column or expression, in row order."""
    return [value for (value,) in df.select(column).collect()]


def make_sales_report(row_id: int, day: date | str, **overrides: Any) -> dict[str, Any]:
    """Build a default sales report for store 1, received that evening, and apply `overrides`."""
    day = date.fromisoformat(day) if isinstance(day, str) else day
    return {
        "row_id": row_id,
        "store_id": 1,
        "day_of_week": day.isoweekday(),
        "sale_date": day,
        "sales_amount": 1000,
        "customers": 100,
        "is_open": 1,
        "promo": 0,
        "state_holiday": "0",
        "school_holiday": 0,
        "received_at": datetime.combine(day, time(22)),
        **overrides,
    }


def consecutive_dates(start: str, count: int) -> list[date]:
    """Return `count` consecutive dates beginning at `start`."""
    return [date.fromisoformat(start) + timedelta(offset) for offset in range(count)]


def append_parquet_file(
    data_dir: Path | str, table: InputTable, records: Iterable[Mapping[str, Any]]
) -> None:
    """Append a Parquet file to a table, offsetting its mtime so streams read in append order."""
    table_dir = Path(table.path(str(data_dir)))
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    file_path = table_dir / f"part-{file_index}.parquet"
    pq.write_table(_arrow_table(table.schema, records), file_path)
    os.utime(
        file_path, (file_path.stat().st_atime, file_path.stat().st_mtime + file_index)
    )


def read_records(data_dir: str, table: InputTable) -> list[dict[str, Any]]:
    """Read all rows of an input table as dicts."""
    return pq.read_table(table.path(data_dir)).to_pylist()


def run_sql(statement: str, data_dir: Path | str) -> pa.Table:
    """Run a DuckDB statement against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            if re.search(rf"\b{table_path.stem}\b", statement):
                connection.register(table_path.stem, pq.read_table(table_path))
        return connection.sql(statement).to_arrow_table()


def read_pandas_table(data_dir: str, table: InputTable) -> pd.DataFrame:
    """Read an input table as a pandas DataFrame."""
    return pq.read_table(table.path(data_dir)).to_pandas()


def run_reference_sql(job_name: str, data_dir: str) -> pd.DataFrame:
    """Run a job's reference SQL and return the result as a pandas DataFrame."""
    return run_sql(plain_sql_statements()[job_name], data_dir).to_pandas()


def assert_matches_sql(
    result_df: DataFrame, statement: str, data_dir: Path | str
) -> None:
    """Assert that a DataFrame has the same columns, types and rows as the SQL result."""
    assert_same_rows(result_df.toArrow(), run_sql(statement, data_dir))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that rows are equal in any order, comparing floats with a tolerance."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in fields_floats_last:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {field.name}"
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=field.name
            )
        else:
            assert actual_col.equals(expected_col), f"values differ in {field.name}"


@contextmanager
def settings_changed(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key) for key in changes}
    try:
        for key, value in changes.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _arrow_table(schema: str, records: Iterable[Mapping[str, Any]]) -> pa.Table:
    columns = (column.split() for column in schema.split(", "))
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[type_name]) for name, type_name in columns]
    )
    return pa.Table.from_pylist(list(records), arrow_schema)
