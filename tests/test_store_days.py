"""Tests for deduplicating store-days across the full history without a row-level shuffle."""

import random
from datetime import datetime

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.support import (
    append_parquet_file,
    assert_same_rows,
    consecutive_dates,
    create_df,
    physical_plan,
    make_sales_report,
)
from tillcast.operators import store_days
from tillcast.operators.cleaning import STORE_DAY_KEYS
from tillcast.operators.ranking import latest_per_key
from tillcast.plans.ingestion import merge_sales_files
from tillcast.sources.inputs import DAILY_SALES, SALES_FILE_LINES


def test_deduplication_matches_latest_per_key_with_nulls_and_ties(spark, monkeypatch):
    monkeypatch.setattr(store_days, "GROUP_ROWS", 100)
    rng = random.Random(1)
    column_values = (
        [None, -(2**63), 0, 1, 1, 1, 2**63 - 1],
        [None, *consecutive_dates("1969-12-10", 60)],
        [None, 1, 2],
        [None, "", "a", "\xe4"],
        [False, False, False, True],
    )
    schema = "store_id bigint, sale_date date, time int, note string, seen boolean"
    df = create_df(
        spark, schema, [tuple(map(rng.choice, column_values)) for _ in range(900)]
    )
    assert_same_rows(
        store_days.deduplicate_store_days(df, ["time"], mark="seen"),
        latest_per_key(df, STORE_DAY_KEYS, ["time"], seen=F.bool_or("seen")),
    )


def test_each_merge_step_shuffles_compressed_chunks_once(spark, data_dir, monkeypatch):
    append_parquet_file(
        data_dir,
        DAILY_SALES,
        [make_sales_report(1, "2015-01-01"), make_sales_report(2, "2015-01-01")],
    )
    line = {"file_id": 1, "line_no": 2, "line_text": "1,1,2015-01-02,5,1,1,0,0,0"}
    append_parquet_file(
        data_dir, SALES_FILE_LINES, [line | {"received_at": datetime(2015, 2, 1)}]
    )
    plans = []
    original_partition_by = DataFrameWriter.partitionBy

    def partition_by_spy(writer, *columns):
        plans.append(physical_plan(writer._df).partition("InMemoryRelation")[0])
        return original_partition_by(writer, *columns)

    monkeypatch.setattr(DataFrameWriter, "partitionBy", partition_by_spy)
    assert merge_sales_files(spark, data_dir).count() == 2
    assert [(plan.count("Exchange "), "MapInArrow" in plan) for plan in plans] == [
        (1, True)
    ] * 2
