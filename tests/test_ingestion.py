"""Tests for raw file imports, sales file ingestion and input validation, using synthetic data."""

import os
from datetime import date, datetime, timezone
from pathlib import Path

import pytest

from tests.support import (
    append_parquet_file,
    assert_same_rows,
    make_sales_report,
    settings_changed,
    values,
)
from tillcast.errors import InvalidInputError, MissingInputError, UnknownDataSetError
from tillcast.plans import exploration, ingestion
from tillcast.plans.forecasting import validate_requests
from tillcast.plans.quality import validate_sales_history
from tillcast.sources.inputs import DAILY_SALES, SALES_FILE_LINES, STORE_PROFILES
from tillcast.sources.outputs import Table
from tillcast.sources.sales_files import SALES_FIELDS


def test_import_export_maps_columns_by_header(spark, tmp_path, data_dir):
    sales_path = tmp_path / "sales.csv"
    stores_path = tmp_path / "stores.csv"
    sales_path.write_text(
        '"Store","Date","DayOfWeek","Sales","Customers","Open","Promo","StateHoliday"\n'
        '8,2015-03-02,1,4100,390,1,1,"0"\n'
        '9,2015-03-01,7,0,0,,0,"a"\n'
    )
    stores_path.write_text(
        "Store,Manager,StoreType,CompetitionOpenSinceYear\n8,nobody,c,2008.0\n"
    )
    exported_at = datetime(2015, 3, 3, 6, tzinfo=timezone.utc)
    os.utime(sales_path, (0, exported_at.timestamp()))

    history_df = ingestion.import_export(
        spark, data_dir, "Daily_Sales", str(sales_path)
    )
    profiles_df = ingestion.import_export(
        spark, data_dir, "store_profiles", str(stores_path)
    )
    received_at = exported_at.replace(tzinfo=None)
    assert [tuple(row) for row in history_df.collect()] == [
        (1, 8, 1, date(2015, 3, 2), 4100, 390, 1, 1, "0", None, received_at),
        (2, 9, 7, date(2015, 3, 1), 0, 0, None, 0, "a", None, received_at),
    ]
    assert tuple(profiles_df.first()) == (8, "c", None, None, None, 2008)


def test_import_export_rejects_missing_key_column_or_unknown_table(
    spark, tmp_path, data_dir
):
    export_path = tmp_path / "sales.csv"
    export_path.write_text("Store,Sales\n1,5\n")
    with pytest.raises(InvalidInputError, match="sale_date"):
        ingestion.import_export(spark, data_dir, "daily_sales", str(export_path))
    with pytest.raises(UnknownDataSetError):
        ingestion.import_export(spark, data_dir, "weather", str(export_path))


def test_import_deliveries_preserves_line_numbers_across_file_splits(
    spark, tmp_path, data_dir
):
    inbox_dir = tmp_path / "inbox"
    inbox_dir.mkdir()
    files = {
        "long.csv": [f"line {n}" if n % 9 else "" for n in range(1, 400)],
        "short.csv": ["1"],
    }
    for name, lines in files.items():
        (inbox_dir / name).write_text("\r\n".join(lines))
        with settings_changed(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
            lines_df = ingestion.import_deliveries(spark, data_dir, str(inbox_dir))
    actual = sorted(
        map(tuple, lines_df.select("file_name", "line_no", "line_text").collect())
    )
    assert actual == [
        (name, *line) for name in files for line in enumerate(files[name], start=1)
    ]


def test_every_line_is_loaded_quarantined_or_skipped_after_rerun(
    spark, awkward, output
):
    for data_set in ("store_sales", "Northern STORE_SALES"):
        ingestion.ingest_sales_files(spark, awkward, data_set=data_set, output=output)
    lines_df = SALES_FILE_LINES.read(spark, awkward)
    loaded_df, quarantined_df = (
        Table(spark, f"{output}/{name}").read() for name in ("sales", "quarantine")
    )
    skipped_df = lines_df.filter("line_no = 1 OR coalesce(line_text, '') = ''")
    assert (
        loaded_df.count() + quarantined_df.count() + skipped_df.count()
        == lines_df.count()
    )
    assert quarantined_df.join(
        lines_df, ["file_id", "line_no", "line_text"], "left_anti"
    ).isEmpty()


def test_ingest_rejects_unknown_data_set(spark, awkward):
    with pytest.raises(UnknownDataSetError, match="weather"):
        ingestion.ingest_sales_files(spark, awkward, data_set="weather")


def test_ingest_skips_enrichment_without_store_profiles(
    spark, awkward, data_dir, caplog
):
    sales_df = ingestion.ingest_sales_files(spark, awkward, stores_dir=data_dir)
    assert sales_df.columns == ["file_id", "line_no", *SALES_FIELDS]
    assert "No store profiles" in caplog.text


def test_merge_upserts_only_newer_records_and_is_idempotent(spark, data_dir, output):
    reported_at = datetime(2015, 2, 1)
    days = ["2015-01-01", "2015-01-02", "2015-01-03"]
    history = [
        make_sales_report(row_id, day, received_at=reported_at)
        for row_id, day in enumerate(days)
    ]
    append_parquet_file(data_dir, DAILY_SALES, history)

    def append_sales_file(file_id, received_at, *day_amounts):
        csv_lines = [f"1,1,{day},{amount},1,1,0,0,0" for day, amount in day_amounts]
        file_metadata = {
            "file_id": file_id,
            "file_name": "f.csv",
            "received_at": received_at,
        }
        rows = [
            {**file_metadata, "line_no": line_no, "line_text": text}
            for line_no, text in enumerate(csv_lines, 2)
        ]
        append_parquet_file(data_dir, SALES_FILE_LINES, rows)

    def run_merge():
        merged_df = ingestion.merge_sales_files(spark, data_dir, output=output).orderBy(
            "sale_date"
        )
        return [(row.sales_amount, row.outcome) for row in merged_df.collect()]

    append_sales_file(
        1, reported_at, (days[0], 1), ("2014-12-31", 2), ("2014-12-31", 3)
    )
    assert run_merge() == [
        (3, "inserted"),
        (1000, "kept"),
        (1000, "kept"),
        (1000, "kept"),
    ]
    append_sales_file(2, datetime(2015, 2, 2), (days[1], ""))
    expected = [(3, "inserted"), (1000, "kept"), (None, "updated"), (1000, "kept")]
    assert run_merge() == expected
    assert run_merge() == expected


def test_invalid_requests_are_quarantined_with_raw_body(spark, awkward, output):
    statuses = values(validate_requests(spark, awkward, output=output), "status")
    quarantined_df = Table(spark, f"{output}/quarantine").read()
    assert quarantined_df.count() == len(statuses) - statuses.count("ok")
    bad_date_bodies = values(quarantined_df.filter("status = 'bad_date'"), "body")
    assert bad_date_bodies == ['{"Store": 1, "Date": "2015-02-30"}']


def test_explore_sales_history_writes_all_tables(spark, awkward, output):
    exploration.explore_sales_history(spark, awkward, output=output)
    for name, job in [
        ("histograms", exploration.sales_histograms),
        ("promo_boxes", exploration.promo_box_stats),
        ("competition_sample", exploration.competition_sample),
    ]:
        assert_same_rows(Table(spark, f"{output}/{name}").read(), job(spark, awkward))


def test_validation_fails_on_missing_input_unreadable_file_or_schema_mismatch(
    spark, tmp_path, data_dir
):
    with pytest.raises(MissingInputError, match="daily_sales"):
        validate_sales_history(spark, data_dir)

    append_parquet_file(data_dir, DAILY_SALES, [make_sales_report(1, "2015-01-01")])
    Path(STORE_PROFILES.path(data_dir)).write_text("not Parquet")
    with pytest.raises(InvalidInputError, match="cannot be read"):
        validate_sales_history(spark, data_dir)

    invalid_schema_df = DAILY_SALES.read(spark, data_dir).selectExpr(
        "string(row_id) AS row_id"
    )
    invalid_schema_df.write.parquet(DAILY_SALES.path(str(tmp_path)))
    with pytest.raises(
        InvalidInputError, match="row_id should be bigint but is string"
    ):
        validate_sales_history(spark, str(tmp_path))


def test_read_handles_glob_characters_in_directory_name(spark, tmp_path):
    input_dir = str(tmp_path / "sales [2015]")
    append_parquet_file(input_dir, DAILY_SALES, [make_sales_report(1, "2015-01-01")])
    assert DAILY_SALES.read(spark, input_dir).count() == 1


def test_row_ids_follow_path_and_line_order_regardless_of_file_size(
    spark, tmp_path, data_dir
):
    store_ids_by_file = {
        "a.csv": range(1, 2),
        "b.csv": range(2, 300),
        "c.csv": range(300, 310),
    }
    for name, store_ids in store_ids_by_file.items():
        (tmp_path / name).write_text(
            "Store,Date\n" + "".join(f"{n},2015-01-01\n" for n in store_ids)
        )
    with settings_changed(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        history_df = ingestion.import_export(
            spark, data_dir, "daily_sales", f"{tmp_path}/*.csv"
        )
    assert dict(history_df.select("row_id", "store_id").collect()) == {
        n: n for n in range(1, 310)
    }


def test_import_export_supports_multiline_quoted_values(spark, tmp_path, data_dir):
    export_path = tmp_path / "sales.csv"
    export_path.write_text(
        'Store,Date,StateHoliday\n1,2015-01-01,"a\nb"\n2,2015-01-01,c\n'
    )
    history_df = ingestion.import_export(
        spark, data_dir, "daily_sales", str(export_path), multi_line=True
    )
    assert dict(history_df.select("row_id", "state_holiday").collect()) == {
        1: "a\nb",
        2: "c",
    }
