"""Streams give the batch result whatever the order of arrival, the batch size and the restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    append_parquet_file,
    assert_matches_sql,
    assert_same_rows,
    consecutive_dates,
    read_records,
    make_sales_report,
    values,
)
from tillcast.plain_sql import plain_sql_statements
from tillcast.plans.forecasting import score_requests
from tillcast.sources import outputs
from tillcast.sources.inputs import (
    DAILY_SALES,
    FORECAST_REQUESTS,
    SALES_FILE_LINES,
    STORE_PROFILES,
)
from tillcast.sources.outputs import Table
from tillcast.streaming import loading, windows
from tillcast.streaming.runner import Pace
from tillcast.streaming.serving import stream_score_requests

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)


def run_with_restart(source, table, data_dir, run):
    """Deliver a table as three shuffled files, running the job after the first and the last."""
    records = read_records(source, table)
    random.Random(2).shuffle(records)
    append_parquet_file(data_dir, STORE_PROFILES, read_records(source, STORE_PROFILES))
    append_parquet_file(data_dir, table, records[0::3])
    run()
    append_parquet_file(data_dir, table, records[1::3])
    append_parquet_file(data_dir, table, records[2::3])
    return run()


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (loading.stream_ingest_sales_files, SALES_FILE_LINES),
        (loading.stream_latest_store_days, DAILY_SALES),
        (loading.stream_training_features, DAILY_SALES),
        (windows.stream_window_stats, DAILY_SALES),
        (windows.stream_on_time_windows, DAILY_SALES),
    ],
)
def test_a_stream_resumes_without_losing_or_doubling(
    spark, awkward, data_dir, output, job, table
):
    result = run_with_restart(
        awkward,
        table,
        data_dir,
        lambda: job(spark, data_dir, output=output, pace=ONE_FILE_PER_BATCH),
    )
    assert_matches_sql(result, plain_sql_statements()[job.__name__], awkward)


@pytest.mark.parametrize(
    "job", [loading.stream_ingest_sales_files, loading.stream_latest_store_days]
)
def test_a_stop_between_writing_and_committing_doubles_nothing(
    spark, awkward, output, monkeypatch, job
):
    publish = outputs.publish

    def publish_then_stop(*args, **notes):
        publish(*args, **notes)
        raise RuntimeError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(outputs, "publish", publish_then_stop)
        job(spark, awkward, output=output)
    result = job(spark, awkward, output=output)
    assert_matches_sql(result, plain_sql_statements()[job.__name__], awkward)


def test_a_report_is_late_from_the_moment_its_window_closes(spark, data_dir, output):
    arrivals = [datetime(2014, 1, 8, 23, 59), datetime(2014, 1, 9)]
    reports = [
        make_sales_report(n, "2014-01-01", received_at=at)
        for n, at in enumerate(arrivals)
    ]
    append_parquet_file(data_dir, DAILY_SALES, reports)
    (window,) = windows.stream_on_time_windows(spark, data_dir, output=output).collect()
    assert (window.on_time_rows, window.late_rows) == (1, 1)
    assert values(spark.read.parquet(f"{output}/late_reports"), "row_id") == [1]


def test_an_alert_is_raised_updated_and_withdrawn_against_a_fixed_baseline(
    spark, data_dir, output
):
    def alerts_after(*days_and_promos):
        append_parquet_file(
            data_dir,
            DAILY_SALES,
            [make_sales_report(0, day, promo=on) for day, on in days_and_promos],
        )
        alerts = windows.stream_drift_alerts(spark, data_dir, output=output).collect()
        return [(a.feature, a.trading_rows, a.base_mean, a.window_mean) for a in alerts]

    before, after = "2013-12-31", "2014-01-07"
    assert alerts_after((before, 0), (before, 1), (after, 1)) == [("promo", 1, 0.5, 1)]
    assert alerts_after((before, 1), *[(after, 0)] * 3) == [("promo", 4, 0.5, 0.25)]
    assert alerts_after((after, 1)) == []


def test_each_request_is_answered_once_and_as_in_batch(
    spark, awkward, model_dir, data_dir, output
):
    def run():
        return stream_score_requests(
            spark, data_dir, model_dir, output=output, pace=ONE_FILE_PER_BATCH
        )

    responses = run_with_restart(awkward, FORECAST_REQUESTS, data_dir, run)
    assert_same_rows(responses, score_requests(spark, awkward, model_dir))


def test_a_stream_with_an_interval_picks_up_files_until_it_is_stopped(
    spark, data_dir, output
):
    table = Table(spark, f"{output}/store_days")

    def wait_for(row_count):
        deadline = time.monotonic() + 120
        while not (table.exists() and table.read().count() == row_count):
            assert time.monotonic() < deadline
            time.sleep(0.2)

    append_parquet_file(data_dir, DAILY_SALES, [make_sales_report(1, "2015-01-01")])
    job = loading.stream_latest_store_days
    pace = Pace(interval="200 milliseconds")
    with ThreadPoolExecutor(1) as pool:
        running = pool.submit(job, spark, data_dir, output=output, pace=pace)
        try:
            wait_for(1)
            append_parquet_file(
                data_dir, DAILY_SALES, [make_sales_report(2, "2015-02-01")]
            )
            wait_for(2)
            spark.streams.active[0].processAllAvailable()
        finally:
            for query in spark.streams.active:
                query.stop()
        assert running.result().count() == 2


def test_a_late_report_rewrites_only_its_day(spark, data_dir, output):
    def files_after(reports):
        append_parquet_file(data_dir, DAILY_SALES, reports)
        return set(
            loading.stream_latest_store_days(
                spark, data_dir, output=output
            ).inputFiles()
        )

    before = files_after(
        [
            make_sales_report(n, day)
            for n, day in enumerate(consecutive_dates("2015-01-01", 5))
        ]
    )
    (rewritten,) = files_after([make_sales_report(9, "2015-01-02")]) - before
    assert "2015-01-02" in rewritten
