"""Tests for streaming retraining on drift, using four stores that all run promotions in week 3."""

import json
from dataclasses import replace
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from tests.support import (
    UNSAMPLED_MODEL,
    append_parquet_file,
    assert_same_rows,
    consecutive_dates,
    make_sales_report,
    values,
)
from tillcast.models import evaluation
from tillcast.models.forecaster import Forecaster
from tillcast.sources.inputs import DAILY_SALES, FORECAST_REQUESTS, STORE_PROFILES
from tillcast.sources.outputs import Table, find_version
from tillcast.streaming.live_loop import (
    evaluate_served_forecasts,
    stream_retrain_on_drift,
)
from tillcast.streaming.runner import AVAILABLE_NOW, Pace

START = date(2014, 1, 2)


def make_daily_reports(start_date, num_days, num_promo_stores, sales_amount):
    return [
        make_sales_report(
            day.toordinal() * 4 + store_id,
            day,
            store_id=store_id,
            sales_amount=sales_amount,
        )
        | {"promo": int(store_id < num_promo_stores)}
        for day in consecutive_dates(start_date, num_days)
        for store_id in range(4)
    ]


# Drift occurs in the weekly window starting Jan 16, which closes at the start of Jan 24.
FILES = [
    make_daily_reports("2014-01-02", 3, 2, 1000),
    make_daily_reports("2014-01-05", 11, 2, 1000),
    make_daily_reports("2014-01-16", 7, 4, 3000),
    make_daily_reports("2014-01-23", 10, 2, 1000),
]


def make_request(received_day, forecast_date="2014-01-20", promo=1):
    body = json.dumps({"Store": 1, "Date": forecast_date, "Promo": promo})
    return {
        "request_id": received_day,
        "received_at": datetime(2014, 1, received_day),
        "body": body,
    }


def run(
    spark,
    base_dir,
    report_files=(),
    requests=(),
    pace=AVAILABLE_NOW,
    settings=UNSAMPLED_MODEL,
):
    append_parquet_file(base_dir, STORE_PROFILES, [])
    append_parquet_file(base_dir, FORECAST_REQUESTS, requests)
    for reports in report_files:
        append_parquet_file(base_dir, DAILY_SALES, reports)
    options = {
        "start": START,
        "settings": settings,
        "output": f"{base_dir}/loop",
        "pace": pace,
    }
    return stream_retrain_on_drift(spark, str(base_dir), **options).orderBy(
        "request_id"
    )


def read_drift_checks(spark, base_dir):
    checks_df = Table(spark, f"{base_dir}/loop/checks").read()
    return checks_df.drop("model_version").orderBy("window_start")


@pytest.fixture(scope="module")
def requests():
    return [
        make_request(9),
        make_request(10),
        make_request(11, "2014-01-17", promo=0),
        make_request(23),
        make_request(24),
    ]


@pytest.fixture(scope="module")
def backlog(spark, tmp_path_factory, requests):
    base_dir = tmp_path_factory.mktemp("backlog")
    return base_dir, run(spark, base_dir, FILES, requests)


def test_request_uses_latest_model_as_of_request_time_if_any(spark, backlog):
    base_dir, responses_df = backlog
    assert values(responses_df, "status") == ["no_model"] + ["success"] * 4
    assert values(responses_df, "model_from") == [
        None,
        START,
        START,
        START,
        date(2014, 1, 16),
    ]
    assert values(responses_df, "predicted") == pytest.approx(
        [None, 1000, 1000, 1000, 3000]
    )
    drift_results = [
        (check.drifted, check.train_rows)
        for check in read_drift_checks(spark, base_dir).collect()
    ]
    assert drift_results == [(False, 32), (False, None), (True, 88), (False, None)]


@pytest.mark.parametrize(
    ("before", "after", "fits"), [([0, 1], [2, 3], 2), ([3, 1], [2, 0], 9)]
)
def test_results_are_independent_of_file_order_and_restart(
    spark, tmp_path, backlog, requests, before, after, fits
):
    single_file_trigger = Pace(files_per_batch=1)
    run(spark, tmp_path, [FILES[i] for i in before], requests[:1], single_file_trigger)
    responses_df = run(
        spark, tmp_path, [FILES[i] for i in after], requests, single_file_trigger
    )
    assert_same_rows(
        read_drift_checks(spark, tmp_path), read_drift_checks(spark, backlog[0])
    )
    assert_same_rows(
        responses_df.drop("model_version"), backlog[1].drop("model_version")
    )
    assert find_version(spark, f"{tmp_path}/loop/models").number == fits


def test_training_uses_all_available_reports(spark, tmp_path):
    reports = [make_sales_report(row_id, START) for row_id in range(100_500)]
    stump_settings = replace(UNSAMPLED_MODEL, trees=1, max_depth=1)
    run(
        spark,
        tmp_path,
        [reports, [make_sales_report(-1, "2014-01-10")]],
        settings=stump_settings,
    )
    assert Forecaster.load(spark, f"{tmp_path}/loop/models").summary.rows == 100_500
    assert values(read_drift_checks(spark, tmp_path), "train_rows") == [100_500]


def test_served_forecasts_are_evaluated_against_later_actuals(spark, backlog):
    (weekly_metrics,) = evaluate_served_forecasts(
        spark, str(backlog[0]), f"{backlog[0]}/loop"
    ).collect()
    assert tuple(weekly_metrics)[:4] == (START, date(2014, 1, 16), 2, 1)
    assert tuple(weekly_metrics)[4:] == pytest.approx(
        (3000, 1000, 2000, 2000**2, 200 / 3, 200 / 3)
    )


def test_reports_are_stored_unchanged_with_zstd_compression(spark, backlog):
    base_dir, _ = backlog
    stored_df = Table(spark, f"{base_dir}/loop/reports").read()
    assert_same_rows(stored_df, DAILY_SALES.read(spark, str(base_dir)))
    part_files = (base_dir / "loop/reports").rglob("*.parquet")
    assert {
        pq.read_metadata(path).row_group(0).column(0).compression for path in part_files
    } == {"ZSTD"}


def test_actuals_are_filtered_to_requested_keys_before_join(
    spark, backlog, monkeypatch
):
    lookup_keys = []
    original_join_lookup = evaluation.join_lookup

    def spy_join_lookup(responses_df, actuals_df, *args, **kwargs):
        lookup_keys.extend(
            (row.store_id, row.forecast_date.day) for row in actuals_df.collect()
        )
        return original_join_lookup(responses_df, actuals_df, *args, **kwargs)

    monkeypatch.setattr(evaluation, "join_lookup", spy_join_lookup)
    evaluate_served_forecasts(spark, str(backlog[0]), f"{backlog[0]}/loop")
    assert sorted(lookup_keys) == [(1, 17), (1, 20)]
