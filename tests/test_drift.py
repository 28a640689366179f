"""Tests for drift detection on histories small enough to verify by hand."""

from datetime import date, timedelta

import pytest

from tests.support import (
    append_parquet_file,
    consecutive_dates,
    create_df,
    make_sales_report,
    values,
)
from tillcast.errors import InvalidInputError
from tillcast.models.retraining import RefitPolicy, plan_refits
from tillcast.operators import drift
from tillcast.operators.drift import ReplayConfig
from tillcast.plans.monitoring import drift_against_saved_baseline
from tillcast.sources.inputs import DAILY_SALES
from tillcast.sources.outputs import Table, find_version
from tillcast.workspace import create_small_dataframe

TUESDAY = date(2014, 1, 7)


def make_weekly_history(spark, promo_counts, **first_week_overrides):
    """Build ten reports per Tuesday, with `promo_counts[week]` of them on promotion."""
    reports = [
        make_sales_report(
            10 * week + n, TUESDAY + timedelta(weeks=week), promo=int(n < promo_count)
        )
        | ({} if week else first_week_overrides)
        for week, promo_count in enumerate(promo_counts)
        for n in range(10)
    ]
    return create_small_dataframe(spark, reports, DAILY_SALES.schema)


def collect_drift_flags(checks_df):
    return values(checks_df.orderBy("window_start"), "drifted")


def test_no_drift_when_change_equals_threshold(spark):
    checks_df = drift.check_windows(
        make_weekly_history(spark, [5, 6, 4, 7, 3, 5]), ReplayConfig()
    )
    assert collect_drift_flags(checks_df) == [False, False, False, True, True, False]


def test_no_drift_when_baseline_is_zero(spark):
    assert (
        collect_drift_flags(
            drift.check_windows(make_weekly_history(spark, [0, 10]), ReplayConfig())
        )
        == [False] * 2
    )


def test_no_drift_when_first_window_has_no_trading_days(spark):
    history_df = make_weekly_history(spark, [5, 5, 10], is_open=0)
    assert (
        collect_drift_flags(drift.check_windows(history_df, ReplayConfig()))
        == [False] * 3
    )


def test_baseline_is_first_replay_window(spark):
    config = ReplayConfig(start=TUESDAY + timedelta(1), threshold=0.1)
    history_df = make_weekly_history(spark, [1, 5, 6, 5])
    assert collect_drift_flags(drift.check_windows(history_df, config)) == [
        False,
        True,
        False,
    ]


def test_last_window_is_not_truncated_and_empty_windows_are_skipped(spark):
    days = [
        day for day in consecutive_dates("2014-01-01", 30) if not 8 <= day.day <= 12
    ]
    history_df = create_small_dataframe(
        spark, [make_sales_report(day.day, day) for day in days], DAILY_SALES.schema
    )
    config = ReplayConfig(date(2014, 1, 3), date(2014, 1, 19), window_days=5)
    windows = (
        drift.window_statistics(config.windowed(history_df))
        .orderBy("window_start")
        .collect()
    )
    assert [(w.window_start.day, w.row_count) for w in windows] == [
        (3, 5),
        (13, 5),
        (18, 5),
    ]


def test_rebaselines_after_each_drift(spark):
    history_df = make_weekly_history(spark, [5, 6, 8, 9, 5])
    checks = (
        drift.check_with_rebaseline(history_df, ReplayConfig())
        .orderBy("window_start")
        .collect()
    )
    assert [
        (c.drifted, (c.base_start - TUESDAY).days // 7, c.drift_count) for c in checks
    ] == [
        (False, 0, 0),
        (False, 0, 0),
        (True, 0, 1),
        (False, 2, 1),
        (True, 2, 2),
    ]


@pytest.mark.parametrize(
    ("policy", "row_ids"),
    [
        (RefitPolicy(rows=2), [{18, 19}, {28, 29}]),
        (RefitPolicy(rows=2, oldest=True), [{0, 1}, {0, 1}]),
        (RefitPolicy(rows=2, rebaseline=True), [{18, 19}]),
    ],
)
def test_policy_determines_refits_for_sustained_drift(spark, policy, row_ids):
    history_df = make_weekly_history(spark, [5, 5, 9, 9])
    _, filters = plan_refits(history_df, ReplayConfig(), policy)
    assert [
        set(values(history_df.filter(predicate), "row_id"))
        for predicate in filters.values()
    ] == row_ids


def test_replay_config_rejects_zero_day_window():
    with pytest.raises(ValueError, match="at least a day"):
        ReplayConfig(window_days=0)


def test_batch_drift_compares_selected_features_to_baseline(spark):
    batch_df = create_df(
        spark, "price int, size int, other int", [(11, 1, 0), (13, 5, 0)]
    )
    baseline_df = create_df(
        spark, "feature string, base_mean double", [("price", 10.0), ("size", 2.0)]
    )
    checks = (
        drift.check_batch_drift(batch_df, baseline_df, ["price", "size"])
        .orderBy("feature")
        .collect()
    )
    actual = [(c.batch_mean, c.rel_change, c.drifted, c.batch_drifted) for c in checks]
    assert actual == [(12, 0.2, False, True), (3, 0.5, True, True)]
    for feature, missing_from in (("other", "baseline"), ("absent", "batch")):
        with pytest.raises(
            InvalidInputError, match=f"{missing_from} has no feature {feature}"
        ):
            drift.check_batch_drift(batch_df, baseline_df, [feature])


def test_saved_baseline_is_read_but_not_overwritten(spark, data_dir, output):
    schema = "feature string, base_mean double, base_std double"
    Table(spark, output).replace(create_df(spark, schema, [("customers", 50.0, 1.0)]))
    append_parquet_file(
        data_dir,
        DAILY_SALES,
        [make_sales_report(1, "2013-12-01"), make_sales_report(2, "2014-01-02")],
    )
    job = drift_against_saved_baseline
    (check,) = job(
        spark, data_dir, features=["customers"], saved_baseline=output
    ).collect()
    assert tuple(check) == (date(2014, 1, 1), "customers", 50, 1, 100, 1, True)
    assert find_version(spark, output).number == 1
