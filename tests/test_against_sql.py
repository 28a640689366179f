"""Tests that every job with an exact SQL equivalent matches its reference SQL."""

import pytest

from tests.support import assert_matches_sql, get_sample_data_dir
from tillcast.jobs import all_jobs
from tillcast.plain_sql import plain_sql_statements

JOBS = all_jobs()
STATEMENTS = plain_sql_statements()


@pytest.mark.parametrize("name", STATEMENTS)
@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_job_matches_reference_sql(spark, request, tables, name):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(JOBS[name](spark, data_dir), STATEMENTS[name], data_dir)


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize(
    "name",
    [
        "benchmark_submission",
        "build_training_features",
        "country_sales_with_holidays",
        "numeric_summary",
        "promo_box_stats",
        "residual_histogram",
        "retrain_plan",
        "stream_window_stats",
    ],
)
def test_job_matches_reference_sql_without_broadcasts_or_full_group_sorts(
    spark, awkward, name
):
    assert_matches_sql(JOBS[name](spark, awkward), STATEMENTS[name], awkward)


@pytest.mark.parametrize("name", ["retraining_features", "retrain_plan"])
def test_job_matches_reference_sql_when_history_exceeds_refit_row_limit(spark, name):
    data_dir = get_sample_data_dir("sf0.01")
    assert_matches_sql(JOBS[name](spark, data_dir), STATEMENTS[name], data_dir)
