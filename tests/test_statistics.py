"""Tests comparing quartiles, histograms, densities, sketches and bootstrap intervals to NumPy."""

import math

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.support import (
    append_parquet_file,
    assert_same_rows,
    run_reference_sql,
    create_df,
    read_records,
    get_sample_data_dir,
    read_pandas_table,
)
from tillcast.operators.bootstrap import bootstrap_mean_intervals
from tillcast.operators.distribution import Distribution
from tillcast.plans import benchmark, cleaning, exploration
from tillcast.sources.inputs import DAILY_SALES

GROUPS = st.lists(
    st.lists(st.integers(-50, 50), min_size=1, max_size=30), min_size=5, max_size=20
)


def make_distribution(spark, groups):
    rows = [(key, float(value)) for key, group in enumerate(groups) for value in group]
    return Distribution.of(create_df(spark, "key int, value double", rows), ["key"])


def assert_close_to_exact_density(curve, observed):
    curve = curve.sort_values("point_no")
    observed = np.asarray(observed, dtype=float)
    points = np.linspace(observed.min(), observed.max(), 200)
    bandwidth = observed.std(ddof=1) * len(observed) ** -0.2
    kernels = np.exp(-0.5 * ((points[:, None] - observed) / bandwidth) ** 2)
    exact = kernels.mean(axis=1) / (bandwidth * math.sqrt(2 * math.pi))
    assert list(curve.point_no) == list(range(200))
    np.testing.assert_allclose(curve.x, points, atol=1e-9)
    np.testing.assert_allclose(curve.density, exact, atol=exact.max() / 1000)


def assert_within_rank_error(estimate, observed, quantile, rank_error):
    sorted_values = np.sort(observed)
    max_rank = len(observed) - 1
    low = math.floor(max_rank * (quantile - rank_error))
    high = math.ceil(max_rank * (quantile + rank_error))
    assert sorted_values[low] <= estimate <= sorted_values[high]


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(groups=GROUPS)
@example(groups=[[5], [1, 2], [3, 3, 3], [0] * 20 + [40], list(range(-9, 30))])
def test_summary_statistics_match_numpy(spark, groups):
    summaries = make_distribution(spark, groups).summary.orderBy("key").collect()
    assert len(summaries) == len(groups)
    for row, group in zip(summaries, groups):
        five_number_summary = [row.min_value, row.q1, row.median, row.q3, row.max_value]
        assert five_number_summary == list(np.quantile(group, [0, 0.25, 0.5, 0.75, 1]))
        assert (row.value_count, row.mean_value) == (
            len(group),
            pytest.approx(np.mean(group)),
        )
        assert row.std_value == (
            pytest.approx(np.std(group, ddof=1)) if len(group) > 1 else None
        )


def test_histogram_keeps_empty_bins_and_handles_zero_variance(spark):
    groups = [[4, 4, 4], [0] * 15 + [50]]
    bins = (
        make_distribution(spark, groups).histogram().orderBy("key", "bin_no").collect()
    )
    assert [(b.key, b.bin_low, b.bin_high, b.row_count) for b in bins] == [
        (0, 4, 4, 3),
        (1, 0, 10, 15),
        (1, 10, 20, 0),
        (1, 20, 30, 0),
        (1, 30, 40, 0),
        (1, 40, 50, 1),
    ]


def test_density_handles_extreme_outliers_and_requires_two_distinct_values(spark):
    inliers = np.random.default_rng(0).normal(0, 1, 3000)
    groups = [[1, 2], [*inliers, -7e5, 1e6], [3, 3, 3]]
    curves = make_distribution(spark, groups).density().toPandas()
    assert set(curves.key) == {0, 1}
    for key, curve in curves.groupby("key"):
        assert_close_to_exact_density(curve, groups[key])


def test_sales_density_approximates_exact_kde(spark, sample):
    sales = (
        read_pandas_table(sample, DAILY_SALES).query("sales_amount > 0").sales_amount
    )
    curves = exploration.sales_density(spark, sample).toPandas()
    assert_close_to_exact_density(curves[curves.variable == "sales"], sales)
    assert_close_to_exact_density(
        curves[curves.variable == "log_sales"], np.log1p(sales)
    )


def test_residual_density_approximates_exact_kde(spark, sample):
    residuals = run_reference_sql("benchmark_residuals", sample).residual
    assert_close_to_exact_density(
        benchmark.residual_density(spark, sample).toPandas(), residuals
    )


def test_bootstrap_intervals_match_full_resampling(spark):
    rng = np.random.default_rng(1)
    groups = [
        rng.normal(5000, 900, 4000),
        rng.lognormal(8, 1.5, 150),
        np.append(np.zeros(300), 9000),
        rng.choice([0, 6000], 2000, p=[0.97, 0.03]),
    ]
    pairs = [(key, int(value)) for key, group in enumerate(groups) for value in group]
    df = create_df(
        spark,
        "row_id bigint, key int, x bigint",
        ((i, *pair) for i, pair in enumerate(pairs)),
    )
    for row in bootstrap_mean_intervals(df, "key", "x").collect():
        group = groups[row.key].astype(int)
        means = [rng.choice(group, len(group)).mean() for _ in range(20_000)]
        standard_error = group.std(ddof=1) / math.sqrt(len(group))
        assert (row.row_count, row.mean_value) == (
            len(group),
            pytest.approx(group.mean()),
        )
        expected = np.quantile(means, [0.025, 0.975])
        assert [row.ci_low, row.ci_high] == pytest.approx(
            expected, abs=standard_error / 2
        )


def test_bootstrap_intervals_stay_within_observed_range_for_small_groups(spark):
    rows = [
        (1, 1, 7),
        (2, 2, 7),
        (3, 2, 7),
        (4, 3, 0),
        (5, 3, 10),
        (6, 3, None),
        (7, None, 1),
    ]
    intervals_df = bootstrap_mean_intervals(
        create_df(spark, "row_id bigint, key int, x int", rows), "key", "x"
    )
    assert sorted(map(tuple, intervals_df.collect())) == [
        (1, 1, 7, 7, 7),
        (2, 2, 7, 7, 7),
        (3, 2, 5, 0, 10),
    ]


def test_weekday_intervals_are_independent_of_file_layout(spark, sample, data_dir):
    reports = read_records(sample, DAILY_SALES)
    for start in range(3):
        append_parquet_file(data_dir, DAILY_SALES, reversed(reports[start::3]))
    intervals = exploration.weekday_mean_intervals(spark, sample).toArrow()
    assert_same_rows(exploration.weekday_mean_intervals(spark, data_dir), intervals)
    assert all(
        r["ci_low"] <= r["mean_sales"] <= r["ci_high"] for r in intervals.to_pylist()
    )


def test_approx_store_quartiles_are_within_half_percent_rank_error(spark):
    data_dir = get_sample_data_dir("sf0.01")
    history_pdf = read_pandas_table(data_dir, DAILY_SALES).dropna(subset="sales_amount")
    series = {
        str(store_id): amounts
        for store_id, amounts in history_pdf.groupby("store_id").sales_amount
    }
    series["chain"] = history_pdf.sales_amount
    rows = exploration.approx_store_quartiles(spark, data_dir).collect()
    assert sorted(row.series for row in rows) == sorted(series)
    for row in rows:
        sales = series[row.series]
        assert row.value_count == len(sales)
        assert (row.min_sales, row.max_sales) == (min(sales), max(sales))
        for estimate, quantile in ((row.q1, 0.25), (row.median, 0.5), (row.q3, 0.75)):
            assert_within_rank_error(estimate, sales, quantile, 0.005)


def test_outlier_counts_are_exact_for_approximate_iqr_bounds(spark):
    data_dir = get_sample_data_dir("sf0.01")
    history_pdf = read_pandas_table(data_dir, DAILY_SALES)
    month_starts = history_pdf.sale_date.map(lambda day: day.replace(day=1))
    rows = cleaning.approx_outlier_counts(spark, data_dir).collect()
    assert len(rows) == 2 * month_starts.nunique()
    for row in rows:
        observed = history_pdf.loc[
            month_starts == row.month_start, row.column_name
        ].dropna()
        assert_within_rank_error(row.q1, observed, 0.25, 0.001)
        assert_within_rank_error(row.q3, observed, 0.75, 0.001)
        assert (
            row.fence_high - row.q3 == row.q1 - row.fence_low == 1.5 * (row.q3 - row.q1)
        )
        assert row.value_count == len(observed)
        assert row.below_count == (observed < row.fence_low).sum()
        assert row.above_count == (observed > row.fence_high).sum()


def test_approx_store_counts_are_within_tolerance_and_ignore_duplicates_and_order(
    spark, data_dir
):
    source_dir = get_sample_data_dir("sf0.01")
    keys_pdf = read_pandas_table(source_dir, DAILY_SALES)[["store_id", "sale_date"]]
    periods = dict(
        [
            ("all", keys_pdf),
            *keys_pdf.groupby(keys_pdf.sale_date.map("{:%Y-%m}".format)),
        ]
    )
    counts_df = exploration.approx_store_counts(spark, source_dir)
    rows = counts_df.collect()
    assert sorted(row.period_name for row in rows) == sorted(periods)
    for row in rows:
        period_pdf = periods[row.period_name]
        exact_counts = (
            period_pdf.store_id.nunique(),
            len(period_pdf.drop_duplicates()),
        )
        assert row.row_count == len(period_pdf)
        assert (row.store_count, row.store_day_count) == pytest.approx(
            exact_counts, rel=0.03
        )

    reports = read_records(source_dir, DAILY_SALES)
    append_parquet_file(data_dir, DAILY_SALES, reports[::7])
    append_parquet_file(data_dir, DAILY_SALES, reversed(reports))
    counts_with_duplicates_df = exploration.approx_store_counts(spark, data_dir)
    assert_same_rows(
        counts_with_duplicates_df.drop("row_count"), counts_df.drop("row_count")
    )


@pytest.mark.parametrize(
    "job",
    [
        exploration.sales_density,
        exploration.weekday_mean_intervals,
        exploration.approx_store_quartiles,
        exploration.competition_sample,
        cleaning.approx_outlier_counts,
        benchmark.residual_density,
    ],
)
def test_empty_history_returns_no_rows(spark, empty, job):
    assert job(spark, empty).collect() == []
