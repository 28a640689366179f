"""Tests for the query plan properties that determine how jobs scale to large inputs."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import SMALL_MODEL, create_df, physical_plan, settings_changed
from tillcast.operators.distribution import Distribution
from tillcast.plans import (
    benchmark,
    exploration,
    features,
    forecasting,
    ingestion,
    monitoring,
    training,
)
from tillcast.sources.inputs import DAILY_SALES, STORE_PROFILES

# The JVM interprets methods above this bytecode size instead of JIT-compiling them.
JIT_METHOD_SIZE_LIMIT = 8000


def count_shuffles(df):
    return len(re.findall(r"\bExchange ", physical_plan(df)))


@pytest.mark.parametrize(
    "job",
    [
        ingestion.sales_with_stores,
        features.retail_features,
        features.scoring_features,
        features.retraining_features,
    ],
)
def test_row_wise_jobs_do_not_shuffle(spark, sample, job):
    assert count_shuffles(job(spark, sample)) == 0


def test_scoring_avoids_shuffles_and_python_udfs(spark, sample, model_dir):
    forecasts = forecasting.forecast_strip(spark, sample, model_dir)
    assert count_shuffles(forecasts) == 0 and "Python" not in physical_plan(forecasts)


def test_promo_scenario_grid_shuffles_only_stores(spark, sample, model_dir):
    plan = physical_plan(forecasting.promo_scenario_grid(spark, sample, model_dir))
    assert re.findall(r"\bExchange \w+\((.*?), \d+\)", re.sub(r"#\w+", "", plan)) == [
        "store_id"
    ]


def test_date_filters_are_pushed_down(spark, sample):
    with settings_changed(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        residuals_plan = physical_plan(benchmark.benchmark_residuals(spark, sample))
        retraining_plan = physical_plan(features.retraining_features(spark, sample))
    assert (
        "GreaterThan(sale_date," in residuals_plan
        and "LessThan(sale_date," in retraining_plan
    )


def test_unused_columns_are_pruned(spark, sample):
    plan = physical_plan(exploration.monthly_mean_sales(spark, sample))
    assert "ReadSchema: struct<sale_date:date,sales_amount:bigint>" in plan


def test_store_drift_summary_reuses_partitioning(spark, sample):
    assert count_shuffles(monitoring.store_drift_summary(spark, sample)) == 2


def test_codegen_for_widest_projections_stays_below_jit_limit(
    spark, sample, model_dir, capsys
):
    with settings_changed(spark, {"spark.sql.adaptive.enabled": "false"}):
        training.train_scaled_model(spark, sample, settings=SMALL_MODEL).explain(
            "codegen"
        )
        features.standardized_features(spark, sample).explain("codegen")
        forecasting.forecast_strip(spark, sample, model_dir).explain("codegen")
        forecasting.promo_scenario_grid(spark, sample, model_dir).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < JIT_METHOD_SIZE_LIMIT, method_sizes


@pytest.mark.usefixtures("as_if_huge")
def test_store_lookup_join_shuffles_input_rows_once(spark, sample, model_dir):
    plans = {
        "scoring_id": physical_plan(features.scoring_features(spark, sample)),
        "given_scenario_id": physical_plan(
            forecasting.what_if_forecasts(spark, sample, model_dir)
        ),
    }
    for id_column, plan in plans.items():
        assert len(re.findall(rf"Exchange .*hash\({id_column}", plan)) == 1


@pytest.mark.usefixtures("as_if_huge")
def test_exploration_pre_aggregates_sales_before_shuffling(spark, sample):
    sales = DAILY_SALES.read(spark, sample)
    stores = STORE_PROFILES.read(spark, sample)
    exchange_children = re.findall(
        r"Exchange .*\n(.*)",
        physical_plan(exploration._aggregate_by_dimension(sales, stores)),
    )
    assert all(
        "partial_" in child or "store_id" in child for child in exchange_children
    )
    assert sum("partial_" not in child for child in exchange_children) == 1


def test_history_preview_uses_filter_pushdown_instead_of_coalesce(spark, sample):
    plan = physical_plan(exploration.history_preview(spark, sample))
    assert "Coalesce" not in plan and "LessThanOrEqual(row_id," in plan


def test_histogram_generates_empty_bins_in_parallel(spark):
    amounts = create_df(spark, "value bigint", [*range(100), 10**6]).withColumn(
        "chain", F.lit(1)
    )
    bins = Distribution.of(amounts, ["chain"]).histogram()
    assert re.search(r"hashpartitioning\(.*first_bin", physical_plan(bins))
    totals = bins.agg(F.count("*"), F.max("bin_no"), F.sum("row_count")).first()
    assert tuple(totals) == (46571, 46570, 101)
