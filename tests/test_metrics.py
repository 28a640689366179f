"""Tests for error metrics against hand-computed values."""

import pytest
from pyspark.sql import functions as F

from tests.support import create_df
from tillcast.functions import metrics

ACTUAL_FORECAST_SCHEMA = "actual bigint, forecast double"


def test_error_metrics_match_known_values(spark):
    df = create_df(spark, ACTUAL_FORECAST_SCHEMA, [(100, 110.0), (200, 140.0)])
    errors = df.agg(*metrics.error_metrics(F.col("actual"), F.col("forecast"))).first()
    assert tuple(errors) == pytest.approx((2, 35, 1850, 100 * 0.05**0.5))


def test_rmspe_excludes_null_and_non_positive_actuals(spark):
    df = create_df(
        spark, ACTUAL_FORECAST_SCHEMA, [(100, 90.0), (0, 50.0), (-5, 50.0), (None, 1.0)]
    )
    (rmspe,) = df.agg(metrics.rmspe(F.col("actual"), F.col("forecast"))).first()
    assert rmspe == pytest.approx(10)


def test_pooled_group_metrics_match_overall_metrics(spark):
    df = create_df(
        spark, ACTUAL_FORECAST_SCHEMA, [(100, 110.0), (100, 70.0), (400, 390.0)]
    )
    metric_cols = metrics.error_metrics(F.col("actual"), F.col("forecast"))
    pooled = df.groupBy("actual").agg(*metric_cols).agg(*metrics.pooled_error_metrics())
    assert tuple(pooled.first()) == pytest.approx(tuple(df.agg(*metric_cols).first()))
