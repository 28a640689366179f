"""Tests for retraining and evaluating a saved model on delivered sales files."""

from datetime import date

import numpy as np
import pytest

from tests.support import SMALL_MODEL, run_reference_sql, read_pandas_table, values
from tillcast.errors import MissingModelError
from tillcast.plans.refresh import refresh_forecasts
from tillcast.plans.training import evaluate_on_deliveries
from tillcast.sources.inputs import SCORING_DAYS
from tillcast.sources.outputs import Table, read_submission
from tillcast.sources.run_log import read_run_log

TRADING_FILTER = "sales_amount > 0 and is_open != 0"


def test_refresh_trains_on_merged_history_and_writes_all_outputs(spark, sample, output):
    result = refresh_forecasts(
        spark, sample, f"{output}/model", settings=SMALL_MODEL, output=output
    )
    forecasts = result.toPandas().merge(
        read_pandas_table(sample, SCORING_DAYS), how="right"
    )
    assert (forecasts.predicted == 0).equals(forecasts.is_open == 0)

    merged = run_reference_sql("merge_sales_files", sample).query(TRADING_FILTER)
    for store_id, store_forecasts in forecasts.groupby("store_id"):
        store_history = merged[merged.store_id == store_id]
        assert set(zip(store_forecasts.train_days, store_forecasts.delivered_days)) == {
            (len(store_history), sum(store_history.outcome != "kept"))
        }
        np.testing.assert_allclose(
            store_forecasts.mean_target, np.log1p(store_history.sales_amount).mean()
        )
    assert values(read_run_log(spark, f"{output}/model/run_log"), "data_size") == [
        len(merged)
    ]
    assert read_submission(spark, f"{output}/submission").count() == len(forecasts)
    assert all(
        Table(spark, f"{output}/{name}").exists() for name in ("quarantine", "report")
    )


def test_delivery_metrics_by_month_and_store_roll_up_to_chain_totals(
    spark, sample, model_dir
):
    metrics = evaluate_on_deliveries(spark, sample, model_dir).toPandas()
    delivered_df = run_reference_sql("ingest_sales_files", sample).query(TRADING_FILTER)
    train_df = run_reference_sql("build_training_features", sample)
    train_keys = set(zip(train_df.store_id, train_df.sale_date))
    unseen_count = sum(
        key not in train_keys
        for key in zip(delivered_df.store_id, delivered_df.sale_date)
    )
    baseline_rmspe = 100 * np.sqrt(
        ((1 - np.expm1(train_df.target.mean()) / delivered_df.sales_amount) ** 2).mean()
    )

    overall = metrics[metrics.scope == "chain"].iloc[0]
    assert overall.rmspe < overall.constant_rmspe == pytest.approx(baseline_rmspe)
    for _, groups in metrics.groupby("scope"):
        assert (groups.row_count.sum(), groups.unseen_rows.sum()) == (
            len(delivered_df),
            unseen_count,
        )
        assert np.average(groups.mae, weights=groups.row_count) == pytest.approx(
            overall.mae
        )


def test_evaluation_filters_by_date_range_and_requires_a_model(
    spark, sample, model_dir, output
):
    july_metrics = evaluate_on_deliveries(
        spark, sample, model_dir, start=date(2015, 7, 1), end=date(2015, 8, 1)
    )
    assert values(july_metrics.where("scope = 'month'"), "group_value") == ["2015-07"]
    with pytest.raises(MissingModelError):
        evaluate_on_deliveries(spark, sample, output)
