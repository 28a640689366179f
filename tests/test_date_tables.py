"""Tests for the date feature lookup table used by models trained on large histories."""

import pytest

from tests.support import assert_same_rows
from tillcast.models import forecaster
from tillcast.models.forest import Forest
from tillcast.plans import forecasting, training


@pytest.mark.parametrize(
    "job",
    [
        training.forecast_band_coverage,
        forecasting.generate_submission,
        forecasting.promo_scenario_grid,
        forecasting.forecast_breakdown,
    ],
)
def test_job_returns_same_rows_with_date_lookup_table(
    spark, sample, model_dir, monkeypatch, job
):
    expected = job(spark, sample, model_dir).toArrow()
    monkeypatch.setattr(forecaster, "MOST_UNPACKED_ROWS", 0)
    monkeypatch.setattr(
        Forest, "output", lambda *_: pytest.fail("All features for each row")
    )
    assert_same_rows(job(spark, sample, model_dir), expected)
