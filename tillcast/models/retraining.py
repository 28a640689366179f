"""Replay the history window by window and refit the model whenever drift is detected."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Row

from tillcast.errors import NoTrainingRowsError
from tillcast.functions.retail import is_trading
from tillcast.models.forecaster import FitSummary, Forecaster, ModelSettings
from tillcast.operators.drift import ReplayConfig, check_windows, check_with_rebaseline
from tillcast.operators.features import RETRAIN_FEATURES
from tillcast.operators.selection import build_cutoff_filters
from tillcast.session import map_concurrently
from tillcast.sources.outputs import publish

logger = logging.getLogger(__name__)

# Number of reports used for each refit and for the warm-up fit.
REFIT_ROWS = 100_000


@dataclass(frozen=True)
class RefitPolicy:
    """Controls how the model is refitted when drift is detected in a window.

    The model is refitted on the newest (or `oldest`) `rows` dated before the window. With
    `rebaseline`, the window also becomes the baseline, so a persistent shift triggers one refit
    instead of one per window.
    """

    rows: int = REFIT_ROWS
    oldest: bool = False
    rebaseline: bool = False


DEFAULT_REFIT_POLICY = RefitPolicy()


@dataclass(frozen=True)
class SavedFit:
    """Version number and fit summary of a saved model."""

    version: int
    summary: FitSummary


@dataclass(frozen=True)
class FitRequest:
    """A request to fit on the trading days in `reports`; `label` is saved with the model."""

    label: str
    reports: DataFrame
    features: Sequence[str] = RETRAIN_FEATURES


def plan_refits(
    history: DataFrame,
    replay_config: ReplayConfig,
    policy: RefitPolicy = DEFAULT_REFIT_POLICY,
    day_sizes: dict[date, int] | None = None,
) -> tuple[list[Row], dict[date, Column]]:
    """Return the checked windows in date order and a training data filter per drifted window."""
    check_drift = check_with_rebaseline if policy.rebaseline else check_windows
    windows = sorted(
        check_drift(history, replay_config).collect(),
        key=lambda window: window.window_start,
    )
    drift_dates = [window.window_start for window in windows if window.drifted]
    return windows, build_cutoff_filters(
        history, drift_dates, policy.rows, oldest=policy.oldest, day_sizes=day_sizes
    )


def plan_replay_steps(
    history: DataFrame,
    replay_config: ReplayConfig,
    policy: RefitPolicy = DEFAULT_REFIT_POLICY,
    day_sizes: dict[date, int] | None = None,
) -> list[tuple[Row, FitRequest | None]]:
    """Return the checked windows in date order, each paired with its refit request or None."""
    windows, filters = plan_refits(history, replay_config, policy, day_sizes)
    requests = {}
    for window_start, predicate in filters.items():
        logger.warning("Drift in the window from %s calls for retraining", window_start)
        requests[window_start] = FitRequest(
            f"drift from {window_start}", history.filter(predicate)
        )
    return [(window, requests.get(window.window_start)) for window in windows]


def fit_and_publish_models(
    requests: Sequence[FitRequest | None],
    stores: DataFrame,
    settings: ModelSettings,
    model_dir: str,
) -> list[SavedFit | None]:
    """Fit the requested models and publish each as the current version in `model_dir`.

    The fits are independent and run concurrently; models are published in request order. A result
    is None if its request was None or had no trading days to train on.
    """
    spark = stores.sparkSession

    def fit_and_stage(request: FitRequest) -> tuple[str, FitSummary] | None:
        trading_df = request.reports.filter(is_trading())
        try:
            model = Forecaster.fit(trading_df, stores, settings, request.features)
        except NoTrainingRowsError:
            logger.warning(
                "Nothing to train on for %s; the current model stays", request.label
            )
            return None
        return model.write_draft(spark, model_dir), model.summary

    requests_by_index = {
        index: request for index, request in enumerate(requests) if request
    }
    saved_fits: list[SavedFit | None] = [None] * len(requests)
    for index, result in zip(
        requests_by_index,
        map_concurrently(spark, fit_and_stage, requests_by_index.values()),
    ):
        if result:
            staging_folder, summary = result
            version = publish(
                spark, staging_folder, label=requests_by_index[index].label
            )
            logger.info(
                "Model %d is current, after %s",
                version.number,
                requests_by_index[index].label,
            )
            saved_fits[index] = SavedFit(version.number, summary)
    return saved_fits
