"""Registry of the jobs that the CLI exposes by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillcast.plans import (
    benchmark,
    cleaning,
    experiments,
    exploration,
    features,
    forecasting,
    holidays,
    ingestion,
    monitoring,
    quality,
    refresh,
    retraining,
    runs,
    training,
)
from tillcast.streaming import live_loop, loading, serving, windows

Job = Callable[..., DataFrame]

_MODULES = (
    ingestion,
    quality,
    cleaning,
    exploration,
    holidays,
    features,
    benchmark,
    training,
    experiments,
    forecasting,
    refresh,
    monitoring,
    retraining,
    runs,
    loading,
    windows,
    serving,
    live_loop,
)


def all_jobs() -> dict[str, Job]:
    """Discover the public functions in the job modules that take `spark` and return a DataFrame."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and _is_job(inspect.signature(function))
    }


def _is_job(signature: inspect.Signature) -> bool:
    return "spark" in signature.parameters and signature.return_annotation is DataFrame
