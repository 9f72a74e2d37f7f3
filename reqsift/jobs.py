"""Discovery of runnable jobs by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from reqsift.plans import (
    cleaning,
    evaluation,
    experiments,
    ingestion,
    profiling,
    sampling,
    scoring,
    searches,
    text_features,
    training,
)
from reqsift.streaming import labelled, live

_JOB_MODULES = (
    experiments,
    ingestion,
    cleaning,
    profiling,
    sampling,
    text_features,
    training,
    scoring,
    evaluation,
    searches,
    labelled,
    live,
)


def table_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all public jobs that take ``(spark, data_dir)``, keyed by name in workflow order."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(job).parameters)[:2] == ["spark", "data_dir"]
    }
