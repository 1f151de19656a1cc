"""Registry of the built-in jobs."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from matinee.plans import (
    evaluation,
    exploration,
    loading,
    quality,
    reports,
    training,
)

_JOB_MODULES = (
    loading,
    quality,
    reports,
    exploration,
    training,
    evaluation,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in the job modules, keyed by name."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }
