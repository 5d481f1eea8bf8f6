"""Job discovery and lookup by name."""

import inspect
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame

_JOB_MODULES = (
    "plans.moderation.jobs",
    "plans.debates.jobs",
    "plans.members.jobs",
    "plans.legislation.jobs",
    "plans.consultations.jobs",
    "plans.overview.jobs",
    "streaming.moderation",
    "streaming.debates",
    "streaming.legislation",
    "streaming.consultations",
    "streaming.attachments",
)


def all_jobs(
    module_names: Sequence[str] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public functions that take ``(spark, data, ...)``, keyed by name."""
    modules = [import_module(f"civicmill.{name}") for name in module_names]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data"]
    }
