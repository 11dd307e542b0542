"""The jobs that can be run by name.

A job takes a session and its `Inputs`, then an `output_dir` if it stores anything, then its
settings as keywords, and returns its result as a DataFrame.
"""

import importlib
import pkgutil
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]
_SomeJob = TypeVar("_SomeJob", bound=Job)

_JOB_PACKAGES = ("tallywatch.plans", "tallywatch.streaming")
_jobs: dict[str, Job] = {}


def job(function: _SomeJob) -> _SomeJob:
    """Offer a function on the command line under its own name."""
    _jobs[function.__name__] = function
    return function


def get_all_jobs() -> dict[str, Job]:
    """Every job of the library, by name."""
    for name in _JOB_PACKAGES:
        package = importlib.import_module(name)
        for module in pkgutil.walk_packages(package.__path__, f"{name}."):
            importlib.import_module(module.name)
    return dict(sorted(_jobs.items()))
