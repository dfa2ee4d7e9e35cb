"""Jobs: functions that take ``(spark, data_dir)``, read the input tables and return a result.

A job that writes tables or exports also takes ``output_dir`` and overwrites its own outputs there.
If omitted, the job writes to a new directory under ``spark.checkpoint.dir``. Stream backfills and
the two jobs that merge revisions resume from existing output instead of overwriting it.

Each job module has a companion ``*_sql`` module that computes the same results in plain DuckDB
SQL, written independently of the Spark plans. The tests compare the two implementations.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

JOB_MODULES = (
    "refresh",
    "release",
    "loading",
    "indices",
    "validation",
    "panels",
    "official",
    "reports",
    "breakdowns",
    "quality",
    "quotes",
    "updates",
    "streams",
    "estimates",
    "steps",
)


def get_module_jobs(module_name: str) -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs listed in a module's ``__all__``, keyed by name."""
    module = importlib.import_module(f"{__name__}.{module_name}")
    return {name: getattr(module, name) for name in module.__all__}


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs, keyed by name."""
    return {
        name: job
        for module_name in JOB_MODULES
        for name, job in get_module_jobs(module_name).items()
    }


def writes_output(job: Callable[..., DataFrame]) -> bool:
    """Return whether the job writes its own tables or exports."""
    return "output_dir" in inspect.signature(job).parameters
