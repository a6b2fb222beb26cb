"""Discover jobs and their SQL definitions."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module, resources
from types import ModuleType

from pyspark.sql import DataFrame

from factorloom import plans

Job = Callable[..., DataFrame]


def discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in ``module``, keyed by name."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def jobs_by_topic() -> dict[str, dict[str, Job]]:
    """Return all jobs, keyed by topic and then by name."""
    topics = [
        topic.name for topic in pkgutil.iter_modules(plans.__path__) if topic.ispkg
    ]
    return {
        topic: discover_jobs(import_module(f"{plans.__name__}.{topic}.jobs"))
        for topic in topics
    }


def all_jobs() -> dict[str, Job]:
    """Return all jobs, keyed by name."""
    return {
        name: job for jobs in jobs_by_topic().values() for name, job in jobs.items()
    }


def sql_definition(job: Job) -> str | None:
    """Return the DuckDB query equivalent to the job with its default options, or ``None`` if there is none."""
    sql_file = resources.files(job.__module__) / f"{job.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
