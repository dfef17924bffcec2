"""Registry of the jobs that can be run by name from the command line."""

import importlib
import pkgutil
from collections.abc import Callable

from tablewright import jobs
from tablewright.errors import DeclarationError

_JOBS: dict[str, Callable] = {}


def job[Function: Callable](function: Function) -> Function:
    """Register a function as a job under its own name and return it unchanged. Its parameters become CLI options."""
    if _JOBS.setdefault(function.__name__, function).__module__ != function.__module__:
        raise DeclarationError(f"two jobs are named {function.__name__}")
    return function


def discover_jobs() -> dict[str, Callable]:
    """Import all job modules and return the registered jobs by name, sorted by defining module."""
    for module in pkgutil.walk_packages(jobs.__path__, f"{jobs.__name__}."):
        importlib.import_module(module.name)
    return dict(sorted(_JOBS.items(), key=lambda item: item[1].__module__))
