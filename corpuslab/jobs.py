"""Job discovery."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from corpuslab import plans, streaming

Job = Callable[..., DataFrame]


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function, eval_str=True)
    takes_session = next(iter(signature.parameters), None) == "spark"
    return takes_session and signature.return_annotation is DataFrame


def discover_jobs() -> dict[str, Job]:
    """Find public ``plans`` and ``streaming`` functions that map a session to a DataFrame."""
    modules = [
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and _is_job(function)
    }
