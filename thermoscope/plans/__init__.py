"""Built-in jobs over a telemetry directory, each a function of ``(spark, data_dir)``.

Jobs write any output to a new directory under ``spark.checkpoint.dir``, or to their ``folder``
argument. A streaming job restarted with the same ``folder`` resumes where it stopped.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

_MODULES = (
    "training",
    "scoring",
    "ingest",
    "storage",
    "dashboard",
    "detection",
    "analytics",
    "monitoring",
)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of this package's job modules, keyed by job name."""
    modules = [importlib.import_module(f"{__name__}.{name}") for name in _MODULES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
