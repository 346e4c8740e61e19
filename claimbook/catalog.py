"""Registry of the entry points and operations that can be run by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from claimbook import commands
from claimbook.layers import queries as layers
from claimbook.metrics import queries as metrics
from claimbook.models import queries as models
from claimbook.plans import queries as plans
from claimbook.quality import queries as quality
from claimbook.reports import queries as reports
from claimbook.sources import queries as sources
from claimbook.streaming import queries as streaming


def _collect_public_functions(
    *modules: ModuleType,
) -> dict[str, Callable[..., DataFrame]]:
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


# Jobs and reports that require only a SparkSession and a data location.
ENTRY_POINTS = _collect_public_functions(
    plans, sources, layers, quality, reports, metrics, streaming, models
)

# Operations on a stored schema.
OPERATIONS = _collect_public_functions(commands)
