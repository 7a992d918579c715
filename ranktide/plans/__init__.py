"""Named, ready-to-run queries: each takes a session and a folder of input tables.

A plan only wires tables to an operator, model or job and fixes its parameters. Plans that write do
so in a new scratch folder and return what they read back. Beside each module, ``<module>_sql``
states the same results in DuckDB's SQL, which the tests compare against.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ranktide.plans import (
    changes,
    collection,
    history,
    learned,
    markets,
    reports,
    storage,
    streams,
    traffic,
)

Plan = Callable[[SparkSession, str], DataFrame]

MODULES = (
    collection,
    storage,
    changes,
    reports,
    history,
    traffic,
    markets,
    learned,
    streams,
)


def catalog() -> dict[str, Plan]:
    """All plans by name."""
    return {
        name: plan
        for module in MODULES
        for name, plan in vars(module).items()
        if inspect.isfunction(plan)
        and plan.__module__ == module.__name__
        and name[0] != "_"
    }
