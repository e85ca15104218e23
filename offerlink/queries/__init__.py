"""Built-in jobs and reports, each taking a SparkSession and a directory of input tables.

Queries that write use a fresh workspace under `spark.checkpoint.dir`, and queries that deliver use
the recorded runner, so they can run on any copy of the tables without external side effects.
Each module has a matching `<module>_sql.py` with equivalent DuckDB SQL, used by the tests.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from offerlink.queries import (
    audience,
    deliveries,
    estimates,
    jobs,
    ledger,
    pages,
    runs,
    staging,
    streams,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            jobs,
            audience,
            staging,
            deliveries,
            ledger,
            runs,
            pages,
            streams,
            estimates,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
