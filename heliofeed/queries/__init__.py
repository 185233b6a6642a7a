"""Entry points that run each job and report on a directory of input tables with default settings.

A query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that write use a
new warehouse under the shared directory and return the data read back from it, so they never modify
existing tables. The ``sql`` directory defines the expected results in DuckDB SQL.
"""

import inspect
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    "loads",
    "steps",
    "feed",
    "monitoring",
    "maintenance",
    "audits",
    "activity",
    "streams",
    "estimates",
    "models",
)


def get_all_queries() -> dict[str, Query]:
    """Return all query functions, keyed by name."""
    modules = [
        import_module(f"{__name__}.{module_name}") for module_name in QUERY_MODULES
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_expected_sql(name: str) -> str | None:
    """Return the DuckDB SQL for a query's expected result, or None if it has no SQL equivalent.

    The SQL reads from views of the input tables.
    """
    sql_dir = resources.files(__name__) / "sql"
    sql_file = sql_dir / f"{name}.sql"
    if not sql_file.is_file():
        return None
    shared_sql = (sql_dir / "_terms.sql").read_text(encoding="utf-8")
    return f"{shared_sql}\nSELECT * FROM (\n{sql_file.read_text(encoding='utf-8')})"
