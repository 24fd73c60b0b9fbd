"""Built-in reports. Each is a function that takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the tables defined in ``topicmill.sources.tables``. Reports that persist data write
to a new folder under ``spark.checkpoint.dir``. For reports expressible in plain SQL, the ``sql`` folder
contains an equivalent DuckDB query as an independent check.
"""

import inspect
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

_MODULES = (
    "dumps",
    "edits",
    "markup",
    "pages",
    "topics",
    "vocabulary",
    "wiki_topics",
    "words",
)


def get_reports() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all report functions, keyed by name."""
    return {
        name: function
        for module in (
            import_module(f"{__name__}.{module_name}") for module_name in _MODULES
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_equivalent_sql(report_name: str) -> str:
    """Return a report's equivalent DuckDB query, which expects views named after the input tables."""
    return (
        resources.files(__name__)
        .joinpath("sql", f"{report_name}.sql")
        .read_text(encoding="utf-8")
    )
