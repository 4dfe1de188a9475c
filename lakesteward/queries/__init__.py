"""Predefined queries over a directory of `<table>.parquet` files, each called as `query(spark, data_dir)`.

The input directory is never modified. Queries that write tables use a warehouse at `out_dir`, which defaults to a
new directory under `spark.checkpoint.dir`. Rerunning with the same `out_dir` resumes from the state stored there.
"""

import pkgutil
from collections.abc import Callable
from importlib import import_module
from importlib.resources import files
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions in this package, keyed by name."""
    module_names = [
        module.name
        for module in pkgutil.iter_modules(__spec__.submodule_search_locations)
    ]
    return {
        name: function
        for module in (
            import_module(f"{__name__}.{name}")
            for name in module_names
            if name != "inputs"
        )
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def duckdb_sql(name: str) -> str:
    """Load the DuckDB reference SQL from `sql/`, which defines a query's result independently of the Spark code."""
    return (files(__name__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
