"""Query registry that discovers the public functions in each package's `queries` module."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "mirror",
    "ingest",
    "population",
    "reports",
    "plans",
    "quality",
    "revisions",
    "transfers",
    "series",
    "catalog",
    "models",
    "streaming",
)


def get_package_queries(package: str) -> dict[str, Query]:
    """Return a package's queries by name. Each takes a SparkSession and a dataset directory."""
    module = importlib.import_module(f"quartermill.{package}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    """Return the queries from all packages by name."""
    return {
        name: query
        for package in PACKAGES
        for name, query in get_package_queries(package).items()
    }
