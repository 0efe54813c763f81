"""Discover the built-in jobs in the ``queries`` modules and run them by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from voltlake.lake import Lake

JOB_PACKAGES = (
    "sources",
    "sync",
    "history",
    "models",
    "quality",
    "reporting",
    "segmentation",
    "reviews",
    "plans",
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all job functions by name. Each takes a SparkSession and a raw data directory."""
    modules = [import_module(f"voltlake.{package}.queries") for package in JOB_PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def run_job(name: str, data_dir: str, lake: Lake) -> DataFrame:
    """Run the named job, using ``lake`` as the destination for any tables it writes."""
    job = discover_jobs()[name]
    if "lake_root" in inspect.signature(job).parameters:
        return job(lake.spark, data_dir, lake_root=lake.root)
    return job(lake.spark, data_dir)
