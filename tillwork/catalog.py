"""Registry of jobs by name. A job takes a SparkSession and a data folder and returns a DataFrame."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from tillwork.loading import jobs as loading
from tillwork.models import jobs as models
from tillwork.plans import databases, loads, publications, upkeep
from tillwork.quality import jobs as quality
from tillwork.reports import jobs as reports
from tillwork.streaming import metrics, orders

Jobs = dict[str, Callable[..., DataFrame]]


def discover_jobs(*modules: ModuleType) -> Jobs:
    """Find the public functions defined in ``modules`` that are annotated to return a DataFrame."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if name[0] != "_" and inspect.signature(member).return_annotation is DataFrame
    }


_PLAN_MODULES = (loads, upkeep, databases, publications)

JOBS = discover_jobs(*_PLAN_MODULES, quality, loading, reports, orders, metrics, models)
