"""Registry of queries that can be run by name against a dataset directory."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from chartstate.models import queries as models
from chartstate.plans import queries as plans
from chartstate.plans import steps
from chartstate.reports import queries as reports
from chartstate.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]


def collect_queries(*modules: ModuleType) -> dict[str, Query]:
    """Map names to the public functions defined in ``modules`` that take ``spark`` first."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(member).parameters), None) == "spark"
    }


QUERIES = collect_queries(plans, streaming, reports, models, steps)
