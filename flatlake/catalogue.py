"""Query registry. A query is a function that takes a SparkSession and a data directory."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from flatlake.plans import refresh
from flatlake.plans.cleaning import queries as cleaning
from flatlake.plans.collection import queries as collection
from flatlake.plans.intake import queries as intake
from flatlake.plans.market import queries as market
from flatlake.plans.modelling import queries as modelling
from flatlake.plans.pages import queries as pages
from flatlake.plans.profiling import queries as profiling
from flatlake.plans.warehouse import queries as warehouse
from flatlake.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    pages,
    collection,
    intake,
    profiling,
    cleaning,
    market,
    modelling,
    warehouse,
    refresh,
    streaming,
)


def get_all_queries() -> dict[str, Query]:
    """Return all queries keyed by name, in pipeline order."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def describe_queries() -> str:
    """Return one line per query with its name and description."""
    return "\n".join(
        f"{name:30}{query.__doc__}" for name, query in get_all_queries().items()
    )
