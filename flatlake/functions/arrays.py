"""Helpers for building array and literal expressions."""

import json
import operator
from collections.abc import Callable, Iterable
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    from_json,
    get,
    lit,
    reverse,
    transform,
    zeroifnull,
)


def typed_literal(value: Any, data_type: str) -> Column:
    """Build a typed literal from a list or dict, even if it is empty or contains nulls."""
    return from_json(lit(json.dumps(value)), data_type)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``func``.

    Spark re-evaluates a subexpression each time it is referenced inside a lambda or a conditional branch.
    """
    return transform(array(value), lambda bound: func(bound))[0]


def find_first(items: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the first item that matches the predicate, or null."""
    return get(F.filter(items, lambda item: predicate(item)), 0)


def find_last(items: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the last item that matches the predicate, or null."""
    return find_first(reverse(items), predicate)


def first_non_null_result(items: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to each item and return the first non-null result, or null."""
    return get(array_compact(transform(items, lambda item: func(item))), 0)


def row_sum(column_names: Iterable[str]) -> Column:
    """Sum the given columns row-wise, treating null as 0."""
    return reduce(operator.add, map(zeroifnull, column_names))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical AND."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(operator.or_, conditions, lit(False))
