"""Helpers for writing column expressions."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))


def all_not_null(columns: Iterable[ColumnOrName]) -> Column:
    """Check whether all columns are non-null."""
    return all_of(map(isnotnull, columns))


def any_not_null(columns: Iterable[ColumnOrName]) -> Column:
    """Check whether at least one column is non-null."""
    return ~all_of(map(isnull, columns))


def clamp(value: ColumnOrName, low: float, high: float) -> Column:
    """Clamp the value to ``[low, high]``. Null and NaN become ``high``."""
    return greatest(least(value, lit(high)), lit(low))


def evaluate_once(expr: Column) -> Column:
    """Evaluate an expensive expression once per row, however often it is referenced downstream.

    Predicate pushdown inlines a projected expression into the filter, which reparses a JSON string for
    every field tested. Wrapping it in a generator prevents this, as filters on its output are never pushed down.
    """
    return explode(array(expr))
