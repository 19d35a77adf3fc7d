"""Helpers for working with columns and column names."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    isnotnull,
    lit,
    pmod,
    transform,
)

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Quote a column name for use as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def let(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(expr)`, evaluating `expr` only once however many times `func` references it."""
    return transform(array(expr), func)[0]


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, lit(False))


def all_not_null(*columns: ColumnOrName) -> Column:
    """Return true where all columns are non-null. Unlike `dropna`, this does not treat NaN as missing."""
    return all_of(isnotnull(column) for column in columns)


def hash_prefixed_keys(keys: Sequence[str]) -> list[ColumnOrName]:
    """Prefix grouping keys with their hash to speed up sort-based aggregations, such as sketches and lists.

    Spark sorts fastest when keys differ in their first eight bytes, which ids with a common prefix do not.
    """
    return [F.hash(*keys), *keys] if keys else []


def is_finite(column: ColumnOrName) -> Column:
    """Return false for infinities and for NaN, which Spark orders above infinity."""
    return F.abs(column) < float("inf")


def floor_div(dividend: ColumnOrName, divisor: int) -> Column:
    """Compute integer floor division without converting to floating point."""
    dividend = as_column(dividend)
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))
