"""Helpers for small arrays. They avoid higher-order functions, which would disable whole-stage code generation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartlens.functions.values import ColumnLike, as_column


def collect_ordered(value: ColumnLike, order_by: ColumnLike) -> Column:
    """Collect a group's values into an array sorted by ``order_by``. The group size must be bounded."""
    return F.sort_array(
        F.collect_list(F.struct(order_by, as_column(value).alias("_value")))
    )["_value"]


def last_elements(array: ColumnLike, length: int) -> Column:
    """Return the last ``length`` elements, or the whole array if it is shorter."""
    return F.reverse(F.slice(F.reverse(array), 1, length))


def sorted_without_nulls(*values: ColumnLike) -> Column:
    """Return the non-null values as a sorted array."""
    n_nulls = sum(F.isnull(value).cast("int") for value in values)
    return F.slice(F.sort_array(F.array(*values)), n_nulls + 1, len(values))
