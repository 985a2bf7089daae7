"""Column expressions for missing values, ratios and labels."""

import math
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartlens.schema import PURCHASE

ColumnLike = Column | str


def as_column(column: ColumnLike) -> Column:
    """Convert a column name to a ``Column``. An existing ``Column`` is returned unchanged."""
    return F.col(column) if isinstance(column, str) else column


def is_finite(column: ColumnLike) -> Column:
    """Check that a number is neither NaN nor infinite, using two comparisons that can be pushed down to Parquet."""
    value = as_column(column)
    return (value > -math.inf) & (value < math.inf)


def finite_or_null(column: ColumnLike) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(column), as_column(column))


def nan_to_null(column: ColumnLike) -> Column:
    """Replace NaN with null. Infinite values are preserved."""
    return F.nanvl(column, F.lit(None).cast("double"))


def ratio_or_zero(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either value is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def multiply_as_decimal(count: ColumnLike, fraction: float) -> Column:
    """Compute ``count * fraction`` as a decimal so that floating-point error does not affect later rounding."""
    return as_column(count).cast("decimal(19,0)") * F.lit(Decimal(str(fraction)))


def format_percent(column: ColumnLike) -> Column:
    """Format a percentage with two decimal places, e.g. ``12.50%``."""
    return F.when(as_column(column).isNotNull(), F.format_string("%.2f%%", column))


def purchase_label(event_type: ColumnLike = "event_type") -> Column:
    """Return 1 for a purchase and 0 for any other event type, including null."""
    return as_column(event_type).eqNullSafe(PURCHASE).cast("int")


def predicted_label(margin: ColumnLike) -> Column:
    """Return 1 if the margin is positive, null if it is null, and 0 otherwise."""
    return (as_column(margin) > 0).cast("int")
