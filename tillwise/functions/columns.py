"""Small helpers for building column expressions."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asinh, coalesce, col, lit, try_divide, when

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def zero_if_null(column: ColumnOrName) -> Column:
    """Replace null values with 0."""
    return coalesce(column, lit(0))


def total(column: ColumnOrName) -> Column:
    """Sum a column, returning 0 for empty or all-null input."""
    return zero_if_null(F.sum(column))


def log_compress(column: ColumnOrName, scale: Column | float) -> Column:
    """Apply a scaled asinh transform: roughly linear well below ``scale``, logarithmic above it.

    This keeps outliers from dominating a model fit without clipping or reordering values.
    """
    return zero_if_null(
        asinh(try_divide(as_column(column).cast("double"), lit(scale))) * scale
    )


def is_true(condition: Column) -> Column:
    """Return the condition with null treated as false."""
    return coalesce(condition, lit(False))


def first_match(
    cases: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    """Build a CASE WHEN from ordered ``(condition, value)`` pairs, falling back to ``default``."""
    case_expr = None
    for condition, value in cases:
        case_expr = (
            when(condition, value)
            if case_expr is None
            else case_expr.when(condition, value)
        )
    return lit(default) if case_expr is None else case_expr.otherwise(default)
