"""Small helpers for building column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return F.col(column) if isinstance(column, str) else column


def prevent_pushdown(expression: Column) -> Column:
    """Wrap ``expression`` in a generator so predicate pushdown does not inline it into downstream filters.

    Catalyst pushes filters below projections by substitution, which would re-parse a line for each field that a
    filter reads. It does not push them below a generator.
    """
    return F.explode(F.array(expression))


def round_for_comparison(value: ColumnOrName) -> Column:
    """Round to nine decimal places so that floating-point summation order cannot break a tie."""
    return F.round(as_column(value).cast("double"), 9)


def total(count: ColumnOrName) -> Column:
    """Sum a count column, returning 0 if there are no non-null values."""
    return F.coalesce(F.sum(count), F.lit(0))
