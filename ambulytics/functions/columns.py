"""General-purpose expressions for columns of any type."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def as_column(column: ColumnLike) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def all_not_null(*columns: ColumnLike) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this allows predicate pushdown."""
    combined, *remaining = [as_column(column).isNotNull() for column in columns]
    for condition in remaining:
        combined &= condition
    return combined


def default_if_null(column: ColumnLike, default: object = 0) -> Column:
    """Replace nulls with the literal ``default``."""
    return F.coalesce(column, F.lit(default))


def sum_where(condition: Column, value: ColumnLike) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if there are none."""
    return default_if_null(F.sum(F.when(condition, as_column(value))))
