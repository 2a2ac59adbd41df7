"""Pivots implemented as conditional aggregates.

These need one shuffle where ``DataFrame.pivot`` needs two, work on streaming DataFrames, and can be
combined with other aggregates. ``cells`` maps each output column name to the ``selector`` value it
aggregates. String values are matched ignoring case and trailing spaces.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from ambulytics.functions.columns import ColumnLike, as_column
from ambulytics.functions.text import text_equals

PivotCells = Mapping[str, str | int]


def pivot_count(
    selector: ColumnLike, cells: PivotCells, value: ColumnLike
) -> list[Column]:
    """Count the non-null values in each pivot cell. Empty cells are 0."""
    return _pivot(F.count, selector, cells, value)


def pivot_sum(
    selector: ColumnLike, cells: PivotCells, value: ColumnLike
) -> list[Column]:
    """Sum the values in each pivot cell. Empty cells are null."""
    return _pivot(F.sum, selector, cells, value)


def pivot_max(
    selector: ColumnLike, cells: PivotCells, value: ColumnLike
) -> list[Column]:
    """Return the maximum value in each pivot cell. Empty cells are null."""
    return _pivot(F.max, selector, cells, value)


def _pivot(
    agg_func: Callable[[Column], Column],
    selector: ColumnLike,
    cells: PivotCells,
    value: ColumnLike,
) -> list[Column]:
    def matches(pivot_value: str | int) -> Column:
        if isinstance(pivot_value, str):
            return text_equals(selector, pivot_value)
        return as_column(selector) == pivot_value

    return [
        agg_func(F.when(matches(pivot_value), as_column(value))).alias(name)
        for name, pivot_value in cells.items()
    ]
