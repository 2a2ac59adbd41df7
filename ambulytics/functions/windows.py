"""Window expressions for time series that are already aggregated to one row per period.

A window sorts all rows of a partition in a single task. That is safe here because the number of
periods bounds the partition size. For raw rows, whose keys may be skewed, use
``operators.sequences``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from ambulytics.functions.columns import ColumnLike, all_not_null
from ambulytics.functions.numbers import ratio

Columns = Sequence[ColumnLike]


def cumulative_window(keys: Columns, order: Columns) -> WindowSpec:
    """Return a window from the first row of the partition to the current row."""
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def partition_total(value: ColumnLike, keys: Columns) -> Column:
    """Sum ``value`` over the whole partition."""
    return F.sum(value).over(Window.partitionBy(*keys))


def share_of_total(value: ColumnLike, keys: Columns) -> Column:
    """Return ``value`` as a fraction of the partition total, or null if the total is 0."""
    return F.try_divide(value, partition_total(value, keys))


def group_max(value: ColumnLike, keys: Columns) -> Column:
    """Return the maximum value in the partition, or null if any partition key is null."""
    return F.when(all_not_null(*keys), F.max(value).over(Window.partitionBy(*keys)))


def running_sum(value: ColumnLike, keys: Columns, order: Columns) -> Column:
    """Return the cumulative sum, including the current row."""
    return F.sum(value).over(cumulative_window(keys, order))


def running_count(keys: Columns, order: Columns) -> Column:
    """Return the cumulative row count, including the current row."""
    return F.count("*").over(cumulative_window(keys, order))


def running_mean(
    count: ColumnLike, keys: Columns, order: Columns, decimal_type: str
) -> Column:
    """Return the cumulative mean of ``count`` as a decimal, including the current row."""
    return ratio(
        running_sum(count, keys, order), running_count(keys, order), decimal_type
    )


def seasonal_index(value: ColumnLike, keys: Columns, day: ColumnLike) -> Column:
    """Average ``value`` per key and calendar month, across all years."""
    return F.avg(value).over(Window.partitionBy(*keys, F.month(day)))


def previous_period(value: ColumnLike, keys: Columns, period: ColumnLike) -> Column:
    """Return the key's value in the latest earlier period. Periods are numeric and may repeat."""
    prior_window = (
        Window.partitionBy(*keys)
        .orderBy(period)
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return F.when(all_not_null(*keys, period), F.last(value).over(prior_window))


def same_period_last_year(value: ColumnLike, keys: Columns, day: ColumnLike) -> Column:
    """Return the key's value exactly one year earlier. Unlike ``lag``, tolerates missing months."""
    one_year = 10_000
    date_key = F.year(day) * one_year + F.month(day) * 100 + F.dayofmonth(day)
    prior_year_window = (
        Window.partitionBy(*keys).orderBy(date_key).rangeBetween(-one_year, -one_year)
    )
    return F.when(all_not_null(*keys, day), F.max(value).over(prior_year_window))
