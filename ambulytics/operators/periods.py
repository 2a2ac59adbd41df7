"""Select reporting periods and fill gaps in time series."""

from collections.abc import Sequence
from datetime import date
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def current_period(df: DataFrame, period_col: str) -> Column:
    """Return the latest period as a scalar subquery."""
    return df.agg(F.max(period_col)).scalar()


def filter_latest_period(
    totals: DataFrame, period_col: str, current: int | None = None
) -> DataFrame:
    """Filter a small aggregate table to the ``current`` period, which defaults to the latest."""
    return _filter_by_period_offset(totals, period_col, 0, 0, current)


def filter_prior_periods(
    totals: DataFrame, period_col: str, count: int, current: int | None = None
) -> DataFrame:
    """Filter a small aggregate table to the ``count`` periods before the current one."""
    return _filter_by_period_offset(totals, period_col, 1, count, current)


def generate_month_series(
    spark: SparkSession, end_date: date, count: int, output_col: str
) -> DataFrame:
    """Return the start dates of ``count`` consecutive months, ending with the month of ``end_date``."""
    month_offsets = spark.range(1 - count, 1, numPartitions=1)
    month = F.add_months(F.lit(end_date.replace(day=1)), F.col("id").cast("int"))
    return month_offsets.select(month.alias(output_col))


def fill_gaps(
    df: DataFrame,
    keys: Sequence[str],
    period_col: str,
    count: str,
    unit: Literal["day", "month"],
) -> DataFrame:
    """Add a zero-count row for every missing period between each key's first and last period."""
    step = F.expr(f"INTERVAL 1 {unit}")
    next_period = F.lead(period_col).over(Window.partitionBy(*keys).orderBy(period_col))
    periods = F.posexplode(F.sequence(period_col, "_until", step)).alias(
        "_offset", period_col
    )
    return (
        df.withColumn("_until", F.coalesce(next_period - step, period_col))
        .select(*keys, periods, count)
        .withColumn(count, F.when(F.col("_offset") == 0, F.col(count)).otherwise(0))
        .drop("_offset")
    )


def _filter_by_period_offset(
    totals: DataFrame,
    period_col: str,
    min_offset: int,
    max_offset: int,
    current: int | None,
) -> DataFrame:
    """Keep rows from ``min_offset`` to ``max_offset`` periods before the current one, inclusive.

    When ``current`` is given, the bounds are literals that Spark can push down to the file scan.
    """
    if current is not None:
        return totals.filter(
            F.col(period_col).between(current - max_offset, current - min_offset)
        )
    offset = F.max(period_col).over(Window.partitionBy()) - F.col(period_col)
    return (
        totals.withColumn("_age", offset)
        .filter(F.col("_age").between(min_offset, max_offset))
        .drop("_age")
    )
