"""Ratio and bucketing expressions. Published ratios use decimals so ties round predictably."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ambulytics.functions.columns import ColumnLike, as_column

_COUNT_DECIMAL_TYPE = "decimal(19,0)"


def ratio(numerator: ColumnLike, denominator: ColumnLike, decimal_type: str) -> Column:
    """Divide two counts, rounding half away from zero. Null on division by zero or overflow."""
    quotient = F.try_divide(
        as_column(numerator).cast(_COUNT_DECIMAL_TYPE),
        as_column(denominator).cast(_COUNT_DECIMAL_TYPE),
    )
    return quotient.try_cast(decimal_type)


def relative_change(
    current: ColumnLike, previous: ColumnLike, decimal_type: str
) -> Column:
    """Return the change between two counts as a fraction of ``previous``."""
    return ratio(as_column(current) - as_column(previous), previous, decimal_type)


def category_share(
    part: ColumnLike, remainder: ColumnLike, decimal_type: str
) -> Column:
    """Return ``part / (part + remainder)``, or null if either count is null."""
    return ratio(part, as_column(part) + as_column(remainder), decimal_type)


def threshold_bucket(
    value: ColumnLike, threshold: int, above_label: str, default_label: str
) -> Column:
    """Return ``above_label`` above the threshold, otherwise ``default_label`` (even for null)."""
    return F.when(as_column(value) > threshold, above_label).otherwise(default_label)


def log_odds(probability: ColumnLike) -> Column:
    """Convert a probability strictly between 0 and 1 to log-odds (logit)."""
    return F.log(as_column(probability) / (1 - as_column(probability)))


def from_log_odds(logit: ColumnLike) -> Column:
    """Convert log-odds to a probability (sigmoid), the inverse of ``log_odds``."""
    return 1 / (1 + F.exp(-as_column(logit)))
