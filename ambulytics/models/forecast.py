"""Forecast monthly visit volume, as an alternative to a fixed-growth target."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ambulytics.clinic import EXTRACT_DATE, SPECIALTY_COLUMN, fiscal_year_start, visits
from ambulytics.functions.columns import default_if_null
from ambulytics.functions.dates import month_boundaries_between
from ambulytics.functions.windows import partition_total, same_period_last_year
from ambulytics.sources.scratch import materialize
from ambulytics.sources.warehouse import read_table

# Half-life of the exponentially decaying weights in the trend fit.
_HALF_LIFE_MONTHS = 12
# Seasonality changes more slowly, and each calendar month is observed only once a year.
_SEASON_HALF_LIFE_MONTHS = 36
# Ridge term added to the variance of the month offsets, which flattens the slope of a short history.
_SLOPE_DAMPING = 60.0
# Pseudo-count of visits that shrinks seasonal factors toward 1.
_SEASON_PRIOR_VISITS = 500.0


def forecast_visit_volume(appointment_df: DataFrame, cutoff: date) -> DataFrame:
    """Forecast the twelve months starting at ``cutoff``, the first day of a month, from earlier months.

    Each forecast is the product of the month's weekday count, the specialty's trend in visits per
    weekday, the clinic-wide seasonal factor and a specialty-level seasonal adjustment. All specialties
    with visits in the last twelve months are fitted together using window aggregations.

    The full history is used. Each month has an activity weight (``open``) based on the specialty's
    trailing twelve-month visits, so an outlier date decades back adds no spurious zero-visit months.
    """
    offset = F.col("offset")
    counts_df = materialize(
        visits(appointment_df, SPECIALTY_COLUMN, "appt_date")
        .groupBy(
            SPECIALTY_COLUMN,
            month_boundaries_between(F.lit(cutoff), "appt_date").alias("offset"),
        )
        .agg(F.count("*").alias("visits"))
    )
    series_df = (
        counts_df.filter(offset < 0)
        .groupBy(SPECIALTY_COLUMN)
        .agg(F.min(offset).alias("opened"), F.max(offset).alias("last_seen"))
        .filter(F.col("last_seen") >= -12)
        .select(
            SPECIALTY_COLUMN, F.explode(F.sequence("opened", F.lit(11))).alias("offset")
        )
        .join(counts_df, [SPECIALTY_COLUMN, "offset"], "left")
        .fillna({"visits": 0})
        .withColumn("month_start", F.add_months(F.lit(cutoff), offset))
        .withColumns(
            {"weekdays": _count_weekdays("month_start"), "open": _activity_weight()}
        )
    )
    month = F.month("month_start")
    last_year_visits = default_if_null(
        same_period_last_year("visits", [SPECIALTY_COLUMN], "month_start")
    )
    return (
        series_df.withColumn("expected", F.col("weekdays") * _fit_trend())
        .withColumn("expected", F.col("expected") * _seasonal_factor([month]))
        .withColumn(
            "expected", F.col("expected") * _seasonal_factor([SPECIALTY_COLUMN, month])
        )
        .withColumn("last_year_visits", last_year_visits)
        .filter(offset >= 0)
        .select(
            SPECIALTY_COLUMN,
            "month_start",
            F.col("visits").alias("actual_visits"),
            "last_year_visits",
            F.col("expected").alias("forecast_visits"),
        )
    )


def _count_weekdays(month_start: str) -> Column:
    days = F.sequence(month_start, F.last_day(month_start))
    return F.size(F.filter(days, lambda day: F.weekday(day) < 5))


def _activity_weight() -> Column:
    """Return 1 once trailing-year visits reach a typical month's volume, and near 0 for isolated visits."""
    past_visits = F.when(F.col("offset") < 0, F.col("visits").cast("double"))
    typical_visits = partition_total(
        past_visits * past_visits, [SPECIALTY_COLUMN]
    ) / partition_total(past_visits, [SPECIALTY_COLUMN])
    trailing_year = (
        Window.partitionBy(SPECIALTY_COLUMN).orderBy("offset").rowsBetween(-11, 0)
    )
    return (
        F.least(F.sum(past_visits).over(trailing_year) / typical_visits, F.lit(1.0))
        ** 2
    )


def _weighted_history_sum(value: Column, keys: list[Column | str]) -> Column:
    return partition_total(F.when(F.col("offset") < 0, F.col("open") * value), keys)


def _fit_trend() -> Column:
    """Return visits per weekday from the specialty's weighted least-squares fit, clipped at zero."""
    x = F.col("offset")
    y = F.col("visits") / F.col("weekdays")
    weight = F.pow(2.0, x / _HALF_LIFE_MONTHS)

    def mean(value: Column) -> Column:
        return _weighted_history_sum(
            weight * value, [SPECIALTY_COLUMN]
        ) / _weighted_history_sum(weight, [SPECIALTY_COLUMN])

    slope = (mean(x * y) - mean(x) * mean(y)) / (
        mean(x * x) - mean(x) ** 2 + _SLOPE_DAMPING
    )
    return F.greatest(mean(y) + slope * (x - mean(x)), F.lit(0.0))


def _seasonal_factor(keys: list[Column | str]) -> Column:
    weight = F.pow(2.0, F.col("offset") / _SEASON_HALF_LIFE_MONTHS)
    observed, expected = (
        _weighted_history_sum(weight * F.col(name), keys)
        for name in ("visits", "expected")
    )
    return (observed + _SEASON_PRIOR_VISITS) / (expected + _SEASON_PRIOR_VISITS)


def run_visit_volume_forecast(
    spark: SparkSession, warehouse: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Forecast each specialty's monthly visits for the current fiscal year from prior years."""
    appointment_df = read_table(spark, warehouse, "appointment")
    return forecast_visit_volume(appointment_df, fiscal_year_start(as_of))
