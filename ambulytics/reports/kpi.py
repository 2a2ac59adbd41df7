"""Visit volume KPIs per specialty: history, targets, year-end projections and target backtests."""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ambulytics.clinic import EXTRACT_DATE, SPECIALTY_COLUMN, has_status, visits
from ambulytics.functions.columns import all_not_null, default_if_null, sum_where
from ambulytics.functions.dates import shift_years
from ambulytics.functions.numbers import ratio, relative_change
from ambulytics.functions.windows import (
    group_max,
    partition_total,
    previous_period,
    running_count,
    running_mean,
    running_sum,
    same_period_last_year,
    seasonal_index,
)
from ambulytics.operators.periods import (
    current_period,
    filter_latest_period,
    filter_prior_periods,
)
from ambulytics.sources.warehouse import (
    register_temp_view,
    read_recent_appointments,
    read_table,
)

HISTORY_YEARS = 3
# The annual target is the highest annual total in the history multiplied by this factor.
TARGET_GROWTH = Decimal("1.05")

_FRACTION_TYPE = "decimal(6,4)"
_MEAN_TYPE = "decimal(18,6)"
_TARGET_TYPE = "decimal(18,2)"


def monthly_visits(appointment: DataFrame) -> DataFrame:
    """Count completed visits per specialty, fiscal year, month and period; null if there are none.

    The KPIs need only this small aggregate, so they can share a single scan of the appointments.
    """
    fiscal_period = F.month("fiscal_yearmonth").alias("fiscal_period")
    return appointment.groupBy(
        "month_start", SPECIALTY_COLUMN, "fiscal_year", fiscal_period
    ).agg(
        F.sum(F.when(has_status("Completed"), all_not_null("csn").cast("long"))).alias(
            "visits"
        )
    )


def kpi_history(
    appointment: DataFrame,
    years: int = HISTORY_YEARS,
    current_fiscal_year: int | None = None,
) -> DataFrame:
    """Aggregate appointments by month and apply ``build_kpi_history_from_monthly``."""
    return build_kpi_history_from_monthly(
        monthly_visits(appointment), years, current_fiscal_year
    )


def kpi_current(
    appointment: DataFrame,
    history: DataFrame,
    growth: Decimal = TARGET_GROWTH,
    current_fiscal_year: int | None = None,
) -> DataFrame:
    """Aggregate appointments by month and apply ``build_kpi_current_from_monthly``."""
    return build_kpi_current_from_monthly(
        monthly_visits(appointment), history, growth, current_fiscal_year
    )


def build_kpi_history_from_monthly(
    monthly: DataFrame,
    years: int = HISTORY_YEARS,
    current_fiscal_year: int | None = None,
) -> DataFrame:
    """Compute monthly and yearly visit totals and variances per specialty for prior fiscal years.

    The current fiscal year defaults to the latest with any booking. ``annualized_weighted_avg``
    is the month's share of its year. A month is compared with the same month a year earlier, and a
    year with the most recent earlier year that has visits, both within the reported years only.
    """
    prior_months = (
        filter_prior_periods(monthly, "fiscal_year", years, current_fiscal_year)
        .filter(all_not_null("visits"))
        .groupBy(SPECIALTY_COLUMN, "fiscal_year", "month_start")
        .agg(F.sum("visits").alias("visits"))
    )
    totals = (
        prior_months.withColumn(
            "monthly", partition_total("visits", [SPECIALTY_COLUMN, "month_start"])
        )
        .withColumn(
            "yearly", partition_total("visits", [SPECIALTY_COLUMN, "fiscal_year"])
        )
        .withColumn(
            "monthly_before",
            same_period_last_year("monthly", [SPECIALTY_COLUMN], "month_start"),
        )
        .withColumn(
            "yearly_before",
            previous_period("yearly", [SPECIALTY_COLUMN], "fiscal_year"),
        )
    )
    return totals.select(
        F.col("monthly").alias("specialty_monthly_total"),
        F.col("monthly_before").alias("previous_year_monthly_total"),
        relative_change("monthly", "monthly_before", _FRACTION_TYPE).alias(
            "fiscal_period_variance"
        ),
        F.col("yearly").alias("specialty_fy_total"),
        ratio("yearly", F.lit(12), _MEAN_TYPE).alias("avg_monthly_volume"),
        relative_change("yearly", "yearly_before", _FRACTION_TYPE).alias(
            "fiscal_year_variance"
        ),
        ratio("monthly", "yearly", _FRACTION_TYPE).alias("annualized_weighted_avg"),
        "fiscal_year",
        "month_start",
        SPECIALTY_COLUMN,
    )


def compute_seasonal_targets(
    history: DataFrame, growth: Decimal = TARGET_GROWTH
) -> DataFrame:
    """Allocate each specialty's peak annual total times ``growth`` across the year after the history.

    A month's weight is its mean share over the years that include it, so weights may not sum to 1.
    Only months present in the latest history year get a target.
    """
    weight = seasonal_index(
        "annualized_weighted_avg", [SPECIALTY_COLUMN], "month_start"
    )
    max_annual_visits = group_max("specialty_fy_total", [SPECIALTY_COLUMN])
    weighted = history.withColumn(
        "target", (max_annual_visits * F.lit(growth)).cast(_TARGET_TYPE)
    ).withColumn("weight", weight.cast(_MEAN_TYPE))
    return filter_latest_period(weighted, "fiscal_year").select(
        shift_years("month_start", 1).alias("month_start"),
        SPECIALTY_COLUMN,
        F.col("weight").alias("target_weighted_average"),
        F.col("target").alias("fiscal_year_target"),
        (F.col("weight") * F.col("target"))
        .cast(_MEAN_TYPE)
        .alias("target_average_monthly_volume"),
    )


def build_kpi_current_from_monthly(
    monthly: DataFrame,
    history: DataFrame,
    growth: Decimal = TARGET_GROWTH,
    current_fiscal_year: int | None = None,
) -> DataFrame:
    """Join the current fiscal year's monthly targets per specialty to the year-to-date actuals.

    Despite its name, ``annual_volume_projection`` is the year-to-date monthly mean. A month without a
    target has no row, but its visits still count toward the running aggregates.
    """
    window_args = ([SPECIALTY_COLUMN], ["month_start", "fiscal_period"])
    actuals = (
        filter_latest_period(monthly, "fiscal_year", current_fiscal_year)
        .filter(all_not_null("visits"))
        .select(
            "*",
            running_sum("visits", *window_args).alias("visits_ytd"),
            running_count(*window_args).alias("months_so_far"),
            running_mean("visits", *window_args, _MEAN_TYPE).alias(
                "annual_volume_projection"
            ),
        )
    )
    return (
        compute_seasonal_targets(history, growth)
        .join(actuals, ["month_start", SPECIALTY_COLUMN], "left")
        .orderBy(SPECIALTY_COLUMN, "month_start", "fiscal_period")
    )


def compute_kpi_year_end_outlook(current_kpis: DataFrame, as_of: date) -> DataFrame:
    """Compute each specialty's target attainment over closed months and project full-year visits."""
    is_closed = F.col("month_start") < as_of.replace(day=1)
    totals = (
        current_kpis.filter(all_not_null(SPECIALTY_COLUMN, "month_start"))
        .groupBy(SPECIALTY_COLUMN, "fiscal_year_target")
        .agg(
            sum_where(is_closed, "visits").alias("visits_to_date"),
            sum_where(is_closed, "target_average_monthly_volume").alias("target"),
            sum_where(is_closed, "target_weighted_average")
            .cast("double")
            .alias("closed_weight"),
            F.sum("target_weighted_average").cast("double").alias("year_weight"),
        )
    )
    visits_to_date = F.col("visits_to_date")
    return totals.select(
        SPECIALTY_COLUMN,
        "fiscal_year_target",
        visits_to_date,
        F.col("target").cast(_MEAN_TYPE).alias("target_to_date"),
        F.try_divide(visits_to_date, F.col("target").cast("double")).alias(
            "attainment"
        ),
        F.try_divide(visits_to_date * F.col("year_weight"), "closed_weight").alias(
            "projected_visits"
        ),
    )


def kpi_target_backtest(
    appointment: DataFrame, years: int = HISTORY_YEARS, growth: Decimal = TARGET_GROWTH
) -> DataFrame:
    """Backtest the target rule on every completed fiscal year and measure its error.

    ``monthly_error`` is the sum of absolute monthly errors divided by the year's visits.
    """
    year_keys = [SPECIALTY_COLUMN, "fiscal_year"]
    # Each month is the actual for its own year (age 0) and a baseline for the following years.
    lagged_months = (
        visits(appointment, SPECIALTY_COLUMN, "month_start")
        .filter(F.col("fiscal_year") < current_period(appointment, "fiscal_year"))
        .groupBy(*year_keys, F.month("month_start").alias("month"))
        .agg(F.count("*").alias("visits"))
        .withColumn("total", partition_total("visits", year_keys))
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(years))))
        .withColumn("fiscal_year", F.col("fiscal_year") + F.col("age"))
    )
    is_baseline = F.col("age") > 0

    def when_baseline(value: Column) -> Column:
        return F.when(is_baseline, value)

    monthly_targets = (
        lagged_months.withColumn(
            "target",
            group_max(when_baseline(F.col("total")), year_keys) * float(growth),
        )
        .groupBy(*year_keys, "target", "month")
        .agg(
            F.collect_set(when_baseline(F.col("age"))).alias("bases"),
            default_if_null(
                F.avg(when_baseline(F.col("visits") / F.col("total")))
            ).alias("weight"),
            sum_where(~is_baseline, "visits").alias("visits"),
        )
    )
    abs_error = F.abs(F.col("weight") * F.col("target") - F.col("visits"))
    return (
        monthly_targets.groupBy(*year_keys)
        .agg(
            F.size(F.array_distinct(F.flatten(F.collect_list("bases")))).alias(
                "base_years"
            ),
            F.max("target").alias("target"),
            F.sum("visits").alias("actual"),
            F.try_divide(F.sum(abs_error), F.sum("visits")).alias("monthly_error"),
        )
        .filter((F.col("base_years") > 0) & (F.col("actual") > 0))
    )


def run_kpi_history(spark: SparkSession, warehouse: str) -> DataFrame:
    """Register a temp view of visits per specialty and month for the past three fiscal years."""
    appointment = read_recent_appointments(spark, warehouse, HISTORY_YEARS)
    return register_temp_view("kpi_history", kpi_history(appointment))


def run_kpi_current(spark: SparkSession, warehouse: str) -> DataFrame:
    """Register temp views of the KPI history and the current fiscal year's targets and actuals."""
    appointment = read_recent_appointments(spark, warehouse, HISTORY_YEARS)
    history = register_temp_view("kpi_history", kpi_history(appointment))
    return register_temp_view("kpi_current", kpi_current(appointment, history))


def run_kpi_year_end_outlook(
    spark: SparkSession, warehouse: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Project each specialty's visits to the end of the fiscal year."""
    return compute_kpi_year_end_outlook(run_kpi_current(spark, warehouse), as_of)


def run_kpi_target_backtest(spark: SparkSession, warehouse: str) -> DataFrame:
    """Backtest the target rule against past fiscal years."""
    return kpi_target_backtest(read_table(spark, warehouse, "appointment"))
