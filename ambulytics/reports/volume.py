"""Visit volume by provider, organization, payer and day."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ambulytics.clinic import EXTRACT_DATE, SPECIALTY_COLUMN, visits
from ambulytics.functions.columns import sum_where
from ambulytics.functions.dates import (
    truncate_to_month,
    month_from_number,
    month_number,
)
from ambulytics.functions.windows import share_of_total
from ambulytics.operators.calendars import with_calendar
from ambulytics.operators.intervals import sum_open_intervals
from ambulytics.operators.periods import fill_gaps
from ambulytics.operators.ranking import rank_descending
from ambulytics.sources.scratch import materialize
from ambulytics.sources.warehouse import read_table, read_tables

# Organization hierarchy, from the top level down.
ORG_LEVELS = ("subdivision_name", "activity_name", "department_name")


def compute_provider_volume_trends(
    appointment: DataFrame, dim_date: DataFrame
) -> DataFrame:
    """Compute gap-filled monthly visits per provider.

    Includes the year-over-year change, a trailing 12-month total and a rank within each month.
    """
    monthly_counts = (
        with_calendar(visits(appointment, "visit_prov_id"), dim_date, "appt_date")
        .groupBy("visit_prov_id", truncate_to_month("appt_date").alias("month_start"))
        .agg(F.count("*").alias("visits"))
    )
    provider_window = Window.partitionBy("visit_prov_id").orderBy("month_start")
    visits_last_year = F.col("visits_last_year")
    series = (
        fill_gaps(monthly_counts, ["visit_prov_id"], "month_start", "visits", "month")
        .withColumn("visits_last_year", F.lag("visits", 12).over(provider_window))
        .withColumn(
            "yearly_change",
            F.try_divide(F.col("visits") - visits_last_year, visits_last_year),
        )
        .withColumn(
            "trailing_visits", F.sum("visits").over(provider_window.rowsBetween(-11, 0))
        )
    )
    ranked = rank_descending(
        materialize(series), ["month_start"], "visits", "month_rank"
    )
    return ranked.select(*series.columns, "month_rank")


def volume_org_rollup(appointment: DataFrame) -> DataFrame:
    """Roll up visits and distinct patients per fiscal year at every level of the organization.

    ``org_level`` is 0 for the clinic total and distinguishes subtotals from units with a null name.
    Each patient's units are sorted, and a row counts the patient only at or below the first level
    that differs from the previous row. This replaces four distinct counts with sums.
    """
    rollup_keys = ["fiscal_year", *ORG_LEVELS]
    prev_unit = F.col("before")
    first_changed_level = F.when(prev_unit.isNull(), 0)
    for depth, name in enumerate(ORG_LEVELS, start=1):
        first_changed_level = first_changed_level.when(
            ~F.col(name).eqNullSafe(prev_unit[name]), depth
        )
    patient_window = Window.partitionBy("fiscal_year", "mrn").orderBy(*ORG_LEVELS)
    level = F.col("org_level")
    unit_keys = [
        F.when(level >= depth, F.col(name)).alias(name)
        for depth, name in enumerate(rollup_keys)
    ]
    unit_totals = (
        visits(appointment)
        .groupBy(*rollup_keys, "mrn")
        .count()
        .withColumn("before", F.lag(F.struct(*ORG_LEVELS)).over(patient_window))
        .groupBy(*rollup_keys, first_changed_level.alias("new_from"))
        .agg(F.sum("count").alias("visits"), F.count("mrn").alias("patients"))
        .withColumn("org_level", F.explode(F.lit(list(range(len(rollup_keys))))))
        .groupBy(level, *unit_keys)
        .agg(
            F.sum("visits").alias("visits"),
            sum_where(F.col("new_from") <= level, "patients").alias("patients"),
        )
    )
    parent_keys = [
        F.when(level > depth, F.col(name))
        for depth, name in enumerate(rollup_keys[:-1])
    ]
    share = F.when(level > 0, share_of_total("visits", [level, *parent_keys]))
    return unit_totals.select(
        "fiscal_year",
        level,
        *ORG_LEVELS,
        "visits",
        "patients",
        share.alias("share_of_parent")
    )


def compute_payer_mix_shift(appointment: DataFrame) -> DataFrame:
    """Compute each payer class's share of a department's yearly visits, and its prior-year share.

    A class that had visits only in the prior year still gets a row, with zero visits.
    """
    year_keys = ["department_name", "fiscal_year"]
    year_offset = F.col("age")
    return (
        visits(appointment, *year_keys)
        .groupBy(*year_keys, "fin_class_name")
        .count()
        .withColumn("age", F.explode(F.lit([0, 1])))
        .withColumn("fiscal_year", F.col("fiscal_year") + year_offset)
        .repartition(*year_keys)
        .groupBy(*year_keys, "fin_class_name")
        .agg(
            sum_where(year_offset == 0, "count").alias("visits"),
            sum_where(year_offset == 1, "count").alias("visits_before"),
        )
        .withColumn("share", share_of_total("visits", year_keys))
        .withColumn("previous_share", share_of_total("visits_before", year_keys))
        .filter(F.col("share").isNotNull())
        .drop("visits_before")
    )


def active_patients_rolling(
    appointment: DataFrame, dim_date: DataFrame, as_of: date, active_months: int = 36
) -> DataFrame:
    """Count seen, active, joined and lapsed patients per specialty and month.

    A visit keeps a patient active for ``active_months``. Each active interval is cut off at the
    patient's next visit month, so intervals never overlap and distinct counts become plain sums.
    """
    month = F.col("month")
    patient_window = Window.partitionBy(SPECIALTY_COLUMN, "mrn").orderBy(month)
    expiry = month + active_months
    patient_months = (
        visits(appointment, "mrn", SPECIALTY_COLUMN, "appt_date")
        .select(SPECIALTY_COLUMN, "mrn", month_number("appt_date").alias("month"))
        .distinct()
        .withColumn("previous", F.lag(month).over(patient_window))
        .withColumn("next", F.lead(month).over(patient_window))
    )
    calendar_months = dim_date.select(month_number("calendar_date").alias("month"))
    totals = sum_open_intervals(
        patient_months,
        [SPECIALTY_COLUMN],
        "month",
        calendar_months.agg(F.min(month)).scalar(),
        month_number(F.lit(as_of)),
        seen_patients=(month, month, F.lit(1)),
        active_patients=(month, F.least("next", expiry) - 1, F.lit(1)),
        joined=(
            month,
            month,
            F.when(month - F.col("previous") <= active_months, 0).otherwise(1),
        ),
        lapsed=(expiry, expiry, F.when(F.col("next") <= expiry, 0).otherwise(1)),
    )
    return totals.join(calendar_months, "month", "left_semi").select(
        SPECIALTY_COLUMN,
        month_from_number(month).alias("month_start"),
        "seen_patients",
        "active_patients",
        "joined",
        "lapsed",
    )


def detect_daily_volume_outliers(
    appointment: DataFrame,
    dim_date: DataFrame,
    as_of: date,
    baseline_days: int = 20,
    sigmas: int = 3,
) -> DataFrame:
    """Compare each specialty's visit count on each past business day with its rolling median.

    The baseline is the median of the preceding ``baseline_days`` business days. Counts are roughly
    Poisson, so the standard deviation is estimated as ``sqrt(baseline + 1)``. A day is an outlier
    if it is more than ``sigmas`` standard deviations from the baseline.
    """
    day = F.col("calendar_date")
    business_days = dim_date.filter(F.col("isbusinessday") & (day < as_of))
    daily_counts = (
        with_calendar(visits(appointment, SPECIALTY_COLUMN), business_days, "appt_date")
        .groupBy(SPECIALTY_COLUMN, F.col("appt_date").alias("calendar_date"))
        .agg(F.count("*").alias("visits"))
    )
    filled_counts = fill_gaps(
        daily_counts, [SPECIALTY_COLUMN], "calendar_date", "visits", "day"
    )
    series = with_calendar(filled_counts, business_days, "calendar_date").select(
        daily_counts.columns
    )
    baseline_window = (
        Window.partitionBy(SPECIALTY_COLUMN)
        .orderBy(day)
        .rowsBetween(-baseline_days, -1)
    )
    median = F.percentile("visits", 0.5).over(baseline_window)
    deviation = F.col("visits") - F.col("baseline")
    outlier_label = (
        F.when(deviation * deviation <= sigmas**2 * (F.col("baseline") + 1), "normal")
        .when(deviation > 0, "high")
        .when(deviation < 0, "low")
    )
    return series.withColumn(
        "baseline", F.when(F.count("*").over(baseline_window) == baseline_days, median)
    ).withColumn("verdict", outlier_label)


def run_provider_volume_trends(spark: SparkSession, warehouse: str) -> DataFrame:
    """Report monthly visit trends per provider."""
    return compute_provider_volume_trends(
        *read_tables(spark, warehouse, "appointment", "dim_date")
    )


def run_volume_org_rollup(spark: SparkSession, warehouse: str) -> DataFrame:
    """Roll up visits and patients at every level of the organization."""
    return volume_org_rollup(read_table(spark, warehouse, "appointment"))


def run_payer_mix_shift(spark: SparkSession, warehouse: str) -> DataFrame:
    """Report the year-over-year change in each department's payer mix."""
    return compute_payer_mix_shift(read_table(spark, warehouse, "appointment"))


def run_active_patients_rolling(
    spark: SparkSession, warehouse: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Count each specialty's active patients over a rolling three-year window."""
    return active_patients_rolling(
        *read_tables(spark, warehouse, "appointment", "dim_date"), as_of
    )


def run_daily_volume_outliers(
    spark: SparkSession, warehouse: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Flag business days with outlier visit counts, e.g. due to a closure or a missing file."""
    return detect_daily_volume_outliers(
        *read_tables(spark, warehouse, "appointment", "dim_date"), as_of
    )
