"""Patients who were seen in primary care without a primary care provider (PCP)."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ambulytics.clinic import (
    EXTRACT_DATE,
    PCP_LOOKBACK_YEARS,
    has_pcp,
    has_status,
    is_seen_without_pcp,
    reports_pcp,
)
from ambulytics.functions.columns import all_not_null, default_if_null, sum_where
from ambulytics.functions.dates import (
    age_years,
    clamp_end,
    lookback_start,
    truncate_to_month,
    month_from_number,
    month_number,
)
from ambulytics.functions.windows import (
    partition_total,
    cumulative_window,
    running_count,
    running_sum,
)
from ambulytics.operators.asof import add_first_event_after
from ambulytics.operators.calendars import expand_intervals
from ambulytics.operators.intervals import sum_open_intervals
from ambulytics.operators.percentiles import histogram_percentile
from ambulytics.operators.periods import generate_month_series
from ambulytics.operators.ranking import first_per_key
from ambulytics.operators.skew import repeat_rows, salted_left_join
from ambulytics.sources.warehouse import register_temp_view, read_table, read_tables

EARLIEST_DATE_COLUMN = "earliest_no_pcp_appt_date"
LATEST_DATE_COLUMN = "latest_no_pcp_appt_date"


def no_pcp_patients(
    appointment: DataFrame,
    patient: DataFrame,
    pcp_snapshot: DataFrame,
    nurse_only: DataFrame,
    as_of: date,
    lookback_years: int = PCP_LOOKBACK_YEARS,
) -> DataFrame:
    """Build the cohort of registered patients seen without a PCP in the lookback period.

    A PCP change is the first appointment with a PCP, of any status, dated after the latest
    visit without one. The PCP ID and name come from the snapshot, falling back to that
    appointment; ``pcp_update_date`` comes from the appointment, falling back to the snapshot.
    The result has one row per combination of a patient's rows in ``patient``, ``pcp_snapshot``
    and ``nurse_only``.
    """
    cohort = (
        appointment.filter(is_seen_without_pcp(lookback_start(as_of, lookback_years)))
        .groupBy("mrn")
        .agg(
            F.min("appt_date").alias(EARLIEST_DATE_COLUMN),
            F.max("appt_date").alias(LATEST_DATE_COLUMN),
        )
    )
    pcp_appointments = appointment.filter(
        has_pcp() & (F.col("appt_date") > lookback_start(as_of, lookback_years))
    )
    order_by = ["appt_time", "csn", "appt_date", "pcp_prov_id", "pcp_name"]
    with_pcp_change = add_first_event_after(
        cohort, pcp_appointments, ["mrn"], LATEST_DATE_COLUMN, "appt_date", order_by
    )

    # Collapse duplicate rows into counts before the joins and expand them again at the end.
    ages = patient.groupBy(
        "mrn", age_years("birth_date", as_of).alias("current_pt_age")
    ).agg(F.count("*").alias("records"))
    nurse_only_counts = nurse_only.groupBy("mrn").agg(F.count("*").alias("listings"))
    snapshot_counts = (
        pcp_snapshot.filter(reports_pcp())
        .withColumnsRenamed({"pat_mrn_id": "mrn", "pcp_name": "cur_pcp_name"})
        .groupBy("mrn", "cur_pcp_prov_id", "cur_pcp_name", "pcp_report_date")
        .agg(F.count("*").alias("reports"))
    )
    repeat_count = (
        F.col("records")
        * default_if_null("listings", 1)
        * default_if_null("reports", 1)
    )
    patients = with_pcp_change.join(ages, "mrn").join(nurse_only_counts, "mrn", "left")
    with_repeat_counts = salted_left_join(patients, snapshot_counts, ["mrn"]).select(
        "mrn",
        EARLIEST_DATE_COLUMN,
        LATEST_DATE_COLUMN,
        F.when(all_not_null("listings"), "Yes")
        .otherwise("No")
        .alias("only_nurse_encs"),
        F.coalesce("cur_pcp_prov_id", "pcp_prov_id").alias("pcp_prov_id"),
        F.coalesce("cur_pcp_name", "pcp_name").alias("pcp_name"),
        F.coalesce("appt_date", "pcp_report_date").alias("pcp_update_date"),
        "current_pt_age",
        repeat_count.alias("copies"),
    )
    return repeat_rows(with_repeat_counts, "copies")


def no_pcp_daily(cohort: DataFrame, dim_date: DataFrame, as_of: date) -> DataFrame:
    """Build the daily roster by expanding each cohort row to one row per day without a PCP.

    The interval runs from the first visit to the PCP update date, capped at ``as_of``. A snapshot
    dated before that visit gives an empty interval, which yields one row with a null date. Rows
    are expanded within their existing partitions, which ``no_pcp_patients`` has already balanced.
    """
    daily_rows = expand_intervals(
        cohort, dim_date, EARLIEST_DATE_COLUMN, clamp_end("pcp_update_date", as_of)
    )
    return daily_rows.select("calendar_date", "mrn")


def compute_no_pcp_daily_volume(
    cohort: DataFrame,
    dim_date: DataFrame,
    as_of: date,
    lookback_years: int = PCP_LOOKBACK_YEARS,
) -> DataFrame:
    """Count roster rows and patients per day of the lookback without building the daily roster."""
    start_date = F.lit(lookback_start(as_of, lookback_years))
    end_date = F.lit(as_of)
    interval_end = clamp_end("pcp_update_date", as_of).alias("until")
    # A patient's intervals all start on the same day, so the longest one contains the others.
    intervals = (
        cohort.groupBy("mrn", "only_nurse_encs", EARLIEST_DATE_COLUMN, interval_end)
        .count()
        .withColumn(
            "longest", (running_count(["mrn"], [F.desc("until")]) == 1).cast("int")
        )
    )
    nurse_only_weight = F.when(
        F.col("only_nurse_encs") == "Yes", F.col("longest")
    ).otherwise(0)
    daily_totals = sum_open_intervals(
        intervals,
        [],
        "calendar_date",
        start_date,
        end_date,
        roster_rows=(EARLIEST_DATE_COLUMN, "until", "count"),
        patients=(EARLIEST_DATE_COLUMN, "until", "longest"),
        nurse_only_patients=(EARLIEST_DATE_COLUMN, "until", nurse_only_weight),
    )
    date_spine = dim_date.filter(F.col("calendar_date").between(start_date, end_date))
    return (
        date_spine.select("calendar_date")
        .join(daily_totals, "calendar_date", "left")
        .fillna(0)
    )


def compute_no_pcp_monthly_flow(
    cohort: DataFrame, as_of: date, lookback_years: int = PCP_LOOKBACK_YEARS
) -> DataFrame:
    """Compute the cohort's opening count, entries, PCP assignments and closing count per month."""
    entry_event = F.struct(
        F.col(EARLIEST_DATE_COLUMN).alias("day"),
        F.lit(None).cast("int").alias("waited"),
    )
    assignment_event = F.struct(F.col("assigned_on").alias("day"), "waited")
    is_assignment = all_not_null("waited")
    monthly_events = (
        _compute_wait_times(cohort, as_of)
        .select(F.inline(F.array(entry_event, assignment_event)))
        .groupBy(truncate_to_month("day").alias("month_start"), "waited")
        .count()
        .groupBy("month_start")
        .agg(
            sum_where(~is_assignment, "count").alias("entered"),
            sum_where(is_assignment, "count").alias("assigned"),
            histogram_percentile("waited").alias("median_days_to_pcp"),
        )
    )
    net_change = F.col("entered") - F.col("assigned")
    closing_count = running_sum(net_change, [], ["month_start"])
    return (
        generate_month_series(
            cohort.sparkSession, as_of, 12 * lookback_years + 1, "month_start"
        )
        .join(monthly_events, "month_start", "left")
        .fillna({"entered": 0, "assigned": 0})
        .select(
            "month_start",
            (closing_count - net_change).alias("opening"),
            "entered",
            "assigned",
            closing_count.alias("closing"),
            "median_days_to_pcp",
        )
    )


def compute_pcp_assignment_curve(cohort: DataFrame, as_of: date) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share of patients without a PCP by days elapsed.

    Patients still unassigned at ``as_of`` are censored. Nurse-only patients get a separate curve.
    """
    partition_by = ["only_nurse_encs"]
    order_by = ["duration_days"]
    exits = F.col("assigned") + F.col("censored")
    at_risk = (
        partition_total(exits, partition_by)
        - running_sum(exits, partition_by, order_by)
        + exits
    )
    conditional_survival = 1 - F.col("assigned") / F.col("at_risk")
    return (
        _compute_wait_times(cohort, as_of)
        .groupBy(*partition_by, F.col("waited").alias("duration_days"))
        .agg(
            F.count("assigned_on").alias("assigned"),
            F.count_if(F.isnull("assigned_on")).alias("censored"),
        )
        .select(
            *partition_by, *order_by, at_risk.alias("at_risk"), "assigned", "censored"
        )
        .withColumn(
            "still_without_share",
            F.product(conditional_survival).over(
                cumulative_window(partition_by, order_by)
            ),
        )
    )


def no_pcp_cohort_backfill(
    appointment: DataFrame,
    patient: DataFrame,
    as_of: date,
    num_months: int = 26,
    lookback_years: int = PCP_LOOKBACK_YEARS,
) -> DataFrame:
    """Backfill the point-in-time cohort size at each of the last ``num_months`` month starts.

    To avoid recomputing the cohort per month, each visit without a PCP is treated as an interval.
    It is valid from the next month start until the patient's next such visit supersedes it or it
    falls outside the lookback period.
    """
    start_date = lookback_start(as_of, lookback_years + num_months // 12 + 1)
    is_no_pcp_visit = is_seen_without_pcp(start_date)
    later_dates_window = Window.partitionBy("mrn").orderBy(F.desc("appt_date"))
    later_dates_window = later_dates_window.rowsBetween(Window.unboundedPreceding, -1)
    appt_month = month_number("appt_date")
    no_pcp_intervals = (
        appointment.filter(
            F.col("appt_date").between(start_date, as_of)
            & (is_no_pcp_visit | has_pcp())
        )
        .groupBy("mrn", "appt_date")
        .agg(
            F.bool_or(is_no_pcp_visit).alias("without"),
            F.bool_or(has_pcp()).alias("with"),
        )
        .select(
            "mrn",
            "without",
            appt_month.alias("month"),
            F.min(F.when(F.col("without"), appt_month))
            .over(later_dates_window)
            .alias("replaced_in"),
            F.min(F.when(F.col("with"), appt_month))
            .over(later_dates_window)
            .alias("gained_in"),
        )
        .filter("without")
        .join(patient.select("mrn").distinct(), "mrn")
    )
    end_month = F.least("replaced_in", F.col("month") + 12 * lookback_years)
    as_of_month = month_number(F.lit(as_of))
    monthly_totals = sum_open_intervals(
        no_pcp_intervals,
        [],
        "as_of",
        as_of_month - num_months + 1,
        as_of_month,
        cohort_patients=(F.col("month") + 1, end_month, F.lit(1)),
        gained_pcp=(F.col("gained_in") + 1, end_month, F.lit(1)),
    ).withColumn("as_of", month_from_number("as_of"))
    return (
        generate_month_series(appointment.sparkSession, as_of, num_months, "as_of")
        .join(monthly_totals, "as_of", "left")
        .fillna(0)
        .withColumn("still_without", F.col("cohort_patients") - F.col("gained_pcp"))
    )


def build_no_pcp_outreach_list(
    cohort: DataFrame, appointment: DataFrame, as_of: date
) -> DataFrame:
    """Return patients still without a PCP at ``as_of``, with their next scheduled appointment."""
    start_of_day = F.lit(as_of).cast("timestamp_ntz")
    next_appointments = first_per_key(
        appointment.filter(
            has_status("Scheduled") & (F.col("appt_time") >= start_of_day)
        ),
        ["mrn"],
        ["appt_time", "department_name"],
    )
    return (
        _deduplicate_cohort(cohort, as_of)
        .filter(F.isnull("updated_on"))
        .join(next_appointments, "mrn", "left")
        .select(
            "mrn",
            LATEST_DATE_COLUMN,
            "only_nurse_encs",
            "current_pt_age",
            F.datediff(F.lit(as_of), EARLIEST_DATE_COLUMN).alias("days_without_pcp"),
            F.col("appt_time").alias("next_appt_time"),
            F.col("department_name").alias("next_department"),
        )
    )


def _deduplicate_cohort(cohort: DataFrame, as_of: date) -> DataFrame:
    """Return one row per patient, with their first PCP update up to ``as_of`` in ``updated_on``."""
    update_date = F.col("pcp_update_date")
    return cohort.groupBy(
        "mrn", EARLIEST_DATE_COLUMN, LATEST_DATE_COLUMN, "only_nurse_encs"
    ).agg(
        F.min(F.when(update_date <= as_of, update_date)).alias("updated_on"),
        F.max("current_pt_age").alias("current_pt_age"),
    )


def _compute_wait_times(cohort: DataFrame, as_of: date) -> DataFrame:
    """Compute the days ``waited`` for a PCP by each patient who entered the cohort by ``as_of``.

    For unassigned patients, ``assigned_on`` is null and the wait is measured up to ``as_of``.
    ``assigned_on`` never precedes the cohort entry date.
    """
    assigned_on = F.when(
        all_not_null("updated_on"), F.greatest("updated_on", EARLIEST_DATE_COLUMN)
    )
    return (
        _deduplicate_cohort(cohort, as_of)
        .filter(F.col(EARLIEST_DATE_COLUMN) <= as_of)
        .withColumn("assigned_on", assigned_on)
        .withColumn(
            "waited", F.datediff(clamp_end("assigned_on", as_of), EARLIEST_DATE_COLUMN)
        )
    )


def run_no_pcp_patients(
    spark: SparkSession, warehouse: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Register a temp view of the patients seen without a PCP in the last three years."""
    tables = read_tables(
        spark, warehouse, "appointment", "patient", "pcp_snapshot", "nurse_only"
    )
    return register_temp_view("no_pcp_patients", no_pcp_patients(*tables, as_of))


def run_no_pcp_daily(
    spark: SparkSession, warehouse: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Register a temp view of the daily roster of patients without a PCP."""
    cohort = run_no_pcp_patients(spark, warehouse, as_of)
    dim_date = read_table(spark, warehouse, "dim_date")
    return register_temp_view("no_pcp_daily", no_pcp_daily(cohort, dim_date, as_of))


def run_no_pcp_daily_volume(
    spark: SparkSession, warehouse: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Count the patients without a PCP on each day."""
    cohort = run_no_pcp_patients(spark, warehouse, as_of)
    return compute_no_pcp_daily_volume(
        cohort, read_table(spark, warehouse, "dim_date"), as_of
    )


def run_no_pcp_monthly_flow(
    spark: SparkSession, warehouse: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Report the monthly inflow and outflow of patients without a PCP."""
    return compute_no_pcp_monthly_flow(
        run_no_pcp_patients(spark, warehouse, as_of), as_of
    )


def run_pcp_assignment_curve(
    spark: SparkSession, warehouse: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Estimate how long patients stay without a PCP."""
    return compute_pcp_assignment_curve(
        run_no_pcp_patients(spark, warehouse, as_of), as_of
    )


def run_no_pcp_cohort_backfill(
    spark: SparkSession, warehouse: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Backfill the number of patients without a PCP at each past month start."""
    return no_pcp_cohort_backfill(
        *read_tables(spark, warehouse, "appointment", "patient"), as_of
    )


def run_no_pcp_outreach_list(
    spark: SparkSession, warehouse: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Build the outreach list of patients who still have no PCP."""
    cohort = run_no_pcp_patients(spark, warehouse, as_of)
    return build_no_pcp_outreach_list(
        cohort, read_table(spark, warehouse, "appointment"), as_of
    )
