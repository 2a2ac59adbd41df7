"""Scheduling reports: wait times, booking backlog, missed visits and double booking."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ambulytics.clinic import (
    ACCESS_TARGET_DAYS,
    EXTRACT_DATE,
    SPECIALTY_COLUMN,
    has_status,
    visits,
)
from ambulytics.functions.columns import all_not_null, default_if_null, sum_where
from ambulytics.functions.dates import wall_clock_seconds_between, truncate_to_day
from ambulytics.functions.pivots import pivot_count
from ambulytics.functions.text import classify_codes, text_in, whole_number
from ambulytics.operators.calendars import with_calendar
from ambulytics.operators.graphs import trace_roots
from ambulytics.operators.intervals import sum_open_intervals
from ambulytics.operators.percentiles import histogram_percentile
from ambulytics.operators.skew import skew_join
from ambulytics.sources.scratch import materialize
from ambulytics.sources.warehouse import read_table, read_tables

WAIT_PERCENTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}

# Maps each output count column to the appointment status it counts.
OUTCOMES = {
    "completed": "Completed",
    "canceled": "Canceled",
    "no_show": "No Show",
    "scheduled": "Scheduled",
}

MINUTES_PER_DAY = 24 * 60


def compute_wait_percentiles(appointment: DataFrame) -> DataFrame:
    """Compute exact percentiles of the days from booking to visit, excluding negative waits."""
    group_keys = [SPECIALTY_COLUMN, "prc_name", "fiscal_year"]
    wait_days = whole_number("days_to_appt")
    wait_stats = (
        visits(appointment)
        .groupBy(*group_keys, "days_to_appt")
        .count()
        .withColumn("wait", F.when(wait_days >= 0, wait_days))
        .groupBy(*group_keys)
        .agg(
            F.sum("count").alias("visits"),
            sum_where(all_not_null("wait"), "count").alias("measured"),
            histogram_percentile("wait", list(WAIT_PERCENTILES.values())).alias(
                "found"
            ),
            F.max("wait").alias("longest"),
        )
    )
    percentiles = [
        F.get("found", i).alias(name) for i, name in enumerate(WAIT_PERCENTILES)
    ]
    return wait_stats.select(*group_keys, "visits", "measured", *percentiles, "longest")


def booking_backlog_daily(
    appointment: DataFrame, dim_date: DataFrame, as_of: date
) -> DataFrame:
    """Compute the number of open bookings and their mean wait per specialty and day.

    A booking is open from the day it is made until the day before its visit or its cancellation.
    """
    start_date = F.col("appt_made_date")
    end_date = F.col("last_open")
    count = F.col("count")
    last_open = F.least("appt_date", truncate_to_day("appt_canc_dttm")) - 1
    bookings = (
        with_calendar(
            appointment.filter(all_not_null(start_date)), dim_date, "appt_date"
        )
        .groupBy(SPECIALTY_COLUMN, start_date, last_open.alias("last_open"))
        .count()
    )
    daily_totals = sum_open_intervals(
        bookings,
        [SPECIALTY_COLUMN],
        "calendar_date",
        dim_date.agg(F.min("calendar_date")).scalar(),
        F.lit(as_of),
        open_bookings=(start_date, end_date, count),
        booking_day_sum=(start_date, end_date, count * F.unix_date(start_date)),
        waiting_over_ten=(start_date + ACCESS_TARGET_DAYS + 1, end_date, count),
    )
    total_wait = F.col("open_bookings") * F.unix_date("calendar_date") - F.col(
        "booking_day_sum"
    )
    return with_calendar(daily_totals, dim_date, "calendar_date").select(
        SPECIALTY_COLUMN,
        "calendar_date",
        "open_bookings",
        (total_wait / F.col("open_bookings")).alias("mean_days_waited"),
        "waiting_over_ten",
    )


def appointment_outcome_rates(
    appointment: DataFrame, notice_hours: int = 24
) -> DataFrame:
    """Compute appointment outcome counts and rates per department and month.

    A cancellation is late if it gives less than ``notice_hours`` of notice.
    """
    is_other = ~default_if_null(text_in("appt_status", OUTCOMES.values()), False)
    is_late = (
        wall_clock_seconds_between("appt_canc_dttm", "appt_time") < notice_hours * 3600
    )
    return (
        appointment.groupBy("department_name", "month_start")
        .agg(
            *pivot_count("appt_status", OUTCOMES, F.lit(1)),
            F.count_if(is_other).alias("other_status"),
            F.count_if(has_status("Canceled") & is_late).alias("late_canceled"),
        )
        .withColumn(
            "no_show_rate",
            F.try_divide("no_show", F.col("completed") + F.col("no_show")),
        )
        .withColumn("late_cancel_rate", F.try_divide("late_canceled", "canceled"))
    )


def compute_missed_visit_rebooking(appointment: DataFrame) -> DataFrame:
    """Count cancellations and no-shows followed by a completed visit in the same specialty.

    Also reports the median delay to that visit and how many occurred within 30 days.
    """
    group_keys = [SPECIALTY_COLUMN, "month_start", "missed_as"]
    status_groups = {
        name: [OUTCOMES[name]] for name in ("completed", "canceled", "no_show")
    }
    is_completed = F.col("missed_as") == "completed"
    # Rows are pre-aggregated by day, so the calendar bounds the size of each patient's window.
    later_days_window = (
        Window.partitionBy("mrn", SPECIALTY_COLUMN)
        .orderBy(F.unix_date("appt_date").desc())
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    next_visit_date = F.min(F.when(is_completed, F.col("appt_date"))).over(
        later_days_window
    )
    return (
        appointment.withColumn(
            "missed_as", classify_codes("appt_status", status_groups)
        )
        .filter(all_not_null("mrn", SPECIALTY_COLUMN, "appt_date", "missed_as"))
        .groupBy("mrn", "appt_date", *group_keys)
        .count()
        .withColumn("delay", F.datediff(next_visit_date, "appt_date"))
        .filter(~is_completed)
        .groupBy(*group_keys, "delay")
        .agg(F.sum("count").alias("count"))
        .groupBy(*group_keys)
        .agg(
            F.sum("count").alias("misses"),
            sum_where(all_not_null("delay"), "count").alias("recovered"),
            sum_where(F.col("delay") <= 30, "count").alias("within_30"),
            histogram_percentile("delay").alias("median_delay"),
        )
    )


def compute_canceled_slot_refill(appointment: DataFrame, as_of: date) -> DataFrame:
    """Compute the refill rate of past canceled slots per specialty and days of notice.

    A slot is identified by provider and start time. It counts as refilled if it has a non-canceled
    booking made on or after the cancellation date. This helps decide how much notice to require.
    """
    slot_keys = ["visit_prov_id", "appt_time"]
    past_appts = appointment.filter(
        all_not_null(*slot_keys) & (truncate_to_day("appt_time") < as_of)
    )
    is_canceled = default_if_null(has_status("Canceled"), False)
    canceled_slots = (
        past_appts.filter(is_canceled & (F.col("appt_canc_dttm") <= F.col("appt_time")))
        .groupBy(
            *slot_keys,
            SPECIALTY_COLUMN,
            truncate_to_day("appt_canc_dttm").alias("freed_on"),
        )
        .count()
    )
    booked_slots = (
        past_appts.filter(~is_canceled)
        .groupBy(*slot_keys)
        .agg(F.max("appt_made_date").alias("taken_on"))
    )
    return (
        canceled_slots.join(booked_slots, slot_keys, "left")
        .groupBy(
            SPECIALTY_COLUMN,
            F.datediff(truncate_to_day("appt_time"), "freed_on").alias("notice_days"),
        )
        .agg(
            F.sum("count").alias("cancellations"),
            sum_where(F.col("taken_on") >= F.col("freed_on"), "count").alias(
                "refilled"
            ),
        )
        .withColumn("refill_rate", F.col("refilled") / F.col("cancellations"))
    )


def compute_reschedule_chain_waits(appointment: DataFrame) -> DataFrame:
    """Trace each rescheduled appointment to its original booking and compute the total wait."""
    valid_appts = appointment.filter(all_not_null("csn"))
    parent_refs = valid_appts.select(
        F.col("rescheduled_from_csn").alias("csn"), "rescheduled_from_csn"
    )
    # Most bookings are not in a reschedule chain, so filter them out after a single full shuffle.
    linked_bookings = materialize(
        valid_appts.withColumn("exists", F.lit(True))
        .unionByName(parent_refs.filter(all_not_null("csn")), allowMissingColumns=True)
        .groupBy("csn")
        .agg(
            F.min("appt_made_date").alias("made_on"),
            F.max("appt_date").alias("due_on"),
            (F.bool_or("exists") & (F.count("rescheduled_from_csn") > 0)).alias(
                "is_linked"
            ),
        )
        .filter("is_linked")
    )
    edges = valid_appts.filter(all_not_null("rescheduled_from_csn")).select(
        F.col("csn").alias("node"), F.col("rescheduled_from_csn").alias("csn")
    )
    parents = (
        skew_join(edges, linked_bookings, ["csn"], "left_semi")
        .groupBy("node")
        .agg(F.min("csn").alias("parent"))
    )
    root_booking_dates = linked_bookings.select(F.col("csn").alias("root"), "made_on")
    return (
        skew_join(trace_roots(parents), root_booking_dates, ["root"], "left")
        .join(linked_bookings.select(F.col("csn").alias("node"), "due_on"), "node")
        .select(
            F.col("node").alias("csn"),
            F.col("root").alias("first_csn"),
            F.col("steps").alias("reschedules"),
            F.datediff("due_on", "made_on").alias("total_wait_days"),
            F.isnull("root").alias("in_loop"),
        )
    )


def provider_double_booking(appointment: DataFrame) -> DataFrame:
    """Compute booked minutes, distinct covered minutes and overlapping slots per provider and day."""
    day_keys = ["visit_prov_id", "slot_date"]
    minutes = F.col("minutes")
    start = F.col("start")
    end = F.col("start") + 60 * F.col("longest")
    # Pre-aggregate slots by start time, so each window partition has one row per distinct start.
    slots_by_start = (
        appointment.filter(all_not_null("csn", "visit_prov_id", "appt_time"))
        .filter(~default_if_null(has_status("Canceled"), False))
        .select(
            "csn",
            "visit_prov_id",
            "appt_time",
            whole_number("appt_length").alias("minutes"),
        )
        .filter(minutes.between(1, MINUTES_PER_DAY))
        .distinct()
        .groupBy("visit_prov_id", "appt_time")
        .agg(
            F.count("*").alias("slots"),
            F.sum(minutes).alias("booked"),
            F.max(minutes).alias("longest"),
        )
        .withColumn("slot_date", truncate_to_day("appt_time"))
        .withColumn(
            "start",
            wall_clock_seconds_between(
                F.col("slot_date").cast("timestamp_ntz"), "appt_time"
            ),
        )
    )
    day_window = Window.partitionBy(*day_keys).orderBy(start)
    prev_max_end = F.max(end).over(
        day_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    overlaps = (
        (F.col("slots") > 1)
        | (start < prev_max_end)
        | (F.lead(start).over(day_window) < end)
    )
    added_seconds = F.greatest(end - F.greatest(start, prev_max_end), F.lit(0))
    return (
        slots_by_start.select(
            "*", overlaps.alias("overlaps"), added_seconds.alias("seconds")
        )
        .groupBy(*day_keys)
        .agg(
            F.sum("slots").alias("slots"),
            F.sum("booked").alias("booked_minutes"),
            (F.sum("seconds").cast("double") / 60).alias("covered_minutes"),
            sum_where(F.col("overlaps"), "slots").alias("overlapping_slots"),
        )
    )


def run_wait_percentiles(spark: SparkSession, warehouse: str) -> DataFrame:
    """Report booking lead time percentiles per specialty, visit type and fiscal year."""
    return compute_wait_percentiles(read_table(spark, warehouse, "appointment"))


def run_booking_backlog_daily(
    spark: SparkSession, warehouse: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Count open bookings per specialty and day."""
    return booking_backlog_daily(
        *read_tables(spark, warehouse, "appointment", "dim_date"), as_of
    )


def run_appointment_outcome_rates(spark: SparkSession, warehouse: str) -> DataFrame:
    """Report no-show and late-cancellation rates per department and month."""
    return appointment_outcome_rates(read_table(spark, warehouse, "appointment"))


def run_missed_visit_rebooking(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count missed appointments that were followed by a completed visit."""
    return compute_missed_visit_rebooking(read_table(spark, warehouse, "appointment"))


def run_canceled_slot_refill(
    spark: SparkSession, warehouse: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Report the refill rate of canceled slots by days of notice."""
    return compute_canceled_slot_refill(
        read_table(spark, warehouse, "appointment"), as_of
    )


def run_reschedule_chain_waits(spark: SparkSession, warehouse: str) -> DataFrame:
    """Measure each rescheduled appointment's total wait since its original booking."""
    return compute_reschedule_chain_waits(read_table(spark, warehouse, "appointment"))


def run_provider_double_booking(spark: SparkSession, warehouse: str) -> DataFrame:
    """Find overlapping appointments per provider and day."""
    return provider_double_booking(read_table(spark, warehouse, "appointment"))
