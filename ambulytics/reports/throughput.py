"""Patient throughput reports, computed from the timestamps in the landing table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ambulytics.clinic import has_status
from ambulytics.functions.columns import all_not_null, sum_where
from ambulytics.functions.dates import (
    wall_clock_seconds_between,
    truncate_to_day,
    truncate_to_month,
)
from ambulytics.functions.text import parse_null_literal
from ambulytics.functions.windows import running_sum
from ambulytics.operators.joins import null_safe_lookup
from ambulytics.operators.percentiles import compute_bucketed_percentiles
from ambulytics.sources.scratch import materialize
from ambulytics.sources.warehouse import read_table

# Start and end timestamp columns for each stage of a visit.
VISIT_STAGES = {
    "waiting_room": ("checkin_dttm", "roomed_dttm"),
    "nurse": ("roomed_dttm", "nurse_leave_dttm"),
    "waiting_provider": ("nurse_leave_dttm", "phys_enter_dttm"),
    "provider": ("phys_enter_dttm", "visit_end_dttm"),
    "whole_visit": ("checkin_dttm", "checkout_dttm"),
}


def compute_visit_cycle_times(landing: DataFrame) -> DataFrame:
    """Compute the exact median and p90 duration in minutes per stage, department and month.

    Stages with a missing timestamp or a negative duration are counted separately and excluded
    from the percentiles.
    """
    month_keys = ["department_name", "month_start"]
    stage_keys = [*month_keys, "stage"]
    minutes = F.col("minutes")
    histogram = materialize(
        landing.filter(has_status("Completed") & all_not_null("appt_time"))
        .select(
            parse_null_literal("department_name").alias("department_name"),
            truncate_to_month("appt_time").alias("month_start"),
            *[
                wall_clock_seconds_between(*time_cols).alias(stage)
                for stage, time_cols in VISIT_STAGES.items()
            ],
        )
        .unpivot(month_keys, list(VISIT_STAGES), "stage", "seconds")
        .groupBy(*stage_keys, "seconds")
        .count()
        .select(
            *stage_keys,
            (F.col("seconds").cast("double") / 60).alias("minutes"),
            "count",
        )
    )
    counts = histogram.groupBy(*stage_keys).agg(
        sum_where(minutes.isNull(), "count").alias("incomplete"),
        sum_where(minutes < 0, "count").alias("reversed"),
        sum_where(minutes >= 0, "count").alias("measured"),
    )
    quantiles = {"median_minutes": 0.5, "p90_minutes": 0.9}
    percentiles = compute_bucketed_percentiles(
        histogram.filter(minutes >= 0), stage_keys, "minutes", quantiles
    )
    return null_safe_lookup(counts, percentiles, stage_keys)


def compute_department_peak_occupancy(landing: DataFrame) -> DataFrame:
    """Compute the peak concurrent patient count and its start time per department and day.

    Check-ins and check-outs at the same timestamp net out, so back-to-back stays do not overlap.
    Peaks are first computed per hour, relative to the occupancy at the start of that hour, so the
    daily window covers at most 24 rows.
    """
    day_keys = ["department_name", "visit_date"]
    hour_keys = [*day_keys, "hour"]
    checkin = F.col("checkin_dttm")
    checkout = F.col("checkout_dttm")
    events = F.array(
        F.struct(checkin.alias("instant"), F.lit(1).alias("change")),
        F.struct(checkout.alias("instant"), F.lit(-1).alias("change")),
    )
    hourly_peaks = (
        landing.filter(
            (checkin < checkout)
            & (truncate_to_day(checkin) == truncate_to_day(checkout))
        )
        .select(
            "csn",
            parse_null_literal("department_name").alias("department_name"),
            checkin,
            checkout,
        )
        .distinct()
        .select("department_name", F.inline(events))
        .groupBy("department_name", "instant")
        .agg(
            F.sum("change").alias("change"),
            F.count_if(F.col("change") > 0).alias("stays"),
        )
        .withColumns(
            {"visit_date": truncate_to_day("instant"), "hour": F.hour("instant")}
        )
        .withColumn("rise", running_sum("change", hour_keys, ["instant"]))
        .groupBy(*hour_keys)
        .agg(
            F.sum("stays").alias("stays"),
            F.sum("change").alias("change"),
            F.max("rise").alias("rise"),
            F.min_by("instant", F.struct(-F.col("rise"), "instant")).alias("instant"),
        )
    )
    starting_occupancy = running_sum("change", day_keys, ["hour"]) - F.col("change")
    return (
        hourly_peaks.withColumn("peak", starting_occupancy + F.col("rise"))
        .groupBy(*day_keys)
        .agg(
            F.sum("stays").alias("stays"),
            F.max("peak").alias("peak_patients"),
            F.min_by("instant", F.struct(-F.col("peak"), "instant")).alias("peak_time"),
        )
    )


def run_visit_cycle_times(spark: SparkSession, warehouse: str) -> DataFrame:
    """Measure how long patients spend in each stage of a visit."""
    return compute_visit_cycle_times(read_table(spark, warehouse, "appointment_raw"))


def run_department_peak_occupancy(spark: SparkSession, warehouse: str) -> DataFrame:
    """Report peak occupancy per department and day."""
    return compute_department_peak_occupancy(
        read_table(spark, warehouse, "appointment_raw")
    )
