"""Provider capacity reports: availability, template changes, utilization and earlier slot offers.

Slots and bookings are half-open intervals [``start``, ``end``), at most one day long.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ambulytics.clinic import EXTRACT_DATE, has_status
from ambulytics.functions.columns import all_not_null, default_if_null, sum_where
from ambulytics.functions.dates import (
    wall_clock_seconds_between,
    truncate_to_day,
    truncate_to_month,
)
from ambulytics.functions.text import normalize_text, whole_number
from ambulytics.functions.windows import running_sum
from ambulytics.operators.asof import find_last_event_by_day
from ambulytics.operators.calendars import with_calendar
from ambulytics.operators.intervals import (
    find_smallest_covering_values,
    join_overlapping_spans,
    find_uncovered_ranges,
)
from ambulytics.operators.ranking import first_per_key
from ambulytics.operators.skew import skew_join
from ambulytics.sources.scratch import materialize
from ambulytics.sources.warehouse import read_tables

MINUTES_PER_DAY = 1440

_SLOT_COLUMNS = ["prov_id", "start", "end"]


def get_valid_slots(provider_slot: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Return slots with a provider, a start date in ``dim_date`` and a duration of one minute to one day."""
    slots = provider_slot.filter(
        all_not_null("prov_id") & F.col("slot_minutes").between(1, MINUTES_PER_DAY)
    )
    spans = slots.withColumns(_span_columns(F.col("slot_start"), F.col("slot_minutes")))
    return with_calendar(spans, dim_date, "day", how="left_semi")


def get_booked_spans(appointment: DataFrame) -> DataFrame:
    """Return spans for appointments with a provider and a time. Invalid lengths default to one minute."""
    minutes = whole_number("appt_length")
    duration = F.when(minutes.between(1, MINUTES_PER_DAY), minutes).otherwise(1)
    return appointment.filter(all_not_null("visit_prov_id", "appt_time")).withColumns(
        {
            "prov_id": F.col("visit_prov_id"),
            **_span_columns(F.col("appt_time"), duration),
        }
    )


def holds(appointment: DataFrame, as_of: date) -> DataFrame:
    """Return booked spans with the period each was active: ``last`` to ``first`` days before ``as_of``.

    A booking is active from the day after it was made through its cancellation date. With a null
    booking date it has always been active; if canceled with a null cancellation date, it never was.
    """
    as_of_date = F.lit(as_of)
    days_since_booked = default_if_null(
        F.datediff(as_of_date, "appt_made_date"), (as_of - date.min).days
    )
    days_since_canceled = F.when(
        has_status("Canceled"),
        F.datediff(as_of_date, truncate_to_day("appt_canc_dttm")),
    ).otherwise(0)
    return (
        get_booked_spans(appointment)
        .filter((days_since_booked > 0) & (days_since_booked > days_since_canceled))
        .select(
            *_SLOT_COLUMNS,
            F.greatest(days_since_canceled, F.lit(0)).alias("first"),
            (days_since_booked - 1).alias("last"),
        )
    )


def third_next_available(
    provider_slot: DataFrame, appointment: DataFrame, dim_date: DataFrame, as_of: date
) -> DataFrame:
    """Find each provider's third earliest open slot start on ``as_of`` and each earlier business day.

    A slot is open on a day if it starts on or after that day and overlaps no booking active on that day.
    Availability is represented as a few day ranges per slot, which avoids joining slots to days.
    """
    as_of_date = F.lit(as_of)
    slots = materialize(
        get_valid_slots(provider_slot, dim_date)
        .select(*_SLOT_COLUMNS, "day")
        .distinct()
    )
    provider_lookback = materialize(
        slots.groupBy("prov_id").agg(
            F.greatest(F.datediff(as_of_date, F.min("day")), F.lit(0)).alias("last")
        )
    )
    max_lookback = provider_lookback.agg(F.max("last")).first()[0] or 0

    booked_ranges = join_overlapping_spans(
        slots.drop("day"), holds(appointment, as_of).distinct(), ["prov_id"]
    )
    expired_ranges = slots.select(
        *_SLOT_COLUMNS,
        F.lit(0),
        F.greatest(F.datediff(as_of_date, "day"), F.lit(0)) - 1,
    )
    unavailable_ranges = booked_ranges.select(*_SLOT_COLUMNS, "first", "last").union(
        expired_ranges
    )
    measure_days = with_calendar(
        provider_lookback.select(
            "prov_id", F.explode(F.sequence(F.lit(0), "last")).alias("ago")
        ).withColumn("measure_date", F.date_sub(as_of_date, "ago")),
        dim_date,
        "measure_date",
        "isbusinessday",
        how="left",
    ).filter((F.col("ago") == 0) | F.col("isbusinessday"))
    earliest_starts = find_smallest_covering_values(
        measure_days,
        find_uncovered_ranges(unavailable_ranges, _SLOT_COLUMNS, max_lookback),
        ["prov_id"],
        "ago",
        "start",
        3,
        max_lookback,
    )
    measure_date = F.date_sub(as_of_date, "ago")
    third_start = F.get("least", 2)
    return earliest_starts.select(
        "prov_id",
        measure_date.alias("measure_date"),
        third_start.alias("third_slot_start"),
        F.datediff(truncate_to_day(third_start), measure_date).alias("days_to_third"),
    )


def slot_template_changes(
    provider_slot: DataFrame, dim_date: DataFrame, waits: DataFrame
) -> DataFrame:
    """Return the weeks in which a provider's slots differ from the previous week, with mean wait times.

    A day's template is its distinct (time of day, duration) pairs. It is compared with the previous
    non-holiday date on the same weekday; holidays themselves are skipped. Each slot is emitted for its own
    date and for the next comparison date, so dates on which a provider has no slots need no rows.
    Slots are matched with a sort-based window, since a hash aggregation would hold each slot twice.
    ``waits`` is the output of ``third_next_available``.
    """
    day = F.col("day")
    week_keys = ["prov_id", "week_start"]
    weekday_window = Window.partitionBy(F.weekday(day)).orderBy(day)
    comparison_days = (
        dim_date.withColumnRenamed("calendar_date", "day")
        .filter((F.weekday(day) > 4) | ~F.col("isbusinessday").eqNullSafe(False))
        .withColumns(
            {
                "earlier": F.lag(day).over(weekday_window),
                "later": F.lead(day).over(weekday_window),
            }
        )
    )
    time_of_day = (F.col("start") - day.cast("timestamp_ntz")).alias("time_of_day")
    signed_dates = F.stack(
        F.lit(2), F.when(all_not_null("earlier"), day), F.lit(1), "later", F.lit(-1)
    )
    change = F.col("change")
    metric_columns = ["slots_added", "slots_removed", "slots_kept", "minutes_change"]
    slot_window = Window.partitionBy(
        "compared_on", "prov_id", "time_of_day", "slot_minutes"
    )
    changes = (
        get_valid_slots(provider_slot, dim_date)
        .select("prov_id", day, time_of_day, "slot_minutes")
        .distinct()
        .join(comparison_days, "day")
        .select(
            "prov_id",
            "time_of_day",
            "slot_minutes",
            signed_dates.alias("compared_on", "sign"),
        )
        .filter(all_not_null("compared_on"))
        .withColumn("change", F.sum("sign").over(slot_window).cast("int"))
        .filter((change != 0) | (F.col("sign") > 0))
        .groupBy("prov_id", F.trunc("compared_on", "week").alias("week_start"))
        .agg(
            F.bit_count(
                F.bit_or(F.expr("shiftleft(abs(change), weekday(compared_on))"))
            ),
            *[F.count_if(change == sign) for sign in (1, -1, 0)],
            F.sum(change * F.col("slot_minutes")),
        )
        .toDF(*week_keys, "days_changed", *metric_columns)
        .filter(F.col("days_changed") > 0)
    )
    measure_week = F.trunc("measure_date", "week")
    wait_days = F.col("days_to_third")
    mean_waits = (
        waits.withColumn(
            "week_start", F.explode(F.array(measure_week, measure_week + 7))
        )
        .groupBy(week_keys)
        .agg(
            F.avg(F.when(F.col("week_start") == measure_week, wait_days)).alias(
                "mean_wait"
            ),
            F.avg(F.when(F.col("week_start") > measure_week, wait_days)).alias(
                "previous_mean_wait"
            ),
        )
    )
    return changes.join(mean_waits, week_keys, "left")


def slot_utilization(
    provider_slot: DataFrame, appointment: DataFrame, dim_date: DataFrame
) -> DataFrame:
    """Compute offered minutes by outcome and minutes booked outside slots, per provider and month.

    Overlapping time is counted once. Spans are split at midnight and converted to +1/-1 boundary
    events, so each running sum sorts only one provider-day partition.
    """
    active_bookings = get_booked_spans(appointment).filter(
        ~has_status("Canceled").eqNullSafe(True)
    )
    outcome = F.when(has_status("Completed"), "completed").when(
        has_status("No Show"), "no_show"
    )
    bookings = with_calendar(active_bookings, dim_date, "day").withColumn(
        "kind", outcome.otherwise("other")
    )
    slots = get_valid_slots(provider_slot, dim_date).withColumn(
        "kind", F.lit("offered")
    )
    kinds = ("offered", "completed", "no_show", "other")

    day = F.col("day")
    start = F.greatest("start", day.cast("timestamp_ntz"))
    end = F.least("end", (day + 1).cast("timestamp_ntz"))
    boundary_events = [
        F.struct(ts.alias("at"), F.lit(delta).alias("step"))
        for ts, delta in ((start, 1), (end, -1))
    ]
    next_boundary = F.lead("at").over(Window.partitionBy("prov_id", day).orderBy("at"))
    segments = (
        slots.select(*_SLOT_COLUMNS, "kind", day)
        .union(bookings.select(*_SLOT_COLUMNS, "kind", day))
        .withColumn("day", F.explode(F.array(day, day + 1)))
        .filter(start < end)
        .select("prov_id", day, "kind", F.inline(F.array(*boundary_events)))
        .groupBy("prov_id", day, "at")
        .agg(*[sum_where(F.col("kind") == kind, "step").alias(kind) for kind in kinds])
        .withColumns(
            {kind: running_sum(kind, ["prov_id", day], ["at"]) > 0 for kind in kinds}
        )
        .withColumn("seconds", wall_clock_seconds_between("at", next_boundary))
    )

    def sum_minutes(condition: Column) -> Column:
        return sum_where(condition, "seconds").cast("double") / 60

    offered, completed, no_show, other = map(F.col, kinds)
    booked = completed | no_show | other
    metric_conditions = {
        "offered_minutes": offered,
        "completed_minutes": offered & completed,
        "no_show_minutes": offered & no_show & ~completed,
        "other_booked_minutes": offered & other & ~(completed | no_show),
        "open_minutes": offered & ~booked,
        "outside_minutes": booked & ~offered,
    }
    fill_rate = F.try_divide(sum_minutes(offered & booked), sum_minutes(offered))
    return segments.groupBy("prov_id", truncate_to_month(day).alias("month_start")).agg(
        *[
            sum_minutes(condition).alias(name)
            for name, condition in metric_conditions.items()
        ],
        fill_rate.alias("fill_rate"),
    )


def earlier_slot_offers(
    provider_slot: DataFrame, appointment: DataFrame, dim_date: DataFrame, as_of: date
) -> DataFrame:
    """Offer each open slot to at most one patient booked for a later day, longest waiting first.

    Each patient gets the earliest remaining slot for their provider and visit type, so assigned slots
    are always a prefix of the ordered slots. Offers for one appointment date cannot exceed the number of
    earlier slots. Excess candidates are filtered out before ``collect_list``, so the array size is
    bounded by the slot calendar.
    """
    booking_columns = ("appt_time", "appt_made_date", "visit_prov_id", "prc_name")
    is_waiting = (
        has_status("Scheduled")
        & (truncate_to_day("appt_time") > as_of)
        & all_not_null("csn", *booking_columns)
    )
    waitlist = materialize(
        first_per_key(appointment.filter(is_waiting), ["csn"], booking_columns)
    )

    group_keys = ["visit_prov_id", "visit_type"]
    visit_type = normalize_text("prc_name").alias("visit_type")
    slots = materialize(
        _get_available_slots(provider_slot, appointment, dim_date, as_of)
        .select(
            F.col("prov_id").alias("visit_prov_id"),
            visit_type,
            "slot_id",
            "slot_start",
            "day",
        )
        .withColumn(
            "number",
            F.row_number().over(Window.partitionBy(group_keys).orderBy("slot_start")),
        )
    )
    candidates = waitlist.select(
        "*", visit_type, (truncate_to_day("appt_time") - 1).alias("day")
    )
    earlier_slot_counts = find_last_event_by_day(
        candidates, slots, group_keys, "day", "number"
    ).withColumnRenamed("event", "room")
    queue_entry = F.struct("appt_made_date", "csn", "room")

    def assign_slot(acc: Column, candidate: Column) -> Column:
        has_capacity = F.size(acc) < candidate["room"]
        return F.when(has_capacity, F.array_append(acc, candidate["csn"])).otherwise(
            acc
        )

    assigned_csns = F.aggregate(
        F.sort_array(F.collect_list(queue_entry)),
        F.array().cast("array<string>"),
        assign_slot,
    )
    offers = (
        skew_join(candidates, earlier_slot_counts.dropna(), [*group_keys, "day"])
        .withColumn(
            "place",
            F.row_number().over(
                Window.partitionBy(*group_keys, "day").orderBy(queue_entry)
            ),
        )
        .filter(F.col("place") <= F.col("room"))
        .groupBy(group_keys)
        .agg(assigned_csns.alias("served"))
        .select(*group_keys, F.posexplode("served").alias("position", "csn"))
        .withColumn("number", F.col("position") + 1)
        .join(slots, [*group_keys, "number"])
        .select("csn", "slot_id", "slot_start", "day")
    )
    return waitlist.join(offers, "csn", "left").select(
        *[
            "csn",
            "visit_prov_id",
            "prc_name",
            "appt_made_date",
            "appt_time",
            "slot_id",
            "slot_start",
        ],
        F.datediff(truncate_to_day("appt_time"), "day").alias("days_gained"),
    )


def _get_available_slots(
    provider_slot: DataFrame, appointment: DataFrame, dim_date: DataFrame, as_of: date
) -> DataFrame:
    """Return slots open on ``as_of``, excluding any that overlap an open slot with a smaller id."""
    upcoming_slots = get_valid_slots(provider_slot, dim_date).filter(
        F.col("day") >= as_of
    )
    slots = materialize(
        first_per_key(
            upcoming_slots, _SLOT_COLUMNS, ["slot_id", "prc_name", "slot_start", "day"]
        )
    )
    active_bookings = holds(appointment, as_of).filter(
        (F.col("first") == 0) & (truncate_to_day("end") >= as_of)
    )
    booked_slots = join_overlapping_spans(
        slots, active_bookings.select(_SLOT_COLUMNS).distinct(), ["prov_id"]
    )
    open_slots = materialize(slots.join(booked_slots, "slot_id", "left_anti"))
    overlaps = join_overlapping_spans(
        open_slots,
        open_slots.select(*_SLOT_COLUMNS, F.col("slot_id").alias("rival")),
        ["prov_id"],
    )
    return open_slots.join(
        overlaps.filter(F.col("rival") < F.col("slot_id")), "slot_id", "left_anti"
    )


def _span_columns(start: Column, minutes: Column) -> dict[str, Column]:
    return {
        "start": start,
        "end": start + F.make_dt_interval(mins=minutes),
        "day": truncate_to_day(start),
    }


def _read_source_tables(spark: SparkSession, warehouse: str) -> list[DataFrame]:
    return read_tables(spark, warehouse, "provider_slot", "appointment", "dim_date")


def run_third_next_available(
    spark: SparkSession, warehouse: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Measure the days to each provider's third open slot on ``as_of`` and each earlier business day."""
    return third_next_available(*_read_source_tables(spark, warehouse), as_of)


def run_slot_template_changes(
    spark: SparkSession, warehouse: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Report when each provider's weekly slot template changed, to explain shifts in wait times."""
    provider_slot, dim_date = read_tables(spark, warehouse, "provider_slot", "dim_date")
    return slot_template_changes(
        provider_slot, dim_date, run_third_next_available(spark, warehouse, as_of)
    )


def run_slot_utilization(spark: SparkSession, warehouse: str) -> DataFrame:
    """Report how much of each provider's offered time was used, lost to no-shows or left open."""
    return slot_utilization(*_read_source_tables(spark, warehouse))


def run_earlier_slot_offers(
    spark: SparkSession, warehouse: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Offer open slots to patients with later appointments, longest waiting first."""
    return earlier_slot_offers(*_read_source_tables(spark, warehouse), as_of)
