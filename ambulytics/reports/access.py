"""Access-to-care reports: the new-patient share of billed encounters and new-patient wait times."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ambulytics.clinic import (
    ACCESS_START,
    ACCESS_TARGET_DAYS,
    EXTRACT_DATE,
    FOLLOW_UP,
    NEW_PATIENT,
    NEW_PATIENT_CODES,
    VISIT_CODES,
    is_new_patient,
    patient_status,
    filter_visit_charges,
)
from ambulytics.functions.columns import all_not_null, default_if_null, sum_where
from ambulytics.functions.dates import (
    truncate_to_month,
    month_label,
    month_boundaries_between,
    quarter_label,
)
from ambulytics.functions.numbers import category_share, threshold_bucket
from ambulytics.functions.pivots import pivot_sum
from ambulytics.functions.text import text_length, whole_number
from ambulytics.functions.windows import running_count, running_sum
from ambulytics.operators.asof import filter_events_after
from ambulytics.operators.calendars import add_business_days_elapsed, with_calendar
from ambulytics.operators.key_filters import exceeds_broadcast_threshold, might_be_in
from ambulytics.operators.percentiles import histogram_percentile
from ambulytics.operators.ranking import PackedSortKey, rank_descending, top_per_key
from ambulytics.sources.scratch import materialize
from ambulytics.sources.warehouse import register_temp_view, read_table, read_tables

WITHIN_TARGET = f"{ACCESS_TARGET_DAYS} or less"
OVER_TARGET = f"over {ACCESS_TARGET_DAYS}"

_SHARE_TYPE = "decimal(5,3)"

# Sort order for deduplicating appointments. The last row per encounter is kept.
BOOKING_ORDER = (
    "appt_date",
    "appt_time",
    "activity_name",
    "appt_made_date",
    "days_to_appt",
    "department_name",
    "mrn",
    "provider_specialty",
    "subdivision_name",
)


def get_billed_encounters(
    visit_charges: DataFrame, dim_procedure: DataFrame
) -> DataFrame:
    """Reduce the output of ``filter_visit_charges`` to one charge line per ``csn``, with its patient status.

    Keeps the first line by patient status, untrimmed CPT code and procedure name. All three are packed
    into a numeric sort key, so the lines are reduced in a single hash aggregate without a sort.
    """
    sort_key = PackedSortKey(code=6, padding=31, procedure=26)
    codes = F.lit(VISIT_CODES)
    procedure_rank = (
        F.row_number().over(Window.orderBy("proc_name", "proc_id")).cast("long")
    )
    procedures = dim_procedure.withColumn("number", procedure_rank)
    packed_key = sort_key.pack(
        code=F.array_position(codes, F.rtrim("cpt_code")) - 1,
        padding=F.length("cpt_code") - text_length("cpt_code"),
        procedure=default_if_null("number"),
    )
    code_index, padding = (
        sort_key.unpack("line", name).cast("int") for name in ("code", "padding")
    )
    return (
        visit_charges.join(procedures, "proc_id", "left")
        .groupBy(F.col("pat_enc_csn_id").alias("csn"))
        .agg(F.min(packed_key).alias("line"))
        .withColumn("number", sort_key.unpack("line", "procedure"))
        .join(procedures, "number", "left")
        .select(
            "csn",
            patient_status(code_index < len(NEW_PATIENT_CODES)).alias("patient_status"),
            F.concat(codes[code_index], F.repeat(F.lit(" "), padding)).alias(
                "cpt_code"
            ),
            F.col("proc_name").alias("procedure"),
        )
    )


def eligible_encounters(
    appointment: DataFrame,
    charges: DataFrame,
    dim_procedure: DataFrame,
    dim_date: DataFrame,
    since: date = ACCESS_START,
) -> DataFrame:
    """Return one row per encounter billed as a visit, classified as new patient or follow-up.

    Any new-patient code classifies the encounter as new, and the lowest code of the resulting class is
    reported. Appointment status is ignored. An unparseable lead time counts as within target.

    Both tables are reduced to one row per encounter before the join, which prevents skew. If the
    appointments exceed the broadcast threshold, a Bloom filter of the billed encounters drops most
    unbilled ones before ranking and shuffling.
    """
    visit_charges = filter_visit_charges(charges, since)
    billed = get_billed_encounters(visit_charges, dim_procedure)
    candidates = appointment.select("csn", *BOOKING_ORDER)
    if exceeds_broadcast_threshold(candidates):
        candidates = candidates.filter(
            might_be_in(visit_charges.select("pat_enc_csn_id"), "csn")
        )
    on_calendar = with_calendar(candidates, dim_date, "appt_date")
    latest_bookings = top_per_key(
        on_calendar, ["csn"], list(map(F.desc, BOOKING_ORDER)), 1, "rank"
    )
    quarter = quarter_label("calendar_year", "calendar_quarter_of_year").alias(
        "year_quarter"
    )
    encounters = with_calendar(
        latest_bookings.join(billed, "csn"),
        dim_date,
        "appt_date",
        "month_start",
        quarter,
    )
    wait_days = whole_number("days_to_appt")
    return encounters.select(
        F.col("csn").alias("pat_enc_csn_id"),
        "mrn",
        "patient_status",
        "cpt_code",
        "procedure",
        "department_name",
        "activity_name",
        "subdivision_name",
        "provider_specialty",
        "month_start",
        F.year("appt_time").alias("calendar_year"),
        "year_quarter",
        "appt_made_date",
        "appt_time",
        "appt_date",
        month_label("month_start").alias("year_month"),
        "days_to_appt",
        threshold_bucket(
            wait_days, ACCESS_TARGET_DAYS, OVER_TARGET, WITHIN_TARGET
        ).alias("appt_tat"),
    )


def monthly_access(encounters: DataFrame, fill_zero: bool = False) -> DataFrame:
    """Compute the new-patient share, count seen within target and median wait for each month with new patients.

    An empty bucket is null, as are its total and ratio. A month in which everyone was seen within
    target therefore shows null rather than 1, unless ``fill_zero`` treats the empty bucket as 0.
    Despite its name, ``month_end`` holds the first day of the month.
    """
    wait_buckets = {"ten_or_less": WITHIN_TARGET, "over_ten": OVER_TARGET}
    status_buckets = {NEW_PATIENT: NEW_PATIENT, FOLLOW_UP: FOLLOW_UP}
    monthly_stats = (
        _build_wait_histogram(encounters, "year_month", "month_start")
        .groupBy("year_month")
        .agg(
            F.min("month_start").alias("month_end"),
            *pivot_sum(
                "appt_tat", wait_buckets, F.when(is_new_patient(), F.col("count"))
            ),
            *pivot_sum("patient_status", status_buckets, "count"),
            histogram_percentile("wait").alias("median_new_pt_days_to_appt"),
        )
        .filter(all_not_null(NEW_PATIENT))
    )
    if fill_zero:
        monthly_stats = monthly_stats.fillna(0, [*wait_buckets, *status_buckets])
    return monthly_stats.select(
        "year_month",
        "month_end",
        *_total_and_share_columns(
            *wait_buckets, total="new_pt_total", share="new_pt_within_ten"
        ),
        *_total_and_share_columns(
            *status_buckets, total="pt_total", share="new_pt_ratio"
        ),
        "median_new_pt_days_to_appt",
    ).orderBy("year_month")


def compute_quarterly_access_by_department(encounters: DataFrame) -> DataFrame:
    """Compute new-patient access per quarter and department, ranked by the share seen within target."""
    keys = ["year_quarter", "department_name"]
    new_patient_count = sum_where(is_new_patient(), "count")
    within_target_count = sum_where(
        is_new_patient() & (F.col("appt_tat") == WITHIN_TARGET), "count"
    )
    department_stats = (
        _build_wait_histogram(encounters, *keys)
        .groupBy(*keys)
        .agg(
            F.sum("count").alias("encounters"),
            new_patient_count.alias("new_patients"),
            within_target_count.alias("within_ten"),
            F.try_divide(within_target_count, new_patient_count).alias(
                "within_ten_share"
            ),
            histogram_percentile("wait").alias("median_wait"),
        )
    )
    return rank_descending(
        materialize(department_stats),
        ["year_quarter"],
        "within_ten_share",
        "access_rank",
    )


def compute_access_in_business_days(
    encounters: DataFrame, dim_date: DataFrame
) -> DataFrame:
    """Compute new-patient wait times in business days per specialty and month.

    A wait is measured only if the booking date is in the calendar and not after the visit date.
    """
    keys = ["provider_specialty", "month_start"]
    new_patients = with_calendar(
        encounters.filter(is_new_patient()),
        dim_date,
        "appt_made_date",
        F.lit(True).alias("on_calendar"),
        how="left",
    )
    is_measured = F.col("on_calendar") & (F.col("appt_made_date") <= F.col("appt_date"))
    wait_days = F.col("wait")
    measured_count = sum_where(wait_days.isNotNull(), "count")
    return (
        add_business_days_elapsed(
            new_patients, dim_date, "appt_made_date", "appt_date", "elapsed"
        )
        .groupBy(*keys, F.when(is_measured, F.col("elapsed")).alias("wait"))
        .count()
        .groupBy(*keys)
        .agg(
            F.sum("count").alias("new_patients"),
            measured_count.alias("measured"),
            sum_where(wait_days <= ACCESS_TARGET_DAYS, "count").alias("within_ten"),
            F.try_divide(F.sum(wait_days * F.col("count")), measured_count).alias(
                "mean_wait"
            ),
            histogram_percentile(wait_days).alias("median_wait"),
        )
    )


def compute_new_patient_retention(encounters: DataFrame, as_of: date) -> DataFrame:
    """Count the patients in each monthly new-patient cohort who returned for a follow-up, by month offset."""
    encounters = materialize(
        encounters.filter(all_not_null("mrn")).select(
            "mrn", "patient_status", "appt_date"
        )
    )
    new_patient_visits = encounters.filter(is_new_patient())
    start_dates = new_patient_visits.groupBy("mrn").agg(
        F.min("appt_date").alias("start")
    )
    cohort_month = truncate_to_month("start").alias("cohort_month")
    keys = ["cohort_month", "months_since"]
    return_counts = (
        filter_events_after(
            encounters.filter(~is_new_patient()),
            start_dates,
            ["mrn"],
            "appt_date",
            "start",
        )
        .select(
            "mrn",
            cohort_month,
            month_boundaries_between("start", "appt_date").alias("months_since"),
        )
        .distinct()
        .withColumn("is_first", running_count(["mrn"], ["months_since"]) == 1)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("returned"),
            F.count_if("is_first").alias("first_returns"),
        )
    )
    cohort_age = month_boundaries_between("cohort_month", F.lit(as_of))
    cohort_grid = (
        start_dates.groupBy(cohort_month)
        .agg(F.count("*").alias("cohort_size"))
        .filter(cohort_age >= 0)
        .withColumn("months_since", F.explode(F.sequence(F.lit(0), cohort_age)))
    )
    cumulative_returned = running_sum(
        default_if_null("first_returns"), ["cohort_month"], ["months_since"]
    )
    return cohort_grid.join(return_counts, keys, "left").select(
        *keys,
        "cohort_size",
        default_if_null("returned").alias("returned"),
        cumulative_returned.alias("ever_returned"),
        (cumulative_returned / F.col("cohort_size")).alias("retention"),
    )


def _build_wait_histogram(encounters: DataFrame, *keys: str) -> DataFrame:
    """Count encounters by ``keys``, patient status, lead-time bucket and, for new patients only, ``wait`` in days."""
    wait_days = F.when(is_new_patient(), whole_number("days_to_appt"))
    return encounters.groupBy(
        *keys, "patient_status", "appt_tat", wait_days.alias("wait")
    ).count()


def _total_and_share_columns(
    part: str, remainder: str, total: str, share: str
) -> list[Column]:
    return [
        F.col(part),
        F.col(remainder),
        (F.col(part) + F.col(remainder)).alias(total),
        category_share(part, remainder, _SHARE_TYPE).alias(share),
    ]


def run_eligible_encounters(spark: SparkSession, warehouse: str) -> DataFrame:
    """Register a view of billed encounters, classified as new patient or follow-up."""
    tables = read_tables(
        spark, warehouse, "appointment", "charges", "dim_procedure", "dim_date"
    )
    return register_temp_view("eligible_encounters", eligible_encounters(*tables))


def run_monthly_access(spark: SparkSession, warehouse: str) -> DataFrame:
    """Register a view of the monthly new-patient share and wait times."""
    return register_temp_view(
        "monthly_access", monthly_access(run_eligible_encounters(spark, warehouse))
    )


def run_quarterly_access_by_department(
    spark: SparkSession, warehouse: str
) -> DataFrame:
    """Rank departments each quarter by the share of new patients seen within target."""
    return compute_quarterly_access_by_department(
        run_eligible_encounters(spark, warehouse)
    )


def run_access_in_business_days(spark: SparkSession, warehouse: str) -> DataFrame:
    """Report new-patient wait times in business days."""
    dim_date = read_table(spark, warehouse, "dim_date")
    return compute_access_in_business_days(
        run_eligible_encounters(spark, warehouse), dim_date
    )


def run_new_patient_retention(
    spark: SparkSession, warehouse: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Report retention by monthly new-patient cohort."""
    return compute_new_patient_retention(
        run_eligible_encounters(spark, warehouse), as_of
    )
