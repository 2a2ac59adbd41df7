"""Patient-level reports."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ambulytics.clinic import (
    MONEY_TYPE,
    SPECIALTY_COLUMN,
    has_status,
    is_visit,
    is_with_clinician,
    deduplicate_charges,
    reports_pcp,
    visits,
)
from ambulytics.functions.columns import all_not_null, default_if_null
from ambulytics.functions.pivots import pivot_max, pivot_sum
from ambulytics.functions.text import parse_null_literal, whole_number
from ambulytics.operators.joins import flag_exists
from ambulytics.operators.skew import HotKeys
from ambulytics.sources.warehouse import register_temp_view, read_table, read_tables

REPORTED_YEARS = (2021, 2022, 2023, 2024)

# Plausible ranges and high-reading thresholds for blood pressure, in mmHg.
SYSTOLIC_RANGE = (50, 300)
DIASTOLIC_RANGE = (20, 200)
HIGH_SYSTOLIC = 140
HIGH_DIASTOLIC = 90


def visits_by_year(
    appointment: DataFrame,
    years: Sequence[int] = REPORTED_YEARS,
    all_providers: bool = False,
) -> DataFrame:
    """Count each patient's visits to their most-visited clinician each year, pivoted by year.

    If ``all_providers`` is true, count visits to all clinicians instead. Years without visits are
    null, and a patient seen only after the last requested year is kept with all counts null.
    """
    clinician_visits = appointment.filter(
        all_not_null("mrn")
        & (F.col("appt_date") >= date(min(years), 1, 1))
        & has_status("Completed")
        & is_with_clinician()
    )
    pivot_fn = pivot_sum if all_providers else pivot_max
    return (
        clinician_visits.withColumn("year", F.year("appt_date"))
        .groupBy("mrn", "visit_prov_id", "visit_provider_name", "year")
        .agg(F.count("csn").alias("visits"))
        .groupBy("mrn")
        .agg(*pivot_fn("year", {f"year_{year}": year for year in years}, "visits"))
    )


def compute_provider_continuity(
    appointment: DataFrame, first_year: int = REPORTED_YEARS[0]
) -> DataFrame:
    """Compute the usual provider and continuity-of-care metrics per patient and year.

    ``continuity_index`` (Bice-Boxerman) is the probability that two randomly chosen visits had the
    same provider.
    """
    visit_count = F.col("count")
    total_visits = F.sum("count")
    return (
        visits(appointment, "mrn")
        .filter((F.col("appt_date") >= date(first_year, 1, 1)) & is_with_clinician())
        .groupBy(
            "mrn",
            F.year("appt_date").alias("calendar_year"),
            F.rtrim("visit_prov_id").alias("provider"),
        )
        .count()
        .groupBy("mrn", "calendar_year")
        .agg(
            total_visits.alias("visits"),
            F.count("*").alias("providers"),
            F.min(F.struct(-visit_count, "provider"))["provider"].alias(
                "usual_prov_id"
            ),
            (F.max(visit_count) / total_visits).alias("usual_share"),
            F.try_divide(
                F.sum(visit_count * (visit_count - 1.0)),
                total_visits * (total_visits - 1.0),
            ).alias("continuity_index"),
        )
    )


def build_patient_summary(
    patient: DataFrame,
    appointment: DataFrame,
    charges: DataFrame,
    order_activations: DataFrame,
    pcp_snapshot: DataFrame,
    nurse_only: DataFrame,
) -> DataFrame:
    """Build one wide row per registered patient, pre-aggregating sources to avoid join fan-out."""
    visit_date = F.when(is_visit(), F.col("appt_date"))
    attendance = (
        appointment.filter(is_visit() | has_status("No Show"))
        .groupBy("mrn", SPECIALTY_COLUMN)
        .agg(
            F.count_if(is_visit()).alias("visits"),
            F.min(visit_date).alias("first_visit"),
            F.max(visit_date).alias("last_visit"),
            F.count_if(has_status("No Show")).alias("no_shows"),
        )
        .groupBy("mrn")
        .agg(
            F.sum("visits").alias("visits"),
            F.min("first_visit").alias("first_visit"),
            F.max("last_visit").alias("last_visit"),
            F.count_if(all_not_null(SPECIALTY_COLUMN) & (F.col("visits") > 0)).alias(
                "specialties"
            ),
            F.sum("no_shows").alias("no_shows"),
        )
    )
    order_counts = order_activations.groupBy("mrn").agg(
        F.count("*").alias("order_count")
    )
    patient_id_mapping = (
        patient.filter(all_not_null("mrn", "pat_id")).select("mrn", "pat_id").distinct()
    )
    charges_by_pat_id = (
        deduplicate_charges(charges, "pat_id", "amount")
        .groupBy("pat_id")
        .agg(F.sum("amount").alias("amount"))
    )
    charges_by_mrn = (
        HotKeys(patient, ["pat_id"])
        .join(patient_id_mapping, charges_by_pat_id)
        .groupBy("mrn")
        .agg(F.sum("amount").alias("net_charges"))
    )
    summary = (
        patient.filter(all_not_null("mrn"))
        .groupBy("mrn")
        .agg(F.min("birth_date").alias("birth_date"))
        .join(attendance, "mrn", "left")
        .join(order_counts, "mrn", "left")
        .join(charges_by_mrn, "mrn", "left")
        .fillna(0, ["visits", "specialties", "no_shows", "order_count"])
        .withColumn("net_charges", default_if_null("net_charges").cast(MONEY_TYPE))
    )
    snapshots_with_pcp = pcp_snapshot.filter(reports_pcp()).withColumnRenamed(
        "pat_mrn_id", "mrn"
    )
    summary = flag_exists(summary, snapshots_with_pcp, ["mrn"], "has_pcp")
    return flag_exists(summary, nurse_only, ["mrn"], "is_nurse_only")


def get_latest_blood_pressure(appointment_raw: DataFrame) -> DataFrame:
    """Return each patient's latest plausible blood pressure and their count of high readings.

    Timestamp ties go to the lower reading, as they would for a repeat measurement.
    """
    systolic = F.col("systolic")
    diastolic = F.col("diastolic")
    is_high = (systolic >= HIGH_SYSTOLIC) | (diastolic >= HIGH_DIASTOLIC)
    valid_readings = (
        appointment_raw.select(
            parse_null_literal("mrn").alias("mrn"),
            F.col("appt_time").alias("measured_at"),
            whole_number("bp_systolic").alias("systolic"),
            whole_number("bp_diastolic").alias("diastolic"),
        )
        .filter(all_not_null("mrn", "measured_at") & (systolic > diastolic))
        .filter(systolic.between(*SYSTOLIC_RANGE) & diastolic.between(*DIASTOLIC_RANGE))
        .distinct()
    )
    latest_reading = F.max_by(
        F.struct("measured_at", systolic, diastolic, is_high.alias("is_high")),
        F.struct("measured_at", -systolic, -diastolic),
    )
    return (
        valid_readings.groupBy("mrn")
        .agg(
            latest_reading.alias("latest"),
            F.count("*").alias("readings"),
            F.count_if(is_high).alias("high_readings"),
        )
        .select("mrn", "latest.*", "readings", "high_readings")
    )


def run_visits_by_year(spark: SparkSession, warehouse: str) -> DataFrame:
    """Register a temp view of each patient's yearly visits to their most-visited clinician."""
    appointment = read_table(spark, warehouse, "appointment")
    return register_temp_view("visits_by_year", visits_by_year(appointment))


def run_total_visits_by_year(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count each patient's yearly visits across all clinicians."""
    return visits_by_year(
        read_table(spark, warehouse, "appointment"), all_providers=True
    )


def run_provider_continuity(spark: SparkSession, warehouse: str) -> DataFrame:
    """Measure how often patients see the same clinician."""
    return compute_provider_continuity(read_table(spark, warehouse, "appointment"))


def run_patient_summary(spark: SparkSession, warehouse: str) -> DataFrame:
    """Summarize each patient's visits, orders, charges and PCP status."""
    fact_tables = ("appointment", "charges", "order_activations")
    return build_patient_summary(
        *read_tables(
            spark, warehouse, "patient", *fact_tables, "pcp_snapshot", "nurse_only"
        )
    )


def run_latest_blood_pressure(spark: SparkSession, warehouse: str) -> DataFrame:
    """Find each patient's latest plausible blood pressure."""
    return get_latest_blood_pressure(read_table(spark, warehouse, "appointment_raw"))
