"""Primary care provider (PCP) assignment history, current panels and source reconciliation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ambulytics.clinic import EXTRACT_DATE, has_status, normalize_pcp_id, reports_pcp
from ambulytics.functions.columns import all_not_null
from ambulytics.functions.dates import age_years, date_hour_struct, shift_years
from ambulytics.operators.asof import find_last_event_by_day
from ambulytics.operators.joins import flag_exists
from ambulytics.operators.ranking import first_per_key
from ambulytics.operators.sequences import collapse_runs
from ambulytics.operators.skew import HotKeys, skew_join
from ambulytics.sources.warehouse import read_table, read_tables

ADULT_AGE = 18
SENIOR_AGE = 65


def pcp_assignment_spells(appointment: DataFrame) -> DataFrame:
    """Collapse each patient's consecutive appointments with the same PCP, or none, into spells.

    A change between placeholder IDs does not start a new spell; a return to an earlier PCP does.
    """
    valid_appointments = appointment.filter(all_not_null("mrn", "appt_date"))
    order_by = ["appt_date", "appt_time", "pcp_prov_id"]
    appointment_counts = (
        valid_appointments.withColumn("pcp_prov_id", normalize_pcp_id())
        .groupBy("mrn", *order_by)
        .count()
    )
    hourly_split = HotKeys(valid_appointments, ["mrn"]).split_by(
        F.struct("appt_date", date_hour_struct("appt_time"))
    )
    return collapse_runs(
        appointment_counts, ["mrn"], order_by, ["pcp_prov_id"], "count", hourly_split
    ).select(
        "mrn",
        F.col("run_no").cast("int").alias("spell_no"),
        "pcp_prov_id",
        F.col("run_start").alias("first_date"),
        F.col("run_end").alias("last_date"),
        F.col("run_weight").alias("appointments"),
        F.col("next_run_start").alias("next_spell_date"),
    )


def check_pcp_snapshot(pcp_snapshot: DataFrame, appointment: DataFrame) -> DataFrame:
    """Reconcile each snapshot PCP with the patient's latest appointment as of the report date."""
    snapshots = pcp_snapshot.filter(
        all_not_null("pat_mrn_id", "pcp_report_date")
    ).select(
        F.col("pat_mrn_id").alias("mrn"),
        F.col("pcp_report_date").alias("day"),
        normalize_pcp_id("cur_pcp_prov_id").alias("snapshot_pcp"),
    )
    latest_appointments = find_last_event_by_day(
        snapshots,
        appointment.withColumn("day", F.col("appt_date")),
        ["mrn"],
        "day",
        F.struct("appt_date", "appt_time", normalize_pcp_id().alias("pcp")),
    )
    snapshot_pcp = F.col("snapshot_pcp")
    appointment_pcp = F.col("event.pcp")
    match_status = (
        F.when(F.isnull("event"), "no_appointment")
        .when(snapshot_pcp.eqNullSafe(appointment_pcp), "agree")
        .when(appointment_pcp.isNull(), "snapshot_only")
        .when(snapshot_pcp.isNull(), "appointment_only")
        .otherwise("conflict")
    )
    return skew_join(snapshots, latest_appointments, ["mrn", "day"], "left").select(
        F.col("mrn").alias("pat_mrn_id"),
        F.col("day").alias("pcp_report_date"),
        snapshot_pcp,
        "event.appt_date",
        appointment_pcp.alias("appointment_pcp"),
        match_status.alias("verdict"),
    )


def compute_pcp_panel_by_age(
    pcp_snapshot: DataFrame,
    patient: DataFrame,
    appointment: DataFrame,
    dim_provider: DataFrame,
    as_of: date,
) -> DataFrame:
    """Count each PCP's panel patients: in total, by age band, and seen by the PCP in the last year.

    Each patient's latest snapshot determines panel membership, even if it reports no PCP.
    """
    snapshots = pcp_snapshot.filter(
        all_not_null("pat_mrn_id") & (F.col("pcp_report_date") <= as_of)
    )
    assignments = snapshots.select(
        F.col("pat_mrn_id").alias("mrn"),
        F.datediff(F.lit(as_of), "pcp_report_date").alias("days_old"),
        F.when(reports_pcp(), F.col("cur_pcp_prov_id")).alias("prov_id"),
    )
    patient_ages = patient.groupBy("mrn").agg(
        age_years(F.min("birth_date"), as_of).alias("age")
    )
    panel_members = (
        first_per_key(
            assignments, ["mrn"], ["days_old", F.isnull("prov_id"), "prov_id"]
        )
        .filter(all_not_null("prov_id"))
        .join(patient_ages, "mrn", "left")
    )
    is_within_last_year = F.col("appt_date").between(
        shift_years(F.lit(as_of), -1) + 1, as_of
    )
    recent_visits = appointment.filter(
        is_within_last_year & has_status("Completed")
    ).withColumnRenamed("visit_prov_id", "prov_id")
    age = F.col("age")
    aggregations = {
        "panel_size": F.count("*"),
        "children": F.count_if(age.between(0, ADULT_AGE - 1)),
        "adults": F.count_if(age.between(ADULT_AGE, SENIOR_AGE - 1)),
        "seniors": F.count_if(age >= SENIOR_AGE),
        "age_unknown": F.count_if(age.isNull() | (age < 0)),
        "seen_last_year": F.count_if("seen"),
    }
    return (
        flag_exists(panel_members, recent_visits, ["mrn", "prov_id"], "seen")
        .groupBy("prov_id")
        .agg(*[expr.alias(name) for name, expr in aggregations.items()])
        .join(dim_provider, "prov_id", "left")
        .select("prov_id", "provider_name", *aggregations)
    )


def run_pcp_assignment_spells(spark: SparkSession, warehouse: str) -> DataFrame:
    """Build each patient's PCP assignment history."""
    return pcp_assignment_spells(read_table(spark, warehouse, "appointment"))


def run_pcp_snapshot_check(spark: SparkSession, warehouse: str) -> DataFrame:
    """Reconcile the PCP snapshot with the PCPs recorded on appointments."""
    return check_pcp_snapshot(
        *read_tables(spark, warehouse, "pcp_snapshot", "appointment")
    )


def run_pcp_panel_by_age(
    spark: SparkSession, warehouse: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Summarize each PCP's current patient panel."""
    tables = read_tables(
        spark, warehouse, "pcp_snapshot", "patient", "appointment", "dim_provider"
    )
    return compute_pcp_panel_by_age(*tables, as_of)
