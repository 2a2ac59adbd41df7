"""Data quality checks that surface warehouse errors affecting the other reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ambulytics.clinic import (
    EXTRACT_DATE,
    MONEY_TYPE,
    has_status,
    has_visit_code,
    is_with_clinician,
    deduplicate_charges,
    visits,
)
from ambulytics.functions.columns import all_not_null, default_if_null
from ambulytics.functions.dates import truncate_to_day
from ambulytics.functions.text import text_in, whole_number
from ambulytics.operators.calendars import with_calendar
from ambulytics.operators.joins import flag_exists
from ambulytics.sources.warehouse import read_tables


def appointment_rule_violations(
    appointment: DataFrame, dim_date: DataFrame, as_of: date
) -> DataFrame:
    """Count the appointment rows that violate each data quality rule, per fiscal year."""
    period_struct = F.struct("month_start", "fiscal_year", "fiscal_yearmonth")
    lead_days = F.datediff("appt_date", "appt_made_date")
    rules = {
        "no_encounter_id": F.isnull("csn"),
        "no_patient_id": F.isnull("mrn"),
        "off_calendar": F.isnull("calendar_periods"),
        "periods_disagree": period_struct != F.col("calendar_periods"),
        "time_on_other_day": truncate_to_day("appt_time") != F.col("appt_date"),
        "booked_after_visit": lead_days < 0,
        "lead_time_unreadable": all_not_null("days_to_appt")
        & whole_number("days_to_appt").isNull(),
        "lead_time_disagrees": whole_number("days_to_appt") != lead_days,
        "past_but_scheduled": has_status("Scheduled") & (F.col("appt_date") < as_of),
    }
    with_calendar_periods = with_calendar(
        appointment,
        dim_date,
        "appt_date",
        period_struct.alias("calendar_periods"),
        how="left",
    )
    return (
        with_calendar_periods.groupBy("fiscal_year")
        .agg(
            F.count("*").alias("appointments"),
            *[
                F.count_if(is_violation).alias(rule_name)
                for rule_name, is_violation in rules.items()
            ],
        )
        .unpivot(["fiscal_year", "appointments"], list(rules), "rule", "violations")
        .withColumn("violation_share", F.col("violations") / F.col("appointments"))
    )


def nurse_only_audit(appointment: DataFrame, nurse_only: DataFrame) -> DataFrame:
    """Return the patients whose visit history is inconsistent with the nurse-only list.

    The finding is ``saw_clinician`` for a listed patient with a clinician visit, and ``unlisted``
    for a patient who only visited nurse stations but is missing from the list.
    """
    visit_counts = (
        visits(appointment, "mrn", "visit_prov_id")
        .groupBy("mrn")
        .agg(
            F.count_if(~is_with_clinician()).alias("nurse_visits"),
            F.count_if(is_with_clinician()).alias("clinician_visits"),
            F.max("appt_date").alias("last_visit"),
        )
    )
    finding = F.when(F.col("listed"), "saw_clinician").otherwise("unlisted")
    return (
        flag_exists(visit_counts, nurse_only, ["mrn"], "listed")
        .filter(F.col("listed") == (F.col("clinician_visits") > 0))
        .select(*visit_counts.columns, finding.alias("finding"))
    )


def charges_on_missed_visits(charges: DataFrame, appointment: DataFrame) -> DataFrame:
    """Return encounters with positive net charges where every booking was canceled or a no-show.

    Where ``bills_visit`` is true, the access report counts a visit that never took place.
    """
    was_missed = default_if_null(text_in("appt_status", ["Canceled", "No Show"]), False)
    missed_encounters = (
        appointment.groupBy("csn")
        .agg(
            F.max("appt_date").alias("appt_date"),
            F.bool_and(was_missed).alias("was_missed"),
        )
        .filter("was_missed")
        .drop("was_missed")
    )
    encounter_charges = (
        deduplicate_charges(charges, "pat_enc_csn_id", "cpt_code", "amount")
        .groupBy(F.col("pat_enc_csn_id").alias("csn"))
        .agg(
            F.count("*").alias("charge_lines"),
            F.sum("amount").cast(MONEY_TYPE).alias("net_amount"),
            (F.count_if(has_visit_code()) > 0).alias("bills_visit"),
        )
    )
    return missed_encounters.join(
        encounter_charges.filter(F.col("net_amount") > 0), "csn"
    )


def run_appointment_rule_violations(
    spark: SparkSession, warehouse: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Count data quality rule violations in the appointment table."""
    tables = read_tables(spark, warehouse, "appointment", "dim_date")
    return appointment_rule_violations(*tables, as_of)


def run_nurse_only_audit(spark: SparkSession, warehouse: str) -> DataFrame:
    """Validate the nurse-only patient list against visit history."""
    return nurse_only_audit(*read_tables(spark, warehouse, "appointment", "nurse_only"))


def run_charges_on_missed_visits(spark: SparkSession, warehouse: str) -> DataFrame:
    """List the canceled or no-show encounters that were billed."""
    return charges_on_missed_visits(
        *read_tables(spark, warehouse, "charges", "appointment")
    )
