"""Clinic domain constants and business rules shared by all jobs."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ambulytics.functions.columns import all_not_null
from ambulytics.functions.pivots import pivot_count
from ambulytics.functions.text import is_missing, text_equals, text_in, text_length

# Date of the warehouse extract. Jobs use it as the default ``as_of`` date.
EXTRACT_DATE = date(2025, 2, 10)

FISCAL_YEAR_FIRST_MONTH = 7

# CPT codes for new patient visits.
NEW_PATIENT_CODES = """
    92002 92004
    99201 99202 99203 99204 99205
    99241 99242 99243 99244 99245
    99381 99382 99383 99384 99385 99386 99387
""".split()

# CPT codes for established patient visits.
FOLLOW_UP_CODES = """
    92012 92014
    99024
    99211 99212 99213 99214 99215
    99391 99392 99393 99394 99395 99396 99397
    99421 99422 99423
    99441 99442 99443
    99495 99496
""".split()

VISIT_CODES = NEW_PATIENT_CODES + FOLLOW_UP_CODES

NEW_PATIENT = "new_patient"
FOLLOW_UP = "follow_up"

# Earliest service date and target wait time (in days) for patient access reports.
ACCESS_START = date(2022, 1, 1)
ACCESS_TARGET_DAYS = 10

# Placeholder IDs entered at registration when a patient has no primary care provider (PCP).
PCP_PLACEHOLDERS = ("44444", "55555", "88888", "80355555")
PCP_LOOKBACK_YEARS = 3

# Specialties classified as primary care.
PRIMARY_CARE_SPECIALTIES = (
    "FAMILY MEDICINE",
    "INTERNAL MEDICINE",
    "PEDIATRICS SPECIALTIES",
    "PRIMARY CARE",
)

# Provider IDs of at least this length identify nurse stations rather than clinicians.
STATION_ID_LENGTH = 7

# Maps each output count column to its order type.
ORDER_TYPES = {
    "back_office_lab": "Back Office Lab",
    "imaging": "Imaging",
    "lab": "Lab",
    "medications": "Medications",
    "micro": "Micro",
    "procedures": "Procedures",
    "referral": "Referral",
}

SPECIALTY_COLUMN = "dept_specialty_name"
MONEY_TYPE = "decimal(22,2)"


def fiscal_year_start(day: date) -> date:
    """Return the first day of the fiscal year containing ``day``."""
    year = day.year if day.month >= FISCAL_YEAR_FIRST_MONTH else day.year - 1
    return date(year, FISCAL_YEAR_FIRST_MONTH, 1)


def has_status(status: str) -> Column:
    """Check whether an appointment has the given status, ignoring case and trailing spaces."""
    return text_equals("appt_status", status)


def is_visit() -> Column:
    """Check whether an appointment is a visit: completed and with an encounter ID."""
    return all_not_null("csn") & has_status("Completed")


def visits(appointment: DataFrame, *required_columns: str) -> DataFrame:
    """Filter appointments to visits with no nulls in ``required_columns``."""
    return appointment.filter(is_visit() & all_not_null("csn", *required_columns))


def is_with_clinician() -> Column:
    """Check whether an appointment is with a clinician rather than a nurse station."""
    return text_length("visit_prov_id") < STATION_ID_LENGTH


def is_primary_care() -> Column:
    """Check whether an appointment is in a primary care specialty."""
    return text_in(SPECIALTY_COLUMN, PRIMARY_CARE_SPECIALTIES)


def has_pcp(column: str = "pcp_prov_id") -> Column:
    """Check whether the PCP ID is neither null nor a placeholder. Never returns null."""
    return ~is_missing(column, PCP_PLACEHOLDERS)


def normalize_pcp_id(column: str = "pcp_prov_id") -> Column:
    """Trim trailing spaces from the PCP ID and replace placeholders with null."""
    return F.when(has_pcp(column), F.rtrim(column))


def is_seen_without_pcp(since: date) -> Column:
    """Check for a completed primary care appointment with no PCP, on or after ``since``."""
    return (
        (F.col("appt_date") >= since)
        & ~has_pcp()
        & has_status("Completed")
        & is_primary_care()
    )


def reports_pcp() -> Column:
    """Check whether a snapshot row's status indicates that the patient has a PCP."""
    return text_equals("pcp_status", "has pcp")


def deduplicate_charges(charges: DataFrame, *columns: str) -> DataFrame:
    """Select ``tx_id`` and ``columns`` and deduplicate. Redelivered rows are exact duplicates."""
    return charges.select("tx_id", *columns).distinct()


def has_visit_code() -> Column:
    """Check whether a charge is for a visit rather than a test, drug or procedure."""
    return text_in("cpt_code", VISIT_CODES)


def has_new_patient_code() -> Column:
    """Check whether a charge is for a new patient visit."""
    return text_in("cpt_code", NEW_PATIENT_CODES)


def filter_visit_charges(charges: DataFrame, since: date = ACCESS_START) -> DataFrame:
    """Return visit charges with an encounter ID and a service date on or after ``since``."""
    return charges.filter(
        all_not_null("pat_enc_csn_id")
        & (F.col("orig_service_date") >= since)
        & has_visit_code()
    )


def patient_status(is_new: Column) -> Column:
    """Classify an encounter as new patient or follow-up, given if it has a new patient charge."""
    return F.when(is_new, NEW_PATIENT).otherwise(FOLLOW_UP)


def is_new_patient() -> Column:
    """Check whether an encounter is classified as a new patient visit."""
    return F.col("patient_status") == NEW_PATIENT


def order_type_counts() -> list[Column]:
    """Return one aggregate per order type, counting orders with a non-null description."""
    return pivot_count("order_type", ORDER_TYPES, "order_description")
