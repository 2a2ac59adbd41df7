"""Publish a pseudonymized research extract of visits, with small groups suppressed for k-anonymity.

Pseudonyms are hashes of a secret and a source id, so they are stable across releases and differ between
studies. The secret is never written to an output. It does appear in query plans, so protect Spark's event
logs as strictly as the mapping table.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ambulytics.clinic import SPECIALTY_COLUMN, visits
from ambulytics.operators.ranking import first_per_key, top_per_key
from ambulytics.operators.skew import skew_join
from ambulytics.sources.releases import Releases
from ambulytics.sources.scratch import materialize, scratch_scope
from ambulytics.sources.warehouse import read_tables

logger = logging.getLogger(__name__)

# For test runs only: anyone who knows the secret can recover the source id from a pseudonym.
SAMPLE_SECRET = "study-1:"
MIN_PATIENTS = 11
MAX_AGE_BAND = 90

# Visit attributes an outsider might know. Small groups have them suppressed in reverse order, except for the year.
QUASI_IDENTIFIERS = ("visit_year", SPECIALTY_COLUMN, "age_band")
SUPPRESSION_STEPS = ("age_band_hidden", "specialty_hidden", "withheld")


class DisclosureError(RuntimeError):
    """Raised when a group has too few patients. The extract is not published."""


def get_identified_visits(appointment: DataFrame, patient: DataFrame) -> DataFrame:
    """Return each encounter's first completed row, with its ``group`` and days since the patient's first visit."""
    completed = visits(appointment, "mrn", "appt_date")
    encounters = materialize(
        first_per_key(completed, ["csn"], ["appt_date", "mrn", SPECIALTY_COLUMN])
    )
    patients = (
        encounters.groupBy("mrn")
        .agg(F.min("appt_date").alias("first_visit"))
        .join(
            patient.groupBy("mrn").agg(F.year(F.min("birth_date")).alias("born")),
            "mrn",
            "left",
        )
    )
    age = F.col("visit_year") - F.col("born")
    return (
        skew_join(encounters, patients, ["mrn"])
        .withColumn("visit_year", F.year("appt_date"))
        .withColumn(
            "age_band", F.when(age >= 0, F.least(age - age % 10, F.lit(MAX_AGE_BAND)))
        )
        .withColumn("day_offset", F.datediff("appt_date", "first_visit"))
        .select("csn", "mrn", "day_offset", F.struct(*QUASI_IDENTIFIERS).alias("group"))
    )


def coarsened_groups(
    identified: DataFrame, min_patients: int = MIN_PATIENTS
) -> DataFrame:
    """Return each ``group`` with its generalized values and a flag for each of the ``SUPPRESSION_STEPS``.

    Keeping only the first ``min_patients`` patients of each group is enough to tell whether a merged group is
    below the threshold. The visits are therefore scanned once, and all regrouping runs on one row per group.
    """
    group_patients = identified.select("group", "mrn").distinct()
    capped_patients = top_per_key(
        group_patients, ["group"], ["mrn"], min_patients, "place"
    )
    groups = (
        capped_patients.groupBy("group")
        .agg(F.collect_list("mrn").alias("patients"))
        .select("*", "group.*")
    )
    patients = F.array_distinct(
        F.flatten(
            F.collect_list("patients").over(Window.partitionBy(*QUASI_IDENTIFIERS))
        )
    )
    is_small = F.size(patients) < min_patients
    for step, column in zip(SUPPRESSION_STEPS, reversed(QUASI_IDENTIFIERS[1:])):
        groups = groups.withColumn(step, is_small & F.isnotnull(column))
        groups = groups.withColumn(column, F.when(~F.col(step), F.col(column)))
    return groups.withColumn("withheld", is_small).drop("patients")


def pseudonymize(secret: str, id_column: str) -> Column:
    """Return the SHA-256 hash of the secret concatenated with the id."""
    return F.sha2(F.concat(F.lit(secret), id_column), 256)


def build_research_extract(pseudonymized: DataFrame, charges: DataFrame) -> DataFrame:
    """Select the research columns and add each visit's distinct billing codes, including reversed charges."""
    codes = (
        charges.select(
            F.col("pat_enc_csn_id").alias("csn"), F.rtrim("cpt_code").alias("code")
        )
        .groupBy("csn")
        .agg(F.sort_array(F.collect_set("code")).alias("cpt_codes"))
    )
    return pseudonymized.join(codes, "csn", "left").select(
        *[
            "visit_key",
            "patient_key",
            "visit_year",
            "day_offset",
            "age_band",
            SPECIALTY_COLUMN,
        ],
        F.coalesce("cpt_codes", F.array()).alias("cpt_codes"),
    )


def validate_k_anonymity(extract: DataFrame, min_patients: int = MIN_PATIENTS) -> None:
    """Recount the distinct patients per group and raise if any group has fewer than ``min_patients``."""
    group_sizes = extract.groupBy(*QUASI_IDENTIFIERS).agg(
        F.count_distinct("patient_key").alias("patients")
    )
    if n_small := group_sizes.filter(F.col("patients") < min_patients).count():
        raise DisclosureError(
            f"{n_small} groups have fewer than {min_patients} patients"
        )


def run_research_visit_extract(
    spark: SparkSession,
    warehouse: str,
    output: str | None = None,
    secret: str = SAMPLE_SECRET,
) -> DataFrame:
    """Publish pseudonymized completed visits and their codes, with dates removed and small groups suppressed.

    ``<output>/research`` holds ``visits`` and may be shared. ``<output>/research_keys`` holds the
    ``mapping`` to the source ids and the per-step ``suppression`` counts, and must remain internal.
    """
    if output and secret == SAMPLE_SECRET:
        logger.warning(
            "the sample secret protects nobody; do not hand this extract out"
        )
    appointment, patient, charges = read_tables(
        spark, warehouse, "appointment", "patient", "charges"
    )
    shared_releases, private_releases = (
        Releases.open(spark, output, name) for name in ("research", "research_keys")
    )
    # The keys are published first, so that an extract never exists without its mapping.
    with scratch_scope(), shared_releases.draft() as release, private_releases.draft() as keys_release:
        identified = materialize(get_identified_visits(appointment, patient))
        flagged = skew_join(
            identified, materialize(coarsened_groups(identified)), ["group"]
        )
        pseudonymized = flagged.filter(~F.col("withheld")).withColumns(
            {
                "visit_key": pseudonymize(secret, "csn"),
                "patient_key": pseudonymize(secret, "mrn"),
            }
        )
        # Sort by pseudonym, because source id order would leak when the visits were booked.
        extract = release.write(
            "visits",
            build_research_extract(pseudonymized, charges).orderBy("visit_key"),
        )
        validate_k_anonymity(extract)
        keys_release.write(
            "mapping", pseudonymized.select("visit_key", "csn", "patient_key", "mrn")
        )
        counts = flagged.agg(
            F.count("*").alias("visits"),
            *[F.count_if(step).alias(step) for step in SUPPRESSION_STEPS],
        )
        logger.info(
            "research extract: %s",
            keys_release.write("suppression", counts).first().asDict(),
        )
    return extract
