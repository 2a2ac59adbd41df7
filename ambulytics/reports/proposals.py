"""Propose a primary care provider (PCP) for each patient without one."""

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ambulytics.clinic import (
    EXTRACT_DATE,
    PCP_LOOKBACK_YEARS,
    has_status,
    is_primary_care,
    is_with_clinician,
)
from ambulytics.functions.columns import all_not_null
from ambulytics.functions.dates import lookback_start
from ambulytics.operators.joins import flag_exists
from ambulytics.operators.matching import match_greedily
from ambulytics.operators.skew import skew_join
from ambulytics.reports.no_pcp import run_no_pcp_outreach_list
from ambulytics.sources.scratch import materialize
from ambulytics.sources.warehouse import read_tables


def summarize_care_relationships(
    patients: DataFrame, appointment: DataFrame, dim_provider: DataFrame, as_of: date
) -> DataFrame:
    """Return the number of primary care visit days and last visit date per patient and clinician.

    Only visits in the lookback period to clinicians in ``dim_provider`` are included.
    """
    is_in_lookback = F.col("appt_date").between(
        lookback_start(as_of, PCP_LOOKBACK_YEARS), as_of
    )
    visit_stats = (
        appointment.filter(
            is_in_lookback
            & has_status("Completed")
            & is_primary_care()
            & is_with_clinician()
        )
        .groupBy("mrn", F.col("visit_prov_id").alias("prov_id"))
        .agg(
            F.count_distinct("appt_date").alias("visit_days"),
            F.max("appt_date").alias("last_visit"),
        )
        .join(patients, "mrn", "left_semi")
    )
    return skew_join(
        materialize(visit_stats),
        dim_provider.select("prov_id"),
        ["prov_id"],
        "left_semi",
    )


def pcp_assignment_proposals(
    outreach_list: DataFrame,
    appointment: DataFrame,
    dim_provider: DataFrame,
    as_of: date,
) -> DataFrame:
    """Match each patient on the outreach list to their most-visited clinician with spare capacity.

    Each clinician's capacity is an even share of the patients with a candidate, rounded up. Pairs
    are matched greedily, by most visit days and then by most recent visit. An unmatched patient is
    marked ``providers_full`` if all their candidates are at capacity, or ``no_candidate`` if they
    have none.
    """
    patients = materialize(outreach_list.select("mrn"))
    as_of_date = F.lit(as_of)
    candidate_pairs = summarize_care_relationships(
        patients, appointment, dim_provider, as_of
    )
    n_patients, n_providers = candidate_pairs.agg(
        F.count_distinct("mrn"), F.count_distinct("prov_id")
    ).first()
    priority = F.struct(
        (-F.col("visit_days")).alias("fewer_days"),
        F.datediff(as_of_date, "last_visit").alias("ago"),
    )
    prioritized_pairs = candidate_pairs.select("mrn", "prov_id", priority).toDF(
        "applicant", "host", "priority"
    )
    matches = match_greedily(
        prioritized_pairs, math.ceil(n_patients / max(n_providers, 1))
    ).select(
        F.col("applicant").alias("mrn"),
        F.col("host").alias("prov_id"),
        (-F.col("priority.fewer_days")).alias("visit_days"),
        F.date_sub(as_of_date, "priority.ago").alias("last_visit"),
    )
    outcome = F.when(all_not_null("prov_id"), "proposed").when(
        F.col("was_seen"), "providers_full"
    )
    return (
        flag_exists(patients, candidate_pairs, ["mrn"], "was_seen")
        .join(matches, "mrn", "left")
        .select(
            "mrn",
            outcome.otherwise("no_candidate").alias("outcome"),
            *matches.columns[1:]
        )
    )


def run_pcp_assignment_proposals(
    spark: SparkSession, warehouse: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Propose a PCP for each patient without one, subject to clinician capacity."""
    tables = read_tables(spark, warehouse, "appointment", "dim_provider")
    return pcp_assignment_proposals(
        run_no_pcp_outreach_list(spark, warehouse, as_of), *tables, as_of
    )
