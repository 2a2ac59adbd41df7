"""Compare each provider's billed visit levels with those of their specialty peers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ambulytics.clinic import FOLLOW_UP, NEW_PATIENT
from ambulytics.functions.columns import all_not_null, default_if_null
from ambulytics.functions.text import classify_codes
from ambulytics.operators.calendars import with_calendar
from ambulytics.operators.skew import skew_join
from ambulytics.reports.reversals import charge_reversal_matching
from ambulytics.sources.scratch import materialize
from ambulytics.sources.warehouse import read_tables

LEVELS = range(1, 6)

# CPT codes for office visits. The last digit is the visit level.
CPT_CODES_BY_CLASS = {
    NEW_PATIENT: [f"9920{level}" for level in LEVELS],
    FOLLOW_UP: [f"9921{level}" for level in LEVELS],
}

_LEVEL_COUNT_COLUMNS = [f"level_{level}" for level in LEVELS]


def count_billed_levels(
    charges: DataFrame, appointment: DataFrame, dim_date: DataFrame
) -> DataFrame:
    """Count unreversed office visit charge lines by level, per provider, fiscal year and patient status.

    Each encounter is attributed to the smallest provider id among its appointments.
    """
    patient_status = classify_codes("cpt_code", CPT_CODES_BY_CLASS)
    group_keys = ["fiscal_year", "patient_status"]
    charge_lines = charge_reversal_matching(
        charges.filter(all_not_null(patient_status)), dated=True
    )
    unreversed_lines = charge_lines.filter(F.col("line_state") == "standing")
    level_conditions = [F.rtrim("cpt_code").endswith(str(level)) for level in LEVELS]
    encounter_providers = (
        appointment.groupBy("csn").agg(F.min("visit_prov_id").alias("prov_id")).dropna()
    )
    return (
        with_calendar(unreversed_lines, dim_date, "orig_service_date", "fiscal_year")
        .withColumn("patient_status", patient_status)
        .groupBy(F.col("pat_enc_csn_id").alias("csn"), *group_keys)
        .agg(
            *[
                F.count_if(condition).alias(name)
                for condition, name in zip(level_conditions, _LEVEL_COUNT_COLUMNS)
            ]
        )
        .join(encounter_providers, "csn")
        .groupBy("prov_id", *group_keys)
        .agg(*[F.sum(name).alias(name) for name in _LEVEL_COUNT_COLUMNS])
    )


def visit_level_coding_profile(
    level_counts: DataFrame, dim_provider: DataFrame
) -> DataFrame:
    """Compare each row of ``count_billed_levels`` with all other providers in the same specialty.

    ``z_score`` is the provider's mean level minus the peer mean, in standard errors. It is null
    unless the peers billed at least two distinct levels. A provider with a null specialty has no peers.
    """
    peer_keys = ["provider_specialty", "fiscal_year", "patient_status"]
    providers = materialize(
        level_counts.join(
            dim_provider.select("prov_id", peer_keys[0]), "prov_id", "left"
        )
    )
    totals = providers.groupBy(peer_keys).agg(
        *[F.sum(name).alias(f"all_{name}") for name in _LEVEL_COUNT_COLUMNS]
    )
    provider_counts = [F.col(name) for name in _LEVEL_COUNT_COLUMNS]
    peer_counts = [
        default_if_null(F.col(f"all_{name}") - F.col(name))
        for name in _LEVEL_COUNT_COLUMNS
    ]
    provider_mean, peer_mean, peer_lines = map(
        F.col, ("mean_level", "peer_mean_level", "peer_lines")
    )
    sum_of_squares = sum(
        count * (level - peer_mean) ** 2 for level, count in zip(LEVELS, peer_counts)
    )
    peer_stddev = F.sqrt(F.try_divide(sum_of_squares, peer_lines))
    with_peer_stats = skew_join(providers, totals, peer_keys, "left").withColumns(
        {
            "mean_level": _mean_level(provider_counts),
            "peer_lines": sum(peer_counts),
            "peer_mean_level": _mean_level(peer_counts),
        }
    )
    return with_peer_stats.select(
        *["prov_id", "fiscal_year", "patient_status", "provider_specialty"],
        *[*provider_counts, provider_mean, peer_lines, peer_mean],
        F.try_divide(
            (provider_mean - peer_mean) * F.sqrt(sum(provider_counts)), peer_stddev
        ).alias("z_score"),
    )


def _mean_level(counts: list[Column]) -> Column:
    return F.try_divide(
        sum(level * count for level, count in zip(LEVELS, counts)), sum(counts)
    )


def run_visit_level_coding_profile(spark: SparkSession, warehouse: str) -> DataFrame:
    """Find the providers who bill higher or lower visit levels than their peers."""
    level_counts = count_billed_levels(
        *read_tables(spark, warehouse, "charges", "appointment", "dim_date")
    )
    return visit_level_coding_profile(
        level_counts, *read_tables(spark, warehouse, "dim_provider")
    )
