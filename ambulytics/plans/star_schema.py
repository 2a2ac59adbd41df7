"""Star schema for dashboards: an encounter fact table with patient, provider, department and date dimensions.

Each dimension has a numeric surrogate key and an unknown member with key 0 and all-null attributes.
Keys are valid only within one release. The five tables are published atomically, and only if they reconcile.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ambulytics.clinic import MONEY_TYPE, deduplicate_charges
from ambulytics.functions.columns import all_not_null, default_if_null
from ambulytics.operators.ranking import first_per_key, last_per_key
from ambulytics.operators.skew import HotKeys
from ambulytics.sources.releases import Release, Releases
from ambulytics.sources.scratch import materialize, scratch_scope
from ambulytics.sources.warehouse import read_tables

FACT_TABLE = "fact_encounter"
UNKNOWN_MEMBER_KEY = 0

# Dimension name -> (foreign key in the appointment table, natural key in the dimension).
DIMENSIONS = {
    "patient": ("mrn", "mrn"),
    "provider": ("visit_prov_id", "prov_id"),
    "department": ("department_name", "department_name"),
    "date": ("appt_date", "calendar_date"),
}

# Sort order for deduplicating appointments. The last row per encounter is kept.
_ROW_ORDER = (
    "appt_date",
    "appt_time",
    "appt_status",
    "mrn",
    "visit_prov_id",
    "department_name",
)


class ReconciliationError(RuntimeError):
    """Raised when the model is inconsistent or does not match its sources. The model is not published."""


def build_department_dimension(appointment: DataFrame) -> DataFrame:
    """Return each department with its most frequent activity and subdivision. Ties go to the smallest value."""
    attributes = ("activity_name", "subdivision_name")
    counts = appointment.filter(all_not_null("department_name")).groupBy(
        "department_name", *attributes
    )
    counts = materialize(counts.count())
    departments = counts.select("department_name").distinct()
    for attribute in attributes:
        totals = (
            counts.dropna(subset=attribute)
            .groupBy("department_name", attribute)
            .sum("count")
        )
        modes = first_per_key(
            totals, ["department_name"], [-F.col("sum(count)"), attribute]
        )
        departments = departments.join(
            modes.select("department_name", attribute), "department_name", "left"
        )
    return departments


def build_encounter_measures(
    charges: DataFrame, order_activations: DataFrame
) -> DataFrame:
    """Union deduplicated charge lines and orders into additive measures keyed by ``csn``."""
    csn = F.col("pat_enc_csn_id").alias("csn")
    charge_amounts = deduplicate_charges(charges, "pat_enc_csn_id", "amount").select(
        csn, "amount"
    )
    order_counts = order_activations.select(csn, F.lit(1).alias("orders"))
    return charge_amounts.unionByName(order_counts, allowMissingColumns=True)


def build_encounter_facts(
    appointment: DataFrame, measures: DataFrame, dimensions: dict[str, DataFrame]
) -> DataFrame:
    """Build one fact row per encounter, plus a row with a null ``csn`` that totals the unmatched measures."""
    encounters = last_per_key(
        appointment.filter(all_not_null("csn")), ["csn"], _ROW_ORDER
    )
    sums = [F.sum(name).alias(name) for name in ("amount", "orders")]
    joined = materialize(
        encounters.withColumn("booked", F.lit(True)).join(
            measures.groupBy("csn").agg(*sums), "csn", "full"
        )
    )
    unmatched = joined.filter(F.isnull("booked")).agg(*sums)
    facts = joined.filter("booked").unionByName(unmatched, allowMissingColumns=True)
    for name, (foreign_key, natural_key) in DIMENSIONS.items():
        key_lookup = dimensions[name].select(
            F.col(natural_key).alias(foreign_key), f"{name}_key"
        )
        facts = HotKeys(joined, [foreign_key]).join(facts, key_lookup, "left")
    return facts.select(
        "csn",
        "appt_status",
        *[
            default_if_null(f"{name}_key", UNKNOWN_MEMBER_KEY).alias(f"{name}_key")
            for name in DIMENSIONS
        ],
        default_if_null("amount").cast(MONEY_TYPE).alias("net_charges"),
        default_if_null("orders").alias("order_count"),
    )


def with_dimensions(release: Release) -> DataFrame:
    """Join the release's fact table to all of its dimensions."""
    joined = facts = release.read(FACT_TABLE)
    for name in DIMENSIONS:
        joined = HotKeys(facts, [f"{name}_key"]).join(
            joined, release.read(f"dim_{name}")
        )
    return joined


def reconcile(release: Release, measures: DataFrame) -> None:
    """Raise unless each encounter joins to exactly one row per dimension and the totals match the sources."""
    encounter_count = F.count_distinct(F.struct("csn"))
    fact_count = release.read(FACT_TABLE).count()
    totals = [default_if_null(F.sum(name)) for name in ("net_charges", "order_count")]
    actual = (
        with_dimensions(release).agg(F.count("*"), encounter_count, *totals).first()
    )
    source_totals = measures.agg(
        *[default_if_null(F.sum(name)) for name in ("amount", "orders")]
    ).first()
    if tuple(actual) != (fact_count, fact_count, *source_totals):
        raise ReconciliationError(
            f"rows, encounters, charges and orders are {tuple(actual)}, not {(fact_count, fact_count, *source_totals)}"
        )


def run_encounter_star_schema(
    spark: SparkSession, warehouse: str, output: str | None = None
) -> DataFrame:
    """Publish the encounter fact table and its four dimensions, reconciled against the sources."""
    appointment, charges, orders, patient, dim_provider, dim_date = read_tables(
        spark,
        warehouse,
        *[
            "appointment",
            "charges",
            "order_activations",
            "patient",
            "dim_provider",
            "dim_date",
        ],
    )
    birth_date = F.min("birth_date").alias("birth_date")
    measures = build_encounter_measures(charges, orders)
    with Releases.open(
        spark, output, "star_schema"
    ).draft() as release, scratch_scope():
        dimension_sources = {
            "patient": patient.filter(all_not_null("mrn"))
            .groupBy("mrn")
            .agg(birth_date),
            "provider": dim_provider,
            "department": build_department_dimension(appointment),
            "date": dim_date,
        }
        dimensions = {
            name: release.write(f"dim_{name}", _add_surrogate_key(df, f"{name}_key"))
            for name, df in dimension_sources.items()
        }
        release.write(
            FACT_TABLE, build_encounter_facts(appointment, measures, dimensions)
        )
        reconcile(release, measures)
    return with_dimensions(release).select(
        *["csn", "appt_status", "mrn", "birth_date", "prov_id", "provider_name"],
        *[
            "department_name",
            "activity_name",
            "subdivision_name",
            "calendar_date",
            "fiscal_year",
        ],
        *["net_charges", "order_count"],
    )


def _add_surrogate_key(dimension: DataFrame, key: str) -> DataFrame:
    unknown_member = dimension.sparkSession.range(
        UNKNOWN_MEMBER_KEY, UNKNOWN_MEMBER_KEY + 1, numPartitions=1
    ).toDF(key)
    keyed = dimension.withColumn(
        key, F.monotonically_increasing_id() + UNKNOWN_MEMBER_KEY + 1
    )
    return keyed.unionByName(unknown_member, allowMissingColumns=True)
