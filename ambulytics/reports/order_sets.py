"""Usage reports for order sets: predefined groups of orders identified by protocol name."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ambulytics.clinic import (
    EXTRACT_DATE,
    ORDER_TYPES,
    SPECIALTY_COLUMN,
    has_status,
    is_primary_care,
    order_type_counts,
    visits,
)
from ambulytics.functions.columns import all_not_null
from ambulytics.functions.dates import truncate_to_month, month_boundaries_between
from ambulytics.functions.text import text_equals
from ambulytics.functions.windows import share_of_total
from ambulytics.operators.asof import find_next_event_by_day
from ambulytics.operators.itemsets import find_frequent_itemsets
from ambulytics.operators.joins import flag_exists
from ambulytics.operators.ranking import top_per_key
from ambulytics.sources.scratch import materialize
from ambulytics.sources.warehouse import register_temp_view, read_table, read_tables

# An activation is an order set used by one provider in one encounter, regardless of version.
ACTIVATION_KEYS = (
    "patient_name",
    "mrn",
    "pat_enc_csn_id",
    "auth_md_name",
    "auth_prov_id",
    "protocol_name",
    "subdivision_name",
    "fiscal_period",
    "fiscal_year",
    "calendar_month_and_year",
)


def order_set_activations(order_activations: DataFrame) -> DataFrame:
    """Return one row per activation with its order counts by type.

    Activations containing only untracked order types are kept, with all counts zero.
    """
    return order_activations.groupBy(*ACTIVATION_KEYS).agg(*order_type_counts())


def build_order_set_provider_mart(
    activations: DataFrame, dim_provider: DataFrame, dim_date: DataFrame
) -> DataFrame:
    """Count activations, patients and orders per provider, protocol and month.

    The result is enriched with attributes from the provider and date dimensions.
    """
    period_keys = ["fiscal_year", "fiscal_period"]
    group_keys = ["auth_prov_id", "protocol_name", *period_keys]
    fiscal_months = (
        dim_date.withColumn("fiscal_period", F.month("fiscal_yearmonth"))
        .groupBy(*period_keys)
        .agg(F.min("month_start").alias("month_start"))
    )
    dimension_columns = ["provider_name", "provider_specialty", "month_start"]
    return (
        activations.groupBy(*group_keys)
        .agg(
            F.count("*").alias("activations"),
            F.count_distinct("mrn").alias("patients"),
            *[F.sum(name).alias(name) for name in ORDER_TYPES],
        )
        .join(dim_provider, F.col("auth_prov_id") == F.col("prov_id"), "left")
        .join(fiscal_months, period_keys, "left")
        .select(
            *group_keys, *dimension_columns, "activations", "patients", *ORDER_TYPES
        )
    )


def compute_order_set_adoption(
    appointment: DataFrame, order_activations: DataFrame
) -> DataFrame:
    """Compute the share of encounters that used an order set, for each provider and their peers.

    Peers are the other providers in the same specialty and fiscal year.
    """
    peer_keys = [SPECIALTY_COLUMN, "fiscal_year"]
    group_keys = [SPECIALTY_COLUMN, "visit_prov_id", "fiscal_year"]
    encounters = visits(appointment, *group_keys).select("csn", *group_keys).distinct()
    orders = order_activations.withColumnRenamed("pat_enc_csn_id", "csn")
    provider_counts = materialize(
        flag_exists(encounters, orders, ["csn"], "used")
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("encounters"), F.count_if("used").alias("with_order_set")
        )
    )
    encounter_count = F.col("encounters")
    usage_count = F.col("with_order_set")
    specialty_totals = provider_counts.groupBy(*peer_keys).agg(
        F.sum(encounter_count).alias("seen"), F.sum(usage_count).alias("used")
    )
    return provider_counts.join(specialty_totals, peer_keys).select(
        *provider_counts.columns,
        (usage_count / encounter_count).alias("adoption"),
        F.try_divide(
            F.col("used") - usage_count, F.col("seen") - encounter_count
        ).alias("peer_adoption"),
    )


def order_set_version_uptake(order_activations: DataFrame) -> DataFrame:
    """Count encounters per protocol, version and month to identify old versions still in use."""
    version_keys = ["protocol_name", "smartset_id"]
    first_used_month = F.min("month_start").over(Window.partitionBy(*version_keys))
    return (
        order_activations.filter(
            all_not_null(*version_keys, "order_date", "pat_enc_csn_id")
        )
        .groupBy(*version_keys, truncate_to_month("order_date").alias("month_start"))
        .agg(F.count_distinct("pat_enc_csn_id").alias("encounters"))
        .withColumn(
            "share", share_of_total("encounters", ["protocol_name", "month_start"])
        )
        .withColumn(
            "version_age_months",
            month_boundaries_between(first_used_month, "month_start"),
        )
    )


def top_orders_per_protocol(order_activations: DataFrame, count: int = 5) -> DataFrame:
    """Return the top ``count`` orders by encounter count for each protocol and fiscal year."""
    group_keys = ["protocol_name", "fiscal_year"]
    orders = order_activations.filter(
        all_not_null(*group_keys, "pat_enc_csn_id", "order_description")
    )
    encounter_count = F.count_distinct("pat_enc_csn_id")
    order_counts = orders.groupBy(*group_keys, "order_description").agg(
        encounter_count.alias("encounters")
    )
    protocol_totals = orders.groupBy(*group_keys).agg(encounter_count.alias("total"))
    order_by = [F.desc("encounters"), "order_description"]
    return (
        top_per_key(order_counts, group_keys, order_by, count, "order_rank")
        .join(protocol_totals, group_keys)
        .withColumn("encounter_share", F.col("encounters") / F.col("total"))
        .select(
            *group_keys,
            "order_rank",
            "order_description",
            "encounters",
            "encounter_share",
        )
    )


def build_order_baskets(order_activations: DataFrame) -> DataFrame:
    """Prepare orders for itemset mining: protocol as group, encounter as basket, order as item."""
    column_mapping = {
        "protocol_name": "group",
        "pat_enc_csn_id": "basket",
        "order_description": "item",
    }
    return order_activations.filter(all_not_null(*column_mapping)).withColumnsRenamed(
        column_mapping
    )


def find_frequent_order_bundles(
    order_activations: DataFrame,
    max_size: int = 5,
    min_baskets: int = 3,
    inverse_min_support: int = 20,
) -> DataFrame:
    """Find each protocol's frequent order bundles, with support >= ``1 / inverse_min_support``."""
    itemsets = find_frequent_itemsets(
        build_order_baskets(order_activations),
        max_size,
        min_baskets,
        inverse_min_support,
    )
    return itemsets.filter(F.size("items") > 1).select(
        F.col("group").alias("protocol_name"),
        F.col("items").alias("bundle"),
        F.size("items").alias("bundle_size"),
        "baskets",
        (F.col("baskets") / F.col("group_baskets")).alias("support"),
    )


def match_referrals_to_next_visit(
    order_activations: DataFrame,
    appointment: DataFrame,
    as_of: date,
    within_days: int = 180,
) -> DataFrame:
    """Match each referral to the patient's next specialist visit within ``within_days`` days.

    An unmatched referral is ``waiting`` until that period expires, and ``lapsed`` afterwards.
    """
    referrals = (
        order_activations.filter(all_not_null("mrn", "order_date"))
        .filter(text_equals("order_type", ORDER_TYPES["referral"]))
        .select("mrn", "order_date", "order_description")
        .distinct()
    )
    specialist_visits = appointment.filter(has_status("Completed") & ~is_primary_care())
    next_visits = find_next_event_by_day(
        referrals,
        specialist_visits.withColumn("order_date", F.col("appt_date")),
        ["mrn"],
        "order_date",
        F.struct(
            F.col("appt_date").alias("visit_date"),
            F.col(SPECIALTY_COLUMN).alias("visit_specialty"),
        ),
    )
    matched_visits = (
        next_visits.select("mrn", "order_date", "event.*")
        .withColumn("days_to_visit", F.datediff("visit_date", "order_date"))
        .filter(F.col("days_to_visit") <= within_days)
    )
    outcome = (
        F.when(all_not_null("visit_date"), "seen")
        .when(F.date_add("order_date", within_days) >= as_of, "waiting")
        .otherwise("lapsed")
    )
    return referrals.join(matched_visits, ["mrn", "order_date"], "left").withColumn(
        "outcome", outcome
    )


def run_order_set_activations(spark: SparkSession, warehouse: str) -> DataFrame:
    """Register a temp view of the orders placed from order sets, per encounter and protocol."""
    orders = read_table(spark, warehouse, "order_activations")
    return register_temp_view("order_set_activations", order_set_activations(orders))


def run_order_set_provider_mart(spark: SparkSession, warehouse: str) -> DataFrame:
    """Aggregate monthly order set usage per provider and protocol."""
    dimensions = read_tables(spark, warehouse, "dim_provider", "dim_date")
    return build_order_set_provider_mart(
        run_order_set_activations(spark, warehouse), *dimensions
    )


def run_order_set_adoption(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compare each provider's use of order sets with the rest of the specialty."""
    return compute_order_set_adoption(
        *read_tables(spark, warehouse, "appointment", "order_activations")
    )


def run_order_set_version_uptake(spark: SparkSession, warehouse: str) -> DataFrame:
    """Report each protocol's monthly usage by version."""
    return order_set_version_uptake(read_table(spark, warehouse, "order_activations"))


def run_top_orders_per_protocol(spark: SparkSession, warehouse: str) -> DataFrame:
    """List each protocol's five most frequent orders per fiscal year."""
    return top_orders_per_protocol(read_table(spark, warehouse, "order_activations"))


def run_frequent_order_bundles(spark: SparkSession, warehouse: str) -> DataFrame:
    """Find the orders that are often placed together, to guide the redesign of order sets."""
    return find_frequent_order_bundles(
        read_table(spark, warehouse, "order_activations")
    )


def run_referral_to_next_visit(
    spark: SparkSession, warehouse: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Match referrals to specialist visits to identify those with no follow-up."""
    tables = read_tables(spark, warehouse, "order_activations", "appointment")
    return match_referrals_to_next_visit(*tables, as_of)
