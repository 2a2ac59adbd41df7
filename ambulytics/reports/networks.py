"""Graph reports: patient record merges, the supervision hierarchy and patient flow between providers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ambulytics.clinic import visits
from ambulytics.functions.columns import all_not_null, default_if_null
from ambulytics.functions.dates import date_hour_struct
from ambulytics.operators.graphs import (
    connected_components,
    page_rank,
    compute_subtree_totals,
)
from ambulytics.operators.joins import flag_exists
from ambulytics.operators.sequences import with_previous
from ambulytics.operators.skew import HotKeys, skew_join
from ambulytics.sources.scratch import materialize
from ambulytics.sources.warehouse import read_table, read_tables


def get_merge_links(patient: DataFrame) -> DataFrame:
    """Return distinct merge edges from record ``a`` to a different, existing patient record ``b``."""
    edges = patient.filter(F.col("mrn") != F.col("merged_into_mrn")).select(
        F.col("mrn").alias("a"), F.col("merged_into_mrn").alias("b")
    )
    known_mrns = patient.select(F.col("mrn").alias("b")).distinct()
    return skew_join(edges, known_mrns, ["b"], "left_semi").distinct()


def build_patient_merge_groups(patient: DataFrame, appointment: DataFrame) -> DataFrame:
    """Map each patient record to its surviving MRN, with its merge group's size and total visits.

    The surviving MRN is the group's smallest that was not merged into another record. If a cycle
    leaves no such MRN, it is the smallest in the group.
    """
    edges = materialize(get_merge_links(patient))
    records = patient.filter(all_not_null("mrn")).select("mrn").distinct()
    records = materialize(
        flag_exists(
            records, edges.withColumnRenamed("a", "mrn"), ["mrn"], "merged_away"
        )
        .join(
            connected_components(edges).withColumnRenamed("node", "mrn"), "mrn", "left"
        )
        .join(visits(appointment).groupBy("mrn").count(), "mrn", "left")
        .fillna({"count": 0})
    )
    linked_records = records.filter(all_not_null("component"))
    groups = linked_records.groupBy("component").agg(
        F.min(F.struct("merged_away", "mrn"))["mrn"].alias("surviving_mrn"),
        F.count("*").alias("group_size"),
        F.sum("count").alias("group_visits"),
    )
    singletons = records.filter(F.isnull("component")).select(
        "mrn", "mrn", F.lit(1), "count"
    )
    return (
        skew_join(linked_records, groups, ["component"])
        .select("mrn", "surviving_mrn", "group_size", "group_visits")
        .union(singletons)
    )


def roll_up_supervisor_visits(
    appointment: DataFrame, dim_provider: DataFrame
) -> DataFrame:
    """Sum each provider's yearly visits with those of all their direct and indirect reports.

    Providers in a supervision cycle all share the same team.
    """
    providers = dim_provider.select(F.col("prov_id").alias("node"))
    parent_edges = dim_provider.select("prov_id", "supervisor_prov_id").toDF(
        "node", "parent"
    )
    parent_edges = parent_edges.join(providers.toDF("parent"), "parent", "left_semi")
    provider_visits = materialize(
        visits(appointment, "fiscal_year")
        .groupBy(F.col("visit_prov_id").alias("node"), "fiscal_year")
        .count()
        .join(providers, "node")
    )
    measures = {"team_visits": F.col("count"), "active_members": F.lit(1).cast("long")}
    node_values = provider_visits.withColumns(measures).drop("count")
    return (
        compute_subtree_totals(
            parent_edges, node_values, ["fiscal_year"], list(measures)
        )
        .join(provider_visits, ["node", "fiscal_year"], "left")
        .select(
            F.col("node").alias("prov_id"),
            "fiscal_year",
            default_if_null("count").alias("own_visits"),
            *measures,
        )
    )


def compute_provider_flow_rank(appointment: DataFrame) -> DataFrame:
    """Compute PageRank over patient transitions between providers to find where flow converges."""
    order_by = ["appt_time", "visit_prov_id"]
    patient_visits = visits(appointment, "mrn", *order_by).select("mrn", *order_by)
    hourly_split = HotKeys(patient_visits, ["mrn"]).split_by(
        date_hour_struct("appt_time")
    )
    transitions = materialize(
        with_previous(
            patient_visits.distinct(),
            ["mrn"],
            order_by,
            ["visit_prov_id"],
            hourly_split,
        )
        .groupBy("previous.visit_prov_id", "visit_prov_id")
        .count()
        .toDF("source", "target", "weight")
    )
    edges = transitions.filter(F.col("source") != F.col("target"))
    ranked = page_rank(
        transitions.select(F.col("target").alias("node")).distinct(), edges
    )
    for name, endpoint in (("moves_in", "target"), ("moves_out", "source")):
        weighted_degrees = edges.groupBy(F.col(endpoint).alias("node")).agg(
            F.sum("weight").alias(name)
        )
        ranked = ranked.join(weighted_degrees, "node", "left").fillna({name: 0})
    return ranked.select(
        F.col("node").alias("visit_prov_id"), "moves_in", "moves_out", "score"
    )


def run_patient_merge_groups(spark: SparkSession, warehouse: str) -> DataFrame:
    """Resolve record merges to one surviving MRN per patient."""
    return build_patient_merge_groups(
        *read_tables(spark, warehouse, "patient", "appointment")
    )


def run_supervisor_visit_rollup(spark: SparkSession, warehouse: str) -> DataFrame:
    """Roll yearly visits up the supervision hierarchy."""
    return roll_up_supervisor_visits(
        *read_tables(spark, warehouse, "appointment", "dim_provider")
    )


def run_provider_flow_rank(spark: SparkSession, warehouse: str) -> DataFrame:
    """Rank providers by their centrality in the patient flow graph."""
    return compute_provider_flow_rank(read_table(spark, warehouse, "appointment"))
