"""Split the patient tables into live and archived data, archiving inactive patients.

A patient here is a group of merged patient records, so all their rows move together across all tables.
The twelve output tables are published in a single release, and only after they have been reconciled with
the source tables, which are not modified.
"""

from collections.abc import Iterable, Mapping
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ambulytics.operators.skew import HotKeys, skew_join
from ambulytics.plans.star_schema import ReconciliationError
from ambulytics.reports.networks import build_patient_merge_groups
from ambulytics.sources.releases import Release, Releases
from ambulytics.sources.scratch import materialize, scratch_scope
from ambulytics.sources.warehouse import read_table

ACTIVE_SINCE = date(2021, 1, 1)


class OwnerSpec(NamedTuple):
    """A table's patient ID column (``column``), ID type (``kind``) and activity date columns (``dates``)."""

    column: str
    kind: str = "mrn"
    dates: tuple[str, ...] = ()


OWNER_SPECS = {
    "patient": OwnerSpec("mrn"),
    "appointment": OwnerSpec("mrn", dates=("appt_date",)),
    "charges": OwnerSpec("pat_id", "pat_id", ("orig_service_date", "post_date")),
    "order_activations": OwnerSpec("mrn", dates=("order_date",)),
    "pcp_snapshot": OwnerSpec("pat_mrn_id"),
    "nurse_only": OwnerSpec("mrn"),
}

_ID_COLUMNS = ["kind", "id"]
_SPLIT_JOIN_TYPES = {"live": "left_anti", "archived": "left_semi"}


def map_ids_to_surviving_mrn(patient: DataFrame, merge_groups: DataFrame) -> DataFrame:
    """Map each (``kind``, ``id``) to its ``surviving_mrn``. A billing ID resolves via its smallest MRN."""
    mrn_mapping = materialize(merge_groups.select("mrn", "surviving_mrn"))
    billing_ids = materialize(
        patient.groupBy("pat_id").agg(F.min("mrn").alias("mrn")).dropna()
    )
    mappings = {
        "mrn": mrn_mapping,
        "pat_id": skew_join(billing_ids, mrn_mapping, ["mrn"]),
    }
    id_mapping = _union_all(
        df.select(F.lit(id_type), id_type, "surviving_mrn")
        for id_type, df in mappings.items()
    )
    return id_mapping.toDF(*_ID_COLUMNS, "surviving_mrn")


def compute_control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute ``row_count``, ``last_activity`` and a ``checksum`` of all columns per table and ID."""

    def compute_table_totals(name: str, df: DataFrame) -> DataFrame:
        id_col, id_type, date_cols = OWNER_SPECS[name]
        row_hash = F.xxhash64(*df.columns, *map(F.isnull, df.columns))
        latest_date = F.array_max(F.array(*date_cols).cast("array<date>"))
        return (
            df.groupBy(F.col(id_col).alias("id"))
            .agg(
                F.count("*").alias("row_count"),
                F.max(latest_date).alias("last_activity"),
                F.sum(row_hash.cast("decimal(19,0)")).alias("checksum"),
            )
            .withColumns({"kind": F.lit(id_type), "table_name": F.lit(name)})
        )

    return _union_all(compute_table_totals(name, df) for name, df in tables.items())


def find_inactive_patients(
    control_totals: DataFrame, id_mapping: DataFrame, active_since: date
) -> DataFrame:
    """Return patients last active before ``active_since``. Patients with no activity are excluded."""
    return (
        control_totals.join(id_mapping, _ID_COLUMNS)
        .groupBy("surviving_mrn")
        .agg(F.max("last_activity").alias("last_activity"))
        .filter(F.col("last_activity") < active_since)
    )


def write_splits(
    release: Release, tables: Mapping[str, DataFrame], archived_ids: DataFrame
) -> DataFrame:
    """Write each table as ``live_<name>`` and ``archived_<name>``, and return control totals per ``part``."""
    written = {split: {} for split in _SPLIT_JOIN_TYPES}
    for name, df in tables.items():
        id_col, id_type, _ = OWNER_SPECS[name]
        hot_keys = HotKeys(df, [id_col])
        ids = archived_ids.filter(F.col("kind") == id_type).select(
            F.col("id").alias(id_col)
        )
        for split, how in _SPLIT_JOIN_TYPES.items():
            split_df = hot_keys.join(df, ids, how).select(df.columns)
            written[split][name] = release.write(f"{split}_{name}", split_df)
    return _union_all(
        compute_control_totals(outputs).withColumn("part", F.lit(split))
        for split, outputs in written.items()
    )


def validate_split(source_totals: DataFrame, split_totals: DataFrame) -> None:
    """Raise if the splits' control totals differ from the sources' or a patient appears in both splits."""
    expected, actual = (
        set(df.groupBy("table_name").sum("row_count", "checksum").collect())
        for df in (source_totals, split_totals)
    )
    if mismatched_tables := sorted({name for name, *_ in expected ^ actual}):
        raise ReconciliationError(
            f"the parts do not hold exactly the rows of {', '.join(mismatched_tables)}"
        )
    split_counts = (
        split_totals.select("surviving_mrn", "part")
        .dropna()
        .distinct()
        .groupBy("surviving_mrn")
        .count()
    )
    if n_overlapping := split_counts.filter(F.col("count") > 1).count():
        raise ReconciliationError(f"{n_overlapping} people have rows in both parts")


def manifest(split_totals: DataFrame, inactive_patients: DataFrame) -> DataFrame:
    """Return each table's archived row count per patient, and its live row count under a null MRN."""
    archived_mrn = F.when(F.col("part") == "archived", F.col("surviving_mrn")).alias(
        "surviving_mrn"
    )
    zero_counts = split_totals.sparkSession.range(1).select(
        F.explode(F.lit(list(OWNER_SPECS))), F.lit(None), F.lit(0)
    )
    return (
        split_totals.select("table_name", archived_mrn, "row_count")
        .union(zero_counts)
        .groupBy("table_name", "surviving_mrn")
        .agg(F.sum("row_count").alias("row_count"))
        .join(inactive_patients, "surviving_mrn", "left")
        .select("table_name", "surviving_mrn", "last_activity", "row_count")
    )


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.union(df), dfs)


def run_inactive_patient_archive(
    spark: SparkSession,
    warehouse: str,
    output: str | None = None,
    active_since: date = ACTIVE_SINCE,
) -> DataFrame:
    """Archive all rows of inactive patients and return a manifest of live and archived row counts."""
    tables = {name: read_table(spark, warehouse, name) for name in OWNER_SPECS}
    with Releases.open(spark, output, "archive").draft() as release, scratch_scope():
        merge_groups = build_patient_merge_groups(
            tables["patient"], tables["appointment"].limit(0)
        )
        id_mapping = materialize(
            map_ids_to_surviving_mrn(tables["patient"], merge_groups)
        )
        source_totals = materialize(compute_control_totals(tables))
        inactive_patients = materialize(
            find_inactive_patients(source_totals, id_mapping, active_since)
        )
        archived_ids = materialize(
            skew_join(id_mapping, inactive_patients, ["surviving_mrn"], "left_semi")
        )
        split_totals = materialize(
            write_splits(release, tables, archived_ids).join(
                id_mapping, _ID_COLUMNS, "left"
            )
        )
        validate_split(source_totals, split_totals)
        return release.write("manifest", manifest(split_totals, inactive_patients))
