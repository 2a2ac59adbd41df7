"""Nightly job that loads pending files, refreshes the reporting table and republishes the KPIs.

The first run builds the reporting table from the full extract. Later runs are incremental: they start
from the previous release, apply the encounters loaded and the extract files added since, and rewrite
only the affected fiscal year partitions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ambulytics.clinic import SPECIALTY_COLUMN
from ambulytics.functions.columns import all_not_null
from ambulytics.functions.dates import truncate_to_day
from ambulytics.ingest.load import LandingZone
from ambulytics.operators.calendars import with_calendar
from ambulytics.operators.joins import filter_by_batch_keys
from ambulytics.operators.ranking import last_per_key
from ambulytics.operators.skew import HotKeys, skew_join
from ambulytics.plans.lasting import refresh_catalog_sources
from ambulytics.reports.kpi import (
    build_kpi_current_from_monthly,
    build_kpi_history_from_monthly,
    monthly_visits,
)
from ambulytics.sources.releases import Release, Releases, collect_partition_names
from ambulytics.sources.scratch import materialize, scratch_scope
from ambulytics.sources.warehouse import (
    ZONE_BY_TABLE,
    extract_files,
    read_extract,
    read_table,
)

_PERIOD_COLUMNS = ("month_start", "fiscal_yearmonth", "fiscal_year")

# Reporting columns missing from the feed, keyed by the column they are imputed from.
_DEPENDENT_COLUMNS = {
    "department_name": ("activity_name", "subdivision_name"),
    "visit_prov_id": ("provider_specialty",),
    "csn": ("rescheduled_from_csn",),
}
# Keys whose counts are persisted between runs. Per-encounter counts are derived from the rows being replaced.
_PERSISTED_COUNT_KEYS = ("department_name", "visit_prov_id")


def count_dependent_values(
    appointment: DataFrame, stored: bool = False
) -> dict[str, DataFrame]:
    """Count each combination of dependent column values per department, provider and encounter.

    With ``stored``, the counts are materialized in scratch storage so that they share a single scan.
    """
    grouping_sets = {
        key: [key, *columns] for key, columns in _DEPENDENT_COLUMNS.items()
    }
    counts = _count_by_groups(appointment, *grouping_sets.values())
    if stored:
        counts = materialize(counts)
    return {
        key: counts.filter(all_not_null(key)).select(*group, "count")
        for key, group in grouping_sets.items()
    }


def refresh_appointments(
    appointment: DataFrame,
    landing: DataFrame,
    dim_date: DataFrame,
    value_counts: dict[str, DataFrame],
) -> DataFrame:
    """Upsert the landing rows into the reporting rows, replacing all rows of each matching encounter.

    Period columns come from the calendar. Columns missing from the feed are imputed with the most frequent
    value for the department or provider, or with the encounter's previous value. ``value_counts`` (see
    ``count_dependent_values``) must have one row per key and combination of values.
    """
    common_columns = [name for name in appointment.columns if name in landing.columns]
    appt_date = truncate_to_day("appt_time").alias("appt_date")
    updates = landing.filter(all_not_null("csn")).select(*common_columns, appt_date)
    enriched = with_calendar(
        updates, dim_date, "appt_date", *_PERIOD_COLUMNS, how="left"
    )
    # Detect hot keys once for all joins. A key that is hot in one join is split in all of them, which is harmless.
    hot_keys = HotKeys(
        updates.select(F.explode(F.array(*value_counts)).alias("_key")), ["_key"]
    )
    for key, counts in value_counts.items():
        modes = last_per_key(
            counts, [key], ["count", *counts.drop(key, "count").columns]
        ).drop("count")
        left, right = (df.withColumnRenamed(key, "_key") for df in (enriched, modes))
        enriched = hot_keys.join(left, right, "left").withColumnRenamed("_key", key)
    unchanged = skew_join(
        appointment, updates.select("csn").distinct(), ["csn"], "left_anti"
    )
    return unchanged.unionByName(enriched).select(appointment.columns)


def refresh_reports(warehouse: str, zone: LandingZone, reports: Releases) -> None:
    """Republish the reporting table and the KPIs if the landing table or the extract has changed."""
    previous_release = reports.current()
    current_version = zone.version()
    files = extract_files(reports.spark, warehouse, "appointment")
    processed_files = (
        previous_release.read("extract_files")
        if previous_release.number
        else files.limit(0)
    )
    # A modified or deleted file forces a full rebuild, because its rows cannot be identified in the release.
    watermark = (
        previous_release.notes.get("landing_version")
        if processed_files.subtract(files).isEmpty()
        else None
    )
    if watermark == current_version and files.subtract(processed_files).isEmpty():
        return
    with scratch_scope(), reports.draft(previous_release) as release:
        release.notes["landing_version"] = current_version
        # The initial load cleans all landing rows, not only those it records as changed.
        if watermark:
            new_files = release.append("extract_files", files.subtract(processed_files))
            written, years = _update_incremental(
                release, warehouse, zone, watermark, _get_file_paths(new_files)
            )
        else:
            all_files = release.write("extract_files", files)
            written, years = (
                _rebuild_full(release, warehouse, zone, _get_file_paths(all_files)),
                None,
            )
        release.write(
            "monthly_visits", monthly_visits(written), F.col("fiscal_year"), years
        )
        monthly_counts = release.read("monthly_visits")
        history = release.write(
            "kpi_history", build_kpi_history_from_monthly(monthly_counts)
        )
        release.write(
            "kpi_current", build_kpi_current_from_monthly(monthly_counts, history)
        )


def run_nightly_refresh(
    spark: SparkSession,
    warehouse: str,
    drop_folder: str,
    output: str | None = None,
    encoding: str = "utf-8",
) -> DataFrame:
    """Load pending files, refresh the reporting table and republish the volume KPIs.

    The reporting tables are published atomically to ``<output>/reporting``. A rerun completes an interrupted
    run and is a no-op if everything is up to date. If ``output`` is the warehouse itself, all batch reports
    then read the refreshed tables. Streaming jobs read only the extract and never see loaded rows.
    """
    zone = LandingZone.open(spark, warehouse, output, encoding)
    zone.load_folder(drop_folder)
    reports = Releases.open(spark, output, ZONE_BY_TABLE["appointment"])
    refresh_reports(warehouse, zone, reports)
    if output == warehouse:
        refresh_catalog_sources(spark, warehouse)
    return reports.latest("kpi_current").orderBy(
        SPECIALTY_COLUMN, "month_start", "fiscal_period"
    )


def _count_by_groups(appointment: DataFrame, *grouping_sets: list[str]) -> DataFrame:
    """Count rows by each grouping set. A row with a null in any column of a set counts as all null for that set."""
    masked = appointment.select(
        [
            F.when(all_not_null(*group), F.col(name)).alias(name)
            for group in grouping_sets
            for name in group
        ]
    )
    return masked.groupingSets(list(grouping_sets), *masked.columns).count()


def _get_file_paths(files: DataFrame) -> list[str]:
    """Collect explicit paths to read, so that a file arriving mid-run is never read without being recorded."""
    return [path for (path,) in files.select("path").collect()]


def _rebuild_full(
    release: Release, warehouse: str, zone: LandingZone, paths: list[str]
) -> DataFrame:
    extract = read_extract(release.spark, warehouse, "appointment", paths)
    dim_date = read_table(release.spark, warehouse, "dim_date")
    counts = count_dependent_values(extract, stored=True)
    counts |= {
        key: release.write(f"counts_by_{key}", counts[key])
        for key in _PERSISTED_COUNT_KEYS
    }
    refreshed = refresh_appointments(extract, zone.landing(), dim_date, counts)
    return release.write("appointment", refreshed, F.col("fiscal_year"), order=["csn"])


def _update_incremental(
    release: Release,
    warehouse: str,
    zone: LandingZone,
    since_version: int,
    paths: list[str],
) -> tuple[DataFrame, set[str]]:
    """Rewrite the fiscal year partitions that gain or lose rows, and return their rows and names."""
    new_rows = read_extract(release.spark, warehouse, "appointment", paths)
    dim_date = read_table(release.spark, warehouse, "dim_date")
    changed_keys = zone.changes(after=since_version).select("src_csn")
    updates = materialize(
        filter_by_batch_keys(
            zone.landing(), new_rows.select("csn").union(changed_keys), ["csn"]
        )
    )
    replaced = materialize(
        filter_by_batch_keys(release.read("appointment"), updates, ["csn"])
    )

    base_rows = new_rows.unionByName(replaced)
    counts = count_dependent_values(base_rows)
    new_counts = count_dependent_values(new_rows, stored=bool(paths))
    for key in _PERSISTED_COUNT_KEYS:
        if paths:
            release.append(f"counts_by_{key}", new_counts[key])
        partial_counts = release.read(f"counts_by_{key}")
        counts[key] = partial_counts.groupBy(key, *_DEPENDENT_COLUMNS[key]).agg(
            F.sum("count").alias("count")
        )
    refreshed = materialize(refresh_appointments(base_rows, updates, dim_date, counts))

    year_col = F.col("fiscal_year")
    years = collect_partition_names(refreshed.unionByName(replaced), year_col)
    replaced_keys = replaced.select("csn").distinct()
    unchanged = skew_join(
        release.read("appointment", years), replaced_keys, ["csn"], "left_anti"
    )
    return (
        release.write(
            "appointment",
            refreshed.unionByName(unchanged),
            year_col,
            years,
            order=["csn"],
        ),
        years,
    )
