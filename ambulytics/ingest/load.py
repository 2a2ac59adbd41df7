"""Load the daily files into the landing table.

The result is equivalent to loading the files sequentially: each line updates every row with its
encounter id or is inserted, and the whole table is cleaned after each accepted file. In practice, files
are loaded in batches. Each load scans the stored keys once, filtered to a few ranges around the batch's
keys, and reuses those candidate rows for both change capture and the upsert. The table is partitioned by
appointment month and sorted by key, and a load rewrites only the partitions that lose rows, gain rows or
need cleaning. Late-arriving lines widen the ranges to cover most of a large table, so a Bloom filter
excludes unrelated rows from the joins and they are copied unchanged. Monthly row counts are updated
incrementally from the change log. Independent steps run concurrently.
"""

import logging
from collections.abc import Callable, Collection, Sequence
from concurrent.futures import Future
from dataclasses import dataclass
from datetime import date
from pathlib import PurePosixPath

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ambulytics.clinic import has_status
from ambulytics.functions.columns import all_not_null, sum_where
from ambulytics.functions.dates import truncate_to_month
from ambulytics.functions.pivots import pivot_sum
from ambulytics.functions.text import NULL_LITERAL, text_equals
from ambulytics.functions.windows import running_count
from ambulytics.ingest.feed import (
    FILE,
    MAX_BAD_LINES,
    bad_lines,
    clean,
    needs_more_cleaning,
    parse_feed,
    validate_files,
    filter_valid_lines,
)
from ambulytics.operators.key_filters import (
    exceeds_broadcast_threshold,
    might_be_in,
    within_ranges_of,
)
from ambulytics.operators.merge import INSERT, UPDATE, compute_merge_changes, upsert
from ambulytics.operators.ranking import top_per_key
from ambulytics.session import side_steps
from ambulytics.sources.delimited import decoded
from ambulytics.sources.drop_folder import (
    Delivery,
    create_deliveries_df,
    iter_delivery_batches,
    list_deliveries,
    read_deliveries,
    read_delivery_file,
)
from ambulytics.sources.releases import (
    DEFAULT_PARTITION,
    Release,
    Releases,
    rebalance_by_partition,
    partition_name_expr,
    collect_partition_names,
)
from ambulytics.sources.schemas import LANDING_SCHEMA
from ambulytics.sources.scratch import materialize, scratch_scope
from ambulytics.sources.warehouse import (
    ZONE_BY_TABLE,
    has_extract,
    read_extract,
    read_table,
    read_tables,
)

logger = logging.getLogger(__name__)

# The columns whose old and new values are recorded with every change.
TRACKED_COLUMNS = ("dept_specialty_name", "appt_status", "appt_time")

# An encounter id equal to the literal NULL is nulled out after its file is loaded, so it can only match
# in the first file. Such lines use the file number as their ``generation``; all other rows use 1.
_MERGE_KEYS = ("csn", "generation")

_LANDING_TABLE = "appointment_raw"

_EMPTY_MONTH_COUNTS = {"landing_rows": 0, "completed_rows": 0, "unclean": 0}


def filter_accepted_lines(parsed_df: DataFrame, validation_df: DataFrame) -> DataFrame:
    """Return the valid lines of accepted files, with ``file_no`` numbering those files from 1."""
    accepted_files = validation_df.filter("accepted").select(
        *FILE, running_count([], FILE).alias("file_no")
    )
    generation = F.when(text_equals("csn", NULL_LITERAL), F.col("file_no")).otherwise(1)
    return (
        filter_valid_lines(parsed_df)
        .join(accepted_files, list(FILE))
        .withColumn("generation", generation)
    )


def get_latest_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate ``filter_accepted_lines`` output to the latest line per merge key and materialize it."""
    latest_df = top_per_key(lines, _MERGE_KEYS, [F.desc("file_no")], 1, "recency")
    return materialize(latest_df.select(*LANDING_SCHEMA.names, "generation", "file_no"))


def upsert_files(
    landing: DataFrame,
    lines: DataFrame,
    num_files: int,
    near: Column | None = None,
    cleaned: bool = False,
    found: DataFrame | None = None,
) -> DataFrame:
    """Upsert the ``get_latest_lines`` output of ``num_files`` files (at least one) into the landing table.

    If ``cleaned`` is set, the landing rows have already been cleaned for these files and only the incoming
    lines are cleaned. See ``upsert`` for ``found``, the candidate rows already read from the table.
    """
    defaults = {"generation": F.lit(1).cast("long"), "file_no": F.lit(1)}
    target_df = landing.withColumns(defaults)
    found = None if found is None else found.withColumns(defaults)
    num_passes = (num_files + 1 - F.col("file_no")).cast("int")
    if cleaned:
        return upsert(
            target_df, clean(lines, num_passes), _MERGE_KEYS, near, found
        ).select(*LANDING_SCHEMA.names)
    return clean(upsert(target_df, lines, _MERGE_KEYS, near, found), num_passes).select(
        *LANDING_SCHEMA.names
    )


def capture_changes(
    landing: DataFrame, lines: DataFrame, near: Column | None = None
) -> DataFrame:
    """Return one change record per row each line inserts or updates, with old and new tracked values."""
    target_df = landing.withColumn("generation", F.lit(1).cast("long"))
    return compute_merge_changes(
        target_df, lines, _MERGE_KEYS, "file_no", TRACKED_COLUMNS, near
    ).select(
        "action",
        F.col("csn").alias("src_csn"),
        F.col("drop_date").alias("src_import_date"),
        "file_name",
        "before",
        "after",
    )


def build_file_log_entries(changes: DataFrame) -> DataFrame:
    """Build a file log entry for each file that changed any rows. Zero counts are reported as null."""
    count_columns = {"rows_inserted": INSERT, "rows_updated": UPDATE}
    return (
        changes.groupBy(F.col("src_import_date").alias("import_date"), "file_name")
        .agg(*pivot_sum("action", count_columns, F.lit(1)))
        .select("import_date", *count_columns, "file_name")
    )


@dataclass(frozen=True)
class LandingZone:
    """The persisted landing table and its load history.

    Each load publishes the table, log entries, changes, validation results and bad lines as one release.
    The validation results also track processed files, so each file is applied and logged exactly once even
    if a job fails. They are partitioned by arrival month, and a load reads only its own files' partitions.
    """

    releases: Releases
    initial_landing: DataFrame
    initial_log: DataFrame
    encoding: str = "utf-8"
    max_bad_lines: int = MAX_BAD_LINES

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        warehouse: str,
        output: str | None,
        encoding: str = "utf-8",
    ) -> "LandingZone":
        """Open the zone in ``output``, seeded from the warehouse's landing table and file log, if any."""
        log_files = None if has_extract(spark, warehouse, "etl_file_log") else []
        return cls(
            Releases.open(spark, output, ZONE_BY_TABLE[_LANDING_TABLE]),
            read_extract(spark, warehouse, _LANDING_TABLE),
            read_extract(spark, warehouse, "etl_file_log", log_files),
            encoding,
        )

    def landing(self) -> DataFrame:
        """Return the landing table as of the last completed load or repair."""
        return self._stored(self.releases.current())

    def version(self) -> int:
        """Return the number of the last release that changed the landing table, or 0 if none did."""
        return self.releases.current().notes.get("version", 0)

    def file_log(self) -> DataFrame:
        """Return the initial file log plus one entry for each file loaded since."""
        release = self.releases.current()
        return (
            release.read("file_log") if release.holds("file_log") else self.initial_log
        )

    def changes(self, after: int = 0) -> DataFrame:
        """Return the changes made since release ``after``, each with its release number as ``load_no``."""
        return self.releases.current().read("changes", after=after)

    def verdicts(self) -> DataFrame:
        """Return the validation result of every processed file, with the table's row counts after its load."""
        return self.releases.latest("verdicts")

    def quarantine(self) -> DataFrame:
        """Return all quarantined malformed lines. See ``bad_lines``."""
        return self.releases.latest("quarantine")

    def waiting(
        self, drop_folder: str, days: Collection[date] | None = None
    ) -> DataFrame:
        """Return the deliveries that have not been processed yet, optionally limited to ``days``."""
        release = self.releases.current()
        deliveries_df = create_deliveries_df(
            release.spark, list_deliveries(release.spark, drop_folder, days)
        )
        if not release.holds("verdicts"):
            return deliveries_df
        months = (
            None
            if days is None
            else {DEFAULT_PARTITION, *(str(day.replace(day=1)) for day in days)}
        )
        return materialize(
            deliveries_df.join(
                release.read("verdicts", months), list(FILE), "left_anti"
            )
        )

    def load_folder(
        self, drop_folder: str, days: Collection[date] | None = None
    ) -> None:
        """Load the pending deliveries, oldest first, without opening files that were already processed.

        Each batch from ``iter_delivery_batches`` is its own release, so a failure loses at most one batch.
        """
        with scratch_scope():
            for batch in iter_delivery_batches(
                self.waiting(drop_folder, days), drop_folder
            ):
                with scratch_scope():
                    self.load(
                        read_deliveries(self.releases.spark, drop_folder, batch), batch
                    )

    def load(self, feed: DataFrame, deliveries: Sequence[Delivery] = ()) -> None:
        """Load a feed of complete files, skipping files that were already processed.

        Files listed in ``deliveries`` get a validation result even if they are empty.
        """
        previous = self.releases.current()
        feed = feed.withColumn("line_text", decoded(F.col("line_text"), self.encoding))
        deliveries_df = create_deliveries_df(feed.sparkSession, deliveries)
        files = materialize(feed.select(*FILE).union(deliveries_df).distinct())
        arrival_month, months, processed_df = truncate_to_month("drop_date"), None, None
        if previous.holds("verdicts"):
            months = {DEFAULT_PARTITION, *collect_partition_names(files, arrival_month)}
            processed_df = previous.read("verdicts", months)
            feed, files = (
                df.join(processed_df, list(FILE), "left_anti") for df in (feed, files)
            )
        if files.isEmpty():
            return
        with scratch_scope(), self.releases.draft(previous) as release, side_steps(
            previous.spark
        ) as submit:
            parsed_df = materialize(parse_feed(feed))
            ranges_future = submit(
                within_ranges_of, filter_valid_lines(parsed_df), "csn"
            )
            submit(release.append, "quarantine", bad_lines(parsed_df))
            validation_df = materialize(
                validate_files(files, parsed_df, self.max_bad_lines)
            )
            results = _collect_and_log_validation_results(validation_df)
            num_accepted = sum(result.accepted for result in results)
            lines, key_filter, target_df = (
                filter_accepted_lines(parsed_df, validation_df),
                ranges_future.result(),
                self._stored(previous),
            )
            if not num_accepted:
                key_filter = F.lit(False)
            elif exceeds_broadcast_threshold(target_df):
                num_lines = sum(result.data_lines for result in results)
                key_filter = (
                    might_be_in(
                        filter_valid_lines(parsed_df).select("csn"), "csn", num_lines
                    )
                    & key_filter
                )
            candidates_df = materialize(target_df.filter(key_filter))
            changes_future = submit(self._record_changes, release, candidates_df, lines)
            if num_accepted:
                self._apply(
                    release,
                    get_latest_lines(lines),
                    num_accepted,
                    key_filter,
                    candidates_df,
                    changes_future,
                )
            audit_df = validation_df.withColumns(self._sizes(release))
            if processed_df is not None:
                audit_df = rebalance_by_partition(
                    audit_df.unionByName(processed_df), arrival_month
                )
            release.write("verdicts", audit_df, arrival_month, months)

    def repair(self) -> None:
        """Run one cleaning pass over the whole table without loading any files."""
        with self.releases.draft() as release:
            months = (
                _get_months_needing_cleanup(release)
                if release.holds(_LANDING_TABLE)
                else None
            )
            self._rewrite(release, months, lambda: clean(self._stored(release, months)))
            _refresh_month_counts(release, months)

    def _stored(self, release: Release, months: set[str] | None = None) -> DataFrame:
        return (
            release.read(_LANDING_TABLE, months)
            if release.holds(_LANDING_TABLE)
            else self.initial_landing
        )

    def _record_changes(
        self, release: Release, found: DataFrame, lines: DataFrame
    ) -> DataFrame:
        changes = capture_changes(found, lines, near=F.lit(True))
        changes = release.append(
            "changes", changes.withColumn("load_no", F.lit(release.number))
        )
        log_entries = build_file_log_entries(changes)
        is_first_load = not release.holds("file_log")
        release.append(
            "file_log",
            self.initial_log.unionByName(log_entries) if is_first_load else log_entries,
        )
        return changes

    def _apply(
        self,
        release: Release,
        lines: DataFrame,
        num_files: int,
        near: Column,
        found: DataFrame,
        changes_future: Future[DataFrame],
    ) -> None:
        """Rewrite the month partitions that need cleaning or have changes, re-cleaning only the former."""
        if not release.holds(_LANDING_TABLE):
            merged_df = upsert_files(
                self.initial_landing, lines, num_files, near, found=found
            )
            self._rewrite(release, None, lambda: merged_df)
            _refresh_month_counts(release, None)
            return
        month = truncate_to_month("appt_time")
        deltas = _compute_month_deltas(changes_future.result())
        dirty_months = _get_months_needing_cleanup(release)
        months = dirty_months | set(deltas)
        target_df, candidates_df = release.read(
            _LANDING_TABLE, months - dirty_months
        ), found.filter(partition_name_expr(month).isin(*months))
        if dirty_months:
            target_df = target_df.unionByName(
                clean(release.read(_LANDING_TABLE, dirty_months), num_files)
            )
            candidates_df = clean(candidates_df, num_files)
        self._rewrite(
            release,
            months,
            lambda: upsert_files(
                target_df, lines, num_files, near, cleaned=True, found=candidates_df
            ),
        )
        if deltas:
            _apply_month_deltas(release, deltas)
            # The change log does not show how many rows still need cleaning, so recount those months.
            dirty_months |= collect_partition_names(
                clean(lines).filter(needs_more_cleaning()), month
            )
        _refresh_month_counts(release, dirty_months)

    def _rewrite(
        self,
        release: Release,
        months: set[str] | None,
        build_df: Callable[[], DataFrame],
    ) -> None:
        """Overwrite month partitions with cleaned rows. None means all; an empty set is a no-op."""
        if months == set():
            return
        release.write(
            _LANDING_TABLE,
            build_df(),
            truncate_to_month("appt_time"),
            months,
            order=["csn"],
        )
        release.notes["version"] = release.number

    def _sizes(self, release: Release) -> dict[str, Column]:
        if "months" not in release.notes:
            release.notes["months"] = _count_rows_by_month(self.initial_landing)
        month_counts = release.notes["months"].values()
        return {
            name: F.lit(sum(counts[name] for counts in month_counts)).cast("long")
            for name in ("landing_rows", "completed_rows")
        }


def get_load_history(zone: LandingZone) -> DataFrame:
    """Return daily load statistics for a zone that loads one file per day."""
    log_entries = build_file_log_entries(zone.changes()).withColumnRenamed(
        "import_date", "drop_date"
    )
    return (
        zone.verdicts()
        .join(log_entries, list(FILE), "left")
        .select(
            F.col("drop_date").alias("run_date"),
            *["accepted", "bad_lines", "rows_inserted", "rows_updated"],
            *["landing_rows", "completed_rows"],
        )
    )


def _get_months_needing_cleanup(release: Release) -> set[str]:
    return {
        month for month, counts in release.notes["months"].items() if counts["unclean"]
    }


def _count_rows_by_month(landing: DataFrame) -> dict[str, dict[str, int]]:
    counts = F.struct(
        F.count("*").alias("landing_rows"),
        F.count_if(has_status("Completed")).alias("completed_rows"),
        F.count_if(needs_more_cleaning()).alias("unclean"),
    )
    counts_df = landing.groupBy(
        partition_name_expr(truncate_to_month("appt_time"))
    ).agg(counts)
    return {month: row.asDict() for month, row in counts_df.collect()}


def _refresh_month_counts(release: Release, months: set[str] | None) -> None:
    """Recompute the release's row counts for ``months``. None means all; an empty set is a no-op."""
    if months == set():
        return
    month_counts = release.notes.get("months", {})
    unchanged_counts = (
        {month: month_counts[month] for month in month_counts.keys() - months}
        if months
        else {}
    )
    release.notes["months"] = unchanged_counts | _count_rows_by_month(
        release.read(_LANDING_TABLE, months)
    )


def _compute_month_deltas(changes: DataFrame) -> dict[str, dict[str, int]]:
    """Return the net change in row counts for each month that loses or gains a row."""
    counts = F.struct(
        F.sum("sign").alias("landing_rows"),
        sum_where(has_status("Completed"), "sign").alias("completed_rows"),
    )
    deltas_df = (
        changes.select(
            F.stack(F.lit(2), "before", F.lit(-1), "after", F.lit(1)).alias(
                "side", "sign"
            )
        )
        .filter(all_not_null("side"))
        .select("side.*", "sign")
        .groupBy(partition_name_expr(truncate_to_month("appt_time")))
        .agg(counts)
    )
    return {month: delta.asDict() for month, delta in deltas_df.collect()}


def _apply_month_deltas(release: Release, deltas: dict[str, dict[str, int]]) -> None:
    """Add ``_compute_month_deltas`` output to the release's row counts, dropping months left empty."""
    month_counts = release.notes["months"]
    for month, delta in deltas.items():
        counts = {
            name: count + delta.get(name, 0)
            for name, count in month_counts.pop(month, _EMPTY_MONTH_COUNTS).items()
        }
        if counts["landing_rows"]:
            month_counts[month] = counts


def _collect_and_log_validation_results(validation_df: DataFrame) -> list[Row]:
    """Log each file's validation result and return the results, oldest first."""
    results = sorted(validation_df.collect())
    for result in results:
        is_ok = result.accepted and result.data_lines and not result.bad_lines
        logger.log(
            logging.INFO if is_ok else logging.WARNING,
            "%s %s: %d of %d lines are bad, %d encounters repeat",
            "accepted" if result.accepted else "refused",
            result.file_name,
            result.bad_lines,
            result.data_lines,
            result.repeated_csns,
        )
    return results


def run_load_appointment_files(
    spark: SparkSession,
    warehouse: str,
    drop_folder: str,
    output: str | None = None,
    encoding: str = "utf-8",
) -> DataFrame:
    """Validate, merge, log and clean the pending files in the drop folder."""
    zone = LandingZone.open(spark, warehouse, output, encoding)
    zone.load_folder(drop_folder)
    return zone.landing()


def run_load_fixed_path_daily(
    spark: SparkSession,
    warehouse: str,
    file: str,
    as_of: date,
    output: str | None = None,
    encoding: str = "utf-8",
) -> DataFrame:
    """Load the file that the sender overwrites in place, once per day, and return the load history."""
    zone = LandingZone.open(spark, warehouse, output, encoding)
    delivery = Delivery(as_of, PurePosixPath(file).name)
    with scratch_scope():
        zone.load(read_delivery_file(spark, file, delivery), [delivery])
    return get_load_history(zone)


def run_load_file_log(
    spark: SparkSession, warehouse: str, output: str | None = None
) -> DataFrame:
    """Load the archived files and return the file log with their counts appended."""
    zone = LandingZone.open(spark, warehouse, output)
    zone.load(read_table(spark, warehouse, "appointment_feed"))
    return zone.file_log()


def run_load_change_capture(spark: SparkSession, warehouse: str) -> DataFrame:
    """List the rows that loading the archived files would insert or update, as a dry run."""
    feed, landing = read_tables(spark, warehouse, "appointment_feed", "appointment_raw")
    parsed_df = materialize(parse_feed(feed))
    lines = filter_accepted_lines(
        parsed_df, materialize(validate_files(feed, parsed_df))
    )
    return capture_changes(landing, lines).drop("before", "after")
