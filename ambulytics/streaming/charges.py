"""Streaming jobs over charges, which may arrive late, out of order or duplicated."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ambulytics.clinic import (
    MONEY_TYPE,
    has_new_patient_code,
    patient_status,
    filter_visit_charges,
    visits,
)
from ambulytics.functions.columns import all_not_null
from ambulytics.functions.dates import truncate_to_month
from ambulytics.operators.joins import flag_exists, filter_by_batch_keys
from ambulytics.operators.skew import skew_join
from ambulytics.sources.releases import Release, Releases
from ambulytics.sources.scratch import materialize
from ambulytics.sources.warehouse import read_table, stream_table
from ambulytics.streaming.batches import (
    publish_batches,
    append_new_rows,
    read_rows_near_dates,
)
from ambulytics.streaming.keyed import replace_rows, read_rows_by_key

# A charge should be posted within this many days of its service date.
POSTING_WINDOW_DAYS = 30

_CHARGE_COLUMNS = ("tx_id", "csn", "cpt_code", "post_date", "amount")


def start_daily_charge_totals(
    charges_df: DataFrame, releases: Releases, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate charge lines and add them to the totals for their service date."""
    amount = F.col("amount")
    is_late = F.datediff("post_date", "orig_service_date") > POSTING_WINDOW_DAYS
    metrics = {
        "charge_lines": (F.lit(1), "long"),
        "gross_amount": (F.greatest(amount, F.lit(0)), MONEY_TYPE),
        "reversed_amount": (F.least(amount, F.lit(0)), MONEY_TYPE),
        "net_amount": (F.zeroifnull(amount), MONEY_TYPE),
        "late_lines": (F.when(is_late, 1).otherwise(0), "long"),
    }

    def write_batch(batch_df: DataFrame, release: Release) -> None:
        new_lines_df = append_new_rows(batch_df, release, "lines", "orig_service_date")
        metrics_df = new_lines_df.select(
            "orig_service_date",
            *[expr.alias(name) for name, (expr, _) in metrics.items()]
        )
        if release.holds("daily_charge_totals"):
            metrics_df = metrics_df.unionByName(release.read("daily_charge_totals"))
        agg_exprs = [
            F.sum(name).cast(data_type).alias(name)
            for name, (_, data_type) in metrics.items()
        ]
        release.write(
            "daily_charge_totals",
            metrics_df.groupBy("orig_service_date").agg(*agg_exprs),
        )

    charge_lines_df = charges_df.select(
        "tx_id", "orig_service_date", "post_date", amount
    )
    return publish_batches(charge_lines_df, releases, write_batch, "append", interval)


def read_daily_charge_totals(releases: Releases) -> DataFrame:
    """Read the daily totals as of the latest micro-batch."""
    return releases.latest("daily_charge_totals")


def start_encounter_classes(
    charges_df: DataFrame,
    appointment_df: DataFrame,
    releases: Releases,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert one row per billed encounter. A late new-patient code reclassifies a follow-up.

    Charge lines and encounters are looked up by key in the state store, so a micro-batch never rereads
    earlier charges. The published table is partitioned by month of first service, and each micro-batch
    rewrites only the affected partitions.
    """
    key_col = "pat_enc_csn_id"
    table = "encounter_classes"
    appointment_keys_df = appointment_df.select(F.col("csn").alias(key_col))

    def write_batch(changed_df: DataFrame, release: Release) -> None:
        matched_keys_df = filter_by_batch_keys(
            appointment_keys_df, changed_df, [key_col]
        )
        updates_df = materialize(
            flag_exists(changed_df, matched_keys_df, [key_col], "has_appointment")
        )
        existing_df = read_rows_by_key(release, table, updates_df, key_col)
        replace_rows(
            release,
            table,
            existing_df,
            updates_df,
            key_col,
            truncate_to_month("first_service_date"),
        )

    encounters_df = (
        filter_visit_charges(charges_df)
        .select(
            "tx_id",
            key_col,
            has_new_patient_code().alias("is_new"),
            "orig_service_date",
        )
        .dropDuplicates(["tx_id"])
        .groupBy(key_col)
        .agg(
            patient_status(F.bool_or("is_new")).alias("patient_status"),
            F.count("*").alias("visit_lines"),
            F.min("orig_service_date").alias("first_service_date"),
        )
    )
    return publish_batches(encounters_df, releases, write_batch, "update", interval)


def read_encounter_classes(releases: Releases) -> DataFrame:
    """Read the current classification of each encounter."""
    return releases.latest("encounter_classes")


def match_charges(
    visits_df: DataFrame, charges_df: DataFrame, window_days: int = POSTING_WINDOW_DAYS
) -> DataFrame:
    """Join each visit to its encounter's charges posted 0 to ``window_days`` days after the visit.

    The join key includes a time bucket as wide as the window, so the charges of a long-running
    encounter are only compared with nearby visits.
    """

    def time_bucket(date_col: Column) -> Column:
        return F.floor(F.unix_date(date_col) / (window_days + 1))

    visit_date = F.col("appt_date")
    post_date = F.col("post_date")
    candidate_buckets = F.explode(
        F.sequence(time_bucket(visit_date), time_bucket(visit_date + window_days))
    )
    return (
        skew_join(
            charges_df.withColumn("stretch", time_bucket(post_date)),
            visits_df.withColumn("stretch", candidate_buckets),
            ["csn", "stretch"],
        )
        .withColumn("days_to_post", F.datediff(post_date, visit_date))
        .filter(F.col("days_to_post").between(0, window_days))
        .select(
            "tx_id", visit_date, "csn", "cpt_code", post_date, "amount", "days_to_post"
        )
    )


def start_visit_charge_match(
    appointment_df: DataFrame,
    charges_df: DataFrame,
    releases: Releases,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each visit-charge match exactly once, in the micro-batch where its second side arrives.

    Without a watermark, a stream-stream join would keep both tables in executor state indefinitely.
    Both sides are buffered in published Parquet tables instead.
    """

    def write_batch(batch_df: DataFrame, release: Release) -> None:
        batch_visits_df = batch_df.filter(F.isnull("tx_id")).select("csn", "appt_date")
        batch_charges_df = batch_df.filter(all_not_null("tx_id")).select(
            *_CHARGE_COLUMNS
        )
        previous_release = releases.current()
        new_visits_df = append_new_rows(batch_visits_df, release, "visits", "appt_date")
        new_charges_df = append_new_rows(
            batch_charges_df, release, "charges", "post_date"
        )
        if previous_release.number == 0:
            matches_df = match_charges(new_visits_df, new_charges_df)
        else:
            visit_dates_df = new_visits_df.select("appt_date")
            post_dates_df = new_charges_df.select("post_date")
            old_visits_df = read_rows_near_dates(
                previous_release,
                "visits",
                "appt_date",
                post_dates_df,
                before=POSTING_WINDOW_DAYS,
            )
            old_charges_df = read_rows_near_dates(
                previous_release,
                "charges",
                "post_date",
                visit_dates_df,
                after=POSTING_WINDOW_DAYS,
            )
            late_visit_matches_df = match_charges(new_visits_df, old_charges_df)
            matches_df = match_charges(
                old_visits_df.union(new_visits_df), new_charges_df
            ).union(late_visit_matches_df)
        release.append("matches", matches_df)

    visits_df = visits(appointment_df, "appt_date").select("csn", "appt_date")
    charge_lines_df = charges_df.withColumnRenamed("pat_enc_csn_id", "csn").select(
        *_CHARGE_COLUMNS
    )
    events_df = charge_lines_df.filter(all_not_null("csn", "post_date")).unionByName(
        visits_df, allowMissingColumns=True
    )
    return publish_batches(events_df, releases, write_batch, "append", interval)


def read_visit_charge_match(releases: Releases) -> DataFrame:
    """Read all visit-charge matches published so far."""
    return releases.latest("matches")


def run_stream_daily_charge_totals(
    spark: SparkSession,
    warehouse: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update charge totals per service date."""
    releases = Releases.open(spark, output, "daily_charge_totals")
    charges_df = stream_table(spark, warehouse, "charges")
    start_daily_charge_totals(charges_df, releases, interval).awaitTermination()
    return read_daily_charge_totals(releases)


def run_stream_encounter_classes(
    spark: SparkSession,
    warehouse: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Classify encounters as new patient or follow-up as their charges arrive."""
    releases = Releases.open(spark, output, "encounter_classes")
    charges_df = stream_table(spark, warehouse, "charges")
    appointment_df = read_table(spark, warehouse, "appointment")
    start_encounter_classes(
        charges_df, appointment_df, releases, interval
    ).awaitTermination()
    return read_encounter_classes(releases)


def run_stream_visit_charge_match(
    spark: SparkSession,
    warehouse: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Match visits to charges posted within 30 days, regardless of arrival order."""
    releases = Releases.open(spark, output, "visit_charge_match")
    streams = [
        stream_table(spark, warehouse, name) for name in ("appointment", "charges")
    ]
    start_visit_charge_match(*streams, releases, interval).awaitTermination()
    return read_visit_charge_match(releases)
