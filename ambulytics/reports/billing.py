"""Billing reports: charge eligibility, provider productivity, posting lag, unbilled visits and coding audits."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ambulytics.clinic import (
    ACCESS_START,
    EXTRACT_DATE,
    MONEY_TYPE,
    has_visit_code,
    is_new_patient,
    deduplicate_charges,
    visits,
)
from ambulytics.functions.columns import all_not_null, default_if_null
from ambulytics.functions.dates import (
    truncate_to_month,
    month_boundaries_between,
    shift_years,
)
from ambulytics.functions.windows import partition_total, running_sum
from ambulytics.operators.calendars import add_business_days_elapsed, with_calendar
from ambulytics.operators.joins import null_safe_lookup
from ambulytics.operators.ranking import top_per_key
from ambulytics.operators.skew import skew_join
from ambulytics.reports.access import run_eligible_encounters
from ambulytics.sources.scratch import materialize
from ambulytics.sources.warehouse import read_table, read_tables


def build_charge_eligibility_funnel(
    charges: DataFrame,
    appointment: DataFrame,
    dim_date: DataFrame,
    since: date = ACCESS_START,
) -> DataFrame:
    """Count the charge lines excluded by each rule of the access report, by service year."""
    service_date = F.col("orig_service_date")
    exclusion_reason = F.when(
        service_date.isNull() | (service_date < since), "service_date"
    ).when(~default_if_null(has_visit_code(), False), "other_code")
    line_counts = charges.groupBy(
        F.col("pat_enc_csn_id").alias("csn"),
        F.year(service_date).alias("service_year"),
        exclusion_reason.alias("own_fault"),
    ).count()
    bookings = (
        with_calendar(
            appointment, dim_date, "appt_date", F.lit(True).alias("dated"), how="left"
        )
        .groupBy("csn")
        .agg(
            F.when(F.bool_or("dated"), "eligible")
            .otherwise("off_calendar")
            .alias("booking")
        )
    )
    outcome = F.coalesce("own_fault", "booking", F.lit("no_appointment"))
    return (
        line_counts.join(bookings, "csn", "left")
        .groupBy("service_year", outcome.alias("outcome"))
        .agg(F.sum("count").alias("charge_lines"), F.count("csn").alias("encounters"))
    )


def find_unbilled_visits(
    appointment: DataFrame,
    charges: DataFrame,
    dim_date: DataFrame,
    as_of: date,
    since: date = ACCESS_START,
) -> DataFrame:
    """Return visits with no visit code billed, with their count of other charge lines and age in business days."""
    completed = (
        visits(appointment)
        .filter(F.col("appt_date").between(since, as_of))
        .groupBy("csn")
        .agg(
            F.min("appt_date").alias("appt_date"),
            F.min("department_name").alias("department_name"),
        )
    )
    billed = charges.groupBy(F.col("pat_enc_csn_id").alias("csn")).agg(
        F.bool_or(has_visit_code()).alias("bills_visit"),
        F.count_distinct("tx_id").alias("lines"),
    )
    unbilled = (
        completed.join(billed, "csn", "left")
        .filter(~default_if_null("bills_visit", False))
        .select(*completed.columns, default_if_null("lines").alias("other_lines"))
    )
    as_of_col = F.lit(as_of)
    return add_business_days_elapsed(
        unbilled, dim_date, "appt_date", as_of_col, "business_days_open"
    )


def audit_new_patient_codes(
    encounters: DataFrame, appointment: DataFrame, years: int = 3
) -> DataFrame:
    """Find encounters billed as new although the patient visited the specialty in the preceding ``years``.

    Avoids a range join between visits and encounters: a running count per patient, specialty and day is
    looked up at both ends of the lookback window, and the encounter's own stale rows are then subtracted.
    """
    history_keys = ["mrn", "provider_specialty"]
    day_keys = [*history_keys, "appt_date"]
    billed_new = materialize(
        encounters.filter(is_new_patient() & all_not_null(*history_keys))
        .select(F.col("pat_enc_csn_id").alias("csn"), *day_keys)
        .withColumn("opens", shift_years("appt_date", -years))
    )
    history = visits(appointment, *day_keys).select("csn", *day_keys)
    history = materialize(
        skew_join(
            history,
            billed_new.select(*history_keys).distinct(),
            history_keys,
            "left_semi",
        )
    )
    lookup_dates = billed_new.select(
        *history_keys, F.explode(F.array("opens", "appt_date")).alias("appt_date")
    )
    prior_summary = materialize(
        _summarize_prior_visits(history, lookup_dates, history_keys)
    )
    counts_before_window = prior_summary.select(*day_keys, "earlier").toDF(
        *history_keys, "opens", "too_old"
    )
    visit_date = F.col("seen_on")
    same_encounter_counts = (
        history.groupBy("csn", *history_keys, F.col("appt_date").alias("seen_on"))
        .count()
        .join(billed_new, ["csn", *history_keys])
        .filter((F.col("opens") <= visit_date) & (visit_date < F.col("appt_date")))
        .groupBy("csn")
        .agg(F.sum("count").alias("own"))
    )
    prior_visit_count = F.col("earlier") - F.col("too_old") - default_if_null("own")
    last_prior_date = F.when(
        F.col("last_csn") == F.col("csn"), F.col("last_other_day")
    ).otherwise(F.col("last_day"))
    return (
        billed_new.join(prior_summary, day_keys)
        .join(counts_before_window, [*history_keys, "opens"])
        .join(same_encounter_counts, "csn", "left")
        .filter(prior_visit_count > 0)
        .select(
            F.col("csn").alias("pat_enc_csn_id"),
            *day_keys,
            prior_visit_count.alias("prior_visits"),
            last_prior_date.alias("last_prior_date"),
            F.datediff("appt_date", last_prior_date).alias("days_since_prior"),
        )
    )


def _summarize_prior_visits(
    history: DataFrame, lookup_dates: DataFrame, keys: list[str]
) -> DataFrame:
    """Summarize the visits strictly before each lookup date.

    ``earlier`` is the visit count and ``last_day`` is the latest visit date. If that date has only one
    encounter, ``last_csn`` is its id and ``last_other_day`` is the latest date with any other encounter.
    """
    prior_window = Window.partitionBy(*keys).orderBy("appt_date")
    prior_window = prior_window.rowsBetween(Window.unboundedPreceding, -1)
    has_visits = F.col("visits") > 0
    last_visit = F.last(
        F.when(has_visits, F.struct("appt_date", "only_csn")), True
    ).over(prior_window)
    encounter_changed = has_visits & ~default_if_null(
        F.col("only_csn") == F.col("last.only_csn"), False
    )
    last_other_day = F.max(F.when(encounter_changed, F.col("last.appt_date"))).over(
        prior_window
    )
    return (
        history.unionByName(lookup_dates, allowMissingColumns=True)
        .groupBy(*keys, "appt_date")
        .agg(
            F.count("csn").alias("visits"),
            F.when(F.min("csn") == F.max("csn"), F.min("csn")).alias("only_csn"),
            F.bool_or(F.isnull("csn")).alias("is_asked"),
        )
        .withColumn("last", last_visit)
        .select(
            *keys,
            "appt_date",
            "is_asked",
            default_if_null(F.sum("visits").over(prior_window)).alias("earlier"),
            F.col("last.appt_date").alias("last_day"),
            F.col("last.only_csn").alias("last_csn"),
            last_other_day.alias("last_other_day"),
        )
        .filter("is_asked")
    )


def compute_provider_productivity(
    charges: DataFrame,
    appointment: DataFrame,
    dim_date: DataFrame,
    dim_provider: DataFrame,
) -> DataFrame:
    """Aggregate charge lines, encounters and net charges per provider and month, with a year-to-date total."""
    period_columns = ["fiscal_year", "month_start"]
    charge_lines = deduplicate_charges(
        charges, "pat_enc_csn_id", "orig_service_date", "amount"
    )
    encounter_totals = (
        with_calendar(charge_lines, dim_date, "orig_service_date", *period_columns)
        .groupBy(F.col("pat_enc_csn_id").alias("csn"), *period_columns)
        .agg(
            F.count("*").alias("lines"),
            F.count_if(F.col("amount") < 0).alias("reversals"),
            F.sum("amount").alias("amount"),
        )
    )
    encounter_providers = appointment.groupBy("csn").agg(
        F.min("visit_prov_id").alias("prov_id")
    )
    measures = {
        "charge_lines": F.sum("lines"),
        "reversals": F.sum("reversals"),
        "encounters": F.count("csn"),
        "net_amount": _net_amount(),
    }
    year_to_date = running_sum(
        "net_amount", ["prov_id", "fiscal_year"], ["month_start"]
    )
    return (
        encounter_totals.join(encounter_providers, "csn", "left")
        .groupBy("prov_id", *period_columns)
        .agg(*[measure.alias(name) for name, measure in measures.items()])
        .join(dim_provider, "prov_id", "left")
        .select("prov_id", *period_columns, "provider_name", *measures)
        .withColumn("net_amount_ytd", year_to_date.cast(MONEY_TYPE))
    )


def compute_charge_posting_lag(charges: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Aggregate charges by service month and posting lag in months.

    ``posted_share`` is cumulative and rises to 1, showing when a month's reports become reliable.
    """
    date_columns = ["orig_service_date", "post_date"]
    daily_totals = (
        deduplicate_charges(charges, *date_columns, "amount")
        .filter(F.col("post_date") >= F.col("orig_service_date"))
        .groupBy(*date_columns)
        .agg(F.count("*").alias("lines"), F.sum("amount").alias("amount"))
    )
    for date_column in date_columns:
        daily_totals = with_calendar(daily_totals, dim_date, date_column)
    cumulative_lines = running_sum("charge_lines", ["service_month"], ["months_late"])
    return (
        add_business_days_elapsed(daily_totals, dim_date, *date_columns, "lag")
        .groupBy(
            truncate_to_month("orig_service_date").alias("service_month"),
            month_boundaries_between(*date_columns).alias("months_late"),
        )
        .agg(
            F.sum("lines").alias("charge_lines"),
            _net_amount().alias("net_amount"),
            (F.sum(F.col("lag") * F.col("lines")) / F.sum("lines")).alias(
                "mean_business_days"
            ),
        )
        .withColumn(
            "posted_share",
            cumulative_lines / partition_total("charge_lines", ["service_month"]),
        )
    )


def sample_encounters_for_audit(
    encounters: DataFrame, size: int = 10, seed: int = 0
) -> DataFrame:
    """Sample up to ``size`` encounters per department, quarter and patient status, with sampling weights.

    Rows are selected by a hash of the seed and the encounter id, so the sample is uniform and deterministic.
    """
    stratum_keys = ["department_name", "year_quarter", "patient_status"]
    population = materialize(encounters.select("pat_enc_csn_id", *stratum_keys))
    sample_hash = F.xxhash64(F.lit(seed), "pat_enc_csn_id")
    sample = top_per_key(
        population, stratum_keys, [sample_hash, "pat_enc_csn_id"], size, "draw"
    ).drop("draw")
    stratum_sizes = population.groupBy(*stratum_keys).agg(
        F.count("*").alias("stratum_size")
    )
    weight = F.col("stratum_size") / F.least("stratum_size", F.lit(size))
    return null_safe_lookup(sample, stratum_sizes, stratum_keys).withColumn(
        "sample_weight", weight
    )


def _net_amount() -> Column:
    return default_if_null(F.sum("amount")).cast(MONEY_TYPE)


def run_charge_eligibility_funnel(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count the charge lines excluded from the access report, by reason."""
    tables = read_tables(spark, warehouse, "charges", "appointment", "dim_date")
    return build_charge_eligibility_funnel(*tables)


def run_unbilled_visits(
    spark: SparkSession, warehouse: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """List completed visits for which no visit code was billed."""
    tables = read_tables(spark, warehouse, "appointment", "charges", "dim_date")
    return find_unbilled_visits(*tables, as_of)


def run_new_patient_code_audit(spark: SparkSession, warehouse: str) -> DataFrame:
    """List encounters billed as new for patients already established with the specialty."""
    appointment = read_table(spark, warehouse, "appointment")
    return audit_new_patient_codes(
        run_eligible_encounters(spark, warehouse), appointment
    )


def run_provider_productivity(spark: SparkSession, warehouse: str) -> DataFrame:
    """Report monthly charge totals per provider."""
    tables = read_tables(
        spark, warehouse, "charges", "appointment", "dim_date", "dim_provider"
    )
    return compute_provider_productivity(*tables)


def run_charge_posting_lag(spark: SparkSession, warehouse: str) -> DataFrame:
    """Report the charge posting lag for each service month."""
    return compute_charge_posting_lag(
        *read_tables(spark, warehouse, "charges", "dim_date")
    )


def run_encounter_audit_sample(spark: SparkSession, warehouse: str) -> DataFrame:
    """Draw a stratified sample of encounters for a coding audit."""
    return sample_encounters_for_audit(run_eligible_encounters(spark, warehouse))
