"""Approximate aggregations using fixed-size, mergeable sketches, which avoid shuffling raw keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ambulytics.clinic import SPECIALTY_COLUMN, visits
from ambulytics.functions.columns import all_not_null
from ambulytics.functions.dates import wall_clock_seconds_between
from ambulytics.functions.text import parse_null_literal
from ambulytics.functions.windows import running_count
from ambulytics.operators.skew import repartition_evenly
from ambulytics.sources.releases import publish_table
from ambulytics.sources.scratch import materialize
from ambulytics.sources.warehouse import read_table

MONTH_KEYS = (SPECIALTY_COLUMN, "fiscal_year", "month_start")
# Grain labels for a rollup over ``MONTH_KEYS``, indexed by the number of rolled-up columns.
GRAINS = ("month", "year", "specialty", "all")
CHARGE_KEYS = ("pat_id", "pat_enc_csn_id", "cpt_code")

# Sketch sizes and their error bounds.
_HLL_LOG_BUCKETS = 14  # 0.8% standard error
_THETA_LOG_ENTRIES = 15  # 0.6% standard error of the union
_KLL_SIZE = 2048  # 0.14% rank error at 99% confidence
_TRACKED_KEYS = 10_000  # count error of at most 0.03% of all rows

_MERGE_BUCKETS = 64


def patient_sketches(appointment: DataFrame) -> DataFrame:
    """Compute the visit count and a HyperLogLog sketch of patients per specialty and month."""
    return (
        visits(appointment, "mrn", *MONTH_KEYS)
        .groupBy(*MONTH_KEYS)
        .agg(
            F.count("*").alias("visits"),
            F.hll_sketch_agg(F.xxhash64("mrn"), _HLL_LOG_BUCKETS).alias("patients"),
        )
    )


def approx_distinct_patients(sketches: DataFrame) -> DataFrame:
    """Estimate distinct patients per month, year, specialty and overall by merging monthly sketches."""
    return (
        sketches.rollup(*MONTH_KEYS)
        .agg(
            F.get(F.lit(list(GRAINS)), F.bit_count(F.grouping_id())).alias("grain"),
            F.sum("visits").alias("visits"),
            F.hll_sketch_estimate(F.hll_union_agg("patients")).alias(
                "patients_estimate"
            ),
        )
        .filter(all_not_null("visits"))
        .select("grain", *MONTH_KEYS, "visits", "patients_estimate")
    )


def approx_chart_closure_percentiles(
    landing: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of the seconds from visit end to chart closure, per center and overall."""
    delay = wall_clock_seconds_between("visit_end_dttm", "enc_close_date").cast("long")
    quantiles = F.kll_sketch_get_quantile_bigint(
        "delays", F.lit([pct / 100 for pct in percentiles])
    )
    return (
        landing.filter(F.col("enc_close_date") >= F.col("visit_end_dttm"))
        .select(
            parse_null_literal("center_name").alias("center_name"),
            delay.alias("delay"),
            _merge_bucket(),
        )
        .groupBy("center_name", "lane")
        .agg(F.kll_sketch_agg_bigint("delay", _KLL_SIZE).alias("delays"))
        .rollup("center_name")
        .agg(
            (F.grouping("center_name") == 1).alias("is_total"),
            F.kll_merge_agg_bigint("delays", _KLL_SIZE).alias("delays"),
        )
        .select("*", F.posexplode(quantiles).alias("position", "delay_seconds"))
        .select(
            "is_total",
            "center_name",
            F.get(F.lit(list(percentiles)), "position").alias("pct"),
            F.kll_sketch_get_n_bigint("delays").alias("measured"),
            "delay_seconds",
        )
    )


def approx_heavy_charge_keys(
    charges: DataFrame, min_share: float = 0.0045
) -> DataFrame:
    """Find patients, encounters and codes with an estimated share of charge lines of at least ``min_share``.

    The default returns every value on at least 0.5% of the lines and none on fewer than 0.4%.
    """
    max_items_tracked = F.lit(_TRACKED_KEYS)
    k = F.lit(int(1 / min_share) + 1)
    top_k = F.inline(F.call_function("approx_top_k_estimate", "sketch", k))
    return (
        charges.unpivot([], list(CHARGE_KEYS), "column_name", "value")
        .select("*", _merge_bucket())
        .groupBy("column_name", "lane")
        .agg(
            F.count("*").alias("lines"),
            F.call_function(
                "approx_top_k_accumulate", "value", max_items_tracked
            ).alias("sketch"),
        )
        .groupBy("column_name")
        .agg(
            F.sum("lines").alias("total_lines"),
            F.call_function("approx_top_k_combine", "sketch", max_items_tracked).alias(
                "sketch"
            ),
        )
        .select(
            "column_name", top_k.alias("key_value", "lines_estimate"), "total_lines"
        )
        .filter(all_not_null("key_value"))
        .filter(F.col("lines_estimate") >= min_share * F.col("total_lines"))
    )


def approx_specialty_overlap(appointment: DataFrame) -> DataFrame:
    """Estimate the size of the patient union and intersection for each pair of specialties.

    The self-join runs on one theta sketch per specialty, not on patient or visit rows.
    """
    sketches = materialize(
        visits(appointment, "mrn", SPECIALTY_COLUMN)
        .groupBy(SPECIALTY_COLUMN)
        .agg(
            F.theta_sketch_agg(F.xxhash64("mrn"), _THETA_LOG_ENTRIES).alias("patients")
        )
        .withColumn("position", running_count([], [SPECIALTY_COLUMN]))
    )
    preceding_positions = F.sequence(F.lit(1), F.col("position") - 1)
    pairs = (
        repartition_evenly(sketches.toDF("specialty_b", "b", "position"))
        .filter(F.col("position") > 1)
        .withColumn("position", F.explode(preceding_positions))
        .join(sketches.toDF("specialty_a", "a", "position"), "position")
    )
    union_size = F.theta_sketch_estimate(F.theta_union("a", "b", _THETA_LOG_ENTRIES))
    intersection_size = F.theta_sketch_estimate(F.theta_intersection("a", "b"))
    return pairs.select(
        "specialty_a",
        "specialty_b",
        union_size.alias("either_estimate"),
        F.least(intersection_size, union_size).alias("both_estimate"),
    )


def _merge_bucket() -> Column:
    """Return the bucket for a two-stage merge, so no single task receives every partition's sketch."""
    return (F.spark_partition_id() % _MERGE_BUCKETS).alias("lane")


def run_approx_distinct_patients(
    spark: SparkSession, warehouse: str, output: str | None = None
) -> DataFrame:
    """Publish monthly patient sketches and use them to estimate distinct patients at every grain."""
    sketches = patient_sketches(read_table(spark, warehouse, "appointment"))
    return approx_distinct_patients(publish_table("patient_sketches", sketches, output))


def run_approx_chart_closure_percentiles(
    spark: SparkSession, warehouse: str
) -> DataFrame:
    """Estimate percentiles of chart closure time."""
    return approx_chart_closure_percentiles(
        read_table(spark, warehouse, "appointment_raw")
    )


def run_approx_heavy_charge_keys(spark: SparkSession, warehouse: str) -> DataFrame:
    """Detect heavy hitters in charges: placeholder patients, long-running encounters and frequent codes."""
    return approx_heavy_charge_keys(read_table(spark, warehouse, "charges"))


def run_approx_specialty_overlap(spark: SparkSession, warehouse: str) -> DataFrame:
    """Estimate how many patients each pair of specialties shares."""
    return approx_specialty_overlap(read_table(spark, warehouse, "appointment"))
