"""Predict provider time per visit, for sizing appointment slots."""

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ambulytics.clinic import EXTRACT_DATE
from ambulytics.functions.columns import all_not_null, default_if_null
from ambulytics.functions.dates import wall_clock_seconds_between
from ambulytics.functions.text import normalize_text, parse_null_literal, whole_number
from ambulytics.operators.skew import HotKeys
from ambulytics.sources.scratch import materialize
from ambulytics.sources.warehouse import read_table

MAX_MINUTES = 240
# Fallback prediction when there is no training data.
DEFAULT_MINUTES = 20

# Features known at booking time, ordered from most general to most specific.
_FACTOR_KEYS = (["visit_type"], ["visit_type", "slot_minutes"], ["provider"])
# Pseudo-count of visits that shrinks each factor's effect toward zero.
_PRIOR_VISITS = 5


def predict_visit_durations(raw_df: DataFrame, cutoff: date) -> DataFrame:
    """Predict provider minutes for appointments on or after ``cutoff``, training on earlier ones.

    The baseline is the overall median. Each factor in turn multiplies it by the median residual
    ratio for its level, so the model is robust to outlier timestamps and an unseen level has no
    effect.
    """
    minutes = (
        wall_clock_seconds_between("phys_enter_dttm", "visit_end_dttm").cast("double")
        / 60
    )
    features_df = raw_df.select(
        "csn",
        "prc_name",
        "appt_time",
        F.when((minutes > 0) & (minutes <= MAX_MINUTES), minutes).alias(
            "actual_minutes"
        ),
        normalize_text(parse_null_literal("prc_name")).alias("visit_type"),
        whole_number("appt_length").alias("slot_minutes"),
        normalize_text(parse_null_literal("visit_prov_id")).alias("provider"),
    )
    is_past = F.col("appt_time") < F.lit(cutoff).cast("timestamp_ntz")
    train_df = materialize(
        features_df.filter(is_past & all_not_null("actual_minutes")).drop(
            "csn", "appt_time"
        )
    )
    base_train_df = train_df
    scoring_df = features_df.filter(~is_past)

    median = train_df.agg(F.percentile_approx("actual_minutes", 0.5)).first()[0]
    log_prediction = F.lit(math.log(median or DEFAULT_MINUTES))
    for step, keys in enumerate(_FACTOR_KEYS):
        residual = F.percentile_approx(F.log("actual_minutes") - log_prediction, 0.5)
        shrinkage = F.count("*") / (F.count("*") + _PRIOR_VISITS)
        effects_df = materialize(
            train_df.groupBy(*keys).agg((shrinkage * residual).alias(f"effect_{step}"))
        )
        hot_keys = HotKeys(base_train_df, keys)
        train_df = hot_keys.join(train_df, effects_df, "left")
        scoring_df = hot_keys.join(scoring_df, effects_df, "left")
        log_prediction += default_if_null(f"effect_{step}")
    prediction = F.least(F.exp(log_prediction), F.lit(MAX_MINUTES)).alias(
        "predicted_minutes"
    )
    return scoring_df.select(
        "csn", "prc_name", "appt_time", "actual_minutes", prediction
    )


def get_last_full_quarter_start(as_of: date) -> date:
    """Return the first day of the calendar quarter before the one containing ``as_of``."""
    year, quarter = divmod(as_of.year * 4 + (as_of.month - 1) // 3 - 1, 4)
    return date(year, 3 * quarter + 1, 1)


def run_visit_duration_model(
    spark: SparkSession, warehouse: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Predict visit durations from the last full quarter onward, using that quarter as a holdout."""
    raw_df = read_table(spark, warehouse, "appointment_raw")
    return predict_visit_durations(raw_df, get_last_full_quarter_start(as_of))
