"""Predict the probability of an appointment no-show."""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ambulytics.clinic import (
    EXTRACT_DATE,
    SPECIALTY_COLUMN,
    fiscal_year_start,
    has_status,
)
from ambulytics.functions.columns import all_not_null, default_if_null
from ambulytics.functions.text import normalize_text
from ambulytics.operators.skew import HotKeys
from ambulytics.sources.scratch import materialize
from ambulytics.sources.warehouse import read_table

# Pseudo-count of appointments that shrinks a patient's no-show rate toward the clinic average.
_PRIOR_APPOINTMENTS = 8
_RIDGE_PENALTY = 5.0
_HASHED_FEATURES = 2048


def predict_no_show_risk(appointment_df: DataFrame, cutoff: date) -> DataFrame:
    """Score appointments on or after ``cutoff`` with a logistic regression trained on earlier ones.

    Features are the lead time, booking attributes and the patient's attendance before the cutoff.
    To avoid target leakage, outcomes of scored appointments are never used, and each training row is
    excluded from its own attendance history.
    """
    no_show = F.when(has_status("No Show"), True).when(has_status("Completed"), False)
    lead_days = default_if_null(F.datediff("appt_date", "appt_made_date"))
    labeled_df = appointment_df.withColumns(
        {"no_show": no_show, "lead_days": lead_days}
    )
    train_df = labeled_df.filter(
        (F.col("appt_date") < cutoff) & all_not_null("no_show")
    )
    scoring_df = labeled_df.filter(F.col("appt_date") >= cutoff)
    output_columns = ["csn", "mrn", "appt_date", "no_show", "lead_days"]

    label = F.col("no_show").cast("int")
    history_df = materialize(
        train_df.groupBy("mrn").agg(
            F.sum(label).alias("missed"), F.sum(1 - label).alias("kept")
        )
    )
    n_missed, n_attended = (
        history_df.agg(F.sum("missed"), F.sum("kept")).fillna(0).first()
    )
    base_rate = (n_missed + 1) / (n_missed + n_attended + 2)
    if not (n_missed and n_attended):
        return scoring_df.select(*output_columns, F.lit(base_rate).alias("risk"))

    hot_keys = HotKeys(appointment_df, ["mrn"])
    leave_one_out = {
        "missed": F.col("missed") - label,
        "kept": F.col("kept") - (1 - label),
    }
    # Rounding the features makes many rows identical, so the fit runs on distinct rows weighted by count.
    features = _build_features(base_rate)
    examples_df = materialize(
        hot_keys.join(train_df, history_df, "left")
        .withColumns(leave_one_out)
        .withColumns(features)
        .withColumns(
            {name: F.rint(F.col(name) * 10) / 10 for name in ("lead", "own_odds")}
        )
        .groupBy(*features, label.alias("label"))
        .count()
    )
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="x", numFeatures=_HASHED_FEATURES
    )
    regression = LogisticRegression(
        featuresCol="x",
        weightCol="count",
        regParam=_RIDGE_PENALTY / (n_missed + n_attended),
        maxIter=30,
        tol=1e-4,
    )
    model = Pipeline(stages=[hasher, regression]).fit(examples_df)
    features_df = hot_keys.join(scoring_df, history_df, "left").withColumns(features)
    return model.transform(features_df).select(
        *output_columns, vector_to_array("probability")[1].alias("risk")
    )


def _build_features(base_rate: float) -> dict[str, Column]:
    smoothed_missed = default_if_null("missed") + _PRIOR_APPOINTMENTS * base_rate
    smoothed_attended = default_if_null("kept") + _PRIOR_APPOINTMENTS * (1 - base_rate)
    lead_days = F.least(F.greatest("lead_days", F.lit(0)), F.lit(365))
    return {
        "lead": F.log10(1 + lead_days),
        "own_odds": F.log10(smoothed_missed / smoothed_attended),
        "is_rebooked": all_not_null("rescheduled_from_csn").cast("double"),
        "visit_type": normalize_text("prc_name"),
        "payer_class": normalize_text("fin_class_name"),
        "specialty": normalize_text(SPECIALTY_COLUMN),
    }


def run_no_show_risk(
    spark: SparkSession, warehouse: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Train the no-show model on prior fiscal years and score this year's appointments."""
    return predict_no_show_risk(
        read_table(spark, warehouse, "appointment"), fiscal_year_start(as_of)
    )
