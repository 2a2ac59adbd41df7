"""Segment patients by utilization and missed appointments, for outreach planning."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ambulytics.clinic import SPECIALTY_COLUMN
from ambulytics.functions.columns import all_not_null
from ambulytics.functions.pivots import pivot_count
from ambulytics.sources.scratch import materialize
from ambulytics.sources.warehouse import read_table

_OUTCOME_STATUSES = {
    "completed": "Completed",
    "canceled": "Canceled",
    "no_shows": "No Show",
}
_COUNT_COLUMNS = (*_OUTCOME_STATUSES, "specialties")


def segment_patients(
    appointment_df: DataFrame, n_segments: int = 5, n_restarts: int = 6
) -> DataFrame:
    """Cluster patients with k-means on their log-transformed appointment counts.

    There are few distinct combinations of counts, so the model is fitted on those, weighted by patient
    count. The lowest-cost restart is kept, and segments are numbered by ascending completed visits.
    """
    features = array_to_vector(F.array(*map(F.log1p, _COUNT_COLUMNS)))
    patients_df = materialize(
        appointment_df.filter(all_not_null("mrn"))
        .groupBy("mrn")
        .agg(
            *pivot_count("appt_status", _OUTCOME_STATUSES, "mrn"),
            F.count_distinct(SPECIALTY_COLUMN).alias("specialties"),
        )
    )
    train_df = materialize(patients_df.groupBy(*_COUNT_COLUMNS).count()).withColumn(
        "features", features
    )
    if train_df.isEmpty():
        return patients_df.withColumn("segment", F.lit(0))
    best_model = _fit_best_model(train_df, n_segments, n_restarts)
    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    segment_ids = F.lit([sorted(centroids).index(centroid) for centroid in centroids])
    return best_model.transform(patients_df.withColumn("features", features)).select(
        "mrn", *_COUNT_COLUMNS, F.get(segment_ids, "prediction").alias("segment")
    )


def _fit_best_model(
    train_df: DataFrame, n_segments: int, n_restarts: int
) -> KMeansModel:
    """Fit the restarts in parallel and return the model with the lowest training cost.

    Initialization alternates between k-means||, which favours outliers, and random.
    """

    @inheritable_thread_target(train_df.sparkSession)
    def fit(seed: int) -> KMeansModel:
        init_mode = "random" if seed % 2 else "k-means||"
        kmeans = KMeans(
            k=n_segments, weightCol="count", initMode=init_mode, maxIter=100, tol=1e-3
        )
        return kmeans.setSeed(seed).fit(train_df)

    with ThreadPoolExecutor(n_restarts) as pool:
        return min(
            pool.map(fit, range(n_restarts)),
            key=lambda model: model.summary.trainingCost,
        )


def run_patient_segments(spark: SparkSession, warehouse: str) -> DataFrame:
    """Cluster patients into five segments by utilization and missed appointments."""
    return segment_patients(read_table(spark, warehouse, "appointment"))
