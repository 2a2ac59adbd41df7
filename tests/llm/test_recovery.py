"""Test that operators that number, sample or sort rows are deterministic when stages are recomputed."""

import pytest
from pyspark.sql import functions as F

from ambulytics import plain_sql
from ambulytics.llm import queries
from ambulytics.llm.documents import read_embeddings
from ambulytics.llm.neighbours import find_nearest_neighbours
from ambulytics.sources.scratch import materialize
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.losses import losing_shuffles

pytestmark = pytest.mark.usefixtures("many_tasks")


@pytest.mark.parametrize(
    "report", [queries.near_duplicate_report, queries.repeated_passage_report]
)
def test_deduplication_matches_sql_reference_after_shuffle_loss(
    spark, odd_corpus, report
):
    with losing_shuffles(spark):
        result = materialize(report(spark, odd_corpus.folder))
    assert_matches_sql(
        result, odd_corpus.folder, plain_sql.load_statement(report.__name__)
    )


@pytest.mark.parametrize(
    "report", [queries.mix_report, queries.shard_report, queries.resampling_report]
)
def test_sampling_and_sharding_are_unchanged_after_shuffle_loss(
    spark, odd_corpus, report
):
    with losing_shuffles(spark):
        result = materialize(report(spark, odd_corpus.folder))
    assert_rows_equal(result, report(spark, odd_corpus.folder).collect())


def test_nearest_neighbours_are_unchanged_after_shuffle_loss(spark, sample_warehouse):
    def run_search():
        return find_nearest_neighbours(
            read_embeddings(spark, sample_warehouse), F.lit(True), n_curves=2
        )

    with losing_shuffles(spark):
        result = run_search()
    assert_rows_equal(result, run_search().collect())
