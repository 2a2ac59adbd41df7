"""Test that jobs that salt, redistribute or number rows match their reference SQL after stage retries."""

import pytest

from ambulytics import plain_sql
from ambulytics.operators.skew import HOT_ROWS_SETTING
from ambulytics.plans.catalog import find_jobs
from ambulytics.sources.scratch import materialize
from tests.compare import assert_matches_sql
from tests.losses import losing_shuffles


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize(
    "job", ["load_change_capture", "no_pcp_daily", "pcp_assignment_spells"]
)
def test_results_are_unchanged_after_shuffle_output_loss(
    spark, configure, tangled_warehouse, job
):
    configure(HOT_ROWS_SETTING, 3)
    with losing_shuffles(spark):
        result = materialize(find_jobs()[job](spark, tangled_warehouse))
    assert (
        assert_matches_sql(result, tangled_warehouse, plain_sql.load_statement(job)) > 0
    )
