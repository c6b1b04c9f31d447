"""Test that multi-step jobs recover from executor loss and do not depend on executor-local state."""

import pytest

from bidledger.registry import discover_queries
from bidledger.storage import workspace
from tests.support import assert_same_rows


def simulate_executor_loss(spark):
    """Remove all shuffle output and cached blocks to simulate losing every executor."""
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark.sparkContext._jsc.getPersistentRDDs().keySet()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize(
    "name", ["award_network_rank", "supplier_spend_ranking", "csv_multiline_read"]
)
def test_results_are_unchanged_by_executor_loss_after_each_step(
    spark, odd_dir, monkeypatch, name
):
    query = discover_queries()[name]
    original_stored = workspace.stored
    stored_paths = []
    expected = query(spark, odd_dir).collect()

    def store_with_executor_loss(df, path):
        stored_df = original_stored(df, path)
        simulate_executor_loss(spark)
        stored_paths.append(path)
        return stored_df

    monkeypatch.setattr(workspace, "stored", store_with_executor_loss)
    assert_same_rows(query(spark, odd_dir), expected)
    assert stored_paths
