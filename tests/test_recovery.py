"""Check that results stay correct when executor loss drops shuffle output and cached blocks."""

from concurrent.futures import ThreadPoolExecutor
from threading import Event

import pytest

from hustings import catalog
from tests.support import assert_rows, data_dir, collect_tuples

ORDER_DEPENDENT_OR_ITERATIVE = [
    "surrogate_id",
    "constituency_move_flows",
    "capacity_band_episodes",
    "member_json_archive",
    "duplicate_contact_clusters",
]


def lose_executor_state(spark, done: Event, at_most: int = 3) -> int:
    """Drop all shuffle output and cached blocks on every second job and return the loss count."""
    sc = spark.sparkContext
    spark_env = sc._jsc.sc().env()
    seen_job_ids = set()
    loss_count = 0
    while loss_count < at_most and not done.wait(0.005):
        seen_job_ids.update(sc.statusTracker().getActiveJobsIds())
        if len(seen_job_ids) >= 2 * (loss_count + 1):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in sc._jsc.getPersistentRDDs():
                spark_env.blockManager().master().removeRdd(rdd_id, False)
            loss_count += 1
    return loss_count


@pytest.mark.parametrize("name", ORDER_DEPENDENT_OR_ITERATIVE)
def test_result_is_unchanged_after_executor_loss(spark, many_partitions, name):
    query = catalog.QUERIES[name]
    input_dir = data_dir("sf0.01")
    expected = collect_tuples(query(spark, input_dir))
    done = Event()
    with ThreadPoolExecutor(1) as pool:
        loss_count_future = pool.submit(lose_executor_state, spark, done)
        try:
            assert_rows(query(spark, input_dir), expected)
        finally:
            done.set()
    assert loss_count_future.result() > 0
