"""Tests that results stay correct when shuffle output is lost, as after an executor failure."""

import subprocess
import sys
from concurrent.futures import ThreadPoolExecutor
from threading import Event

import pytest
from pyspark import cloudpickle

from hustings.llm import jaccard_join, language_model, queries, substring_dedup
from tests.support import assert_rows, data_dir, collect_tuples
from tests.test_recovery import lose_executor_state


@pytest.mark.parametrize("query", [queries.jaccard_join, queries.substring_dedup])
def test_query_recovers_from_lost_executor_state(spark, query):
    expected = collect_tuples(query(spark, data_dir("sf0.001")))
    stop_event = Event()
    with ThreadPoolExecutor(1) as pool:
        loss_count_future = pool.submit(
            lose_executor_state, spark, stop_event, at_most=8
        )
        try:
            assert_rows(query(spark, data_dir("sf0.001")), expected)
        finally:
            stop_event.set()
    assert loss_count_future.result() > 0


def test_task_code_unpickles_without_library_installed(tmp_path):
    task_code = [
        jaccard_join._verify_candidates,
        substring_dedup._WINDOWS,
        language_model._read_levels,
    ]
    unpickle_script = "import pickle, sys; sys.modules['hustings'] = None; pickle.load(sys.stdin.buffer)"
    pickled = cloudpickle.dumps(task_code)
    subprocess.run(
        [sys.executable, "-c", unpickle_script], input=pickled, cwd=tmp_path, check=True
    )
