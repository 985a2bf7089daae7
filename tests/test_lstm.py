import math
import tracemalloc

import numpy as np
import pytest
from pyspark import TaskContext

from cartlens.models import tasks
from cartlens.operators.series import sliding_sequences
from cartlens.workspace import materialize, create_small_dataframe
from tests.support import at


@pytest.fixture(scope="module")
def waves(spark):
    rows = [
        (k, at(minutes=5 * i), 10 * k * (2 + math.sin(i / 4 + k)))
        for k in (1, 2, 3)
        for i in range(712)
    ]
    series_df = create_small_dataframe(
        spark, rows, "key int, time timestamp, value double"
    )
    return materialize(sliding_sequences(series_df, ["key"], "time", "value", 12))


def measure_peak_bytes(func) -> int:
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@pytest.mark.usefixtures("tiny_limits")
def test_tree_aggregation_counts_retried_task_once(spark):
    def flaky_partial_sum(batches):
        total = sum(batch["id"].to_numpy().sum() for batch in batches)
        if (TaskContext.get().partitionId(), TaskContext.get().attemptNumber()) == (
            4,
            0,
        ):
            raise OSError("this task is lost once")
        return np.array([total, 1])

    assert tasks.distributed_sum(
        spark.range(0, 100, 1, 11), flaky_partial_sum
    ).tolist() == [4950, 11]
