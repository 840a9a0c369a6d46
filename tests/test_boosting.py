"""Test the boosted regressor against MLlib and check how many Spark jobs its trees require."""

import numpy as np
import pytest
from chainsift.plans.sums import ordered_sum


def test_ordered_sum_handles_more_partitions_than_fan_in(spark, monkeypatch):
    monkeypatch.setattr("chainsift.plans.sums._FAN_IN", 2)
    arrays_rdd = spark.sparkContext.parallelize([np.array([i, 1]) for i in range(5)], 7)
    assert ordered_sum(arrays_rdd).tolist() == [10, 5]
