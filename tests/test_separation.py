"""The silhouette of small labellings, worked out by hand."""

import pytest

from custseg.operators.separation import silhouette


def judged(spark, rows):
    return silhouette(spark.createDataFrame(rows, "ClusterLabel int, x double, y double"), ["x", "y"])


def test_silhouette(spark):
    # To the other of its segment 4, to the lone third customer 100 and 64; that one scores 0.
    assert judged(spark, [(0, 0.0, 0.0), (0, 2.0, 0.0), (1, 10.0, 0.0)]) == (2, pytest.approx((0.96 + 60 / 64) / 3))
    assert judged(spark, [(0, 0.0, 0.0), (0, 2.0, 0.0)]) == (1, 0.0)
    assert judged(spark, []) == (0, None)
