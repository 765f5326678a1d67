"""What a stored model does with customers whose features are missing (rows made up for the test)."""

import pytest

from custseg.operators.model import SegmentModel, score


def labels(spark, policy: str) -> dict[int, int]:
    rows = [(1, 1, 1, 1.0), (2, None, 5, 9.0), (3, 9, 9, 9.0)]
    customers = spark.createDataFrame(rows, "CustomerID long, Recency int, Frequency long, Monetary double")
    model = SegmentModel(
        ["Recency", "Frequency", "Monetary"], [0.0] * 3, [1.0] * 3, [[0.0] * 3, [9.0] * 3], on_invalid=policy
    )
    return {r["CustomerID"]: r["ClusterLabel"] for r in score(customers, model).collect()}


def test_missing_features_follow_the_policy(spark):
    assert labels(spark, "zero") == {1: 0, 2: 0, 3: 1}
    assert labels(spark, "skip") == {1: 0, 3: 1}
    with pytest.raises(Exception, match="missing feature"):
        labels(spark, "error")
    with pytest.raises(ValueError, match="unknown"):
        labels(spark, "other")
