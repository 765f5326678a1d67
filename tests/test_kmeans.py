"""k-means trainers, elbow choice and the segment model."""

import random

import pytest
from custseg.operators.model import SegmentModel, assign_segments

Z = ["z_recency", "z_frequency", "z_monetary"]


def blobs(spark, per_group=25, seed=3):
    """Made-up z-scores: four tight groups far apart."""
    rng = random.Random(seed)
    centres = [(-8.0, 0.0, 0.0), (8.0, 0.0, 0.0), (0.0, 8.0, 0.0), (0.0, 0.0, 8.0)]
    rows, truth = [], {}
    cid = 0
    for g, c in enumerate(centres):
        for _ in range(per_group):
            cid += 1
            rows.append((cid, *[x + rng.uniform(-0.5, 0.5) for x in c]))
            truth[cid] = g
    df = spark.createDataFrame(rows, "CustomerID long, z_recency double, z_frequency double, z_monetary double")
    return df, truth


def same_partition(labels_a: dict, labels_b: dict) -> bool:
    pairs = {(labels_a[k], labels_b[k]) for k in labels_a}
    return len(pairs) == len(set(labels_a.values())) == len(set(labels_b.values()))


def test_model_scoring_uses_its_own_scaler_and_zero_fallback(spark):
    # A made-up model and three made-up customers.
    model = SegmentModel(
        feature_names=["Recency", "Frequency", "Monetary"],
        means=[10.0, 2.0, 100.0],
        stds=[5.0, 0.0, 50.0],
        centres=[[0.0, 0.0, 0.0], [-2.0, 0.0, -2.0]],
    )
    rfm = spark.createDataFrame(
        [(1, 10, 5, 100.0), (2, None, 1, 0.0), (3, 0, 3, 0.0)],
        "CustomerID long, Recency int, Frequency long, Monetary double",
    )
    got = {r["CustomerID"]: r["ClusterLabel"] for r in assign_segments(rfm, model).collect()}
    # Customer 2 has a missing feature: all three become 0 before scaling.
    assert got == {1: 0, 2: 1, 3: 1}
