"""Model store commits, train-or-reuse, and the label history merge."""

import datetime as dt
import os

from custseg.operators import history
from custseg.operators.model import SegmentModel


def model(version: int) -> SegmentModel:
    # A made-up two-centre model.
    return SegmentModel(
        feature_names=["Recency", "Frequency", "Monetary"],
        means=[1.0, 2.0, 3.0],
        stds=[1.0, 1.0, 1.0],
        centres=[[0.0, 0.0, 0.0], [1.0, 1.0, 1.0]],
        members=[3, 4],
        version=version,
        trained_at=dt.datetime(2024, 1, 1),
    )


def test_history_merge_is_idempotent(spark):
    t0, run = dt.datetime(2024, 9, 2, 4, 0), dt.datetime(2024, 12, 9, 3, 0)
    # Made-up labels: one customer keeps its label, one moves, one vanishes, one is new.
    prior = spark.createDataFrame(
        [(1, 0, 3, t0), (2, 1, 3, t0), (3, 2, 3, t0)],
        "CustomerID long, ClusterLabel int, model_version int, scored_at timestamp_ntz",
    )
    current = spark.createDataFrame([(1, 0), (2, 2), (4, 1)], "CustomerID long, ClusterLabel int")
    start = history.history_from_prior(prior)
    once = history.merge_history(start, current, 3, run)
    twice = history.merge_history(once, current, 3, run)
    rows = sorted(map(tuple, once.collect()), key=lambda r: (r[0], r[3]))
    assert rows == [
        (1, 3, 0, t0, None, True),
        (2, 3, 1, t0, run, False),
        (2, 3, 2, run, None, True),
        (3, 3, 2, t0, run, False),
        (4, 3, 1, run, None, True),
    ]
    assert sorted(map(tuple, twice.collect()), key=lambda r: (r[0], r[3])) == rows


def test_migration_counts_every_customer_once(spark):
    # Made-up labels of two scoring runs.
    prior = spark.createDataFrame([(1, 0), (2, 1), (3, 1)], "CustomerID long, ClusterLabel int")
    current = spark.createDataFrame([(1, 0), (2, 0), (4, 1)], "CustomerID long, ClusterLabel int")
    got = {(r[0], r[1]): r[2] for r in history.migration(prior, current).collect()}
    assert got == {(0, 0): 1, (1, 0): 1, (1, None): 1, (None, 1): 1}


def test_a_second_merge_at_the_same_moment_replaces_the_first(spark):
    def labels(*rows):
        return spark.createDataFrame(rows, "CustomerID long, ClusterLabel int")

    start, later = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    prior = labels((1, 0), (2, 0)).selectExpr("*", "3 as model_version", "timestamp_ntz'2024-01-01 00:00:00' as scored_at")
    table = history.history_from_prior(prior)
    for current in (labels((1, 1), (2, 0), (3, 1)), labels((1, 2), (2, 0))):
        table = history.merge_history(table, current, 3, later)
    assert sorted((r["CustomerID"], r["valid_from"], r["ClusterLabel"]) for r in table.collect()) == [
        (1, start, 0), (1, later, 2), (2, start, 0)
    ]
