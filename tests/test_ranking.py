"""Exact positions and tiles within groups agree with a one-task window."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from custseg.operators.ranking import positions_within, tile


@pytest.fixture
def many_tasks(spark):
    """Keep every shuffle partition, so groups really span several tasks."""
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    yield spark
    spark.conf.set(key, before)


def _rows():
    # A hot group with most rows, groups of one to eleven rows, repeated and
    # missing values, and a null group.
    rows = [("hot", i, float(i % 7) if i % 13 else None) for i in range(2000)]
    for g, n in [("one", 1), ("nine", 9), ("ten", 10), ("eleven", 11)]:
        rows += [(g, 10_000 + i, float(i // 3)) for i in range(n)]
    rows += [(None, 20_000 + i, 1.0) for i in range(5)]
    return rows


def test_positions_and_tiles_match_window(many_tasks):
    spark = many_tasks
    df = spark.createDataFrame(_rows(), "g string, id long, v double").repartition(16)
    order = [F.col("v").desc_nulls_last(), F.col("id").asc()]
    got = positions_within(df, "g", order).select(
        "g", "id", "position", "group_rows", tile(F.col("position"), F.col("group_rows"), 10).alias("t")
    )
    w = Window.partitionBy("g").orderBy(*order)
    want = df.select(
        "g",
        "id",
        F.row_number().over(w).cast("long").alias("position"),
        F.count(F.lit(1)).over(Window.partitionBy("g")).alias("group_rows"),
        F.ntile(10).over(w).alias("t"),
    )
    assert sorted(got.collect(), key=lambda r: (r.g or "", r.id)) == sorted(
        want.collect(), key=lambda r: (r.g or "", r.id)
    )


def test_tile_sizes_differ_by_at_most_one(spark):
    for n in [1, 9, 10, 11, 19, 23, 100]:
        df = spark.range(1, n + 1).select(tile(F.col("id"), F.lit(n), 10).alias("t"))
        sizes = [r["count"] for r in df.groupBy("t").count().orderBy("t").collect()]
        assert sum(sizes) == n
        assert max(sizes) - min(sizes) <= 1
        assert sizes == sorted(sizes, reverse=True)
