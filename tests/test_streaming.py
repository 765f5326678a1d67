"""Streams fed in several deliveries equal the batch jobs, also across restarts."""

import os

import pytest
from pyspark.sql import functions as F

from custseg.operators import cleaning, rfm
from custseg.sources.tables import read_table
from custseg.streaming import lines as streams
from tests.oracle import rows_of


@pytest.fixture()
def deliveries(spark, small_dir, tmp_path):
    """The sf0.001 lines split by LoadedAt month into separate deliveries."""
    lines = read_table(spark, small_dir, "invoice_lines")
    months = sorted(r[0] for r in lines.select(F.date_format("LoadedAt", "yyyy-MM")).distinct().collect())
    return lines, months, str(tmp_path)


def deliver(lines, months, source):
    for m in months:
        lines.where(F.date_format("LoadedAt", "yyyy-MM") == m).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(source, f"month={m}")
        )


def test_rfm_stream_survives_restart(spark, deliveries):
    lines, months, root = deliveries
    source, work = os.path.join(root, "in"), os.path.join(root, "work")
    half = len(months) // 2
    deliver(lines, months[:half], source)
    streams.customer_rfm_stream(spark, source + "/*", work, files_per_trigger=3)
    deliver(lines, months[half:], source)
    got = streams.customer_rfm_stream(spark, source + "/*", work, files_per_trigger=3)
    assert rows_of(got) == rows_of(rfm.customer_rfm(lines))
    # Running again with nothing new changes nothing.
    again = streams.customer_rfm_stream(spark, source + "/*", work, files_per_trigger=3)
    assert rows_of(again) == rows_of(got)


def test_dedupe_stream_equals_batch(spark, deliveries):
    lines, months, root = deliveries
    source = os.path.join(root, "in")
    deliver(lines, months, source)
    got = streams.dedupe_stream(spark, source + "/*", os.path.join(root, "work"), files_per_trigger=2)
    want = cleaning.dedupe_lines(lines).drop("copies")
    assert rows_of(got) == rows_of(want)


def test_daily_merges_in_chunks_equal_one_merge(spark, small_dir, tmp_path):
    from custseg.plans.incremental_jobs import merge_daily_batches

    lines = read_table(spark, small_dir, "invoice_lines")
    chunked = merge_daily_batches(spark, lines, str(tmp_path / "a"), days_per_merge=45)
    whole = merge_daily_batches(spark, lines, str(tmp_path / "b"))
    assert rows_of(chunked) == rows_of(whole)
    again = merge_daily_batches(spark, lines, str(tmp_path / "a"), days_per_merge=45)
    assert rows_of(again) == rows_of(chunked)
    assert rows_of(whole.select(*rfm.RFM_COLUMNS)) == rows_of(rfm.customer_rfm(lines))


def test_seen_lines_lie_on_disk(spark, deliveries):
    """The state is kept in RocksDB, and the session's own settings stay as they were."""
    lines, months, root = deliveries
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name, None)
    deliver(lines, months[:1], os.path.join(root, "in"))
    streams.dedupe_stream(spark, os.path.join(root, "in") + "/*", os.path.join(root, "work"))
    state = [file for _, _, files in os.walk(os.path.join(root, "work", "checkpoint", "state")) for file in files]
    assert any(file.endswith(".zip") for file in state)
    assert spark.conf.get(name, None) == before
