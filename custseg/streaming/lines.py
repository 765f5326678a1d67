"""Streams of arriving invoice lines: RFM, scoring, de-duplication, daily revenue.

Lines arrive as Parquet files in a folder (one file per delivery). Each job
is one Structured Streaming query. Whether a key was seen before (an
invoice of a customer, a line, an invoice of a day) is decided by a
streaming ``dropDuplicates``, whose state lives in the stream's checkpoint;
that branch is unioned with the raw lines, and ``foreachBatch`` folds the
batch's deltas into small batch-versioned tables (see ``versioned.py``). A
batch replayed after a restart sees the same state and overwrites its own
version, so nothing is lost or counted twice. With ``once=True`` the query
processes what has arrived and stops (``availableNow``), as a scheduled job
would.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custseg.operators import incremental, rfm
from custseg.operators.model import SegmentModel, assign_segments
from custseg.schema import INVOICE_NO, LINE_COLUMNS, LINE_SCHEMA, LOADED_AT, SOURCE_COLUMNS
from custseg.streaming.versioned import VersionedTable

RFM_COLUMNS = ["CustomerID", "Recency", "Frequency", "Monetary"]


def line_stream(spark: SparkSession, source_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """Arriving line files, oldest first, ``files_per_trigger`` files per batch."""
    return (
        spark.readStream.schema(LINE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(source_dir)
    )


# Keyed state grows with all lines ever seen, so it lies on the executors' disks, with a bound on its memory.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def _run(stream: DataFrame, step, checkpoint: str, once: bool = True) -> None:
    writer = stream.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    conf = stream.sparkSession.conf
    earlier = {name: conf.get(name, None) for name in STATE_STORE}
    for name, value in STATE_STORE.items():
        conf.set(name, value)
    try:
        query = writer.start()  # keeps the settings of this moment
    finally:
        for name, value in earlier.items():
            conf.unset(name) if value is None else conf.set(name, value)
    if once:
        query.awaitTermination()


def customer_rfm_stream(spark: SparkSession, source_dir: str, work_dir: str, files_per_trigger: int = 1,
                        model: SegmentModel | None = None, once: bool = True) -> DataFrame:
    """Keep the RFM table current as lines arrive; optionally keep labels current too.

    First sightings of (customer, invoice) pairs come from the state store;
    each batch folds line and invoice deltas into the per-customer state
    (one row per customer, upserted per batch). With a ``model`` the
    customer-to-segment table is rewritten as well (Recency moves with the
    latest invoice, so every label may change). Returns the RFM table (or
    the labels).
    """
    state = VersionedTable(spark, os.path.join(work_dir, "customers"))
    labels = VersionedTable(spark, os.path.join(work_dir, "labels"))
    priced = rfm.priced_lines(line_stream(spark, source_dir, files_per_trigger))
    first_seen = priced.select(*incremental.PAIR_KEY).dropDuplicates(incremental.PAIR_KEY)
    deltas = incremental.line_deltas(priced).unionByName(incremental.invoice_deltas(first_seen))

    def step(batch: DataFrame, batch_id: int) -> None:
        table = state.write(batch_id, incremental.fold(state.latest(before=batch_id), batch))
        if model is not None:
            current = incremental.summary(table).select(*RFM_COLUMNS)
            labels.write(batch_id, assign_segments(current, model))

    _run(deltas, step, os.path.join(work_dir, "checkpoint"), once)
    if model is not None:
        return labels.latest()
    table = state.latest()
    return None if table is None else incremental.summary(table).select(*RFM_COLUMNS)


def dedupe_stream(spark: SparkSession, source_dir: str, work_dir: str, files_per_trigger: int = 1,
                  once: bool = True) -> DataFrame:
    """Pass each line on the first time its eight source columns are seen.

    The state store remembers every line seen (null equals null); a line new
    in this batch is passed on with its earliest LoadedAt in the batch.
    Later copies are dropped however late they come.
    """
    out = VersionedTable(spark, os.path.join(work_dir, "first_arrivals"))
    lines = line_stream(spark, source_dir, files_per_trigger)
    first_seen = lines.dropDuplicates(SOURCE_COLUMNS).select(
        F.lit(True).alias("new"), *SOURCE_COLUMNS, F.lit(None).cast("timestamp_ntz").alias(LOADED_AT)
    )
    tagged = first_seen.unionByName(lines.select(F.lit(False).alias("new"), *LINE_COLUMNS))

    def step(batch: DataFrame, batch_id: int) -> None:
        lines = batch.groupBy(*SOURCE_COLUMNS).agg(F.max("new").alias("new"), F.min(LOADED_AT).alias(LOADED_AT))
        out.write(batch_id, lines.where("new").select(*LINE_COLUMNS))

    _run(tagged, step, os.path.join(work_dir, "checkpoint"), once)
    return out.everything()


def daily_revenue_stream(spark: SparkSession, source_dir: str, work_dir: str, files_per_trigger: int = 1,
                         close_after_days: int = 3, once: bool = True) -> DataFrame:
    """Sales per invoice day; lines loaded after the day closes are counted apart.

    A day closes ``close_after_days`` days after it ends: a line is late when
    LoadedAt is at or after midnight starting day + close_after_days + 1.
    Late lines go to a side table. Distinct invoices per day come from the
    state store (first on-time sighting of each (day, invoice)); the day
    table holds one row per day.
    """
    days = VersionedTable(spark, os.path.join(work_dir, "days"))
    late_table = VersionedTable(spark, os.path.join(work_dir, "late_lines"))
    priced = rfm.priced_lines(line_stream(spark, source_dir, files_per_trigger))
    day = F.to_date(F.col(rfm.NEW_INVOICE_DATE))
    closes = F.date_add(day, close_after_days + 1).cast("timestamp_ntz")
    dated = priced.where(F.col(rfm.NEW_INVOICE_DATE).isNotNull()).select(
        "*", day.alias("day"), (F.col(LOADED_AT) >= closes).alias("late")
    )
    invoices = dated.where(~F.col("late")).select("day", INVOICE_NO).dropDuplicates(["day", INVOICE_NO])
    tagged = invoices.select(
        "day", F.lit(1).cast("long").alias("invoices"), F.lit(None).cast("boolean").alias("late"),
        F.lit(None).alias("line").cast(dated.select(F.struct(*LINE_COLUMNS, rfm.TOTAL_PRICE)).schema[0].dataType),
    ).unionByName(
        dated.select("day", F.lit(0).cast("long").alias("invoices"), "late", F.struct(*LINE_COLUMNS, rfm.TOTAL_PRICE).alias("line"))
    )

    def step(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # read twice, the keyed state only once
        lines = batch.where(F.col("line").isNotNull())
        late_table.write(batch_id, lines.where(F.col("late")).select("line.*"))
        on_time = ~F.col("late")
        delta = batch.groupBy("day").agg(
            F.sum("invoices").alias("invoices"),
            F.count(F.when(on_time, F.lit(1))).alias("lines"),
            F.coalesce(F.sum(F.when(on_time, F.col("line.Total_Price"))), F.lit(0.0)).alias("revenue"),
            F.count(F.when(F.col("late"), F.lit(1))).alias("late_lines"),
        )
        old = days.latest(before=batch_id)
        merged = delta if old is None else old.unionByName(delta).groupBy("day").agg(
            F.sum("invoices").alias("invoices"), F.sum("lines").alias("lines"),
            F.sum("revenue").alias("revenue"), F.sum("late_lines").alias("late_lines"),
        )
        days.write(batch_id, merged)
        batch.unpersist()

    _run(tagged, step, os.path.join(work_dir, "checkpoint"), once)
    table = days.latest()
    if table is None:
        return None
    revenue = F.round(F.col("revenue"), 2)
    return table.select(
        "day",
        F.col("invoices").cast("long").alias("invoices"),
        F.col("lines").cast("long").alias("lines"),
        F.when(revenue == 0, F.lit(0.0)).otherwise(revenue).alias("revenue"),
        F.col("late_lines").cast("long").alias("late_lines"),
    )

