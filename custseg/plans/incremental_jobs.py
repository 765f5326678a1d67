"""Daily merges of newly loaded lines into a customer summary table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from custseg.operators import incremental, rfm
from custseg.plans.sql_common import CUSTOMER_RFM_CTE_SQL
from custseg.schema import LOADED_AT
from custseg.sources.tables import invoice_lines, job_dir
from custseg.streaming.versioned import VersionedTable

APPLIED_SCHEMA = T.StructType([T.StructField("day", T.DateType()), T.StructField("merge", T.IntegerType())])


def merge_daily_batches(spark: SparkSession, lines: DataFrame, folder: str, days_per_merge: int | None = None) -> DataFrame:
    """Fold the load days not merged yet into the customer summary.

    A batch is one calendar day of LoadedAt. Days already recorded in the
    ``applied`` table are skipped, so re-merging changes nothing. Merging is
    associative, so the pending days are folded ``days_per_merge`` at a time
    (all at once by default) in day order. Each merge appends the
    (customer, invoice) pairs it sees for the first time to an append-only
    key table, folds line and first-invoice deltas into the per-customer
    state (one row per customer), then records its days.
    """
    keys = VersionedTable(spark, os.path.join(folder, "invoice_keys"))
    state = VersionedTable(spark, os.path.join(folder, "customers"))
    applied = VersionedTable(spark, os.path.join(folder, "applied"))
    done = applied.everything()
    day = F.to_date(F.col(LOADED_AT))
    all_days = lines.select(day.alias("day")).distinct()
    pending_days = all_days if done is None else all_days.join(done.select("day"), "day", "left_anti")
    pending = sorted(r["day"] for r in pending_days.collect())
    step = len(pending) if not days_per_merge else days_per_merge
    version = (applied.versions() or [-1])[-1] + 1
    for start in range(0, len(pending), max(step, 1)):
        chunk = pending[start : start + step]
        chunk_days = spark.createDataFrame([(d,) for d in chunk], "day date")
        batch = lines.join(F.broadcast(chunk_days), day == chunk_days["day"], "left_semi")
        priced = rfm.priced_lines(batch)
        pairs = priced.select(*incremental.PAIR_KEY).distinct()
        seen = keys.all_before(version)
        new_pairs = pairs if seen is None else pairs.join(seen, incremental.PAIR_KEY, "left_anti")
        new_pairs = keys.write(version, new_pairs)
        deltas = incremental.line_deltas(priced).unionByName(incremental.invoice_deltas(new_pairs))
        state.write(version, incremental.fold(state.latest(before=version), deltas))
        applied.write(version, spark.createDataFrame([(d, version) for d in chunk], APPLIED_SCHEMA))
        version += 1
    table = state.latest()
    return incremental.summary(table).select(
        "CustomerID", "last_invoice_at", "Recency", "Frequency", "Monetary", "lines"
    )


def upsert_customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer summary maintained by merging daily batches of loaded lines."""
    folder = os.path.join(job_dir(spark, "upsert_customer_rfm", data_dir), "daily_merges")
    return merge_daily_batches(spark, invoice_lines(spark, data_dir), folder)


UPSERT_CUSTOMER_RFM_SQL = f"""WITH {CUSTOMER_RFM_CTE_SQL}
SELECT rfm.CustomerID, a.last_at AS last_invoice_at, rfm.Recency, rfm.Frequency, rfm.Monetary, l.lines
FROM rfm JOIN activity a USING (CustomerID)
JOIN (SELECT CustomerID, count(*) AS lines FROM priced GROUP BY CustomerID) l USING (CustomerID)"""
