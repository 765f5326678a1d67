"""Segment movements between scoring runs and the label history table."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custseg.functions.dates import local_moment
from custseg.operators.model import SegmentModel, score
from custseg.operators.rfm import NEW_INVOICE_DATE
from custseg.schema import CUSTOMER_ID

LABEL = "ClusterLabel"


def migration(prior: DataFrame, current: DataFrame) -> DataFrame:
    """Customers per (from_label, to_label), with null for absent sides."""
    p = prior.select(CUSTOMER_ID, F.col(LABEL).alias("from_label"))
    c = current.select(CUSTOMER_ID, F.col(LABEL).alias("to_label"))
    return p.join(c, CUSTOMER_ID, "full").groupBy("from_label", "to_label").agg(
        F.count(F.lit(1)).alias("customers")
    )


def labels_by_version(snapshots: DataFrame, models: list[SegmentModel]) -> DataFrame:
    """What each model said of every customer when it was trained: the customer, `model_version` and label.

    `snapshots` holds the RFM table `as_of` the moment each model was trained.
    """
    found = []
    for model in models:
        then = snapshots.where(F.col("as_of") == local_moment(model.trained_at))
        found.append(score(then, model).select(CUSTOMER_ID, F.lit(int(model.version)).alias("model_version"), LABEL))
    return reduce(DataFrame.unionByName, found)


def label_at_purchase(dated: DataFrame, labels: DataFrame, models: list[SegmentModel]) -> DataFrame:
    """Add to each line the model version in force at its date, and the label that it gave the customer.

    The version follows from the date alone, so lines meet only the label
    that was valid for them.
    """
    version = F.lit(None).cast("int")
    for model in sorted(models, key=lambda m: (m.trained_at, m.version)):
        version = F.when(F.col(NEW_INVOICE_DATE) >= local_moment(model.trained_at), F.lit(int(model.version))).otherwise(version)
    lines = dated.withColumn("model_version", version)
    return lines.join(labels, [CUSTOMER_ID, "model_version"], "left").select(*lines.columns, LABEL)


HISTORY_COLUMNS = [CUSTOMER_ID, "model_version", LABEL, "valid_from", "valid_to", "is_current"]


def history_from_prior(prior: DataFrame) -> DataFrame:
    """Start a history from one scoring run: one open row per customer."""
    return prior.select(
        CUSTOMER_ID,
        F.col("model_version").cast("int").alias("model_version"),
        F.col(LABEL).cast("int").alias(LABEL),
        F.col("scored_at").cast("timestamp_ntz").alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"),
        F.lit(True).alias("is_current"),
    )


def merge_history(history: DataFrame, current: DataFrame, model_version: int, run_at: dt.datetime) -> DataFrame:
    """Slowly-changing history merge keyed by CustomerID.

    Open rows whose (model_version, label) equals the current one stay; other
    open rows are closed at ``run_at`` and a new open row is added, as for
    new customers. Customers missing from ``current`` get their open row
    closed. Closed rows pass through. Merging the same labels at the same
    ``run_at`` again changes nothing; other labels at the same ``run_at``
    replace those of the earlier merge.
    """
    at = local_moment(run_at)
    closed = history.where(F.col("valid_to").isNotNull())
    open_rows = history.where(F.col("valid_to").isNull())
    cur = current.select(
        CUSTOMER_ID,
        F.lit(int(model_version)).alias("cur_version"),
        F.col(LABEL).cast("int").alias("cur_label"),
    )
    both = open_rows.join(cur, CUSTOMER_ID, "full")
    same = (F.col("model_version") == F.col("cur_version")) & (F.col(LABEL) == F.col("cur_label"))
    has_open = F.col("valid_from").isNotNull()
    has_cur = F.col("cur_label").isNotNull()
    kept_or_closed = both.where(has_open & ((has_cur & same) | (F.col("valid_from") != at))).select(
        CUSTOMER_ID,
        "model_version",
        LABEL,
        "valid_from",
        F.when(has_cur & same, F.lit(None).cast("timestamp_ntz")).otherwise(at).alias("valid_to"),
    )
    opened = both.where(has_cur & (~has_open | ~same)).select(
        CUSTOMER_ID,
        F.col("cur_version").alias("model_version"),
        F.col("cur_label").alias(LABEL),
        at.alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"),
    )
    merged = closed.select(*HISTORY_COLUMNS[:-1]).unionByName(kept_or_closed).unionByName(opened)
    return merged.withColumn("is_current", F.col("valid_to").isNull())
