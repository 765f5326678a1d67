"""Tie returned units to the purchases they came from, first in, first out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custseg.operators.cleaning import drop_incomplete
from custseg.operators.rfm import NEW_INVOICE_DATE, with_invoice_date
from custseg.schema import CUSTOMER_ID, INVOICE_NO, QUANTITY

PRODUCT = [CUSTOMER_ID, "StockCode"]


def stock_entries(lines: DataFrame) -> DataFrame:
    """Bought and returned units per customer, product, invoice and time."""
    dated = with_invoice_date(drop_incomplete(lines)).where(F.col(QUANTITY) != 0)
    returned = (F.col(QUANTITY) < 0).alias("returned")
    entries = dated.groupBy(*PRODUCT, returned, F.col(INVOICE_NO).alias("invoice"), F.col(NEW_INVOICE_DATE).alias("at"))
    return entries.agg(F.abs(F.sum(QUANTITY)).alias("units")).where(F.col("at").isNotNull())


def with_taken_units(entries: DataFrame) -> DataFrame:
    """Number the bought units of each product in order of purchase, and add where each entry ends (`upto`).

    A return takes the oldest units that are left, so all taken units are the
    first ones bought. After a return, their number is what was returned so
    far, less the most by which returns ever ran ahead of purchases. `before`
    is their number before the entry.
    """
    order = Window.partitionBy(*PRODUCT).orderBy("at", "returned", "invoice")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = entries.select(
        "*",
        F.sum(F.when(~F.col("returned"), F.col("units")).otherwise(0)).over(so_far).alias("bought"),
        F.sum(F.when(F.col("returned"), F.col("units")).otherwise(0)).over(so_far).alias("given_back"),
    )
    ahead = F.min(F.when(F.col("returned"), F.col("bought") - F.col("given_back"))).over(so_far)
    taken = F.when(F.col("returned"), F.col("given_back") + F.least(ahead, F.lit(0)))
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    counted = counted.withColumn("taken", taken)
    return counted.select(
        *PRODUCT,
        "returned",
        "invoice",
        "at",
        "units",
        F.coalesce("taken", "bought").alias("upto"),
        F.coalesce(F.max("taken").over(earlier), F.lit(0)).alias("before"),
    )


def match_returns(entries: DataFrame) -> DataFrame:
    """One row per return and purchase that share units, and one per return with unmatched units.

    `entries` are those of ``stock_entries``, read twice. Both purchases and
    returns end at some bought unit. In the order of these ends, every stretch
    belongs to the next purchase and the next return, so rows are never paired.
    Rows are read from the last end back, so that what follows a row is known
    when it is reached, and a product with many entries takes no longer for each.
    """
    numbered = with_taken_units(entries)
    lost = F.col("units") - (F.col("upto") - F.col("before"))
    unmatched = numbered.where(F.col("returned") & (lost > 0)).select(
        *PRODUCT,
        F.col("invoice").alias("return_invoice"),
        F.col("at").alias("returned_at"),
        F.lit(None).cast("string").alias("purchase_invoice"),
        F.lit(None).cast("timestamp_ntz").alias("purchased_at"),
        lost.alias("units"),
    )
    ends = numbered.where(~F.col("returned") | (F.col("upto") > F.col("before")))
    by_end = Window.partitionBy(*PRODUCT).orderBy(F.col("upto").desc())
    onwards = by_end.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    entry = F.struct("upto", "invoice", "at")
    stretches = ends.select(
        *PRODUCT,
        (F.col("upto") - F.lead("upto", 1, 0).over(by_end)).alias("units"),
        F.min(F.when(F.col("returned"), entry)).over(onwards).alias("back"),
        F.min(F.when(~F.col("returned"), entry)).over(onwards).alias("sale"),
    )
    matched = stretches.where(F.col("back").isNotNull() & (F.col("units") > 0)).select(
        *PRODUCT,
        F.col("back.invoice").alias("return_invoice"),
        F.col("back.at").alias("returned_at"),
        F.col("sale.invoice").alias("purchase_invoice"),
        F.col("sale.at").alias("purchased_at"),
        "units",
    )
    return matched.unionByName(unmatched)
