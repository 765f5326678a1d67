"""Recency, frequency and monetary value per customer.

The RFM table is built from one aggregation per customer (latest date,
distinct invoices, summed totals) instead of three aggregates joined back
together. Recency needs the latest invoice of all customers; that anchor is
the maximum of the per-customer latest dates, planned as a scalar subquery
over the (much smaller) customer-level aggregate.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from custseg.functions.dates import DAY_FIRST, calendar_days, local_moment, parse_dates
from custseg.functions.money import line_total, money_sum
from custseg.operators.cleaning import drop_incomplete
from custseg.schema import CUSTOMER_ID, INVOICE_DATE, INVOICE_NO, QUANTITY, UNIT_PRICE

NEW_INVOICE_DATE = "NewInvoiceDate"
TOTAL_PRICE = "Total_Price"
RFM_COLUMNS = [CUSTOMER_ID, "Recency", "Frequency", "Monetary"]


def with_invoice_date(lines: DataFrame, patterns: Sequence[str] = (DAY_FIRST,)) -> DataFrame:
    """Add ``NewInvoiceDate``: the text date, day first by default, as a local timestamp."""
    return lines.withColumn(NEW_INVOICE_DATE, parse_dates(F.col(INVOICE_DATE), patterns))


def unparsed_date(lines_with_date: DataFrame) -> Column:
    """Predicate: a non-null date text that did not parse."""
    return F.col(INVOICE_DATE).isNotNull() & F.col(NEW_INVOICE_DATE).isNull()


def observe_unparsed(lines_with_date: DataFrame, name: str = "invoice_dates"):
    """Attach a metric counting unparsed non-null dates.

    Returns ``(df, observation)``; ``observation.get["unparsed_dates"]`` is
    filled in by the first action on ``df``, at no extra pass over the data.
    """
    from pyspark.sql import Observation

    observation = Observation(name)
    observed = lines_with_date.observe(
        observation,
        F.count(F.when(unparsed_date(lines_with_date), F.lit(1))).alias("unparsed_dates"),
    )
    return observed, observation


def with_line_total(lines: DataFrame, scale: int = 0) -> DataFrame:
    """Add ``Total_Price``: quantity times price, rounded to ``scale`` places."""
    return lines.withColumn(TOTAL_PRICE, line_total(F.col(QUANTITY), F.col(UNIT_PRICE), scale))


def priced_lines(lines: DataFrame) -> DataFrame:
    """Complete lines with their parsed date and rounded line total."""
    return with_line_total(with_invoice_date(drop_incomplete(lines)))


def latest_invoice(priced: DataFrame) -> DataFrame:
    """One row: ``anchor``, the latest parsed date (null when there is none)."""
    return priced.agg(F.max(NEW_INVOICE_DATE).alias("anchor"))


def with_days_before(priced: DataFrame) -> DataFrame:
    """Add ``DaysBefore``: calendar days from each line to the latest invoice."""
    anchor = latest_invoice(priced).scalar()
    return priced.withColumn("DaysBefore", calendar_days(anchor, F.col(NEW_INVOICE_DATE)))


def invoice_line_counts(complete: DataFrame) -> DataFrame:
    """Lines per (CustomerID, InvoiceNo); invoice numbers compare as text."""
    return complete.groupBy(CUSTOMER_ID, INVOICE_NO).agg(F.count(F.lit(1)).alias("count"))


def customer_activity(priced: DataFrame) -> DataFrame:
    """Per customer: latest parsed date, distinct invoices, money and lines.

    A single aggregate. Spark plans the distinct count by first grouping on
    (customer, invoice), which also spreads a very large customer over many
    tasks; the other aggregates are combined map-side.
    """
    return priced.groupBy(CUSTOMER_ID).agg(
        F.max(NEW_INVOICE_DATE).alias("last_invoice_at"),
        F.count_distinct(INVOICE_NO).alias("Frequency"),
        money_sum(F.col(TOTAL_PRICE)).alias("Monetary"),
        F.count(F.lit(1)).alias("lines"),
    )


def rfm_from_activity(activity: DataFrame, anchor: Column | None = None, also: tuple[str, ...] = ()) -> DataFrame:
    """Turn customer activity into the RFM table, with the columns ``also`` behind it.

    ``anchor`` defaults to the latest invoice over all customers, which is
    the latest invoice of all complete lines.
    """
    if anchor is None:
        anchor = activity.agg(F.max("last_invoice_at")).scalar()
    return activity.select(
        CUSTOMER_ID,
        calendar_days(anchor, F.col("last_invoice_at")).alias("Recency"),
        "Frequency",
        "Monetary",
        *also,
    )


def customer_rfm(lines: DataFrame, keep=None) -> DataFrame:
    """The RFM table from raw invoice lines.

    With ``keep`` (a function that materialises a DataFrame, such as
    ``DataFrame.checkpoint``) the per-customer activity is computed once and
    the Recency anchor is read from it, so the lines are scanned once.
    Without it the plan stays lazy and the anchor is a global maximum over
    the priced lines (one partial maximum per task, no shuffle by
    customer), which scans them a second time.
    """
    priced = priced_lines(lines)
    if keep is not None:
        return rfm_from_activity(keep(customer_activity(priced)))
    anchor = latest_invoice(priced).scalar()
    return rfm_from_activity(customer_activity(priced), anchor)


def customer_recency(lines: DataFrame) -> DataFrame:
    return customer_rfm(lines).select(CUSTOMER_ID, "Recency")


def customer_frequency(lines: DataFrame) -> DataFrame:
    priced = drop_incomplete(lines)
    return priced.groupBy(CUSTOMER_ID).agg(F.count_distinct(INVOICE_NO).alias("Frequency"))


def customer_monetary(lines: DataFrame) -> DataFrame:
    priced = with_line_total(drop_incomplete(lines))
    return priced.groupBy(CUSTOMER_ID).agg(money_sum(F.col(TOTAL_PRICE)).alias("Monetary"))


def customer_rfm_as_of(lines: DataFrame, as_of: dt.datetime) -> DataFrame:
    """RFM as it stood at ``as_of``: only lines dated before it count.

    The date condition sits inside the aggregates rather than in a filter:
    a filter on the parsed date would be pushed below the projection and
    parse every date a second time. Customers without a line before
    ``as_of`` are removed after the aggregate.
    """
    moment = local_moment(as_of)
    priced = priced_lines(lines)
    before = F.col(NEW_INVOICE_DATE) < moment
    activity = priced.groupBy(CUSTOMER_ID).agg(
        F.max(F.when(before, F.col(NEW_INVOICE_DATE))).alias("last_invoice_at"),
        F.count_distinct(F.when(before, F.col(INVOICE_NO))).alias("Frequency"),
        money_sum(F.when(before, F.col(TOTAL_PRICE))).alias("Monetary"),
    )
    return activity.where(F.col("last_invoice_at").isNotNull()).select(
        moment.alias("as_of"),
        CUSTOMER_ID,
        calendar_days(moment, F.col("last_invoice_at")).alias("Recency"),
        "Frequency",
        "Monetary",
    )


def month_starts(year: int) -> list[dt.datetime]:
    return [dt.datetime(year, m, 1) for m in range(1, 13)]


def rfm_snapshots(lines: DataFrame, moments: list[dt.datetime]) -> DataFrame:
    """RFM of every customer at each of ``moments``, in one pass over the lines.

    Each line falls in the bucket of the first moment after its date; lines
    with no such moment, or with an unparsed date, fall in an overflow
    bucket that no snapshot includes. A snapshot is the running total over
    the buckets before it. Lines are first reduced to one row per customer,
    invoice and bucket, which also tells where an invoice is new, and then per
    customer and bucket, so the running totals see few rows. There is deliberately no filter on the parsed date
    before the aggregates (see ``customer_rfm_as_of``).
    """
    moments = sorted(moments)
    n = len(moments)
    priced = priced_lines(lines)
    d = F.col(NEW_INVOICE_DATE)
    bucket = F.lit(n)
    for i in reversed(range(n)):
        bucket = F.when(d < local_moment(moments[i]), F.lit(i)).otherwise(bucket)
    bucketed = priced.select(CUSTOMER_ID, INVOICE_NO, d, TOTAL_PRICE, F.coalesce(bucket, F.lit(n)).alias("bucket"))

    per_invoice = bucketed.groupBy(CUSTOMER_ID, INVOICE_NO, "bucket").agg(
        F.sum(TOTAL_PRICE).alias("money"), F.max(NEW_INVOICE_DATE).alias("last_at")
    )
    first_bucket = F.min("bucket").over(Window.partitionBy(CUSTOMER_ID, INVOICE_NO))
    per_bucket = (
        per_invoice.withColumn("new_invoice", (F.col("bucket") == first_bucket).cast("long"))
        .groupBy(CUSTOMER_ID, "bucket")
        .agg(F.sum("money").alias("money"), F.max("last_at").alias("last_at"), F.sum("new_invoice").alias("new_invoices"))
    )

    w = Window.partitionBy(CUSTOMER_ID).orderBy("bucket")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cumulative = per_bucket.select(
        CUSTOMER_ID,
        "bucket",
        F.coalesce(F.lead("bucket").over(w), F.lit(n)).alias("next_bucket"),
        F.max("last_at").over(running).alias("last_at"),
        F.sum("new_invoices").over(running).alias("Frequency"),
        F.sum("money").over(running).alias("money"),
    )
    moment_array = F.array(*[local_moment(m) for m in moments])
    covered = F.when(F.col("bucket") < n, F.sequence(F.col("bucket") + 1, F.col("next_bucket")))
    snapshot = cumulative.withColumn("s", F.explode(covered))
    as_of = F.element_at(moment_array, F.col("s"))
    return snapshot.select(
        as_of.alias("as_of"),
        CUSTOMER_ID,
        calendar_days(as_of, F.col("last_at")).alias("Recency"),
        F.col("Frequency").cast("long").alias("Frequency"),
        F.when(F.round(F.col("money"), 2) == 0, F.lit(0.0)).otherwise(F.round(F.col("money"), 2)).alias("Monetary"),
    )


def invoice_summary(lines: DataFrame) -> DataFrame:
    """One row per (InvoiceNo, CustomerID) of the complete lines."""
    priced = priced_lines(lines)
    return priced.groupBy(INVOICE_NO, CUSTOMER_ID).agg(
        F.max(NEW_INVOICE_DATE).alias("invoice_at"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(QUANTITY).cast("long").alias("units"),
        money_sum(F.col(TOTAL_PRICE)).alias("total"),
    ).withColumn("cancellation", F.col(INVOICE_NO).startswith("C"))
