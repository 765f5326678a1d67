"""Jobs over raw invoice lines: cleaning, dates, totals and data quality."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession

from custseg.operators import cleaning, returns, rfm
from custseg.plans.sql_common import COMPLETE_LINES_SQL, PRICED_LINES_SQL, parsed_date_sql
from custseg.schema import LINE_COLUMNS, LINE_SCHEMA
from custseg.sources.delimited import read_csv, write_csv
from custseg.sources.snapshots import snapshot_lines
from custseg.sources.tables import invoice_lines, job_dir, materialise, write_and_read

log = logging.getLogger(__name__)


def drop_incomplete_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete lines: a value in every source column; repeats stay."""
    return cleaning.drop_incomplete(invoice_lines(spark, data_dir))


DROP_INCOMPLETE_LINES_SQL = f"WITH {COMPLETE_LINES_SQL} SELECT * FROM complete"


def line_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete lines with Total_Price, quantity x price rounded to whole pounds."""
    return rfm.with_line_total(cleaning.drop_incomplete(invoice_lines(spark, data_dir)))


LINE_TOTALS_SQL = f"""WITH {COMPLETE_LINES_SQL}
SELECT *, CASE WHEN round(Quantity * UnitPrice) = 0 THEN 0.0 ELSE round(Quantity * UnitPrice) END AS Total_Price
FROM complete"""


def parse_invoice_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw line with NewInvoiceDate; counts dates that did not parse.

    The parsed lines are written once; the count of unparsed non-null dates
    is collected by an observation during that write (no extra pass), logged
    and saved beside the table.
    """
    out = job_dir(spark, "parse_invoice_dates", data_dir)
    parsed, observation = rfm.observe_unparsed(rfm.with_invoice_date(invoice_lines(spark, data_dir)))
    table = write_and_read(parsed, os.path.join(out, "lines"))
    unparsed = observation.get["unparsed_dates"]
    log.info("invoice dates that did not parse: %d", unparsed)
    spark.createDataFrame([(int(unparsed),)], "unparsed_dates long").write.mode("overwrite").parquet(
        os.path.join(out, "report")
    )
    return table


PARSE_INVOICE_DATES_SQL = f"SELECT *, {parsed_date_sql()} AS NewInvoiceDate FROM invoice_lines"


def latest_invoice(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: the latest parsed date of the complete lines (the Recency anchor)."""
    return rfm.latest_invoice(rfm.priced_lines(invoice_lines(spark, data_dir)))


LATEST_INVOICE_SQL = f"WITH {PRICED_LINES_SQL} SELECT max(NewInvoiceDate) AS anchor FROM priced"


def days_before(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete lines with NewInvoiceDate and days back from the latest invoice."""
    lines = cleaning.drop_incomplete(invoice_lines(spark, data_dir))
    dated = rfm.with_invoice_date(lines)
    return rfm.with_days_before(dated)


DAYS_BEFORE_SQL = f"""WITH {PRICED_LINES_SQL}
SELECT {", ".join(LINE_COLUMNS)}, NewInvoiceDate,
  CAST(date_diff('day', CAST(NewInvoiceDate AS DATE), (SELECT CAST(max(NewInvoiceDate) AS DATE) FROM priced)) AS INTEGER) AS DaysBefore
FROM priced"""


def quarantine_invalid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split raw lines into a clean table and a quarantine with a reason.

    Each table is written by a pass of its own, as one pass for both would
    sort all lines by table first. The quarantine is returned.
    """
    out = job_dir(spark, "quarantine_invalid_lines", data_dir)
    checked = cleaning.with_quarantine_reason(invoice_lines(spark, data_dir)).select(*LINE_COLUMNS, "reason")
    checked.where("reason is null").drop("reason").write.mode("overwrite").parquet(os.path.join(out, "clean"))
    return write_and_read(checked.where("reason is not null"), os.path.join(out, "quarantined"))


def clean_lines_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean side written by ``quarantine_invalid_lines``."""
    return spark.read.parquet(os.path.join(job_dir(spark, "quarantine_invalid_lines", data_dir), "clean"))


QUARANTINE_INVALID_LINES_SQL = f"""
SELECT * FROM (
  SELECT *, CASE
    WHEN InvoiceNo IS NULL OR StockCode IS NULL OR Description IS NULL OR Quantity IS NULL
      OR InvoiceDate IS NULL OR UnitPrice IS NULL OR isnan(UnitPrice) OR CustomerID IS NULL
      OR Country IS NULL THEN 'incomplete'
    WHEN {parsed_date_sql()} IS NULL THEN 'bad_date'
  END AS reason
  FROM invoice_lines
) WHERE reason IS NOT NULL"""


def dedupe_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per group of copies, keeping the first arrival and a copy count."""
    return cleaning.dedupe_lines(invoice_lines(spark, data_dir))


DEDUPE_INVOICE_LINES_SQL = """
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country,
       min(LoadedAt) AS LoadedAt, count(*) AS copies
FROM invoice_lines
GROUP BY ALL"""


def invoice_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of nulls, unparsed dates, repeats, re-deliveries, cancellations, bad prices."""
    return cleaning.quality_report(invoice_lines(spark, data_dir))


INVOICE_QUALITY_REPORT_SQL = f"""
WITH t AS (
  SELECT
    count(*) AS lines,
    count(*) FILTER (WHERE InvoiceNo IS NULL) AS null_InvoiceNo,
    count(*) FILTER (WHERE StockCode IS NULL) AS null_StockCode,
    count(*) FILTER (WHERE Description IS NULL) AS null_Description,
    count(*) FILTER (WHERE Quantity IS NULL) AS null_Quantity,
    count(*) FILTER (WHERE InvoiceDate IS NULL) AS null_InvoiceDate,
    count(*) FILTER (WHERE UnitPrice IS NULL OR isnan(UnitPrice)) AS null_UnitPrice,
    count(*) FILTER (WHERE CustomerID IS NULL) AS null_CustomerID,
    count(*) FILTER (WHERE Country IS NULL) AS null_Country,
    count(*) FILTER (WHERE InvoiceNo IS NULL OR StockCode IS NULL OR Description IS NULL OR Quantity IS NULL
      OR InvoiceDate IS NULL OR UnitPrice IS NULL OR isnan(UnitPrice) OR CustomerID IS NULL OR Country IS NULL) AS incomplete_lines,
    count(*) FILTER (WHERE InvoiceDate IS NOT NULL AND {parsed_date_sql()} IS NULL) AS unparsed_dates,
    count(*) FILTER (WHERE starts_with(InvoiceNo, 'C')) AS cancellation_lines,
    count(*) FILTER (WHERE UnitPrice <= 0) AS non_positive_price
  FROM invoice_lines
),
d9 AS (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM invoice_lines)),
d8 AS (SELECT count(*) AS n FROM (SELECT DISTINCT InvoiceNo, StockCode, Description, Quantity, InvoiceDate,
        UnitPrice, CustomerID, Country FROM invoice_lines)),
w AS (
  SELECT t.*, t.lines - d9.n AS exact_repeats, d9.n - d8.n AS redeliveries FROM t, d9, d8
)
SELECT measure, CAST(value AS BIGINT) AS value FROM w
UNPIVOT (value FOR measure IN (lines, null_InvoiceNo, null_StockCode, null_Description, null_Quantity,
  null_InvoiceDate, null_UnitPrice, null_CustomerID, null_Country, incomplete_lines, unparsed_dates,
  exact_repeats, redeliveries, cancellation_lines, non_positive_price))"""


def snapshot_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the uncleaned lines, replacing the last snapshot, and read them back."""
    path = os.path.join(job_dir(spark, "snapshot_raw_lines", data_dir), "raw_lines")
    return snapshot_lines(invoice_lines(spark, data_dir), path)


SNAPSHOT_RAW_LINES_SQL = "SELECT * FROM invoice_lines"


def snapshot_raw_lines_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw-lines snapshot as CSV text, replacing the last one, read back.

    CSV is what other tools read; the writer keeps nulls, empty strings,
    blanks, quotes, line breaks and leading zeros apart, so the text
    snapshot still equals the input as a multiset of rows.
    """
    path = os.path.join(job_dir(spark, "snapshot_raw_lines_csv", data_dir), "raw_lines")
    write_csv(invoice_lines(spark, data_dir).select(*LINE_COLUMNS), path)
    return read_csv(spark, path, LINE_SCHEMA)


def match_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The purchases that returned units came from, oldest first, and the returned units without one."""
    return returns.match_returns(materialise(returns.stock_entries(invoice_lines(spark, data_dir))))
