"""Jobs that build the RFM table and the clustering features from it."""

from __future__ import annotations

import datetime as dt
import logging
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custseg.functions.dates import DAY_FIRST
from custseg.functions.text import normalise_description
from custseg.operators import cleaning, features, rfm
from custseg.plans.sql_common import COMPLETE_LINES_SQL, CUSTOMER_RFM_CTE_SQL, PRICED_LINES_SQL
from custseg.schema import DESCRIPTION, SOURCE_COLUMNS, STOCK_CODE
from custseg.sources.tables import invoice_lines, job_dir, materialise, read_table, write_and_read

log = logging.getLogger(__name__)

AS_OF = dt.datetime(2024, 9, 1)
SNAPSHOT_YEAR = 2024


def invoice_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete lines per (CustomerID, InvoiceNo)."""
    return rfm.invoice_line_counts(cleaning.drop_incomplete(invoice_lines(spark, data_dir)))


INVOICE_LINE_COUNTS_SQL = f"WITH {COMPLETE_LINES_SQL} SELECT CustomerID, InvoiceNo, count(*) AS count FROM complete GROUP BY ALL"


def customer_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from each customer's last invoice to the latest invoice of all."""
    return rfm.customer_recency(invoice_lines(spark, data_dir))


CUSTOMER_RECENCY_SQL = f"WITH {CUSTOMER_RFM_CTE_SQL} SELECT CustomerID, Recency FROM rfm"


def customer_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct invoices per customer among complete lines."""
    return rfm.customer_frequency(invoice_lines(spark, data_dir))


CUSTOMER_FREQUENCY_SQL = f"WITH {CUSTOMER_RFM_CTE_SQL} SELECT CustomerID, Frequency FROM rfm"


def customer_monetary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of rounded line totals per customer, returns subtracted."""
    return rfm.customer_monetary(invoice_lines(spark, data_dir))


CUSTOMER_MONETARY_SQL = f"WITH {CUSTOMER_RFM_CTE_SQL} SELECT CustomerID, Monetary FROM rfm"


def build_rfm_table(
    spark: SparkSession,
    lines: DataFrame,
    path: str,
    clean_by: Sequence[str] = SOURCE_COLUMNS,
    date_patterns: Sequence[str] = (DAY_FIRST,),
) -> DataFrame:
    """Write the RFM table (overwriting) and return it read back.

    The per-customer activity is written first (beside the table), so the
    Recency anchor is read from that small table instead of scanning the
    lines again. The count of dates that fit no pattern is observed during
    that write and saved beside the table too.
    """
    path = path.rstrip("/")
    dated = rfm.with_invoice_date(cleaning.drop_incomplete(lines, clean_by), date_patterns)
    dated, observation = rfm.observe_unparsed(dated)
    activity = write_and_read(rfm.customer_activity(rfm.with_line_total(dated)), f"{path}_activity")
    written = write_and_read(rfm.rfm_from_activity(activity), path)
    unparsed = observation.get.get("unparsed_dates")
    spark.createDataFrame([(unparsed,)], "unparsed_dates long").write.mode("overwrite").parquet(f"{path}_dates")
    return written


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """The RFM table, saved for training and reporting."""
    path = os.path.join(job_dir(spark, "customer_rfm", data_dir), "rfm")
    return build_rfm_table(spark, invoice_lines(spark, data_dir), path)


CUSTOMER_RFM_SQL = f"WITH {CUSTOMER_RFM_CTE_SQL} SELECT * FROM rfm"


def rfm_from_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The RFM table from exports that are sent again and corrected.

    File and line number identify a line; its latest delivery counts. The
    lines in force and the RFM table are written, replacing earlier ones.
    """
    out = job_dir(spark, "rfm_from_deliveries", data_dir)
    lines = cleaning.lines_in_force(read_table(spark, data_dir, "line_deliveries"))
    lines = write_and_read(lines, os.path.join(out, "lines_in_force"))
    activity = materialise(rfm.customer_activity(rfm.priced_lines(lines)))
    return write_and_read(rfm.rfm_from_activity(activity, also=("lines",)), os.path.join(out, "rfm"))


RFM_FROM_DELIVERIES_SQL = f"""WITH invoice_lines AS (
  SELECT * FROM line_deliveries
  QUALIFY row_number() OVER (PARTITION BY source_file, line_no ORDER BY delivered_at DESC) = 1
), {CUSTOMER_RFM_CTE_SQL}
SELECT rfm.*, l.lines
FROM rfm JOIN (SELECT CustomerID, count(*) AS lines FROM priced GROUP BY CustomerID) l USING (CustomerID)"""


def customer_rfm_as_of(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """RFM as it stood at ``as_of``, from lines dated before it."""
    return rfm.customer_rfm_as_of(invoice_lines(spark, data_dir), as_of)


def _as_of_sql(moment: str) -> str:
    return f"""
  SELECT TIMESTAMP '{moment}' AS as_of, CustomerID,
    CAST(date_diff('day', CAST(max(NewInvoiceDate) AS DATE), CAST(TIMESTAMP '{moment}' AS DATE)) AS INTEGER) AS Recency,
    CAST(count(DISTINCT InvoiceNo) AS BIGINT) AS Frequency,
    CAST(CASE WHEN round(sum(Total_Price), 2) = 0 THEN 0.0 ELSE round(sum(Total_Price), 2) END AS DOUBLE) AS Monetary
  FROM priced WHERE NewInvoiceDate < TIMESTAMP '{moment}' GROUP BY CustomerID"""


CUSTOMER_RFM_AS_OF_SQL = f"WITH {PRICED_LINES_SQL} {_as_of_sql('2024-09-01 00:00:00')}"


def monthly_rfm_snapshots(spark: SparkSession, data_dir: str, year: int = SNAPSHOT_YEAR) -> DataFrame:
    """RFM of every customer at 00:00 on the first of each month of ``year``."""
    return rfm.rfm_snapshots(invoice_lines(spark, data_dir), rfm.month_starts(year))


MONTHLY_RFM_SNAPSHOTS_SQL = f"WITH {PRICED_LINES_SQL} " + " UNION ALL ".join(
    _as_of_sql(f"2024-{m:02d}-01 00:00:00") for m in range(1, 13)
)


def rfm_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unscaled feature vector per customer, zeros where a feature is missing.

    The number of invalid customers is counted from the written table and
    logged.
    """
    out = job_dir(spark, "rfm_features", data_dir)
    table = rfm.customer_rfm(invoice_lines(spark, data_dir), keep=materialise)
    written = write_and_read(features.feature_vectors(table), os.path.join(out, "features"))
    invalid = written.where(F.col("invalid")).count()
    log.info("customers with a missing feature: %d", invalid)
    spark.createDataFrame([(int(invalid),)], "invalid_customers long").write.mode("overwrite").parquet(
        os.path.join(out, "report")
    )
    return written


RFM_FEATURES_SQL = f"""WITH {CUSTOMER_RFM_CTE_SQL}
SELECT CustomerID,
  CASE WHEN Recency IS NULL OR Frequency IS NULL OR Monetary IS NULL THEN 0.0 ELSE CAST(Recency AS DOUBLE) END AS f_recency,
  CASE WHEN Recency IS NULL OR Frequency IS NULL OR Monetary IS NULL THEN 0.0 ELSE CAST(Frequency AS DOUBLE) END AS f_frequency,
  CASE WHEN Recency IS NULL OR Frequency IS NULL OR Monetary IS NULL THEN 0.0 ELSE Monetary END AS f_monetary,
  (Recency IS NULL OR Frequency IS NULL OR Monetary IS NULL) AS invalid
FROM rfm"""


def scaler_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample standard deviation of each feature over all customers."""
    table = rfm.customer_rfm(invoice_lines(spark, data_dir), keep=materialise)
    return features.scaler_stats(features.feature_vectors(table))


FEATURES_CTE_SQL = (
    CUSTOMER_RFM_CTE_SQL
    + f""",
feats AS ({RFM_FEATURES_SQL[RFM_FEATURES_SQL.rindex("SELECT CustomerID,"):]})"""
)

SCALER_STATS_SQL = f"""WITH {FEATURES_CTE_SQL}
SELECT 'Recency' AS feature, 0 AS position, avg(f_recency) AS mean,
  CASE WHEN count(*) <= 1 THEN 0.0 ELSE stddev_samp(f_recency) END AS std, count(*) AS n FROM feats
UNION ALL
SELECT 'Frequency', 1, avg(f_frequency), CASE WHEN count(*) <= 1 THEN 0.0 ELSE stddev_samp(f_frequency) END, count(*) FROM feats
UNION ALL
SELECT 'Monetary', 2, avg(f_monetary), CASE WHEN count(*) <= 1 THEN 0.0 ELSE stddev_samp(f_monetary) END, count(*) FROM feats"""


def rfm_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardised R, F and M of every customer."""
    return features.rfm_zscores(rfm.customer_rfm(invoice_lines(spark, data_dir), keep=materialise))


ZSCORES_CTE_SQL = (
    FEATURES_CTE_SQL
    + """,
stats AS (
  SELECT avg(f_recency) AS mr, avg(f_frequency) AS mf, avg(f_monetary) AS mm,
    CASE WHEN count(*) <= 1 THEN 0.0 ELSE stddev_samp(f_recency) END AS sr,
    CASE WHEN count(*) <= 1 THEN 0.0 ELSE stddev_samp(f_frequency) END AS sf,
    CASE WHEN count(*) <= 1 THEN 0.0 ELSE stddev_samp(f_monetary) END AS sm
  FROM feats
),
z AS (
  SELECT CustomerID,
    CASE WHEN sr = 0 THEN 0.0 ELSE (f_recency - mr) / sr END AS z_recency,
    CASE WHEN sf = 0 THEN 0.0 ELSE (f_frequency - mf) / sf END AS z_frequency,
    CASE WHEN sm = 0 THEN 0.0 ELSE (f_monetary - mm) / sm END AS z_monetary
  FROM feats, stats
)"""
)

RFM_ZSCORES_SQL = f"WITH {ZSCORES_CTE_SQL} SELECT * FROM z"


def invoice_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (invoice, customer): time, lines, units, total, cancellation."""
    return rfm.invoice_summary(invoice_lines(spark, data_dir))


INVOICE_SUMMARY_SQL = f"""WITH {PRICED_LINES_SQL}
SELECT InvoiceNo, CustomerID, max(NewInvoiceDate) AS invoice_at, count(*) AS lines,
  CAST(sum(Quantity) AS BIGINT) AS units,
  CASE WHEN round(sum(Total_Price), 2) = 0 THEN 0.0 ELSE round(sum(Total_Price), 2) END AS total,
  starts_with(InvoiceNo, 'C') AS cancellation
FROM priced GROUP BY InvoiceNo, CustomerID"""


def canonical_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean product name per stock code, the most used normalised spelling.

    Three chained aggregates, each combined map-side: lines per raw
    spelling, then per normalised form (each raw spelling has exactly one
    form, so raw spellings add up to the variants), then per code.
    """
    lines = invoice_lines(spark, data_dir).where(
        F.col(STOCK_CODE).isNotNull() & F.col(DESCRIPTION).isNotNull()
    )
    raw = lines.groupBy(STOCK_CODE, DESCRIPTION).agg(F.count(F.lit(1)).alias("n"))
    forms = raw.groupBy(STOCK_CODE, normalise_description(F.col(DESCRIPTION)).alias("form")).agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("variants")
    )
    best = forms.groupBy(STOCK_CODE).agg(
        F.min(F.struct((-F.col("n")).alias("neg"), "form")).alias("b"),
        F.sum("variants").cast("long").alias("variants"),
        F.sum("n").cast("long").alias("lines"),
    )
    return best.select(STOCK_CODE, F.col("b.form").alias("description"), "variants", "lines")


CANONICAL_DESCRIPTIONS_SQL = r"""
WITH l AS (SELECT StockCode, Description FROM invoice_lines WHERE StockCode IS NOT NULL AND Description IS NOT NULL),
forms AS (
  SELECT StockCode, upper(trim(regexp_replace(Description, '[\t\n\x0B\f\r ]+', ' ', 'g'))) AS form, count(*) AS n
  FROM l GROUP BY ALL
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY StockCode ORDER BY n DESC, form) AS r FROM forms)
SELECT r.StockCode, r.form AS description, s.variants, s.lines
FROM ranked r JOIN (
  SELECT StockCode, count(DISTINCT Description) AS variants, count(*) AS lines FROM l GROUP BY StockCode
) s USING (StockCode)
WHERE r.r = 1"""


def customer_rfm_joined(spark: SparkSession, data_dir: str) -> DataFrame:
    """The RFM table built the long way: three aggregates joined on the customer.

    Kept to show, and test, that the single fused aggregate of
    ``customer_rfm`` gives the same table; it scans the lines three times.
    """
    lines = invoice_lines(spark, data_dir)
    monetary = rfm.customer_monetary(lines)
    frequency = rfm.customer_frequency(lines)
    recency = rfm.customer_recency(lines)
    return monetary.join(frequency, "CustomerID", "inner").join(
        recency, "CustomerID", "inner"
    ).select(*rfm.RFM_COLUMNS)
