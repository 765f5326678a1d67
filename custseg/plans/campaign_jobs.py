"""Jobs for marketing: who comes back, and what to offer each customer next."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from custseg.operators import baskets, campaigns, retention, rfm
from custseg.operators.cleaning import drop_incomplete
from custseg.plans.sql_common import PRICED_LINES_SQL
from custseg.plans.stored_model_jobs import ASSIGN_STORED_SEGMENTS_SQL, scored_customers
from custseg.sources.tables import invoice_lines, job_dir, materialise, write_and_read


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of first purchase, the share of customers who buy again in each later month."""
    dated = rfm.with_invoice_date(drop_incomplete(invoice_lines(spark, data_dir)))
    return retention.cohort_retention(materialise(retention.cohort_activity(dated)))


COHORT_RETENTION_SQL = f"""WITH {PRICED_LINES_SQL},
months AS (
  SELECT DISTINCT CustomerID, CAST(date_trunc('month', NewInvoiceDate) AS DATE) AS month
  FROM priced WHERE NewInvoiceDate IS NOT NULL
),
firsts AS (SELECT CustomerID, min(month) AS cohort FROM months GROUP BY CustomerID),
cohorts AS (SELECT cohort, count(*) AS customers FROM firsts GROUP BY cohort),
grid AS (
  SELECT cohort, customers, unnest(generate_series(0, date_diff('month', cohort, (SELECT max(month) FROM months)))) AS since
  FROM cohorts
),
found AS (
  SELECT cohort, date_diff('month', cohort, month) AS since, count(*) AS active
  FROM months JOIN firsts USING (CustomerID) GROUP BY ALL
)
SELECT cohort, CAST(since AS INTEGER) AS months_since, customers, coalesce(active, 0) AS active,
  coalesce(active, 0) / customers AS retention
FROM grid LEFT JOIN found USING (cohort, since)"""


def product_pair_rules(spark: SparkSession, data_dir: str, percent: int = 1) -> DataFrame:
    """Products that at least ``percent`` per cent of all baskets hold together, for cross-selling."""
    products = materialise(baskets.basket_products(invoice_lines(spark, data_dir)))
    return baskets.pair_rules(products, percent, materialise)


PRODUCT_PAIR_RULES_SQL = """WITH items AS (
  SELECT DISTINCT InvoiceNo, StockCode FROM invoice_lines
  WHERE InvoiceNo IS NOT NULL AND StockCode IS NOT NULL AND Quantity > 0
),
total AS (SELECT count(DISTINCT InvoiceNo) AS n FROM items),
single AS (SELECT StockCode, count(*) AS n FROM items GROUP BY StockCode),
pairs AS (
  SELECT a.StockCode AS product, b.StockCode AS companion, count(*) AS baskets
  FROM items a JOIN items b ON a.InvoiceNo = b.InvoiceNo AND a.StockCode <> b.StockCode GROUP BY ALL
)
SELECT product, companion, baskets, baskets / total.n AS support, baskets / p.n AS confidence,
  (baskets / p.n) / (c.n / total.n) AS lift
FROM pairs JOIN single p ON p.StockCode = product JOIN single c ON c.StockCode = companion, total
WHERE 100 * baskets >= total.n"""


def recommend_unbought_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign list: each customer's most popular product of their segment that they never bought."""
    labelled, _ = scored_customers(spark, data_dir, reused=True)
    bought = materialise(campaigns.products_bought(invoice_lines(spark, data_dir), labelled))
    target = os.path.join(job_dir(spark, "recommend_unbought_product", data_dir), "campaign")
    return write_and_read(campaigns.next_products(bought, labelled), target)


RECOMMEND_UNBOUGHT_PRODUCT_SQL = rf"""WITH labelled AS ({ASSIGN_STORED_SEGMENTS_SQL}),
bought AS (
  SELECT c.CustomerID, c.ClusterLabel, count(*) AS n,
    upper(trim(regexp_replace(l.Description, '[\t\n\x0B\f\r ]+', ' ', 'g'))) AS product
  FROM invoice_lines l JOIN labelled c ON l.CustomerID = c.CustomerID
  WHERE l.Description IS NOT NULL GROUP BY ALL
),
popular AS (SELECT ClusterLabel, product, CAST(sum(n) AS BIGINT) AS count FROM bought GROUP BY ALL)
SELECT c.CustomerID, c.ClusterLabel, p.product, p.count
FROM labelled c JOIN popular p ON p.ClusterLabel = c.ClusterLabel
WHERE NOT EXISTS (SELECT 1 FROM bought b WHERE b.CustomerID = c.CustomerID AND b.product = p.product)
QUALIFY row_number() OVER (PARTITION BY c.CustomerID ORDER BY p.count DESC, p.product) = 1"""
