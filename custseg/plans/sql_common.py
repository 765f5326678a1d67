"""SQL building blocks shared by the reference queries (DuckDB dialect)."""

# Complete invoice lines: a value in every source column, price not NaN.
COMPLETE_LINES_SQL = """
complete AS (
  SELECT * FROM invoice_lines
  WHERE InvoiceNo IS NOT NULL AND StockCode IS NOT NULL AND Description IS NOT NULL
    AND Quantity IS NOT NULL AND InvoiceDate IS NOT NULL AND UnitPrice IS NOT NULL
    AND NOT isnan(UnitPrice) AND CustomerID IS NOT NULL AND Country IS NOT NULL
)"""

# Day-first text date d/M/yyyy H:mm (or yy = 2000 + yy) to a timestamp.
DAY_FIRST_PATTERN_SQL = r"'^(\d{1,2})/(\d{1,2})/(\d{4}|\d{2}) (\d{1,2}):(\d{2})$'"


def parsed_date_sql(col: str = "InvoiceDate") -> str:
    def g(i: int) -> str:
        return f"regexp_extract({col}, {DAY_FIRST_PATTERN_SQL}, {i})"

    year = f"CASE WHEN length({g(3)}) = 2 THEN '20' || {g(3)} ELSE {g(3)} END"
    text = f"{year} || '-' || lpad({g(2)}, 2, '0') || '-' || lpad({g(1)}, 2, '0') || ' ' || lpad({g(4)}, 2, '0') || ':' || {g(5)}"
    return (
        f"CASE WHEN regexp_matches({col}, {DAY_FIRST_PATTERN_SQL}) "
        f"THEN try_strptime({text}, '%Y-%m-%d %H:%M') END"
    )


PRICED_LINES_SQL = (
    COMPLETE_LINES_SQL
    + """,
priced AS (
  SELECT *, """
    + parsed_date_sql()
    + """ AS NewInvoiceDate,
    CASE WHEN round(Quantity * UnitPrice) = 0 THEN 0.0 ELSE round(Quantity * UnitPrice) END AS Total_Price
  FROM complete
)"""
)

CUSTOMER_RFM_CTE_SQL = (
    PRICED_LINES_SQL
    + """,
activity AS (
  SELECT CustomerID, max(NewInvoiceDate) AS last_at, count(DISTINCT InvoiceNo) AS Frequency,
         sum(Total_Price) AS money
  FROM priced GROUP BY CustomerID
),
rfm AS (
  SELECT CustomerID,
         CAST(date_diff('day', CAST(last_at AS DATE), (SELECT CAST(max(last_at) AS DATE) FROM activity)) AS INTEGER) AS Recency,
         CAST(Frequency AS BIGINT) AS Frequency,
         CAST(CASE WHEN round(money, 2) = 0 THEN 0.0 ELSE round(money, 2) END AS DOUBLE) AS Monetary
  FROM activity
)"""
)
