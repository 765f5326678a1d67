"""The recommendation written as Spark SQL over temporary views.

Views: ``Valued_Cluster_Data`` (one row per segment with Total_Value) and
``RAW_CLUSTER_DATA`` (raw lines with their customer's segment). The same
plan as the DataFrame form, for analysts who work in SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from custseg.operators import segments
from custseg.plans.stored_model_jobs import scored_customers
from custseg.sources.tables import invoice_lines

# Spark SQL: best segment (ties to the lower label) and its most frequent
# described product over raw lines (ties to the smaller description).
RECOMMENDATION_SQL = """
WITH best AS (
  SELECT ClusterLabel, Total_Value FROM Valued_Cluster_Data
  WHERE Total_Value IS NOT NULL
  ORDER BY Total_Value DESC, ClusterLabel
  LIMIT 1
),
counts AS (
  SELECT r.ClusterLabel, r.Description, count(r.Description) AS count
  FROM RAW_CLUSTER_DATA r LEFT SEMI JOIN best b ON r.ClusterLabel = b.ClusterLabel
  WHERE r.Description IS NOT NULL
  GROUP BY r.ClusterLabel, r.Description
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ClusterLabel ORDER BY count DESC, Description) AS rn FROM counts
)
SELECT b.ClusterLabel, b.Total_Value, r.Description, r.count
FROM best b JOIN ranked r ON r.ClusterLabel = b.ClusterLabel AND r.rn = 1
"""

# Spark SQL with a named parameter: line counts of one segment's products.
SEGMENT_PRODUCTS_SQL = """
SELECT Description, count(Description) AS count
FROM RAW_CLUSTER_DATA WHERE ClusterLabel = :label
GROUP BY Description
ORDER BY count DESC, Description
"""


def register_views(valued: DataFrame, labelled_lines: DataFrame) -> None:
    valued.createOrReplaceTempView("Valued_Cluster_Data")
    labelled_lines.createOrReplaceTempView("RAW_CLUSTER_DATA")


def segment_products(spark: SparkSession, label: int) -> DataFrame:
    return spark.sql(SEGMENT_PRODUCTS_SQL, args={"label": int(label)})


def recommend_product_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored-model recommendation, computed by Spark SQL over the two views."""
    labelled, _ = scored_customers(spark, data_dir, reused=True)
    valued = segments.with_total_value(segments.segment_profile(labelled))
    register_views(valued, segments.label_lines(invoice_lines(spark, data_dir), labelled))
    return spark.sql(RECOMMENDATION_SQL)
