"""Jobs that apply the stored segment model in force to today's customers.

The model in force is the highest ``model_version`` of the stored centres
table. It is collected to the driver (k rows, bounded) and compiled into
column expressions, so scoring is a projection over the customer table.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custseg.operators import history, ranking, rfm, scoring, segments
from custseg.operators.model import SegmentModel, assign_segments, latest_version_rows, load_model, model_from_rows
from custseg.plans.sql_common import CUSTOMER_RFM_CTE_SQL, PRICED_LINES_SQL
from custseg.schema import CUSTOMER_ID, LINE_COLUMNS
from custseg.sources.tables import invoice_lines, job_dir, materialise, read_table, write_and_read

RUN_AT = dt.datetime(2024, 12, 9, 3, 0, 0)


def stored_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "segment_centres")


def model_in_force(spark: SparkSession, data_dir: str) -> SegmentModel:
    return load_model(stored_centres(spark, data_dir))


def current_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Today's RFM table, with the customer activity computed once."""
    return rfm.customer_rfm(invoice_lines(spark, data_dir), keep=materialise)


def load_latest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centres of the model in force, in standardised and raw units."""
    return scoring.centre_table(latest_version_rows(stored_centres(spark, data_dir)))


LOAD_LATEST_MODEL_SQL = """
SELECT model_version, cluster_label, k, trained_at,
  centre[1] AS z_recency, centre[2] AS z_frequency, centre[3] AS z_monetary,
  centre[1] * feature_stds[1] + feature_means[1] AS raw_recency,
  centre[2] * feature_stds[2] + feature_means[2] AS raw_frequency,
  centre[3] * feature_stds[3] + feature_means[3] AS raw_monetary
FROM segment_centres WHERE model_version = (SELECT max(model_version) FROM segment_centres)"""


def scored_customers(spark: SparkSession, data_dir: str, reused: bool = False) -> tuple[DataFrame, SegmentModel]:
    """Current customers labelled by the model in force.

    ``reused`` materialises the labelled table once, for jobs that read it
    in more than one branch of their plan.
    """
    model = model_in_force(spark, data_dir)
    labelled = assign_segments(current_rfm(spark, data_dir), model)
    return (materialise(labelled) if reused else labelled), model


def assign_stored_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every current customer with the model in force and save the table.

    The written customer-to-segment table records the model version used.
    """
    labelled, model = scored_customers(spark, data_dir)
    path = os.path.join(job_dir(spark, "assign_stored_segments", data_dir), "segments")
    table = labelled.withColumn("model_version", F.lit(int(model.version)))
    written = write_and_read(table, path)
    return written.drop("model_version")


# Scores customers with the highest stored version: zero fallback, the
# model's own scaler, nearest centre with ties to the lower label.
ASSIGN_CTE_SQL = (
    CUSTOMER_RFM_CTE_SQL
    + """,
model AS (SELECT * FROM segment_centres WHERE model_version = (SELECT max(model_version) FROM segment_centres)),
scaler AS (SELECT any_value(feature_means) AS fm, any_value(feature_stds) AS fs, any_value(model_version) AS v FROM model),
x AS (
  SELECT rfm.*, (Recency IS NULL OR Frequency IS NULL OR Monetary IS NULL) AS bad FROM rfm
),
zc AS (
  SELECT x.*,
    CASE WHEN fs[1] = 0 THEN 0.0 ELSE ((CASE WHEN bad THEN 0.0 ELSE Recency END) - fm[1]) / fs[1] END AS zr,
    CASE WHEN fs[2] = 0 THEN 0.0 ELSE ((CASE WHEN bad THEN 0.0 ELSE Frequency END) - fm[2]) / fs[2] END AS zf,
    CASE WHEN fs[3] = 0 THEN 0.0 ELSE ((CASE WHEN bad THEN 0.0 ELSE Monetary END) - fm[3]) / fs[3] END AS zm
  FROM x, scaler
),
dist AS (
  SELECT zc.CustomerID, model.cluster_label,
    (zr - centre[1]) * (zr - centre[1]) + (zf - centre[2]) * (zf - centre[2]) + (zm - centre[3]) * (zm - centre[3]) AS d2
  FROM zc, model
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY CustomerID ORDER BY d2, cluster_label) AS r FROM dist
),
assigned AS (
  SELECT rfm.CustomerID, rfm.Recency, rfm.Frequency, rfm.Monetary, CAST(ranked.cluster_label AS INTEGER) AS ClusterLabel, ranked.d2
  FROM rfm JOIN ranked ON rfm.CustomerID = ranked.CustomerID AND ranked.r = 1
)"""
)

ASSIGN_STORED_SEGMENTS_SQL = f"WITH {ASSIGN_CTE_SQL} SELECT CustomerID, Recency, Frequency, Monetary, ClusterLabel FROM assigned"


def stored_model_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total squared distance of today's customers to their nearest stored centre."""
    model = model_in_force(spark, data_dir)
    return scoring.total_cost(current_rfm(spark, data_dir), model)


STORED_MODEL_COST_SQL = f"""WITH {ASSIGN_CTE_SQL}
SELECT (SELECT v FROM scaler) AS model_version, count(*) AS customers, coalesce(sum(d2), 0.0) AS cost FROM assigned"""


def segment_cost_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members, cost and mean/max distance per label of the model in force."""
    model = model_in_force(spark, data_dir)
    return scoring.cost_breakdown(current_rfm(spark, data_dir), model)


SEGMENT_COST_BREAKDOWN_SQL = f"""WITH {ASSIGN_CTE_SQL}
SELECT m.cluster_label AS ClusterLabel, count(a.CustomerID) AS customers, coalesce(sum(a.d2), 0.0) AS cost,
  avg(sqrt(a.d2)) AS mean_distance, max(sqrt(a.d2)) AS max_distance
FROM model m LEFT JOIN assigned a ON a.ClusterLabel = m.cluster_label
GROUP BY m.cluster_label"""


def model_version_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each version, the nearest centre of the version before and how far it moved."""
    return scoring.version_drift(stored_centres(spark, data_dir))


MODEL_VERSION_DRIFT_SQL = """
WITH c AS (SELECT DISTINCT * FROM segment_centres),
pairs AS (
  SELECT a.model_version, a.cluster_label, b.cluster_label AS prev_label, a.k <> b.k AS k_changed,
    sqrt(
      power(((a.centre[1] * a.feature_stds[1] + a.feature_means[1]) - (b.centre[1] * b.feature_stds[1] + b.feature_means[1])) / a.feature_stds[1], 2) +
      power(((a.centre[2] * a.feature_stds[2] + a.feature_means[2]) - (b.centre[2] * b.feature_stds[2] + b.feature_means[2])) / a.feature_stds[2], 2) +
      power(((a.centre[3] * a.feature_stds[3] + a.feature_means[3]) - (b.centre[3] * b.feature_stds[3] + b.feature_means[3])) / a.feature_stds[3], 2)
    ) AS distance
  FROM c a JOIN c b ON b.model_version = a.model_version - 1
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY model_version, cluster_label ORDER BY distance, prev_label) AS r FROM pairs)
SELECT model_version, cluster_label, prev_label, distance, k_changed FROM ranked WHERE r = 1"""


def new_customer_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored customers who had no label in the previous scoring run."""
    labelled, _ = scored_customers(spark, data_dir)
    prior = read_table(spark, data_dir, "prior_segments").select(CUSTOMER_ID)
    return labelled.join(prior, CUSTOMER_ID, "left_anti")


NEW_CUSTOMER_SCORING_SQL = f"""WITH {ASSIGN_CTE_SQL}
SELECT CustomerID, Recency, Frequency, Monetary, ClusterLabel FROM assigned
WHERE CustomerID NOT IN (SELECT CustomerID FROM prior_segments)"""


def customer_centre_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's distance to every stored centre, ranked."""
    model = model_in_force(spark, data_dir)
    return scoring.centre_distances(current_rfm(spark, data_dir), model)


CUSTOMER_CENTRE_DISTANCES_SQL = f"""WITH {ASSIGN_CTE_SQL}
SELECT CustomerID, CAST(cluster_label AS INTEGER) AS ClusterLabel, sqrt(d2) AS distance, CAST(r AS INTEGER) AS rank FROM ranked"""


def label_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines (complete or not) with their customer's current label."""
    labelled, _ = scored_customers(spark, data_dir)
    return segments.label_lines(invoice_lines(spark, data_dir), labelled).select(*LINE_COLUMNS, "ClusterLabel")


LABEL_RAW_LINES_SQL = f"""WITH {ASSIGN_CTE_SQL}
SELECT l.*, a.ClusterLabel FROM invoice_lines l JOIN assigned a ON l.CustomerID = a.CustomerID"""


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and mean R, F, M of each segment under the model in force."""
    labelled, _ = scored_customers(spark, data_dir)
    return segments.segment_profile(labelled)


PROFILE_CTE_SQL = (
    ASSIGN_CTE_SQL
    + """,
profile AS (
  SELECT ClusterLabel, count(*) AS customers, avg(Recency) AS avg_recency, avg(Frequency) AS avg_frequency,
    avg(Monetary) AS avg_monetary
  FROM assigned GROUP BY ClusterLabel
),
valued AS (
  SELECT *, avg_recency * avg_frequency * avg_monetary AS Total_Value FROM profile
),
ranked_value AS (
  SELECT *, CAST(row_number() OVER (ORDER BY Total_Value DESC NULLS LAST, ClusterLabel) AS INTEGER) AS value_rank FROM valued
)"""
)

SEGMENT_PROFILE_SQL = f"WITH {PROFILE_CTE_SQL} SELECT * FROM profile"


def segment_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments valued as mean R x mean F x mean M, ranked."""
    labelled, _ = scored_customers(spark, data_dir)
    return segments.segment_value(segments.segment_profile(labelled)).select(
        "ClusterLabel", "avg_recency", "avg_frequency", "avg_monetary", "Total_Value", "value_rank"
    )


SEGMENT_VALUE_SQL = f"""WITH {PROFILE_CTE_SQL}
SELECT ClusterLabel, avg_recency, avg_frequency, avg_monetary, Total_Value, value_rank FROM ranked_value"""


def best_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The highest-value segment and its value (no row if none is valued)."""
    labelled, _ = scored_customers(spark, data_dir)
    return segments.best_segment(segments.with_total_value(segments.segment_profile(labelled)))


BEST_SEGMENT_SQL = f"""WITH {PROFILE_CTE_SQL}
SELECT ClusterLabel, Total_Value FROM ranked_value WHERE value_rank = 1 AND Total_Value IS NOT NULL"""


def segment_product_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines per (segment, exact description); null descriptions count 0."""
    labelled, _ = scored_customers(spark, data_dir)
    return segments.product_counts(invoice_lines(spark, data_dir), labelled)


PRODUCT_COUNTS_CTE_SQL = (
    PROFILE_CTE_SQL
    + """,
counts AS (
  SELECT a.ClusterLabel, l.Description, count(l.Description) AS count
  FROM invoice_lines l JOIN assigned a ON l.CustomerID = a.CustomerID
  GROUP BY a.ClusterLabel, l.Description
),
top10 AS (
  SELECT * FROM (
    SELECT ClusterLabel, CAST(row_number() OVER (PARTITION BY ClusterLabel ORDER BY count DESC, Description) AS INTEGER) AS rank,
      Description, count
    FROM counts WHERE Description IS NOT NULL
  ) WHERE rank <= 10
)"""
)

SEGMENT_PRODUCT_COUNTS_SQL = f"WITH {PRODUCT_COUNTS_CTE_SQL} SELECT * FROM counts"


def top_products_per_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most frequent descriptions per segment by line count."""
    return segments.top_products(segment_product_counts(spark, data_dir), 10)


TOP_PRODUCTS_PER_SEGMENT_SQL = f"WITH {PRODUCT_COUNTS_CTE_SQL} SELECT * FROM top10"


def recommend_per_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent description of every segment with the segment's value and rank."""
    labelled, _ = scored_customers(spark, data_dir, reused=True)
    counts = segments.product_counts(invoice_lines(spark, data_dir), labelled)
    top = segments.top_product_per_label(counts)
    valued = segments.segment_value(segments.segment_profile(labelled))
    return top.join(valued.select("ClusterLabel", "Total_Value", "value_rank"), "ClusterLabel").select(
        "ClusterLabel", "Description", "count", "Total_Value", "value_rank"
    )


RECOMMEND_PER_SEGMENT_SQL = f"""WITH {PRODUCT_COUNTS_CTE_SQL}
SELECT t.ClusterLabel, t.Description, t.count, v.Total_Value, v.value_rank
FROM top10 t JOIN ranked_value v USING (ClusterLabel) WHERE t.rank = 1"""


def recommend_product_stored_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent product of the highest-value segment under the model in force."""
    labelled, _ = scored_customers(spark, data_dir, reused=True)
    valued = segments.with_total_value(segments.segment_profile(labelled))
    return segments.recommend(valued, invoice_lines(spark, data_dir), labelled)


RECOMMEND_PRODUCT_STORED_MODEL_SQL = f"""WITH {PRODUCT_COUNTS_CTE_SQL}
SELECT v.ClusterLabel, v.Total_Value, t.Description, t.count
FROM ranked_value v JOIN top10 t ON t.ClusterLabel = v.ClusterLabel AND t.rank = 1
WHERE v.value_rank = 1 AND v.Total_Value IS NOT NULL"""


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per (previous label, current label), new and vanished included."""
    labelled, _ = scored_customers(spark, data_dir)
    prior = read_table(spark, data_dir, "prior_segments")
    return history.migration(prior, labelled)


SEGMENT_MIGRATION_SQL = f"""WITH {ASSIGN_CTE_SQL}
SELECT p.ClusterLabel AS from_label, a.ClusterLabel AS to_label, count(*) AS customers
FROM prior_segments p FULL JOIN assigned a ON p.CustomerID = a.CustomerID
GROUP BY ALL"""


def segment_assignment_history(spark: SparkSession, data_dir: str, run_at: dt.datetime = RUN_AT) -> DataFrame:
    """Merge today's labels into the per-customer label history.

    The history table is kept as numbered versions under the job folder;
    a merge reads the newest version (or starts from the previous scoring
    run) and writes the next one, so a failed merge never damages the last
    good history. Merging again with the same ``run_at`` yields the same
    rows.
    """
    root = os.path.join(job_dir(spark, "segment_assignment_history", data_dir), "history")
    labelled, model = scored_customers(spark, data_dir)
    versions = _history_versions(spark, root)
    if versions:
        base = spark.read.parquet(os.path.join(root, f"v={versions[-1]}"))
    else:
        base = history.history_from_prior(read_table(spark, data_dir, "prior_segments"))
    merged = history.merge_history(base, labelled, model.version, run_at)
    next_version = (versions[-1] + 1) if versions else 0
    return write_and_read(merged.select(*history.HISTORY_COLUMNS), os.path.join(root, f"v={next_version}"))


def _history_versions(spark: SparkSession, root: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    found = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        done = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
        if name.startswith("v=") and fs.exists(done):
            found.append(int(name[2:]))
    return sorted(found)


SEGMENT_ASSIGNMENT_HISTORY_SQL = f"""WITH {ASSIGN_CTE_SQL},
cur AS (SELECT CustomerID, (SELECT v FROM scaler) AS cv, ClusterLabel AS cl FROM assigned),
prior AS (SELECT CustomerID, model_version, ClusterLabel, CAST(scored_at AS TIMESTAMP) AS valid_from FROM prior_segments),
j AS (SELECT coalesce(p.CustomerID, c.CustomerID) AS CustomerID, p.model_version, p.ClusterLabel, p.valid_from, c.cv, c.cl
      FROM prior p FULL JOIN cur c ON p.CustomerID = c.CustomerID),
out AS (
  SELECT CustomerID, model_version, ClusterLabel, valid_from,
    CASE WHEN cl IS NOT NULL AND model_version = cv AND ClusterLabel = cl THEN NULL ELSE TIMESTAMP '2024-12-09 03:00:00' END AS valid_to
  FROM j WHERE valid_from IS NOT NULL
  UNION ALL
  SELECT CustomerID, cv, cl, TIMESTAMP '2024-12-09 03:00:00', NULL
  FROM j WHERE cl IS NOT NULL AND (valid_from IS NULL OR NOT (model_version = cv AND ClusterLabel = cl))
)
SELECT CustomerID, CAST(model_version AS INTEGER) AS model_version, CAST(ClusterLabel AS INTEGER) AS ClusterLabel,
  valid_from, valid_to, valid_to IS NULL AS is_current FROM out"""


def monthly_segment_sizes(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Segment sizes at the start of each month, scoring each RFM snapshot."""
    model = model_in_force(spark, data_dir)
    snapshots = rfm.rfm_snapshots(invoice_lines(spark, data_dir), rfm.month_starts(year))
    labelled = _label_snapshots(snapshots, model)
    return labelled.groupBy("as_of", "ClusterLabel").agg(F.count(F.lit(1)).alias("customers"))


def _label_snapshots(snapshots: DataFrame, model: SegmentModel) -> DataFrame:
    best = model.nearest(model.customer_z())
    return snapshots.select("as_of", best["label"].alias("ClusterLabel"))


# Scores every monthly snapshot with the model in force (ties to the lower label).
MONTHLY_LABELLED_CTE_SQL = (
    PRICED_LINES_SQL
    + """,
snap AS ("""
    + " UNION ALL ".join(
        f"""
  SELECT TIMESTAMP '2024-{m:02d}-01 00:00:00' AS as_of, CustomerID,
    CAST(date_diff('day', CAST(max(NewInvoiceDate) AS DATE), DATE '2024-{m:02d}-01') AS DOUBLE) AS R,
    CAST(count(DISTINCT InvoiceNo) AS DOUBLE) AS F,
    CASE WHEN round(sum(Total_Price), 2) = 0 THEN 0.0 ELSE round(sum(Total_Price), 2) END AS M
  FROM priced WHERE NewInvoiceDate < TIMESTAMP '2024-{m:02d}-01 00:00:00' GROUP BY CustomerID"""
        for m in range(1, 13)
    )
    + """),
model AS (SELECT * FROM segment_centres WHERE model_version = (SELECT max(model_version) FROM segment_centres)),
scaler AS (SELECT any_value(feature_means) AS fm, any_value(feature_stds) AS fs FROM model),
zc AS (
  SELECT as_of, CustomerID, R, F, M,
    CASE WHEN fs[1] = 0 THEN 0.0 ELSE (R - fm[1]) / fs[1] END AS zr,
    CASE WHEN fs[2] = 0 THEN 0.0 ELSE (F - fm[2]) / fs[2] END AS zf,
    CASE WHEN fs[3] = 0 THEN 0.0 ELSE (M - fm[3]) / fs[3] END AS zm
  FROM snap, scaler
),
ranked AS (
  SELECT as_of, CustomerID, R, F, M, cluster_label, row_number() OVER (PARTITION BY as_of, CustomerID ORDER BY
    (zr - centre[1]) * (zr - centre[1]) + (zf - centre[2]) * (zf - centre[2]) + (zm - centre[3]) * (zm - centre[3]), cluster_label) AS pick
  FROM zc, model
),
labelled_snap AS (SELECT as_of, CustomerID, R, F, M, CAST(cluster_label AS INTEGER) AS ClusterLabel FROM ranked WHERE pick = 1)"""
)

MONTHLY_SEGMENT_SIZES_SQL = (
    f"WITH {MONTHLY_LABELLED_CTE_SQL} SELECT as_of, ClusterLabel, count(*) AS customers FROM labelled_snap GROUP BY ALL"
)


def segment_rfm_trends(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Per segment and month start: size, mean R, F, M and their change since the month before.

    Every monthly RFM snapshot is scored with the model in force, so a
    segment's means can be followed as its members age, buy and spend; a
    drift here is a reason to retrain. A change is null when the segment
    had no members a month earlier. The per-month table has at most
    12 x k rows, so the month-on-month window over it is tiny.
    """
    model = model_in_force(spark, data_dir)
    snapshots = rfm.rfm_snapshots(invoice_lines(spark, data_dir), rfm.month_starts(year))
    best = model.nearest(model.customer_z())
    labelled = snapshots.select("as_of", "Recency", "Frequency", "Monetary", best["label"].alias("ClusterLabel"))
    return segments.monthly_trends(labelled)


SEGMENT_RFM_TRENDS_SQL = f"""WITH {MONTHLY_LABELLED_CTE_SQL},
monthly AS (
  SELECT as_of, ClusterLabel, count(*) AS customers, avg(R) AS avg_recency, avg(F) AS avg_frequency, avg(M) AS avg_monetary
  FROM labelled_snap GROUP BY ALL
)
SELECT m.as_of, m.ClusterLabel, m.customers, m.avg_recency, m.avg_frequency, m.avg_monetary,
  m.avg_recency - p.avg_recency AS recency_change,
  m.avg_frequency - p.avg_frequency AS frequency_change,
  m.avg_monetary - p.avg_monetary AS monetary_change
FROM monthly m LEFT JOIN monthly p ON p.ClusterLabel = m.ClusterLabel AND p.as_of = m.as_of - INTERVAL 1 MONTH"""


def customer_value_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers ranked by monetary value within their segment, with their decile.

    ``value_position`` 1 is the segment's top spender (ties broken by the
    lower CustomerID, no value last); decile 1 holds the top tenth, as
    ``ntile(10)`` numbers it. Positions are computed without sending a
    segment to one task (see ``ranking.positions_within``).
    """
    labelled, _ = scored_customers(spark, data_dir)
    order = [F.col("Monetary").desc_nulls_last(), F.col(CUSTOMER_ID).asc()]
    placed = ranking.positions_within(labelled, "ClusterLabel", order, keep=materialise)
    return placed.select(
        "ClusterLabel",
        CUSTOMER_ID,
        "Recency",
        "Frequency",
        "Monetary",
        F.col("position").alias("value_position"),
        ranking.tile(F.col("position"), F.col("group_rows"), 10).alias("decile"),
        F.col("group_rows").alias("segment_customers"),
    )


CUSTOMER_VALUE_DECILES_SQL = f"""WITH {ASSIGN_CTE_SQL}
SELECT ClusterLabel, CustomerID, Recency, Frequency, Monetary,
  row_number() OVER w AS value_position,
  CAST(ntile(10) OVER w AS INTEGER) AS decile,
  count(*) OVER (PARTITION BY ClusterLabel) AS segment_customers
FROM assigned
WINDOW w AS (PARTITION BY ClusterLabel ORDER BY Monetary DESC NULLS LAST, CustomerID)"""


def country_mix_per_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and customers per canonical country within each segment of the model in force.

    Counts every line of a labelled customer that names a country (as the
    product counts do); ``Unspecified`` is kept as typed. ``line_share`` is
    the country's part of the segment's lines.
    """
    labelled, _ = scored_customers(spark, data_dir)
    return segments.country_mix(invoice_lines(spark, data_dir), labelled, keep=materialise)


COUNTRY_MIX_PER_SEGMENT_SQL = rf"""WITH {ASSIGN_CTE_SQL},
spelled AS (
  SELECT CustomerID, trim(regexp_replace(Country, '[\t\n\x0B\f\r ]+', ' ', 'g')) AS spelling
  FROM invoice_lines WHERE Country IS NOT NULL
),
spellings AS (SELECT spelling, count(*) AS n FROM spelled GROUP BY spelling),
canonical AS (
  SELECT country_key, spelling AS Country FROM (
    SELECT upper(spelling) AS country_key, spelling,
      row_number() OVER (PARTITION BY upper(spelling) ORDER BY n DESC, spelling) AS pick
    FROM spellings
  ) WHERE pick = 1
),
mix AS (
  SELECT a.ClusterLabel, c.Country, count(*) AS lines, count(DISTINCT s.CustomerID) AS customers
  FROM spelled s JOIN assigned a ON s.CustomerID = a.CustomerID JOIN canonical c ON c.country_key = upper(s.spelling)
  GROUP BY ALL
)
SELECT ClusterLabel, Country, lines, customers, lines / sum(lines) OVER (PARTITION BY ClusterLabel) AS line_share FROM mix"""


def segment_at_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer line with the segment its customer was in at the time of the purchase.

    Each stored model labels the customers as they stood when it was trained;
    a line takes the label of the latest model trained at or before its date.
    """
    lines = invoice_lines(spark, data_dir)
    versions: dict[int, list] = {}
    for row in read_table(spark, data_dir, "segment_centres").collect():
        versions.setdefault(row["model_version"], []).append(row)
    models = [model_from_rows(rows) for rows in versions.values()]
    snapshots = materialise(rfm.rfm_snapshots(lines, sorted({model.trained_at for model in models})))
    dated = rfm.with_invoice_date(lines.where(F.col(CUSTOMER_ID).isNotNull()))
    return history.label_at_purchase(dated, history.labels_by_version(snapshots, models), models)
