"""Jobs that judge a model before and after it goes into use."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custseg.operators import kmeans, rfm
from custseg.operators.model import SegmentModel, score
from custseg.operators.separation import silhouette
from custseg.plans.rfm_jobs import AS_OF, CUSTOMER_RFM_AS_OF_SQL, ZSCORES_CTE_SQL
from custseg.plans.sql_common import CUSTOMER_RFM_CTE_SQL
from custseg.plans.stored_model_jobs import ASSIGN_STORED_SEGMENTS_SQL, current_rfm, model_in_force
from custseg.plans.training_jobs import K, TrainingOptions, finish, fitted_model, lloyd_sql, next_version, prepare, scale
from custseg.schema import CUSTOMER_ID
from custseg.sources import model_store
from custseg.sources.tables import invoice_lines, job_dir, write_and_read


def backtest_saved_model(
    spark: SparkSession, data_dir: str, cut_off: dt.datetime = AS_OF, on_invalid: str = "skip"
) -> DataFrame:
    """Train on the history before ``cut_off``, then see who changed segment since.

    Today's customers are scored by the model as it was saved and read back,
    with its own scaler and its policy for missing features.
    """
    folder = job_dir(spark, "backtest_saved_model", data_dir)
    store = os.path.join(folder, "model")
    version = next_version(spark, store)
    model_store.invalidate(spark, store, version)
    history = rfm.customer_rfm_as_of(invoice_lines(spark, data_dir), cut_off).select(*rfm.RFM_COLUMNS)
    history = write_and_read(history, os.path.join(folder, "rfm"))
    run = scale(history, folder, TrainingOptions(on_invalid=on_invalid))
    finish(spark, run, kmeans.fit_lloyd(run.z, run.z_columns, run.options.k), version)
    run.z.unpersist()

    today = current_rfm(spark, data_dir)
    now = score(today, model_store.model_in_force(spark, store)).select(CUSTOMER_ID, F.col("ClusterLabel").alias("now_label"))
    then = spark.read.parquet(os.path.join(folder, "labels")).select(CUSTOMER_ID, F.col("ClusterLabel").alias("then_label"))
    both = today.select(CUSTOMER_ID).join(then, CUSTOMER_ID, "left").join(now, CUSTOMER_ID, "left")
    return both.select(CUSTOMER_ID, "then_label", "now_label", (F.col("then_label") != F.col("now_label")).alias("moved"))


BACKTEST_SAVED_MODEL_SQL = f"""WITH {CUSTOMER_RFM_CTE_SQL},
earlier AS ({CUSTOMER_RFM_AS_OF_SQL}),
stats AS (
  SELECT avg(Recency) AS mr, avg(Frequency) AS mf, avg(Monetary) AS mm, coalesce(stddev_samp(Recency), 0) AS sr,
    coalesce(stddev_samp(Frequency), 0) AS sf, coalesce(stddev_samp(Monetary), 0) AS sm
  FROM earlier
),
both_times AS (SELECT 'then' AS era, * EXCLUDE (as_of) FROM earlier UNION ALL SELECT 'now', * FROM rfm WHERE Recency IS NOT NULL),
scaled AS (
  SELECT era, CustomerID, CASE WHEN sr = 0 THEN 0.0 ELSE (Recency - mr) / sr END AS z_recency,
    CASE WHEN sf = 0 THEN 0.0 ELSE (Frequency - mf) / sf END AS z_frequency,
    CASE WHEN sm = 0 THEN 0.0 ELSE (Monetary - mm) / sm END AS z_monetary
  FROM both_times, stats
),
z AS (SELECT * EXCLUDE (era) FROM scaled WHERE era = 'then'),
{lloyd_sql(K)},
today AS (
  SELECT CustomerID, label FROM scaled, k_c{kmeans.ROUNDS} WHERE era = 'now'
  QUALIFY row_number() OVER (
    PARTITION BY CustomerID ORDER BY (z_recency - cr) ** 2 + (z_frequency - cf) ** 2 + (z_monetary - cm) ** 2, label
  ) = 1
)
SELECT rfm.CustomerID, k_final.label AS then_label, today.label AS now_label, k_final.label <> today.label AS moved
FROM rfm LEFT JOIN k_final USING (CustomerID) LEFT JOIN today ON today.CustomerID = rfm.CustomerID"""


def promotions(spark: SparkSession, data_dir: str) -> str:
    """The model store that promotions write to."""
    return os.path.join(job_dir(spark, "promote_better_model", data_dir), "model")


def model_in_use(spark: SparkSession, data_dir: str) -> SegmentModel:
    """The last promoted model, unless ``segment_centres`` has a later version."""
    stored = model_in_force(spark, data_dir)
    promoted = model_store.model_in_force(spark, promotions(spark, data_dir))
    return stored if promoted is None or promoted.version < stored.version else promoted


def assign_promoted_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every current customer with the model in use after the last promotion."""
    model = model_in_use(spark, data_dir)
    return score(current_rfm(spark, data_dir), model).withColumn("model_version", F.lit(int(model.version)))


def promote_better_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain, and put the new model in use only if it separates today's customers better.

    Both models are judged on the same standardised features. A winner is
    saved with its labels under a version of its own, and is what the next run
    compares with; a loser leaves no trace in the store. Earlier versions stay.
    """
    folder = job_dir(spark, "promote_better_model", data_dir)
    stored = model_in_use(spark, data_dir)
    version = next_version(spark, promotions(spark, data_dir), stored.version)
    run = prepare(spark, invoice_lines(spark, data_dir), os.path.join(folder, "candidate"))
    new = fitted_model(run, kmeans.fit_lloyd(run.z, run.z_columns, K), version)
    candidates = {"stored": stored, "new": new}
    found = {name: silhouette(score(run.rfm, m).join(run.z, CUSTOMER_ID), run.z_columns) for name, m in candidates.items()}
    run.z.unpersist()
    winner = "new" if found["new"][1] > found["stored"][1] else "stored"
    if winner == "new":
        labels = score(run.rfm, new).select(CUSTOMER_ID, "ClusterLabel")
        labels.write.mode("overwrite").parquet(os.path.join(folder, "labels", f"model_version={new.version}"))
        model_store.commit(spark, promotions(spark, data_dir), new)
    rows = [(name, int(m.version), *found[name], name == winner) for name, m in candidates.items()]
    return spark.createDataFrame(
        rows, "candidate string, model_version int, segments int, silhouette double, in_force boolean"
    )


PROMOTE_BETTER_MODEL_SQL = f"""WITH {ZSCORES_CTE_SQL},
{lloyd_sql(K)},
labels AS (
  SELECT 'stored' AS candidate, CustomerID, ClusterLabel AS label FROM ({ASSIGN_STORED_SEGMENTS_SQL})
  UNION ALL SELECT 'new', CustomerID, label FROM k_final
),
points AS (SELECT * FROM labels JOIN z USING (CustomerID)),
distances AS (
  SELECT a.candidate, a.CustomerID, a.label = b.label AS own, b.label AS other,
    avg((a.z_recency - b.z_recency) ** 2 + (a.z_frequency - b.z_frequency) ** 2 + (a.z_monetary - b.z_monetary) ** 2) AS d
  FROM points a JOIN points b ON a.candidate = b.candidate AND a.CustomerID <> b.CustomerID GROUP BY ALL
),
compared AS (
  SELECT candidate, CustomerID, min(d) FILTER (WHERE own) AS a, min(d) FILTER (WHERE NOT own) AS b
  FROM distances GROUP BY ALL
),
judged AS (
  SELECT candidate, count(DISTINCT label) AS segments, avg(coalesce((b - a) / nullif(greatest(a, b), 0), 0)) AS silhouette
  FROM labels LEFT JOIN compared USING (candidate, CustomerID) GROUP BY candidate
),
wins AS (SELECT max(silhouette) FILTER (WHERE candidate = 'new') > max(silhouette) FILTER (WHERE candidate = 'stored') AS new FROM judged)
SELECT candidate, (SELECT max(model_version) FROM segment_centres) + CAST(candidate = 'new' AS INTEGER) AS model_version,
  segments, silhouette, (candidate = 'new') = wins.new AS in_force
FROM judged, wins"""
