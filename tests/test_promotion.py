"""What happens after a better model has been promoted."""

import os

from pyspark.sql import functions as F

from custseg.plans import model_review_jobs as jobs
from custseg.sources.tables import read_table


def test_a_promoted_model_takes_effect(spark, small_dir, tmp_path):
    folder = str(tmp_path)
    read_table(spark, small_dir, "invoice_lines").write.parquet(os.path.join(folder, "invoice_lines.parquet"))
    # A model with a single segment, which separates nobody.
    poor = read_table(spark, small_dir, "segment_centres").where("model_version = 4 and cluster_label = 0").withColumn("k", F.lit(1))
    poor.write.parquet(os.path.join(folder, "segment_centres.parquet"))

    def run() -> dict:
        return {r["candidate"]: r for r in jobs.promote_better_model(spark, folder).collect()}

    first = run()
    assert (first["stored"]["model_version"], first["new"]["model_version"]) == (4, 5) and first["new"]["in_force"]
    labels = jobs.assign_promoted_segments(spark, folder)
    assert labels.agg(F.min("model_version"), F.max("model_version"), F.count_distinct("ClusterLabel")).first()[:2] == (5, 5)
    assert labels.select("ClusterLabel").distinct().count() == first["new"]["segments"] > 1
    second = run()
    assert (second["stored"]["model_version"], second["new"]["model_version"]) == (5, 6)
    assert second["stored"]["silhouette"] == first["new"]["silhouette"] and not second["new"]["in_force"]
    assert jobs.model_in_use(spark, folder).version == 5
