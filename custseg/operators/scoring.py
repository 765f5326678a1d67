"""Applying a stored model: distances, fit and drift between versions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custseg.operators.model import SegmentModel, features_of, score
from custseg.schema import CUSTOMER_ID

LABEL = "ClusterLabel"


def centre_distances(rfm: DataFrame, model: SegmentModel) -> DataFrame:
    """Distance from every customer to every centre, ranked per customer.

    The k distances are built as one array per customer and exploded, so the
    rows per customer are generated in place; the rank window is partitioned
    by customer and holds only k rows each.
    """
    features_of(model)
    z = model.customer_z()
    pairs = F.array(
        *[F.struct(d2.alias("d2"), F.lit(int(j)).alias("label")) for j, d2 in model.distances(z)]
    )
    sorted_pairs = F.array_sort(pairs)
    ranked = rfm.select(CUSTOMER_ID, F.posexplode(sorted_pairs).alias("pos", "p"))
    return ranked.select(
        CUSTOMER_ID,
        F.col("p.label").alias(LABEL),
        F.sqrt("p.d2").alias("distance"),
        (F.col("pos") + 1).cast("int").alias("rank"),
    )


def cost_breakdown(rfm: DataFrame, model: SegmentModel) -> DataFrame:
    """Members, squared-distance cost and mean/max distance per label.

    Labels without customers appear with zero members and cost. One global
    aggregate with a conditional sum per label: no shuffle of customers.
    """
    scored = score(rfm, model).select(LABEL, "d2")
    aggs = []
    for j in model.labels:
        member = F.col(LABEL) == j
        aggs += [
            F.count(F.when(member, F.lit(1))).alias(f"n{j}"),
            F.sum(F.when(member, F.col("d2"))).alias(f"c{j}"),
            F.sum(F.when(member, F.sqrt("d2"))).alias(f"s{j}"),
            F.max(F.when(member, F.sqrt("d2"))).alias(f"m{j}"),
        ]
    wide = scored.agg(*aggs)
    rows = [
        F.struct(
            F.lit(int(j)).alias(LABEL),
            F.col(f"n{j}").alias("customers"),
            F.coalesce(F.col(f"c{j}"), F.lit(0.0)).alias("cost"),
            (F.col(f"s{j}") / F.col(f"n{j}")).alias("mean_distance"),
            F.col(f"m{j}").alias("max_distance"),
        )
        for j in model.labels
    ]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def total_cost(rfm: DataFrame, model: SegmentModel) -> DataFrame:
    scored = score(rfm, model)
    return scored.agg(
        F.lit(model.version).cast("int").alias("model_version"),
        F.count(F.lit(1)).alias("customers"),
        F.coalesce(F.sum("d2"), F.lit(0.0)).alias("cost"),
    )


def centre_table(centres: DataFrame) -> DataFrame:
    """Centres in standardised and raw units, one row per stored centre."""
    z = [F.col("centre")[i] for i in range(3)]
    raw = [z[i] * F.col("feature_stds")[i] + F.col("feature_means")[i] for i in range(3)]
    return centres.select(
        "model_version",
        "cluster_label",
        "k",
        "trained_at",
        z[0].alias("z_recency"),
        z[1].alias("z_frequency"),
        z[2].alias("z_monetary"),
        raw[0].alias("raw_recency"),
        raw[1].alias("raw_frequency"),
        raw[2].alias("raw_monetary"),
    )


def version_drift(centres: DataFrame) -> DataFrame:
    """Match each centre of version v to the nearest centre of version v - 1.

    Distances are between raw-unit centres, scaled by version v's deviations.
    The stored model table holds a few centres per version; the pairing is an
    equi-join on (v, v - 1), never a cartesian product, and the nearest
    previous centre is chosen with a min over structs (ties to lower label).
    """
    raw = F.transform(
        F.arrays_zip("centre", "feature_stds", "feature_means"),
        lambda t: t["centre"] * t["feature_stds"] + t["feature_means"],
    )
    cur = centres.select(
        "model_version", "cluster_label", "k", raw.alias("raw"), F.col("feature_stds").alias("stds")
    )
    prev = centres.select(
        (F.col("model_version") + 1).alias("model_version"),
        F.col("cluster_label").alias("prev_label"),
        F.col("k").alias("prev_k"),
        raw.alias("prev_raw"),
    )
    pairs = cur.join(prev, "model_version", "inner")
    diff = F.zip_with(
        F.arrays_zip("raw", "prev_raw"),
        F.col("stds"),
        lambda p, s: F.when(s == 0, F.lit(0.0)).otherwise((p["raw"] - p["prev_raw"]) / s),
    )
    dist = F.sqrt(F.aggregate(diff, F.lit(0.0), lambda acc, x: acc + x * x))
    scored = pairs.select(
        "model_version", "cluster_label", "k", "prev_k", "prev_label", dist.alias("distance")
    )
    best = scored.groupBy("model_version", "cluster_label").agg(
        F.min(F.struct("distance", "prev_label")).alias("b"),
        F.first("k").alias("k"),
        F.first("prev_k").alias("prev_k"),
    )
    return best.select(
        "model_version",
        "cluster_label",
        F.col("b.prev_label").alias("prev_label"),
        F.col("b.distance").alias("distance"),
        (F.col("k") != F.col("prev_k")).alias("k_changed"),
    )
