"""The segment model: scaler statistics plus k-means centres.

A model is small (k centres of a few coordinates), so it lives on the driver
as plain numbers and is applied to customers as column expressions. It is
stored as a k-row table, one row per centre, with the feature names, the
invalid-feature policy, the means and the deviations repeated on each row.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custseg.functions.vectors import nearest, squared_distance
from custseg.schema import CUSTOMER_ID, FEATURES, MODEL_SCHEMA

@dataclass
class SegmentModel:
    feature_names: list[str]
    means: list[float]
    stds: list[float]
    centres: list[list[float]]
    labels: list[int] = field(default_factory=list)
    members: list[int | None] = field(default_factory=list)
    on_invalid: str = "zero"
    version: int | None = None
    trained_at: dt.datetime | None = None

    def __post_init__(self):
        if not self.labels:
            self.labels = list(range(len(self.centres)))
        if not self.members:
            self.members = [None] * len(self.centres)

    @property
    def k(self) -> int:
        return len(self.centres)

    def raw_centres(self) -> list[list[float]]:
        return [[c * s + m for c, s, m in zip(centre, self.stds, self.means)] for centre in self.centres]

    def z_columns(self, raw: list[Column]) -> list[Column]:
        """Standardised coordinates of raw feature columns, zero fallback first."""
        invalid = raw[0].isNull()
        for c in raw[1:]:
            invalid = invalid | c.isNull()
        filled = [F.when(invalid, F.lit(0.0)).otherwise(c.cast("double")) for c in raw]
        return [
            F.lit(0.0) if not s else (c - F.lit(float(m))) / F.lit(float(s))
            for c, m, s in zip(filled, self.means, self.stds)
        ]

    def customer_z(self) -> list[Column]:
        """Standardised coordinates of the RFM columns named by the model."""
        return self.z_columns([F.col(name) for name in self.feature_names])

    def nearest(self, z: list[Column]) -> Column:
        return nearest(z, self.centres, self.labels)

    def distances(self, z: list[Column]) -> list[tuple[int, Column]]:
        return [(j, squared_distance(z, c)) for j, c in zip(self.labels, self.centres)]

    def to_rows(self) -> list[tuple]:
        return [
            (
                self.version,
                int(j),
                self.k,
                self.trained_at,
                list(self.feature_names),
                [float(x) for x in self.means],
                [float(x) for x in self.stds],
                [float(x) for x in c],
                None if n is None else int(n),
                self.on_invalid,
            )
            for j, c, n in zip(self.labels, self.centres, self.members)
        ]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.to_rows(), MODEL_SCHEMA)


def model_from_rows(rows) -> SegmentModel:
    rows = sorted(rows, key=lambda r: r["cluster_label"])
    if not rows:
        raise ValueError("the model has no centres")
    first = rows[0]
    return SegmentModel(
        feature_names=list(first["feature_names"]),
        means=list(first["feature_means"]),
        stds=list(first["feature_stds"]),
        centres=[list(r["centre"]) for r in rows],
        labels=[r["cluster_label"] for r in rows],
        members=[r["members"] for r in rows],
        on_invalid=first["on_invalid"],
        version=first["model_version"],
        trained_at=first["trained_at"],
    )


def complete_versions(centres: DataFrame) -> DataFrame:
    """Model versions whose rows hold every label 0..k-1 (copies allowed).

    A version that was only partly written has missing labels and does not
    count as a model.
    """
    per_version = centres.groupBy("model_version").agg(
        F.count_distinct("cluster_label").alias("labels"),
        F.min("k").alias("k"),
        F.max("k").alias("k_max"),
        F.min("cluster_label").alias("lo"),
        F.max("cluster_label").alias("hi"),
    )
    return per_version.where(
        (F.col("labels") == F.col("k"))
        & (F.col("k") == F.col("k_max"))
        & (F.col("lo") == 0)
        & (F.col("hi") == F.col("k") - 1)
    ).select("model_version")


def latest_version_rows(centres: DataFrame, require_complete: bool = False) -> DataFrame:
    """Rows of the highest model version (the model in force)."""
    source = centres
    if require_complete:
        source = centres.join(complete_versions(centres), "model_version", "left_semi")
    top = source.agg(F.max("model_version")).scalar()
    return source.where(F.col("model_version") == top).dropDuplicates(["model_version", "cluster_label"])


def load_model(centres: DataFrame, require_complete: bool = False) -> SegmentModel:
    """The model in force; its centres, one row each, become part of the scoring plan."""
    rows = latest_version_rows(centres, require_complete).collect()
    return model_from_rows(rows)


def features_of(model: SegmentModel) -> list[str]:
    unknown = [n for n in model.feature_names if n not in FEATURES]
    if unknown:
        raise ValueError(f"unknown feature names in the model: {unknown}")
    return model.feature_names


def valid_customers(rfm: DataFrame, model: SegmentModel) -> DataFrame:
    """The customers that the model's policy lets through when one of its features is missing.

    ``zero`` keeps them (they are scored as zeros), ``skip`` drops them and
    ``error`` fails the job.
    """
    missing = reduce(or_, [F.col(name).isNull() for name in features_of(model)])
    if model.on_invalid == "zero":
        return rfm
    if model.on_invalid == "skip":
        return rfm.where(~missing)
    if model.on_invalid == "error":
        return rfm.where(F.when(missing, F.raise_error(F.lit("a customer has a missing feature"))).otherwise(F.lit(True)))
    raise ValueError(f"unknown on_invalid policy: {model.on_invalid}")


def score(rfm: DataFrame, model: SegmentModel) -> DataFrame:
    """Add ``ClusterLabel`` and ``d2`` (squared distance to its centre)."""
    rfm = valid_customers(rfm, model)
    best = model.nearest(model.customer_z())
    return rfm.withColumn("_best", best).select(
        *rfm.columns,
        F.col("_best.label").alias("ClusterLabel"),
        F.col("_best.d2").alias("d2"),
    )


def assign_segments(rfm: DataFrame, model: SegmentModel) -> DataFrame:
    return score(rfm, model).select(CUSTOMER_ID, "Recency", "Frequency", "Monetary", "ClusterLabel")
