"""How well the segments of a labelling are separated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custseg.functions.vectors import squared_distance


def silhouette(labelled: DataFrame, coordinates: list[str], label: str = "ClusterLabel") -> tuple[int, float | None]:
    """The number of segments with customers, and the mean silhouette over all customers.

    A customer's silhouette compares the mean squared distance to the others
    of its segment with that to the nearest other segment: 1 is well
    separated, below 0 is closer to another segment. It is 0 for a customer
    alone in its segment and where there is one segment only. The mean squared
    distance to a segment is the squared distance to its mean plus the
    segment's own spread, so no pairs of customers are formed.
    """
    x = [F.col(c) for c in coordinates]
    means = [F.avg(c).alias(f"mean{i}") for i, c in enumerate(coordinates)]
    spread = sum((F.var_pop(c) for c in coordinates), F.lit(0.0)).alias("spread")
    segments = labelled.groupBy(label).agg(F.count(F.lit(1)).alias("n"), spread, *means).collect()
    if not segments:
        return 0, None
    distances = [
        F.struct(
            F.lit(s[label]).alias("label"),
            (squared_distance(x, [s[f"mean{i}"] for i in range(len(x))]) + F.lit(s["spread"])).alias("mean"),
            F.lit(s["n"] / (s["n"] - 1) if s["n"] > 1 else None).cast("double").alias("without_itself"),
        )
        for s in segments
    ]
    to = F.array(*distances)
    own = F.filter(to, lambda s: s["label"] == F.col(label))[0]
    within = own["mean"] * own["without_itself"]
    nearest = F.array_min(F.transform(F.filter(to, lambda s: s["label"] != F.col(label)), lambda s: s["mean"]))
    score = (nearest - within) / F.nullif(F.greatest(within, nearest), F.lit(0.0))
    return len(segments), labelled.agg(F.avg(F.coalesce(score, F.lit(0.0)))).first()[0]
