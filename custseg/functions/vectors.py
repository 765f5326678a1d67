"""Distance expressions for scoring customers against k-means centres.

Centres are few (k of them) and are passed as Python floats, so every
distance is a plain arithmetic expression compiled into the same
whole-stage-codegen stage as the scan; no join with the centres is needed.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def squared_distance(coords: Sequence[Column], centre: Sequence[float]) -> Column:
    terms = [(c - F.lit(float(v))) * (c - F.lit(float(v))) for c, v in zip(coords, centre)]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def nearest(coords: Sequence[Column], centres: Sequence[Sequence[float]], labels: Sequence[int] | None = None) -> Column:
    """Struct(d2, label) of the nearest centre; ties go to the lower label."""
    labels = list(range(len(centres))) if labels is None else list(labels)
    pairs = [
        F.struct(squared_distance(coords, c).alias("d2"), F.lit(int(j)).alias("label"))
        for c, j in sorted(zip(centres, labels), key=lambda p: p[1])
    ]
    if len(pairs) == 1:
        return pairs[0]
    return F.least(*pairs)
