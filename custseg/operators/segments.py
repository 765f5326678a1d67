"""Segment profiles, values and product recommendations.

Product counts are pre-aggregated per (customer, description) before the
lines meet the customer labels. That shuffle is keyed on both columns, so a
customer with a third of all lines is spread over many tasks, and the join
with the labels then sees at most one row per product for that customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from custseg.functions.text import country_spelling
from custseg.schema import COUNTRY, CUSTOMER_ID, DESCRIPTION

LABEL = "ClusterLabel"


def segment_profile(labelled: DataFrame) -> DataFrame:
    """Size and mean R, F and M per label; each mean skips its own nulls."""
    return labelled.groupBy(LABEL).agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("Recency").alias("avg_recency"),
        F.avg("Frequency").alias("avg_frequency"),
        F.avg("Monetary").alias("avg_monetary"),
    )


def with_total_value(profile: DataFrame) -> DataFrame:
    """Total_Value = mean recency x mean frequency x mean monetary value."""
    return profile.withColumn(
        "Total_Value", F.col("avg_recency") * F.col("avg_frequency") * F.col("avg_monetary")
    )


def segment_value(profile: DataFrame) -> DataFrame:
    """Valued segments with a distinct ``value_rank`` (nulls last, ties to lower label).

    The window has one row per segment, so it is tiny whatever the data size.
    """
    valued = with_total_value(profile)
    order = Window.orderBy(F.col("Total_Value").desc_nulls_last(), F.col(LABEL).asc())
    return valued.withColumn("value_rank", F.row_number().over(order))


def best_segment(valued: DataFrame) -> DataFrame:
    """At most one row: the label with the largest non-null Total_Value."""
    return (
        valued.where(F.col("Total_Value").isNotNull())
        .orderBy(F.col("Total_Value").desc(), F.col(LABEL).asc())
        .select(LABEL, "Total_Value")
        .limit(1)
    )


def label_lines(lines: DataFrame, labels: DataFrame) -> DataFrame:
    """Attach each customer's label to all of their raw lines (inner join).

    Lines without a customer, or of customers without a label, drop out.
    Adaptive execution splits a skewed customer's partition of the join.
    """
    return lines.join(labels.select(CUSTOMER_ID, LABEL), CUSTOMER_ID, "inner")


def product_counts(lines: DataFrame, labels: DataFrame) -> DataFrame:
    """Lines per (label, exact description); null descriptions count 0.

    Counts lines, not units. Lines are reduced to (customer, description)
    counts before the join with the per-customer labels.
    """
    per_customer = lines.where(F.col(CUSTOMER_ID).isNotNull()).groupBy(CUSTOMER_ID, DESCRIPTION).agg(
        F.count(DESCRIPTION).alias("n")
    )
    joined = per_customer.join(labels.select(CUSTOMER_ID, LABEL), CUSTOMER_ID, "inner")
    return joined.groupBy(LABEL, DESCRIPTION).agg(F.sum("n").cast("long").alias("count"))


def top_products(counts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most counted descriptions per label, ties by description.

    ``row_number() <= n`` lets Spark insert a group limit before the shuffle,
    so each task forwards at most ``n`` rows per label.
    """
    order = Window.partitionBy(LABEL).orderBy(F.col("count").desc(), F.col(DESCRIPTION).asc())
    ranked = counts.where(F.col(DESCRIPTION).isNotNull()).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= n).select(LABEL, "rank", DESCRIPTION, "count")


def top_product_per_label(counts: DataFrame) -> DataFrame:
    """Rank-1 description per label as a plain aggregate (max count, then smallest text)."""
    best = counts.where(F.col(DESCRIPTION).isNotNull()).groupBy(LABEL).agg(
        F.min(F.struct((-F.col("count")).alias("neg"), F.col(DESCRIPTION).alias("d"))).alias("b")
    )
    return best.select(LABEL, F.col("b.d").alias(DESCRIPTION), (-F.col("b.neg")).alias("count"))


def recommend(valued: DataFrame, lines: DataFrame, labels: DataFrame) -> DataFrame:
    """Most frequent description among raw lines of the best segment.

    Only customers of the best label take part: lines of others are dropped
    by a semi-join before anything is counted. The best label is a one-row
    table.
    """
    best = best_segment(valued)
    members = labels.join(F.broadcast(best.select(LABEL)), LABEL, "left_semi")
    counts = product_counts(lines.join(members.select(CUSTOMER_ID), CUSTOMER_ID, "left_semi"), members)
    top = top_product_per_label(counts)
    return best.join(top, LABEL, "inner").select(LABEL, "Total_Value", DESCRIPTION, "count")


def monthly_trends(labelled_snapshots: DataFrame) -> DataFrame:
    """Size and mean R, F, M per (as_of, label), with the change since one month earlier.

    The change is null where the label had no members a month before.
    """
    monthly = labelled_snapshots.groupBy("as_of", LABEL).agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("Recency").alias("avg_recency"),
        F.avg("Frequency").alias("avg_frequency"),
        F.avg("Monetary").alias("avg_monetary"),
    )
    w = Window.partitionBy(LABEL).orderBy("as_of")
    previous = F.lag("as_of").over(w)
    follows = previous == F.col("as_of") - F.expr("INTERVAL 1 MONTH")
    changes = [
        F.when(follows, F.col(f"avg_{name}") - F.lag(f"avg_{name}").over(w)).alias(f"{name}_change")
        for name in ("recency", "frequency", "monetary")
    ]
    return monthly.select("as_of", LABEL, "customers", "avg_recency", "avg_frequency", "avg_monetary", *changes)


def country_mix(lines: DataFrame, labelled: DataFrame, keep=None) -> DataFrame:
    """Lines and customers per (label, canonical country), with each country's share of the label's lines.

    A country's canonical spelling is its most used trimmed spelling among
    those equal but for case (ties to the smaller text), counted over all
    lines with a country. Lines are first reduced to one row per
    (customer, spelling), combined map-side, so a customer with a large
    share of all lines adds a handful of rows; the spelling table is as
    small as the number of spellings. ``keep`` stores that reduced table
    once, as both the spelling counts and the mix read it.
    """
    per_customer = (
        lines.where(F.col(COUNTRY).isNotNull())
        .groupBy(CUSTOMER_ID, country_spelling(F.col(COUNTRY)).alias("spelling"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    if keep is not None:
        per_customer = keep(per_customer)
    spellings = per_customer.groupBy("spelling").agg(F.sum("n").alias("n"))
    canonical = spellings.groupBy(F.upper("spelling").alias("country_key")).agg(
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("spelling"))).alias("best")
    ).select("country_key", F.col("best.spelling").alias(COUNTRY))
    members = per_customer.join(labelled.select(CUSTOMER_ID, LABEL), CUSTOMER_ID)
    located = members.join(canonical, F.upper(members["spelling"]) == canonical["country_key"])
    per_customer_country = located.groupBy(LABEL, COUNTRY, CUSTOMER_ID).agg(F.sum("n").alias("n"))
    mix = per_customer_country.groupBy(LABEL, COUNTRY).agg(
        F.sum("n").cast("long").alias("lines"), F.count(F.lit(1)).alias("customers")
    )
    return mix.withColumn("line_share", F.col("lines") / F.sum("lines").over(Window.partitionBy(LABEL)))
