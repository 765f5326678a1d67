"""Approximate answers for very large customer bases, in bounded memory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custseg.schema import CUSTOMER_ID, DESCRIPTION, FEATURES, INVOICE_NO

DECILES = [round(0.1 * i, 1) for i in range(1, 10)]


def approx_frequency(complete: DataFrame, lg_registers: int = 12) -> DataFrame:
    """Distinct invoices per customer estimated with HyperLogLog sketches.

    A sketch starts as a short list and grows to 2 ** ``lg_registers``
    registers at most, so customers with few invoices add little to the
    shuffle and memory per customer stays bounded. Repeated lines cannot
    raise a distinct count.
    """
    sketch = F.hll_sketch_agg(INVOICE_NO, F.lit(lg_registers))
    estimate = F.greatest(F.hll_sketch_estimate(sketch), F.lit(1)).cast("double")
    return complete.groupBy(CUSTOMER_ID).agg(estimate.alias("frequency_estimate"))


def approx_quantiles(rfm: DataFrame, quantiles: list[float] = DECILES, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of each feature (Greenwald-Khanna summaries).

    ``accuracy`` bounds the rank error by n / accuracy; every returned value
    is one of the feature's own values. One aggregate computes all features.
    """
    aggs = [F.percentile_approx(F.col(f).cast("double"), quantiles, accuracy).alias(f) for f in FEATURES]
    wide = rfm.agg(*aggs)
    rows = [
        F.struct(F.lit(f).alias("feature"), F.lit(q).alias("q"), F.col(f)[i].alias("value"))
        for f in FEATURES
        for i, q in enumerate(quantiles)
    ]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def top_products(labelled_lines: DataFrame, n: int = 10, tracked: int = 10_000) -> DataFrame:
    """The ``n`` most frequent descriptions per segment, from sketches of frequent items.

    A sketch keeps at most ``tracked`` counters, whatever the number of
    products and lines. An estimate is off by about 3.5 / ``tracked`` of the
    segment's described lines at most, and exact while all products fit.
    """
    found = labelled_lines.where(F.col(DESCRIPTION).isNotNull()).groupBy("ClusterLabel")
    found = found.agg(F.expr(f"approx_top_k({DESCRIPTION}, {int(tracked) // 10}, {int(tracked)})").alias("top"))
    # More than n are asked for, so that equal estimates can be ranked by description.
    ranked = F.array_sort(F.transform("top", lambda t: F.struct((-t["count"]).alias("less"), t["item"].alias("item"))))
    return found.select("ClusterLabel", F.posexplode(F.slice(ranked, 1, n)).alias("at", "t")).select(
        "ClusterLabel", (F.col("at") + 1).alias("rank"), F.col("t.item").alias(DESCRIPTION), (-F.col("t.less")).alias("est_count")
    )


def in_customer_sample(customer: Column, fraction: float, seed: int) -> Column:
    """Consistent Bernoulli sample of customers.

    A customer's id hashes to a number in [0, 1); the customer is in the
    sample when it is below ``fraction``. All lines of a customer fall on the
    same side, in every task and every run with the same seed, so the
    sampled customers' RFM values are exact.
    """
    bits = F.xxhash64(customer, F.lit(seed)).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))
    return (bits.cast("double") / F.lit(float(2**63))) < F.lit(float(fraction))


def sampled_profile(labelled: DataFrame, fraction: float) -> DataFrame:
    """Segment profile of sampled, labelled customers, scaled to the whole base.

    ``est_customers`` scales the sampled count by 1 / fraction; the means
    are sample means.
    """
    return labelled.groupBy("ClusterLabel").agg(
        F.count(F.lit(1)).alias("sampled_customers"),
        (F.count(F.lit(1)) / F.lit(fraction)).alias("est_customers"),
        F.avg("Recency").alias("avg_recency"),
        F.avg("Frequency").alias("avg_frequency"),
        F.avg("Monetary").alias("avg_monetary"),
    ).withColumn("fraction", F.lit(float(fraction)))
