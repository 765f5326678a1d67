"""Approximate jobs stay within their stated error."""

import math

from pyspark.sql import functions as F

from custseg.plans import approx_jobs, rfm_jobs, stored_model_jobs
from tests.oracle import rows_of


def test_frequency_estimates(spark, sf_dir):
    est = approx_jobs.approx_customer_frequency(spark, sf_dir)
    exact = rfm_jobs.customer_frequency(spark, sf_dir)
    joined = est.join(exact, "CustomerID", "full")
    row = joined.agg(
        F.count("frequency_estimate").alias("est"),
        F.count("Frequency").alias("exact"),
        F.count("*").alias("all"),
        F.avg((F.abs(F.col("frequency_estimate") - F.col("Frequency")) <= 0.05 * F.col("Frequency")).cast("double")).alias("close"),
        F.min("frequency_estimate").alias("lowest"),
    ).first()
    assert row["est"] == row["exact"] == row["all"]
    assert row["close"] >= 0.95 and row["lowest"] >= 1


def test_quantiles_within_rank_error(spark, sf_dir):
    got = approx_jobs.approx_rfm_quantiles(spark, sf_dir).collect()
    rfm = rfm_jobs.customer_rfm(spark, sf_dir).collect()
    by_feature = {}
    for r in got:
        by_feature.setdefault(r["feature"], []).append((r["q"], r["value"]))
    for feature, pairs in by_feature.items():
        values = sorted(float(r[feature]) for r in rfm if r[feature] is not None)
        n = len(values)
        previous = -math.inf
        for q, value in sorted(pairs):
            assert value >= previous
            previous = value
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(values) if v == value]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n + 1e-9


def test_top_products_match_exact_counts(spark, sf_dir):
    approx = approx_jobs.approx_top_products(spark, sf_dir)
    exact = stored_model_jobs.top_products_per_segment(spark, sf_dir)
    assert sorted(map(tuple, approx.collect())) == sorted(map(tuple, exact.collect()))


def test_sampled_profile_estimates_sizes(spark, sf_dir):
    from custseg.operators import approx

    sampled = approx_jobs.sampled_segment_profile(spark, sf_dir)
    labelled, _ = stored_model_jobs.scored_customers(spark, sf_dir)
    fraction, seed = approx_jobs.SAMPLE_FRACTION, approx_jobs.SAMPLE_SEED
    same_customers = labelled.where(approx.in_customer_sample(F.col("CustomerID"), fraction, seed))
    brute = approx.sampled_profile(same_customers, fraction)
    assert rows_of(sampled) == rows_of(brute)
    total = labelled.count()
    estimate = sum(r["est_customers"] for r in sampled.collect())
    assert abs(estimate - total) <= 0.5 * total
