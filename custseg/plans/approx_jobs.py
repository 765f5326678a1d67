"""Approximate and sampled reports for very large histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custseg.operators import approx, cleaning, rfm, segments
from custseg.operators.model import assign_segments
from custseg.plans.stored_model_jobs import model_in_force, scored_customers
from custseg.sources.tables import invoice_lines

SAMPLE_FRACTION = 0.2
SAMPLE_SEED = 7


def approx_customer_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct invoices per customer, estimated in one bounded-memory pass."""
    return approx.approx_frequency(cleaning.drop_incomplete(invoice_lines(spark, data_dir)))


def approx_rfm_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate deciles of recency, frequency and monetary value."""
    return approx.approx_quantiles(rfm.customer_rfm(invoice_lines(spark, data_dir)))


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most frequent products per segment of the model in force, estimated in one pass over the lines."""
    labelled, _ = scored_customers(spark, data_dir)
    return approx.top_products(segments.label_lines(invoice_lines(spark, data_dir), labelled))


def sampled_segment_profile(spark: SparkSession, data_dir: str, fraction: float = SAMPLE_FRACTION,
                            seed: int = SAMPLE_SEED) -> DataFrame:
    """Segment profile under the model in force, estimated from a sample of customers.

    Only the sampled customers' lines are aggregated (the sample filter sits
    before the shuffle); the Recency anchor is still the latest invoice of
    all lines, a global maximum with no shuffle.
    """
    lines = invoice_lines(spark, data_dir)
    anchor = rfm.latest_invoice(rfm.priced_lines(lines)).scalar()
    sampled = rfm.priced_lines(lines).where(approx.in_customer_sample(F.col("CustomerID"), fraction, seed))
    customers = rfm.rfm_from_activity(rfm.customer_activity(sampled), anchor)
    labelled = assign_segments(customers, model_in_force(spark, data_dir))
    return approx.sampled_profile(labelled, fraction).orderBy(F.col("ClusterLabel"))
