"""How many new customers come back in later months."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custseg.operators.rfm import NEW_INVOICE_DATE
from custseg.schema import CUSTOMER_ID


def months_apart(later: Column, earlier: Column) -> Column:
    """Calendar months from ``earlier`` to ``later``; days are ignored."""
    return (F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)


def cohort_activity(dated: DataFrame) -> DataFrame:
    """Active customers per cohort and months since; months without any are missing.

    A customer's months are gathered as a set, combined map-side, so one row
    per customer leaves the shuffle and its size is bounded by the months of
    history. Lines without a parsed date add no month.
    """
    month = F.trunc(F.col(NEW_INVOICE_DATE), "month")
    months = dated.groupBy(CUSTOMER_ID).agg(F.collect_set(month).alias("months"))
    active = months.select(F.array_min("months").alias("cohort"), F.explode("months").alias("month"))
    return active.groupBy("cohort", months_apart(F.col("month"), F.col("cohort")).alias("months_since")).agg(
        F.count(F.lit(1)).alias("active")
    )


def cohort_retention(activity: DataFrame) -> DataFrame:
    """Each cohort's size and share of active customers, for every month up to the latest.

    ``activity`` comes from ``cohort_activity``; it has a row per cohort and
    month at most and is read several times, so store it first.
    """
    last = activity.agg(F.max(F.add_months("cohort", F.col("months_since")))).scalar()
    cohorts = activity.where("months_since = 0").select("cohort", F.col("active").alias("customers"))
    months = F.explode(F.sequence(F.lit(0), months_apart(last, F.col("cohort"))))
    active = F.coalesce("active", F.lit(0).cast("long"))
    return (
        cohorts.withColumn("months_since", months)
        .join(activity, ["cohort", "months_since"], "left")
        .select("cohort", "months_since", "customers", active.alias("active"), (active / F.col("customers")).alias("retention"))
    )
