"""The next product to offer each customer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from custseg.functions.text import normalise_description
from custseg.operators.segments import LABEL
from custseg.schema import CUSTOMER_ID, DESCRIPTION


def products_bought(lines: DataFrame, labelled: DataFrame) -> DataFrame:
    """Lines per labelled customer and product (the normalised description)."""
    counts = (
        lines.where(F.col(CUSTOMER_ID).isNotNull() & F.col(DESCRIPTION).isNotNull())
        .groupBy(CUSTOMER_ID, normalise_description(F.col(DESCRIPTION)).alias("product"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return counts.join(labelled.select(CUSTOMER_ID, LABEL), CUSTOMER_ID)


def next_products(bought: DataFrame, labelled: DataFrame) -> DataFrame:
    """Each customer's most popular product of their segment that they have not bought.

    Products are numbered by popularity within a segment. A customer who has
    bought the first p of them, but not the next, is offered number p + 1, so
    no customer is ever paired with the whole catalogue. Ties in popularity
    go to the smaller text; who has bought everything gets no row.
    """
    by_count = Window.partitionBy(LABEL).orderBy(F.col("count").desc(), "product")
    popular = (
        bought.groupBy(LABEL, "product")
        .agg(F.sum("n").cast("long").alias("count"))
        .withColumn("place", F.row_number().over(by_count))
    )
    own = bought.join(popular.select(LABEL, "product", "place"), [LABEL, "product"])
    nth = F.row_number().over(Window.partitionBy(CUSTOMER_ID).orderBy("place"))
    unbroken = own.select(CUSTOMER_ID, (F.col("place") == nth).cast("int").alias("follows"))
    offered = unbroken.groupBy(CUSTOMER_ID).agg((F.sum("follows") + 1).alias("place"))
    customers = labelled.select(CUSTOMER_ID, LABEL).join(offered, CUSTOMER_ID, "left").fillna(1, ["place"])
    return customers.join(popular, [LABEL, "place"]).select(CUSTOMER_ID, LABEL, "product", "count")
