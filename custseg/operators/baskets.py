"""Which products are bought together."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custseg.schema import INVOICE_NO, QUANTITY, STOCK_CODE


def basket_products(lines: DataFrame) -> DataFrame:
    """The distinct products of each invoice; returns and lines without a product code do not count."""
    sold = F.col(INVOICE_NO).isNotNull() & F.col(STOCK_CODE).isNotNull() & (F.col(QUANTITY) > 0)
    return lines.where(sold).select(INVOICE_NO, STOCK_CODE).distinct()


def pair_rules(products: DataFrame, percent: int, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Both directions of every pair of products that at least ``percent`` per cent of all baskets hold.

    ``products`` is the stored result of ``basket_products``. Both products of
    a frequent pair are frequent themselves, so rare ones are removed before
    pairs are formed. A basket then holds at most 100 / ``percent`` times the
    average basket's products, however long the invoice is. ``keep`` stores the
    counts per product and per pair, which are read several times.
    """
    total = products.agg(F.count_distinct(INVOICE_NO)).first()[0]
    enough = F.lit(100) * F.col("baskets") >= F.lit(percent * total)
    single = keep(products.groupBy(STOCK_CODE).agg(F.count(F.lit(1)).alias("baskets")).where(enough))
    baskets = (
        products.join(single, STOCK_CODE, "left_semi").groupBy(INVOICE_NO).agg(F.collect_set(STOCK_CODE).alias("basket"))
    )
    later = F.filter("basket", lambda other: other > F.col("product"))
    pairs = (
        baskets.select("basket", F.explode("basket").alias("product"))
        .select("product", F.explode(later).alias("companion"))
        .groupBy("product", "companion")
        .agg(F.count(F.lit(1)).alias("baskets"))
        .where(enough)
    )
    pairs = keep(pairs)
    both = pairs.unionByName(pairs.select(F.col("companion").alias("product"), F.col("product").alias("companion"), "baskets"))
    of_product = single.select(F.col(STOCK_CODE).alias("product"), F.col("baskets").alias("with_product"))
    of_companion = single.select(F.col(STOCK_CODE).alias("companion"), F.col("baskets").alias("with_companion"))
    confidence = F.col("baskets") / F.col("with_product")
    return both.join(of_product, "product").join(of_companion, "companion").select(
        "product",
        "companion",
        "baskets",
        (F.col("baskets") / F.lit(total)).alias("support"),
        confidence.alias("confidence"),
        (confidence / (F.col("with_companion") / F.lit(total))).alias("lift"),
    )
