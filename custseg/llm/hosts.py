"""Judge web addresses by fixed rules and by the reputation of their hosts.

Reputation is the share of good pages among a host's labelled ones. Few labels say little, so a
host's share is shrunk towards that of its registered domain, the domain's towards its suffix, and
the suffix's towards all hosts. How strongly follows from how much groups of each level differ.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Host and path prefix, and what holds for addresses that fit; the longest rule that fits wins.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
#: A host is allowed if its share of good pages is at least this, with a margin of so many deviations.
LEAST_GOOD, MARGIN = 0.5, 1.0
LEVELS = ("suffix", "domain", "host")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What follows the first `://`: the host, A-Z in lower case, and the path. Both are empty
    for a null address or one without `://`."""
    parts = r"^(?s:.*?)://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, parts, 1), UPPER, LOWER), F.regexp_extract(url, parts, 2)


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule for the host or a domain above it whose path begins the given one."""
    found = []
    for rule in sorted(rules, key=len, reverse=True):
        domain, _, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(f"/{rest}")
        found.append(F.when(fits, F.lit(rule)))
    return F.coalesce(*found, F.lit(None).cast("string"))


def with_levels(rows: DataFrame) -> DataFrame:
    """The registered domain (last two labels) and the suffix (last label) of column `host`."""
    return rows.withColumns({"domain": F.substring_index("host", ".", -2), "suffix": F.substring_index("host", ".", -1)})


def spread(groups: DataFrame) -> float:
    """How many labelled pages the prior of a level weighs, from `good`, `pages` and `prior`: few if
    its groups differ more than chance explains, many if they do not."""
    noise = F.col("prior") * (1 - F.col("prior"))
    excess = F.sum(F.pow(F.col("good") - F.col("pages") * F.col("prior"), 2) - F.col("pages") * noise)
    row = groups.agg(excess.alias("excess"), F.sum(F.col("pages") * (F.col("pages") - 1) * noise).alias("most")).first()
    alike = (row["excess"] or 0.0) / row["most"] if row["most"] else 0.0
    return 1 / min(max(alike, 0.001), 0.5) - 1


def reputations(hosts: DataFrame, outcomes: DataFrame) -> DataFrame:
    """`host`, `share`, `deviation` for each different host of `hosts`, from `outcomes`: `host` and
    `good` (0 or 1). Hosts without labelled pages have what their domain or suffix suggests."""
    counts = outcomes.where("good is not null").groupBy("host").agg(F.sum("good").alias("good"), F.count("good").alias("pages"))
    counts = with_levels(hosts.select("host").distinct().join(counts, "host", "left").fillna(0, ["good", "pages"]))
    total = counts.agg(F.sum("good").alias("good"), F.sum("pages").alias("pages")).first()
    start = ((total["good"] or 0) + 1) / ((total["pages"] or 0) + 2)
    known, above = None, None
    for level in LEVELS:
        names = LEVELS[: LEVELS.index(level) + 1]
        groups = counts.groupBy(*names).agg(F.sum("good").alias("good"), F.sum("pages").alias("pages"))
        if known is None:
            groups = groups.withColumn("prior", F.lit(start))
        else:
            groups = groups.join(known.select(*above, F.col("share").alias("prior")), list(above))
        weight = spread(groups)
        share = (F.col("good") + weight * F.col("prior")) / (F.col("pages") + weight)
        deviation = F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("pages") + weight + 1))
        known, above = groups.withColumn("share", share).withColumn("deviation", deviation), names
    return known.select("host", "share", "deviation")


def judge(pages: DataFrame, outcomes: DataFrame, key: str = "page_id", url: str = "url", rules: dict[str, str] = RULES) -> DataFrame:
    """`key`, `host`, `path`, `rule`, `verdict` and `share` for every page.

    `outcomes` has labelled pages: `host`, `good` (0 or 1; null is left out). Without any, hosts are
    judged by an even prior. Pages without a host share the empty one. Rows that repeat are judged
    one by one. Other columns are not used.
    """
    host, path = host_and_path(F.col(url))
    pages = pages.select(F.col(key).alias("page"), host.alias("host"), path.alias("path"))
    rule = fitting_rule(F.col("host"), F.col("path"), rules)
    said = reduce(lambda rest, name: F.when(F.col("rule") == name, rules[name]).otherwise(rest), rules, F.lit(None))
    good = F.col("share") - MARGIN * F.col("deviation") >= LEAST_GOOD
    return (
        pages.join(reputations(pages, outcomes), "host")
        .withColumn("rule", rule)
        .withColumn("verdict", F.coalesce(said, F.when(good, "allow").otherwise("block")))
        .select(F.col("page").alias(key), "host", "path", "rule", "verdict", "share")
    )
