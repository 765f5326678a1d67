"""Validation, cleaning and de-duplication of raw invoice lines."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custseg.functions.dates import parse_day_first
from custseg.schema import (
    INVOICE_DATE,
    INVOICE_NO,
    LINE_COLUMNS,
    LOADED_AT,
    SOURCE_COLUMNS,
    UNIT_PRICE,
)


def is_missing(column: str) -> Column:
    """Null, or NaN for the price column."""
    c = F.col(column)
    if column == UNIT_PRICE:
        return c.isNull() | F.isnan(c)
    return c.isNull()


def is_complete(columns: Sequence[str] = SOURCE_COLUMNS) -> Column:
    """True when every one of ``columns`` has a value (empty text counts as a value)."""
    checks = [F.col(c).isNotNull() for c in columns]
    if UNIT_PRICE in columns:
        checks.append(~F.isnan(F.col(UNIT_PRICE)))
    return reduce(lambda a, b: a & b, checks)


def drop_incomplete(lines: DataFrame, columns: Sequence[str] = SOURCE_COLUMNS) -> DataFrame:
    """Keep lines with a value in all of ``columns`` (all eight of the source); repeats stay.

    Written as plain ``IS NOT NULL`` predicates so that they reach the
    Parquet scan as pushed filters.
    """
    return lines.where(is_complete(columns))


def with_quarantine_reason(lines: DataFrame) -> DataFrame:
    """Add ``reason``: ``incomplete``, then ``bad_date``, else null (valid)."""
    incomplete = reduce(lambda a, b: a | b, [is_missing(c) for c in SOURCE_COLUMNS])
    bad_date = parse_day_first(F.col(INVOICE_DATE)).isNull()
    reason = F.when(incomplete, F.lit("incomplete")).when(bad_date, F.lit("bad_date"))
    return lines.withColumn("reason", reason)


def dedupe_lines(lines: DataFrame) -> DataFrame:
    """One row per group of copies (equal in the eight source columns).

    Null matches null in grouping. LoadedAt is the first arrival and
    ``copies`` the group size. The aggregate is partially combined before
    the shuffle, so exact repeats collapse map-side.
    """
    return lines.groupBy(*SOURCE_COLUMNS).agg(
        F.min(LOADED_AT).alias(LOADED_AT), F.count(F.lit(1)).alias("copies")
    ).select(*LINE_COLUMNS, "copies")


def lines_in_force(deliveries: DataFrame) -> DataFrame:
    """Each line (source file and line number) as its latest delivery has it.

    Equal lines under different numbers are different purchases and all stay.
    """
    latest = F.max_by(F.struct(*SOURCE_COLUMNS), "delivered_at").alias("line")
    return deliveries.groupBy("source_file", "line_no").agg(latest).select("source_file", "line_no", "line.*")


QUALITY_MEASURES = (
    ["lines"]
    + [f"null_{c}" for c in SOURCE_COLUMNS]
    + [
        "incomplete_lines",
        "unparsed_dates",
        "exact_repeats",
        "redeliveries",
        "cancellation_lines",
        "non_positive_price",
    ]
)


def quality_report(lines: DataFrame) -> DataFrame:
    """Data-quality counts, one row per measure, from a single aggregation.

    Lines are first grouped by their eight source columns (one shuffle, with
    map-side combining); every per-row measure is a function of those
    columns, so it is carried as a count per group. Distinct nine-column rows
    per group come from the distinct LoadedAt values (plus one for a null).
    """
    date_bad = F.col(INVOICE_DATE).isNotNull() & parse_day_first(F.col(INVOICE_DATE)).isNull()
    groups = lines.groupBy(*SOURCE_COLUMNS).agg(
        F.count(F.lit(1)).alias("n"),
        (F.count_distinct(LOADED_AT) + F.max(F.col(LOADED_AT).isNull().cast("int"))).alias("n9"),
    )

    def rows_where(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, F.col("n"))), F.lit(0)).cast("long")

    incomplete = reduce(lambda a, b: a | b, [is_missing(c) for c in SOURCE_COLUMNS])
    values = {
        "lines": F.coalesce(F.sum("n"), F.lit(0)).cast("long"),
        **{f"null_{c}": rows_where(is_missing(c)) for c in SOURCE_COLUMNS},
        "incomplete_lines": rows_where(incomplete),
        "unparsed_dates": rows_where(date_bad),
        "exact_repeats": (F.coalesce(F.sum("n"), F.lit(0)) - F.coalesce(F.sum("n9"), F.lit(0))).cast("long"),
        "redeliveries": (F.coalesce(F.sum("n9"), F.lit(0)) - F.count(F.lit(1))).cast("long"),
        "cancellation_lines": rows_where(F.col(INVOICE_NO).startswith("C")),
        "non_positive_price": rows_where(F.col(UNIT_PRICE) <= 0),
    }
    wide = groups.agg(*[values[m].alias(m) for m in QUALITY_MEASURES])
    stacked = ", ".join(f"'{m}', `{m}`" for m in QUALITY_MEASURES)
    return wide.selectExpr(f"stack({len(QUALITY_MEASURES)}, {stacked}) as (measure, value)")

