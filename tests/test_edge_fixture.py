"""A ten-line invented export that exercises every cleaning and ranking rule."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from custseg.operators import cleaning, rfm, segments
from custseg.schema import LINE_SCHEMA

T0 = dt.datetime(2011, 3, 12, 8, 0)

# Invented rows: day-first dates, a return, a month-first date, a null
# customer, a null description, an exact repeat and a null country.
ROWS = [
    ("1001", "A", "MUG", 2, "1/3/11 8:26", 1.25, 1, "UK", T0),
    ("1001", "B", "LAMP", 1, "1/3/11 8:26", 10.4, 1, "UK", T0),
    ("1002", "A", "MUG", 1, "09/03/11 23:59", 1.25, 1, "UK", T0),
    ("C1003", "A", "MUG", -2, "10/3/11 0:01", 1.25, 2, "France", T0),
    ("1004", "B", "LAMP", 1, "3/13/11 9:00", 10.4, 3, "UK", T0),
    ("1005", "B", "LAMP", 5, "20/3/11 9:00", 10.4, None, "UK", T0),
    ("1006", "C", None, 1, "15/3/11 9:00", 4.0, 1, "UK", T0),
    ("1007", "D", '7" FRAME, RED', 1, "5/3/2011 12:00", 0.4, 4, "Spain", T0),
    ("1007", "D", '7" FRAME, RED', 1, "5/3/2011 12:00", 0.4, 4, "Spain", T0),
    ("1008", "B", "LAMP", 1, "2/3/11 9:00", 10.4, 1, None, T0),
]


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame(ROWS, LINE_SCHEMA)


def test_seven_lines_survive_cleaning(lines):
    assert cleaning.drop_incomplete(lines).count() == 7


def test_anchor_ignores_dropped_lines(lines):
    anchor = rfm.latest_invoice(rfm.priced_lines(lines)).first()["anchor"]
    assert anchor == dt.datetime(2011, 3, 10, 0, 1)


def test_rfm_values(lines):
    got = {r["CustomerID"]: tuple(r)[1:] for r in rfm.customer_rfm(lines).collect()}
    assert got == {1: (1, 2, 14.0), 2: (0, 1, -3.0), 3: (None, 1, 10.0), 4: (5, 1, 0.0)}


def test_fused_rfm_equals_joined_parts(lines):
    fused = rfm.customer_rfm(lines)
    joined = (
        rfm.customer_monetary(lines)
        .join(rfm.customer_frequency(lines), "CustomerID")
        .join(rfm.customer_recency(lines), "CustomerID")
        .select(*rfm.RFM_COLUMNS)
    )
    assert sorted(map(tuple, fused.collect()), key=str) == sorted(map(tuple, joined.collect()), key=str)


def test_recommendation_counts_raw_lines_and_breaks_ties_by_text(spark, lines):
    labels = spark.createDataFrame([(1, 0), (2, 1), (3, 2), (4, 1)], "CustomerID long, ClusterLabel int")
    labelled = rfm.customer_rfm(lines).join(labels, "CustomerID")
    valued = segments.with_total_value(segments.segment_profile(labelled))
    values = {r["ClusterLabel"]: r["Total_Value"] for r in valued.collect()}
    assert values[0] == pytest.approx(28.0) and values[1] == pytest.approx(-3.75) and values[2] is None
    best = segments.recommend(valued, lines, labels).collect()
    assert [(r["ClusterLabel"], r["Description"], r["count"]) for r in best] == [(0, "LAMP", 2)]


def test_unparsed_dates_are_counted(lines):
    dated, observation = rfm.observe_unparsed(rfm.with_invoice_date(lines))
    dated.count()
    assert observation.get["unparsed_dates"] == 1


@pytest.mark.parametrize(
    "text,expected",
    [
        ("5/3/2024 9:07", dt.datetime(2024, 3, 5, 9, 7)),
        ("31/12/24 23:59", dt.datetime(2024, 12, 31, 23, 59)),
        ("29/2/2024 0:00", dt.datetime(2024, 2, 29, 0, 0)),
        ("29/2/2023 0:00", None),
        ("3/13/2024 9:00", None),
        (" 5/3/2024 9:07", None),
        ("5/3/2024 9:7", None),
        ("5/3/2024 24:00", None),
        ("5/3/2024 9:60", None),
        ("2024-05-02 13:05:00", None),
        ("", None),
        (None, None),
    ],
)
def test_day_first_parsing(spark, text, expected):
    df = spark.createDataFrame([(text,)], "InvoiceDate string")
    got = rfm.with_invoice_date(df).select(F.col("NewInvoiceDate")).first()[0]
    assert got == expected


def test_quarantine_and_clean_tables_split_every_line(spark, small_dir):
    from custseg.plans import line_jobs
    from custseg.sources.tables import invoice_lines

    quarantine = line_jobs.quarantine_invalid_lines(spark, small_dir)
    clean = line_jobs.clean_lines_table(spark, small_dir)
    total = invoice_lines(spark, small_dir).count()
    assert quarantine.count() + clean.count() == total
    assert rfm.with_invoice_date(clean).where(F.col("NewInvoiceDate").isNull()).count() == 0
    assert cleaning.drop_incomplete(clean).count() == clean.count()


def test_clean_and_quarantined_lines_have_their_own_tables(spark, small_dir):
    from custseg.plans import line_jobs
    from custseg.sources.tables import invoice_lines

    bad = line_jobs.quarantine_invalid_lines(spark, small_dir)
    clean = line_jobs.clean_lines_table(spark, small_dir)
    folders = [{os.path.dirname(file) for file in table.inputFiles()} for table in (bad, clean)]
    assert [[os.path.basename(folder) for folder in found] for found in folders] == [["quarantined"], ["clean"]]
    assert bad.count() + clean.count() == invoice_lines(spark, small_dir).count()
