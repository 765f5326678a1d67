"""Path-based readers, the CSV sink and the SQL surface."""

import datetime as dt
import gzip

import pytest

from custseg.plans import segment_sql, stored_model_jobs
from custseg.schema import LINE_SCHEMA
from custseg.sources import delimited, readers
from tests.oracle import rows_of

# Invented lines with the values a CSV round trip tends to lose.
ODD_LINES = [
    ("007", " A ", 'say "hi", ok', 1, "", 1.5, None, None, dt.datetime(2024, 1, 2, 3, 4, 5, 123456)),
    ("C1", "", "two\nlines", None, None, None, 5, "UK", dt.datetime(2024, 1, 2)),
    ("C1", "", "two\nlines", None, None, None, 5, "UK", dt.datetime(2024, 1, 2)),
    ("X", "été", "café", -3, "1/1/24 0:00", float("nan"), 9, "", dt.datetime(2024, 1, 3)),
]


def test_csv_round_trip_keeps_every_value(spark, tmp_path):
    df = spark.createDataFrame(ODD_LINES, LINE_SCHEMA)
    path = str(tmp_path / "snap")
    delimited.write_csv(df, path)
    delimited.write_csv(df, path)
    back = delimited.read_csv(spark, path, LINE_SCHEMA)
    assert rows_of(back) == rows_of(df)


def test_sql_surface_equals_dataframe_form(spark, small_dir):
    got = segment_sql.recommend_product_sql(spark, small_dir)
    want = stored_model_jobs.recommend_product_stored_model(spark, small_dir)
    assert rows_of(got) == rows_of(want)
    best = want.first()
    products = segment_sql.segment_products(spark, best["ClusterLabel"]).first()
    assert (products["Description"], products["count"]) == (best["Description"], best["count"])


def test_snapshot_parquet_and_csv_agree(spark, small_dir):
    from custseg.plans import line_jobs

    assert rows_of(line_jobs.snapshot_raw_lines_csv(spark, small_dir)) == rows_of(
        line_jobs.snapshot_raw_lines(spark, small_dir)
    )


def test_large_tables_go_to_many_csv_files(spark, tmp_path, monkeypatch):
    """One task reads a whole file, so no file grows with the table."""
    monkeypatch.setattr(delimited, "RECORDS_PER_FILE", 10)
    df = spark.range(35).selectExpr("id", "'a\nb' as text").coalesce(1)
    delimited.write_csv(df, str(tmp_path / "csv"))
    assert len(list((tmp_path / "csv").glob("*.csv"))) == 4
    assert sorted(delimited.read_csv(spark, str(tmp_path / "csv"), df.schema).collect()) == sorted(df.collect())
