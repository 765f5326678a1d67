"""Damaged and unusual exports. All files are made up for these tests."""

import datetime as dt
import io
import zipfile

import pytest
from pyspark.sql import functions as F

from custseg.functions.dates import parse_day_first

HEADER = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
GOOD = "1,A,Mug,2,5/3/2024 9:07,1.5,7,UK"
MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"


def workbook(rows: str) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as file:
        file.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{rows}</sheetData></worksheet>')
    return out.getvalue()


def cells(*values: tuple[str, str]) -> str:
    return "".join(f'<c t="{kind}"><is><t>{v}</t></is><v>{v}</v></c>' for kind, v in values)


NAMES = "<row>" + cells(("inlineStr", "InvoiceNo"), ("inlineStr", "InvoiceDate"), ("inlineStr", "Quantity")) + "</row>"


def test_dates_match_as_a_whole_and_may_be_month_first(spark):
    rows = spark.createDataFrame([("5/3/2024 9:07",), ("5/3/2024 9:07\n",), ("3/25/2024 9:07",)], "t string")
    got = rows.select(parse_day_first(F.col("t")).alias("day"), parse_day_first(F.col("t"), month_first=True).alias("month"))
    assert [tuple(r) for r in got.collect()] == [
        (dt.datetime(2024, 3, 5, 9, 7), dt.datetime(2024, 5, 3, 9, 7)),
        (None, None),
        (None, dt.datetime(2024, 3, 25, 9, 7)),
    ]
