"""Invoice dates by the user's own patterns (texts made up for the test)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from custseg.functions.dates import DAY_FIRST, MONTH_FIRST, parse_dates

ISO = "yyyy-MM-dd HH:mm:ss"


def parsed(spark, texts, patterns):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    return [r[0] for r in rows.orderBy("i").select(parse_dates(F.col("t"), patterns)).collect()]


def test_first_pattern_that_fits_counts(spark):
    texts = ["5/3/2024 9:07", "3/25/24 9:07", "2024-03-10 02:30:15", "2024-02-30 10:00:00", "2024-03-10 02:30:60", "2024-03-10 02:30:15\n", "", None]
    found = [dt.datetime(2024, 3, 5, 9, 7), dt.datetime(2024, 3, 25, 9, 7), dt.datetime(2024, 3, 10, 2, 30, 15)]
    assert parsed(spark, texts, [DAY_FIRST, ISO, MONTH_FIRST]) == found + [None] * 5
    assert parsed(spark, texts[:1], [MONTH_FIRST, DAY_FIRST]) == [dt.datetime(2024, 5, 3, 9, 7)]


def test_patterns_need_every_part(spark):
    for pattern in ["yyyy-MM-dd", "yyyy-MM-dd HH:mm EEE", "d/d/yyyy HH:mm"]:
        with pytest.raises(ValueError, match="date pattern"):
            parse_dates(F.lit("x"), [pattern])
