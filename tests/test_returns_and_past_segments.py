"""Returned units and past segments, against plain Python."""

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from custseg.operators import rfm
from custseg.operators.model import model_from_rows, score
from custseg.operators.returns import match_returns, stock_entries
from custseg.plans import line_jobs, stored_model_jobs
from custseg.schema import LINE_SCHEMA
from custseg.sources.tables import invoice_lines, read_table


def made_up_lines() -> list[tuple]:
    rng = random.Random(3)
    loaded = dt.datetime(2024, 6, 1)
    rows = []
    for _ in range(900):
        units = rng.choice([1, 2, 3, 9, -1, -2, -3, -4, 0])
        date = rng.choice([f"{rng.randint(1, 9)}/1/2024 9:0{rng.randint(0, 2)}"] * 20 + ["unknown", None])
        invoice = f"{'C' if units < 0 else ''}{rng.randint(1, 12)}"
        rows.append((invoice, rng.choice("ABC"), "x", units, date, 1.0, rng.choice([1, 2, 3, 4, None]), "UK", loaded))
    return rows


def first_in_first_out(rows: list[tuple]) -> Counter:
    stock: dict[tuple, Counter] = {}
    for invoice, code, _, units, date, _, customer, *_ in rows:
        if customer is not None and date not in (None, "unknown") and units:
            at = dt.datetime.strptime(date, "%d/%m/%Y %H:%M")
            stock.setdefault((customer, code), Counter())[units < 0, at, invoice] += abs(units)
    found: Counter = Counter()
    for key, entries in stock.items():
        left = {(at, invoice): n for (back, at, invoice), n in sorted(entries.items()) if not back}
        for (_, at, invoice), units in sorted(item for item in entries.items() if item[0][0]):
            for _ in range(units):
                sale = next((s for s, n in left.items() if n and s[0] <= at), (None, None))
                if sale[0]:
                    left[sale] -= 1
                found[(*key, invoice, at, sale[1], sale[0])] += 1
    return found


def test_returns_take_the_oldest_units(spark):
    rows = made_up_lines()
    got = match_returns(stock_entries(spark.createDataFrame(rows, LINE_SCHEMA))).collect()
    assert {tuple(r)[:6]: r["units"] for r in got} == first_in_first_out(rows)
    assert len(got) == len({tuple(r)[:6] for r in got})


def test_all_returned_units_are_accounted_for(spark, small_dir):
    back = stock_entries(invoice_lines(spark, small_dir)).where("returned").agg(F.sum("units")).first()[0]
    assert line_jobs.match_returns(spark, small_dir).agg(F.sum("units")).first()[0] == back > 0


def test_lines_get_the_label_of_their_time(spark, small_dir):
    versions: dict = {}
    for row in read_table(spark, small_dir, "segment_centres").collect():
        versions.setdefault(row["model_version"], []).append(row)
    models = [*map(model_from_rows, versions.values())]
    lines = invoice_lines(spark, small_dir)
    labels = {
        (r["CustomerID"], m.version): r["ClusterLabel"]
        for m in models
        for r in score(rfm.customer_rfm_as_of(lines, m.trained_at), m).collect()
    }
    got = stored_model_jobs.segment_at_purchase(spark, small_dir)
    assert got.columns == [*lines.columns, "NewInvoiceDate", "model_version", "ClusterLabel"]
    rows = got.collect()
    assert len(rows) == lines.where("CustomerID is not null").count()
    for row in rows:
        date = row["NewInvoiceDate"]
        valid = [(m.trained_at, m.version) for m in models if date is not None and m.trained_at <= date]
        version = max(valid)[1] if valid else None
        assert (row["model_version"], row["ClusterLabel"]) == (version, labels.get((row["CustomerID"], version)))
    assert len({row["model_version"] for row in rows}) > 2


def test_no_row_reads_the_rest_of_its_product(spark, small_dir):
    """A frame that ends with its group is gone through anew for every row."""
    plan = match_returns(stock_entries(invoice_lines(spark, small_dir)))._jdf.queryExecution().analyzed().toString()
    assert "unboundedpreceding" in plan.lower()
    assert "unboundedfollowing" not in plan.lower()
