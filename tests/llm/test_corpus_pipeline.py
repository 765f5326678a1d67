"""All stages of the corpus pipeline over a few odd rows, made up for this test."""

import random

import pytest

import corpus_pipeline
from custseg.sources.tables import read_table

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
INSULT = "blockhead"  # made up for the test


def passage(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    shared, item = passage(1, 60), passage(2, 30)
    texts = {
        1: None,
        2: "",
        3: passage(3, 90),
        4: passage(3, 90),
        5: passage(3, 90) + " more",
        6: passage(6, 70) + " " + shared,
        7: shared + " " + passage(7, 70),
        8: passage(8, 40) + " " + item + " " + passage(9, 40),
        9: passage(10, 20_000),
    }
    learned = {i: passage(i, 40) + (f" {INSULT} {i}" if i % 2 else "") for i in range(100, 180)}
    rows = [(i, text, None if i % 3 else "en", "made up", 7) for i, text in (texts | learned).items()]
    spark.createDataFrame([*rows, rows[2]], DOCS).write.parquet(str(folder / "documents.parquet"))
    labels = [(i, 1, i % 2) for i in learned]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(folder / "labels.parquet"))
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(str(folder / "benchmark.parquet"))
    return str(folder), texts, learned, shared


def test_stages(spark, tables):
    folder, texts, learned, shared = tables
    docs, kept = read_table(spark, folder, "documents"), {}
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, folder)
        assert name == "tokens" or result.columns == docs.columns
        docs = spark.createDataFrame(result.collect(), result.schema)
        kept[name] = {r["doc_id"]: r for r in docs.collect()}
    clean = {i for i in learned if i % 2 == 0}
    assert set(kept["toxicity"]) == set(texts) | clean
    assert set(kept["near_copies"]) == (set(texts) - {4, 5}) | clean
    cut = kept["repeated_passages"]
    assert set(cut) == set(kept["near_copies"])
    assert shared not in cut[6]["text"] + cut[7]["text"] and cut[6]["text"] == passage(6, 70) and cut[1]["text"] is None
    assert set(kept["benchmark"]) == set(cut) - {8}
    assert set(kept["tokens"]) == set(kept["benchmark"])
    assert all(r["intact"] for r in kept["tokens"].values())
    assert kept["tokens"][1]["n_tokens"] == kept["tokens"][2]["n_tokens"] == 0


def test_empty_tables(spark, tables, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        read_table(spark, tables[0], name).limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
