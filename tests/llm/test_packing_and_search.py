"""Packing and ranked search against brute force, on rows made up for these tests."""

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from custseg.llm import packing, ranked_search
from custseg.llm.bin_completion import best_fit, fewest, plan_fillings

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


@pytest.fixture(scope="module")
def tokenizer() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def documents(seed: int, n: int) -> list[tuple[int, str | None]]:
    rng = random.Random(seed)
    words = ["Ein", "zwei,", "drei.", "\n", "l’été", "<|endoftext|>", "x1-y2", "É", "é", "　", "it's"]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(n)]
    return [*enumerate([None, "", " ", texts[0], texts[0], *texts, " ".join(rng.choices(words, k=3000))])]


def fewest_by_search(lengths: list[int], size: int) -> int:
    """The smallest number of sequences, by trying every place for every document."""
    lengths = sorted(lengths, reverse=True)

    def fits(at: int, rooms: list[int]) -> bool:
        if at == len(lengths):
            return True
        return any(fits(at + 1, [r - lengths[at] * (i == j) for j, r in enumerate(rooms)]) for i in {rooms.index(r) for r in rooms if r >= lengths[at]})

    return next(n for n in range(len(lengths) + 1) if fits(0, [size] * n))


def test_plans_are_as_small_as_possible():
    rng = random.Random(2)
    for _ in range(60):
        lengths = [rng.randint(3, 20) for _ in range(rng.randint(0, 11))]
        counts = np.bincount(lengths, minlength=21)[:21] if lengths else np.zeros(21, np.int64)
        plan = plan_fillings(counts)
        assert Counter(lengths) == sum((Counter({n: m * times for n, m in filling.items()}) for filling, times in plan), Counter())
        assert all(sum(n * m for n, m in filling.items()) <= 20 for filling, _ in plan)
        assert fewest(counts) <= sum(t for _, t in plan) == fewest_by_search(lengths, 20)


def test_plans_with_one_very_frequent_length():
    counts = np.random.default_rng(3).integers(0, 9, 513)
    counts[[0, 40]] = 0, 5000
    used = [sum(times for _, times in plan) for plan in (plan_fillings(counts), best_fit(counts))]
    assert fewest(counts) <= used[0] < used[1]
    assert used[0] <= 1.02 * fewest(counts)


def test_packed_documents(spark, tokenizer, monkeypatch):
    tokenizers = pytest.importorskip("tokenizers")
    monkeypatch.setattr(packing, "TEXT_BYTES", 500)
    monkeypatch.setattr(packing, "GROUP", 10)
    library = tokenizers.Tokenizer.from_str(tokenizer)
    rows = documents(1, 80)
    want = {i: [*library.encode(text or "", add_special_tokens=False).ids, 0] for i, text in rows}
    docs = spark.createDataFrame([(t, i, "x") for i, t in rows], "text string, doc_id long, length string").repartition(3)
    placed = packing.pack_documents(docs, tokenizer, size=128)
    got, ends = {}, {}
    for r in sorted(placed.collect(), key=lambda r: (r["doc_id"], r["piece"])):
        assert r["start"] == len(got.setdefault(r["doc_id"], [])) and r["length"] == len(r["token_ids"])
        assert r["ids_crc32"] == zlib.crc32(np.array(r["token_ids"], "<u4").tobytes())
        got[r["doc_id"]] += r["token_ids"]
        ends.setdefault(r["sequence_id"], []).append((r["offset"], r["offset"] + r["length"]))
    assert got == want
    for spans in map(sorted, ends.values()):
        assert [0, *(b for _, b in spans)] == [*(a for a, _ in spans), spans[-1][1]] and spans[-1][1] <= 128
    assert len(ends) <= 1 + fewest(np.bincount([r["length"] for r in placed.collect()], minlength=129))
    whole = packing.token_sequences(placed).collect()
    assert Counter(t for r in whole for t in r["token_ids"]) == Counter(t for ids in want.values() for t in ids)
    assert packing.pack_documents(docs.limit(0), tokenizer).count() == 0


def brute_force(docs: list[tuple[int, str | None]], items: list[tuple[int, str | None]], best: int) -> dict:
    def terms(text: str | None) -> list[str]:
        return TERM.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))

    counted = [(i, Counter(terms(text))) for i, text in docs if terms(text)]
    n, length = len(counted), sum(c.total() for _, c in counted)
    held = Counter(term for _, c in counted for term in c)
    found = {}
    for item, text in items:
        scores = []
        for i, c in counted:
            norm = 75 + 25 * c.total() * n // length
            parts = (
                math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * norm))
                for t in terms(text)
                if c[t]
            )
            scores.append((-sum(parts), i))
        found |= {(item, rank): (i, -s) for rank, (s, i) in enumerate(sorted(scores)[:best], 1) if s < 0}
    return found


def test_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "PLACES", 3)
    monkeypatch.setattr(ranked_search, "STEP", 2)
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", 60)
    docs = documents(5, 150)
    items = [(1, "drei EIN einmal"), (2, "été drei drei x1"), (3, None), (4, ""), (5, "nothing"), (6, "É é it zwei")]
    table = spark.createDataFrame([(t, i, 0) for i, t in docs], "text string, doc_id long, score int").repartition(4)
    queries = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    got = ranked_search.search(table, queries, best=7).collect()
    assert {(r["item_id"], r["rank"]): (r["doc_id"], r["score"]) for r in got} == brute_force(docs, items, 7)
    assert len(got) == len(brute_force(docs, items, 7))
    assert ranked_search.search(table.limit(0), queries).count() == ranked_search.search(table, queries.limit(0)).count() == 0
