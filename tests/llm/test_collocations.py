"""Phrases against brute force, on texts made up for these tests."""

import random
import re
from collections import Counter

import numpy as np

from custseg.llm import collocations
from custseg.llm.phrase_automaton import Automaton

DOCS = "text string, lang string, phrase string, n string"


def texts() -> list[tuple[str | None, str | None]]:
    rng = random.Random(6)
    words = ["der", "Hund", "läuft", "weg", "ÉTÉ", "x\x0cy", "a　b", "'", "-", "to", "be"]
    rows = [(None, "de"), ("", None), (" \t\n", "fr"), ("to be. or\tto be", None)]
    for i in range(60):
        parts = rng.choices(words, k=rng.randint(1, 80))
        text = "".join(word + rng.choice([" ", "  ", "\t", ", ", "\n"][: rng.choice([1, 5])]) for word in parts)
        rows.append((text + "nicht ohne meinen Hund! ", rng.choice(["de", "en", None, "und"])))
    return rows


def brute_force(rows: list, occurrences: int, best: int) -> dict:
    counts: dict[str, Counter] = {}
    for text, lang in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda c: c[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            own.update(tuple(words[i : i + size]) for size in range(1, 6) for i in range(len(words) - size + 1))
    found = {}
    for lang, own in counts.items():
        n = sum(times for phrase, times in own.items() if len(phrase) == 1)
        candidates = [p for p, times in own.items() if len(p) > 1 and times >= occurrences]
        inside = {p[i:j] for p in candidates for i in range(6) for j in range(i + 2, len(p) + 1) if j - i < len(p) and own[p[i:j]] <= own[p]}
        rows = []
        for p in set(candidates) - inside:
            score, _, left, right = min((1000 * own[p] * n // (own[p[:k]] * own[p[k:]]), k, own[p[:k]], own[p[k:]]) for k in range(1, len(p)))
            rows.append((-score, -own[p], " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:best], 1):
            found[lang, rank] = (phrase.decode(), -a, left, right, n, -score)
    return found


def check(docs, **limits) -> None:
    got = collocations.collocations(docs, **limits).collect()
    found = {(r["lang"], r["rank"]): (r["phrase"], r["a"], r["l"], r["r"], r["n"], r["score"]) for r in got}
    assert found == brute_force(texts(), limits["occurrences"], limits["best"]) and len(found) == len(got)


def test_collocations_equal_brute_force(spark, monkeypatch):
    docs = spark.createDataFrame([(*row, "x", "y") for row in texts()], DOCS).repartition(3)
    check(docs, occurrences=4, best=30)
    monkeypatch.setattr(collocations, "TEXT_BYTES", 300)
    monkeypatch.setattr(collocations, "RANGE_BYTES", 200)
    monkeypatch.setattr(collocations, "LOOKED_UP", 50)
    check(docs, occurrences=2, best=1000)
    monkeypatch.setattr(collocations, "FAN_OUT", 7)
    check(docs, occurrences=3, best=1000)
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_automata_keep_their_sequences():
    rng = np.random.default_rng(1)
    rows = rng.integers(0, 4, (200, 4)).astype(np.int32)
    rows[np.arange(4) >= rng.integers(1, 5, 200)[:, None]] = -1
    weights = rng.integers(1, 100_000, 200)
    automaton = Automaton.from_bytes(Automaton.build(rows, weights, np.zeros(200, np.int64)).to_bytes())
    want = Counter()
    for row, weight in zip(rows.tolist(), weights.tolist(), strict=True):
        want[tuple(row)] += weight
    kept, times = automaton.rows()
    assert dict(zip(map(tuple, kept.tolist()), times.tolist(), strict=True)) == want
    begins = [sum(w for r, w in want.items() if r[: sum(i >= 0 for i in row)] == tuple(i for i in row if i >= 0)) for row in rows.tolist()]
    assert automaton.weights(rows).tolist() == begins
