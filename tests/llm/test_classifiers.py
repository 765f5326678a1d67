"""Held-out accuracy of both classifiers on texts made up for these tests."""

import random

import pyarrow as pa
import pytest

from custseg.llm import quality_model, toxicity

INSULTS = ["blockhead", "numbskull"]  # made up for the test


def sample(seed: int, insult) -> tuple[pa.Table, list[int]]:
    rng = random.Random(seed)
    syllables = ["ta", "ri", "mo", "sel", "pun", "ge", "lo", "vi"]
    rows = []
    for i in range(300):
        words = ["".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(40)]
        if i % 3 == 0:
            words[rng.randrange(40)] = insult(rng.choice(INSULTS))
        rows.append({"text": " ".join(words), "label": int(i % 3 == 0)})
    return pa.Table.from_pylist(rows), [r["label"] for r in rows]


def test_toxicity_tolerates_inserted_characters():
    machine = toxicity.train(sample(1, str)[0], 1 / 3)
    for change in (str, " ".join, ".".join, lambda w: w[:4] + "x" + w[4:]):
        table, labels = sample(2, change)
        found = machine.score(table["text"].combine_chunks()) >= 0.7
        assert sum(f == bool(y) for f, y in zip(found, labels, strict=True)) >= 0.95 * len(labels)
    assert (machine.score(pa.array(["", None])) < 0.5).all()


def test_quality_learns_structure():
    def junk(table: pa.Table, labels: list[int]) -> pa.Table:
        texts = [t if y else t.replace(" ", " | ") for t, y in zip(table["text"].to_pylist(), labels, strict=True)]
        return pa.table({"text": texts, "label": labels})

    machine = quality_model.train(junk(*sample(3, str)), 1 / 3)
    table, labels = sample(4, str)
    scores = machine.score(junk(table, labels)["text"].combine_chunks())
    assert sum((s >= 0.5) == bool(y) for s, y in zip(scores, labels, strict=True)) >= 0.95 * len(labels)
    assert all(0 <= s <= 1 for s in machine.score(pa.array(["", None])))


def test_long_texts_score_alike_in_parts(monkeypatch):
    table, _ = sample(5, str)
    quality, toxic = (model.train(table, 1 / 3) for model in (quality_model, toxicity))
    long = pa.array([" ".join(table["text"].to_pylist()[:40]) + " i d i o t", "", None, "one"])
    whole = [quality.score(long), toxic.score(long)]
    monkeypatch.setattr(quality_model, "BLOCK", 100)
    monkeypatch.setattr(toxicity, "PART_CHARS", 50)
    assert quality.score(long) == pytest.approx(whole[0], abs=1e-9)
    assert toxic.score(long) == pytest.approx(whole[1], abs=1e-9)
