"""Find insults with a subsequence kernel, also when letters are inserted or set apart.

Two words are alike if they share many sequences of three letters in order, where gaps count less
the longer they are. A support vector machine compares words with landmarks, words that are typical
of toxic texts (Nyström's method). Labels are known for whole texts only, so training alternates:
in each toxic text, the word that looks worst stands for it. As the kernel is a product of letter
triples, the trained machine is one weight per triple, and a text is scored in linear time.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

from custseg.llm.labelled import calibrated, chance

#: Labelled texts that are learned from, landmarks, and ordinary words to tell apart, at most.
TRAINING_TEXTS, LANDMARKS, ORDINARY = 4000, 160, 12_000
#: Weight of each letter that a sequence spans, and the letters it may span behind its first.
DECAY, SPAN = 0.6, 5
STEPS = [(a, b) for b in range(2, SPAN + 1) for a in range(1, b)]
#: Digits that are written for letters.
DIGITS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t"}
SKIP, TABLE = 255, 0x3000
#: Characters of a long text that are scored at a time, and white space between words of two letters or more.
PART_CHARS = 1 << 17
BETWEEN_WORDS = re.compile(r"(?<=[a-z]{2})\s(?=[a-z]{2})", re.IGNORECASE | re.ASCII)


@cache
def letter_codes() -> np.ndarray:
    """1 to 26 for the letters a to z, whatever their case and accents, 27 to 31 for others, 0 for
    white space and SKIP for what is no letter."""
    codes = np.full(TABLE + 1, 27, np.uint8)
    for point in range(TABLE):
        char = chr(point)
        base = DIGITS.get(char, unicodedata.normalize("NFKD", char)[0].lower())
        if "a" <= base <= "z":
            codes[point] = ord(base) - 96
        elif char.isspace():
            codes[point] = 0
        else:
            codes[point] = 27 + point % 5 if char.isalpha() else SKIP
    return codes


def parts(text: str) -> Iterator[str]:
    """A text in parts of about PART_CHARS characters, cut where no letters are set apart."""
    first = 0
    while len(text) - first > PART_CHARS and (cut := BETWEEN_WORDS.search(text, first + PART_CHARS)):
        yield text[first : cut.start()]
        first = cut.start()
    yield text[first:]


def letters(text: str) -> np.ndarray:
    """Letter codes of a text, with 0 behind every word. Letters set apart make one word."""
    points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    codes = letter_codes()[np.minimum(points, TABLE)]
    codes = np.concatenate([[0], codes[codes != SKIP], np.zeros(SPAN + 1)]).astype(np.uint8)
    codes = codes[np.append(True, (codes[1:] > 0) | (codes[:-1] > 0))]
    gaps = np.flatnonzero(codes == 0)
    single = np.diff(gaps) == 2
    apart = gaps[1:-1][single[:-1] & single[1:]]
    return np.concatenate([np.delete(codes, apart), np.zeros(SPAN + 1, np.uint8)])


def triples(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every letter and step: the triple that starts there (0 if it leaves the word), and the
    start and length of each word."""
    gaps = np.flatnonzero(codes == 0)
    n = len(codes) - SPAN
    room = gaps[np.searchsorted(gaps, np.arange(n))] - np.arange(n)
    wide = codes.astype(np.int32)
    found = np.zeros((len(STEPS), n), np.int32)
    for row, (a, b) in zip(found, STEPS, strict=True):
        np.multiply((wide[:n] << 10) | (wide[a : n + a] << 5) | wide[b : n + b], room > b, out=row)
    starts = np.flatnonzero((codes[:n] > 0) & (np.concatenate([[0], codes[: n - 1]]) == 0))
    return found, starts, room[starts]


def size_of(lengths: np.ndarray) -> np.ndarray:
    """Norm of a word's triples by its length, if they differ from each other."""
    total = sum(np.maximum(lengths - b, 0) * DECAY ** (2 * b) for _, b in STEPS)
    return np.sqrt(total) + 1e-9


def products(codes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Kernel of each word with what the weights of triples stand for (a column each)."""
    found, starts, lengths = triples(codes)
    if not len(starts):
        return np.zeros((0, *weights.shape[1:]))
    total = sum(DECAY**b * weights[row] for row, (_, b) in zip(found, STEPS, strict=True))
    norm = size_of(lengths)
    return np.add.reduceat(total, starts, axis=0) / norm.reshape(-1, *[1] * (weights.ndim - 1))


def packed(words: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(w + b"\0" for w in words) + b"\0" * (SPAN + 1), np.uint8)


@dataclass
class Machine:
    """Weights of letter triples and how a text's worst word becomes a chance."""

    weights: np.ndarray
    slope: float
    offset: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """The chance that each text is toxic; null and empty texts hold no word and score lowest."""
        worst = [
            max(products(letters(part), self.weights).max(initial=0.0) for part in parts(t.as_py() or "")) for t in texts
        ]
        return chance(self.slope * np.array(worst, float) + self.offset)


def separate(x: np.ndarray, y: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Weights of a linear support vector machine with squared hinge loss; the last is the offset."""
    x = np.column_stack([x, np.ones(len(x))])
    found = np.zeros(x.shape[1])
    for _ in range(15):
        inside = y * (x @ found) < 1
        part = x[inside] * weights[inside, None]
        found = np.linalg.solve(part.T @ x[inside] + 0.1 * np.eye(len(found)), part.T @ y[inside])
    return found


def train(sample: pa.Table, share: float) -> Machine:
    """Learn from texts with labels; `share` is how many of all texts are toxic.

    Without toxic texts in the sample every text scores low.
    """
    labels = np.array(sample["label"].to_pylist(), int)
    texts = [sorted(set(letters(t).tobytes().split(b"\0")) - {b""}) for t in sample["text"].to_pylist()]
    seen = [Counter(w for t, y in zip(texts, labels, strict=True) if y == label for w in t if len(w) > 2) for label in (0, 1)]
    count = np.maximum(np.bincount(labels, minlength=2), 1)
    odds = {w: np.log((n + 0.1) / count[1]) - np.log((seen[0][w] + 0.5) / count[0]) for w, n in seen[1].items()}
    gain = {w: odds[w] * np.sqrt(seen[1][w]) for w in odds}
    landmarks = sorted(gain, key=lambda w: (-gain[w], w))[:LANDMARKS]
    if not landmarks:
        return Machine(np.zeros(1 << 15), 0.0, -5.0)
    table = np.zeros((1 << 15, len(landmarks)))
    found, starts, lengths = triples(packed(landmarks))
    owner = np.searchsorted(starts, np.arange(found.shape[1]), side="right") - 1
    for row, (_, b) in zip(found, STEPS, strict=True):
        np.add.at(table, (row, owner), DECAY**b / size_of(lengths)[owner])
    table[0] = 0
    values, vectors = np.linalg.eigh(products(packed(landmarks), table))
    kept = values > 1e-3 * values.max()
    nystroem = vectors[:, kept] / np.sqrt(values[kept])
    ordinary = sorted(seen[0], key=lambda w: (-seen[0][w], w))[:ORDINARY]
    negative = products(packed(ordinary), table) @ nystroem
    vocabulary = sorted(set().union(*texts))
    number = {w: i for i, w in enumerate(vocabulary)}
    words = np.array([number[w] for t in texts for w in t], np.int64)
    filled = np.flatnonzero([len(t) > 0 for t in texts])
    starts = np.cumsum([0, *map(len, texts)])[filled]
    toxic = labels[filled] == 1

    def worst(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The highest value in each text that has words, and its word."""
        highest = np.maximum.reduceat(values[words], starts)
        hits = np.flatnonzero(values[words] == np.repeat(highest, np.diff(starts, append=len(words))))
        return highest, words[hits[np.searchsorted(hits, starts)]]

    found = worst(np.array([gain.get(w, -9.0) for w in vocabulary]))[1][toxic]
    for _ in range(3):
        chosen, times = np.unique(found, return_counts=True)
        x = np.concatenate([products(packed([vocabulary[i] for i in chosen]), table) @ nystroem, negative])
        y = np.concatenate([np.ones(len(chosen)), -np.ones(len(negative))])
        machine = separate(x, y, np.concatenate([np.sqrt(times), np.ones(len(negative))]))
        triple_weights = table @ (nystroem @ machine[:-1])
        highest, found = worst(products(packed(vocabulary), triple_weights))
        # A text whose worst word looks ordinary may be labelled by mistake; it says nothing.
        found = found[toxic & (highest + machine[-1] > -0.5)]
        if not len(found):
            break
    values = np.zeros(len(texts))
    values[filled] = np.maximum(highest, 0)
    balance = np.where(labels == 1, share / count[1], (1 - share) / count[0]) * len(labels)
    return Machine(triple_weights, *calibrated(values, labels, balance))
