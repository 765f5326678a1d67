"""Score the quality of texts with a factorisation machine.

Its features are hashed words, measures of structure and the length of a text. Each has a weight and
a short vector; two features that occur together add the product of their vectors. By the identity
2 * sum of products = square of the sum - sum of the squares, this takes linear time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from custseg.llm.labelled import calibrated, chance
from custseg.llm.word_keys import Words, text_buffers, window_keys, words_of

#: Labelled texts that are learned from at most, word features, and the length of their vectors.
TRAINING_TEXTS, WORDS, FACTORS = 4000, 1 << 14, 8
PASSES, RATE = 6, 0.05
#: Words or bytes of a long text that are summed up at a time.
BLOCK = 1 << 16
#: Bytes that are counted per text: capitals, digits, line ends, bars and other signs.
CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"\n", b"|", b"!?", b".,", b"#*$%&<>@~^=+_\\/{}[]"]


def byte_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How often each byte occurs in each text, a row each."""
    found = np.zeros((len(offsets) - 1, 256), np.int64)
    for row, first, last in zip(found, offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        for at in range(first, last, BLOCK):
            row += np.bincount(data[at : min(last, at + BLOCK)], minlength=256)
    return found


def structure(column: pa.Array, words: Words) -> np.ndarray:
    """Measures of each text, a row each: shares of byte classes and repeated words, length."""
    data, offsets = text_buffers(column)
    counts = np.maximum(words.counts, 1)
    found = byte_counts(data, offsets)
    rows = [found[:, list(signs)].sum(1) / counts for signs in CLASSES]
    size = np.diff(offsets)
    rows += [np.log1p(words.counts), np.log1p(size), size / counts]
    of_text = np.repeat(np.arange(len(words.ends)), words.counts)
    for width, back in ((1, 1), (1, 2), (3, 3)):
        keys, inside = window_keys(words, width) if width > 1 else (words.keys, np.ones(len(words.keys), bool))
        same = (keys[back:] == keys[:-back]) & (of_text[back:] == of_text[:-back]) & inside[back:]
        rows.append(np.bincount(of_text[back:][same], minlength=len(counts)) / counts)
    order = np.lexsort((words.keys, of_text))
    new = np.ones(len(order), bool)
    new[1:] = (words.keys[order][1:] != words.keys[order][:-1]) | (of_text[order][1:] != of_text[order][:-1])
    rows.append(np.bincount(of_text[order][new], minlength=len(counts)) / counts)
    return np.column_stack(rows)


@dataclass
class Machine:
    """Parameters: first those of words, then those of measures."""

    mean: np.ndarray
    deviation: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def features(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Word features in order, their value per text, where each text ends, and its measures."""
        words = words_of(column, fold_case=True)
        measures = np.clip((structure(column, words) - self.mean) / self.deviation, -4, 4)
        return (words.keys >> np.uint64(50)).astype(np.int64), 1 / np.sqrt(np.maximum(words.counts, 1)), words.ends, measures

    def sums(self, ids: np.ndarray, value: np.ndarray, ends: np.ndarray, measures: np.ndarray) -> tuple[np.ndarray, ...]:
        """Per text: sum of weights, of vectors, and of squared vectors."""
        own = np.column_stack([self.weights[:WORDS], self.vectors[:WORDS], (self.vectors[:WORDS] ** 2).sum(1)])
        total = np.zeros((len(ends), FACTORS + 2))
        for at in range(0, len(ids), BLOCK):
            some = np.concatenate([np.zeros((1, FACTORS + 2)), np.cumsum(own[ids[at : at + BLOCK]], 0)])
            total += np.diff(some[np.clip(np.concatenate([[0], ends]) - at, 0, len(some) - 1)], axis=0)
        linear = value * total[:, 0] + measures @ self.weights[WORDS:]
        vectors = value[:, None] * total[:, 1:-1] + measures @ self.vectors[WORDS:]
        squares = value**2 * total[:, -1] + measures**2 @ (self.vectors[WORDS:] ** 2).sum(1)
        return linear, vectors, squares

    def value(self, column: pa.Array) -> np.ndarray:
        linear, vectors, squares = self.sums(*self.features(column))
        return linear + ((vectors**2).sum(1) - squares) / 2

    def score(self, column: pa.Array) -> np.ndarray:
        """The chance that each text is of high quality; null counts as an empty text."""
        return chance(self.slope * self.value(column) + self.offset)


def train(sample: pa.Table, share: float) -> Machine:
    """Learn from texts with labels; `share` is how many of all texts have label 1.

    Without texts of both labels in the sample, every text scores close to `share`.
    """
    column, labels = sample["text"].combine_chunks(), np.array(sample["label"].to_pylist(), float)
    rng = np.random.default_rng(5)
    shape = WORDS + len(CLASSES) + 7
    machine = Machine(np.zeros(len(CLASSES) + 7), np.ones(len(CLASSES) + 7), np.zeros(shape), rng.normal(0, 0.02, (shape, FACTORS)))
    if len(set(labels.tolist())) < 2:
        machine.slope, machine.offset = 0.0, float(np.log((share + 0.01) / (1.01 - share)))
        return machine
    raw = structure(column, words_of(column, fold_case=True))
    machine.mean, machine.deviation = raw.mean(0), raw.std(0) + 1e-6
    ids, value, ends, measures = machine.features(column)
    starts = np.concatenate([[0], ends[:-1]])
    pace = [np.full(p.shape, 1e-3) for p in (machine.weights, machine.vectors)]
    offset = 0.0
    for _ in range(PASSES):
        for batch in np.array_split(rng.permutation(len(labels)), max(1, len(labels) // 64)):
            some = np.concatenate([ids[starts[i] : ends[i]] for i in batch])
            upto = np.cumsum(ends[batch] - starts[batch])
            linear, vectors, squares = machine.sums(some, value[batch], upto, measures[batch])
            wrong = (chance(linear + ((vectors**2).sum(1) - squares) / 2 + offset) - labels[batch]) / len(batch)
            offset -= RATE * wrong.sum()
            x = np.repeat(value[batch], ends[batch] - starts[batch])
            pull = np.repeat(wrong, ends[batch] - starts[batch]) * x
            of_text = np.repeat(np.arange(len(batch)), ends[batch] - starts[batch])
            known, place = np.unique(some, return_inverse=True)
            steps = [np.bincount(place, pull, len(known))]
            steps += [np.bincount(place, pull * vectors[of_text, f], len(known)) for f in range(FACTORS)]
            square = np.bincount(place, pull * x, len(known))[:, None] * machine.vectors[known]
            rows = np.concatenate([known, np.arange(WORDS, shape)])
            of_weights = np.concatenate([steps[0], measures[batch].T @ wrong]) + 1e-5 * machine.weights[rows]
            of_vectors = np.concatenate(
                [
                    np.column_stack(steps[1:]) - square,
                    (measures[batch] * wrong[:, None]).T @ vectors
                    - (measures[batch] ** 2).T @ wrong[:, None] * machine.vectors[WORDS:],
                ]
            )
            for part, seen, step in ((machine.weights, pace[0], of_weights), (machine.vectors, pace[1], of_vectors)):
                seen[rows] += step**2
                part[rows] -= RATE * step / np.sqrt(seen[rows])
    counts = np.bincount(labels.astype(int), minlength=2)
    balance = np.where(labels == 1, share / counts[1], (1 - share) / counts[0]) * len(labels)
    machine.slope, machine.offset = calibrated(machine.value(column), labels, balance)
    return machine
