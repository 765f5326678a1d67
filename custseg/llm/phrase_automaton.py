"""Weighted acyclic automata that count word sequences.

An automaton reads a sequence word by word. Its arcs lie in levels, one for each place in a sequence,
and each arc carries how often the sequence up to its word occurs. Sequences that begin alike share
arcs; their ends are not shared, because they differ in weight.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa


def packed(content: bytes) -> bytes:
    """Compressed bytes, behind their length."""
    return len(content).to_bytes(8, "little") + pa.compress(content, "zstd", asbytes=True)


def unpacked(content: bytes) -> bytes:
    return pa.decompress(content[8:], int.from_bytes(content[:8], "little"), "zstd", asbytes=True)


@dataclass
class Level:
    """Arcs for one place, sorted by the arc before them (`parents`) and by word."""

    words: np.ndarray
    parents: np.ndarray
    weights: np.ndarray


@dataclass
class Automaton:
    levels: list[Level]

    @staticmethod
    def build(rows: np.ndarray, weights: np.ndarray, roots: np.ndarray, beginnings: bool = True) -> Automaton:
        """From word sequences, a row each, filled up with -1, and how often each occurs. Each has a
        root, from 0 on; sequences of different roots share nothing. Without `beginnings`, a sequence
        does not count as an occurrence of what it begins with."""
        levels, parents = [], roots
        for place in range(rows.shape[1]):
            inside = rows[:, place] >= 0
            rows, weights, parents = rows[inside], weights[inside], parents[inside]
            arcs, node = np.unique(parents.astype(np.int64) << 32 | rows[:, place], return_inverse=True)
            counted = weights
            if not beginnings and place + 1 < rows.shape[1]:
                counted = np.where(rows[:, place + 1] < 0, weights, 0)
            total = np.bincount(node, counted, len(arcs)).astype(np.int64)
            levels.append(Level((arcs & 0xFFFFFFFF).astype(np.int32), (arcs >> 32).astype(np.int32), total))
            parents = node
        return Automaton(levels)

    def sequences(self, place: int, arcs: np.ndarray) -> np.ndarray:
        """The words read up to some arcs of a level, a row each."""
        rows = np.full((len(arcs), len(self.levels)), -1, np.int32)
        for level in range(place, -1, -1):
            rows[:, level] = self.levels[level].words[arcs]
            arcs = self.levels[level].parents[arcs]
        return rows

    def rows(self) -> tuple[np.ndarray, np.ndarray]:
        """The sequences that the automaton was built from, each once, with their weights."""
        found = []
        for place, level in enumerate(self.levels):
            ended = level.weights
            if place + 1 < len(self.levels):
                after = self.levels[place + 1]
                ended = ended - np.bincount(after.parents, after.weights, len(ended)).astype(np.int64)
            arcs = np.flatnonzero(ended)
            found.append((self.sequences(place, arcs), ended[arcs]))
        return np.concatenate([rows for rows, _ in found]), np.concatenate([weights for _, weights in found])

    def weights(self, rows: np.ndarray) -> np.ndarray:
        """The weight of each sequence, 0 for those that the automaton does not read."""
        found, node = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
        for place, level in enumerate(self.levels):
            known = np.append(level.parents.astype(np.int64) << 32 | level.words, np.iinfo(np.int64).max)
            arc = node << 32 | rows[:, place]
            at = np.searchsorted(known, arc)
            goes_on = (rows[:, place] >= 0) & (node >= 0)
            reads = goes_on & (known[at] == arc)
            found = np.where(goes_on, np.where(reads, np.append(level.weights, 0)[at], 0), found)
            node = np.where(reads, at, -1)
        return found

    def cut(self, roots: int) -> list[Automaton]:
        """One automaton for each root."""
        edges, parts = np.arange(roots + 1), [[] for _ in range(roots)]
        for level in self.levels:
            before, edges = edges, np.searchsorted(level.parents, edges)
            for part, first, last, base in zip(parts, edges[:-1], edges[1:], before[:-1], strict=True):
                part.append(Level(level.words[first:last], level.parents[first:last] - base, level.weights[first:last]))
        return [Automaton(part) for part in parts]

    def to_bytes(self) -> bytes:
        arrays = []
        for level in self.levels:
            small = level.weights.max(initial=0) < 1 << 16
            arrays += [np.array([len(level.words), small], np.int32), level.words, np.diff(level.parents, prepend=0).astype(np.int32)]
            arrays.append(level.weights.astype(np.uint16 if small else np.int64))
        return b"".join(array.tobytes() for array in arrays)

    @staticmethod
    def from_bytes(data: bytes) -> Automaton:
        at, levels = 0, []

        def read(kind: type, size: int) -> np.ndarray:
            nonlocal at
            found = np.frombuffer(data, kind, size, at)
            at += found.nbytes
            return found

        while at < len(data):
            size, small = read(np.int32, 2).tolist()
            words, parents = read(np.int32, size), np.cumsum(read(np.int32, size), dtype=np.int32)
            levels.append(Level(words, parents, read(np.uint16 if small else np.int64, size).astype(np.int64)))
        return Automaton(levels)
