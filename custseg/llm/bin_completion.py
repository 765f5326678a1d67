"""Plan how to fill sequences of fixed size, from the number of documents of each length.

The plan needs lengths only, so its size and time depend on the sequence size, not on the number of
documents. A search by bin completion looks at the largest document left and at fillings of the room
around it. Fillings that another one dominates, because a larger document fits instead, are not
enumerated. A filling is used as often as its documents last. A branch ends when the room that it
wastes rules out fewer sequences than the best plan so far; the first such plan is a best-fit one.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np

#: Fillings looked at before the search ends with the best plan so far.
STEPS = 30_000

#: Lengths in one sequence with their numbers, and how many sequences are filled like this.
Filling = tuple[dict[int, int], int]


def fewest(counts: np.ndarray) -> int:
    """A number of sequences that no plan is below: documents over half the size never share a
    sequence, and those of some length or more find room only beside them or in new ones."""
    size = len(counts) - 1
    at_least = np.append(np.cumsum(counts[::-1])[::-1], 0)
    total = np.append(np.cumsum((counts * np.arange(size + 1))[::-1])[::-1], 0)
    low, half = np.arange(size // 2 + 1), size // 2 + 1
    beside = (at_least[half] - at_least[size - low + 1]) * size - (total[half] - total[size - low + 1])
    more = -((beside - (total[low] - total[half])) // size)
    return int(at_least[half] + max(0, more.max()))


def best_fit(counts: np.ndarray) -> list[Filling]:
    """Fill one sequence after the other with the largest documents that fit."""
    counts, plan = counts.copy(), []
    while counts.any():
        room, filling = len(counts) - 1, {}
        known = np.flatnonzero(counts)
        while len(known := known[known <= room]):
            length = int(known[-1])
            filling[length] = int(min(counts[length], room // length))
            room -= length * filling[length]
            known = known[:-1]
        plan.append(use(counts, filling))
    return plan


def use(counts: np.ndarray, filling: dict[int, int], most: int | None = None) -> Filling:
    """Take the documents of a filling away as often as they last, `most` times at most."""
    times = min(int(counts[length]) // n for length, n in filling.items())
    times = times if most is None else min(times, most)
    for length, n in filling.items():
        counts[length] -= n * times
    return filling, times


def completions(counts: np.ndarray, room: int) -> Iterator[tuple[int, list[int]]]:
    """Ways to fill a room: what is left of it, and the lengths.

    The last two documents are always the pair that fits best. Before them come the largest that
    fit, or documents of the length that makes up most of what is left to pack: as many as leave a
    room that one other document fits best.
    """
    common = int(np.argmax(counts * np.arange(len(counts))))
    copies = np.arange(min(int(counts[common]), room // max(1, common)), 0, -1)
    fits = np.maximum.accumulate(np.where(counts[: room + 1] > 0, np.arange(room + 1), 0))
    free = room - copies * common
    for begin in ([common] * int(copies[np.argmin(free - fits[free])]) if len(copies) else [], []):
        left, free, chosen = counts.copy(), room - sum(begin), begin
        np.subtract.at(left, begin, 1)
        while True:
            fits = np.maximum.accumulate(np.where(left[: free + 1] > 0, np.arange(free + 1), 0))
            largest = int(fits[-1])
            if not largest:
                yield free, chosen
                break
            first = np.flatnonzero(left[: largest + 1])[::-1]
            second = fits[free - first]
            second[(second == first) & (left[first] < 2)] = 0
            at = int(np.argmax(first + second))
            pair = [int(n) for n in (first[at], second[at]) if n]
            if sum(pair) == free or len(pair) < 2:
                yield free - sum(pair), chosen + pair
                break
            yield free - sum(pair), chosen + pair
            left[largest] -= 1
            free, chosen = free - largest, [*chosen, largest]


def plan_fillings(counts: np.ndarray, steps: int = STEPS) -> list[Filling]:
    """Fillings that use up all documents with few sequences. `counts[n]` is the number of documents
    of length n; its last entry is for the size of a sequence."""
    size, lengths = len(counts) - 1, np.arange(len(counts))
    best = best_fit(counts)
    fewest_so_far, goal = sum(times for _, times in best), fewest(counts)
    spare = -int(counts @ lengths)
    open_branches: list[tuple[np.ndarray, int, tuple]] = [(counts, 0, ())]
    while open_branches and fewest_so_far > goal and steps > 0:
        left, wasted, way = open_branches.pop()
        allowed = (fewest_so_far - 1) * size + spare - wasted
        if allowed < 0:
            continue
        if not left.any():
            best = []
            while way:
                way, filling = way
                best.append(filling)
            fewest_so_far = sum(times for _, times in best)
            continue
        largest = int(np.flatnonzero(left)[-1])
        rest = left.copy()
        rest[largest] -= 1
        found = sorted(completions(rest, size - largest), key=lambda option: option[0])[:2]
        steps -= len(found)
        for waste, chosen in reversed(found):
            if waste <= allowed:
                after = left.copy()
                filling = use(after, dict(Counter([largest, *chosen])), allowed // waste if waste else None)
                open_branches.append((after, wasted + waste * filling[1], (way, filling)))
    return best
