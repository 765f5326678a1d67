"""Hash keys for words and word windows, computed over whole Arrow text columns at once.

A word is a run of bytes that are no separators; without other instructions these are blank, tab,
line feed, vertical tab, form feed and carriage return. Keys are 64-bit polynomial hashes with a final mix, equal on every machine
and in every run, so tasks can compare texts by exchanging keys.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

#: Bytes of text that are hashed together; only a longer word takes more.
SLICE_BYTES = 1 << 18
#: Words whose windows are hashed together.
WINDOW_SLICE = 1 << 15
#: Leading bits of a key that are looked up in a small table before any search.
GATE_BITS = 20

WORD_BASE, WINDOW_BASE = 0x9E3779B97F4A7C1B, 0xD1B54A32D192ED03
WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"
MIX_1, MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


@dataclass
class Words:
    """All words of a text column in order: `keys`, and `ends[i]`, the words up to text i."""

    keys: np.ndarray
    ends: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        return np.concatenate([[0], self.ends[:-1]]).astype(np.int64)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.ends, prepend=0)


def mix(keys: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole key."""
    keys = (keys ^ (keys >> np.uint64(30))) * MIX_1
    keys = (keys ^ (keys >> np.uint64(27))) * MIX_2
    return keys ^ (keys >> np.uint64(31))


@cache
def powers(base: int, size: int) -> np.ndarray:
    """base ** i modulo 2 ** 64 for i < size, with size rounded up by the caller."""
    factors = np.full(size, base % 2**64, dtype=np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


def power_pair(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2 ** 64."""
    room = max(SLICE_BYTES, 1 << max(0, size - 1).bit_length())
    if room > SLICE_BYTES:
        return powers.__wrapped__(base, size), powers.__wrapped__(pow(base, -1, 2**64), size)
    return powers(base, room), powers(pow(base, -1, 2**64), room)


@cache
def byte_values(fold_case: bool, separators: bytes = WHITE_SPACE) -> np.ndarray:
    """A random value per byte, 0 for separators; with fold_case, A-Z count as a-z."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(WORD_BASE))
    if fold_case:
        values[65:91] = values[97:123]
    values[list(separators)] = 0
    return values


@cache
def is_separator(separators: bytes) -> np.ndarray:
    return byte_values(False, separators) == 0


def text_buffers(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and offsets of a string column; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.string())
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), ends


def slices(offsets: np.ndarray, size: int = SLICE_BYTES) -> list[tuple[int, int]]:
    """Ranges of texts that hold `size` bytes each at most, or one longer text."""
    cuts = [0]
    while cuts[-1] < len(offsets) - 1:
        cut = int(np.searchsorted(offsets, offsets[cuts[-1]] + size, side="right")) - 1
        cuts.append(max(cut, cuts[-1] + 1))
    return list(zip(cuts[:-1], cuts[1:], strict=True))


def word_spans(data: np.ndarray, offsets: np.ndarray, separators: bytes = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Start of each word in data (which begins at offsets[0]), and words up to each text's end."""
    space = is_separator(separators)[data]
    begins = ~space
    begins[1:] &= space[:-1]
    edges = (offsets[:-1] - offsets[0])[np.diff(offsets) > 0]
    begins[edges] = ~space[edges]
    starts = np.flatnonzero(begins)
    return starts, np.searchsorted(starts, offsets[1:] - offsets[0], side="left")


def words_of(column: pa.Array | pa.ChunkedArray, fold_case: bool = False, separators: bytes = WHITE_SPACE) -> Words:
    """The word keys of every text of a string column."""
    data, offsets = text_buffers(column)
    keys, ends, total = [], [], 0
    for first, last in slices(offsets):
        part = data[offsets[first] : offsets[last]]
        starts, upto = word_spans(part, offsets[first : last + 1], separators)
        # A long text is hashed in parts that begin with a word.
        cuts = np.unique(np.searchsorted(starts, [*range(0, len(part), SLICE_BYTES), len(part)])).tolist()
        for i, j in zip(cuts[:-1], cuts[1:], strict=True):
            some = part[starts[i] : starts[j] if j < len(starts) else len(part)]
            up, down = power_pair(WORD_BASE, len(some))
            sums = np.add.reduceat(byte_values(fold_case, separators)[some] * up[: len(some)], starts[i:j] - starts[i])
            keys.append(mix(sums * down[starts[i:j] - starts[i]]))
        ends.append(upto + total)
        total += len(starts)
    return Words(
        np.concatenate(keys) if keys else np.zeros(0, np.uint64),
        np.concatenate(ends).astype(np.int64) if ends else np.zeros(0, np.int64),
    )


def window_keys(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Key of the window of `width` words starting at each word, and whether it stays in its text."""
    n = len(words.keys)
    keys = np.zeros(n, np.uint64)
    up, down = power_pair(WINDOW_BASE, WINDOW_SLICE + width)
    for first in range(0, n - width + 1, WINDOW_SLICE):
        part = words.keys[first : first + WINDOW_SLICE + width - 1]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * up[: len(part)], out=sums[1:])
        found = (sums[width:] - sums[:-width]) * down[: len(part) - width + 1]
        keys[first : first + len(found)] = mix(found + np.uint64(width))
    inside = np.ones(n, bool)
    for back in range(1, width):
        inside[np.maximum(words.ends - back, words.starts)[words.counts > 0]] = False
    return keys, inside


def positions(words: Words) -> np.ndarray:
    """Place of each word in its text, from 0."""
    return np.arange(len(words.keys)) - np.repeat(words.starts, words.counts)


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in ascending order, and how often each occurs."""
    keys = np.sort(keys)
    first = np.ones(len(keys), bool)
    np.not_equal(keys[1:], keys[:-1], out=first[1:])
    at = np.flatnonzero(first)
    return keys[at], np.diff(at, append=len(keys))


def find(keys: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Index of each key in the ascending array `among`, -1 where it is missing."""
    out = np.full(len(keys), -1, np.int64)
    if len(among):
        shift = np.array(keys.dtype.itemsize * 8 - GATE_BITS, keys.dtype)
        gate = np.zeros(1 << GATE_BITS, bool)
        gate[among >> shift] = True
        near = np.flatnonzero(gate[keys >> shift])
        at = np.minimum(np.searchsorted(among, keys[near]), len(among) - 1)
        same = among[at] == keys[near]
        out[near[same]] = at[same]
    return out
