"""Remove passages that occur more than once, within a document or across documents.

Every document is cut into blocks of words that do not overlap; these are the reference blocks.
A window of as many words, rolled over every position of every text, that equals a reference
block found elsewhere is an anchor. A repeated passage of at least `width` words holds a whole
reference block in each of its occurrences, so only windows around anchors can repeat: these are
compared in full and runs of them joined to the longest exact repeats.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from custseg.llm import key_exchange as kx
from custseg.llm.word_keys import Words, distinct, find, positions, text_buffers, window_keys, words_of

#: Shortest passage, in words, that counts as a repeat.
WIDTH = 35
TWICE, BLOCK = 1, 2

RESULTS = {"n_words": pa.int64(), "n_removed": pa.int64(), "spans": pa.list_(pa.int64()), "kept_text": pa.string()}


def block_words(width: int) -> int:
    """The longest blocks of which every passage of `width` words holds a whole one."""
    return (width + 1) // 2


def rolling_windows(words: Words, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Keys of all rolling block-sized windows, whether they exist, the distinct ones and their notes."""
    size = block_words(width)
    keys, inside = window_keys(words, size)
    known, counts = distinct(keys[inside])
    notes = np.where(counts > 1, TWICE, 0).astype(np.uint8)
    blocks, _ = distinct(keys[inside & (positions(words) % size == 0)])
    notes[np.searchsorted(known, blocks)] |= BLOCK
    return keys, inside, known, notes


def anchors(keys: np.ndarray, notes: np.ndarray) -> np.ndarray:
    """Which windows occur at two places or more, one of them a reference block."""
    several, counts = distinct(keys)
    repeated = np.union1d(several[counts > 1], keys[notes & TWICE > 0])
    blocks = np.zeros(len(repeated), bool)
    at = find(keys[notes & BLOCK > 0], repeated)
    blocks[at[at >= 0]] = True
    return find(keys, repeated[blocks]) >= 0


def repeated(keys: np.ndarray, notes: np.ndarray) -> np.ndarray:
    """Which windows occur at two places or more."""
    several, counts = distinct(keys)
    return (notes & TWICE > 0) | (find(keys, several[counts > 1]) >= 0)


def candidates(words: Words, width: int, anchored: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Keys of full-width windows, which of them hold an anchor, their distinct keys and notes."""
    short, inside, known, _ = rolling_windows(words, width)
    said = kx.replies(anchored, 1, len(known))
    hits = np.zeros(len(short) + 1, np.int64)
    np.cumsum(inside & (find(short, known[said > 0]) >= 0), out=hits[1:])
    keys, inside = window_keys(words, width)
    at = np.arange(len(keys))
    last = np.minimum(at + width - block_words(width) + 1, len(keys))
    near = inside & (hits[last] > hits[at])
    known, counts = distinct(keys[near])
    return keys, near, known, np.where(counts > 1, TWICE, 0).astype(np.uint8)


def kept_texts(column: pa.ChunkedArray, words: Words, gone: np.ndarray) -> tuple[list[str], list[list[int]]]:
    """Per text, the words that stay, joined by single spaces, and the removed stretches as
    [first word, end, first word, end, ...]."""
    data, offsets = text_buffers(column)
    texts, spans = [], []
    for i, (first, last) in enumerate(zip(words.starts, words.ends, strict=True)):
        lost = gone[first:last]
        text = data[offsets[i] : offsets[i + 1]]
        edges = np.flatnonzero(np.diff(lost.astype(np.int8), prepend=0, append=0)).tolist()
        spans.append(edges)
        if edges == [0, last - first]:
            texts.append("")
            continue
        kept = text.tobytes().split()
        stays = [0, *edges, len(kept)]
        texts.append(b" ".join(w for a, b in zip(stays[::2], stays[1::2], strict=True) for w in kept[a:b]).decode())
    return texts, spans


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = WIDTH) -> DataFrame:
    """All columns of `docs` plus `n_words`, `n_removed`, `spans` and `kept_text`.

    A word goes if it lies in any window of `width` words whose sequence also starts elsewhere in
    the table; all occurrences go, the first too, and windows are judged on the texts as given.
    Null and empty texts have no words and an empty `kept_text`; repeated rows count as separate
    documents. A column of `docs` that is named like a result is replaced by it.
    """
    names = {name.lower() for name in RESULTS}
    docs = docs.select(*[f"`{c}`" for c in docs.columns if c.lower() not in names])
    chunks = kx.chunk_count(docs, text)
    dealt = kx.in_chunks(docs, key, chunks)

    def ask_anchors(table: pa.Table) -> pa.Table:
        _, _, known, notes = rolling_windows(words_of(table[text]), width)
        return kx.requests(table[kx.CHUNK][0].as_py(), 1, known, notes, chunks, short=True)

    def ask_repeats(table: pa.Table, anchored: pa.Table) -> pa.Table:
        if not table.num_rows:
            return kx.no_requests()
        _, _, known, notes = candidates(words_of(table[text]), width, anchored)
        return kx.requests(table[kx.CHUNK][0].as_py(), 2, known, notes, chunks, short=False)

    def cut(table: pa.Table, said: pa.Table) -> pa.Table:
        words = words_of(table[text])
        keys, near, known, _ = candidates(words, width, said)
        twice = near & (find(keys, known[kx.replies(said, 2, len(known)) > 0]) >= 0)
        change = np.zeros(len(keys) + width, np.int64)
        change[: len(keys)] += twice
        change[width:] -= twice
        gone = np.cumsum(change)[: len(keys)] > 0
        texts, spans = kept_texts(table[text], words, gone)
        removed = np.concatenate([[0], np.cumsum(gone)])
        found = (words.counts, removed[words.ends] - removed[words.starts], spans, texts)
        table = table.drop_columns([kx.CHUNK])
        for (name, kind), values in zip(RESULTS.items(), found, strict=True):
            table = table.append_column(name, pa.array(values, kind))
        return table

    asked = dealt.groupBy(kx.CHUNK).applyInArrow(ask_anchors, kx.REQUEST_SCHEMA)
    anchored = kx.answered(asked, anchors, short=True)
    by_chunk = dealt.groupBy(kx.CHUNK)
    asked = by_chunk.cogroup(anchored.groupBy(kx.CHUNK)).applyInArrow(ask_repeats, kx.REQUEST_SCHEMA)
    said = anchored.unionByName(kx.answered(asked, repeated, short=False))
    schema = T.StructType(
        [
            *docs.schema.fields,
            T.StructField("n_words", T.LongType()),
            T.StructField("n_removed", T.LongType()),
            T.StructField("spans", T.ArrayType(T.LongType())),
            T.StructField("kept_text", T.StringType()),
        ]
    )
    return by_chunk.cogroup(said.groupBy(kx.CHUNK)).applyInArrow(cut, schema)
