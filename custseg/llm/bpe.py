"""Byte-pair encoding and decoding of text columns with a byte-level vocabulary file.

The new words of a partition are merged together, a bounded number of bytes at a time. An index
maps every pair of neighbouring symbols that has a rank to all its positions among these words; the
ranks in use are applied in ascending order, each to all of its positions at once, and the pairs
that arise beside a merged symbol join the index. A word that was met before is looked up instead.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from custseg.llm.word_keys import slices, text_buffers

#: How byte-level vocabularies split text into words: English endings, letters, digits, other signs, white space.
WORD = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: Characters of words that a task remembers; beyond it, it starts anew.
REMEMBERED_CHARS = 4 << 20
#: Bytes of text that are encoded together; a longer text is worked on alone.
BATCH_BYTES = 1 << 20
#: Characters of a long text that are split into words at a time.
PART_CHARS = 1 << 18
#: Bytes of new words that are merged together; a longer word is merged alone.
MERGED_BYTES = 1 << 18
#: Token ids that are turned into text at a time.
DECODED_IDS = 1 << 16
#: Where a text can be cut without cutting a word: no word goes on behind white space.
BETWEEN_WORDS = regex.compile(r"(?<=\P{White_Space})\p{White_Space}")
#: A pair of symbols as one number: left * PAIR + right.
PAIR = 1 << 32


def printable_bytes() -> dict[str, int]:
    """The character that stands for each byte in a vocabulary file: printable Latin-1 characters
    stand for themselves, and the other bytes, in order, for the characters from 256 on."""
    own = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}


@dataclass
class Ragged:
    """Rows of differing length in one array: row i is values[ends[i - 1] : ends[i]]."""

    values: np.ndarray
    ends: np.ndarray

    def take(self, rows: np.ndarray) -> np.ndarray:
        """The values of some rows, one after the other."""
        lasts = self.ends[rows]
        sizes = lasts - np.where(rows > 0, self.ends[rows - 1], 0)
        shift = np.repeat(lasts - np.cumsum(sizes), sizes)
        return self.values[np.arange(len(shift)) + shift]

    @staticmethod
    def join(parts: list[Ragged]) -> Ragged:
        before = np.cumsum([0, *(len(p.values) for p in parts[:-1])])
        return Ragged(
            np.concatenate([p.values for p in parts]), np.concatenate([p.ends + b for p, b in zip(parts, before, strict=True)])
        )


@dataclass
class Vocabulary:
    """What a vocabulary file says, as arrays: small, and the same size for any amount of text."""

    of_byte: np.ndarray
    pairs: np.ndarray  # ascending
    ranks: np.ndarray  # of `pairs`
    merged: np.ndarray  # symbol that each rank makes
    left: np.ndarray
    right: np.ndarray
    token_bytes: list[bytes]
    special: dict[str, int] = field(default_factory=dict)

    @staticmethod
    def read(path: str) -> Vocabulary:
        """Read a tokenizer file of the byte-level BPE kind."""
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        ids, byte_of = content["model"]["vocab"], printable_bytes()
        merges = [m.split(" ") if isinstance(m, str) else m for m in content["model"]["merges"]]
        left, right = (np.array([ids[m[side]] for m in merges], np.int64) for side in (0, 1))
        order = np.argsort(left * PAIR + right)
        special = {t["content"]: t["id"] for t in content["added_tokens"]}
        texts = {i: bytes(byte_of[c] for c in token) for token, i in ids.items()}
        texts |= {i: token.encode() for token, i in special.items()}
        of_id = [texts.get(i, b"") for i in range(max(texts) + 1)]
        of_byte = np.zeros(256, np.int64)
        for char, byte in byte_of.items():
            of_byte[byte] = ids[char]
        return Vocabulary(
            of_byte,
            (left * PAIR + right)[order],
            order,
            np.array([ids["".join(m)] for m in merges], np.int64),
            left,
            right,
            of_id,
            special,
        )

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, -1 for pairs that never merge."""
        pairs = left * PAIR + right
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pairs, self.ranks[at], -1)


class PairIndex:
    """Positions of every mergeable pair, by rank."""

    def __init__(self) -> None:
        self.positions: dict[int, list[np.ndarray]] = {}
        self.waiting: list[int] = []

    def add(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        known = ranks >= 0
        ranks, positions = ranks[known], positions[known]
        order = np.argsort(ranks, kind="stable")
        ranks, positions = ranks[order], positions[order]
        cuts = np.flatnonzero(np.diff(ranks)) + 1
        firsts = ranks[np.concatenate([[0], cuts])] if len(ranks) else []
        for rank, found in zip(np.asarray(firsts).tolist(), np.split(positions, cuts), strict=False):
            if rank not in self.positions:
                self.positions[rank] = []
                heapq.heappush(self.waiting, rank)
            self.positions[rank].append(found)

    def lowest(self) -> Iterator[tuple[int, np.ndarray]]:
        while self.waiting:
            rank = heapq.heappop(self.waiting)
            yield rank, np.unique(np.concatenate(self.positions.pop(rank)))


def every_other(positions: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Of positions that follow each other directly, the first, third and so on: in a run of one
    symbol, pairs overlap, and the leftmost merges first."""
    place = np.arange(len(positions))
    begins = np.ones(len(positions), bool)
    begins[1:] = after[positions[:-1]] != positions[1:]
    return positions[(place - np.maximum.accumulate(np.where(begins, place, 0))) % 2 == 0]


def merge_words(words: list[bytes], vocabulary: Vocabulary) -> Ragged:
    """Token ids of each word."""
    sizes = np.array([len(w) for w in words], np.int64)
    text = np.frombuffer(b"".join(words), np.uint8)
    n, ends = len(text), np.cumsum(sizes)
    # Symbol n is a wall behind every word: no pair with it has a rank.
    symbol = np.append(vocabulary.of_byte[text], -1)
    after, before = np.arange(1, n + 2), np.arange(-1, n)
    after[ends[sizes > 0] - 1] = n
    before[(ends - sizes)[sizes > 0]] = n
    alive = np.ones(n, bool)
    index, here = PairIndex(), np.arange(n)
    index.add(vocabulary.rank(symbol[:-1], symbol[after[:n]]), here)
    for rank, at in index.lowest():
        a, b = vocabulary.left[rank], vocabulary.right[rank]
        at = at[alive[at]]
        at = at[(symbol[at] == a) & (symbol[after[at]] == b)]
        if a == b and len(at) > 1:
            at = every_other(at, after)
        if not len(at):
            continue
        gone = after[at]
        alive[gone] = False
        symbol[at] = vocabulary.merged[rank]
        after[at] = after[gone]
        inner = after[at] < n
        before[after[at][inner]] = at[inner]
        left = before[at][before[at] < n]
        starts = np.concatenate([left, at])
        index.add(vocabulary.rank(symbol[starts], symbol[after[starts]]), starts)
    kept = np.concatenate([[0], np.cumsum(alive)])
    return Ragged(symbol[:n][alive].astype(np.int32), kept[ends])


class Numbered(dict):
    """Gives each new key the next number."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


def parts(text: str) -> Iterator[str]:
    """A text in parts of about PART_CHARS characters that end between words."""
    first = 0
    while len(text) - first > PART_CHARS:
        cut = BETWEEN_WORDS.search(text, first + PART_CHARS)
        if cut is None:
            break
        yield text[first : cut.start()]
        first = cut.start()
    yield text[first:]


class Encoder:
    """Encodes texts and remembers the words it has met."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        names = "|".join(regex.escape(t) for t in sorted(vocabulary.special, key=len, reverse=True))
        self.special = regex.compile(f"({names})") if names else None
        self.forget()

    def forget(self) -> None:
        self.chars = 0
        self.numbers = Numbered({token: i for i, token in enumerate(self.vocabulary.special)})
        ids = np.array(list(self.vocabulary.special.values()), np.int32)
        self.tokens = Ragged(ids, np.arange(1, len(ids) + 1))

    def words(self, text: str) -> list[str]:
        parts = self.special.split(text) if self.special else [text]
        if len(parts) == 1:
            return WORD.findall(text)
        return [w for part in parts for w in ([part] if part in self.vocabulary.special else WORD.findall(part))]

    def learn(self, words: list[str]) -> None:
        """Merge new words and remember their tokens."""
        known, waiting, size = [self.tokens], [], 0
        for word in map(str.encode, words):
            if waiting and size + len(word) > MERGED_BYTES:
                known.append(merge_words(waiting, self.vocabulary))
                waiting, size = [], 0
            waiting.append(word)
            size += len(word)
        self.tokens = Ragged.join([*known, merge_words(waiting, self.vocabulary)])
        self.chars += sum(map(len, words))

    def together(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of some texts, whose new words are merged together."""
        if self.chars > REMEMBERED_CHARS:
            self.forget()
        known, number = len(self.numbers), self.numbers.__getitem__
        rows = [np.array([*map(number, self.words(text))], np.int32) for text in texts]
        if len(self.numbers) > known:
            self.learn([*islice(self.numbers, known, None)])
        return [self.tokens.take(row) for row in rows]

    def encode(self, texts: pa.Array) -> pa.Array:
        if len(texts) == 1:
            ids = [np.concatenate([self.together([part])[0] for part in parts(texts[0].as_py() or "")])]
        else:
            ids = self.together([t.as_py() or "" for t in texts])
        offsets = np.cumsum([0, *map(len, ids)])
        values = np.concatenate([*ids, np.zeros(0, np.int32)])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, pa.int32()))


def decode_ids(column: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """The text of each list of token ids; bytes that are no UTF-8 become replacement characters."""
    token = vocabulary.token_bytes.__getitem__

    def text(ids: np.ndarray) -> str:
        some = (ids[first : first + DECODED_IDS].tolist() for first in range(0, len(ids), DECODED_IDS))
        return b"".join([b"".join(map(token, part)) for part in some]).decode("utf-8", "replace")

    return pa.array(map(text, id_arrays(column)), pa.string())


def id_arrays(column: pa.Array) -> Iterator[np.ndarray]:
    """Each list of a column as an array; null counts as empty."""
    ids = column.flatten().to_numpy(zero_copy_only=False)
    ends = np.cumsum(column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)).tolist()
    for first, last in zip([0, *ends[:-1]], ends, strict=True):
        yield ids[first:last]


def with_column(docs: DataFrame, name: str, kind: T.DataType) -> tuple[DataFrame, T.StructType]:
    """`docs` without a column of that name, and its schema with one at the end."""
    docs = docs.select(*[f"`{c}`" for c in docs.columns if c.lower() != name.lower()])
    return docs, T.StructType([*docs.schema.fields, T.StructField(name, kind)])


def encoded_batches(tables: Iterator[pa.RecordBatch], vocabulary: Vocabulary, text: str, ids: str) -> Iterator[pa.RecordBatch]:
    """The batches with the token ids of their texts, in slices of bounded size."""
    encoder = Encoder(vocabulary)
    for table in tables:
        for first, last in slices(text_buffers(table[text])[1], BATCH_BYTES):
            part = table.slice(first, last - first)
            yield pa.RecordBatch.from_arrays([*part.columns, encoder.encode(part[text])], names=[*part.schema.names, ids])


def decoded_batches(tables: Iterator[pa.RecordBatch], vocabulary: Vocabulary, ids: str, text: str) -> Iterator[pa.RecordBatch]:
    """The batches with the texts of their token ids."""
    for table in tables:
        yield pa.RecordBatch.from_arrays([*table.columns, decode_ids(table[ids], vocabulary)], names=[*table.schema.names, text])


def encode(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """`docs` with the token ids of each text in column `ids` (replaced if it exists).

    Null and empty texts give an empty list. The name of a special token inside a text counts as
    that token.
    """
    docs, schema = with_column(docs, ids, T.ArrayType(T.IntegerType()))
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    return docs.mapInArrow(lambda tables: encoded_batches(tables, shared.value, text, ids), schema)


def decode(encoded: DataFrame, vocabulary: Vocabulary, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """`encoded` with the text of each list of token ids in column `text` (replaced if it exists).

    A null or empty list gives an empty text.
    """
    encoded, schema = with_column(encoded, text, T.StringType())
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)
    return encoded.mapInArrow(lambda tables: decoded_batches(tables, shared.value, ids, text), schema)


def encode_and_decode(
    docs: DataFrame, vocabulary: Vocabulary, text: str = "text", ids: str = "token_ids", decoded: str = "decoded"
) -> DataFrame:
    """What `decode` gives after `encode`, in one pass: each task then needs one Python process
    with the vocabulary, not two."""
    docs, _ = with_column(docs, decoded, T.StringType())
    docs, schema = with_column(docs, ids, T.ArrayType(T.IntegerType()))
    schema = T.StructType([*schema.fields, T.StructField(decoded, T.StringType())])
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def batches(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return decoded_batches(encoded_batches(tables, shared.value, text, ids), shared.value, ids, decoded)

    return docs.mapInArrow(batches, schema)
