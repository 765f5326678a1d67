"""Pack tokenised documents into as few training sequences of fixed size as possible.

Documents are turned into token ids, each with an end token; only those longer than a sequence are
cut into pieces. How many pieces there are of each length is all that planning needs
(`bin_completion`). Pieces of one length are then numbered over all tasks, and each number has its
place in the plan, so no task holds more than its share of pieces, whatever their lengths.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import compress, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from custseg.llm.bin_completion import Filling, plan_fillings
from custseg.llm.bpe import Numbered, Ragged
from custseg.llm.scratch import Scratch
from custseg.llm.word_keys import slices, text_buffers

#: Tokens in a sequence, and the token behind each document.
SIZE, END = 2048, 0
#: Bytes of text that are tokenised together; a longer text is worked on in parts of as many characters.
TEXT_BYTES = 4 << 20
#: Words whose tokens a task remembers; beyond it, it starts anew.
REMEMBERED = 400_000
#: Pieces of one length that are numbered in one group, on average.
GROUP = 20_000
PIECES = "piece int, start long, length long, ids_crc32 long, token_ids array<int>"


class WordTokens:
    """Token ids of texts for a tokenizer that drops capitals and white space, so that each word can
    be looked up. `numbers` has a number for each known word, and `tokens` its ids."""

    def __init__(self, tokenizer: str) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.plain = Tokenizer(self.tokenizer.model)  # for small ASCII letters, which need no preparation
        self.plain.pre_tokenizer = WhitespaceSplit()
        whole, *words = (self.tokenizer.encode(text, add_special_tokens=False).ids for text in ("Two words,", "two", "words", ","))
        if whole != sum(words, []):
            raise ValueError("this tokenizer has tokens that cross words, or keeps capitals or white space")
        suffix = json.loads(tokenizer)["model"].get("end_of_word_suffix")
        vocabulary = self.tokenizer.get_vocab()
        self.is_last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.is_last[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        self.forget()

    def forget(self) -> None:
        self.numbers = Numbered({"": 0})
        self.tokens = Ragged(np.zeros(0, np.int32), np.zeros(1, np.int64))

    def of_letters(self, words: list[str], tokenizer: Tokenizer) -> Ragged:
        """Tokens of words that are letters only: each ends at the first token that can end a word."""
        found = tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0]
        ids = np.array(found.ids, np.int32)
        ends = np.flatnonzero(self.is_last[ids]) + 1
        return Ragged(ids, ends) if len(ends) == len(words) else self.of_any(words)

    def of_any(self, words: list[str]) -> Ragged:
        """Tokens of words, told apart by the place in the text that each token comes from."""
        found = self.tokenizer.encode(" ".join(words), add_special_tokens=False)
        begins = np.fromiter((span[0] for span in found.offsets), np.int64, len(found.offsets))
        after = np.cumsum([len(word) + 1 for word in words])
        return Ragged(np.array(found.ids, np.int32), np.searchsorted(begins, after))

    def learn(self, words: list[str]) -> None:
        """Encode new words together and remember the tokens of each."""
        kinds = np.fromiter((2 - word.lower().isalpha() * (1 + (word.isascii() and word.islower())) for word in words), np.int8, len(words))
        order, found = np.argsort(kinds, kind="stable"), []
        simple, letters, others = ([*compress(words, kinds == kind)] for kind in range(3))
        if simple:
            found.append(self.of_letters(simple, self.plain))
        if letters:
            found.append(self.of_letters(letters, self.tokenizer))
        if others:
            found.append(self.of_any(others))
        new, rows = Ragged.join(found), np.argsort(order)
        sizes = np.diff(new.ends, prepend=0)[rows]
        self.tokens = Ragged.join([self.tokens, Ragged(new.take(rows), np.cumsum(sizes))])

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Token ids of each text."""
        if len(self.numbers) > REMEMBERED:
            self.forget()
        texts = pc.replace_substring(pc.fill_null(texts, ""), "\n", " ")
        texts = pc.replace_substring_regex(texts, r"([A-Za-z])([.,;:!?])( |$)", r"\1 \2\3")
        if not pc.any(pc.match_substring(texts, "<|")).as_py():  # names of special tokens keep their capitals
            texts = pc.ascii_lower(texts)
        cells = pc.split_pattern(texts, " ")
        found = cells.flatten().dictionary_encode()
        words = found.dictionary.to_pylist()
        known = len(self.numbers)
        rows = np.array([*map(self.numbers.__getitem__, words)], np.int64)[found.indices.to_numpy()]
        if len(self.numbers) > known:
            self.learn([*islice(self.numbers, known, None)])
        sizes = np.diff(self.tokens.ends, prepend=0)[rows]
        ends = np.concatenate([[0], np.cumsum(sizes)])[np.cumsum(cells.value_lengths().to_numpy())]
        return np.split(self.tokens.take(rows), ends[:-1])


@lru_cache(1)
def word_tokens(tokenizer: str) -> WordTokens:
    """Known words stay for the next task of the same process."""
    return WordTokens(tokenizer)


def parts(text: str) -> Iterator[str]:
    """A text in parts of about TEXT_BYTES characters that end at blanks."""
    first = 0
    while (cut := text.find(" ", first + TEXT_BYTES)) >= 0:
        yield text[first:cut]
        first = cut
    yield text[first:]


def cut(ids: Iterator[np.ndarray], size: int) -> Iterator[bytes]:
    """The ids of one document as little-endian bytes, in pieces of `size` tokens; the last may be shorter."""
    waiting = b""
    for more in ids:
        waiting += more.astype("<i4").tobytes()
        full = len(waiting) // (4 * size) * 4 * size
        yield from (waiting[at : at + 4 * size] for at in range(0, full, 4 * size))
        waiting = waiting[full:]
    if waiting:
        yield waiting


def token_pieces(
    docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", size: int = SIZE, end: int = END, ids: bool = True
) -> DataFrame:
    """The pieces of each document: `key`, `piece`, `start`, `length`, `ids_crc32` and `token_ids`.

    `tokenizer` is the content of a tokenizer file. A null or empty text is its end token alone.
    Without `ids`, `token_ids` is null.
    """
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    last = np.array([end])

    def batches(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokens(shared.value)
        for table in tables:
            for first, upto in slices(text_buffers(table["text"])[1], TEXT_BYTES):
                texts = table["text"].slice(first, upto - first)
                if len(texts) == 1:
                    found = [(words.encode(pa.array([part]))[0] for part in parts(texts[0].as_py() or ""))]
                else:
                    found = [iter([one]) for one in words.encode(texts)]
                yield piece_rows(table["key"].slice(first, upto - first), found)

    def piece_rows(keys: pa.Array, found: list[Iterator[np.ndarray]]) -> pa.RecordBatch:
        rows, own = [], []
        for row, document in enumerate(found):
            for at, piece in enumerate(cut(with_end(document), size)):
                own.append(row)
                tokens = np.frombuffer(piece, "<i4") if ids else None
                rows.append((at, at * size, len(piece) // 4, zlib.crc32(piece), tokens))
        columns = zip(*rows, strict=True)
        kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
        arrays = [pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True)]
        return pa.RecordBatch.from_arrays([keys.take(pa.array(own)), *arrays], names=["key", *(c.split()[0] for c in PIECES.split(", "))])

    def with_end(document: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
        yield from document
        yield last

    kind = docs.schema["key"].dataType.simpleString()
    return docs.mapInArrow(batches, f"key {kind}, {PIECES}").withColumnRenamed("key", key)


@dataclass
class Places:
    """Where the pieces of one length go. From number first[i] on, sequences from sequence[i] on
    hold each[i] of them, one behind the other from offset[i] on."""

    first: np.ndarray
    sequence: np.ndarray
    each: np.ndarray
    offset: np.ndarray

    @staticmethod
    def of(plan: list[Filling]) -> dict[int, Places]:
        """The places of every length in a plan."""
        runs: dict[int, list[tuple[int, int, int, int]]] = {}
        taken: dict[int, int] = {}
        sequence = 0
        for filling, times in plan:
            offset = 0
            for length, each in filling.items():
                runs.setdefault(length, []).append((taken.get(length, 0), sequence, each, offset))
                taken[length] = taken.get(length, 0) + each * times
                offset += each * length
            sequence += times
        return {length: Places(*np.array(rows, np.int64).T) for length, rows in runs.items()}

    def find(self, number: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the pieces with these numbers."""
        run = np.searchsorted(self.first, number, side="right") - 1
        beyond = number - self.first[run]
        return self.sequence[run] + beyond // self.each[run], self.offset[run] + beyond % self.each[run] * length


def numbered(pieces: DataFrame, order: list[str]) -> DataFrame:
    """`pieces` with `number`, gapless from 0 for each length. Equal pieces may change places."""
    groups = pieces.count() // GROUP + 1
    pieces = pieces.withColumn("__group", F.pmod(F.xxhash64(*order), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("__group").rowsBetween(Window.unboundedPreceding, -1)
    sizes = pieces.groupBy("length", "__group").agg(F.count("*").alias("__n"))
    sizes = sizes.select("length", "__group", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__before"))
    within = F.row_number().over(Window.partitionBy("length", "__group").orderBy(*order)) - 1
    rows = pieces.withColumn("__within", within).join(sizes, ["length", "__group"])
    return rows.withColumn("number", F.col("__before") + F.col("__within")).drop("__group", "__before", "__within")


def packed(pieces: DataFrame, order: list[str], size: int = SIZE) -> DataFrame:
    """All columns of `pieces` plus `sequence_id` and `offset`, their place in sequences of `size`.

    Each piece has a `length` from 1 to `size`. The columns in `order` tell pieces apart; those that
    are equal in all of them must be equal in length too. An empty table gives an empty result.
    """
    pieces = Scratch(pieces.sparkSession, "packing").keep(pieces)
    counts = np.zeros(size + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():
        counts[length] = n
    places = pieces.sparkSession.sparkContext.broadcast(Places.of(plan_fillings(counts)))

    def placed(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tables:
            lengths, numbers = table["length"].to_numpy(), table["number"].to_numpy()
            found = np.zeros((2, table.num_rows), np.int64)
            order = np.argsort(lengths, kind="stable")
            for some in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
                if len(some):
                    found[:, some] = places.value[int(lengths[some[0]])].find(numbers[some], int(lengths[some[0]]))
            yield pa.RecordBatch.from_arrays([*table.columns, *map(pa.array, found)], names=[*table.schema.names, "sequence_id", "offset"])

    rows = numbered(pieces, order)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(placed, f"{schema}, sequence_id long, offset long").drop("number")


def pack_documents(
    docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", size: int = SIZE, end: int = END, ids: bool = True
) -> DataFrame:
    """The pieces of all documents, as `token_pieces` gives them, with `sequence_id` and `offset`."""
    return packed(token_pieces(docs, tokenizer, key, text, size, end, ids), [key, "piece", "ids_crc32"], size)


def token_sequences(placed: DataFrame) -> DataFrame:
    """The packed sequences themselves: `sequence_id` and `token_ids`."""
    rows = placed.groupBy("sequence_id").agg(F.array_sort(F.collect_list(F.struct("offset", "token_ids"))).alias("pieces"))
    return rows.select("sequence_id", F.flatten("pieces.token_ids").alias("token_ids"))
