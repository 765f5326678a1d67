"""Find phrases whose words occur together more often than chance explains, for each language.

Tasks count the word sequences of their texts in automata (`phrase_automaton`). These are cut into
ranges of beginnings, and all automata of a range are united, adding up their weights. Ranges are
chosen from a sample of sequences, so that each holds about the same number; a frequent beginning may
fill several ranges. How often the parts of a phrase occur is looked up in automata of all frequent
sequences, again by their beginning.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custseg.llm.bpe import Numbered
from custseg.llm.decontamination import sent_if_small
from custseg.llm.phrase_automaton import Automaton, packed, unpacked
from custseg.llm.scratch import Scratch
from custseg.llm.word_keys import is_separator, mix, slices, text_buffers, word_spans, words_of

#: Words in a phrase at most, occurrences that it needs, and phrases returned for each language.
LONGEST, OCCURRENCES, BEST = 5, 100, 2000
#: Bytes of text that are counted together, and text in a range, on average.
TEXT_BYTES, RANGE_BYTES = 8 << 20, 8 << 20
#: Ranges that a task deals its sequences to at most. Where there are more, sequences are first united
#: in coarser ranges, so that the rows a task writes do not grow with the data.
FAN_OUT = 512
#: Texts that ranges are chosen from.
SAMPLED_TEXTS = 1000
#: Counted phrases in an automaton that looks up parts of phrases, on average.
LOOKED_UP = 100_000
#: Leading bits of the first words' keys that make up the place of a sequence.
PLACE_BITS = (20, 20, 12, 12)
BREAKS = b".,;:!?\n\x0b\x0c\r"
SEPARATORS = b" \t" + BREAKS
UNKNOWN = "und"

PARTS = "lang string, lot int, range int, words binary, automaton binary"
COUNTS = "lang string, phrase string, size int, n long"


def keys_of(words: list[str]) -> np.ndarray:
    """A key for each word, and a last one for the number -1."""
    return np.append(words_of(pa.array(words, pa.string()), separators=SEPARATORS).keys, np.uint64(0))


def place(keys: np.ndarray, rows: np.ndarray, lang: str, size: int = LONGEST, fill: int = 0) -> np.ndarray:
    """Where sequences lie among all others, by the keys of their first words. Those that begin with
    the same `size` words lie between the places with `fill` 0 and 1."""
    found = np.zeros(len(rows), np.uint64)
    for at, bits in enumerate(PLACE_BITS):
        own = keys if at else mix(keys ^ keys_of([f"{lang}-"])[0])
        part = (own >> np.uint64(64 - bits))[rows[:, at]] if at < size else np.uint64(fill * ((1 << bits) - 1))
        found = found << np.uint64(bits) | part
    return found


def sequences(texts: pa.Array) -> tuple[list[str], np.ndarray]:
    """The distinct words of some texts, and the words from each word on, up to the end of its piece of
    text and LONGEST at most, by number."""
    data, offsets = text_buffers(texts)
    data = data[offsets[0] : offsets[-1]]
    starts, upto = word_spans(data, offsets, SEPARATORS)
    if not len(starts):
        return [], np.zeros((0, LONGEST), np.int32)
    _, first, number = np.unique(words_of(texts, fold_case=True, separators=SEPARATORS).keys, return_index=True, return_inverse=True)
    ends = np.append(np.flatnonzero(is_separator(SEPARATORS)[data]), len(data))
    text_ends = (offsets[1:] - offsets[0])[np.searchsorted(upto, first, side="right")]
    last = np.minimum(ends[np.searchsorted(ends, starts[first])], text_ends)
    words = [data[a:b].tobytes().lower().decode() for a, b in zip(starts[first].tolist(), last.tolist(), strict=True)]
    breaks = np.searchsorted(np.flatnonzero(is_separator(BREAKS)[data]), starts)
    new = np.ones(len(starts) + 1, bool)
    new[1:-1] = breaks[1:] != breaks[:-1]
    new[upto] = True
    piece_ends = np.flatnonzero(new)[np.cumsum(new[:-1])]
    at = np.arange(len(starts))
    number = np.append(number, np.full(LONGEST, -1)).astype(np.int32)
    return words, np.stack([np.where(at + k < piece_ends, number[at + k], -1) for k in range(LONGEST)], 1)


def dealt(lang: str, lot: int, words: list[str], rows: np.ndarray, weights: np.ndarray, borders: np.ndarray) -> pa.Table:
    """Automata of the sequences, one for each range that has any."""
    ranges, root = np.unique(np.searchsorted(borders, place(keys_of(words), rows, lang), side="right"), return_inverse=True)
    names, automata = [], []
    for part in Automaton.build(rows, weights, root).cut(len(ranges)):
        used, numbers = np.unique(np.concatenate([level.words for level in part.levels]), return_inverse=True)
        cuts = np.cumsum([len(level.words) for level in part.levels])[:-1]
        for level, own in zip(part.levels, np.split(numbers.astype(np.int32), cuts), strict=True):
            level.words = own
        names.append("\n".join(map(words.__getitem__, used.tolist())).encode())
        automata.append(part.to_bytes())
    return pa.table(
        {
            "lang": pa.array([lang] * len(ranges), pa.string()),
            "lot": pa.array([lot] * len(ranges), pa.int32()),
            "range": pa.array(ranges, pa.int32()),
            "words": pa.array(map(packed, names), pa.binary()),
            "automaton": pa.array(map(packed, automata), pa.binary()),
        }
    )


def united(table: pa.Table) -> tuple[list[str], np.ndarray, np.ndarray]:
    """All words of some automata, and their sequences with weights; equal ones are not yet added up."""
    numbers, rows, weights = Numbered(), [], []
    for names, automaton in zip(table["words"], table["automaton"], strict=True):
        own, times = Automaton.from_bytes(unpacked(automaton.as_py())).rows()
        words = unpacked(names.as_py()).decode().split("\n")
        rows.append(np.array([*map(numbers.__getitem__, words), -1], np.int32)[own])
        weights.append(times)
    return [*numbers], np.concatenate(rows), np.concatenate(weights)


def frequent(table: pa.Table, borders: np.ndarray, occurrences: int) -> pa.Table:
    """Sequences of one range that occur often enough. Those that other ranges may hold too are given
    in any case. An empty phrase has the number of all words."""
    lang = table["lang"][0].as_py()
    words, rows, weights = united(table)
    automaton = Automaton.build(rows, weights, np.zeros(len(rows), np.int64))
    keys = keys_of(words)
    found = [("", 0, int(weights.sum()))]
    for at, level in enumerate(automaton.levels):
        own = automaton.sequences(at, np.arange(len(level.words)))
        low, high = (np.searchsorted(borders, place(keys, own, lang, at + 1, fill), side="right") for fill in (0, 1))
        arcs = np.flatnonzero((level.weights >= occurrences) | (low != high))
        texts = (" ".join(map(words.__getitem__, row[: at + 1])) for row in automaton.sequences(at, arcs).tolist())
        found += [(text, at + 1, n) for text, n in zip(texts, level.weights[arcs].tolist(), strict=True)]
    phrase, size, n = zip(*found, strict=True)
    return pa.table({"lang": [lang] * len(found), "phrase": phrase, "size": pa.array(size, pa.int32()), "n": n})


def choose_borders(docs: DataFrame) -> np.ndarray:
    """Places between ranges, from a sample of texts."""
    rows, size = docs.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()

    def places(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tables:
            for lang, texts in zip(table["lang"].to_pylist(), table["text"], strict=True):
                words, own = sequences(pa.array([texts.as_py()], pa.string()))
                yield pa.RecordBatch.from_pydict({"place": place(keys_of(words), own, lang).view(np.int64)})

    sample = docs.sample(min(1.0, SAMPLED_TEXTS / max(1, rows)), seed=7)
    found = np.sort(sample.mapInArrow(places, "place long").toArrow()["place"].to_numpy().view(np.uint64))
    ranges = max(8, math.ceil(size / RANGE_BYTES))
    return found[np.arange(1, ranges) * len(found) // ranges] if len(found) else found


def phrase_counts(docs: DataFrame, occurrences: int = OCCURRENCES) -> DataFrame:
    """How often (`n`) each `phrase` of up to LONGEST words occurs in the texts of each `lang`, if at
    least `occurrences` times. The empty phrase has the number of all words."""
    borders = choose_borders(docs)
    step = math.ceil((len(borders) + 1) / FAN_OUT)
    coarse = borders[step - 1 :: step]

    def count(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tables:
            for first, last in slices(text_buffers(table["text"])[1], TEXT_BYTES):
                part = table.slice(first, last - first)
                for lang in pc.unique(part["lang"]).to_pylist():
                    words, rows = sequences(part["text"].filter(pc.equal(part["lang"], lang)))
                    if len(rows):
                        yield from dealt(lang, len(rows) % step, words, rows, np.ones(len(rows), np.int64), coarse).to_batches()

    def refine(table: pa.Table) -> pa.Table:
        return dealt(table["lang"][0].as_py(), 0, *united(table), borders)

    parts = docs.mapInArrow(count, PARTS)
    if step > 1:
        parts = parts.groupBy("lang", "lot", "range").applyInArrow(refine, PARTS)
    counts = parts.groupBy("lang", "range").applyInArrow(lambda table: frequent(table, borders, occurrences), COUNTS)
    return counts.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")).where((F.col("n") >= occurrences) | (F.col("size") == 0))


def with_group(rows: DataFrame, phrase: str, groups: int) -> DataFrame:
    """Deal phrases by language and their first two words."""
    return rows.withColumn("__group", F.pmod(F.xxhash64("lang", F.substring_index(phrase, " ", 2)), F.lit(groups)))


def part_counts(asked: DataFrame, counts: DataFrame) -> DataFrame:
    """`asked` with `part_n`: how often its phrase `part` occurs, from automata of all of `counts`."""
    groups = counts.count() // LOOKED_UP + 1
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in asked.schema)

    def look_up(asked: pa.Table, counts: pa.Table) -> pa.Table:
        texts, langs = (
            pa.chunked_array([*counts[of].chunks, *asked[to].chunks], pa.string()).combine_chunks()
            for of, to in (("phrase", "part"), ("lang", "lang"))
        )
        words = pc.split_pattern(texts, " ")
        rows = np.full((len(texts), 1 + LONGEST), -1, np.int32)
        rows[:, 0] = langs.dictionary_encode().indices
        rows[:, 1:][np.arange(LONGEST) < words.value_lengths().to_numpy()[:, None]] = words.flatten().dictionary_encode().indices
        known = counts.num_rows
        automaton = Automaton.build(rows[:known], counts["n"].to_numpy(), np.zeros(known, np.int64), beginnings=False)
        return asked.drop_columns(["__group"]).append_column("part_n", pa.array(automaton.weights(rows[known:])))

    asked = with_group(asked, "part", groups).groupBy("__group")
    counts = with_group(counts.select("lang", "phrase", "n"), "phrase", groups).groupBy("__group")
    return asked.cogroup(counts).applyInArrow(look_up, f"{schema}, part_n long")


def collocations(
    docs: DataFrame, best: int = BEST, occurrences: int = OCCURRENCES, text: str = "text", lang: str = "lang"
) -> DataFrame:
    """The `best` phrases of two to LONGEST words for each language: `lang`, `rank` from 1, `phrase`,
    `a`, `l`, `r`, `n` and `score`.

    A phrase occurs `a` times, and at least `occurrences` times. Cut in two, its parts occur `l` and `r`
    times, among `n` words in all; its score, 1000 * a * n / (l * r) rounded down, is that of the cut
    where it is lowest, the first of these if there are several. Phrases that always occur inside the
    same longer phrase are left out. Equal scores are ranked by `a`, then by phrase. A-Z count as a-z,
    and phrases do not go beyond marks or line ends. Null texts have no words, a null language is
    `und`, and repeated rows count each time.
    """
    scratch = Scratch(docs.sparkSession, "collocations")
    docs = docs.select(F.coalesce(lang, F.lit(UNKNOWN)).alias("lang"), F.coalesce(text, F.lit("")).alias("text"))
    counts = scratch.keep(phrase_counts(docs, occurrences))
    phrases = counts.where("size > 1").withColumnRenamed("n", "a").withColumn("cut", F.explode(F.expr("sequence(1, size - 1)")))
    left = F.expr("substring_index(phrase, ' ', cut)")
    right = F.expr("substring_index(phrase, ' ', cut - size)")
    sides = F.explode(F.array(*(F.struct(F.lit(i).alias("side"), part.alias("part")) for i, part in enumerate((left, right)))))
    asked = phrases.withColumn("own", sides).select("lang", "phrase", "size", "a", "cut", "own.side", "own.part")
    found = scratch.keep(part_counts(asked, counts.where("size > 0")))
    inside = found.where("part_n = a and size > 2 and (side = 0 and cut = size - 1 or side = 1 and cut = 1)")
    inside = inside.select("lang", F.col("part").alias("phrase")).distinct()
    n_words = counts.where("size = 0").select("lang", "n")
    of_side = [F.max(F.when(F.col("side") == i, F.col("part_n"))).alias(name) for i, name in enumerate("lr")]
    cuts = found.groupBy("lang", "phrase", "a", "cut").agg(*of_side).join(sent_if_small(n_words), "lang")
    exact = {name: f"cast({name} as decimal(15, 0))" for name in "alrn"}
    score = F.expr(f"(1000 * {exact['a']} * {exact['n']}) div ({exact['l']} * {exact['r']})").alias("score")
    lowest = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score, "cut", "l", "r")).alias("lowest"))
    rows = lowest.join(inside, ["lang", "phrase"], "left_anti")
    for within in (["lang", F.pmod(F.xxhash64("phrase"), F.lit(64))], ["lang"]):
        rank = F.row_number().over(Window.partitionBy(*within).orderBy(F.desc("lowest.score"), F.desc("a"), "phrase"))
        rows = rows.withColumn("rank", rank).where(F.col("rank") <= best)
    return rows.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "lowest.l", "lowest.r", "n", "lowest.score")
