"""Find the documents that match a set of queries best, by the terms they share.

Only terms of the queries can score. One pass over the texts keeps each document's counts of them;
from these come the weights of terms and the impact of every term in every document. An impact
sketch folds all impacts of a document into a few hashed places, each holding the largest. Looking a
query's terms up in the sketch gives a bound that no score exceeds, for all documents and queries of
a block in one matrix product. Documents are then scored exactly in the order of their bounds, until
the next bound is below the worst of the best scores so far.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custseg.llm.scratch import Scratch
from custseg.llm.word_keys import distinct, find, slices, text_buffers, words_of

#: Documents returned for each query.
BEST = 20
#: Bytes of queries that are searched for together; more queries are searched for block by block.
QUERY_BYTES = 4 << 20
#: Places of an impact sketch, and documents whose bounds are worked out together.
PLACES, BLOCK = 512, 1024
#: Documents that are scored exactly before the threshold is looked at again.
STEP = 64
#: Groups in which results are ranked before the final ranking.
GROUPS = 64
#: ASCII characters that are no letters or digits end a term.
SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
TEXT_BYTES = 1 << 20


@dataclass
class Queries:
    """The queries of one block. `terms` are the distinct keys, ascending; query i has the terms
    numbered own[i], times[i] times each."""

    items: list
    terms: np.ndarray
    own: list[np.ndarray]
    times: list[np.ndarray]

    @staticmethod
    def read(rows: pa.Table) -> Queries:
        """Queries from rows with `item` and `texts`; those without terms are left out."""
        found = [words_of(texts.values, fold_case=True, separators=SEPARATORS).keys for texts in rows["texts"]]
        kept = [(item, *distinct(keys)) for item, keys in zip(rows["item"].to_pylist(), found, strict=True) if len(keys)]
        terms = distinct(np.concatenate([keys for _, keys, _ in kept] or [np.zeros(0, np.uint64)]))[0]
        own = [find(keys, terms) for _, keys, _ in kept]
        return Queries([item for item, _, _ in kept], terms, own, [times for _, _, times in kept])

    def lookups(self) -> np.ndarray:
        """How often each query looks at each place of a sketch, a column for each query."""
        table = np.zeros((PLACES, len(self.items)))
        for i, (own, times) in enumerate(zip(self.own, self.times, strict=True)):
            np.add.at(table[:, i], own % PLACES, times)
        return table


def term_counts(column: pa.Array, terms: np.ndarray) -> list[pa.Array]:
    """Per text: its number of terms, the known ones by number, and how often each occurs."""
    words = words_of(column, fold_case=True, separators=SEPARATORS)
    number = find(words.keys, terms)
    of_text = np.repeat(np.arange(len(column)), words.counts)[number >= 0]
    pairs, times = np.unique(of_text * max(1, len(terms)) + number[number >= 0], return_counts=True)
    ends = np.searchsorted(pairs, np.arange(len(column) + 1) * max(1, len(terms)))
    offsets = pa.array(ends, pa.int32())
    own = pa.ListArray.from_arrays(offsets, pa.array(pairs % max(1, len(terms)), pa.int32()))
    return [pa.array(words.counts, pa.int64()), own, pa.ListArray.from_arrays(offsets, pa.array(times, pa.int32()))]


class Best:
    """The best documents of one query so far: highest score first, then smallest id."""

    def __init__(self, size: int) -> None:
        self.size = size
        self.scores, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def possible(self, bounds: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Which documents could still be among the best, given bounds of their scores."""
        if len(self.scores) < self.size:
            return bounds > 0
        return (bounds > self.scores[-1]) | ((bounds == self.scores[-1]) & (ids < self.ids[-1]))

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores, scores[scores > 0]]), np.concatenate([self.ids, ids[scores > 0]])
        order = np.lexsort((ids, -scores))[: self.size]
        self.scores, self.ids = scores[order], ids[order]


@dataclass
class Documents:
    """A block of documents with the impacts of their known terms, one document after the other."""

    ids: np.ndarray
    ends: np.ndarray
    terms: np.ndarray
    impacts: np.ndarray

    def sketches(self) -> np.ndarray:
        """The largest impact at each hashed place, a row for each document."""
        table = np.zeros((len(self.ids), PLACES), np.int64)
        of_document = np.repeat(np.arange(len(self.ids)), np.diff(self.ends))
        np.maximum.at(table, (of_document, self.terms % PLACES), self.impacts)
        return table.astype(float)

    def scores(self, some: np.ndarray, own: np.ndarray, times: np.ndarray) -> np.ndarray:
        """Exact scores of some documents for a query."""
        sizes = self.ends[some + 1] - self.ends[some]
        begins = np.cumsum(sizes) - sizes
        at = np.arange(sizes.sum()) + np.repeat(self.ends[some] - begins, sizes)
        place = np.minimum(np.searchsorted(own, self.terms[at]), len(own) - 1)
        value = np.where(own[place] == self.terms[at], times[place] * self.impacts[at], 0)
        return np.diff(np.concatenate([[0], np.cumsum(value)])[np.append(begins, len(at))])


def rescore(queries: Queries, lookups: np.ndarray, docs: Documents, best: list[Best]) -> None:
    """Bring the best documents of every query up to date with one more block."""
    bounds = docs.sketches() @ lookups
    for i, top in enumerate(best):
        waiting = np.flatnonzero(top.possible(bounds[:, i], docs.ids))
        waiting = waiting[np.lexsort((docs.ids[waiting], -bounds[waiting, i]))]
        while len(waiting):
            top.add(docs.scores(waiting[:STEP], queries.own[i], queries.times[i]), docs.ids[waiting[:STEP]])
            waiting = waiting[STEP:]
            waiting = waiting[top.possible(bounds[waiting, i], docs.ids[waiting])]


def search_block(docs: DataFrame, queries: Queries, best: int, scratch: Scratch) -> DataFrame:
    """The best documents (`id`, `score`) for each query, by its place (`query`) in `queries`."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(queries)

    def counted(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tables:
            for first, last in slices(text_buffers(table["text"])[1], TEXT_BYTES):
                part = table.slice(first, last - first)
                columns = [part["id"], *term_counts(part["text"], shared.value.terms)]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "size", "terms", "times"])

    counts = docs.mapInArrow(counted, "id long, size long, terms array<int>, times array<int>")
    counts = scratch.keep(counts.where("size > 0"))
    documents, length = counts.agg(F.count("*"), F.sum("size")).first()

    def holders(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(shared.value.terms), np.int64)
        for table in tables:
            total += np.bincount(table["terms"].flatten(), minlength=len(total))
        yield pa.RecordBatch.from_pydict({"term": pa.array(np.flatnonzero(total), pa.int32()), "n": total[total > 0]})

    held = np.zeros(len(queries.terms), np.int64)
    for term, n in counts.select("terms").mapInArrow(holders, "term int, n long").groupBy("term").agg(F.sum("n")).collect():
        held[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)

    def ranked(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = shared.value
        lookups, tops = queries.lookups(), [Best(best) for _ in queries.items]
        for table in tables:
            for first in range(0, table.num_rows, BLOCK):
                part = table.slice(first, BLOCK)
                ends = np.concatenate([[0], np.cumsum(part["terms"].value_lengths())])
                terms, times = (part[name].flatten().to_numpy().astype(np.int64) for name in ("terms", "times"))
                norm = 100 - 25 + 25 * part["size"].to_numpy() * documents // length
                impacts = weights[terms] * (1_000_000_000 * times // (1000 * times + 12 * np.repeat(norm, np.diff(ends))))
                rescore(queries, lookups, Documents(part["id"].to_numpy(), ends, terms, impacts), tops)
        found = {
            "query": np.repeat(np.arange(len(tops), dtype=np.int32), [len(top.ids) for top in tops]),
            "id": np.concatenate([top.ids for top in tops]),
            "score": np.concatenate([top.scores for top in tops]),
        }
        yield pa.RecordBatch.from_pydict(found)

    return counts.where("id is not null").mapInArrow(ranked, "query int, id long, score long")


def search(
    docs: DataFrame, queries: DataFrame, best: int = BEST, key: str = "doc_id", text: str = "text", item: str = "item_id"
) -> DataFrame:
    """The `best` documents for each query: `item`, `rank` from 1, `key` and `score`, highest first.

    `queries` has the columns `item` and `text`. Terms are runs of letters, digits and characters
    beyond ASCII; A-Z count as a-z. Equal scores are ranked by `key`, a whole number. Documents
    that score 0 are left out, so null or empty texts and queries give no rows. Repeated documents
    are ranked one by one; documents without an id count in the weights only. Equal queries count
    once, different ones with the same id as one text. Queries without an id are left out.
    """
    scratch = Scratch(docs.sparkSession, "search")
    docs = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    asked = queries.select(F.col(item).alias("item"), F.col("text").alias("text")).dropna().distinct()
    asked = asked.groupBy("item").agg(F.array_sort(F.collect_list("text")).alias("texts"))
    size = asked.agg(F.sum(F.octet_length(F.array_join("texts", " ")))).first()[0] or 0
    blocks, parts = math.ceil(size / QUERY_BYTES), []
    for block in range(blocks):
        rows = Queries.read(asked.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).orderBy("item").toArrow())
        if rows.items:
            names = docs.sparkSession.createDataFrame([*enumerate(rows.items)], f"query int, item {asked.schema['item'].dataType.simpleString()}")
            parts.append(search_block(docs, rows, best, scratch).join(F.broadcast(names), "query").drop("query"))
    empty = asked.select("item", F.lit(0).cast("long").alias("id"), F.lit(0).cast("long").alias("score")).limit(0)
    found = reduce(DataFrame.unionByName, parts, empty)
    order = [F.desc("score"), F.asc("id")]
    for within in ([F.col("item"), F.pmod(F.xxhash64("id"), F.lit(GROUPS))], [F.col("item")]):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*within).orderBy(*order))).where(F.col("rank") <= best)
    return found.select(F.col("item").alias(item), "rank", F.col("id").alias(key), "score")
