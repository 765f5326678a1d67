"""Exact join of documents whose sets of word shingles are similar.

Jaccard distance is a metric, so distances to a pivot bound those between other texts. Most texts
have nothing in common and lie at distance 1 from each other; only texts that share a rare shingle
can link. Each text therefore joins the regions of the pivots it shares one with. A region of
bounded size is compared as a whole. A larger one is cut into blocks, compared block by block, and
then joined again: texts that are connected to most others stay where they are, and each of the
rest is copied to the blocks within the window that the triangle inequality leaves for a link.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custseg.llm import key_exchange as kx
from custseg.llm.components import connected_components, relabel
from custseg.llm.scratch import Scratch
from custseg.llm.word_keys import Words, distinct, find, mix, window_keys, words_of

#: Words in a shingle, and the similarity in per cent from which two documents link.
SHINGLE, SIMILARITY = 5, 75
#: Texts that are compared as a whole, on average, and shingles counted at once.
GROUP, COLUMNS = 256, 4096
#: Counts of documents per shingle stop here; they only order the shingles.
MOST = 255


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of every text, text by text, and their ends. A text with fewer words than
    a shingle has one shingle of all its words; one without words has none."""
    keys, inside = window_keys(words, size)
    for i in np.flatnonzero((words.counts > 0) & (words.counts < size)):
        first, last = words.starts[i], words.ends[i]
        key = np.full(1, last - first, np.uint64)
        for word in words.keys[first:last]:
            key = mix(key * np.uint64(31) + word)
        keys[first], inside[first] = key[0], True
    sets = [
        distinct(keys[a:b][inside[a:b]])[0] for a, b in zip(words.starts.tolist(), words.ends.tolist(), strict=True)
    ]
    return np.concatenate([*sets, np.zeros(0, np.uint64)]), np.cumsum([len(s) for s in sets], dtype=np.int64)


def documents_with(keys: np.ndarray, notes: np.ndarray) -> np.ndarray:
    """In how many documents each key occurs, by the counts of the chunks."""
    several, counts = distinct(keys)
    at = find(keys, several[counts > 1])
    shared = at >= 0
    total = np.bincount(at[shared], weights=notes[shared])
    out = notes.copy()
    out[shared] = np.minimum(total, MOST)[at[shared]]
    return out


def texts_and_copies(docs: DataFrame, key: str, text: str, scratch: Scratch) -> DataFrame:
    """Each document's id and `first`, the smallest id with the same text."""
    marks = [F.xxhash64(F.lit(seed), text).alias(f"mark_{seed}") for seed in (1, 2)]
    marked = docs.select(F.col(key).alias("id"), *marks)
    firsts = marked.groupBy("mark_1", "mark_2").agg(F.min("id").alias("first"))
    return scratch.keep(marked.join(firsts, ["mark_1", "mark_2"]).select("id", "first"))


def rare_shingles(
    docs: DataFrame, copies: DataFrame, key: str, text: str, size: int, similarity: int
) -> DataFrame:
    """For each different text: `id`, `n` (set size) and, if enough of its shingles occur in other
    texts for a link, `shared` (those, packed) and `rare` (the rarest: linked texts have one in common)."""
    chunks = kx.chunk_count(docs, text)
    dealt = kx.in_chunks(docs.select(F.col(key).alias("id"), F.col(text).alias("text")), "id", chunks)
    copies = kx.in_chunks(copies.where("id <> first").select("id"), "id", chunks)
    nothing = {name: F.lit(None).cast(kind) for name, kind in (("bucket", "int"), ("step", "int"), ("reply", "binary"))}

    def sets(table: pa.Table, others: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        copied = pa.compute.is_in(table["id"], value_set=others["id"].combine_chunks().drop_null())
        table = table.filter(pa.compute.invert(copied))
        keys, ends = shingle_sets(words_of(table["text"], fold_case=True), size)
        return table, keys, ends, *distinct(keys)

    def ask(table: pa.Table, others: pa.Table) -> pa.Table:
        if not table.num_rows:
            return kx.no_requests()
        chunk = table[kx.CHUNK][0].as_py()
        _, _, _, known, counts = sets(table, others)
        return kx.requests(chunk, 1, known, np.minimum(counts, MOST).astype(np.uint8), chunks, short=True)

    def choose(table: pa.Table, others: pa.Table) -> pa.Table:
        table, keys, ends, known, _ = sets(table, others)
        said = kx.replies(others, 1, len(known))
        often = said > 1
        at = find(keys, known[often])
        counts = np.where(at >= 0, said[often][at] if often.any() else 1, 1)
        shared, rare = [], []
        for first, last in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=False):
            own, often = keys[first:last], counts[first:last]
            needed = -(-similarity * len(own) // 100)
            if not len(own) or (often > 1).sum() < needed:
                shared.append(None)
                rare.append(None)
                continue
            order = np.lexsort((own, often))[: len(own) - needed + 1]
            shared.append(own[often > 1].tobytes())
            rare.append(own[order[often[order] > 1]].view(np.int64))
        return pa.table(
            {
                "id": table["id"],
                "n": pa.array(np.diff(ends, prepend=0), pa.int64()),
                "shared": pa.array(shared, pa.binary()),
                "rare": pa.array(rare, pa.list_(pa.int64())),
            }
        )

    by_chunk, others = dealt.groupBy(kx.CHUNK), copies.groupBy(kx.CHUNK)
    asked = by_chunk.cogroup(others).applyInArrow(ask, kx.REQUEST_SCHEMA)
    said = kx.answered(asked, documents_with, short=True).unionByName(copies.withColumns(nothing), allowMissingColumns=True)
    kind = docs.schema[key].dataType.simpleString()
    return by_chunk.cogroup(said.groupBy(kx.CHUNK)).applyInArrow(
        choose, f"id {kind}, n long, shared binary, rare array<long>"
    )


def pivot_regions(texts: DataFrame) -> DataFrame:
    """`pivot`, `id`: each text in the region of every pivot that it shares a rare shingle with.

    The pivot of a shingle is its text that comes first in an order that is the same for all
    shingles, so a text has few pivots, and two texts that may link meet in a region at least.
    """
    rows = texts.where("rare is not null").select(F.explode("rare").alias("shingle"), "id")
    order = F.struct(F.xxhash64(F.lit(3), "id").alias("order"), F.col("id").alias("pivot"))
    pivots = rows.groupBy("shingle").agg(F.min(order).alias("best"), F.count("id").alias("texts")).where("texts > 1")
    return rows.join(pivots, "shingle").select("best.pivot", "id").distinct()


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Size of the intersection of every two sets."""
    keys = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    known, counts = distinct(keys)
    at = find(keys, known[counts > 1])
    owner, at = owner[at >= 0], at[at >= 0]
    order = np.argsort(at, kind="stable")
    owner, at = owner[order], at[order]
    total = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(at[-1]) + 1 if len(at) else 0, COLUMNS):
        part = slice(*np.searchsorted(at, [first, first + COLUMNS]))
        holds = np.zeros((len(sets), COLUMNS), np.float32)
        holds[owner[part], at[part] - first] = 1
        total += holds @ holds.T
    return total.astype(np.int64)


def spanning_links(ids: list, joined: np.ndarray) -> tuple[list, list]:
    """Links that connect the same ids as all links of the matrix do."""
    left, right, open_ = [], [], np.ones(len(ids), bool)
    for start in range(len(ids)):
        reached = [start] if open_[start] else []
        open_[start] = False
        for at in reached:
            new = np.flatnonzero(joined[at] & open_)
            open_[new] = False
            reached += new.tolist()
            left += [ids[at]] * len(new)
            right += [ids[i] for i in new]
    return left, right


def joined_groups(members: DataFrame, texts: DataFrame, keys: list[str], similarity: int) -> DataFrame:
    """Compare the texts of each group of bounded size: `a`, `b`, links that connect what is similar,
    and `pivot`, `id`, `distance` to the pivot for each text in the group of its `pivot`."""
    kind = texts.schema["id"].dataType.simpleString()
    schema = f"a {kind}, b {kind}, pivot {kind}, distance double"

    def compare(table: pa.Table) -> pa.Table:
        sizes, ids = table["n"].to_numpy(), table["id"].to_pylist()
        both = common_counts([np.frombuffer(s.as_buffer(), np.uint64) for s in table["shared"]])
        union = sizes[:, None] + sizes[None, :] - both
        left, right = spanning_links(ids, 100 * both >= similarity * union)
        pivot = table["pivot"][0].as_py()
        near = 1 - (both / union)[ids.index(pivot)] if pivot in ids else np.zeros(0)
        to_pivot = ids if len(near) else []
        none = pa.nulls(len(left), table["id"].type)
        return pa.table(
            {
                "a": pa.chunked_array([pa.array(left, none.type), pa.array(to_pivot, none.type)]),
                "b": pa.chunked_array([pa.array(right, none.type), pa.nulls(len(to_pivot), none.type)]),
                "pivot": pa.chunked_array([none, pa.array([pivot] * len(to_pivot), none.type)]),
                "distance": pa.chunked_array([pa.nulls(len(left), pa.float64()), pa.array(near, pa.float64())]),
            }
        )

    packed = texts.where("shared is not null").select("id", "n", "shared")
    return members.join(packed, "id").groupBy(*keys).applyInArrow(compare, schema)


def across_blocks(measured: DataFrame, labels: DataFrame, similarity: int) -> DataFrame:
    """Groups for the texts of a large region that its blocks left unconnected.

    The texts connected to most others stay in blocks by their distance to the pivot. Each other
    text is copied to the blocks at a distance where the triangle inequality allows a link.
    """
    reach = 1 - similarity / 100
    rows = measured.join(labels, measured["id"] == labels["node"]).select(
        "pivot", "id", "label", F.floor(F.col("distance") / reach + 1e-9).alias("ring")
    )
    by_label = rows.groupBy("pivot", "label").count()
    main = by_label.groupBy("pivot").agg(F.max(F.struct("count", "label")).alias("main"), F.sum("count").alias("all"))
    main = main.select("pivot", F.col("main.label").alias("main"), (F.col("all") - F.col("main.count")).alias("others"))
    rows = rows.join(main.where("others > 0"), "pivot").withColumn("apart", F.expr("label <> main"))
    rings = rows.groupBy("pivot", "ring").agg(F.ceil(F.count("id") / GROUP).alias("blocks"))
    parts = F.ceil(F.col("others") / GROUP)
    stay = (
        rows.join(rings, ["pivot", "ring"])
        .withColumn("block", F.pmod(F.xxhash64(F.lit(5), "id"), "blocks"))
        .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
    )
    copied = (
        rows.where("apart")
        .withColumn("part", F.pmod(F.xxhash64(F.lit(6), "id"), parts))
        .withColumn("ring", F.explode(F.expr("array(ring - 1, ring, ring + 1)")))
        .join(rings, ["pivot", "ring"])
        .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    )
    columns = ["pivot", "ring", "block", "part", "id"]
    return stay.select(*columns).union(copied.select(*columns)).distinct()


def linked_texts(texts: DataFrame, scratch: Scratch, similarity: int) -> DataFrame:
    """`node`, `label`: the smallest id connected by links, for each text that has any."""
    regions = scratch.keep(pivot_regions(texts))
    sizes = regions.groupBy("pivot").agg(F.ceil(F.count("id") / GROUP).alias("blocks"))
    placed = regions.join(sizes, "pivot").withColumn("block", F.pmod(F.xxhash64(F.lit(5), "id"), "blocks"))
    everywhere = sizes.where("blocks > 1").select(
        "pivot", F.col("pivot").alias("id"), "blocks", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block")
    )
    members = placed.unionByName(everywhere).distinct()
    found = scratch.keep(joined_groups(members, texts, ["pivot", "block"], similarity))
    links = found.where("b is not null").select("a", "b")
    labels = connected_components(links, scratch)
    large = found.where("b is null").select("pivot", F.col("a").alias("id"), "distance").distinct()
    large = large.join(sizes.where("blocks > 1").select("pivot"), "pivot")
    alone = large.select(F.col("id").alias("node")).distinct().join(labels, "node", "left_anti")
    groups = across_blocks(large, labels.union(alone.select("node", F.col("node").alias("label"))), similarity)
    more = joined_groups(groups, texts, ["pivot", "ring", "block", "part"], similarity).where("b is not null").select("a", "b")
    return relabelled(labels, scratch.keep(more), scratch)


def relabelled(labels: DataFrame, links: DataFrame, scratch: Scratch) -> DataFrame:
    """The labels after more links."""
    if links.isEmpty():
        return labels
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(labels, "node", "left_anti")
    labels = labels.union(nodes.select("node", F.col("node").alias("label")))
    moved = relabel(relabel(links, "a", labels), "b", labels)
    return relabel(labels, "label", connected_components(moved, scratch))


def similarity_classes(
    docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = SHINGLE, similarity: int = SIMILARITY
) -> DataFrame:
    """Per document: `key`, `n_shingles` and `component_id`, the smallest id it is connected to by
    links, its own included.

    Two documents link when their sets of distinct `size`-word shingles, A-Z read as a-z, have a
    Jaccard similarity of `similarity` per cent or more. A text with fewer words is one shingle;
    a null or empty text has none and links with nothing. Rows with the same id count as one
    document; a row without an id has no component. Other columns of `docs` are not used.
    """
    scratch = Scratch(docs.sparkSession, "similarity")
    copies = texts_and_copies(docs, key, text, scratch)
    texts = scratch.keep(rare_shingles(docs, copies, key, text, size, similarity))
    labels = linked_texts(texts, scratch, similarity)
    of_text = texts.select(F.col("id").alias("first"), "n").join(labels, F.col("first") == F.col("node"), "left")
    linked = F.when(F.col("n") > 0, F.coalesce("label", "first")).otherwise(F.col("id"))
    return copies.join(of_text, "first").select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"), linked.alias("component_id")
    )
