"""Deal records into shards of near equal size, as ranges of a key.

Keys are sampled in proportion to the size of their records, so quantiles of the sample cut the keys
into ranges of about equal size. Ranges are summed up and given to shards in key order. A range
that lies across the border of two shards, or is too full because many records share one text, is
cut again in the same way, at last between single records.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custseg.llm.scratch import Scratch
from custseg.operators.ranking import positions_within

#: Ranges per cut, and sampled keys per range.
RANGES, DRAWS = 512, 8
#: Keys of the successive cuts: equal texts stay together until the last one.
CUTS = ("text_mark", "text_mark", "row_mark")


def sampled_borders(rows: DataFrame, cut: str, parts: Iterable[int]) -> dict[int, np.ndarray]:
    """Quantiles of a size-weighted sample of the keys in each of the open ranges `parts`: at most
    RANGES * DRAWS keys in all, whatever the size of the table. A range that is too small to be
    sampled has no borders and stays whole."""
    chance = (F.shiftrightunsigned(F.xxhash64(F.lit(7), "row_mark", F.lit(cut)), 11) + 1) / F.lit(float(1 << 53))
    drawn = rows.orderBy(-F.log(chance) / F.col("size"), "row_mark").limit(RANGES * DRAWS)
    found: dict[int, list[int]] = {part: [] for part in parts}
    for row in drawn.select("range", cut).collect():
        found[row["range"]].append(row[cut])
    return {part: np.unique(np.sort(np.array(keys, np.int64))[DRAWS // 2 :: DRAWS]) for part, keys in found.items()}


def cut_ranges(rows: DataFrame, cut: str, borders: dict[int, np.ndarray], ahead: int) -> DataFrame:
    """Number the ranges between the borders, in key order, from `ahead` on."""
    firsts = dict(zip(borders, ahead + np.cumsum([0, *(len(b) + 1 for b in borders.values())]), strict=False))

    def batches(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tables:
            parts, keys = table["range"].to_numpy(), table[cut].to_numpy()
            found = parts.copy()
            for part in np.unique(parts):
                if part in borders:
                    own = parts == part
                    found[own] = firsts[part] + np.searchsorted(borders[part], keys[own], side="right")
            columns = [c if name != "range" else pa.array(found) for name, c in zip(table.schema.names, table.columns, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, names=table.schema.names)

    return rows.mapInArrow(batches, rows.schema)


def balanced_ranges(docs: DataFrame, shards: int, scratch: Scratch) -> DataFrame:
    """`docs` (with `size`, `text_mark`, `row_mark`) and a `shard` for each row."""
    open_rows = docs.withColumn("range", F.lit(0).cast("long"))
    before, ahead, done = {0: 0}, 1, None
    total = docs.agg(F.sum("size")).first()[0] or 0
    for cut in CUTS:
        borders = sampled_borders(open_rows, cut, before)
        open_rows = scratch.keep(cut_ranges(open_rows, cut, borders, ahead))
        sizes = {row["range"]: row["size"] for row in open_rows.groupBy("range").agg(F.sum("size").alias("size")).collect()}
        placed, across = {}, {}
        for part, keys in borders.items():
            for number in range(ahead, ahead + len(keys) + 1):
                size = sizes.get(number, 0)
                first, last = (min(shards - 1, at * shards // max(total, 1)) for at in (before[part], before[part] + size - 1))
                if size and first != last and cut != CUTS[-1]:
                    across[number] = before[part]
                elif size:
                    middle = before[part] + size // 2
                    placed[number] = min(shards - 1, middle * shards // max(total, 1))
                before[part] += size
            ahead += len(keys) + 1
        labels = docs.sparkSession.createDataFrame([*placed.items()], "range long, shard int")
        ready = open_rows.join(F.broadcast(labels), "range").drop("range")
        done = ready if done is None else done.union(ready)
        before = across
        if not across:
            break
        open_rows = open_rows.where(F.col("range").isin([*across]))
    return done


def shards_by_size(docs: DataFrame, shards: int = 16, key: str = "doc_id", text: str = "text") -> DataFrame:
    """`key`, `size` (UTF-8 bytes of the text plus 1), `text_crc32`, `shard` and `slot`, the place in
    the shard from 0.

    Shards differ by a small part of their size; equal texts share a shard unless they lie across
    a border. A null text is an empty one with checksum 0. Rows that repeat, ids too, get slots of
    their own. An empty table gives an empty result. Other columns are not used.
    """
    scratch = Scratch(docs.sparkSession, "shards")
    content = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.col(key).alias("id"),
        (F.octet_length(content) + 1).cast("long").alias("size"),
        F.crc32(content.cast("binary")).alias("text_crc32"),
        F.xxhash64(F.lit(1), content).alias("text_mark"),
        F.xxhash64(F.lit(2), key).alias("row_mark"),
    )
    read = scratch.keep(rows)
    rows = scratch.keep(balanced_ranges(read, shards, scratch))
    if (n_placed := rows.count()) != (n_read := read.count()):
        raise RuntimeError(f"{n_placed} rows were given to shards, but {n_read} were read")
    order = [F.col("text_mark"), F.col("row_mark"), F.col("id")]
    placed = positions_within(rows, "shard", order, keep=scratch.keep)
    return placed.select(F.col("id").alias(key), "size", "text_crc32", "shard", (F.col("position") - 1).alias("slot"))
