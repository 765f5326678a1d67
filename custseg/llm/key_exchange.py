"""Let tasks ask each other which of their keys occur elsewhere, without one row per key.

Texts are dealt into chunks of bounded size. A chunk sends its distinct keys as packed arrays,
one per bucket of the key range; the task that holds a bucket compares the arrays of all chunks
and replies to each. Every array is bounded by the chunk, every bucket by the hash that made the
keys, so one text with many copies or one frequent passage loads no task more than others.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: UTF-8 bytes of text in a chunk, on average; a longer text has a chunk nearly to itself.
CHUNK_BYTES = 3 << 20

CHUNK = "__chunk"
REQUEST_SCHEMA = f"{CHUNK} long, bucket int, step int, keys binary, notes binary"
REPLY_SCHEMA = f"{CHUNK} long, bucket int, step int, reply binary"


def chunk_count(docs: DataFrame, text: str) -> int:
    """How many chunks the texts of a table fill."""
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return max(8, math.ceil(total / CHUNK_BYTES))


def in_chunks(docs: DataFrame, key: str, chunks: int) -> DataFrame:
    """The rows with their chunk; a null key is dealt like any other value."""
    return docs.withColumn(CHUNK, F.pmod(F.xxhash64(F.lit(17), F.col(key)), F.lit(chunks)))


def bucket_slices(keys: np.ndarray, buckets: int) -> Iterator[tuple[int, slice]]:
    """The stretch of ascending 64-bit keys that falls in each bucket with any."""
    of_key = ((keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    cuts = np.flatnonzero(np.diff(of_key)) + 1
    edges = [0, *cuts.tolist(), len(keys)]
    for first, last in zip(edges[:-1], edges[1:], strict=True):
        if last > first:
            yield int(of_key[first]), slice(first, last)


def no_requests() -> pa.Table:
    """What a chunk without texts asks."""
    kinds = {CHUNK: pa.int64(), "bucket": pa.int32(), "step": pa.int32(), "keys": pa.binary(), "notes": pa.binary()}
    return pa.table({name: pa.array([], kind) for name, kind in kinds.items()})


def requests(chunk: int, step: int, keys: np.ndarray, notes: np.ndarray, buckets: int, short: bool) -> pa.Table:
    """Rows that ask about ascending distinct keys. `short` sends the low half of each key only:
    a few keys then look alike, which is harmless where a later step compares them in full."""
    rows = list(bucket_slices(keys, buckets))
    sent = keys.astype(np.uint32) if short else keys
    return pa.table(
        {
            CHUNK: pa.array([chunk] * len(rows), pa.int64()),
            "bucket": pa.array([b for b, _ in rows], pa.int32()),
            "step": pa.array([step] * len(rows), pa.int32()),
            "keys": pa.array([sent[s].tobytes() for _, s in rows], pa.binary()),
            "notes": pa.array([notes[s].tobytes() for _, s in rows], pa.binary()),
        }
    )


def answered(asked: DataFrame, answer: Callable[[np.ndarray, np.ndarray], np.ndarray], short: bool) -> DataFrame:
    """Reply to every request: `answer` gets all keys and notes of a bucket, and gives a byte for each."""
    kind = np.uint32 if short else np.uint64

    def reply(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        sent = [np.frombuffer(x.as_buffer(), kind) for x in table["keys"]]
        notes = np.concatenate([np.frombuffer(x.as_buffer(), np.uint8) for x in table["notes"]])
        said = answer(np.concatenate(sent), notes).astype(np.uint8)
        cuts = np.cumsum([len(x) for x in sent])[:-1]
        out = table.select([CHUNK, "bucket", "step"])
        return out.append_column("reply", pa.array([x.tobytes() for x in np.split(said, cuts)], pa.binary()))

    return asked.groupBy("bucket").applyInArrow(reply, REPLY_SCHEMA)


def replies(table: pa.Table, step: int, count: int) -> np.ndarray:
    """The byte for each key that a chunk asked about in `step`, in the order of the keys."""
    rows = sorted(
        (bucket, reply)
        for bucket, at, reply in zip(
            table["bucket"].to_pylist(), table["step"].to_pylist(), table["reply"].to_pylist(), strict=True
        )
        if at == step
    )
    said = np.frombuffer(b"".join(reply for _, reply in rows), np.uint8)
    if len(said) != count:
        raise ValueError(f"{len(said)} replies for {count} keys: the texts changed between two readings")
    return said
