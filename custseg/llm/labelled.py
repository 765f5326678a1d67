"""Bounded samples of labelled documents for training, and scores for whole tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from custseg.llm.word_keys import slices, text_buffers

#: Bytes of text that are scored together; a longer text is scored alone, by models that sum it up in parts.
SCORED_BYTES = 1 << 20


def training_texts(docs: DataFrame, labels: DataFrame, most: int, key: str = "doc_id", text: str = "text") -> pa.Table:
    """Up to `most` labelled texts, half of them of each label if there are enough: `text`, `label`.

    `labels` has `key` and `label` (0 or 1; others are left out). The choice depends on ids only.
    """
    picked = None
    for label in (0, 1):
        rows = labels.where(F.col("label") == label).select(key, F.col("label").cast("int").alias("label"))
        rows = rows.orderBy(F.xxhash64(F.lit(11), key), key).limit(most // 2)
        picked = rows if picked is None else picked.union(rows)
    rows = docs.select(key, F.coalesce(F.col(text), F.lit("")).alias("text")).join(F.broadcast(picked), key)
    return rows.select(F.col(key).alias("id"), "text", "label").toArrow().sort_by([("id", "ascending"), ("text", "ascending")])


def scored(docs: DataFrame, score: Callable[[pa.Array], np.ndarray], text: str = "text", name: str = "score") -> DataFrame:
    """`docs` with a score for each text in column `name` (replaced if it exists)."""
    docs = docs.select(*[f"`{c}`" for c in docs.columns if c.lower() != name.lower()])

    def batches(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tables:
            for first, last in slices(text_buffers(table[text])[1], SCORED_BYTES):
                part = table.slice(first, last - first)
                found = pa.array(score(part[text]), pa.float64())
                yield pa.RecordBatch.from_arrays([*part.columns, found], names=[*part.schema.names, name])

    return docs.mapInArrow(batches, T.StructType([*docs.schema.fields, T.StructField(name, T.DoubleType())]))


def chance(value: np.ndarray) -> np.ndarray:
    """The logistic function."""
    return 1 / (1 + np.exp(-np.clip(value, -30, 30)))


def calibrated(values: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn values into log odds of label 1."""
    x = np.column_stack([values, np.ones(len(values))])
    found = np.zeros(2)
    for _ in range(30):
        p = chance(x @ found)
        slope = x.T @ (weights * (labels - p)) - 0.01 * found
        found += np.linalg.solve((x * (weights * p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2), slope)
    return float(found[0]), float(found[1])
