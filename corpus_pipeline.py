"""Prepare documents for language-model training: drop what is toxic, nearly the same or part of a
benchmark, cut repeated passages, and encode the rest as tokens.

Null and empty texts pass every stage and have no tokens. Repeated rows are treated alike, and stay
or go together. Without documents the result is empty; without labels or benchmark items nothing is
dropped for them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custseg.llm import bpe, toxicity
from custseg.llm.decontamination import contaminated
from custseg.llm.jaccard import similarity_classes
from custseg.llm.jobs import TOXIC, trained
from custseg.llm.labelled import scored
from custseg.llm.repeats import remove_repeats
from custseg.llm.scratch import Scratch
from custseg.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are toxic with a chance of 70 per cent or more."""
    labels = read_table(spark, data_dir, "labels")
    model = trained(docs, labels, "toxic", F.lit(False), toxicity)
    return scored(docs, model.score, name="__toxicity").where(F.col("__toxicity") < TOXIC).select(docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest number of each group of near copies."""
    classes = similarity_classes(docs)
    copies = Scratch(spark, "near-copies").keep(classes.where("doc_id <> component_id").select("doc_id"))
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that occur more than once; a document stays even if nothing of it is left."""
    changed = F.col("n_removed") > 0
    kept = F.when(changed, F.col("kept_text")).otherwise(F.col("text"))
    texts = remove_repeats(docs).withColumn("text", kept)
    chars = F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return texts.withColumn("n_chars", chars).select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage, also one with other numbers or names."""
    found = contaminated(docs, read_table(spark, data_dir, "benchmark"))
    found = Scratch(spark, "benchmark-copies").keep(found.select("doc_id"))
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def as_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text again."""
    vocabulary = bpe.Vocabulary.read(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokens = bpe.encode_and_decode(docs, vocabulary)
    intact = F.col("decoded") == F.coalesce("text", F.lit(""))
    return tokens.select("doc_id", "lang", "source", F.size("token_ids").alias("n_tokens"), "token_ids", intact.alias("intact"))


STAGES = [
    ("toxicity", without_toxic),
    ("near_copies", without_near_copies),
    ("repeated_passages", without_repeats),
    ("benchmark", without_benchmark),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table `documents`; each is written and read again by the next."""
    scratch = Scratch(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, data_dir))
    return docs
