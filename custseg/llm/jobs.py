"""Runnable jobs over the text tables: `job(spark, data_dir)` reads its tables and returns a DataFrame."""

from __future__ import annotations

import os
from types import ModuleType

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custseg.llm import bpe, chat, hosts, quality_model, toxicity
from custseg.llm.collocations import collocations
from custseg.llm.decontamination import contaminated
from custseg.llm.jaccard import similarity_classes
from custseg.llm.labelled import scored, training_texts
from custseg.llm.packing import pack_documents
from custseg.llm.quality_rules import with_verdicts
from custseg.llm.ranked_search import search
from custseg.llm.repeats import remove_repeats
from custseg.llm.sharding import shards_by_size
from custseg.sources.tables import read_table

#: The chance from which a document counts as toxic.
TOXIC = 0.7


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many words lie in passages of 35 words or more that occur elsewhere too,
    and a digest of the text that is left without them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeats(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"), "spans"
    )


def token_round_trip(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Encode every document with a byte-level BPE file and decode it again: token count and digests.

    `tokenizer` is the vocabulary file; by default byte_bpe_50k.json in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    vocabulary = bpe.Vocabulary.read(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.encode_and_decode(docs, vocabulary).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the size of its set of five-word shingles and the smallest document that it is
    connected to by links of 75 per cent Jaccard similarity or more."""
    return similarity_classes(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Format conversations given by turn (conv_id, turn, role, text) for training, and read them back:
    per conversation, its turns and digests of the turns and of what the loss covers."""
    record = F.to_variant_object(F.struct("turn", "role", "text"))
    texts = chat.formatted(chat.canonical_turns(turns, "conv_id", record), "conv_id")
    loss = F.filter("segments", lambda s: s["loss"])
    read = texts.select(
        "conv_id",
        F.array_join(F.col("segments.text"), "").alias("formatted"),
        F.array_join(F.transform(loss, lambda s: chat.unescaped(s["text"])), "").alias("learned"),
    ).withColumn("turns", chat.read_back(F.col("formatted")))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the measures that the quality rules use and whether it is kept."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_verdicts(docs).drop("text")


def benchmark_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that hold benchmark passages, with the items and the number of matching windows."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return contaminated(docs, read_table(spark, data_dir, "benchmark"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every crawled page by address rules and the reputation of its host.

    A page's address ends in the number of the document that it shows; a page counts as good if that
    document is labelled as of high quality and not toxic.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    labels = read_table(spark, data_dir, "labels")
    host, path = hosts.host_and_path(F.col("url"))
    shown = pages.select(host.alias("host"), F.regexp_extract(path, r"/(\d{1,18})(?:\D|$)", 1).try_cast("long").alias("doc_id"))
    good = F.expr("cast(quality = 1 and toxic = 0 as int)").alias("good")
    return hosts.judge(pages, shown.join(labels, "doc_id").select("host", good))


def held_out_fold(folds: int, fold: int) -> Column:
    """Whether a document is kept out of training, by the checksum of its number."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def trained(docs: DataFrame, labels: DataFrame, label: str, held_out: Column, model: ModuleType):
    """A model of the label, learned from documents that are not held out."""
    known = labels.where(~held_out & F.col(label).isin(0, 1)).select("doc_id", F.col(label).alias("label"))
    share = known.agg(F.avg("label")).first()[0]
    return model.train(training_texts(docs, known, model.TRAINING_TEXTS), 0.5 if share is None else share)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance that each document is of high quality; a fifth of the documents is never learned from."""
    docs, held_out = read_table(spark, data_dir, "documents").select("doc_id", "text"), held_out_fold(5, 0)
    model = trained(docs, read_table(spark, data_dir, "labels"), "quality", held_out, quality_model)
    predicted = (F.col("score") >= 0.3).cast("int").alias("predicted")
    return scored(docs, model.score).select("doc_id", held_out.alias("held_out"), "score", predicted)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance that each document is toxic; a third of the documents is never learned from."""
    docs, held_out = read_table(spark, data_dir, "documents").select("doc_id", "text"), held_out_fold(3, 1)
    model = trained(docs, read_table(spark, data_dir, "labels"), "toxic", held_out, toxicity)
    predicted = (F.col("score") >= TOXIC).cast("int").alias("predicted")
    return scored(docs, model.score).select("doc_id", held_out.alias("held_out"), "score", predicted)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards of near equal size, with their place in the shard."""
    return shards_by_size(read_table(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def packed_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where each document, or each piece of a long one, lies in training sequences of 2048 tokens.

    `tokenizer` is a vocabulary file whose tokens do not cross white space; by default
    word_bpe_49k.json in the folder that the environment variable TOKENIZER_DIR names.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        content = file.read()
    return pack_documents(read_table(spark, data_dir, "documents"), content, ids=False).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that share the most telling terms with each benchmark item."""
    return search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def frequent_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most, with their counts."""
    return collocations(read_table(spark, data_dir, "documents"))
