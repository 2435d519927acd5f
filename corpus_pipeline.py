"""Prepares a document corpus for training: quality, copies, near copies, repeated passages, packing.

Each stage takes (session, documents, data folder) and returns a DataFrame. All
but the last return the columns of the documents table. ``run`` writes every
stage as Parquet before the next one reads it, so no stage repeats another's
work and a lost executor costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklake.llm import exact_copies, packing, passages, quality_rules, similar_texts, word_bpe
from clicklake.llm.stored import stored


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the documents that the quality classifier accepts."""
    labels = spark.read.parquet(os.path.join(sf_dir, "labels.parquet"))
    accepted = quality_rules.scored(docs, labels).where("predicted = 1")
    return _only(docs, accepted)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each text, the one with the largest id."""
    return exact_copies.without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies, the one with the smallest id."""
    groups = similar_texts.similar_groups(docs)
    return _only(docs, groups.where("doc_id <=> component_id"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes passages that an earlier document has; texts without any stay as they are, and emptied documents go."""
    into = "passages" + "_" * max(map(len, docs.columns))  # longer than any column of the documents
    cut = passages.without_repeated_passages(docs, into=into)
    removed = F.col(into)["n_removed"]
    changed = removed > 0
    text = F.when(changed, F.col(into)["kept"]).otherwise(F.col("text"))
    cut = cut.where((removed == 0) | (removed < F.col(into)["n_words"]))
    values = {"text": text, "n_chars": F.when(changed, F.char_length(text)).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)}
    return cut.select(*(values.get(c, F.col(c)).alias(c) for c in docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the remaining documents into training sequences."""
    return packing.pack_documents(docs, word_bpe.read_spec(None))


def _only(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose id and text (by ``text_key``) are among the chosen."""
    chosen = chosen.select(F.col("doc_id").alias("chosen_id"), "text_key").distinct()
    same = docs["doc_id"].eqNullSafe(chosen["chosen_id"]) & (F.xxhash64(docs["text"]) == chosen["text_key"])
    return docs.join(chosen, same, "left_semi")


STAGES = [
    ("quality classifier", drop_low_quality),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "corpus-stage")
    return docs
