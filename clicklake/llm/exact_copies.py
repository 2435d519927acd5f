"""Exact deduplication through an extendible-hash index on shared files.

Texts are equal when identical after lower-casing A-Z. Every document is read
once and leaves a narrow row: a 64-bit hash, which picks its bucket, and the
length and SHA-256 digest, whose bytes tell apart the texts chained under one
hash. The directory of buckets doubles where a bucket is overfull and leaves the
others whole, so each owner task gets a key range of bounded size.
"""

from __future__ import annotations

import math
import os
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklake.llm.stored import stored

BUCKET_ENTRIES = 4096
_KEYS = ["hash", "length", "digest"]


def normalized(text: Column) -> Column:
    """The text with A-Z lower-cased; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def directory(counts: DataFrame, bits: int, capacity: int = BUCKET_ENTRIES) -> DataFrame:
    """(slot, bucket) for ``counts`` (slot, entries) of a directory of 2**bits slots.

    One bucket holds all slots at first; every overfull one is halved, down to a
    single slot. A bucket is named by the first slot of its range.
    """
    halvings = counts.select("slot", "entries", F.explode(F.sequence(F.lit(0), F.lit(bits))).alias("depth"))
    halvings = halvings.withColumn("width", F.expr(f"shiftleft(1L, {bits} - depth)"))
    ranges = halvings.select("slot", "entries", "depth", (F.col("slot") - F.col("slot") % F.col("width")).alias("first"))
    fitting = ranges.groupBy("depth", "first").agg(F.sum("entries").alias("entries")).where((F.col("entries") <= capacity) | (F.col("depth") == bits))
    # the widest range that fits begins first
    return ranges.drop("entries").join(fitting, ["depth", "first"]).groupBy("slot").agg(F.min("first").alias("bucket"))


@dataclass(frozen=True)
class TextIndex:
    """Distinct texts in buckets, and the directory that leads a hash to its bucket."""

    entries: DataFrame  # bucket, hash, length, digest, keep_id (largest doc_id), group_size
    directory: DataFrame  # slot, bucket
    bits: int

    def look_up(self, keys: DataFrame) -> DataFrame:
        """``keys`` (hash, length, digest, ...) with the entry of each one's text.

        Follows the directory to the bucket, there the chain of entries with the
        same hash, and takes the one whose length and digest bytes are the same.
        """
        routed = keys.withColumn("slot", _slot(F.col("hash"), self.bits)).join(self.directory, "slot").drop("slot")
        chained = self.entries.withColumnsRenamed({"length": "entry_length", "digest": "entry_digest"})
        found = routed.join(chained, ["bucket", "hash"])
        return found.where("length = entry_length AND digest = entry_digest").drop("entry_length", "entry_digest")


def _slot(key: Column, bits: int) -> Column:
    return F.shiftrightunsigned(key, 64 - bits)


def text_index(keys: DataFrame, capacity: int = BUCKET_ENTRIES) -> TextIndex:
    """The index of the distinct texts of ``keys`` (doc_id, hash, length, digest), written bucket by bucket.

    The directory doubles with the number of texts: evenly spread hashes leave
    at most a quarter of the capacity in each of its slots.
    """
    entries = keys.groupBy(_KEYS).agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    entries = stored(entries, "text-entries")
    bits = max(0, math.ceil(math.log2(max(entries.count(), 1) / capacity))) + 2
    placed = entries.withColumn("slot", _slot(F.col("hash"), bits))
    slots = stored(directory(placed.groupBy("slot").agg(F.count("*").alias("entries")), bits, capacity), "text-directory")
    owned = placed.join(slots, "slot").drop("slot").repartition("bucket").sortWithinPartitions("bucket", "hash")
    return TextIndex(stored(owned, "text-index"), slots, bits)


def with_copies(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, digest, keep_id, group_size and kept.

    Of equal texts the row with the largest doc_id is kept. Rows that repeat
    both id and text are one document: all count, and they stay or go together.
    A null doc_id is smaller than any other; null and empty texts are equal.
    """
    body = normalized(F.col("text"))
    keys = docs.select("doc_id", body.alias("body")).select(
        "doc_id", F.xxhash64("body").alias("hash"), F.octet_length("body").alias("length"), F.sha2("body", 256).alias("digest")
    )
    keys = stored(keys, "text-keys")
    found = text_index(keys).look_up(keys)
    return found.select("doc_id", "digest", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"))


def without_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`with_copies` keeps, with all their columns."""
    kept = with_copies(docs).where("kept").select(F.col("doc_id").alias("keep_id"), F.col("digest").alias("keep_digest")).distinct()
    same = docs["doc_id"].eqNullSafe(kept["keep_id"]) & (F.sha2(normalized(docs["text"]), 256) == kept["keep_digest"])
    return docs.join(kept, same, "left_semi")


def document_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the one that stays for its text.

    Columns: doc_id, keep_id, group_size, kept, text_sha256 (of the normalized text).
    """
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    return with_copies(docs).select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))
