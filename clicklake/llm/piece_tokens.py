"""Sentence-piece encoding and decoding of text columns (see :mod:`clicklake.llm.piece_bpe`)."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklake.llm import piece_bpe


def encode(text: Column, model: bytes) -> Column:
    """Token ids (array<int>) of each text; a null or empty text has none."""

    @F.arrow_udf("array<int>")
    def to_ids(texts: pa.Array) -> pa.Array:
        found = piece_bpe.load(model).token_ids(texts)
        bounds = np.zeros(len(found) + 1, np.int32)
        np.cumsum([len(ids) // 4 for ids in found], out=bounds[1:])
        return pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.frombuffer(b"".join(found), "<i4")))

    return to_ids(text)


def decode(ids: Column, model: bytes) -> Column:
    """Text of each array of token ids; null for null."""

    @F.arrow_udf("string")
    def to_text(rows: pa.Array) -> pa.Array:
        encoder = piece_bpe.load(model)
        return pa.array([None if row.values is None else encoder.decode(row.values.to_numpy()) for row in rows], pa.string())

    return to_text(ids)


def document_piece_tokens(spark: SparkSession, sf_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Encode every document, decode it again, and report both as digests.

    Columns: doc_id, n_tokens, ids_sha256 (of the decimal ids joined by commas),
    decoded_sha256 (of the decoded text in UTF-8). Every row gives one row; a
    null text counts as empty.
    """
    model = piece_bpe.read_model(tokenizers)
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    encoded = docs.select("doc_id", encode(F.col("text"), model).alias("ids"))
    decoded = encoded.select("doc_id", "ids", decode(F.col("ids"), model).alias("decoded"))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
