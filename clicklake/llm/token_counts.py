"""Token counts of whole texts without encoding most of them.

The vocabulary strings that encode alone as one token are worked out once per
worker; a pre-token found among them counts as one, and only the others are
merged (see :mod:`clicklake.llm.word_bpe`).
"""

from __future__ import annotations

import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklake.llm import word_bpe
from clicklake.llm.text_arrays import blocks

CONTEXT_TOKENS = 2048


def token_count(text: Column, spec: str) -> Column:
    """Number of tokens of each text under the tokenizer file content ``spec``.

    Begin, end and added special tokens are left out; special strings inside a
    text count as the tokenizer's library counts them. A null or empty text has 0.
    """

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        encoder = word_bpe.load(spec)
        return pa.array([n for block in blocks(texts) for n in encoder.token_counts(block).tolist()], pa.int64())

    return count(text)


def document_token_counts(spark: SparkSession, sf_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds one context.

    Columns: doc_id, n_bytes (UTF-8), n_tokens, over_limit. Every row gives one
    row, repeated ones too; a null text counts as empty.
    """
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet")).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    counted = docs.select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        token_count(F.col("text"), word_bpe.read_spec(tokenizers)).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
