"""Draws the documents that look most like a target corpus, by importance weights on hashed word runs.

Every run of one to three words falls into one of a fixed number of buckets. A
bucket gains weight where the target texts use it more than the corpus does. A
document's score is the weight of its runs plus Gumbel noise from its id, so the
highest scores are a sample without replacement in proportion to the weights.

Texts are read as UTF-8 bytes: one table of 256 bytes lower-cases letters and
blanks whatever separates words, and the checksum of a run of words continues
that of the run without its last word.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklake.llm.numbered import numbered
from clicklake.llm.stored import stored
from clicklake.llm.text_arrays import values

BUCKETS = 10_000
RUN = 3
LEAST_WORDS = 20
PERCENT = 5
SEED = 42
_BYTES_AT_ONCE = 1 << 20
_ROWS_PER_BATCH = 5_000

# Digits, lower-cased letters and every byte beyond ASCII belong to words; all else is blank.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def bucket_runs(text: str | None) -> Iterator[tuple[int, np.ndarray]]:
    """Word count and run buckets of a text, piece by piece, so that a very long text needs little memory."""
    data = (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES)
    at = 0
    # per length of run, checksums of the runs that end at the last word of the piece before
    open_runs: list[int] = []
    while at < len(data):
        end = data.find(b" ", at + _BYTES_AT_ONCE)
        end = len(data) if end < 0 else end
        words = data[at:end].split()
        at = end
        if not words:
            continue
        sums = [list(map(crc32, words))]
        following = [b" " + word for word in words]
        for length in range(1, RUN):
            # each run goes on from the run that is a word shorter and ends one word earlier
            before = open_runs[length - 1 : length] + sums[-1][:-1]
            sums.append(list(map(crc32, following[len(words) - len(before) :], before)))
        open_runs = [s[-1] for s in sums if s]
        yield len(words), np.fromiter(chain(*sums), np.uint32, sum(map(len, sums))) % BUCKETS


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs per side and bucket of a task's texts."""
    found = {False: Counter(), True: Counter()}
    for batch in batches:
        for target, text in zip(values(batch.column("target")), values(batch.column("text"))):
            for _, buckets in bucket_runs(text):
                found[target].update(buckets.tolist())
    rows = [(target, bucket, runs) for target, counts in found.items() for bucket, runs in counts.items()]
    if rows:
        yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows))), ["target", "bucket", "runs"])


def bucket_gains(docs: DataFrame, target: DataFrame) -> list[int]:
    """Gain of each bucket in thousandths: log of its share in the target texts over its share in the corpus, smoothed by one."""
    texts = docs.select("text", F.lit(False).alias("target")).union(target.select("text", F.lit(True)))
    counts = texts.mapInArrow(_counted, "target boolean, bucket long, runs long").groupBy("target", "bucket").agg(F.sum("runs"))
    runs = {False: [0] * BUCKETS, True: [0] * BUCKETS}
    for side, bucket, number in counts.collect():  # at most one row per side and bucket
        runs[side][bucket] = number
    ours, theirs = (float(sum(runs[side]) + BUCKETS) for side in (False, True))
    return [math.floor(1000 * math.log((t + 1.0) * ours / ((s + 1.0) * theirs))) for s, t in zip(runs[False], runs[True])]


def _weigher(gains: list[int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gain = np.array(gains, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS_PER_BATCH):
                part = batch.slice(at, _ROWS_PER_BATCH)
                rows = np.zeros((part.num_rows, 3), np.int64)
                for i, text in enumerate(values(part.column("text"))):
                    for words, buckets in bucket_runs(text):
                        rows[i] += words, len(buckets), gain[buckets].sum()
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, rows.T.copy())], ["doc_id", "n_words", "n_features", "weight"])

    return weigh


def resampled(docs: DataFrame, target: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Score every document (doc_id, text) by its likeness to the ``target`` texts, and rank those drawn.

    Columns: doc_id, n_features, weight, score and rank. Of the documents with at
    least 20 words, ``percent`` in a hundred (rounded down) are drawn: those of
    the highest scores, ties to the smaller id. ``rank`` counts them from 1 and is
    null for all others. Null texts count as empty and weigh 0. Every row gives
    one row, also where ids repeat; a null id has noise of its own and loses ties.
    Other columns of ``docs`` are ignored. An empty table gives no rows, and an
    empty target leaves the corpus' rare runs ahead.

    The texts are read twice and never shuffled; what is sorted is a row of
    numbers per document.
    """
    schema = "doc_id long, n_words long, n_features long, weight long"
    weighed = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_weigher(bucket_gains(docs, target)), schema)
    digest = F.sha2(F.concat(F.lit(f"{SEED}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    # written before the sort, which reads its input twice
    scored = stored(weighed, "weights").withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(share))))
    fit = F.col("n_words") >= LEAST_WORDS
    ranked = numbered(scored, F.desc(fit), F.desc("score"), F.asc_nulls_last("doc_id"))
    drawn = ranked.where(fit).count() * percent // 100
    return ranked.select("doc_id", "n_features", "weight", "score", F.when(F.col("row") < drawn, F.col("row") + 1).alias("rank"))


def benchmark_like_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents, with the ranks of those drawn for their likeness to the benchmark texts."""
    docs, target = (spark.read.parquet(os.path.join(sf_dir, f"{name}.parquet")) for name in ("documents", "benchmark"))
    return resampled(docs, target)
