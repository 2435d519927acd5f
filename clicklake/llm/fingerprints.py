"""Winnowing fingerprints of documents, and their likeness to edited and neighbouring texts.

Every run of k characters is hashed; of each window of w consecutive hashes the
smallest is chosen, the rightmost one if several are. Two texts that share any
run of w + k - 1 characters therefore share a chosen hash, and neighbouring
chosen positions are at most w apart.

Longer texts have wider windows, so a fingerprint stays far smaller than its text.
The smallest hash of a wide window is also the smallest of each narrower one that
holds it. So fingerprints of different windows can be compared: the wide window's
choice is found among the narrow one's marks.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklake.llm.text_arrays import mix, values, window_minimum

# Up to DENSE_LENGTH characters, any 15 shared ones give a shared mark, so that edited short texts are
# recognized too. The window doubles with the length from there, up to WIDEST_WINDOW.
GRAM = 8
WINDOW = 8
DENSE_LENGTH = 512
WIDEST_WINDOW = 128
_BASE = np.uint64(0x9E3779B97F4A7C15)
_LOW_BITS = np.uint64(0xFFFFFFFF)
_ROWS_PER_BATCH = 500
_OUT = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
)


@dataclass(frozen=True)
class Fingerprint:
    """Chosen hashes (32 bits) with their positions in text order, the window, and how many grams the text has."""

    hashes: np.ndarray
    positions: np.ndarray
    window: int
    grams: int

    def __str__(self) -> str:
        """Base64 of 5 bytes per mark: its hash, and its distance from the mark before (at most the window)."""
        marks = np.empty((len(self.hashes), 5), np.uint8)
        marks[:, :4] = self.hashes.astype("<u4").view(np.uint8).reshape(-1, 4)
        marks[:, 4] = np.diff(self.positions, prepend=0)
        return base64.b64encode(marks.tobytes()).decode()

    def likeness(self, other: Fingerprint) -> float:
        """Shared distinct hashes as a part of the larger side's, both by the wider window; 1 for two empty texts."""
        window = max(self.window, other.window)
        ours, theirs = (np.unique(side.widened(window).hashes) for side in (self, other))
        most = max(len(ours), len(theirs))
        return len(np.intersect1d(ours, theirs, assume_unique=True)) / most if most else 1.0

    def widened(self, window: int) -> Fingerprint:
        """The fingerprint that the same text has with a window at least as wide."""
        if window == self.window or not self.grams:
            return self
        ranks = np.full(self.grams, np.iinfo(np.uint64).max)
        ranks[self.positions] = _ranked(self.hashes, self.positions)
        return _chosen(ranks, window)


def _ranked(hashes: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Hashes over positions that count downwards, so that the rightmost of equal hashes is the smallest."""
    return (hashes.astype(np.uint64) << np.uint64(32)) | (_LOW_BITS - positions.astype(np.uint64))


def _chosen(ranks: np.ndarray, window: int) -> Fingerprint:
    """The smallest of every window of ranked hashes, each once."""
    least = window_minimum(ranks, min(window, len(ranks)))
    least = least[np.append(True, least[1:] != least[:-1])]
    return Fingerprint((least >> np.uint64(32)).astype(np.uint32), (_LOW_BITS - (least & _LOW_BITS)).astype(np.int64), window, len(ranks))


def window_for(length: int) -> int:
    """The window for a text of this many characters."""
    window, covered = WINDOW, DENSE_LENGTH
    while covered < length and window < WIDEST_WINDOW:
        window, covered = 2 * window, 2 * covered
    return window


def winnow(text: str, gram: int = GRAM, window: int | None = None) -> Fingerprint:
    """Fingerprint of a text; one shorter than a gram counts as one gram, an empty one has no marks.

    Without a window, the text's length decides on it.
    """
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    window = window or window_for(len(points))
    if not len(points):
        return Fingerprint(np.empty(0, np.uint32), np.empty(0, np.int64), window, 0)
    count = max(1, len(points) - gram + 1)
    hashes = np.zeros(count, np.uint64)
    for place in range(min(gram, len(points))):  # all grams at once, character by character
        hashes = hashes * _BASE + points[place : place + count]
    return _chosen(_ranked(mix(hashes) >> np.uint64(32), np.arange(count)), window)


def edited(text: str, following: str) -> str:
    """The text with its last third replaced by as many first characters of the following text, or all it has."""
    third = len(text) // 3
    return text[: len(text) - third] + following[:third]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each text with the one in the row after it; borrowed rows only serve as such."""
    before: tuple[int | None, str, Fingerprint] | None = None
    rows: list[tuple] = []
    for batch in batches:
        for doc, text, borrowed in zip(*(values(batch.column(c)) for c in ("doc_id", "text", "borrowed"))):
            mark = winnow(text)
            if before:
                own, body, fingerprint = before
                changed = edited(body, text)
                other = winnow(changed)
                digest = sha256(changed.encode("utf-8", "surrogatepass")).hexdigest()
                near = fingerprint.likeness(other), fingerprint.likeness(mark)
                rows.append((own, len(body), digest, str(fingerprint), str(other), *near))
            before = None if borrowed else (doc, text, mark)
            if len(rows) == _ROWS_PER_BATCH:
                yield _batch(rows)
                rows = []
    if rows:
        yield _batch(rows)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    names = [column.split()[0] for column in _OUT.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def fingerprinted(docs: DataFrame) -> DataFrame:
    """Fingerprints of every document (doc_id, text) and of its edited text, and how alike they are.

    The next document is the one with the next smaller id; after the smallest
    comes the largest. Columns: doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited and near_next. Every row gives one row. Null
    texts count as empty; null ids come last; rows that share an id follow each
    other by text, larger first; a lone row is its own next.

    Each shuffle partition takes one range of ids, in descending order, and
    borrows the first row of the range after it. So every text meets its next
    one in one task, and only one text per range is sent twice.
    """
    spark = docs.sparkSession
    lowest = F.lit(-(2**63))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("doc_id", lowest).alias("place"))
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    steps = [i / ranges for i in range(1, ranges + 1)]
    found = texts.agg(F.percentile_approx("place", steps, 100 * ranges), F.max("place")).first()
    if found[1] is None:
        return spark.createDataFrame([], _OUT)
    # ids that do occur, so that every range has a row at its upper bound
    bounds = np.array(sorted({*found[0], found[1]}))

    @F.arrow_udf("part int, top boolean")
    def range_of(place: pa.Array) -> pa.Array:
        own = np.searchsorted(bounds, place.to_numpy())
        return pa.StructArray.from_arrays([pa.array(own.astype(np.int32)), pa.array(bounds[own] == place.to_numpy())], ["part", "top"])

    at = F.col("at")
    own = F.struct(at["part"].alias("part"), F.lit(False).alias("borrowed"))
    lent = F.struct(((at["part"] + 1) % len(bounds)).alias("part"), F.lit(True).alias("borrowed"))
    placed = texts.withColumn("at", range_of("place")).select(
        "doc_id", "text", "place", F.inline(F.when(at["top"], F.array(own, lent)).otherwise(F.array(own)))
    )
    ordered = placed.repartitionById(len(bounds), F.col("part")).sortWithinPartitions("borrowed", F.desc("place"), F.desc("text"))
    return ordered.select("doc_id", "text", "borrowed").mapInArrow(_compare, _OUT)


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of all documents; columns as in :func:`fingerprinted`."""
    return fingerprinted(spark.read.parquet(os.path.join(sf_dir, "documents.parquet")))
