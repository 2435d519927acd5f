"""Vector bin packing of tokenized examples into training sequences.

A sequence has three limits at once: tokens, segments (pieces of examples) and
tokens that bear loss. Sequences are filled one at a time from a pool of waiting
examples: the example whose needs point most in the direction of what is still
free (the largest dot product) goes in next. When none fits whole, one is cut to
fill the rest. Each Spark task packs its own partition, so nothing is shuffled
and memory holds one pool.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clicklake.llm import word_bpe
from clicklake.llm.text_arrays import blocks, lean

_ROWS_PER_BATCH = 2_000
_SEQUENCES_PER_TASK = 1 << 33


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold at most."""

    tokens: int = 4096
    segments: int = 512
    loss_tokens: int = 4096


@dataclass
class Example:
    """An example, or what is left of it from token ``start`` on; tokens from ``loss_from`` on bear loss."""

    key: object
    ids: bytes
    loss_from: int = 0
    start: int = 0

    @property
    def total(self) -> int:
        return len(self.ids) // 4

    def needs(self) -> tuple[int, int]:
        return self.total - self.start, self.total - max(self.start, min(self.loss_from, self.total))

    def room(self, tokens: int, loss: int) -> int:
        """Tokens of this example that fit into what is free."""
        return min(self.total - self.start, tokens, max(0, self.loss_from - self.start) + loss)


@dataclass(frozen=True)
class Piece:
    """Tokens start to start + length of an example, at ``offset`` of a sequence."""

    example: Example
    start: int
    length: int
    sequence: int
    offset: int


class Packer:
    """Packs a stream of examples from a pool of them, which grows where they are too short to fill a sequence."""

    def __init__(self, limits: Limits = Limits(), pool: int = 256):
        self.limits = limits
        self.waiting: list[Example | None] = [None] * pool
        self.needs = np.zeros((pool, 2), np.int64)
        self.free = list(range(pool))
        self.sequence = 0

    def add(self, example: Example) -> Iterator[Piece]:
        """Take in one example; give the pieces of sequences that this fills."""
        if not example.total:
            return
        at = self.free.pop()
        self.waiting[at] = example
        self.needs[at] = example.needs()
        while not self.free:
            if self.needs[:, 0].sum() >= self.limits.tokens or len(self.waiting) >= self.limits.segments:
                yield from self._close(self._fill())
            else:
                self._grow()

    def _grow(self) -> None:
        size = len(self.waiting)
        self.free = list(range(size, 2 * size))
        self.waiting += [None] * size
        self.needs = np.concatenate([self.needs, np.zeros_like(self.needs)])

    def finish(self) -> Iterator[Piece]:
        """Pack what waits. The last sequence is cut into lengths that are powers of two, which need no padding."""
        while len(self.free) < len(self.waiting):
            taken = self._fill()
            size = sum(length for _, _, length in taken)
            if len(self.free) < len(self.waiting) or size == self.limits.tokens:
                yield from self._close(taken)
                continue
            while size:
                part = 1 << (size.bit_length() - 1)
                size -= part
                head: list[tuple[Example, int, int]] = []
                while part:
                    example, start, length = taken.pop(0)
                    used = min(part, length)
                    head.append((example, start, used))
                    part -= used
                    if used < length:
                        taken.insert(0, (example, start + used, length - used))
                yield from self._close(head)

    def _fill(self) -> list[tuple[Example, int, int]]:
        """Choose the (example, start, length) of one sequence."""
        limits = np.array([self.limits.tokens, self.limits.loss_tokens])
        left = limits.copy()
        taken: list[tuple[Example, int, int]] = []
        while left[0] and len(taken) < self.limits.segments and len(self.free) < len(self.waiting):
            fits = (self.needs[:, 0] > 0) & (self.needs <= left).all(axis=1)
            if fits.any() and len(taken) + 1 < self.limits.segments:
                weight = left / limits**2
                # every example takes one segment, so that part of the product is the same for all
                at = int(np.where(fits, self.needs @ weight, -1.0).argmax())
            else:
                at = int(self.needs[:, 0].argmax())
            example = self.waiting[at]
            length = example.room(int(left[0]), int(left[1]))
            if not length:
                break
            taken.append((example, example.start, length))
            left -= (length, max(0, example.start + length - max(example.start, example.loss_from)))
            rest = Example(example.key, example.ids, example.loss_from, example.start + length)
            self.needs[at] = rest.needs()
            self.waiting[at] = rest if rest.start < rest.total else None
            if self.waiting[at] is None:
                self.free.append(at)
        return taken

    def _close(self, taken: list[tuple[Example, int, int]]) -> Iterator[Piece]:
        offset = 0
        for example, start, length in taken:
            yield Piece(example, start, length, self.sequence, offset)
            offset += length
        self.sequence += 1


def pack(rows: DataFrame, read: Callable[[pa.RecordBatch], Iterator[Example]], key: str, limits: Limits = Limits()) -> DataFrame:
    """Pack the examples that ``read`` makes of each batch of ``rows``.

    Gives one row per piece: ``key`` (the example's, of that column's type),
    start, length, ids (the piece's own, little-endian unsigned 32-bit), total
    (tokens of the example), sequence_id and offset. Examples without tokens
    give no row; null or repeated keys are packed like any others.
    """
    kind = rows.schema[key].dataType
    schema = to_arrow_schema(StructType().add("key", kind)).append(pa.field("start", pa.int64()))
    for name, of in (("length", pa.int64()), ("ids", pa.binary()), ("total", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())):
        schema = schema.append(pa.field(name, of))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() * _SEQUENCES_PER_TASK
        packer = Packer(limits)
        examples = (example for batch in batches for example in read(batch))
        pieces = chain(chain.from_iterable(map(packer.add, examples)), packer.finish())
        while part := [
            (p.example.key, p.start, p.length, p.example.ids[4 * p.start : 4 * (p.start + p.length)], p.example.total, first + p.sequence, p.offset)
            for p in islice(pieces, _ROWS_PER_BATCH)
        ]:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema=schema)

    out = StructType().add("key", kind).add("start", "long").add("length", "long").add("ids", "binary")
    return rows.mapInArrow(lean(run), out.add("total", "long").add("sequence_id", "long").add("offset", "long")).withColumnRenamed("key", key)


def pack_documents(docs: DataFrame, spec: str, end_id: int = 2, limits: Limits = Limits()) -> DataFrame:
    """Tokenize and pack documents (doc_id, text); every token bears loss.

    Each document is followed by ``end_id``. Columns: doc_id, start, length,
    ids_crc32 (of the piece's ids), doc_tokens, sequence_id, offset. A null text
    counts as empty and still has its end id.
    """
    end = end_id.to_bytes(4, "little")

    def read(batch: pa.RecordBatch) -> Iterator[Example]:
        encoder = word_bpe.load(spec)
        ids = (own + end for block in blocks(batch.column("text")) for own in encoder.token_ids(block))
        return map(Example, batch.column("doc_id").to_pylist(), ids)

    packed = pack(docs.select("doc_id", "text"), read, "doc_id", limits)
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), F.col("total").alias("doc_tokens"), "sequence_id", "offset"
    )


def packed_documents(spark: SparkSession, sf_dir: str, tokenizers: str | None = None) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens; columns as in :func:`pack_documents`."""
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    return pack_documents(docs, word_bpe.read_spec(tokenizers))
