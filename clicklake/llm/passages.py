"""Removal of passages that an earlier document already has.

A window is a number of consecutive words. A word goes when some window that
covers it also starts in a document with a smaller id.

Windows are compared by hash, grouped so that equal windows always meet: each
window belongs to the smallest hash among the short word runs inside it, which
depends on its words alone, and neighbouring windows mostly share it, so they
travel together in one row. Word runs with very many windows are counted first;
their windows go by their own hash instead, so a phrase that a third of all
documents hold does not end in one task.

Before anything is sent, each task settles what it can see for itself: of equal
rows of windows only the one of the smallest document goes on. A passage that a
third of all documents hold therefore costs a few rows per task, not one per
document.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklake.llm.text_arrays import blocks, distinct, give_back, lean, mix, span_hashes, window_minimum, words

WINDOW_WORDS = 50
_ANCHOR_WORDS = 8
_WINDOWS_AT_ONCE = 2_000_000
_LONGEST_RUN = 4_096
_MOST_WINDOWS = 100_000
_HASH_BYTES = 8
_MARKS = "doc long, text_key long, start int, length int"
_RUNS = f"route long, {_MARKS}, windows binary"


@dataclass
class Runs:
    """Rows of consecutive windows with one anchor, and the windows' hashes."""

    route: np.ndarray
    doc: np.ndarray
    text_key: np.ndarray
    start: np.ndarray
    length: np.ndarray
    hashes: np.ndarray

    @classmethod
    def joined(cls, parts: list[Runs]) -> Runs:
        return cls(*(np.concatenate([getattr(p, name) for p in parts]) for name in cls.__dataclass_fields__))


def _window_runs(batch: pa.RecordBatch, window: int, busy: np.ndarray) -> Iterator[Runs]:
    """The runs of windows of a batch's texts, block by block; windows with a ``busy`` anchor have their own hash as route."""
    docs, keys = (batch.column(c).to_numpy() for c in ("doc", "text_key"))
    inner = min(_ANCHOR_WORDS, window)
    for block in blocks(batch.column("text")):
        start, end, first = words(block)
        if len(start) < window:
            continue
        at = np.arange(len(start) - window + 1)
        row = np.searchsorted(first, at, "right") - 1
        whole = at + window <= first[row + 1]
        word = span_hashes(block.points, start, end)
        anchor = window_minimum(span_hashes(word, np.arange(len(word) - inner + 1), np.arange(inner, len(word) + 1)), window - inner + 1)
        own = span_hashes(word, at, at + window)
        at, row, anchor, own = at[whole], row[whole], anchor[whole], own[whole]
        if not len(at):
            continue
        anchor = np.where(np.isin(anchor, busy), own, anchor)
        place = at - first[row]
        new = np.ones(len(at), bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1]) | (place[1:] % _LONGEST_RUN == 0)
        head = np.flatnonzero(new)
        yield Runs(
            anchor[head], docs[block.row + row[head]], keys[block.row + row[head]], place[head],
            np.diff(np.append(head, len(at))), own,
        )


def _settle(runs: Runs) -> pa.RecordBatch:
    """Rows to send: of equal runs those of the smallest document whole, the others as already decided."""
    last = np.cumsum(runs.length)
    place = np.arange(len(runs.hashes)) - np.repeat(last - runs.length, runs.length)
    # a sum over every window and its place, as runs that begin and end alike can differ in between
    equal = np.add.reduceat(mix(runs.hashes + mix(place.astype(np.uint64) + np.uint64(1))), last - runs.length)
    _, _, own = distinct(equal)
    least = np.full(own.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(least, own, runs.doc)
    later = runs.doc > least[own]
    # decided rows are dealt out by document, as one passage may have very many of them
    route = np.where(later, mix(runs.doc.astype(np.uint64) + runs.start.astype(np.uint64)), runs.route)
    # decided rows that continue each other become one
    follows = later[1:] & later[:-1] & (runs.start[1:] == (runs.start + runs.length)[:-1])
    follows &= (runs.doc[1:] == runs.doc[:-1]) & (runs.text_key[1:] == runs.text_key[:-1])
    head = np.flatnonzero(np.append(True, ~follows))
    length = np.add.reduceat(runs.length, head)
    raw = runs.hashes.astype("<u8").tobytes()
    stop = (np.cumsum(length) * _HASH_BYTES).tolist()
    payload = [None if gone else raw[a:b] for gone, a, b in zip(later[head].tolist(), [0, *stop], stop)]
    return pa.RecordBatch.from_arrays(
        [pa.array(route[head].view(np.int64)), pa.array(runs.doc[head]), pa.array(runs.text_key[head]), pa.array(runs.start[head].astype(np.int32)),
         pa.array(length.astype(np.int32)), pa.array(payload, pa.binary())],
        names=["route", "doc", "text_key", "start", "length", "windows"],
    )


def _gathered(batches: Iterator[pa.RecordBatch], window: int, busy: np.ndarray) -> Iterator[Runs]:
    """The runs of many batches, about ``_WINDOWS_AT_ONCE`` windows at a time."""
    held: list[Runs] = []
    size = 0
    for batch in batches:
        for runs in _window_runs(batch, window, busy):
            held.append(runs)
            size += len(runs.hashes)
            if size >= _WINDOWS_AT_ONCE:
                yield Runs.joined(held)
                held, size = [], 0
    if held:
        yield Runs.joined(held)


def _busy_anchors(docs: DataFrame, window: int, most: int) -> np.ndarray:
    """Anchors with more than ``most`` windows.

    A task does not report anchors that it meets once among all windows it holds,
    as these add one run for millions of windows.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for runs in _gathered(batches, window, np.empty(0, np.uint64)):
            anchors, _, own = distinct(runs.route)
            often = np.bincount(own) > 1
            windows = np.bincount(own, runs.length).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(anchors[often].view(np.int64)), pa.array(windows[often])], names=["route", "windows"])

    counted = docs.select("doc", "text_key", "text").mapInArrow(lean(count), "route long, windows long")
    busy = counted.groupBy("route").agg(F.sum("windows").alias("windows")).where(F.col("windows") > most).select("route").toArrow()
    return busy.column("route").to_numpy().view(np.uint64)


class _Earlier:
    """Compares the windows of rows sorted by route and document; remembers those of the route it is in."""

    def __init__(self) -> None:
        self.route: int | None = None
        self.keys = np.empty(0, np.uint64)
        self.docs = np.empty(0, np.int64)

    def repeats(self, route: np.ndarray, doc: np.ndarray, length: np.ndarray, payload: list[bytes]) -> np.ndarray:
        """For each window of the rows, whether a smaller document has it."""
        keys = np.frombuffer(b"".join(payload), "<u8")
        docs = np.repeat(doc, length)
        carried = len(self.keys) if self.route == route[0] else 0
        if carried:
            keys, docs = np.concatenate([self.keys, keys]), np.concatenate([self.docs, docs])
        known, example, own = distinct(keys)
        least = docs[example]
        np.minimum.at(least, own, docs)
        last = np.repeat(route == route[-1], length)
        mine = np.unique(own[carried:][last])
        if carried and route[0] == route[-1]:
            mine = np.arange(len(known))
        self.route, self.keys, self.docs = int(route[-1]), known[mine], least[mine]
        return (docs > least[own])[carried:]


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Marks (document, first window, number of windows) of windows that a smaller document has."""
    earlier = _Earlier()
    for batch in batches:
        open_rows = batch.column("windows").is_valid()
        decided = batch.filter(pc.invert(open_rows))
        if decided.num_rows:
            yield decided.select(["doc", "text_key", "start", "length"])
        rest = batch.filter(open_rows)
        upto = np.cumsum(rest.column("length").to_numpy())
        at = 0
        while at < rest.num_rows:
            base = upto[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(upto, base + _WINDOWS_AT_ONCE, "right")))
            part = rest.slice(at, stop - at)
            route, doc, key, start, length = (part.column(c).to_numpy() for c in ("route", "doc", "text_key", "start", "length"))
            gone = earlier.repeats(route, doc, length, part.column("windows").to_pylist())
            edge = np.cumsum(length)
            head = np.zeros(len(gone) + 1, bool)
            head[edge - length] = True
            first = np.flatnonzero(gone & np.append(True, ~gone[:-1] | head[1:-1]))
            last = np.flatnonzero(gone & (np.append(~gone[1:], True) | np.append(head[1:-1], True)))
            row = np.searchsorted(edge, first, "right")
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc[row]), pa.array(key[row]), pa.array((start[row] + first - (edge - length)[row]).astype(np.int32)), pa.array((last - first + 1).astype(np.int32))],
                names=["doc", "text_key", "start", "length"],
            )
            at = stop


def routed_windows(docs: DataFrame, window: int = WINDOW_WORDS, most: int = _MOST_WINDOWS) -> DataFrame:
    """Rows of windows of each document (doc, text, text_key); equal windows have one ``route``.

    A route has at most about ``most`` different windows. Rows without
    ``windows`` are repeats already.
    """
    busy = _busy_anchors(docs, window, most)
    return docs.select("doc", "text_key", "text").mapInArrow(lean(lambda batches: map(_settle, _gathered(batches, window, busy))), _RUNS)


def repeated_windows(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Per document (doc, text, text_key) the ``spans`` (start, length) of windows that a smaller ``doc`` has too."""
    dealt = routed_windows(docs, window).repartition("route").sortWithinPartitions("route", "doc")
    return dealt.mapInArrow(lean(_find), _MARKS).groupBy("doc", "text_key").agg(F.collect_list(F.struct("start", "length")).alias("spans"))


def cut_words(text: Column, spans: Column, window: int = WINDOW_WORDS) -> Column:
    """Struct n_words, n_removed, kept: the text without the words under the given windows.

    Kept words are joined by one space. A null text has no words.
    """

    def without_spans(texts: pa.Array, marks: pa.Array) -> pa.Array:
        rows = []
        for raw, spans in zip(texts, marks):
            found = (raw.as_py() or "").encode("utf-8", "surrogatepass").split()
            removed = 0
            count = len(found)
            if spans.is_valid:
                edges = np.zeros(count + 1, np.int64)
                start, length = (spans.values.field(i).to_numpy() for i in (0, 1))
                np.add.at(edges, start, 1)
                np.subtract.at(edges, start + length + window - 1, 1)
                keep = np.cumsum(edges[:-1]) == 0
                removed = count - int(keep.sum())
                found = compress(found, keep.tolist())
            rows.append((count, removed, b" ".join(found).decode("utf-8", "surrogatepass")))
        columns = zip(*rows) if rows else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()))], names=["n_words", "n_removed", "kept"])

    @F.arrow_udf("n_words long, n_removed long, kept string")
    def cut(texts: pa.Array, marks: pa.Array) -> pa.Array:
        kept = without_spans(texts, marks)
        give_back()
        return kept

    return cut(text, spans)


def without_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS, into: str = "passages") -> DataFrame:
    """``docs`` (doc_id, text and any other columns) with a column ``into`` as :func:`cut_words` gives it.

    Every row stays. A null doc_id counts as smaller than all others; rows that
    share a doc_id never take words from each other.
    """
    keyed = docs.select(
        F.struct("*").alias("row"), F.coalesce("doc_id", F.lit(-(2**63))).alias("doc"), "text", F.xxhash64("text").alias("text_key")
    )
    marked = keyed.join(repeated_windows(keyed, window), ["doc", "text_key"], "left")
    return marked.select("row.*", cut_words(F.col("text"), F.col("spans"), window).alias(into))


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without passages of 50 words that a document with a smaller id has.

    Columns: doc_id, n_words, n_removed, kept_sha256 (of the kept words joined by one space).
    """
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet")).select("doc_id", "text")
    return without_repeated_passages(docs).select(
        "doc_id", "passages.n_words", "passages.n_removed", F.sha2("passages.kept", 256).alias("kept_sha256")
    )
