"""Exact similarity join of documents on word n-grams, and the groups its links form.

A document's set holds its distinct runs of n words. Two documents link when
their sets' Jaccard similarity reaches a threshold.

1. Every shingle hash is counted into a table of fixed size. It orders shingles
   from rare to common, the same way for every document.
2. Two sets similar enough must share one of their first shingles in that order
   (a quarter of them at 0.75) and lie in the same or neighbouring size bands.
   Copies have one set and count as one node. Where few nodes meet at a shingle,
   each pair is judged by small bitmaps, so that chance meetings, which grow with
   the corpus, join nothing. Only the many nodes of a common shingle form
   candidate groups without a look at their pairs.
3. Groups are cut into tiles of bounded size, and each pair of tiles is searched
   by one task, each set against those of its size band. Hashed bitmaps bound every
   overlap from above by bit counts and part the groups into smaller ones; only
   these fetch their texts, whose sorted shingle arrays are intersected exactly. A
   node once reached is not looked at again for the same tiles, so a group of near
   copies never costs all its pairs.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklake.llm.components import connected_components
from clicklake.llm.stored import stored
from clicklake.llm.text_arrays import blocks, lean, lower_ascii, mix, span_hashes, words

_COUNTER_BITS = 22
_COUNTERS_PER_ROW = 1 << 14
_POSTINGS_AT_ONCE = 1_000_000
_LEAST_BITS = 2048
_LEAST_OUTLINE_BITS = 256
_PAIRED_NODES = 64
_TILE_NODES = 4096
_TILE_SHINGLES = 2_000_000
_KEY_BITS = 1 << 25


@dataclass(frozen=True)
class Rule:
    """Words per shingle, and the similarity in whole percent from which documents link."""

    words: int = 5
    percent: int = 75

    def band(self, sizes: np.ndarray) -> np.ndarray:
        """Size band of each set; linked sets lie in the same or in neighbouring bands."""
        return np.floor(np.log(np.maximum(sizes, 1)) / np.log(100 / self.percent) + 1e-9).astype(np.int64)

    def first(self, size: int) -> int:
        """How many of a set's shingles, in any common order, must hold one that a linked set has among its own."""
        return size - -(-size * self.percent // 100) + 1


def shingle_sets(texts: pa.Array, rule: Rule) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text, A-Z lower-cased.

    A text with fewer words than a shingle has their whole sequence as its one
    shingle; a text without words has none.
    """
    for block in blocks(texts):
        block.points = lower_ascii(block.points)
        start, end, first = words(block)
        word = span_hashes(block.points, start, end)
        at = np.arange(max(0, len(word) - rule.words + 1))
        shingle = span_hashes(word, at, at + rule.words)
        for a, b in zip(first.tolist(), first[1:].tolist()):
            if b - a >= rule.words:
                yield np.unique(shingle[a : b - rule.words + 1])
            else:
                yield span_hashes(word, np.array([a]), np.array([b])) if b > a else np.empty(0, np.uint64)


def _slot(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - _COUNTER_BITS)).astype(np.int64)


def _node(shingles: np.ndarray) -> int:
    """One number for a set; equal sets have equal nodes."""
    place = np.arange(1, len(shingles) + 1, dtype=np.uint64)
    return int(mix(np.array([np.sum(mix(shingles + place)) + np.uint64(len(shingles))]))[0].astype(np.int64))


def signature(shingles: np.ndarray, spread: int = 2, least: int = _LEAST_BITS) -> np.ndarray:
    """Bitmap of a set: one bit per shingle, chosen by its hash; larger sets have wider bitmaps, by powers of two.

    There are at least ``spread`` bits for each shingle, and ``least`` in all.
    """
    bits = np.zeros(max(least, 1 << (spread * len(shingles)).bit_length()), bool)
    bits[(shingles & np.uint64(len(bits) - 1)).astype(np.int64)] = True
    return np.packbits(bits).view(np.uint64)


class Signatures:
    """Bitmaps of many sets, in one matrix per width."""

    def __init__(self, size: np.ndarray, bitmaps: list[np.ndarray]):
        self.size = size
        self.width = np.array([len(b) for b in bitmaps], np.int64)
        self.rows = {w: np.stack([b for b in bitmaps if len(b) == w]) for w in set(self.width.tolist())}
        self.place = np.zeros(len(bitmaps), np.int64)
        for w, rows in self.rows.items():
            self.place[self.width == w] = np.arange(len(rows))

    def most_shared(self, at: int, near: np.ndarray) -> np.ndarray:
        """Upper bound of what the set ``at`` shares with each set of ``near``.

        Each bit that only one side has stands for a shingle that only it has.
        A wider bitmap is folded to the narrower one's width first.
        """
        most = np.zeros(len(near), np.int64)
        for w in set(self.width[near].tolist()):
            mine = self.width[near] == w
            own, others = self.rows[self.width[at]][self.place[at]], self.rows[w][self.place[near[mine]]]
            width = min(w, int(self.width[at]))
            own = np.bitwise_or.reduce(own.reshape(-1, width), axis=0)
            others = np.bitwise_or.reduce(others.reshape(len(others), -1, width), axis=1)
            most[mine] = np.minimum(
                self.size[at] - np.bitwise_count(own & ~others).sum(axis=1, dtype=np.int64),
                self.size[near[mine]] - np.bitwise_count(others & ~own).sum(axis=1, dtype=np.int64),
            )
        return most


def _describe(batches: Iterator[pa.RecordBatch], rule: Rule) -> Iterator[pa.RecordBatch]:
    """A row per document with its node and set size, and at the end rows of shingle counters."""
    names = ["doc", "text_key", "node", "size", "signature", "outline", "part", "counters"]
    counters = np.zeros(1 << _COUNTER_BITS, np.uint8)
    for batch in batches:
        nodes, sizes, signatures, outlines = [], [], [], []
        for shingles in shingle_sets(batch.column("text"), rule):
            slot = _slot(shingles)
            counters[slot] = np.minimum(counters[slot], 254) + 1  # a task counts up to 255, enough to tell common from rare
            nodes.append(_node(shingles))
            sizes.append(len(shingles))
            signatures.append(signature(shingles).tobytes())
            outlines.append(signature(shingles, 1, _LEAST_OUTLINE_BITS).tobytes())
        nothing = pa.nulls(len(nodes), pa.int32()), pa.nulls(len(nodes), pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("doc"), batch.column("text_key"), pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64()), pa.array(signatures, pa.binary()), pa.array(outlines, pa.binary()), *nothing], names)
    if counters.any():
        rows = [c.tobytes() for c in counters.reshape(-1, _COUNTERS_PER_ROW)]
        nothing = [pa.nulls(len(rows), pa.int64())] * 4 + [pa.nulls(len(rows), pa.binary())] * 2
        yield pa.RecordBatch.from_arrays([*nothing, pa.array(range(len(rows)), pa.int32()), pa.array(rows, pa.binary())], names)


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each part's counters over all rows, as one byte each on a logarithmic scale, which keeps their order."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, raw in zip(batch.column("part").to_pylist(), batch.column("counters")):
            sums[part] = sums.get(part, 0) + np.frombuffer(raw.as_buffer(), np.uint8).astype(np.int64)
    if sums:
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([np.minimum(8 * np.log2(1 + s), 255).astype(np.uint8).tobytes() for s in sums.values()], pa.binary())], ["part", "counters"])


def _links(token: np.ndarray, band: np.ndarray, node: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each (token, band), sorted, the first row; and edges from the other rows to it, and between neighbouring bands."""
    head = np.ones(len(token), bool)
    same = token[1:] == token[:-1]
    head[1:] = ~same | (band[1:] != band[:-1])
    first = np.flatnonzero(head)
    leader = node[first][np.cumsum(head) - 1]
    near = first[1:][same[first[1:] - 1] & (band[first[1:]] - band[first[1:] - 1] == 1)]
    a = np.concatenate([node, node[near]])
    b = np.concatenate([leader, leader[near - 1]])
    return first, a[a != b], b[a != b]


def _edges(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    """Rows that carry an edge, each once."""
    pairs = np.unique(np.stack([a, b], axis=1), axis=0)
    spread = mix(pairs[:, 0].astype(np.uint64)).view(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(c) for c in (spread, np.full(len(pairs), -1), pairs[:, 0].copy(), pairs[:, 1].copy())], ["token", "band", "node", "other"])


def _pairs(token: np.ndarray, band: np.ndarray, node: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of nodes that share a token in the same or neighbouring bands; rows are sorted by token and band."""
    a, b = [node[:0]], [node[:0]]
    for step in range(1, _PAIRED_NODES):
        same = token[step:] == token[:-step]
        if not same.any():
            break
        near = same & (band[step:] - band[:-step] <= 1)
        a.append(node[:-step][near])
        b.append(node[step:][near])
    return np.concatenate(a), np.concatenate(b)


def _group_sizes(token: np.ndarray) -> np.ndarray:
    """Length of each run of equal tokens."""
    return np.diff(np.flatnonzero(np.concatenate([[True], token[1:] != token[:-1], [True]])))


def _meet(batches: Iterator[pa.RecordBatch], rule: Rule, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The first shingles of every set as (token, band, node, other).

    Of a token with many nodes in one task only the first node of each band is
    sent, with 1 in ``other``; edges (band -1) join the rest to it.
    """

    def settled(held: dict[int, tuple[np.ndarray, int]]) -> Iterator[pa.RecordBatch]:
        size = [len(tokens) for tokens, _ in held.values()]
        token = np.concatenate([tokens for tokens, _ in held.values()]).view(np.int64)
        band = np.repeat(np.array([band for _, band in held.values()], np.int64), size)
        node = np.repeat(np.array(list(held), np.int64), size)
        order = np.lexsort((band, token))
        token, band, node = token[order], band[order], node[order]
        sizes = _group_sizes(token)
        many = np.repeat(sizes > _PAIRED_NODES, sizes)
        first, a, b = _links(token[many], band[many], node[many])
        sent = np.concatenate([np.flatnonzero(~many), np.flatnonzero(many)[first]])
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (token[sent], band[sent], node[sent], many[sent].astype(np.int64))], ["token", "band", "node", "other"])
        if len(a):
            yield _edges(a, b)

    held: dict[int, tuple[np.ndarray, int]] = {}
    waiting = 0
    for batch in batches:
        for shingles in shingle_sets(batch.column("text"), rule):
            node = _node(shingles) if len(shingles) else None
            if node is None or node in held:
                continue
            order = np.argsort(counts[_slot(shingles)], kind="stable")
            held[node] = shingles[order[: rule.first(len(shingles))]], int(rule.band(np.array(len(shingles))))
            waiting += len(held[node][0])
            if waiting >= _POSTINGS_AT_ONCE:
                yield from settled(held)
                held, waiting = {}, 0
    if held:
        yield from settled(held)


def _candidate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edges between nodes that share a token in the same or neighbouring bands; rows come sorted by token, band and node.

    Where few nodes share the token, every pair is an edge of its own, to be
    judged alone (``grouped`` is false). Many nodes are only joined to each other.
    """

    def edges(a: np.ndarray, b: np.ndarray, grouped: bool) -> Iterator[pa.RecordBatch]:
        if len(a):
            pairs = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)], axis=1), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0].copy()), pa.array(pairs[:, 1].copy()), pa.array(np.full(len(pairs), grouped))], ["a", "b", "grouped"])

    carried: list[np.ndarray] = [np.empty(0, np.int64)] * 4
    for batch in chain(batches, [None]):
        rows = carried
        if batch is not None:
            new = [batch.column(c).to_numpy() for c in ("token", "band", "node", "other")]
            made = new[1] < 0
            yield from edges(new[2][made], new[3][made], True)
            rows = [np.concatenate([old, column[~made]]) for old, column in zip(carried, new)]
        token, band, node, flag = rows
        if not len(token):
            continue
        sizes = _group_sizes(token)
        start = np.cumsum(sizes) - sizes
        once = np.append(True, (token[1:] != token[:-1]) | (node[1:] != node[:-1]))
        busy = (np.maximum.reduceat(flag, start) > 0) | (np.add.reduceat(once.astype(np.int64), start) > _PAIRED_NODES)
        many = np.repeat(busy, sizes)
        waits = np.zeros(len(token), bool)
        if batch is not None and not busy[-1]:
            waits[start[-1] :] = True  # the next batch may have more of this token
        few = once & ~many & ~waits
        yield from edges(*_pairs(token[few], band[few], node[few]), False)
        first, a, b = _links(token[many], band[many], node[many])
        yield from edges(a, b, True)
        carried = [column[waits & once] for column in rows]
        if busy[-1]:
            last = np.flatnonzero(many)[first[-1:]]
            carried = [token[last], band[last], node[last], np.ones(1, np.int64)]


def _may_link(batches: Iterator[pa.RecordBatch], rule: Rule) -> Iterator[pa.RecordBatch]:
    """The pairs (a, b) that their sizes and outlines allow to link."""
    for batch in batches:
        sizes = np.stack([batch.column(c).to_numpy() for c in ("size_a", "size_b")], axis=1)
        bitmaps = zip(*([np.frombuffer(raw, np.uint64) for raw in batch.column(c).to_pylist()] for c in ("outline_a", "outline_b")))
        may = [bool(_similar(Signatures(size, list(pair)).most_shared(0, np.array([1])), size[0], size[1:], rule)[0]) for size, pair in zip(sizes, bitmaps)]
        yield batch.select(["a", "b"]).filter(pa.array(may, pa.bool_()))


def spanning_edges(size: np.ndarray, signatures: Signatures, rule: Rule, sets: list[np.ndarray] | None = None) -> list[tuple[int, int]]:
    """Edges that join just those sets which links join, directly or through others.

    With ``sets`` (sorted shingles) links are exact. Without them every pair that
    the bitmaps allow counts as a link, so no true one is missing. Goes from each
    set to those not yet reached, so nothing reached is looked at twice.
    """
    rest = np.argsort(size, kind="stable")
    edges: list[tuple[int, int]] = []
    reached: list[int] = []
    while len(rest):
        if not reached:
            reached, rest = [int(rest[0])], rest[1:]
        at = reached.pop()
        low, high = np.searchsorted(size[rest], [-(-size[at] * rule.percent // 100), size[at] * 100 // rule.percent + 1])
        near = rest[low:high]
        most = signatures.most_shared(at, near)
        hit = np.flatnonzero(_similar(most, size[at], size[near], rule))
        if sets is not None and len(hit):
            merged = np.concatenate([sets[i] for i in near[hit]])
            found = np.minimum(np.searchsorted(sets[at], merged), size[at] - 1)
            shared = np.add.reduceat((sets[at][found] == merged).astype(np.int64), np.append(0, np.cumsum(size[near[hit]])[:-1]))
            hit = hit[_similar(shared, size[at], size[near[hit]], rule)]
        edges += [(at, int(i)) for i in near[hit]]
        reached += near[hit].tolist()
        rest = np.delete(rest, low + hit)
    return edges


def _similar(shared: np.ndarray, one: int, others: np.ndarray, rule: Rule) -> np.ndarray:
    return 100 * shared >= rule.percent * (one + others - shared)


def _search(tile: pa.Table, rule: Rule) -> pa.Table:
    """Edges within a pair of tiles: by exact sets where rows have a text, else by signatures."""
    nodes = tile.column("node").to_pylist()
    if "text" in tile.column_names:
        sets = list(shingle_sets((t.as_py() for chunk in tile.column("text").chunks for t in chunk), rule))
        size = np.array([len(s) for s in sets])
        bitmaps = [signature(s) for s in sets]
    else:
        sets = None
        size = tile.column("size").to_numpy()
        bitmaps = [np.frombuffer(raw, np.uint64) for raw in tile.column("signature").to_pylist()]
    least: dict[int, int] = {}  # of each joined node, the smallest that this tile joins it to
    joined: dict[int, list[int]] = {}
    for i, j in spanning_edges(size, Signatures(size, bitmaps), rule, sets):
        joined.setdefault(i, []).append(j)
    for i in joined:
        if i in least:
            continue
        group = [i]
        for k in group:
            group += joined.get(k, [])
        least |= dict.fromkeys(group, min(nodes[k] for k in group))
    return pa.table({"a": pa.array([nodes[i] for i in least], pa.int64()), "b": pa.array(list(least.values()), pa.int64())})


def _tiled(nodes: DataFrame, weight: Column, most: int) -> DataFrame:
    """Rows (node, component, ...) once for each pair of tiles (low, high) they belong to.

    A component is dealt into as many tiles as keep each near ``most`` of the summed weight.
    """
    tiles = nodes.groupBy("component").agg(F.ceil(F.sum(weight) / most).alias("tiles"))
    placed = nodes.join(tiles, "component").withColumn("tile", F.pmod(F.xxhash64("node"), F.col("tiles")))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    return placed.withColumns({"low": F.least("tile", "other"), "high": F.greatest("tile", "other")}).drop("tiles", "tile", "other")


def _perhaps_in(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """The rows whose key (a hash, long) ``wanted`` has, and a few others; keeps most other rows out of a join's shuffle.

    Keys are looked up in a broadcast bitmap of fixed size (4 MB), whatever the input.
    """
    place = F.pmod(F.col(key), F.lit(_KEY_BITS))
    bits = wanted.groupBy(F.bitmap_bucket_number(place).alias("_bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("_bits"))
    position = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("_bits", (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = rows.join(F.broadcast(bits), F.bitmap_bucket_number(place) == F.col("_bucket"))
    return found.where(F.getbit(byte, (position % 8).cast("int")) == 1).select(*rows.columns)


def similar_groups(docs: DataFrame, rule: Rule = Rule()) -> DataFrame:
    """Each document's shingle count and group, for documents (doc_id, text).

    Columns: doc_id, text_key (a hash of the text), n_shingles, component_id (the
    smallest doc_id reachable by links, its own included). Every row gives one
    row. Null and empty texts link with nothing. A null doc_id counts as the
    smallest id within the work and comes back as null.
    """
    lowest = F.lit(-(2**63))
    texts = docs.select(F.coalesce("doc_id", lowest).alias("doc"), F.xxhash64("text").alias("text_key"), "text")
    columns = "doc long, text_key long, node long, size long, signature binary, outline binary, part int, counters binary"
    described = texts.mapInArrow(lean(lambda b: _describe(b, rule)), columns)
    described = stored(described, "shingle-sets")
    counts = np.zeros(1 << _COUNTER_BITS, np.uint8)
    parts = described.where("part is not null").select("part", "counters").repartition("part").mapInArrow(lean(_add_up), "part int, counters binary")
    for row in parts.collect():  # a table of fixed size, whatever the input
        counts[row.part * _COUNTERS_PER_ROW : (row.part + 1) * _COUNTERS_PER_ROW] = np.frombuffer(row.counters, np.uint8)

    met = texts.select("text").mapInArrow(lean(lambda b: _meet(b, rule, counts)), "token long, band long, node long, other long")
    met = met.repartition("token").sortWithinPartitions("token", "band", "node")
    edges = stored(met.mapInArrow(lean(_candidate_edges), "a long, b long, grouped boolean"), "shared-shingles")
    candidates = connected_components(edges.where("grouped").select("a", "b"))
    outlines = described.where("part is null and size > 0").groupBy("node").agg(F.first("size").alias("size"), F.first("outline").alias("outline"))
    pairs = edges.where("not grouped").select("a", "b").distinct()
    for end in ("a", "b"):
        pairs = pairs.join(outlines.toDF(end, f"size_{end}", f"outline_{end}"), end)
    linked = pairs.mapInArrow(lean(lambda b: _may_link(b, rule)), "a long, b long")

    members = described.where("part is null and size > 0").select("doc", "text_key", "node", "size", "signature")
    nodes = members.groupBy("node").agg(F.min(F.struct("doc", "text_key", "size", "signature")).alias("one"))
    nodes = nodes.select("node", "one.*")
    pair = ["component", "low", "high"]
    search = lambda tile: _search(tile, rule)
    near = _tiled(nodes.join(candidates, "node").select("node", "component", "size", "signature"), F.lit(1), _TILE_NODES)
    possible = connected_components(near.groupBy(pair).applyInArrow(search, "a long, b long").union(linked))

    closer = stored(_tiled(nodes.drop("signature").join(possible, "node"), F.col("size"), _TILE_SHINGLES), "possible-groups")
    full = closer.join(_perhaps_in(texts, closer, "text_key"), ["doc", "text_key"]).select(*pair, "node", "text")
    links = full.groupBy(pair).applyInArrow(search, "a long, b long")

    members = members.drop("signature")
    groups = members.join(connected_components(links).withColumnRenamed("component", "root"), "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = groups.groupBy("root").agg(F.min("doc").alias("component_id"))
    found = groups.join(least, "root").select("doc", "text_key", F.col("size").alias("n_shingles"), "component_id")
    alone = described.where("part is null and size = 0").select("doc", "text_key", F.col("size").alias("n_shingles"), F.col("doc").alias("component_id"))
    return found.union(alone).select(F.nullif("doc", lowest).alias("doc_id"), "text_key", "n_shingles", F.nullif("component_id", lowest).alias("component_id"))


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: five-word shingles, similarity of 0.75 or more.

    Columns: doc_id, n_shingles, component_id.
    """
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    return similar_groups(docs).select("doc_id", "n_shingles", "component_id")
