"""Texts as numpy arrays of code points, and hashes of many spans at once.

The operators that read text inside Arrow batches share these helpers. A block
joins the code points of consecutive texts, so one numpy call serves thousands
of words, and its size is bounded except where one text alone is longer.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import compress

import numpy as np
import pyarrow as pa

BLOCK_CHARS = 1 << 18
_STRIDE = 1 << 18
_ROWS_AT_ONCE = 64
# Span hashes are sums modulo a prime, for two bases: no pattern of letters makes different words collide.
_PRIME = (1 << 31) - 1
_BASES = (0x3C6EF372, 0x5BE0CD19)


def give_back() -> None:
    """Return freed memory of this Python worker to the machine."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def lean(work: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``work`` on the batches of a task, after which the Python worker gives back the memory it no longer needs.

    Workers outlive their tasks and take turns, so what each of them holds on to adds
    up over the stages of a job.
    """

    def run(batches: Iterator) -> Iterator:
        yield from work(batches)
        give_back()

    return run


@dataclass
class Block:
    """Texts ``row`` to ``row + len(texts)`` of a batch; text i is points[bounds[i]:bounds[i + 1]]."""

    row: int
    texts: list[str]
    points: np.ndarray
    bounds: np.ndarray


def values(column: pa.Array | Iterable) -> Iterator:
    """The column's Python values; an Arrow array is converted a few rows at a time."""
    if not isinstance(column, pa.Array):
        yield from column
        return
    for at in range(0, len(column), _ROWS_AT_ONCE):
        yield from column.slice(at, _ROWS_AT_ONCE).to_pylist()


def blocks(texts: pa.Array | Iterable[str | None], limit: int = BLOCK_CHARS) -> Iterator[Block]:
    """Cut a batch's texts into blocks of about ``limit`` characters; a null counts as empty."""
    held: list[str] = []
    size = row = 0
    for text in values(texts):
        held.append(text or "")
        size += len(held[-1])
        if size >= limit:
            yield _block(row, held)
            row += len(held)
            held, size = [], 0
    if held:
        yield _block(row, held)


def _block(row: int, texts: list[str]) -> Block:
    bounds = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t) for t in texts], out=bounds[1:])
    return Block(row, texts, np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32), bounds)


def runs(inside: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of True that no text bound crosses."""
    edges = np.zeros(len(inside) + 1, bool)
    edges[bounds] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | edges[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | edges[1:-1]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def words(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words ``[^\\x20\\x09-\\x0D]+``, and per text the index of its first word (one more at the end)."""
    inside = (block.points != 0x20) & (block.points - np.uint32(9) > 4)
    start, end = runs(inside, block.bounds)
    return start, end, np.searchsorted(start, block.bounds)


def lower_ascii(points: np.ndarray) -> np.ndarray:
    """Lower-case A-Z and nothing else."""
    return points + (((points >= 65) & (points <= 90)) * np.uint32(32)).astype(np.uint32)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over 64 bits (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _folded(values: np.ndarray) -> np.ndarray:
    """The same values modulo the prime, below 2**34."""
    return (values & np.uint64(_PRIME)) + (values >> np.uint64(31))


def _reduced(values: np.ndarray) -> np.ndarray:
    """Values modulo the prime."""
    values = _folded(_folded(values))
    return np.minimum(values, values - np.uint64(_PRIME))  # below the prime, the difference wraps to a huge number


@lru_cache(maxsize=8)
def _powers(base: int, bits: int) -> np.ndarray:
    """Powers of ``base`` modulo the prime, by doubling the part that is known."""
    found = np.ones(1, np.uint64)
    while len(found) < 1 << bits:
        found = np.concatenate([found, found * np.uint64(pow(base, len(found), _PRIME)) % np.uint64(_PRIME)])
    return found


def span_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hash of each values[start[i]:end[i]]; starts and ends both ascend, spans may overlap.

    Equal content gives equal hashes wherever it stands: each hash is a
    difference of running polynomial sums, moved back to position 0. Code points
    enter both sums whole, 64-bit values half each.
    """
    out = np.empty(len(start), np.uint64)
    at = 0
    while at < len(start):
        base = int(start[at])
        upto = max(at + 1, int(np.searchsorted(end, base + _STRIDE, "right")))
        part = values[base : int(end[upto - 1])].astype(np.uint64)
        halves = (part, part) if values.dtype == np.uint32 else (part & np.uint64(0xFFFFFFFF), part >> np.uint64(32))
        left, right = start[at:upto] - base, end[at:upto] - base
        bits = max(18, len(part).bit_length())
        found = np.zeros(upto - at, np.uint64)
        for half, radix in zip(halves, _BASES):
            sums = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(_folded((half + np.uint64(1)) * _powers(radix, bits)[: len(part)]), out=sums[1:])
            spans = _reduced(sums[right] - sums[left]) * _powers(pow(radix, -1, _PRIME), bits)[left]
            found = (found << np.uint64(31)) | _reduced(spans)
        out[at:upto] = found
        at = upto
    return mix(out)


def window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values, by windows that double in size."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = np.minimum(values[:-step], values[step:]) if len(values) > step else values[:0]
        have += step
    return values


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct keys, the index of one example of each, and for each key the index of its own."""
    order = np.argsort(keys)
    ordered = keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    own = np.empty(len(keys), np.int64)
    own[order] = np.cumsum(new) - 1
    return ordered[new], order[new], own


class SpanTable:
    """What a function gives for each distinct span, computed once and kept for later blocks.

    At most ``limit`` results are kept; beyond that the table starts anew, which
    costs time, never results.
    """

    def __init__(self, compute: Callable[[list[str]], list], limit: int = 300_000):
        self.compute = compute
        self.limit = limit
        self.known: dict[int, object] = {}

    def look_up(self, points: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[list, np.ndarray]:
        """Results of the distinct spans, and for each span the index of its own."""
        keys, first, own = distinct(span_hashes(points, start, end))
        keys = keys.tolist()
        found = list(map(self.known.get, keys))
        missing = [value is None for value in found]
        if any(missing):
            at = np.flatnonzero(missing)
            text = points.astype("<u4", copy=False)
            new = [
                text[s:e].tobytes().decode("utf-32-le", "surrogatepass")
                for s, e in zip(start[first[at]].tolist(), end[first[at]].tolist())
            ]
            if len(self.known) + len(new) > self.limit:
                self.known.clear()
            values = self.compute(new)
            self.known.update(zip(compress(keys, missing), values))
            for i, value in zip(at.tolist(), values):
                found[i] = value
        return found, own
