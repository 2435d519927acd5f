"""Groups words with their spelling variants: each word's much more frequent neighbour is its likely correct form.

Two words are near if one inserted, deleted or replaced code point tells them
apart. Where the words' common prefix and common suffix together reach the longer
length less one, they are. So whole blocks of words are compared at once, as
matrices of code points.

A single edit leaves either the first half or the last half of a word as it was.
Words therefore meet only those that share a half. Groups of many words with one
half are cut into blocks, and each pair of blocks is a task's work of its own.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklake.llm.stored import stored
from clicklake.llm.text_arrays import values

LEAST_LETTERS = 7
LEAST_COUNT = 2
TIMES_MORE = 10
_CHARS_AT_ONCE = 1 << 20
_WORDS_HELD = 200_000
_TILE_WORDS = 256
_BLOCK_WORDS = 2048
_NEAR = "word string, n_near long, less_n long, form string"

_LETTERS = "a-zÀ-ÿ"
_WORD = re.compile(f"[{_LETTERS}]{{{LEAST_LETTERS},}}")
_GAP = re.compile(f"[^{_LETTERS}]")


def long_words(text: str | None) -> Iterator[list[str]]:
    """The words of at least 7 letters of a text, A-Z lower-cased, piece by piece."""
    lower = (text or "").encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")
    at = 0
    while at < len(lower):
        gap = _GAP.search(lower, at + _CHARS_AT_ONCE)
        end = gap.start() if gap else len(lower)
        yield _WORD.findall(lower, at, end)
        at = end


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found: Counter[str] = Counter()
    for batch in batches:
        for text in values(batch.column("text")):
            for words in long_words(text):
                found.update(words)
                if len(found) > _WORDS_HELD:
                    yield _batch(found.items(), ["word", "n"])
                    found.clear()
    if found:
        yield _batch(found.items(), ["word", "n"])


def _batch(rows: Iterable[tuple], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows))), names)


# -- comparing blocks ----------------------------------------------------------

def _matrices(words: list[str], shorter: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last ``shorter`` code points of words that have that many or one more, and which have one more."""
    first, last = (
        np.frombuffer("".join(part).encode("utf-32-le"), np.uint32).reshape(-1, shorter)
        for part in ([w[:shorter] for w in words], [w[-shorter:] for w in words])
    )
    return first, last, np.array([len(w) > shorter for w in words], bool)


def _common(left: np.ndarray, right: np.ndarray, columns: Iterable[int]) -> np.ndarray:
    """For every pair of rows, how many of these columns agree before the first that differs."""
    same = np.ones((len(left), len(right)), bool)
    length = np.zeros(same.shape, np.int32)
    for column in columns:
        same &= left[:, column, None] == right[None, :, column]
        if not same.any():
            break
        length += same
    return length


def near_pairs(left: list[str], right: list[str], shorter: int, by_prefix: bool) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of near words of the two blocks whose shorter word has ``shorter`` code points.

    ``by_prefix`` asks for the pairs that share their first half, otherwise for all others.
    """
    (left_first, left_last, left_more), (right_first, right_last, right_more) = (_matrices(w, shorter) for w in (left, right))
    prefix = _common(left_first, right_first, range(shorter))
    suffix = _common(left_last, right_last, range(shorter - 1, -1, -1))
    more = left_more[:, None] | right_more[None, :]
    near = (prefix + suffix >= shorter - 1 + more) & ~(left_more[:, None] & right_more[None, :])
    near &= more | (prefix < shorter)  # not the word itself
    near &= (prefix >= shorter // 2) == by_prefix
    return np.nonzero(near)


def _tiles(rows: Iterator[tuple]) -> Iterator[tuple[int, bool, list[tuple], list[tuple]]]:
    """Blocks to compare: pairs of blocks of a large group, or small groups put together."""
    packed: list[tuple] = []
    kind, last_half = (0, False), None
    for (shorter, by_prefix, half, first, second), group in groupby(rows, key=lambda row: row[:5]):
        members = list(group)
        if first != second:
            yield shorter, by_prefix, [m for m in members if m[5] == first], [m for m in members if m[5] == second]
            continue
        # two blocks of one group stay apart, as they meet in a tile of their own
        if packed and (kind != (shorter, by_prefix) or half == last_half or len(packed) + len(members) > _TILE_WORDS):
            yield *kind, packed, packed
            packed = []
        kind, last_half = (shorter, by_prefix), half
        packed += members
    if packed:
        yield *kind, packed, packed


def _nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per word and tile, the number of near words and the most frequent of them."""
    names = ["shorter", "by_prefix", "half", "first", "second", "block", "word", "n"]
    rows = (row for batch in batches for row in zip(*(values(batch.column(c)) for c in names)))
    for shorter, by_prefix, left, right in _tiles(rows):
        found: dict[str, tuple[int, int, str]] = {}

        def add(own: tuple, other: tuple) -> None:
            number, *best = found.get(own[6], (0, 0, ""))
            found[own[6]] = number + 1, *(min(best, [-other[7], other[6]]) if number else (-other[7], other[6]))

        others = [r[6] for r in right]
        for at in range(0, len(left), _TILE_WORDS):
            strip = left[at : at + _TILE_WORDS]
            for i, j in zip(*(side.tolist() for side in near_pairs([r[6] for r in strip], others, shorter, by_prefix))):
                add(strip[i], right[j])
                if left is not right:
                    add(right[j], strip[i])
        if found:
            yield _batch(((word, *rest) for word, rest in found.items()), ["word", "n_near", "less_n", "form"])


def _near_words(words: DataFrame) -> DataFrame:
    """Per word with near words: their number, and the most frequent one (ties: the smallest)."""
    length = F.char_length("word")
    shorter = F.explode(F.array(length, length - 1)).alias("shorter")
    sides = words.select("*", shorter).select("*", F.explode(F.array(F.lit(True), F.lit(False))).alias("by_prefix"))
    kept = F.floor(F.col("shorter") / 2).cast("int")
    half = F.when(F.col("by_prefix"), F.substring("word", F.lit(1), kept)).otherwise(F.expr("right(word, shorter - int(floor(shorter / 2)))"))
    halves = sides.withColumn("half", half)
    keys = ["shorter", "by_prefix", "half"]
    groups = halves.groupBy(*keys).agg(F.ceil(F.count("*") / _BLOCK_WORDS).cast("int").alias("blocks"), F.count("*").alias("members"))
    members = halves.join(groups.where("members > 1").drop("members"), keys)
    members = members.withColumn("block", F.pmod(F.xxhash64("word"), "blocks").cast("int"))
    partner = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("partner")
    tiles = members.select("*", partner).select(
        *keys, F.least("block", "partner").alias("first"), F.greatest("block", "partner").alias("second"), "block", "word", "n"
    )
    order = [*keys, "first", "second"]
    found = tiles.repartition(*order).sortWithinPartitions(*order).mapInArrow(_nearest, _NEAR)
    best = F.min(F.struct("less_n", "form")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select("word", "n_near", "best.form", (-F.col("best.less_n")).alias("form_n"))


def _roots(links: DataFrame) -> DataFrame:
    """Follow (word, root) links to their ends; every round doubles the steps taken."""
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = stored(links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "roots")
        if links.where("next is not null").isEmpty():
            return links.drop("next")
        links = links.drop("next")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """All words of the documents' texts with the more frequent spelling that each may stand for.

    Words are runs of at least 7 letters (a-z and U+00C0 to U+00FF, with A-Z
    lower-cased) that occur at least twice. Columns: word; its form, the most
    frequent near word (ties: the smallest), if it occurs at least 10 times as
    often, else null; root, reached by following forms (the word itself if it has
    none); n, its occurrences; n_near, its near words; and form_n, the form's
    occurrences. Null and empty texts have no words, repeated rows count each
    time, and only the column ``text`` is read. Without words there are no rows.
    """
    counts = docs.select("text").mapInArrow(_counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    words = stored(counts.where(F.col("n") >= LEAST_COUNT), "words")
    likely = F.col("form_n") >= TIMES_MORE * F.col("n")
    near = words.join(_near_words(words), "word", "left")
    near = near.withColumns({"form": F.when(likely, F.col("form")), "form_n": F.when(likely, F.col("form_n"))})
    near = stored(near.withColumn("n_near", F.coalesce("n_near", F.lit(0))), "near-words")
    roots = _roots(near.where("form is not null").select("word", F.col("form").alias("root")))
    return near.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
